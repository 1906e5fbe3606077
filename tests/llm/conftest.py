"""Spark session fixture with a low hot-key threshold for testing the corpus operators."""

import pytest

from tasktally.operators.skew import HOT_KEY_SETTING


@pytest.fixture(scope="session")
def hot_spark(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session

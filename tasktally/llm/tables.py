"""Corpus table readers. Each table is a file or directory ``NAME.parquet`` under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``, renaming ``toxic`` (binary flags or severity grades) to ``grade``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )

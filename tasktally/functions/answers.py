"""Predicates that classify logged responses by ``status`` and ``failure``. None returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retry policy: 2xx and all 4xx responses (including 408 and 429) are terminal. Attempts with no
# response are retried only for these failure types. The backoff doubles after each attempt.
FINAL_STATUS_CLASSES = (2, 4)
RETRYABLE_FAILURES = ("timeout", "network")
INITIAL_BACKOFF_SECONDS = 1.0


def has_status_class(*classes: int) -> Column:
    """Return whether the HTTP status is in one of the given classes, such as 5 for 5xx."""
    return F.coalesce(F.expr("status div 100").isin(*classes), F.lit(False))


def is_success_status() -> Column:
    """Return whether the status is 2xx, regardless of the response body."""
    return F.col("status").isNotNull() & F.col("status").between(200, 299)


def calls_for_retry() -> Column:
    """Return whether the request should be retried, provided it has attempts left."""
    is_retryable_failure = F.coalesce(
        F.col("failure").isin(*RETRYABLE_FAILURES), F.lit(False)
    )
    has_response = F.col("status").isNotNull()
    return F.when(has_response, ~has_status_class(*FINAL_STATUS_CLASSES)).otherwise(
        is_retryable_failure
    )

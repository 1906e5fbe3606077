"""Empirical Bayes smoothing of completion rates, to stabilize them for users with few todos.

Users' true rates are modelled with a beta prior, fitted by maximum likelihood. Each smoothed rate
is the posterior mean: near the prior mean for a new user, near the observed rate for an active one.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.operators.activity import count_todos_by_owner
from tasktally.session import materialize
from tasktally.sources.tables import read_todos

PRIOR_RANGE = (0.01, 1000.0)

_COARSE_STEPS = 12
_REFINEMENTS = 12
_STIRLING_THRESHOLD = 16


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to ``done_rows`` out of ``todo_rows`` by maximum likelihood.

    The likelihood depends only on the histograms of done, open and total rows per user.
    ``n`` todos allow about ``sqrt(2 n)`` distinct counts, so the histograms are safe to collect.
    """
    count_columns = ["done_rows", "open_rows", "todo_rows"]
    frequencies = counts.withColumn(
        "open_rows", F.col("todo_rows") - F.col("done_rows")
    )
    frequencies = (
        frequencies.unpivot([], count_columns, "part", "rows")
        .groupBy("part", "rows")
        .count()
        .collect()
    )
    bins = {
        name: sorted(row[1:] for row in frequencies if row.part == name)
        for name in count_columns
    }
    histograms = {
        name: np.array(rows, float).reshape(-1, 2).T for name, rows in bins.items()
    }

    def sum_log_rising_factorials(column: str, start: float) -> float:
        row_counts, user_counts = histograms[column]
        return float(
            user_counts @ (_log_gamma(start + row_counts) - math.lgamma(start))
        )

    def optimize_beta(alpha: float) -> tuple[float, float]:
        return _maximize(
            lambda b: sum_log_rising_factorials("open_rows", b)
            - sum_log_rising_factorials("todo_rows", alpha + b)
        )

    _, alpha = _maximize(
        lambda a: sum_log_rising_factorials("done_rows", a) + optimize_beta(a)[0]
    )
    return alpha, optimize_beta(alpha)[1]


def smoothed_user_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each owner's completion rate towards the prior mean, more so with fewer todos."""
    owners = count_todos_by_owner(
        read_todos(spark, data_dir).filter(F.col("user_id").isNotNull())
    )
    done_rows = F.col("completed_todos").alias("done_rows")
    counts = materialize(owners.select("user_id", "todo_rows", done_rows))
    alpha, beta = fit_prior(counts)
    rate = (F.col("done_rows") + alpha) / (F.col("todo_rows") + alpha + beta)
    return counts.withColumns(
        {"prior_alpha": F.lit(alpha), "prior_beta": F.lit(beta), "smoothed_rate": rate}
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series (accurate to 1e-11), or ``lgamma`` for small values."""
    series = 1 / (12 * values) - 1 / (360 * values**3) + 1 / (1260 * values**5)
    result = (values - 0.5) * np.log(values) - values + math.log(math.tau) / 2 + series
    is_small = values < _STIRLING_THRESHOLD
    result[is_small] = [math.lgamma(value) for value in values[is_small]]
    return result


def _maximize(objective: Callable[[float], float]) -> tuple[float, float]:
    """Return the max and argmax over ``PRIOR_RANGE``, by log-scale grid search and step halving."""
    low, high = PRIOR_RANGE

    def evaluate(value: float) -> tuple[float, float]:
        value = min(max(value, low), high)
        return objective(value), value

    step = (high / low) ** (1 / _COARSE_STEPS)
    best = max(evaluate(low * step**n) for n in range(_COARSE_STEPS + 1))
    for _ in range(_REFINEMENTS):
        step = math.sqrt(step)
        best = max(best, evaluate(best[1] / step), evaluate(best[1] * step))
    return best

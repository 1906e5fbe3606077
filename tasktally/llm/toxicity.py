"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text's score is a weighted sum over its words. The probability that its grade exceeds the k-th
is the sigmoid of that score minus the k-th threshold. All thresholds share the weights, so these
probabilities are monotonic. An L1 penalty, scaled down by the evidence that a word is more frequent
in toxic texts (following Wang and Manning, 2012), keeps all but the discriminative words at zero.
As a result, neutral words in a long text neither inflate nor offset its score.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.llm.batches import Ragged, apply_text_udf
from tasktally.llm.fitting import Sparse, minimize, sigmoid
from tasktally.llm.words import hash_alphanumeric_tokens
from tasktally.operators.stacking import union_by_name

_MAX_GRADES = 32
_INITIAL_WORKING_SET_SIZE = 256
_MIN_THRESHOLD_GAP = 1e-6
_WILSON_Z_SCORE = 2
# Length normalization: features shrink as a text's distinct word count grows, within these limits.
_SHORT_TEXT = 50
_USUAL_TEXT = 200
_LONG_TEXT = 800


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and ``weights`` by word hash."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: pd.Series

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's expected severity, probability of a grade above 0 and median grade."""
        words, values = _extract_features(texts)
        weight = np.append(self.weights, 0.0)[
            self.weights.index.get_indexer(words.values)
        ]
        score = Ragged(weight * values, words.counts).sums()
        prob_at_least = sigmoid(score[:, None] - np.append(-np.inf, self.thresholds))
        prob_at_least[words.counts == 0] = 0
        grade_increments = np.diff(self.grades, prepend=0)
        fields = {
            "expected_severity": prob_at_least @ grade_increments,
            "toxic_probability": prob_at_least[:, self.grades > 0].max(
                axis=1, initial=0
            ),
            "grade": (prob_at_least > 0.5) @ grade_increments,
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    penalty: float = 0.5,
    num_pseudo_grades: int = 3,
) -> SeverityModel:
    """Fit a model on ``docs``, with ``labels`` mapping ``doc_id`` to an integer ``grade`` >= 0.

    Trains on at most ``max_rows`` untruncated texts, sampled by id hash with an equal quota per
    grade. Every word is a feature. The non-toxic and toxic classes get equal total weight, and
    ``penalty`` is the L1 regularization strength, in units of one text's log-likelihood.

    If the labels are binary (0 and 1), the positive texts are split into ``num_pseudo_grades``
    quantiles by their density of discriminative words.

    Labels with a null id or grade, or a negative grade, are ignored. A document with several labels
    gets the highest, and texts are deduplicated. With a single grade the model always predicts that
    grade, and with none it predicts 0.
    """
    spark = docs.sparkSession
    doc_grades = (
        labels.where(F.col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    grade_counts = dict(
        sorted(doc_grades.groupBy("grade").count().take(_MAX_GRADES + 1))
    )
    if len(grade_counts) > min(_MAX_GRADES, max_rows):
        raise ValueError(
            f"there may be {_MAX_GRADES} grades at most, and no more than rows"
        )
    if len(grade_counts) < 2:
        empty_weights = pd.Series(index=np.zeros(0, np.uint64), dtype=float)
        return SeverityModel(
            np.array([*grade_counts] or [0]), np.zeros(0), empty_weights
        )

    def featurize(texts: pa.Array) -> pa.Array:
        words, values = _extract_features(texts)
        columns = (words.values.view(np.int64), values)
        lists = [Ragged(column, words.counts).to_lists() for column in columns]
        return pa.StructArray.from_arrays(lists, ["words", "values"])

    quota = max_rows // len(grade_counts)
    strata = (doc_grades.where(F.col("grade") == grade) for grade in grade_counts)
    sampled_labels = union_by_name(
        df.orderBy(F.xxhash64("doc_id")).limit(quota) for df in strata
    )
    features = apply_text_udf(
        spark, featurize, "words array<bigint>, values array<float>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select("grade", "text")
        .distinct()
        .select("grade", F.xxhash64("text").alias("digest"), features.alias("features"))
        .select("grade", "digest", "features.*")
        .toArrow()
        .sort_by([("grade", "ascending"), ("digest", "ascending")])
    )
    words, values = (
        Ragged.of_lists(sample[name].combine_chunks()) for name in ("words", "values")
    )
    return _fit_sample(
        words, values.values, sample["grade"].to_numpy(), penalty, num_pseudo_grades
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability``, ``grade`` and ``toxic``.

    ``grade`` is the median (the lower one on ties), and a text is toxic if it is above 0. Null
    texts and texts without words get all-zero scores. Long texts are not truncated. Duplicate rows
    and rows with null ids are scored like any other. Empty input yields an empty result.
    """
    scored = docs.select(
        "doc_id", _predict_severity(docs.sparkSession, model).alias("severity")
    )
    return scored.select("doc_id", "severity.*").withColumn("toxic", F.col("grade") > 0)


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Filter ``docs`` to rows graded ``max_grade`` or lower, keeping all columns."""
    return docs.where(_predict_severity(docs.sparkSession, model)["grade"] <= max_grade)


def fit_cumulative_link(
    features: Sparse, rank: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds to each row's zero-based ``rank``.

    The working set starts with the features that have the largest absolute gradients. It grows
    until no excluded feature's gradient exceeds the penalty, which makes it equal to a full fit.
    """
    cdf = np.cumsum(np.bincount(rank, sample_weights))[:-1] / sample_weights.sum()
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(features.shape[1])
    working_set = np.zeros(0, np.int64)
    while True:
        score_grad = _nll_and_gradients(
            features.times(weights), thresholds, rank, sample_weights
        )[1]
        abs_grad = np.abs(features.column_sums(score_grad))
        abs_grad[working_set] = 0
        candidates = np.flatnonzero(abs_grad > penalty)
        if not len(candidates):
            return weights, thresholds
        ranked_candidates = candidates[np.argsort(-abs_grad[candidates], kind="stable")]
        working_set = np.append(
            working_set,
            ranked_candidates[: max(_INITIAL_WORKING_SET_SIZE, len(working_set))],
        )
        weights[working_set], thresholds = _fit_working_set(
            features.keeping(working_set),
            weights[working_set],
            thresholds,
            rank,
            sample_weights,
            penalty,
        )


def _fit_sample(
    words: Ragged,
    values: np.ndarray,
    grade: np.ndarray,
    penalty: float,
    num_pseudo_grades: int,
) -> SeverityModel:
    rows = words.row_of_value()
    is_toxic = grade > grade.min()
    columns, vocabulary = pd.factorize(words.values.view(np.uint64))
    log_odds = _log_odds_lower_bound(columns, is_toxic[rows])
    matrix = Sparse(
        rows, columns, values * log_odds[columns], (len(grade), len(vocabulary))
    )
    sample_weights = (
        len(grade) / 2 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    if grade.max() == 1 and num_pseudo_grades > 1:
        score = matrix.times(
            fit_cumulative_link(matrix, grade, sample_weights, penalty)[0]
        )
        quantiles = np.quantile(
            score[is_toxic], np.arange(1, num_pseudo_grades) / num_pseudo_grades
        )
        grade = is_toxic * (1 + np.searchsorted(quantiles, score))
    grades, rank = np.unique(grade, return_inverse=True)
    weights, thresholds = fit_cumulative_link(matrix, rank, sample_weights, penalty)
    word_weights = pd.Series(weights * log_odds, vocabulary)
    return SeverityModel(grades, thresholds, word_weights[weights != 0])


def _log_odds_lower_bound(columns: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the Wilson lower bound of each word's log odds ratio for toxicity, floored at 0."""
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    z_squared = _WILSON_Z_SCORE**2
    toxic_freq = np.bincount(columns, is_toxic) + base_rate
    doc_freq = np.bincount(columns) + 1
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic_freq * (doc_freq - toxic_freq) / doc_freq + z_squared / 4
    )
    lower_bound = (toxic_freq + z_squared / 2 - margin) / (doc_freq + z_squared)
    return np.log(
        np.maximum(lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate, 1)
    )


def _fit_working_set(
    features: Sparse,
    weights: np.ndarray,
    thresholds: np.ndarray,
    rank: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds, using the first threshold and log gaps to preserve ordering."""
    num_weights = len(weights)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.minimum(params[num_weights + 1 :], 10)) + _MIN_THRESHOLD_GAP
        return params[:num_weights], np.cumsum(np.append(params[num_weights], gaps))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, cutpoints = unpack_params(params)
        loss, score_grad, cutpoint_grad = _nll_and_gradients(
            features.times(coefs), cutpoints, rank, sample_weights
        )
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, np.diff(cutpoints)
        )
        return loss, np.append(features.column_sums(score_grad), gap_grad)

    sum_squares = features._replace(values=features.values**2).column_sums(
        sample_weights
    )
    curvature = np.append(
        sum_squares, np.cumsum(np.bincount(rank, sample_weights)[::-1])[:0:-1]
    )
    x0 = np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])
    return unpack_params(
        minimize(objective, x0, curvature, penalty * (np.arange(len(x0)) < num_weights))
    )


def _nll_and_gradients(
    score: np.ndarray,
    thresholds: np.ndarray,
    rank: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[rank] - score
    upper = edges[rank + 1] - score
    gap = np.diff(edges)
    gap_factor = -np.expm1(-gap)
    losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)[rank]
    log_factor_grad = (np.exp(-gap) / gap_factor)[rank]
    lower_grad = sample_weights * (sigmoid(lower) + log_factor_grad)
    upper_grad = -sample_weights * (sigmoid(-upper) + log_factor_grad)
    threshold_grad = (
        np.bincount(rank, lower_grad)[1:] + np.bincount(rank, upper_grad)[:-1]
    )
    return (sample_weights * losses).sum(), -(lower_grad + upper_grad), threshold_grad


def _extract_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct word hashes and their length-normalized log term frequencies."""
    words, counts = hash_alphanumeric_tokens(texts).tally()
    scale = np.sqrt(_USUAL_TEXT / np.clip(words.counts, _SHORT_TEXT, _LONG_TEXT))
    return words, (np.log2(1 + counts) * np.repeat(scale, words.counts)).astype(
        np.float32
    )


def _predict_severity(spark: SparkSession, model: SeverityModel) -> Column:
    return_schema = "expected_severity double, toxic_probability double, grade bigint"
    return apply_text_udf(spark, model.predict, return_schema)

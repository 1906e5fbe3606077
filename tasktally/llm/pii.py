"""Detect and mask personal data (PII) using weak supervision, with no hand-labelled examples.

Labelers vote on candidate spans. Expectation-maximisation estimates each labeler's reliability
from their agreement across the corpus (Dawid and Skene, 1979). The weighted votes then provide
soft labels for training a span classifier. The classifier also uses each span's shape and
context, so it can detect spans that no labeler covers.
"""

import re
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tasktally.llm.batches import Ragged, apply_text_udf
from tasktally.llm.fitting import Sparse, minimize, sigmoid
from tasktally.llm.pii_candidates import BASE_KINDS, KINDS, Span, find_candidate_spans
from tasktally.llm.pii_labelers import LABELERS, words_before
from tasktally.session import materialize_as_parquet

_NUM_FEATURES = 1 << 17
_L2_PENALTY = 0.3
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 10
_RELIABILITY_RANGE = (0.55, 0.99)
_EM_ITERATIONS = 100

_SHAPES = {
    "a": re.compile("[a-zß-ÿ]+"),
    "A": re.compile("[A-ZÀ-Þ]+"),
    "0": re.compile(r"\d+"),
}
_NEXT_WORD = re.compile(r"\W{0,3}(\w{0,20})")

_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "votes": pa.list_(pa.int8()),
            "surface": pa.list_(pa.int32()),
        }
    )
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SpanModel:
    """A fitted PII model: labeler ``reliability`` per span kind, and classifier ``weights``."""

    reliability: dict[str, dict[str, float]]
    weights: np.ndarray

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the accepted spans of each text, with their classifier scores."""
        spans_by_text = [[] for _ in range(len(texts))]
        for row_idx, text, spans in find_candidate_spans(texts):
            spans_by_text[row_idx] = self._accepted(text, spans)
        return pa.array(spans_by_text, _SPANS_TYPE)

    def masked(self, texts: pa.Array) -> pa.Array:
        """Return each text with accepted spans replaced by their kind, or null if it has none."""
        masked_texts = [None] * len(texts)
        for row_idx, text, spans in find_candidate_spans(texts):
            parts, cursor = [], 0
            for kind, start, end, _ in sorted(
                self._accepted(text, spans), key=itemgetter(1)
            ):
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            if parts:
                masked_texts[row_idx] = "".join(parts) + text[cursor:]
        return pa.array(masked_texts, pa.string())

    def _accepted(self, text: str, spans: list[Span]) -> list[tuple]:
        accepted = []
        for span in spans:
            features = _surface_features(text, span) + _vote_features(
                span.kind, _apply_labelers(text, span)
            )
            score = float(sigmoid(self.weights[features].sum()))
            if span.kind in BASE_KINDS or score > 0.5:
                accepted.append((*span, score))
        return accepted


def fit_span_model(docs: DataFrame, max_examples: int = 50_000) -> SpanModel:
    """Fit a PII span model on the ``text`` column of ``docs``.

    Labeler reliability is estimated from all candidates, whose votes aggregate to a few distinct
    patterns. The classifier is trained on at most ``max_examples`` candidates, sampled by hash.
    Candidates with identical features are deduplicated so that repeated texts add no extra weight.
    If there are no candidates, the model detects only ``BASE_KINDS``.
    """
    examples_col = apply_text_udf(
        docs.sparkSession,
        _extract_examples,
        from_arrow_type(_EXAMPLES_TYPE).simpleString(),
    )
    examples = materialize_as_parquet(
        docs.select(examples_col.alias("all")).select(F.inline("all")).distinct()
    )
    patterns = sorted(examples.groupBy("kind", "votes").count().collect())
    reliability, labels = {}, {}
    for kind in KINDS:
        kind_patterns = [pattern for pattern in patterns if pattern.kind == kind]
        votes = np.array([pattern.votes for pattern in kind_patterns]).reshape(
            -1, len(LABELERS)
        )
        accuracies, probs = estimate_reliability(
            votes, np.array([row["count"] for row in kind_patterns])
        )
        reliability[kind] = dict(zip(LABELERS, accuracies.tolist()))
        labels.update(
            {
                (kind, *pattern.votes): prob
                for pattern, prob in zip(kind_patterns, probs)
            }
        )
    sample = examples.orderBy(F.xxhash64(*examples.columns)).take(max_examples)
    weights = _train_classifier(
        sample, [labels[(row.kind, *row.votes)] for row in sample]
    )
    return SpanModel(reliability, weights)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``).

    Offsets are in code points, and ``end`` is exclusive. Spans are ordered by ``KINDS``, then by
    start. ``BASE_KINDS`` spans are always included; other kinds must score above 0.5.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are processed like any other. Empty input produces no rows.
    """
    spans = apply_text_udf(
        docs.sparkSession, model.spans, from_arrow_type(_SPANS_TYPE).simpleString()
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. If an ``n_chars`` column exists,
    it is updated for masked texts. All other values, including null texts, are unchanged.
    """
    masked = F.col("masked")
    dtypes = dict(docs.dtypes)
    row = F.col("row").withField("text", F.coalesce(masked, "row.text"))
    if "n_chars" in dtypes:
        length = F.length(masked).cast(dtypes["n_chars"])
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    mask_expr = apply_text_udf(docs.sparkSession, model.masked, "string").alias(
        "masked"
    )
    return (
        docs.select(F.struct("*").alias("row"), mask_expr)
        .select(row.alias("row"))
        .select("row.*")
    )


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being PII.

    ``votes`` has one row per pattern and one column per labeler; ``counts`` holds the pattern
    frequencies. Labelers are assumed to be better than random. Patterns with no votes are non-PII.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    vote_counts = counts @ (votes != 0)
    for _ in range(_EM_ITERATIONS):
        probs = sigmoid(votes @ np.log(reliability / (1 - reliability)))
        expected_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        smoothed = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            vote_counts + _PRIOR_VOTES
        )
        reliability = np.clip(smoothed, *_RELIABILITY_RANGE)
    return reliability, probs * votes.any(axis=1)


def _train_classifier(sample: list, soft_labels: list[float]) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights.

    Each example is included with and without its votes so that the model cannot rely on votes alone.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    if not sample:
        return weights
    features_with_votes = [
        row.surface + _vote_features(row.kind, row.votes) for row in sample
    ]
    feature_rows = Ragged.of_lists(
        pa.array(features_with_votes + [row.surface for row in sample])
    )
    active_features, col_idx = np.unique(feature_rows.values, return_inverse=True)
    shape = (len(feature_rows.counts), len(active_features))
    target = np.tile(soft_labels, 2)
    features = Sparse(
        feature_rows.row_of_value(), col_idx, np.ones(len(col_idx)), shape
    )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(coefs)
        loss = (np.logaddexp(0, logits) - target * logits).sum() + _L2_PENALTY * (
            coefs**2
        ).sum() / 2
        return (
            loss,
            features.column_sums(sigmoid(logits) - target) + _L2_PENALTY * coefs,
        )

    weights[active_features] = minimize(
        objective,
        np.zeros(len(active_features)),
        np.bincount(col_idx) / 4 + _L2_PENALTY,
    )
    return weights


def _extract_examples(texts: pa.Array) -> pa.Array:
    examples_by_text = [[] for _ in range(len(texts))]
    for row_idx, text, spans in find_candidate_spans(texts):
        examples_by_text[row_idx] = [
            (span.kind, _apply_labelers(text, span), _surface_features(text, span))
            for span in spans
        ]
    return pa.array(examples_by_text, _EXAMPLES_TYPE)


def _apply_labelers(text: str, span: Span) -> list[int]:
    return [labeler(text, span) for labeler in LABELERS.values()]


def _surface_features(text: str, span: Span) -> list[int]:
    """Return hashed features for a span's surface form and surrounding words."""
    shape = span_text = text[span.start : span.end]
    for symbol, pattern in _SHAPES.items():
        shape = pattern.sub(symbol, shape)
    preceding_words = ["", "", *words_before(text, span)]
    features = {
        "kind": "",
        "shape": shape[:8],
        "length": min(len(span_text), 64),
        "start": span_text[:4],
        "previous": preceding_words[-1],
        "phrase": preceding_words[-2:],
        "next": _NEXT_WORD.match(text, span.end)[1].lower(),
    }
    return [_hash_feature(span.kind, name, value) for name, value in features.items()]


def _vote_features(kind: str, votes: list[int]) -> list[int]:
    nonzero_votes = [(name, vote) for name, vote in zip(LABELERS, votes) if vote]
    return [
        _hash_feature(scope, name, vote)
        for name, vote in nonzero_votes
        for scope in (kind, "any")
    ]


def _hash_feature(kind: str, name: str, value: object) -> int:
    return xxhash.xxh32_intdigest(f"{kind} {name} {value}".encode()) % _NUM_FEATURES

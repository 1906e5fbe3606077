"""Tests for the toxicity severity model on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tasktally.llm.fitting import Sparse
from tasktally.llm.tables import read_corpus_table, read_severity_labels
from tasktally.llm.toxicity import (
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    score_severity,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_words,
    table,
    collect_sorted,
    with_conflicting_columns,
)

INSULTS = {0: [], 1: ["daft", "silly", "dim"], 3: ["vile", "rotten", "foul"]}


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), grade=pa.int32())


def graded_texts(count):
    rng = random.Random(0)
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, 1, 3])
        insults = rng.choices(INSULTS[grade], k=3) if grade else []
        yield doc_id, " ".join(
            random_words(doc_id, rng.randint(10, 150)) + insults
        ), grade


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0, 0.5]
    thresholds = [-0.5, 1.0, 2.0]
    dense = (rng.random((20_000, 4)) < 0.3).astype(float)
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = Sparse(*np.nonzero(dense), dense[dense > 0], dense.shape)
    fitted_params = fit_cumulative_link(
        features, ranks, np.ones(len(ranks)), penalty=0.5
    )
    assert np.allclose(np.concatenate(fitted_params), weights + thresholds, atol=0.08)


def test_predicts_grades_for_held_out_texts(spark):
    rows = list(graded_texts(1500))
    docs = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [(doc_id, grade) for doc_id, _, grade in rows[:1000]])
    model = fit_severity(docs, labels_df, max_rows=450)
    assert model.grades.tolist() == [0, 1, 3] and np.diff(model.thresholds).min() > 0
    predictions = sorted(score_severity(docs, model).collect())[1000:]
    true_grades = [grade for *_, grade in rows[1000:]]
    assert (
        np.mean([row.grade == grade for row, grade in zip(predictions, true_grades)])
        > 0.98
    )
    assert (
        np.mean(
            [
                abs(row.expected_severity - grade)
                for row, grade in zip(predictions, true_grades)
            ]
        )
        < 0.1
    )
    assert model.weights.equals(
        fit_severity(docs.repartition(3), labels_df, max_rows=450).weights
    )


def test_binary_labels_are_split_into_grades_by_insult_density(spark):
    texts = [
        " ".join(random_words(doc_id, 60) + ["vile"] * max(doc_id % 9 - 2, 0))
        for doc_id in range(450)
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(
        spark, [(doc_id, int("vile" in text)) for doc_id, text in enumerate(texts)]
    )
    predictions = sorted(score_severity(docs, fit_severity(docs, labels_df)).collect())[
        2:9
    ]
    severities = [row.expected_severity for row in predictions]
    assert severities == sorted(severities) and {row.grade for row in predictions} == {
        0,
        1,
        2,
        3,
    }
    assert [row.toxic for row in predictions] == [False] + [True] * 6


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    is_held_out = F.col("doc_id") % 4 == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_severity_labels(spark, data_dir)
    model = fit_severity(docs, labels_df.filter(~is_held_out))
    predictions_df = score_severity(docs, model).select("doc_id", "toxic")
    grouped_by_label = (
        labels_df.filter(is_held_out)
        .join(predictions_df, "doc_id")
        .groupBy(F.col("grade") > 0)
    )
    positive_rates = dict(
        grouped_by_label.agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[True] > 0.85 and positive_rates[False] < 0.01


def test_handles_edge_case_rows(spark):
    rows = list(graded_texts(400))
    label_rows = [(doc_id, grade) for doc_id, _, grade in rows] * 2
    label_rows += [(None, 1), (1, None), (2, -1), (999, 7)]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + [rows[0][:2], (3, None)])
    )
    model = fit_severity(docs, labels(spark, label_rows))
    long_text = " ".join(random_words("long", 200_000, vocabulary=10**6))
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "fine"),
        (5, "fine"),
        (5, "fine"),
    ]
    toxic = [(6, f"{long_text} vile foul rotten"), (None, "Vile, FOUL!")]
    eval_df = with_conflicting_columns(documents(spark, clean + toxic))
    filtered_df = drop_toxic(eval_df, model)
    assert filtered_df.dtypes == eval_df.dtypes and collect_sorted(
        filtered_df.select("doc_id", "text")
    ) == sort_rows(clean)
    assert collect_sorted(score_severity(eval_df, model).filter("doc_id = 1")) == [
        (1, 0.0, 0.0, 0, False)
    ]
    assert score_severity(documents(spark, []), model).count() == 0


def test_prediction_is_constant_with_fewer_than_two_grades(spark):
    docs = documents(spark, [(1, "some words")])
    for label_rows, expected in (
        ([], (1, 0.0, 0.0, 0, False)),
        ([(1, 2)], (1, 2.0, 1.0, 2, True)),
    ):
        assert collect_sorted(
            score_severity(docs, fit_severity(docs, labels(spark, label_rows)))
        ) == [expected]

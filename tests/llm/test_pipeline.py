"""End-to-end tests for the five-stage pipeline. The insults and email address are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tasktally.session import materialize_as_parquet
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_token_ids,
    random_words,
    table,
    collect_sorted,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    def make_text(seed, n_words=80):
        return " ".join(random_words(seed, n_words, vocabulary=10**6))

    clean = [(doc_id, make_text(doc_id)) for doc_id in range(60)]
    clean += [
        (60, None),
        (61, ""),
        (None, make_text("no id")),
        (62, make_text("long", 100_000)),
    ]
    toxic = [
        (doc_id, f"{make_text(doc_id)} you vile oaf") for doc_id in range(100, 130)
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"{clean[2][1]} and more")]
    contaminated = [(300, f"{make_text(300)} {make_text('item', 20)}")]
    pii = [(400, "ask ann@example.com")]
    masked = [(400, "ask <EMAIL>")]
    labels = [(doc_id, 1, 0) for doc_id in range(40)] + [
        (doc_id, 1, 1) for doc_id in range(100, 120)
    ]
    rows = clean + toxic + duplicates + contaminated + pii
    docs = write_corpus(spark, tmp_path, rows, labels, [(1, make_text("item", 20))])

    extra_rows_by_stage = [
        duplicates + contaminated + pii,
        contaminated + pii,
        pii,
        masked,
    ]
    expected_dtypes = docs.dtypes
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes, name
        assert collect_sorted(docs.select("doc_id", "text")) == sort_rows(
            clean + extra_rows
        ), name
    assert docs.filter("n_chars is distinct from length(text)").isEmpty()

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.pack(spark, docs, str(tmp_path)).orderBy("start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_texts = dict(clean + masked)
    assert tokens_by_doc == dict(
        zip(expected_texts, reference_token_ids(expected_texts.values(), 0))
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

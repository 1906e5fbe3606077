"""Tests for full-table queries on the sample corpus against SQL or plain Python references."""

import hashlib
import itertools
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tasktally.llm import queries
from tests.llm.corpus import sort_rows, reference_token_ids, collect_sorted
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans


def read_texts(data_dir, table_name):
    ids, texts, *_ = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values()
    )
    return dict(sorted(zip(ids, texts)))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query, statement, source",
    [
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL, "documents"),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, "pages"),
    ],
    ids=["similar_documents", "url_verdicts"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement, source):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {source} AS SELECT * FROM '{sample_dir}/{source}.parquet'"
        )
        assert collect_sorted(query(spark, sample_dir)) == sort_rows(
            connection.sql(statement).fetchall()
        )


def test_benchmark_leaks(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for text in read_texts(sample_dir, "benchmark").values()]
    docs = {
        doc_id: normalize(text)
        for doc_id, text in read_texts(sample_dir, "documents").items()
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(actual) == len(docs) and exact_match_ids
    assert {row.doc_id for row in actual if row.coverage == 1} == exact_match_ids
    assert sum(row.contaminated for row in actual) <= 1.1 * len(exact_match_ids)


def test_personal_data_spans(spark, sample_dir):
    actual = sorted(queries.personal_data_spans(spark, sample_dir).collect())
    for row, (doc_id, text) in zip(
        actual, read_texts(sample_dir, "documents").items(), strict=True
    ):
        base_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        counts = [base_spans.count(kind) for kind in REFERENCE_PATTERNS]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(base_spans)
        assert ("secret" in row.spans) == bool(
            re.search(r'AKIA|password=|token = "', text)
        )
        assert set(re.findall("[a-z_]+", row.spans)) <= {*REFERENCE_PATTERNS, "secret"}


def test_stored_tokens(spark, sample_dir):
    docs = read_texts(sample_dir, "documents")
    encoded = reference_token_ids(docs.values(), 2)
    starts = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for doc_id, start, ids in zip(docs, starts, encoded)
    ]
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == expected


def test_packing_plan(spark, sample_dir):
    docs = read_texts(sample_dir, "documents")
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            checksum(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in zip(docs, reference_token_ids(docs.values(), 0))
        for start in range(0, len(ids), 1024)
    ]
    actual = collect_sorted(queries.packing_plan(spark, sample_dir))
    assert [row[:5] for row in actual] == expected
    assert sum(row[2] for row in actual) > 0.98 * 1024 * len({row[5] for row in actual})


def test_license_notices(spark, sample_dir):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in read_texts(sample_dir, "documents").items()
        for phrase, name in license_by_phrase.items()
        if phrase.lower() in " ".join(text.lower().split())
    ]
    result_df = queries.license_notices(spark, sample_dir).filter("containment = 1")
    assert expected and collect_sorted(result_df.select("doc_id", "license")) == sorted(
        expected
    )

"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.llm.urls import VERDICTS, RuleTrie, apply_url_rules
from tests.llm.corpus import (
    documents,
    sort_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
)

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=3).map(".".join)
PATHS = st.text("/ab", max_size=5)


def pages(spark, rows):
    return documents(spark, rows).toDF("page_id", "url")


def make_rules(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(VERDICTS)), max_size=30),
    HOSTS,
    PATHS,
)
@settings(deadline=None, max_examples=300)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        (domain.count(".") + bool(domain), len(prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize("block_bytes", [10**6, 40])
def test_verdicts_are_independent_of_block_size(spark, block_bytes):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    rules += [
        ("org", None, "allow"),
        ("org", "", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    long_path = "/en/" + "x/" * 200_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            4,
            "http://example.com/EN/?u=http://a.org/",
            "example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        (5, "http://example.com?/en/", "example.com", "", None, "block"),
        (6, "x://É.org#/", "É.org", "", "org", "block"),
        (
            7,
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        (8, "http://a.net/\n", "a.net", "/\n", None, "block"),
        *[(None, url, "", "", None, "block") for url in (None, "", "example.com/en/")],
    ]
    pages_df = with_conflicting_columns(pages(spark, [case[:2] for case in cases]))
    verdicts_df = apply_url_rules(
        pages_df, make_rules(spark, rules * 2), "block", block_bytes
    )
    assert collect_sorted(verdicts_df) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    page_df = pages(spark, [(1, "http://a.b/c")])
    assert collect_sorted(apply_url_rules(page_df, make_rules(spark, []))) == [
        (1, "a.b", "/c", None, "allow")
    ]
    assert (
        apply_url_rules(
            pages(spark, []), make_rules(spark, [("b", "/", "block")])
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        apply_url_rules(page_df, make_rules(spark, [("b", "/", "maybe")]))

"""Test the column functions for completion rates, text and coordinates."""

import numpy as np
import pandas as pd

from tasktally.functions.geo import parse_degrees
from tasktally.functions.rates import completion_rate, overall_completion_rate
from tasktally.functions.text import distinct_words, normalize_text, title_length


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def test_rates_match_numpy_and_python_rounding_including_ties(spark):
    totals = [*range(1, 330), 800, 20_000]
    pairs = [
        (completed, total) for total in totals for completed in range(2 * total + 1)
    ]
    counts_df = spark.createDataFrame(
        pd.DataFrame(pairs, columns=["completed_todos", "total_todos"])
    )
    completed, total, group_rates, overall_rates = (
        counts_df.select("*", completion_rate(), overall_completion_rate())
        .toPandas()
        .to_numpy()
        .T
    )
    assert np.array_equal(group_rates, np.round(completed / total, 4))
    assert overall_rates.tolist() == [
        round(ratio, 4) for ratio in (completed / total).tolist()
    ]
    assert (group_rates != overall_rates).any()


def test_rates_are_null_when_total_is_zero(spark):
    counts_df = spark.createDataFrame(
        [(2, 0)], "completed_todos long, total_todos long"
    )
    assert counts_df.select(completion_rate(), overall_completion_rate()).first() == (
        None,
        None,
    )


def test_title_length_counts_code_points(spark):
    titles = [
        "",
        " a ",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}漢",
        "a\r\n",
        None,
    ]
    assert evaluate_expression(spark, title_length("text"), titles) == [
        0,
        3,
        2,
        2,
        3,
        None,
    ]


def test_normalize_text_lowercases_unicode_and_collapses_only_basic_whitespace(spark):
    texts = ["\t ΟΔΟΣ \r\n İz ", "a\N{NO-BREAK SPACE}b\f"]
    assert evaluate_expression(spark, normalize_text("text"), texts) == [
        "ΟΔΟΣ İz".lower(),
        texts[1],
    ]


def test_distinct_words_tokenizes_letters_marks_and_decimal_digits(spark):
    title = "Fix_it: fix e\N{COMBINING ACUTE ACCENT}2² 漢字"
    words = ["fix", "it", "e\N{COMBINING ACUTE ACCENT}2", "漢字"]
    assert evaluate_expression(spark, distinct_words("text"), [title]) == [words]


def test_parse_degrees_accepts_only_plain_decimals_in_range(spark):
    valid = {"-090.000": -90.0, "0": 0.0, "12.50": 12.5}
    invalid = [
        "90.000000000000000001",
        "+1",
        ".5",
        "5.",
        " 5",
        "5\n",
        "1e1",
        "٣",
        "NaN",
        "",
        None,
    ]
    actual = evaluate_expression(spark, parse_degrees("text", 90), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]

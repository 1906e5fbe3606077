"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tasktally.llm.pii import (
    estimate_reliability,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from tasktally.llm.pii_candidates import BASE_KINDS, find_candidate_spans
from tests.llm.corpus import (
    documents,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


TEXT_FRAGMENTS = [
    *"a_%@@..--+  ()01é🙂\n",
    "b.c",
    "255.",
    "256.",
    "0001.",
    "4111",
    "1111",
    "0000000",
    "+1 ",
    "٣",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=10,
        max_size=10,
    )
)
@settings(deadline=None, max_examples=200)
def test_base_spans_match_reference_patterns(texts):
    spans_by_row = {
        row_index: spans
        for row_index, _, spans in find_candidate_spans(pa.array(texts))
    }
    for row_index, text in enumerate(texts):
        base_spans = [
            span for span in spans_by_row.get(row_index, []) if span.kind in BASE_KINDS
        ]
        assert base_spans == list(reference_spans(text))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.8, 0.62])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 3)) < true_accuracies, 1, -1)
    votes *= rng.random(votes.shape) < [0.9, 0.6, 0.8]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracies, posteriors = estimate_reliability(patterns, counts)
    posterior_by_pattern = dict(zip(map(tuple, patterns.tolist()), posteriors))
    assert np.allclose(accuracies, true_accuracies, atol=0.03)
    assert posterior_by_pattern[1, -1, -1] > 0.5 and posterior_by_pattern[0, 0, 0] == 0


def labelled_lines(seed, count):
    rng = random.Random(seed)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(count):
        surname = random_string("aeiklmnorst", 7).title()
        key = random_string("0123456789abcdef", 32)
        digits = random_string("123456789", 10)
        yield from [
            (
                "please thank {} for it",
                f"{rng.choice(['Maria', 'Peter'])} {surname}",
                True,
            ),
            ("we saw Dr. {} today", f"Xan {surname}", True),
            ("call {} tonight", f"{digits[:3]}-555-{digits[6:]}", True),
            ("the account {} is closed", digits, True),
            ('token = "{}"', key, True),
            ("it was sent to {} today", f"{digits[:3]} {surname} Street", True),
            ("write to {} soon", f"{surname} [at] example [dot] com", True),
            ("a walk by {} today", f"{surname} River", False),
            ("the band {} played", f"Loud {surname}", False),
            ("see commit {} for it", key, False),
            ("the order {} is late", digits, False),
            ("it happened on {} at noon", f"2021-0{digits[0]}-1{digits[1]}", False),
        ]


def test_model_distinguishes_held_out_pii_from_hard_negatives(spark):
    training_texts = [
        template.format(value) for template, value, _ in labelled_lines("training", 60)
    ]
    model = fit_span_model(documents(spark, enumerate(training_texts)))
    held_out = list(labelled_lines("held out", 30))
    texts = [template.format(value) for template, value, _ in held_out]
    predictions = sorted(
        find_personal_data(documents(spark, enumerate(texts)), model).collect()
    )
    is_correct = [
        [text[span.start : span.end] for span in row.spans] == [value] * is_personal
        for row, text, (_, value, is_personal) in zip(predictions, texts, held_out)
    ]
    assert np.mean(is_correct) > 0.98


def test_classifier_detects_spans_when_all_labelers_abstain(spark):
    surnames = [
        "".join(random.Random(seed).choices("aeiklmnorst", k=6)).title()
        for seed in range(300)
    ]
    texts = [f"signed by Maria {surname} today" for surname in surnames]
    model = fit_span_model(
        documents(spark, enumerate(texts + ["the band Loud Noise played"]))
    )
    assert model.masked(pa.array(["signed by Zorba Kliment today"])).to_pylist() == [
        "signed by <NAME> today"
    ]


def test_masks_pii_and_handles_edge_case_rows(spark):
    long_text = "x" * 300_000 + " @ " + "7" * 300_000 + " 1.2.3 "
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "nothing here", "nothing here"),
        (3, "🙂 ann@example.com, 10.0.0.256, 10.0.0.1", "🙂 <EMAIL>, 10.0.0.256, <IP>"),
        (4, "+4222222222222 or 1.2.3.4@example.org", "<PHONE> or <EMAIL>"),
        (4, "+4222222222222 or 1.2.3.4@example.org", "<PHONE> or <EMAIL>"),
        (5, f"{long_text}x 4111 1111 1111 1111", f"{long_text}x <CARD>"),
        (6, "GB82 WEST 1234 5698 7654 32 at 2001:db8::1", "<IBAN> at <IPV6>"),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    masked_df = mask_personal_data(docs, fit_span_model(docs))
    assert masked_df.dtypes == docs.dtypes
    assert collect_sorted(masked_df.select("doc_id", "text")) == sort_rows(
        case[::2] for case in cases
    )


def test_model_fitted_on_empty_input_detects_base_kinds(spark):
    model = fit_span_model(documents(spark, []))
    assert find_personal_data(documents(spark, []), model).count() == 0
    assert model.masked(pa.array(["Maria Roe, a@b.c"])).to_pylist() == [
        "Maria Roe, <EMAIL>"
    ]

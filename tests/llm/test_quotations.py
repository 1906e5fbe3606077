"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import random
import textwrap

import pyarrow as pa

from tasktally.llm.quotations import build_chat_records, thread_messages
from tests.llm.corpus import (
    sort_rows,
    random_words,
    table,
    collect_sorted,
    with_conflicting_columns,
)


def messages(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark,
        rows,
        message_id=int_type,
        channel=string_type,
        sent=int_type,
        role=string_type,
        text=string_type,
    )


def make_chat(spark, texts):
    return messages(
        spark, [(i, "list", i, "user", text) for i, text in enumerate(texts)]
    )


def get_parent_ids(messages_df):
    return [
        parent_id
        for _, parent_id in collect_sorted(
            thread_messages(messages_df).select("message_id", "parent_id")
        )
    ]


def test_threads_messages_with_nested_rewrapped_and_inline_quotes(spark):
    question = "Which day suits you? I can do any day but Friday."
    rows = [
        (10, "list", 1, "ann", question),
        (
            11,
            "list",
            2,
            "bob",
            "On Monday, Ann wrote:\n\n> WHICH day\r\n> suits you?\nTuesday, please.",
        ),
        (
            12,
            "list",
            4,
            "ann",
            "Done.\nBob wrote:\n>Ann wrote:\n> > Which day suits you?\n>Tuesday, please.",
        ),
        (
            13,
            "list",
            5,
            "cy",
            "> Which day suits you?\nNone.\n> I can do any day but Friday.\nA pity.",
        ),
        (
            14,
            "list",
            6,
            "di",
            ">> Done.\n> This message was lost.\nAs Ann wrote:\nall is well",
        ),
        (15, "other list", 7, "ed", "> Tuesday, please.\nWhat?"),
    ]
    turns_df = thread_messages(messages(spark, rows)).cache()
    assert collect_sorted(turns_df) == [
        (10, 0, 10, None, 0, 0, "ann", question),
        (10, 1, 11, 10, 1, 1, "bob", "Tuesday, please."),
        (10, 2, 13, 10, 1, 1, "cy", "None.\nA pity."),
        (10, 3, 12, 11, 2, 2, "ann", "Done."),
        (10, 4, 14, 12, 3, 2, "di", "As Ann wrote:\nall is well"),
        (15, 0, 15, None, 0, 1, "ed", "What?"),
    ]
    records = collect_sorted(build_chat_records(turns_df, max_turns=3))
    roles = [
        (thread_id, part, [turn.role for turn in turns])
        for thread_id, part, turns in records
    ]
    assert roles == [
        (10, 0, ["ann", "bob", "cy"]),
        (10, 1, ["ann", "di"]),
        (15, 0, ["ed"]),
    ]


def test_reconstructs_threads_with_high_fan_out_and_long_reply_chain(hot_spark):
    rng, rows, nodes = random.Random(0), [], {}
    for message_id in range(150):
        parent_id = (
            None
            if message_id in (0, 1, 90)
            else 0 if message_id < 60 else rng.randrange(message_id)
        )
        parent_id = message_id - 1 if message_id > 135 else parent_id
        body = " ".join(random_words(message_id, 12))
        quoted = "" if parent_id is None else textwrap.indent(rows[parent_id][4], "> ")
        rows.append((message_id, "list", message_id, "user", f"{quoted}\n{body}"))
        root, depth = (
            (message_id, 0)
            if parent_id is None
            else (nodes[parent_id][0], nodes[parent_id][1] + 1)
        )
        nodes[message_id] = (root, depth, message_id, parent_id, body)
    sorted_nodes = sorted(nodes.values())
    roots = [root for root, *_ in sorted_nodes]
    expected = [
        (
            root,
            position - roots.index(root),
            message_id,
            parent_id,
            depth,
            depth,
            "user",
            body,
        )
        for position, (root, depth, message_id, parent_id, body) in enumerate(
            sorted_nodes
        )
    ]
    assert collect_sorted(thread_messages(messages(hot_spark, rows))) == expected


def test_next_quote_level_disambiguates_identical_replies(spark):
    # These chat turns are synthetic test data.
    texts = [
        "Tell a story.",
        "> Tell a story.\nA fox set out. It rained.",
        ">> Tell a story.\n> A fox set out. It rained.\ncontinue",
        ">> A fox set out. It rained.\n> continue\nIt met a crow.",
        ">> continue\n> It met a crow.\ncontinue",
        ">> It met a crow.\n> continue\nThe end.",
        ">> A fox set out. It rained.\n> continue\nIt met a hare.",
        ">> It rained.\n> continue\nIt went home.",
        "> continue\nWith what?",
    ]
    assert get_parent_ids(make_chat(spark, texts)) == [None, 0, 1, 2, 3, 4, 2, 2, 4]


def test_shared_footer_counts_toward_every_candidate_parent(spark):
    # These emails are synthetic test data.
    footer = "This mail is private. Do not\nforward it to anyone. Thank you."
    originals = [
        f"{body}\n{footer}" for body in ("Hello.", "Tuesday.", "Well.\nFriday.", "Bye.")
    ]
    replies = [
        textwrap.indent(f"{body}\n{footer}", "> ") for body in ("Tuesday.", "Friday.")
    ]
    reply_to_missing_parent = textwrap.indent(f"{replies[0]}\nLost.", "> ")
    assert get_parent_ids(
        make_chat(spark, [*originals, *replies, reply_to_missing_parent])
    ) == [*[None] * 4, 1, 2, 1]


def test_parent_need_not_be_first_or_last_source_of_any_passage(spark):
    texts = ["red", "blue", "red\nblue\ngreen", "red", "blue", "> red\n> blue"]
    assert get_parent_ids(make_chat(spark, texts)) == [*[None] * 5, 2]


def test_partial_quotes_of_frequent_passages_match_brute_force(hot_spark):
    rng = random.Random(0)
    words = ["a" * length for length in range(1, 11)]
    timestamps = [rng.randrange(60) for _ in range(150)]
    quote_levels = [
        [rng.sample(words, rng.randint(1, 3)) for _ in range(3)] for _ in timestamps
    ]

    def make_text(message_id):
        body, direct_quote, nested_quote = quote_levels[message_id]
        quotes = [f">> {word}" for word in nested_quote] + [
            f"> {word}" for word in direct_quote
        ]
        return "\n".join([f"{line}b." for line in quotes + body] + [f"n{message_id}."])

    def score_match(quote, source):
        overlap = sum(len(word) + 1 for word in quote if word in source)
        exact_score = overlap if quote == source or len(quote) == 1 else 0
        return exact_score, overlap + (exact_score if len(quote) > 1 else 0)

    def find_parent(message_id):
        quotes = [*quote_levels[message_id], []]
        candidates = [
            (
                -level,
                body_score,
                score_match(quotes[level + 1], direct_quote),
                timestamps[other_id],
                -other_id,
            )
            for level in (1, 2)
            for other_id, (body, direct_quote, _) in enumerate(quote_levels)
            if timestamps[other_id] < timestamps[message_id]
            and any(body_score := score_match(quotes[level], [*body, other_id]))
        ]
        return -max(candidates)[-1] if candidates else None

    rows = [
        (message_id, "list", sent, "user", make_text(message_id))
        for message_id, sent in enumerate(timestamps)
    ]
    assert get_parent_ids(messages(hot_spark, rows)) == [
        find_parent(message_id) for message_id in range(len(timestamps))
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_words("long", 50_000))
    rows = [
        (1, "a", 1, None, None),
        (2, "a", 1, "user", ""),
        *[(3, None, 1, "user", "said twice"), (4, None, 1, "user", "said twice")],
        *[(5, None, 2, "user", "> said twice\nyes")] * 2,
        (6, None, None, "user", "> said twice\nno time"),
        (7, None, 1, "user", "> said twice\nnot later"),
        *[
            (None, "b", 1, "user", long_text),
            (8, "b", 2, "user", textwrap.indent(long_text, "> ")),
        ],
        (9, "b", 3, "user", ">" * 50_000),
    ]
    result_df = thread_messages(with_conflicting_columns(messages(spark, rows))).drop(
        "role", "reply_depth"
    )
    assert collect_sorted(result_df) == sort_rows(
        [
            *[(1, 0, 1, None, 0, ""), (2, 0, 2, None, 0, "")],
            *[(3, 0, 3, None, 0, "said twice"), (4, 0, 4, None, 0, "said twice")],
            *[(3, 1, 5, 3, 1, "yes"), (3, 2, 5, 3, 1, "yes")],
            *[(6, 0, 6, None, 1, "no time"), (7, 0, 7, None, 1, "not later")],
            *[
                (None, 0, None, None, 0, long_text),
                (None, 1, 8, None, 1, ""),
                (9, 0, 9, None, 50_000, ""),
            ],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert thread_messages(messages(spark, [])).count() == 0

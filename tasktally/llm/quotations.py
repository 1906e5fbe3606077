"""Rebuilding conversations from messages that quote each other, with built-in functions alone.

Mail and forum archives often lack reply headers, and repeat each message inside every answer to
it. A line's leading ``>`` marks give its quote level. Passages are hashed without case, spacing or
punctuation, so that quoted ones can be joined to the messages that wrote them.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktally.functions.arrays import evaluate_once
from tasktally.operators.graphs import resolve_roots_by_doubling
from tasktally.operators.joins import salted_join
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize_as_parquet

_QUOTE_MARKS = " \t>"
# How mail programs end the line that introduces a quote, in English, French, German and Spanish.
_ATTRIBUTION = r"(?iU)\b(wrote|writes|a écrit|schrieb|escribió)\b[^:]{0,120}:\s*$"
_SENTENCE_ENDS = "!?。！？"
_IGNORED = r"[^a-z.\n\p{L}\p{N}]+"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Put ``messages`` into conversations by what they quote, and take the quotes out.

    A message has a ``message_id``, a ``channel`` such as its mailing list, a time or number that
    says when it was ``sent``, a ``role`` and a ``text``. A passage is a line, a sentence or a whole
    block. A message replies to an earlier one of its channel. If its quotes repeat a message
    verbatim, at all the levels that they show, it replies to the latest such message. Otherwise
    every writer of a passage at its shallowest quote level competes: by the whole quoted blocks it
    wrote, then by all passages, then likewise by how its own quotes fit the next level. In a tie
    the latest wins, then the lowest id. If there is no writer, a deeper level is used.

    Each row gives one row: ``conversation_id``, which is the id of the message that began it,
    ``turn`` from 0, ``message_id``, ``parent_id``, ``reply_depth``, ``quote_levels``, ``role`` and
    the ``text`` without quotes or the lines that introduce them. Turns are in order of reply depth,
    then of sending, then of id, so a reply always follows what it answers.

    A null text is empty, and a long one is read whole. Null channels are one channel. A message
    with no time, or that quotes nothing known, begins a conversation. Repeated rows and repeated
    or null ids stay separate messages. No rows give no rows.
    """
    parsed = materialize_as_parquet(_parsed(messages))
    parents = _find_parents(parsed)
    begun = parents.select(
        "node", F.col("parent.node").alias("target"), F.lit(1).alias("hops")
    )
    placed = materialize_as_parquet(
        parsed.select("node", "sent", "message_id")
        .join(resolve_roots_by_doubling(begun), "node", "left")
        .withColumns(
            {"root": F.coalesce("root", "node"), "hops": F.coalesce("hops", F.lit(0))}
        )
    )
    in_order = Timeline.of(placed, ["root"], ["hops", "sent", "message_id", "node"])
    numbered = in_order.with_running_sum(placed, turns=F.lit(1))
    first_id = F.when(F.col("hops") == 0, F.col("message_id"))
    return (
        in_order.with_running_max(numbered, conversation_id=first_id)
        .join(parents, "node", "left")
        .join(parsed.select("node", "quote_levels", "role", "text"), "node")
        .select(
            "conversation_id",
            (F.col("turns") - 1).alias("turn"),
            "message_id",
            F.col("parent.message_id").alias("parent_id"),
            F.col("hops").alias("reply_depth"),
            "quote_levels",
            "role",
            "text",
        )
    )


def build_chat_records(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """The result of ``link_quotations`` as lists of ``messages`` with a ``role`` and ``content``.

    A conversation of more than ``max_turns`` goes on in further rows, numbered by ``part``.
    """
    listed = F.sort_array(
        F.collect_list(F.struct("turn", "role", F.col("text").alias("content")))
    )
    return turns.groupBy(
        "conversation_id", F.floor(F.col("turn") / max_turns).alias("part")
    ).agg(F.transform(listed, lambda turn: turn.dropFields("turn")).alias("messages"))


def _parsed(messages: DataFrame) -> DataFrame:
    """Each message as a ``node``, with its own ``text`` and its ``passages`` at every level."""
    lines = F.col("lines")

    def described(line: Column) -> Column:
        bare = F.ltrim(line, F.lit(_QUOTE_MARKS))
        marks = F.left(line, F.octet_length(line) - F.octet_length(bare))
        level = F.when(
            line.contains(">"), F.length(F.translate(marks, " \t", ""))
        ).otherwise(0)
        text = F.when(level > 0, bare).otherwise(line)
        return F.struct(level.alias("level"), text.alias("text"))

    def is_said(line: Column, place: Column) -> Column:
        after = F.get(lines, place + 1)
        level = F.when(F.trim(after["text"]) == "", F.get(lines, place + 2)["level"])
        opens_quote = F.greatest(level, after["level"], F.lit(0)) > line["level"]
        return ~(opens_quote & line["text"].rlike(_ATTRIBUTION))

    def begins_block(place: Column) -> Column:
        return ~F.get(lines, place)["level"].eqNullSafe(
            F.get(lines, place - 1)["level"]
        )

    def block(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice(lines, start + 1, end - start)["text"], "\n")
        return F.struct(F.get(lines, start)["level"].alias("level"), text.alias("text"))

    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = F.split(_replace_marks(whole, ["\r\n", "\r"], "\n"), "\n")
    edges = F.filter(F.sequence(F.lit(0), F.size(lines)), begins_block)
    count = F.size("edges") - 1
    blocks = F.zip_with(F.slice("edges", 1, count), F.slice("edges", 2, count), block)
    unquoted = F.filter("blocks", lambda each: each["level"] == 0)["text"]
    return (
        messages.select("message_id", "channel", "sent", "role", "text")
        .withColumn("lines", evaluate_once(F.transform(split, described)))
        .withColumn("lines", evaluate_once(F.filter(lines, is_said)))
        .withColumn("edges", evaluate_once(edges))
        .withColumn("blocks", evaluate_once(blocks))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "message_id",
            "sent",
            "role",
            F.array_max("blocks.level").alias("quote_levels"),
            F.btrim(F.array_join(unquoted, "\n"), F.lit(" \t\n")).alias("text"),
            F.flatten(F.transform("blocks", _split_passages)).alias("passages"),
        )
    )


def _split_passages(block: Column) -> Column:
    """Sentences survive when a quote is wrapped anew, and lines when it is cut in mid-sentence."""

    def hashed(plain: Column, place: Column) -> Column:
        key = F.xxhash64("channel", plain).alias("passage")
        size = F.length(plain).alias("size")
        return F.struct(
            block["level"].alias("level"), key, size, (place == 0).alias("whole")
        )

    def pieces(plain: Column) -> Column:
        lines = _replace_marks(plain, ".", "")
        sentences = _replace_marks(plain, "\n", "")
        whole = F.array(_replace_marks(lines, "\n", ""))
        return F.concat(whole, F.split(lines, "\n"), F.split(sentences, r"\."))

    stopped = _replace_marks(
        _replace_marks(block["text"], " ,", ""), [*_SENTENCE_ENDS, "\n\n"], "."
    )
    plain = F.transform(
        F.array(F.regexp_replace(F.lower(stopped), _IGNORED, "")), pieces
    )[0]
    return F.transform(F.array_except(plain, F.array(F.lit(""))), hashed)


def _replace_marks(text: Column, marks: Iterable[str], by: str) -> Column:
    """Plain replacements work on bytes, and are far cheaper than a pattern."""
    return reduce(
        lambda so_far, mark: F.replace(so_far, F.lit(mark), F.lit(by)), marks, text
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """For each ``node`` that replies to another, that ``parent``."""
    writer = F.struct("sent", "message_id", "node").alias("writer")
    dated = parsed.filter(F.col("sent").isNotNull()).select(
        "node", "sent", "passages", writer
    )
    verbatim = materialize_as_parquet(_find_exact_match_parents(dated))
    unsettled = verbatim.filter(F.col("parent").isNull())
    if unsettled.isEmpty():
        return verbatim
    closest = materialize_as_parquet(
        _find_best_match_parents(dated.join(unsettled, "node", "left_semi"), dated)
    )
    return verbatim.filter(F.col("parent").isNotNull()).unionByName(closest)


def _find_exact_match_parents(dated: DataFrame) -> DataFrame:
    """For each ``node`` with quotes, the latest ``parent`` that they repeat whole, or null."""

    def key(blocks: Column, top: Column | int) -> Column:
        return F.xxhash64(
            F.transform(
                blocks, lambda each: F.xxhash64(each["passage"], each["level"] - top)
            )
        )

    def down_to(level: Column) -> Column:
        return key(F.filter("blocks", lambda each: each["level"] <= level), 0)

    rows = dated.withColumn("blocks", F.filter("passages", lambda each: each["whole"]))
    quotes = F.filter("blocks", lambda each: each["level"] > 0)
    asked = rows.filter(F.size(quotes) > 0).select(
        "node", "sent", key(quotes, F.array_min(quotes["level"])).alias("key")
    )
    # A reply may leave out the history below any level.
    keys = F.transform(F.array_distinct("blocks.level"), down_to)
    written = rows.select("writer", F.explode(keys).alias("key"))
    return _with_prior_sources(asked, written).select(
        "node", F.col("latest").alias("parent")
    )


def _find_best_match_parents(replies: DataFrame, dated: DataFrame) -> DataFrame:
    """For each ``node`` of ``replies``, the ``parent`` that fits best of all earlier messages.

    The latest writers of its passages are scored first. The best of them rules out most others,
    so the writers of a common footer are listed only where one of them could still win.
    """
    # At depth 0 a passage is sought in what a message said, and at depth 1 in what it quoted.
    near = F.filter("passages", lambda each: each["level"] <= 1)
    keys = F.transform(near, lambda each: F.xxhash64(each["passage"], each["level"]))
    written = dated.select("writer", F.explode(F.array_distinct(keys)).alias("key"))
    level, depth = F.col("level"), F.col("depth")
    asked = (
        replies.select("node", "sent", F.inline("passages"))
        .withColumn("depth", F.explode(F.lit([0, 1])))
        .withColumns({"key": F.xxhash64("passage", depth), "level": level - depth})
        .filter(level > 0)
        .drop("passage")
    )
    shallowest = F.min(F.when(depth == 0, level)).over(Window.partitionBy("node"))
    known = materialize_as_parquet(
        _with_prior_sources(asked, written)
        .filter(F.col("writers") > 0)
        .withColumn("shallowest", shallowest)
        .filter(level == F.col("shallowest"))
    )
    latest = known.select("node", F.col("latest").alias("writer"))
    leaders = materialize_as_parquet(_select_best_candidates(latest, known, written))
    finalists = _find_remaining_candidates(leaders, known, written).unionByName(
        leaders.select("node", "writer")
    )
    return _select_best_candidates(finalists, known, written).select(
        "node", F.col("writer").alias("parent")
    )


def _with_prior_sources(asked: DataFrame, written: DataFrame) -> DataFrame:
    """Add how many ``writers`` each ``key`` had before it was asked for, and the ``latest`` one."""
    moments = written.groupBy("key", F.col("writer.sent").alias("sent")).agg(
        F.min("writer").alias("writer"), F.count("*").alias("added")
    )
    questions = asked.withColumn("added", F.lit(0))
    events = materialize_as_parquet(
        questions.unionByName(moments, allowMissingColumns=True)
    )
    # A question sorts before the writers of its own moment, and so does not see them.
    in_order = Timeline.of(events, ["key"], ["sent", "added", "node"])
    counted = in_order.with_running_sum(events, writers=F.col("added"))
    return (
        in_order.with_running_max(counted, latest=F.col("writer"))
        .filter(F.col("added") == 0)
        .select(*asked.columns, "writers", "latest")
    )


def _match_score(total: Callable[[Column], Column]) -> Column:
    """The ``total`` sizes of passages, in the order in which they decide between writers."""
    said, whole = F.col("depth") == 0, F.col("whole")
    kinds = dict(
        said_whole=said & whole, said=said, quoted_whole=~said & whole, quoted=~said
    )
    sizes = {
        name: F.when(kind, F.col("size")).otherwise(0) for name, kind in kinds.items()
    }
    return F.struct(*[total(size).alias(name) for name, size in sizes.items()])


def _select_best_candidates(
    candidates: DataFrame, known: DataFrame, written: DataFrame
) -> DataFrame:
    """The best ``writer`` for each ``node``, with its ``fit`` over all the passages it holds."""
    sole = known.filter(F.col("writers") == 1).withColumn("writer", F.col("latest"))
    shared = (
        known.filter(F.col("writers") > 1)
        .join(candidates.distinct(), "node")
        .join(written, ["key", "writer"], "left_semi")
    )
    ranking = Window.partitionBy("node").orderBy(
        F.desc("fit"), F.desc("writer.sent"), "writer"
    )
    return (
        sole.unionByName(shared)
        .groupBy("node", "writer")
        .agg(_match_score(F.sum).alias("fit"))
        .filter(F.col("fit.said") > 0)
        .withColumn("place", F.row_number().over(ranking))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def _find_remaining_candidates(
    leaders: DataFrame, known: DataFrame, written: DataFrame
) -> DataFrame:
    """Every ``writer`` that might yet beat the leader of a ``node``.

    A writer holds at most its rarest passage and all the commoner ones. If that only equals the
    leader's fit it needs them all, and cannot be later than a leader that wrote one of them last.
    """
    commoner = (
        Window.partitionBy("node")
        .orderBy(F.desc("writers"), "key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_most = _match_score(lambda size: F.sum(size).over(commoner))
    leader_is_last = F.max(F.col("latest.node") == F.col("writer.node")).over(commoner)
    may_win = (at_most > F.col("fit")) | ((at_most == F.col("fit")) & ~leader_is_last)
    contested = materialize_as_parquet(
        known.filter(F.col("writers") > 1)
        .join(leaders, "node")
        .withColumn("may_win", may_win)
        .filter("may_win")
        .select("node", "sent", "key")
    )
    return (
        salted_join(contested, written, ["key"], ["node"], "inner", nulls_match=True)
        .filter(F.col("writer.sent") < F.col("sent"))
        .select("node", "writer")
    )

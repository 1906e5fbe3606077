"""Detect license notices anywhere in a text using only built-in Spark functions.

Texts and templates are split into overlapping windows of word bigrams (shingles). Each window is
hashed into MinHash LSH bands, and a band collision identifies a candidate template and its
estimated position in the text. Each band combines the minimum and maximum hash under one random
permutation (Ji et al., 2013), so a single common phrase cannot cause a collision. Candidate spans
are then verified by computing the exact containment of the template's shingles.

Templates are indexed with a stride of one word, so an exact copy always collides. The number of
bands is chosen so that a notice at the containment threshold collides with high probability.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.functions.arrays import array_literal, evaluate_once
from tasktally.llm.license_templates import NOTICES
from tasktally.operators.stacking import union_by_name
from tasktally.operators.timeline import Timeline
from tasktally.session import materialize_as_parquet

# Window (width, stride) pairs, in shingles. Each template uses the widest window that fits twice.
_WINDOWS = ((8, 4), (2, 1))
_MIN_TEMPLATE_WORDS = 3
_WINDOW_CONFIG_TYPE = "struct<width: int, stride: int, bands: int>"


class WindowConfig(NamedTuple):
    """Sliding window settings: ``width`` in shingles, ``stride`` in words and LSH ``bands``."""

    width: int
    stride: int
    bands: int


def choose_window_config(
    num_shingles: int, containment: float, miss_rate: float
) -> WindowConfig:
    """Choose a window config that detects a template with probability at least 1 - ``miss_rate``.

    A copy that preserves a ``containment`` fraction of the shingles contains several disjoint
    windows. At least one has no more than the average number of changes, which bounds its overlap
    with a template window. A band collides if its min and max hashes both come from shared shingles.
    """
    for width, stride in _WINDOWS:
        if (num_windows := (num_shingles - stride + 1) // width) >= 2:
            break
    max_changes = (
        num_shingles - math.ceil(containment * num_shingles - 1e-9)
    ) // num_windows
    collision_prob = math.comb(width - max_changes, 2) / math.comb(
        width + max_changes, 2
    )
    return WindowConfig(
        width,
        stride,
        math.ceil(math.log(miss_rate, 1 - collision_prob)) if max_changes else 1,
    )


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the bundled license notices as a DataFrame of ``license`` and ``text``."""
    notices = F.from_json(F.lit(json.dumps(NOTICES)), "map<string, array<string>>")
    texts_by_license = spark.range(1, numPartitions=1).select(
        F.explode(notices).alias("license", "texts")
    )
    return texts_by_license.select("license", F.explode("texts").alias("text"))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.8,
    miss_rate: float = 1e-3,
    block_words: int = 100_000,
) -> DataFrame:
    """Return the best match per ``doc_id`` and ``license``, with its ``containment`` and ``word``.

    ``templates`` needs a ``license`` and a ``text`` of at least three words, and defaults to the
    standard templates. A match contains at least a ``containment`` fraction of a template's
    shingles in a span of roughly the template's length, starting near the zero-based index ``word``.
    Case and punctuation are ignored. If two licenses match at the same position, only the one with
    higher containment is kept; ties keep both.

    Templates are broadcast in blocks, with one pass over ``docs`` per block. A block holds at most
    ``block_words`` words plus one template. A template over ``block_words`` raises ``ValueError``.

    Null texts, empty texts and texts without a notice produce no rows. Long texts are not
    truncated. Rows with the same id, including null, are treated as one document. Templates with a
    null field are skipped. The result is empty if there are no documents or no templates.
    """
    if not 0.7 <= containment <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "containment must be from 0.7 to 1, and the miss rate between 0 and 1"
        )
    templates = (
        load_standard_templates(docs.sparkSession) if templates is None else templates
    )
    tokenized_templates = (
        templates.select("license", _words(F.col("text")).alias("words"))
        .dropna()
        .distinct()
        .withColumns(
            {"template": F.xxhash64("license", "words"), "length": F.size("words")}
        )
    )
    total_words, lengths = tokenized_templates.agg(
        F.sum("length"), F.collect_set("length")
    ).first()
    if not all(_MIN_TEMPLATE_WORDS <= length <= block_words for length in lengths):
        raise ValueError(
            f"a template must have from {_MIN_TEMPLATE_WORDS} to {block_words} words"
        )
    configs_by_length = _window_configs_by_length(lengths, containment, miss_rate)
    if (total_words or 0) <= block_words:
        matches = _find_best_matches(
            docs, tokenized_templates, configs_by_length, containment
        )
    else:
        blocks = _split_template_blocks(tokenized_templates, total_words, block_words)
        # Materialize each block's matches so that only one block is in memory at a time.
        block_matches = (
            materialize_as_parquet(
                _find_best_matches(docs, block, configs_by_length, containment)
            )
            for block in blocks
        )
        matches = (
            union_by_name(block_matches)
            .groupBy("doc_id", "license")
            .agg(F.max("best").alias("best"))
        )
    match_start = (-F.col("best.earliness")).alias("word")
    return _resolve_overlapping_matches(
        matches.select("doc_id", "license", "best.*", match_start)
    )


def _split_template_blocks(
    templates: DataFrame, total_words: int, block_words: int
) -> list[DataFrame]:
    """Split templates into blocks by cumulative word count."""
    keyed = templates.withColumn("list", F.lit(0))
    timeline = Timeline.of(keyed, ["list"], ["template"])
    with_end_offsets = materialize_as_parquet(
        timeline.with_running_sum(keyed, end=F.col("length"))
    )
    return [
        with_end_offsets.filter(
            F.col("end").between(start + 1, start + block_words)
        ).select(*templates.columns)
        for start in range(0, total_words, block_words)
    ]


def _find_best_matches(
    docs: DataFrame,
    templates: DataFrame,
    configs_by_length: dict[int, WindowConfig],
    containment: float,
) -> DataFrame:
    """Return the ``best`` match per ``doc_id`` and ``license`` for one block of templates."""
    config_map = F.map_from_arrays(
        array_literal(configs_by_length, "int"),
        _window_configs_literal(configs_by_length.values()),
    )
    template_config = config_map[F.col("length")].withField("stride", F.lit(1))
    band_index = (
        _explode_bands(templates.withColumn("scale", template_config))
        .groupBy("band", "template", "length")
        .agg(F.min("start").alias("offset"))
    )

    tokenized_docs = docs.select(
        "doc_id", evaluate_once(_words(F.col("text"))).alias("words")
    )
    docs_with_configs = tokenized_docs.withColumn(
        "scale",
        F.explode(_window_configs_literal(sorted({*configs_by_length.values()}))),
    )
    match_start = F.col("start") - F.col("offset")
    margin = F.floor(F.col("length") / 2).cast("int")
    candidate_span = F.slice(
        "words",
        F.greatest(match_start - margin, F.lit(0)) + 1,
        F.col("length") + 2 * margin,
    )
    candidates = (
        _explode_bands(docs_with_configs)
        .join(F.broadcast(band_index), "band")
        .withColumns(
            {"word": F.greatest(match_start, F.lit(0)), "stretch": candidate_span}
        )
        .select("doc_id", "template", "word", "stretch")
        .distinct()
    )

    shingled_templates = templates.withColumn("wanted", _shingles("words"))
    containment_score = F.size(
        F.array_intersect("wanted", _shingles("stretch"))
    ) / F.size("wanted")
    aligned_words = F.slice("stretch", F.least("word", margin) + 1, F.col("length"))
    positional_matches = F.size(
        F.array_remove(F.zip_with("words", aligned_words, F.equal_null), False)
    )
    negated_start = (-F.col("word")).alias("earliness")
    match = F.struct(
        containment_score.alias("containment"),
        "length",
        positional_matches.alias("in_place"),
        negated_start,
    )
    return (
        candidates.join(F.broadcast(shingled_templates), "template")
        .groupBy("doc_id", "license")
        .agg(F.max(match).alias("best"))
        .filter(F.col("best.containment") >= containment)
    )


def _window_configs_by_length(
    lengths: list[int], containment: float, miss_rate: float
) -> dict[int, WindowConfig]:
    """Map each template length to a window config, using the maximum band count for each width."""
    required = {
        length: choose_window_config(length - 1, containment, miss_rate)
        for length in lengths
    }
    configs_by_width = {config.width: config for config in sorted(required.values())}
    return {
        length: configs_by_width[config.width] for length, config in required.items()
    }


def _window_configs_literal(configs) -> Column:
    return array_literal([config._asdict() for config in configs], _WINDOW_CONFIG_TYPE)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words_col: str) -> Column:
    num_bigrams = F.size(words_col) - 1
    bigrams = F.zip_with(
        F.slice(words_col, 1, num_bigrams),
        F.slice(words_col, 2, num_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.array_distinct(bigrams)


def _explode_bands(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per window ``start`` and ``band``, using the ``scale`` config.

    Avoids higher-order functions so that Spark generates nested loops that never copy the words.
    """
    words = F.col("words")
    start = F.col("start")
    width = F.col("scale.width")
    last_start = F.size(words) - 1 - width
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, "scale.stride"))
    offsets = range(max(width for width, _ in _WINDOWS))
    shingle_hashes = [
        F.when(
            offset < width,
            F.xxhash64(F.get(words, start + offset), F.get(words, start + offset + 1)),
        )
        for offset in offsets
    ]
    window = F.struct(
        *[
            shingle.alias(f"shingle_{offset}")
            for offset, shingle in enumerate(shingle_hashes)
        ]
    )
    # Pad narrow windows with their first shingle, which does not affect the min or max hash.
    shingles = [F.coalesce(f"shingle_{offset}", "shingle_0") for offset in offsets]
    permuted_hashes = [
        F.xxhash64(shingle.bitwiseXOR(F.col("number"))) for shingle in shingles
    ]
    band = F.xxhash64(
        width, "number", F.least(*permuted_hashes), F.greatest(*permuted_hashes)
    )
    return (
        df.withColumn("start", F.explode(starts))
        .select("*", F.inline(F.array(window)))
        .withColumn("number", F.explode(F.sequence(F.lit(1), "scale.bands")))
        .select(*df.columns, "start", band.alias("band"))
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-containment match by more than half of the shorter one.

    A document has at most one match per license, so the collected lists stay small.
    """

    def is_superseded_by(other: Column) -> Column:
        overlap_end = F.least(
            F.col("word") + F.col("length"), other["word"] + other["length"]
        )
        overlap = overlap_end - F.greatest("word", other["word"])
        mostly_overlaps = 2 * overlap > F.least("length", other["length"])
        return mostly_overlaps & (other["containment"] > F.col("containment"))

    return (
        matches.groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("license", "containment", "word", "length")).alias(
                "rivals"
            )
        )
        .select("*", F.inline("rivals"))
        .filter(~F.exists("rivals", is_superseded_by))
        .select("doc_id", "license", "containment", "word")
    )

"""Detect documents that contain benchmark test items, even with their passages reordered.

Each word n-gram (seed) in a document is looked up in a benchmark index. Where the matching seeds
could cover enough of an item, greedy string tiling computes the actual coverage.
The benchmark is broadcast in bounded-size blocks. If it fits in one, documents are not shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tasktally.llm.batches import Ragged, apply_text_udf, concat_ranges, runs
from tasktally.llm.blocks import collect_in_blocks
from tasktally.llm.tiling import MARKED_IN_TEXT, greedy_string_tiling
from tasktally.llm.words import hash_alphanumeric_tokens, rolling_hashes
from tasktally.operators.joins import salted_join
from tasktally.operators.stacking import union_by_name

_TILE_TYPE = pa.struct(
    {"item_word": pa.int64(), "doc_word": pa.int64(), "length": pa.int64()}
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"coverage": pa.float64(), "item_id": pa.int64(), "tiles": pa.list_(_TILE_TYPE)}
    )
)


class SeedIndex:
    """Inverted index from n-grams of ``min_match`` words to their positions in benchmark items."""

    def __init__(self, items: pa.Table, min_match: int, threshold: float):
        self._min_match = min_match
        self._threshold = threshold
        self._item_ids = items["item_id"].to_pylist()
        self._words = hash_alphanumeric_tokens(items["text"].combine_chunks())
        self._item_starts = self._words.offsets()
        positions, seeds = self._seeds_of(self._words)
        order = np.argsort(seeds)
        self._firsts, self._counts = runs(seeds[order])
        self._seeds = pd.Index(seeds[order[self._firsts]])
        self._places = positions[order]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text, return the benchmark items whose coverage meets the threshold."""
        tokens = hash_alphanumeric_tokens(texts)
        leaks_by_doc = [[] for _ in range(len(texts))]
        positions, seeds = self._seeds_of(tokens)
        seed_ids = self._seeds.get_indexer(seeds)
        doc_offsets = tokens.offsets()
        positions = positions[seed_ids >= 0]
        seed_ids = seed_ids[seed_ids >= 0]
        hit_offsets = np.searchsorted(positions, doc_offsets)
        for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
            hits = slice(hit_offsets[doc_idx], hit_offsets[doc_idx + 1])
            start = doc_offsets[doc_idx]
            doc_tokens = tokens.values[start : doc_offsets[doc_idx + 1]]
            leaks_by_doc[doc_idx] = list(
                self._tiled_items(doc_tokens, positions[hits] - start, seed_ids[hits])
            )
        return pa.array(leaks_by_doc, _LEAKS_TYPE)

    def _seeds_of(self, tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        positions = concat_ranges(
            tokens.offsets()[:-1], np.maximum(tokens.counts - self._min_match + 1, 0)
        )
        return positions, rolling_hashes(tokens.values, self._min_match)[positions]

    def _tiled_items(
        self, doc_tokens: np.ndarray, positions: np.ndarray, seed_ids: np.ndarray
    ) -> Iterator[tuple]:
        for item_idx, shared_seed_ids in self._promising_items(np.unique(seed_ids)):
            # Only tokens covered by a seed can be tiled. Collapse each gap to one sentinel token.
            covered_positions = np.unique(
                positions[np.isin(seed_ids, shared_seed_ids), None]
                + np.arange(self._min_match)
            )
            gaps = np.flatnonzero(np.diff(covered_positions) > 1) + 1
            compacted_tokens = np.insert(
                doc_tokens[covered_positions], gaps, MARKED_IN_TEXT
            )
            doc_positions = np.insert(covered_positions, gaps, 0)
            pattern = self._words.values[
                self._item_starts[item_idx] : self._item_starts[item_idx + 1]
            ]
            tiles = sorted(
                greedy_string_tiling(pattern, compacted_tokens, self._min_match)
            )
            coverage = sum(tile.length for tile in tiles) / len(pattern)
            if coverage >= self._threshold:
                doc_tiles = [
                    (item_start, int(doc_positions[pos]), length)
                    for item_start, pos, length in tiles
                ]
                yield coverage, self._item_ids[item_idx], doc_tiles

    def _promising_items(
        self, seed_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate items and their seeds, using seed coverage as an upper bound on tiles."""
        counts = self._counts[seed_ids]
        positions = self._places[concat_ranges(self._firsts[seed_ids], counts)]
        order = np.argsort(positions)
        positions = positions[order]
        seed_ids = np.repeat(seed_ids, counts)[order]
        item_indices = np.searchsorted(self._item_starts, positions, "right") - 1
        run_starts, seed_counts = runs(item_indices)
        covered_lengths = np.minimum(
            np.diff(positions, append=positions[-1] + self._min_match), self._min_match
        )
        max_coverage = (
            Ragged(covered_lengths, seed_counts).sums()
            / self._words.counts[item_indices[run_starts]]
        )
        for run in np.flatnonzero(max_coverage >= self._threshold):
            yield item_indices[run_starts[run]], seed_ids[
                run_starts[run] : run_starts[run] + seed_counts[run]
            ]


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the ``doc_id`` and ``leaks`` of each row of ``docs``, highest-coverage leak first.

    A leak holds a benchmark ``item_id``, the ``coverage`` of its ``text`` and the matching
    ``tiles``, each with zero-based word offsets in the item and document and a length. Case,
    punctuation and whitespace are ignored. Options and their defaults:

    - ``min_match`` (4): minimum number of words in a tile.
    - ``threshold`` (0.5): minimum fraction of an item's words that must be covered, inclusive.
    - ``block_bytes`` (8 MiB): maximum benchmark text size per broadcast and pass over ``docs``.

    Null and empty texts have no leaks, and long texts are not truncated. Items that are null or
    shorter than ``min_match`` never match. Items are deduplicated, and ties sort by descending
    id. Duplicate rows and null ids are evaluated by their text. Empty input returns no rows.
    """
    return _with_leaks(docs, F.col("doc_id"), benchmark, **options).toDF(
        "doc_id", "leaks"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a leak, preserving all columns."""
    annotated_df = _with_leaks(docs, F.struct("*"), benchmark, **options)
    return annotated_df.where(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    docs: DataFrame,
    row_expr: Column,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    threshold: float = 0.5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "tiles need a word or more, and a threshold above 0 and at most 1"
        )
    spark = docs.sparkSession

    def build_leak_expr(block: pa.Table) -> Column:
        index = spark.sparkContext.broadcast(SeedIndex(block, min_match, threshold))
        return_type = from_arrow_type(_LEAKS_TYPE).simpleString()
        return apply_text_udf(
            spark, lambda texts: index.value.leaks(texts), return_type
        )

    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    blocks = collect_in_blocks(
        items_df.where(F.col("text") != ""), F.octet_length("text"), block_bytes
    )
    leak_exprs = [build_leak_expr(block) for block in blocks]
    if len(leak_exprs) == 1:
        return docs.select(
            row_expr.alias("row"), F.sort_array(leak_exprs[0], asc=False).alias("leaks")
        )

    digest = F.sha2(F.col("text").cast("string"), 256).alias("digest")
    leaks_df = (
        union_by_name(docs.select(digest, expr.alias("leaks")) for expr in leak_exprs)
        .select("digest", F.explode("leaks").alias("leak"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("leak"), asc=False).alias("leaks"))
    )
    keyed_df = docs.select(row_expr.alias("row"), "doc_id", digest)
    joined_df = salted_join(keyed_df, leaks_df, ["digest"], ["doc_id"])
    return joined_df.select("row", F.coalesce("leaks", F.array()).alias("leaks"))

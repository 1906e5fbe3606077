"""Expand inclusive integer ranges into rows, and compute covering ranges for scan pruning."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE_SIZE = 4096
_MAX_SPANS = 16_384
_GRID_BITS = 12
_MAX_COVERING_RANGES = 32


def expand_ranges(
    ranges: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer, stored in ``output_col``.

    ``start_col`` must not exceed ``end_col``. Ranges are split into spans and repartitioned before
    they are expanded, so a very large range neither runs in one task nor builds one huge array.
    """
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = F.col(end_col)
    span_size = F.greatest(
        F.ceil((end - F.col(start_col)) / _MAX_SPANS), F.lit(_PIECE_SIZE)
    )
    span_start = F.col("_span")
    piece_start = F.col("_piece")
    span_end = span_start + F.least(end - span_start, span_size - 1)
    piece_end = piece_start + F.least(span_end - piece_start, F.lit(_PIECE_SIZE - 1))
    return (
        ranges.withColumn("_span", F.explode(F.sequence(start_col, end_col, span_size)))
        .repartition(num_partitions, *ranges.columns, "_span")
        .withColumn(
            "_piece", F.explode(F.sequence(span_start, span_end, F.lit(_PIECE_SIZE)))
        )
        .withColumn(output_col, F.explode(F.sequence(piece_start, piece_end)))
        .drop("_span", "_piece")
    )


def compute_covering_ranges(
    df: DataFrame, start_col: str, end_col: str
) -> list[tuple[int, int]]:
    """Return a bounded list of inclusive ranges covering every row's ``start_col`` to ``end_col``.

    Rows are aggregated into a fixed-size grid, and the overall range is split at the widest gaps.
    """
    low, high = df.agg(F.min(start_col), F.max(end_col)).first()
    if low is None:
        return []
    cell = F.shiftright(start_col, max((high - low).bit_length() - _GRID_BITS, 0))
    gaps, max_end = [], low
    for _, start, end in sorted(
        df.groupBy(cell).agg(F.min(start_col), F.max(end_col)).collect()
    ):
        gaps += [(max_end, start)] * (start > max_end + 1)
        max_end = max(max_end, end)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_COVERING_RANGES - 1
    ]
    bounds = [low, *(bound for gap in sorted(widest_gaps) for bound in gap), high]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Check whether ``column`` is in any of ``ranges``, in a form that allows predicate pushdown."""
    return reduce(
        or_, [F.col(column).between(*bounds) for bounds in ranges], F.lit(False)
    )

"""Collect a DataFrame of any size in blocks that are small enough to broadcast."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_in_blocks(
    df: DataFrame, row_size: Column, limit: int
) -> Iterator[pa.Table]:
    """Yield distinct rows in hash-partitioned blocks whose ``row_size`` sums to about ``limit``.

    The total size is computed before any rows are collected. Always yields at least one block.
    """
    distinct_df = df.distinct()
    num_blocks = math.ceil((distinct_df.agg(F.sum(row_size)).first()[0] or 1) / limit)
    for block_id in range(num_blocks):
        yield distinct_df.filter(
            F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks)) == block_id
        ).toArrow()

"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers: 16 KB, and a standard error of about 0.8%.
_LOG2_REGISTERS = 14
_MERGE_GROUPS = 256


def distinct_sketch(col_name: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _LOG2_REGISTERS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Build an aggregate that merges sketches and estimates their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def merge_group() -> Column:
    """Return a pre-aggregation key so that no single task merges every partition's sketch."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")

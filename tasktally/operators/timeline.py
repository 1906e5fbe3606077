"""Skew-aware window functions for groups that may be too large for one task.

Non-hot groups use a regular window. Hot groups are split into consecutive blocks: each block gets
its own window, and a one-row summary per block propagates results across block boundaries.
Only rows in hot groups are materialized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tasktally.operators.skew import HotKeys, find_hot_keys
from tasktally.session import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class _BlockWindowFunction:
    """A window function decomposed for block-wise evaluation."""

    in_block: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    other_blocks: Callable[[WindowSpec], WindowSpec]
    combine: Callable[[Column, Column], Column]


def _preceding_blocks_window(blocks: WindowSpec) -> WindowSpec:
    return blocks.orderBy("_block").rowsBetween(_FIRST, -1)


def _following_blocks_window(blocks: WindowSpec) -> WindowSpec:
    return blocks.orderBy(F.desc("_block")).rowsBetween(_FIRST, -1)


def _running_aggregate(agg_func: Callable, combine: Callable) -> _BlockWindowFunction:
    def accumulate(value: Column, window: WindowSpec) -> Column:
        return agg_func(value).over(window.rowsBetween(_FIRST, 0))

    return _BlockWindowFunction(accumulate, agg_func, _preceding_blocks_window, combine)


_PREVIOUS = _BlockWindowFunction(
    lambda value, window: F.lag(value).over(window),
    F.max,
    _preceding_blocks_window,
    F.coalesce,
)
_NEXT = _BlockWindowFunction(
    lambda value, window: F.lead(value).over(window),
    F.min,
    _following_blocks_window,
    F.coalesce,
)
_RUNNING_SUM = _running_aggregate(
    F.sum, lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0))
)
_RUNNING_MAX = _running_aggregate(F.max, F.greatest)
_RUNNING_MIN = _running_aggregate(F.min, F.least)
_GROUP_SUM = _BlockWindowFunction(
    in_block=lambda value, window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
    summary=F.sum,
    other_blocks=lambda blocks: blocks,
    combine=lambda local_sum, group_sum: F.coalesce(group_sum, local_sum),
)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``. ``block`` splits hot groups."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys
    block: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Derive block boundaries from ``df``, which may be a cheaper, similarly distributed table."""
        hot = find_hot_keys(df, keys)
        return cls(
            tuple(keys),
            tuple(order_by),
            hot,
            _block(df, order_by, hot) if hot else None,
        )

    def per(self, *keys: str) -> "Timeline":
        """Return a copy also partitioned by ``keys``, with the same order and block boundaries."""
        return replace(self, keys=(*self.keys, *keys))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Remove duplicate rows, keeping hot groups distributed across all tasks.

        Non-hot groups are returned partitioned and sorted, so their windows need no shuffle or sort.
        """
        value_columns = [
            name for name in df.columns if name not in (*self.keys, *self.order)
        ]
        dedup_window = Window.partitionBy(
            *self.keys, *self.order, *value_columns
        ).orderBy(F.lit(0))
        is_hot = self.hot.holds_row()
        non_hot_df = (
            df.filter(~is_hot)
            .repartition(*self.keys)
            .withColumn("_copy_no", F.row_number().over(dedup_window))
            .filter(F.col("_copy_no") == 1)
            .drop("_copy_no")
        )
        return (
            non_hot_df.unionByName(df.distinct().filter(is_hot))
            if self.hot
            else non_hot_df
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's sort key and ``columns``, or null."""
        return self._add(df, _PREVIOUS, {"previous": F.struct(*self.order, *columns)})

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``next`` struct with the following row's sort key and ``columns``, or null."""
        return self._add(df, _NEXT, {"next": F.struct(*self.order, *columns)})

    def with_running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each value, including the current row. Values must not be null."""
        return self._add(df, _RUNNING_SUM, values)

    def with_running_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum of each value, including the current row and ignoring nulls."""
        return self._add(df, _RUNNING_MAX, values)

    def with_running_min(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running minimum of each value, including the current row and ignoring nulls."""
        return self._add(df, _RUNNING_MIN, values)

    def with_group_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the sum of each value over the row's whole group."""
        return self._add(df, _GROUP_SUM, values)

    def _add(
        self, df: DataFrame, func: _BlockWindowFunction, values: dict[str, Column]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        group_exprs = {
            name: func.in_block(value, group_window) for name, value in values.items()
        }
        if self.block is None:
            return df.withColumns(group_exprs)
        is_hot = self.hot.holds_row()
        blocks = materialize(df.filter(is_hot).withColumn("_block", self.block))
        carry_df = self._carried(blocks, func, values)
        block_window = Window.partitionBy("_piece").orderBy(*self.order)
        block_exprs = {
            name: func.combine(
                func.in_block(value, block_window), F.col(f"_carried.{name}")
            )
            for name, value in values.items()
        }
        joined = blocks.withColumn("_piece", self._piece()).join(
            carry_df, "_piece", "left"
        )
        hot_df = joined.withColumns(block_exprs).drop("_piece", "_block", "_carried")
        # Explicit filters on both branches let the optimizer prune the union in the next step.
        return (
            df.filter(~is_hot)
            .withColumns(group_exprs)
            .unionByName(hot_df.filter(is_hot))
        )

    def _piece(self) -> Column:
        """Build a (group, block) struct key, so nulls match and the join and window share a shuffle."""
        return F.struct(*self.keys, "_block").alias("_piece")

    def _carried(
        self, blocks: DataFrame, func: _BlockWindowFunction, values: dict[str, Column]
    ) -> DataFrame:
        """Compute the values carried into each block of a hot group from the group's other blocks."""
        summaries = blocks.groupBy(*self.keys, "_block").agg(
            *[func.summary(value).alias(name) for name, value in values.items()]
        )
        carry_window = func.other_blocks(Window.partitionBy(*self.keys))
        carry_exprs = [
            func.summary(F.col(name)).over(carry_window).alias(name) for name in values
        ]
        return summaries.select(self._piece(), F.struct(*carry_exprs).alias("_carried"))


def _block(df: DataFrame, order_by: Sequence[str], hot: HotKeys) -> Column:
    """Compute each row's block index by binary search over sampled boundaries.

    The index is the number of boundaries at or before the row's sort key.
    """
    sort_key = F.struct(*order_by)
    hot_df = df.filter(hot.holds_row()).select(*order_by)
    # Sample about one boundary per split. The split count is bounded, so this is safe to collect.
    sample_df = hot_df.sample(min(1.0, 1 / hot.rows_per_piece), seed=0).select(
        F.to_json(sort_key)
    )
    json_keys = sorted({json_key for (json_key,) in sample_df.collect()})
    bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(json_keys)}]"), ArrayType(hot_df.schema))
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in range(len(json_keys).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance_index)

"""Skew-tolerant row numbering, running totals, lag/lead values and as-of joins.

A Spark window sends a whole group to one task. Here a hot group is first split into consecutive
slices by range partitioning. Windows run within each slice, and a small table with one row
per slice boundary carries over the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.cluster import materialize, shuffle_tasks
from tallyhouse.functions.literals import number_array
from tallyhouse.operators.keys import join_null_safe, filter_not_null
from tallyhouse.operators.skew import HotKeys

SLICE_COLUMN = "_slice"


def _range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows into similar-sized slices; materialize the result before use.

    The input partition ID is the last sort key, so that even identical rows are spread out.
    Without ``num_partitions``, Spark coalesces small partitions.
    """
    partition_args = [num_partitions, *order_by] if num_partitions else order_by
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, "_origin")
        .drop("_origin")
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ascending ``order_by``, nulls first, without a global window."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ordinal"
    )
    slice_stats = (
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (max((row[SLICE_COLUMN] for row in slice_stats), default=0) + 1)
    next_number = 1
    for slice_id, first_id, row_count in sorted(slice_stats):
        offsets[slice_id] = next_number - first_id
        next_number += row_count
    row_number = col("_id") + number_array(offsets)[col(SLICE_COLUMN)]
    return indexed_df.withColumn(output_col, row_number).drop(SLICE_COLUMN, "_id")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, nulls first.

    Each step adds columns and returns the groups, so steps chain and share one shuffle::

        OrderedGroups.of(df, ["account"], ["time"]).running_sum(total=amount).to_frame()

    Ties in ``order`` are broken arbitrarily. Without hot keys the plan is a plain
    window.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool = False
    is_shuffled: bool = False
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group ``df``. Pass ``hot_keys`` if they are cheaper to detect from another table."""
        hot_keys = HotKeys.of(df, keys) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(df, keys, order_by)
        # Non-skewed groups are not split and get negative slice IDs.
        regular_df = df.where(~hot_keys.is_hot).withColumn(
            SLICE_COLUMN, -1 - hot_keys.slot
        )
        hot_df = _range_partition(
            df.where(hot_keys.is_hot),
            [*keys, *order_by],
            shuffle_tasks(df.sparkSession),
        )
        return cls(
            regular_df.unionByName(materialize(hot_df, "slices")),
            keys,
            order_by,
            is_sliced=True,
        )

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent steps."""
        return replace(self, rows=self.rows.where(condition))

    def reversed(self) -> OrderedGroups:
        """Reverse the sort order within each group for subsequent steps."""
        return replace(self, descending=not self.descending)

    def running_sum(self, **values: Column) -> OrderedGroups:
        """Add the sums of non-null ``values`` up to and including each row."""
        return self._scan(
            values,
            within=lambda value: F.sum(value).over(self._so_far()),
            per_slice=F.sum,
            across=F.sum,
            combine=lambda within, carryover: within + zeroifnull(carryover),
        )

    def running_min(self, **values: Column) -> OrderedGroups:
        """Add the minimum non-null ``values`` up to and including each row."""
        return self._scan(
            values,
            within=lambda value: F.min(value).over(self._so_far()),
            per_slice=F.min,
            across=F.min,
            combine=least,
        )

    def fill_forward(self, **values: Column) -> OrderedGroups:
        """Add the last non-null ``values`` up to and including each row."""
        return self._scan(
            values,
            within=lambda value: last(value, ignorenulls=True).over(self._so_far()),
            per_slice=self._last,
            across=lambda summary: last(summary, ignorenulls=True),
            combine=coalesce,
        )

    def previous(self, **values: Column) -> OrderedGroups:
        """Add the previous row's ``values``. They must be non-null; wrap nullable ones in a struct."""
        return self._scan(
            values,
            within=lambda value: lag(value).over(self._window()),
            per_slice=self._last,
            across=last,
            combine=coalesce,
        )

    def _sorted(self, *columns: str) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in columns]

    def _window(self) -> WindowSpec:
        partition_cols = [SLICE_COLUMN, *self.keys] if self.is_sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self._sorted(*self.order))

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _last(self, value: Column) -> Column:
        agg_func = min_by if self.descending else max_by
        return agg_func(value, when(value.isNotNull(), struct(*self.order)))

    def _scan(
        self,
        values: Mapping[str, Column],
        within: Callable[[Column], Column],
        per_slice: Callable[[Column], Column],
        across: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply ``within`` to each slice and ``combine`` the result with the carryover.

        The carryover is ``across`` applied to the ``per_slice`` aggregates of preceding slices.
        """
        window_exprs = {name: within(value) for name, value in values.items()}
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumns(window_exprs))
        carry_cols = {name: f"_carried_{name}" for name in values}
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(*self._sorted(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.rows.where(col(SLICE_COLUMN) >= 0)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    per_slice(value).alias(carry_cols[name])
                    for name, value in values.items()
                )
            )
            .withColumn("_continues", count("*").over(prior_slices) > 0)
            .withColumns(
                {
                    alias: across(alias).over(prior_slices)
                    for alias in carry_cols.values()
                }
            )
            .where("_continues")
            .drop("_continues")
        )
        df = self.rows
        if not self.is_shuffled:
            df = df.repartitionById(shuffle_tasks(df.sparkSession), SLICE_COLUMN)
        # At most one group spans each boundary, so the broadcast has fewer rows than there are tasks.
        joined = join_null_safe(
            df.withColumns(window_exprs),
            broadcast(carry_df),
            [*self.keys, SLICE_COLUMN],
            "left",
        )
        combined = {
            name: combine(col(name), col(alias)) for name, alias in carry_cols.items()
        }
        df = joined.withColumns(combined).drop(*carry_cols.values())
        return replace(self, rows=df, is_shuffled=True)


def as_of_join(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    update_order: Sequence[str],
) -> DataFrame:
    """Join each row to the latest update for its key at or before the row's ``time_col``.

    ``update_order`` starts with the update's time column; further columns break ties by greatest
    value. Null keys and times never match. Both inputs are unioned into one timeline per key,
    which avoids a many-to-many join.
    """
    value_cols = [name for name in updates.columns if name not in keys]
    update_time, *tie_breakers = update_order
    tie_aliases = [f"_tie_{name}" for name in tie_breakers]
    timeline = filter_not_null(updates, *keys, update_time).select(
        *keys,
        col(update_time).alias(time_col),
        lit(False).alias("_is_row"),
        *(col(name).alias(alias) for name, alias in zip(tie_breakers, tie_aliases)),
        struct(*value_cols).alias("_update"),
    )
    timeline = timeline.unionByName(
        df.withColumn("_is_row", lit(True)), allowMissingColumns=True
    )
    return (
        OrderedGroups.of(timeline, keys, [time_col, "_is_row", *tie_aliases])
        .fill_forward(_in_force=col("_update"))
        .to_frame()
        .where("_is_row")
        .select(*df.columns, "_in_force.*")
    )

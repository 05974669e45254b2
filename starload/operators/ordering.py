"""Distributed row numbering and running aggregates for data too large to sort in one task.

Rows are range-partitioned into slices and materialized so that the slice boundaries stay fixed.
Each slice is then processed independently, and only per-slice summaries are exchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.frames import shuffle_partitions, sort_task_count
from starload.operators.joins import (
    find_hot_keys,
    as_struct,
    is_estimated_broadcastable,
    split_by_hot_keys,
)
from starload.runtime import materialize

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"

# The lower 33 bits of `monotonically_increasing_id` are the 0-based row index within a partition.
_POSITION_MASK = (1 << 33) - 1


def _materialize_slices(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort `df` by `order`, add slice id and row position, and materialize."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    slice_columns = {_SLICE: F.spark_partition_id(), _POSITION: position}
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    return materialize(
        partitioned_df.sortWithinPartitions(*order).withColumns(slice_columns)
    )


def with_row_number(
    df: DataFrame, output_column: str, order: Sequence[str]
) -> DataFrame:
    """Add a global, 1-based bigint row number, sorted by `order` ascending with nulls first.

    The numbering is deterministic as long as `order` has no ties.
    """
    sliced_df = _materialize_slices(df, order)
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    counts = [
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    ]
    offsets_sql = ", ".join(f"{offset}L" for offset in accumulate(counts, initial=1))
    row_number = F.expr(f"array({offsets_sql})")[F.col(_SLICE)] + F.col(_POSITION)
    return sliced_df.withColumn(output_column, row_number).drop(_SLICE, _POSITION)


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results can be merged."""

    values: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    @classmethod
    def total(cls, values: Column) -> "Running":
        """Create a running sum, which is 0 for an empty window frame."""
        return cls(
            values,
            F.sum,
            lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
        )

    @classmethod
    def greatest(cls, values: Column) -> "Running":
        """Create a running maximum, which is null for an empty window frame."""
        return cls(values, F.max, F.greatest)

    @classmethod
    def least(cls, values: Column) -> "Running":
        """Create a running minimum, which is null for an empty window frame."""
        return cls(values, F.min, F.least)

    def over(self, partition_by: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate the preceding rows, or the following rows if `backwards` is set.

        Reversing the sort keeps the window frame growing. Spark recomputes a shrinking one per row.
        """
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.aggregate(self.values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, Running] | None = None,
    after: Mapping[str, Running] | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add per-group running aggregates over the rows strictly `before` and `after` each row.

    Non-skewed groups use a window function. Hot groups, or the whole table if `groups` is empty,
    are split across tasks. `probe` is a cheaper DataFrame to scan for hot keys. `order` is
    ascending and must be unique within a group, so aggregate ties first.

    The partition count scales with the row count to bound the size of each task's sort.
    """
    backward_aggregates = {
        name: replace(agg, backwards=True) for name, agg in (after or {}).items()
    }
    aggregates = {**(before or {}), **backward_aggregates}
    if not groups:
        return _aggregate_by_slice(df, groups, order, aggregates)
    probe = df if probe is None else probe
    if is_estimated_broadcastable(probe):
        return _aggregate_by_window(df, groups, order, aggregates)
    spark, total_rows = df.sparkSession, probe.count()
    required_tasks = sort_task_count(spark, total_rows)
    num_partitions = (
        max(required_tasks, shuffle_partitions(spark)) if required_tasks > 1 else None
    )
    hot_keys = find_hot_keys(probe, groups, total_rows, num_partitions)
    if hot_keys is None:
        return _aggregate_by_window(df, groups, order, aggregates, num_partitions)
    skewed_df, non_skewed_df = split_by_hot_keys(df, groups, hot_keys)
    skewed_result_df = _aggregate_by_slice(
        skewed_df, groups, order, aggregates, num_partitions
    )
    return _aggregate_by_window(
        non_skewed_df, groups, order, aggregates, num_partitions
    ).unionByName(skewed_result_df)


def _aggregate_by_window(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Running],
    num_partitions: int | None = None,
) -> DataFrame:
    if num_partitions:
        df = df.repartition(num_partitions, *groups)
    null_value = F.lit(None)
    return df.withColumns(
        {
            name: agg.combine(null_value, agg.over(groups, order))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_by_slice(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Running],
    num_partitions: int | None = None,
) -> DataFrame:
    keyed_df = df.withColumn(_GROUP, as_struct(groups) if groups else F.lit(0))
    sliced_df = _materialize_slices(keyed_df, [*groups, *order], num_partitions)

    # A group can only span slices if it is the first group in one of them, so both broadcasts
    # contain at most two rows per slice.
    boundary_groups_df = sliced_df.filter(F.col(_POSITION) == 0).select(_GROUP)
    partials_df = (
        sliced_df.join(F.broadcast(boundary_groups_df), _GROUP, "semi")
        .groupBy(_GROUP, _SLICE)
        .agg(
            *(agg.aggregate(agg.values).alias(name) for name, agg in aggregates.items())
        )
    )
    cross_slice_columns, result_columns = {}, {}
    for name, agg in aggregates.items():
        cross_slice_columns[name] = replace(agg, values=F.col(name)).over(
            [_GROUP], [_SLICE]
        )
        result_columns[name] = agg.combine(
            F.col(name), agg.over([_SLICE, *groups], order)
        )
    return (
        sliced_df.join(
            F.broadcast(partials_df.withColumns(cross_slice_columns)),
            [_GROUP, _SLICE],
            "left",
        )
        .withColumns(result_columns)
        .drop(_GROUP, _SLICE, _POSITION)
    )

"""Change detection for tables that have no primary key and may contain duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, row_hash, total
from starload.operators.frames import column, union_all
from starload.operators.joins import lookup
from starload.runtime import materialize

_GROUP = "_group"


def checksum(col_names: Sequence[str]) -> Column:
    """Return an aggregate checksum that ignores row order and accounts for duplicates."""
    hashed = row_hash(col_names)
    hash_parts = F.shiftright(hashed, 40), F.shiftright(F.shiftleft(hashed, 24), 40)
    return F.array(row_count(), F.bit_xor(hashed), *map(F.sum, hash_parts))


def find_new_rows(
    current_df: DataFrame, previous_df: DataFrame, group_by: Column
) -> DataFrame:
    """Return the rows added to `current_df` since `previous_df`, preserving duplicates.

    Checksums per `group_by` value, such as the arrival date, identify the groups that changed. Only
    the rows of those groups are shuffled.
    """
    sides = [
        side.select(*current_df.columns, group_by.alias(_GROUP))
        for side in (current_df, previous_df)
    ]
    checksums = (
        side.groupBy(_GROUP).agg(checksum(current_df.columns).alias("sum"))
        for side in sides
    )
    mismatches = (
        union_all(checksums).groupBy(_GROUP, "sum").count().filter(F.col("count") == 1)
    )
    changed_groups = materialize(mismatches.select(_GROUP).distinct())
    after, before = (
        lookup(side, changed_groups, [_GROUP], "semi", null_safe=True) for side in sides
    )
    return after.drop(_GROUP).exceptAll(before.drop(_GROUP))


def compare_tables(
    before: DataFrame | None, after: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return a one-row diff summary of two snapshots. A changed row counts as removed and added.

    `aggregates` are additional metrics over `after`. Rows are compared by a 96-bit hash. The
    comparison is skipped if `before` is None or is the same object as `after`.
    """
    metrics = [after.agg(row_count().alias("rows_after"), *aggregates)]
    if before is not None and before is not after:
        sides = [
            after.withColumn("_gain", F.lit(1)),
            before.withColumn("_gain", F.lit(-1)),
        ]
        hashes = row_hash(after.columns), F.shiftrightunsigned(
            row_hash(after.columns, 1), 32
        )
        deltas = union_all(sides).groupBy(*hashes).agg(F.sum("_gain").alias("_gain"))
        inserts, deletes = (
            total(F.greatest(sign * F.col("_gain"), F.lit(0))) for sign in (1, -1)
        )
        metrics.append(
            deltas.agg(inserts.alias("rows_added"), deletes.alias("rows_removed"))
        )
        added = total("rows_added")
        removed = total("rows_removed")
    else:
        removed = F.lit(0).cast("bigint")
        added = total("rows_after") if before is None else removed
    return union_all(metrics).agg(
        (total("rows_after") - added + removed).alias("rows_before"),
        total("rows_after").alias("rows_after"),
        added.alias("rows_added"),
        removed.alias("rows_removed"),
        *(F.first(column(name), True).alias(name) for name in metrics[0].columns[1:]),
    )

"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate maximum number of rows sorted per task, when the row count is known in advance.
SORT_ROWS_PER_TASK_SETTING = "spark.starload.sortedRowsPerTask"
_DEFAULT_SORT_ROWS_PER_TASK = 500_000


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df`. Non-file sources report a huge size."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate how many shuffle partitions `df` needs, for shuffles Spark will not coalesce."""
    return min(shuffle_partitions(df.sparkSession), max(df.count() // rows_per_task, 2))


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort `row_count` rows with bounded rows per task."""
    return math.ceil(
        row_count
        / int(
            spark.conf.get(SORT_ROWS_PER_TASK_SETTING, str(_DEFAULT_SORT_ROWS_PER_TASK))
        )
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a partitioned write, avoiding small files and splitting skewed partitions."""
    return df.hint("rebalance", partition_col)


def distinct_values(df: DataFrame, col_name: str) -> list:
    """Collect the sorted distinct values of a non-null, low-cardinality column, e.g. run number."""
    return sorted(value for (value,) in df.select(col_name).distinct().collect())


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name in `df` that matches `name` case-insensitively, or None."""
    return next(
        (col_name for col_name in df.columns if col_name.lower() == name.lower()), None
    )


def require_columns(df: DataFrame, names: Iterable[str], role: str) -> None:
    """Raise `ValueError` if `df` is missing any of the named columns, ignoring case."""
    missing = [name for name in names if find_column(df, name) is None]
    if missing:
        raise ValueError(f"the {role} has no column {', '.join(missing)}")


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute sort-based aggregates, such as the `max` of a struct.

    A hash is prepended to the keys, so the sort mostly compares integers instead of rows.
    """
    return (
        df.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key, nulls lowest; other columns break ties.

    This uses an aggregate instead of a window, so each task shuffles one row per key despite skew.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    return (
        aggregate_sorted(df, keys, latest)
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )


def mode_by_key(
    df: DataFrame, key_col: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the non-null mode per key, optionally weighted. Ties go to the smallest value."""
    negated_weight = -F.sum(weight or F.lit(1))
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key_col, value_col)
        .agg(negated_weight.alias("_rarity"))
        .groupBy(key_col)
        .agg(F.min(F.struct("_rarity", value_col))[value_col].alias(value_col))
    )

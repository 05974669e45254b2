"""Helpers for month-partitioned tables where a micro-batch only affects rows from a cutoff on."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.operators.frames import repartition_for_write
from starload.sources.store import TableStore

MONTH = "month"


def collect_timestamp_strings(df: DataFrame, *aggregates: Column) -> list[str | None]:
    """Collect timestamp aggregates as strings to avoid time zone conversion."""
    return list(df.agg(*(aggregate.cast("string") for aggregate in aggregates)).first())


def at(timestamp: str | None) -> Column:
    """Convert a string from `collect_timestamp_strings` to a `timestamp_ntz` literal."""
    return F.lit(timestamp).cast("timestamp_ntz")


def rewrite_months_since(
    store: TableStore,
    name: str,
    time_col: str,
    since: str | None,
    new_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the months from `since` onward by applying `transform` to their rows plus `new_df`.

    The table is partitioned by the month of `time_col`, and earlier partitions are not read.
    """
    stored_months = store.version(name).folders if name in store else ()
    months = [
        month
        for month in stored_months
        if since is not None and month >= since[: len("YYYY-MM")]
    ]
    updated_df = transform(new_df.unionByName(store.read_like(name, new_df, months)))
    partitioned_df = repartition_for_write(
        updated_df.withColumn(MONTH, month_start(F.col(time_col))), MONTH
    )
    store.replace_partitions(name, partitioned_df, MONTH, months)

"""Streaming jobs that incrementally update report tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.dates import from_instant, month_start, to_instant
from starload.functions.numbers import row_count, total
from starload.operators.frames import repartition_for_write, union_all
from starload.operators.merge import upsert
from starload.plans.car_sales import CAR_SALES, SALE_IDS, read_gold, read_landing
from starload.plans.star import MEMBER_COLUMNS, StarTables
from starload.reports.units import REPORT_GROUP_COLUMNS
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.versions import collect_partition_names
from starload.streaming.replay import MAX_ROWS, replay
from starload.streaming.sinks import into_store

REPORT = "report"

WINDOW_LENGTH = "7 days"
WINDOW_SLIDE = "1 day"

# Reports are partitioned by this column, so a micro-batch rewrites only the affected partitions.
_BUCKET = "section"
_NUM_BUCKETS = 256


def read_report(store: TableStore) -> DataFrame:
    """Read the current report without its partition column."""
    return store.read(REPORT).drop(_BUCKET)


def _merge_into_report(
    store: TableStore,
    changes: DataFrame,
    section: Column,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge `changes` into the report using `combine`, rewriting only the affected partitions."""
    changes = materialize(changes.withColumn(_BUCKET, section), store.spark)
    partitions = collect_partition_names(changes, _BUCKET)
    merged_df = repartition_for_write(
        combine(store.read_like(REPORT, changes, partitions), changes), _BUCKET
    )
    store.replace_partitions(REPORT, merged_df, _BUCKET, partitions, bundle=True)


def _report_upsert_writer(
    store: TableStore, totals_df: DataFrame, keys: list[str], section: Column
) -> DataStreamWriter:
    """Return a writer that upserts the updated groups of a streaming aggregate into the report."""
    process_batch = partial(
        _merge_into_report, store, section=section, combine=partial(upsert, keys=keys)
    )
    return into_store(totals_df, store, process_batch, "update")


def report_units(store: TableStore, landing: DataFrame) -> DataStreamWriter:
    """Maintain total units per year and branch name. Late rows are never dropped."""
    totals_df = landing.groupBy(*REPORT_GROUP_COLUMNS).agg(
        F.sum("units_sold").alias("total_units"),
        row_count().alias("row_count"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return _report_upsert_writer(
        store, totals_df, REPORT_GROUP_COLUMNS, F.pmod("sale_year", F.lit(_NUM_BUCKETS))
    )


def stream_units_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
    state_stores: int | None = None,
) -> DataFrame:
    """Incrementally update the report of units per year and branch name as sales arrive.

    Each micro-batch updates only the affected groups. Returns the stored report.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/live_units")
    landing = read_landing(spark, data_dir).select(
        *REPORT_GROUP_COLUMNS, "units_sold", "landed_at"
    )
    replay(
        landing,
        "landed_at",
        store.root,
        partial(report_units, store),
        max_rows,
        state_stores,
    )
    return read_report(store)


def report_windows(
    store: TableStore, landing: DataFrame, lateness: str | None = None
) -> DataStreamWriter:
    """Maintain sliding-window totals per category, including windows that are still open.

    The state is only one row per category and day, so by default windows never close. A `lateness`
    such as "30 days" sets a watermark, which evicts older windows and drops rows that are too late.
    """
    sales_df = CAR_SALES.silver(landing).withColumn(
        "landed", to_instant(F.col("landed_at"))
    )
    if lateness is not None:
        sales_df = sales_df.withWatermark("landed", lateness)
    totals_df = sales_df.groupBy(
        F.window("landed", WINDOW_LENGTH, WINDOW_SLIDE), "model_category"
    ).agg(
        row_count().alias("row_count"),
        total("units_sold").alias("units"),
        total("revenue").alias("revenue"),
    )
    window = F.col("window")
    bounds = (
        from_instant(window[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    windows_df = totals_df.select(*bounds, "*").drop("window")
    month = month_start(F.col("window_start"))
    return _report_upsert_writer(
        store, windows_df, ["window_start", "model_category"], month
    )


def stream_category_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
    state_stores: int | None = None,
) -> DataFrame:
    """Monitor the landed units and revenue per model category in sliding seven-day windows.

    Windows start daily at midnight UTC and use arrival time, which exposes feed stalls and spikes.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/category_windows"
    )
    landing = read_landing(spark, data_dir).select(
        "model_id", "revenue", "units_sold", "landed_at"
    )
    replay(
        landing,
        "landed_at",
        store.root,
        partial(report_windows, store),
        max_rows,
        state_stores,
    )
    return read_report(store)


def report_unknown_members(
    store: TableStore, gold: StarTables, landing: DataFrame
) -> DataStreamWriter:
    """Maintain a report of the business keys missing from the `gold` dimensions.

    Each micro-batch is aggregated by key first, so only distinct keys are joined to the dimensions.
    """
    known_members_df = union_all(
        gold.members(dimension)
        .select(F.lit(dimension.name), dimension.business_id)
        .toDF(*MEMBER_COLUMNS)
        for dimension in gold.star.dimensions
    )

    def process_batch(batch_df: DataFrame) -> None:
        unmatched_df = (
            gold.star.mentions(batch_df, "revenue", "landed_at")
            .groupBy(*MEMBER_COLUMNS)
            .agg(row_count(), F.sum("revenue"), F.min("landed_at"))
            .toDF(*MEMBER_COLUMNS, "row_count", "revenue", "first_landed_at")
            .join(known_members_df, MEMBER_COLUMNS, "anti")
        )
        _merge_into_report(
            store,
            unmatched_df,
            F.pmod(F.hash(*MEMBER_COLUMNS), _NUM_BUCKETS),
            merge_totals,
        )

    def merge_totals(stored_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
        return (
            stored_df.union(unmatched_df)
            .groupBy(*MEMBER_COLUMNS, _BUCKET)
            .agg(
                total("row_count").alias("row_count"),
                total("revenue").alias("revenue"),
                F.min("first_landed_at").alias("first_landed_at"),
            )
        )

    return into_store(
        landing.select(*gold.star.business_ids, "revenue", "landed_at"),
        store,
        process_batch,
    )


def stream_unknown_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Monitor the sales stream for business keys that are missing from the dimensions.

    Those sales would get null surrogate keys. Each missing key is reported with the affected
    revenue and its first arrival time.
    """
    store = TableStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/unknown_members"
    )
    landing = read_landing(spark, data_dir).select(*SALE_IDS, "revenue", "landed_at")
    job = partial(report_unknown_members, store, read_gold(spark, data_dir))
    replay(landing, "landed_at", store.root, job, max_rows)
    return read_report(store)

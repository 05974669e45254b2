"""End-to-end warehouse loads. Each returns the stored fact table joined to its dimensions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.ingest.landing import LANDED_SALES, SALES_HEADER, land_files
from starload.plans.car_sales import (
    CALENDAR,
    CAR_SALES,
    DATE,
    SALE_IDS,
    read_feeds,
    read_gold,
    read_landing,
    read_sales,
)
from starload.plans.order_lines import ORDER_LINES, read_order_lines
from starload.plans.star import StarTables
from starload.plans.warehouse import Warehouse
from starload.runtime import resolve_output_folder
from starload.sources.csv import HeaderRule
from starload.sources.store import TableStore
from starload.sources.tables import read_csv_drops
from starload.sources.versions import LOAD_NO

# CSV rows have no batch number, so the latest file takes precedence, then the latest line in it.
# Gold stores these ordering columns because an older file may arrive after a newer one is loaded.
CSV_SALES = replace(
    CAR_SALES, recency=("arrived_at", "file_name", "line_no"), stores_recency=True
)

_LOADED_SILVER = "silver_through_load"


def warehouse_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the initial load, creating the schemas, silver, four dimensions and the fact table.

    The fact table gets one row per landing row, including duplicates.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.load(read_landing(spark, data_dir), read_feeds(spark, data_dir))
    return warehouse.registered_tables().flat()


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental load: refresh silver, upsert the dimensions, then upsert the fact table.

    The warehouse is initialized from copies of the gold tables in `data_dir`. Existing surrogate
    keys never change, and dimension and fact rows absent from the input are left unchanged.
    """
    return _load_into_existing(spark, data_dir, out_dir).flat()


def warehouse_calendar_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load sales and the calendar feed in one run, then aggregate the facts by calendar day.

    New dates are inserted with their calendar attributes, so daily reports include their sales.
    """
    tables = _load_into_existing(spark, data_dir, out_dir)
    date_cols = [DATE.business_id, *CALENDAR.schema.names]
    measures = {
        "fact_rows": F.lit(1),
        "revenue": F.col("revenue"),
        "units": F.col("units_sold"),
    }
    totals_df = (
        tables.facts()
        .groupBy(DATE.key)
        .agg(*(total(v).alias(n) for n, v in measures.items()))
    )
    return (
        totals_df.join(tables.members(DATE), DATE.key, "left")
        .groupBy(*date_cols)
        .agg(*(total(name).alias(name) for name in measures))
    )


def _load_into_existing(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> StarTables:
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.adopt(read_gold(spark, data_dir))
    warehouse.load(read_landing(spark, data_dir), read_feeds(spark, data_dir))
    return warehouse.registered_tables()


def warehouse_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load batches in order, stop before the last fact merge, and resume from persisted state.

    This simulates a worst-case failure, with surrogate keys assigned but not yet referenced. The
    result matches an uninterrupted load: the latest version of each sale.
    """
    root = resolve_output_folder(spark, out_dir)
    silver_df = read_sales(spark, data_dir)
    interrupted = Warehouse.at(spark, CAR_SALES, root)
    for step in interrupted.pending_steps(silver_df, "batch_no")[:-1]:
        interrupted.run_step(silver_df, "batch_no", step)

    resumed = Warehouse.at(spark, CAR_SALES, root)
    resumed.load_batches(silver_df, "batch_no")
    return resumed.registered_tables().flat()


def csv_to_gold_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    header: HeaderRule = SALES_HEADER,
) -> DataFrame:
    """Load incremental CSV files through landing and silver into the existing gold tables.

    Invalid rows are quarantined. Each layer processes only new data, even after a failure between
    layers. Pass `ANY_SALES_HEADER` as `header` for sources that name or order columns differently.
    """
    root = resolve_output_folder(spark, out_dir)
    landing = TableStore(spark, f"{root}/landing")
    land_files(landing, read_csv_drops(spark, data_dir), header)
    warehouse = Warehouse.at(spark, CSV_SALES, root)
    warehouse.adopt(read_gold(spark, data_dir))
    landing_df = landing.read(LANDED_SALES).withColumnRenamed(LOAD_NO, "landing_no")
    silver_df = warehouse.append_silver(landing_df, "landing_no")
    gold = warehouse.gold
    with gold.publishing():
        unprocessed_df = silver_df.filter(
            F.col(LOAD_NO) > gold.marks.get(_LOADED_SILVER, 0)
        )
        warehouse.load_gold(unprocessed_df, read_feeds(spark, data_dir))
        gold.marks[_LOADED_SILVER] = warehouse.silver.release
    return (
        warehouse.registered_tables()
        .with_ids()
        .select(*SALE_IDS, "revenue", "units_sold")
    )


def orders_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the order lines star schema from its definition, using the same loader as car sales."""
    warehouse = Warehouse.at(spark, ORDER_LINES, out_dir)
    warehouse.load(read_order_lines(spark, data_dir))
    return warehouse.registered_tables().flat()

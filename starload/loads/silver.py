"""Jobs that build the silver layer from landing sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.operators.silver import Cast, apply_derivations
from starload.plans.car_sales import CAR_SALES, highest_batch, read_landing
from starload.plans.warehouse import Warehouse
from starload.runtime import resolve_output_folder
from starload.sources.tables import has_table, table_fingerprint
from starload.sources.versions import LOAD_NO


def silver_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fully refresh silver from landing, deriving the model category and revenue per unit.

    No rows are dropped or cleaned, and a rerun overwrites the output. Returns the stored rows.
    """
    fingerprint = table_fingerprint(spark, data_dir, "landing_sales")
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    return warehouse.refresh_silver(read_landing(spark, data_dir), fingerprint)


def get_or_build_silver(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the silver table, building it first if it is missing or the landing files changed.

    If `data_dir` has no landing sales, the stored silver table is returned as is.
    """
    spark = warehouse.spark
    fingerprint = table_fingerprint(spark, data_dir, "landing_sales")
    if fingerprint == warehouse.silver_source or not has_table(
        spark, data_dir, "landing_sales"
    ):
        return warehouse.stored_silver()
    return warehouse.refresh_silver(read_landing(spark, data_dir), fingerprint)


def silver_for_merge(
    warehouse: Warehouse, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return silver, persisting it only if there is an `out_dir` where other jobs can reuse it."""
    if out_dir is None:
        return warehouse.star.silver(read_landing(warehouse.spark, data_dir))
    return get_or_build_silver(warehouse, data_dir)


def units_cast_to_text(
    spark: SparkSession,
    data_dir: str,
    column: str = "Units_Sold",
    data_type: str = "string",
) -> DataFrame:
    """Cast one landing column to `data_type` in place. The column name is case-insensitive."""
    return apply_derivations(read_landing(spark, data_dir), [Cast(column, data_type)])


def silver_incremental_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append to silver incrementally and report which run loaded each batch.

    Runs three times: before the latest batch arrives, after it arrives, and with no new data.
    """
    root = resolve_output_folder(spark, out_dir)
    landing_df = read_landing(spark, data_dir)
    prior_batches_df = landing_df.filter(
        F.col("batch_no") < F.lit(highest_batch(landing_df))
    )
    for input_df in (prior_batches_df, landing_df, landing_df):
        silver_df = Warehouse.at(spark, CAR_SALES, root).append_silver(
            input_df, "batch_no"
        )
    return silver_df.groupBy("batch_no", F.col(LOAD_NO).alias("run_no")).agg(
        row_count().alias("row_count"),
        F.count_distinct("model_category").alias("categories"),
        F.count("rev_per_unit").alias("ratio_rows"),
        total("revenue").alias("revenue"),
    )

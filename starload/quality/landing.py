"""Data quality checks for the landing data, run before it is loaded."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from starload.functions.dates import month_start
from starload.functions.numbers import row_count, total
from starload.functions.text import join_matching_labels
from starload.plans.car_sales import SALE_IDS, read_landing, sale_date
from starload.runtime import run_in_parallel, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.tables import SALE_RECORD_SCHEMA

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# A sale is late if it lands more than this many days after its sale date.
LATE_AFTER_DAYS = 30


def rule_violations() -> Column:
    """Build a comma-separated list of the rules a sale violates. Product returns are valid."""
    blank_id_checks = (F.coalesce(F.trim(name), F.lit("")) == "" for name in SALE_IDS)
    return join_matching_labels(
        {
            "missing_id": reduce(or_, blank_id_checks),
            "missing_measure": F.col("revenue").isNull() | F.col("units_sold").isNull(),
            "zero_units": F.col("units_sold") == 0,
            "bad_date": sale_date().isNull(),
        }
    )


def landing_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split landing rows into accepted and quarantined tables, and return the quarantined rows.

    Quarantined rows keep all their columns and list every violated rule in `reasons`.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/validation")
    checked_df = read_landing(spark, data_dir).withColumn("reasons", rule_violations())
    is_valid = F.col("reasons") == ""
    with store.publishing():
        run_in_parallel(
            spark,
            lambda: store.write(ACCEPTED, checked_df.filter(is_valid).drop("reasons")),
            lambda: store.write(QUARANTINED, checked_df.filter(~is_valid)),
        )
    return store.read(QUARANTINED)


def profile_columns(df: DataFrame, group_column: str, columns: list[str]) -> DataFrame:
    """Compute exact counts, min, max and mode for each of `columns`, grouped by `group_column`.

    All columns are profiled in one scan. Integers compare numerically, and other types as strings.
    """

    def to_value_struct(field: StructField) -> Column:
        value, null = F.col(field.name), F.lit(None)
        is_integer = isinstance(field.dataType, IntegralType)
        return F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            (value if is_integer else null).cast("bigint").alias("number"),
            (null if is_integer else value).cast("string").alias("text"),
        )

    def format_value(value: Column) -> Column:
        return F.coalesce(value["text"], value["number"].cast("string"))

    value_counts = (
        df.select(
            group_column,
            F.inline(F.array(*map(to_value_struct, df.select(*columns).schema))),
        )
        .groupBy(group_column, "column_name", "number", "text")
        .agg(row_count().alias("rows"))
    )
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    value = F.when(has_value, F.struct("number", "text"))
    mode = F.min(
        F.when(has_value, F.struct((-F.col("rows")).alias("rarity"), "number", "text"))
    )
    return value_counts.groupBy(group_column, "column_name").agg(
        total("rows").alias("row_count"),
        total(F.when(~has_value, F.col("rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        format_value(F.min(value)).alias("min_value"),
        format_value(F.max(value)).alias("max_value"),
        format_value(mode).alias("top_value"),
        F.coalesce(-mode["rarity"], F.lit(0)).alias("top_count"),
    )


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landing column per batch to detect bad batches and data drift.

    Reports the null count, exact distinct count, min, max and mode for each batch and column.
    """
    return profile_columns(
        read_landing(spark, data_dir), "batch_no", SALE_RECORD_SCHEMA.names
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows and arrival lag in days, per batch and sale month.

    This helps explain changes to the totals of closed months. Rows without a valid sale date are
    excluded, and a row is late if its lag exceeds `LATE_AFTER_DAYS`.
    """
    group_keys = ["batch_no", "month_start"]
    lag, num_rows = F.col("lag"), F.col("rows")
    lag_histogram = (
        read_landing(spark, data_dir)
        .withColumn("sale_date", sale_date())
        .filter(F.col("sale_date").isNotNull())
        .groupBy(
            "batch_no",
            month_start(F.col("sale_date")).alias("month_start"),
            F.datediff(F.col("landed_at").cast("date"), "sale_date").alias("lag"),
        )
        .agg(row_count().alias("rows"), F.sum("revenue").alias("revenue"))
    )
    # Each window partition has one row per day of lag, so it does not grow with sales volume.
    window = Window.partitionBy(*group_keys)
    reaches_median = 2 * F.sum(num_rows).over(window.orderBy(lag)) >= F.sum(
        num_rows
    ).over(window)
    is_late = lag > LATE_AFTER_DAYS
    return (
        lag_histogram.withColumn("past_middle", reaches_median)
        .groupBy(*group_keys)
        .agg(
            total(num_rows).alias("row_count"),
            total(F.when(is_late, num_rows)).alias("late_rows"),
            total(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
            F.min(F.when(F.col("past_middle"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )

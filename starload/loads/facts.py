"""Jobs that create the sales fact table, merge into it, or preview a merge."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.loads.silver import get_or_build_silver, silver_for_merge
from starload.operators.frames import aggregate_sorted, union_all
from starload.plans.car_sales import (
    CAR_SALES,
    DATE,
    SALE_KEYS,
    SALE_VERSION,
    read_gold,
    read_landing,
)
from starload.plans.loading import load_fact, merge_fact
from starload.plans.star import Months
from starload.plans.warehouse import Warehouse
from starload.sources.versions import partition_name

SALES_BY_MONTH = replace(CAR_SALES, partitioning=Months(DATE, "full_date"))


def fact_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the fact table from silver, replacing the four business ids with surrogate keys.

    A null or unknown id maps to a null key, and an id duplicated in a dimension to its lowest key,
    so the row count and revenue match silver exactly. Returns the fact table.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.adopt(read_gold(spark, data_dir), CAR_SALES.dimension_tables)
    silver = get_or_build_silver(warehouse, data_dir)
    load_fact(warehouse.gold, warehouse.registered_tables(), silver)
    return warehouse.registered_tables().facts()


def fact_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each incoming sale into the fact table on its four keys.

    The dimensions are not updated. Key matching is null-safe, so a rerun inserts nothing.
    Returns the full fact table.
    """
    existing = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing, out_dir)
    warehouse.adopt(existing, [CAR_SALES.fact_table])
    silver = silver_for_merge(warehouse, data_dir, out_dir)
    load_fact(warehouse.gold, replace(existing, star=warehouse.star), silver)
    return warehouse.registered_tables().facts()


def fact_partition_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into a fact table partitioned by month, rewriting only the affected partitions.

    Returns each month's row counts before and after, its revenue, and whether it was affected.
    """
    warehouse = Warehouse.at(spark, SALES_BY_MONTH, out_dir)
    existing = read_gold(spark, data_dir)
    gold = warehouse.gold
    fact_table = SALES_BY_MONTH.fact_table
    warehouse.adopt(existing, [fact_table])
    before_df = gold.read(fact_table).select(
        "month_start", F.lit(False).alias("merged")
    )
    silver = silver_for_merge(warehouse, data_dir, out_dir)
    affected_partitions = merge_fact(
        gold, replace(existing, star=SALES_BY_MONTH), silver
    )
    after_df = gold.read(fact_table).select(
        "month_start", "revenue", F.lit(True).alias("merged")
    )
    return (
        union_all([before_df, after_df])
        .groupBy("month_start")
        .agg(
            F.count_if(~F.col("merged")).alias("rows_before"),
            F.count_if("merged").alias("rows_after"),
            total("revenue").alias("revenue_after"),
        )
        .withColumn(
            "touched", partition_name("month_start").isin(sorted(affected_partitions))
        )
    )


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a fact merge: its inserts, updates and unchanged rows, with old and new measures.

    Returns one row per incoming key combination. The old measures are summed over all matching fact
    rows, and the action is `unchanged` only if every one of them already has the new measures.
    """
    gold = read_gold(spark, data_dir)
    keyed_df = gold.with_keys(read_landing(spark, data_dir))
    source_df = keyed_df.select(*SALE_KEYS, F.struct(*SALE_VERSION).alias("new"))
    target_df = gold.facts().select(
        *SALE_KEYS, F.struct("revenue", "units_sold").alias("old")
    )
    sales_df = aggregate_sorted(
        union_all([source_df, target_df]),
        SALE_KEYS,
        F.max("new").alias("new"),
        F.count("old").alias("target_rows"),
        F.sum("old.revenue").alias("old_revenue"),
        F.sum("old.units_sold").alias("old_units"),
        F.when(F.min("old") == F.max("old"), F.min("old")).alias("common_figures"),
    )
    action = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(
            F.col("common_figures") == F.struct("new.revenue", "new.units_sold"),
            "unchanged",
        )
        .otherwise("update")
    )
    return sales_df.filter(F.col("new").isNotNull()).select(
        *SALE_KEYS,
        action.alias("action"),
        "target_rows",
        "old_revenue",
        "old_units",
        F.col("new.revenue").alias("new_revenue"),
        F.col("new.units_sold").alias("new_units"),
    )

"""Approximate distinct counts, quantiles and heavy hitters for the landed sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.plans.car_sales import (
    SALE_IDS,
    has_price,
    highest_batch,
    read_landing,
    read_sales,
)
from starload.runtime import resolve_output_folder
from starload.sources.store import TableStore

ACTIVITY_SKETCHES = "activity_sketches"

# 2^14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Minimum share of rows for a heavy hitter. This many counters keeps the count error below 0.05%
# of the rows, so every id with at least 1% is reported and none with under 0.5% is.
HEAVY_HITTER_SHARE = 0.0075
HEAVY_HITTER_COUNTERS = 4096

_TASKS_PER_MERGE = 256
_SKETCHED_BATCH = "sketched_batch"
_DISTINCT_COUNT_COLUMNS = {"branch": "branch_id", "dealer": "dealer_id"}


def sketch_new_batches(store: TableStore, sales: DataFrame) -> None:
    """Append HLL sketches of branch and dealer ids per category and year for each new batch."""

    def build_sketch(id_col: str) -> Column:
        # Hash the ids first, because the HLL sketch ignores empty strings.
        hashed = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
        return F.hll_sketch_agg(hashed, HLL_PRECISION)

    if _SKETCHED_BATCH in store.marks:
        sales = sales.filter(F.col("batch_no") > store.marks[_SKETCHED_BATCH])
    sketches = sales.groupBy("batch_no", "model_category", "sale_year").agg(
        row_count().alias("row_count"),
        *(
            build_sketch(id_col).alias(f"{name}_sketch")
            for name, id_col in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    with store.publishing():
        if (
            latest_batch := highest_batch(store.append(ACTIVITY_SKETCHES, sketches))
        ) is not None:
            store.marks[_SKETCHED_BATCH] = latest_batch


def approx_active_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active branches and dealers per category, by year and overall.

    Each batch is sketched once, and the estimates are computed from the stored sketches alone.
    """
    store = TableStore(spark, f"{resolve_output_folder(spark, out_dir)}/sketches")
    sketch_new_batches(store, read_sales(spark, data_dir))

    def estimate_distinct(sketch_col: str) -> Column:
        # The estimate of an unmerged sketch depends on insertion order. A union with itself forces
        # a register-based estimate, which depends only on the set of values.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    group_cols = ["model_category", "sale_year"]
    return (
        store.read(ACTIVITY_SKETCHES)
        .groupingSets([group_cols, ["model_category"]], *group_cols)
        .agg(
            (F.grouping("sale_year") == 1).alias("all_years"),
            F.sum("row_count").alias("row_count"),
            *(
                estimate_distinct(f"{name}_sketch").alias(f"{name}_estimate")
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of revenue per unit for each model category and year.

    Returns the 5th, 50th and 95th percentiles of the sales that have a price, each within 0.1% of
    the true rank.
    """
    quantiles = F.percentile_approx(
        "rev_per_unit", [*PRICE_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        read_sales(spark, data_dir)
        .filter(has_price())
        .groupBy("model_category", "sale_year")
        .agg(
            row_count().alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: business ids frequent enough in the landing data to skew joins.

    A single scan builds a frequent-items sketch per column and task. Only sketches are shuffled,
    and they are merged in two stages so that no task has to read them all.
    """
    # Encode null as "" and prefix all other values with "=" so the sketch can tell them apart.
    encoded_ids = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("item"),
        )
        for name in SALE_IDS
    )
    item = F.col("item")
    top_k = int(1 / HEAVY_HITTER_SHARE) * 2
    return (
        read_landing(spark, data_dir)
        .select(F.inline(F.array(*encoded_ids)))
        .withColumn("merge_group", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {HEAVY_HITTER_COUNTERS})").alias(
                "sketch"
            ),
            row_count().alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS})").alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select("*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
        .select(
            "column_name",
            F.when(item != "", F.substr(item, F.lit(2))).alias("id_value"),
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
    )

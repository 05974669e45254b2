"""Reports on individual car models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.cooccurrence import pair_counts
from starload.operators.joins import lookup
from starload.operators.medians import medians_by_bucket
from starload.plans.car_sales import (
    BRANCH,
    CAR_SALES,
    MODEL,
    SALE_IDS,
    has_price,
    read_gold,
    read_sales,
)
from starload.runtime import materialize

# A price is an outlier beyond this factor of its model's median, if the model has enough sales.
OUTLIER_FACTOR = 2
MIN_SALES_FOR_MEDIAN = 5

MIN_SHARED_BRANCHES = 3

# The median search first narrows to a log-scale price bucket about 2% wide.
_PRICE_BUCKET_WIDTH = 0.02


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose revenue per unit is more than twice or less than half the model's median.

    These are usually values entered in the wrong unit. Product returns and models with fewer than
    five priced sales are excluded.
    """
    sales = read_sales(spark, data_dir).filter(
        F.col("model_id").isNotNull() & has_price()
    )
    price = F.col("rev_per_unit")
    median = F.col("median_price")
    medians = materialize(
        medians_by_bucket(
            sales, ["model_id"], price, F.floor(F.log(price) / _PRICE_BUCKET_WIDTH)
        )
        .filter(F.col("row_count") >= MIN_SALES_FOR_MEDIAN)
        .select("model_id", F.col("median").alias("median_price"))
    )
    direction = F.when(price > median * OUTLIER_FACTOR, "high").when(
        price < median / OUTLIER_FACTOR, "low"
    )
    return (
        lookup(sales, medians, ["model_id"], "inner")
        .select(*SALE_IDS, *CAR_SALES.measures, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def model_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of models sold by the same branches, with their support and lift.

    A pair must share at least three branches. A `lift` above 1 means that more branches sell both
    models than expected by chance.
    """
    gold = read_gold(spark, data_dir)
    sales = gold.facts().filter(F.col("units_sold") > 0)
    # Each branch's set is bounded by the model dimension, which does not grow with sales volume.
    baskets = materialize(
        gold.identify(gold.identify(sales, MODEL), BRANCH)
        .groupBy("branch_id")
        .agg(F.collect_set("model_id").alias("models"))
    )
    support = (
        baskets.select(F.explode("models").alias("model"))
        .groupBy("model")
        .agg(row_count())
    )
    pairs = (
        pair_counts(baskets, "models")
        .toDF("model_a", "model_b", "both_branches")
        .filter(F.col("both_branches") >= MIN_SHARED_BRANCHES)
        .join(support.toDF("model_a", "a_branches"), "model_a")
        .join(support.toDF("model_b", "b_branches"), "model_b")
    )
    count_columns = ["both_branches", "a_branches", "b_branches"]
    count_both, count_a, count_b = (
        F.col(name).cast("double") for name in count_columns
    )
    lift = count_both * baskets.count() / (count_a * count_b)
    return pairs.select("model_a", "model_b", *count_columns, lift.alias("lift"))

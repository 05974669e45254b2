"""Reports on model categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import ratio, row_count, total
from starload.plans.car_sales import (
    BRANCH,
    DATE,
    DEALER,
    MODEL,
    facts_with_date,
    has_price,
    read_gold,
)


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by year, model category and dealer, with all subtotals.

    `rollup_level` is a bitmask of the rolled-up columns: 4 for year, 2 for category, 1 for dealer.
    The fact table is pre-aggregated because the cube expands each input row into eight.
    """
    gold = read_gold(spark, data_dir)
    facts = gold.describe(
        gold.describe(gold.facts(), DATE, "full_date"), MODEL, "model_category"
    )
    pre_aggregated = facts.groupBy(
        F.year("full_date").alias("sale_year"), "model_category", DEALER.key, BRANCH.key
    ).agg(
        row_count().alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units"),
    )
    group_cols = ["sale_year", "model_category", "dealer_id"]
    sum_cols = ["fact_rows", "revenue", "units"]
    return (
        gold.describe(pre_aggregated, DEALER, "dealer_id")
        .cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *(total(name).alias(name) for name in sum_cols),
            F.count_distinct(BRANCH.key).alias("branch_keys"),
        )
        .select("rollup_level", *group_cols, *sum_cols, "branch_keys")
        .withColumn("avg_price", ratio("revenue", "units"))
    )


def category_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model categories by their share of the units sold in each quarter.

    Units are net of returns, facts with a null category form their own group, and ties share a
    rank. The share is null if the quarter's total is not positive.
    """
    gold = read_gold(spark, data_dir)
    quarter_window = Window.partitionBy("quarter_start")
    quarter_units = F.sum("units").over(quarter_window)
    return (
        gold.describe(facts_with_date(gold), MODEL, "model_category")
        .groupBy(
            F.trunc("full_date", "quarter").alias("quarter_start"), "model_category"
        )
        .agg(total("units_sold").alias("units"))
        .withColumn(
            "unit_share", F.when(quarter_units > 0, F.col("units") / quarter_units)
        )
        .withColumn(
            "share_rank", F.rank().over(quarter_window.orderBy(F.desc("units")))
        )
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price and volume indexes.

    Only models sold in both years are included. Prices are weighted by the previous year's units
    (Laspeyres) and volumes by the current year's prices (Paasche), so the product of the two
    indexes equals the revenue ratio.
    """
    gold = read_gold(spark, data_dir)
    price = F.col("price")
    units = F.col("units")
    revenue = F.col("revenue")
    prev_year_window = (
        Window.partitionBy(MODEL.key).orderBy("sale_year").rangeBetween(-1, -1)
    )
    matched_models = (
        facts_with_date(gold)
        .filter(has_price())
        .groupBy(MODEL.key, F.year("full_date").alias("sale_year"))
        .agg(F.sum(revenue).alias("revenue"), F.sum("units_sold").alias("units"))
        .withColumns(
            {
                "price": revenue / units,
                "earlier_units": F.sum(units).over(prev_year_window),
                "earlier_revenue": F.sum(revenue).over(prev_year_window),
            }
        )
        .filter(F.col("earlier_units").isNotNull())
    )
    repriced_revenue = F.sum(price * F.col("earlier_units"))
    return (
        matched_models.join(gold.members(MODEL), MODEL.key)
        .groupBy("model_category", "sale_year")
        .agg(
            row_count().alias("matched_models"),
            (repriced_revenue / F.sum("earlier_revenue")).alias("price_index"),
            (F.sum(revenue) / repriced_revenue).alias("volume_index"),
        )
    )

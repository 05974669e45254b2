"""Reports on branches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_index, month_start
from starload.functions.numbers import row_count, total
from starload.operators.ordering import Running, with_running_aggregates
from starload.plans.car_sales import BRANCH, facts_with_date, read_gold

# A branch qualifies for a class if higher-ranked branches total less than this percent of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def branch_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches with positive revenue and assign ABC classes by cumulative revenue share.

    Class A covers the top branches up to and including the one that reaches 80%, and class B
    continues to 95%. This shows how concentrated revenue is across branches.
    """
    gold = read_gold(spark, data_dir)
    revenue = F.col("revenue")
    prior = F.col("revenue_above")
    by_key = gold.facts().groupBy(BRANCH.key).agg(F.sum(revenue).alias("revenue"))
    by_id = (
        gold.identify(by_key, BRANCH)
        .groupBy("branch_id")
        .agg(total(revenue).alias("revenue"))
    )
    ranked_df = with_running_aggregates(
        by_id.filter(revenue > 0).withColumn("best_first", -revenue),
        groups=[],
        order=["best_first", "branch_id"],
        before={
            "branches_above": Running.total(F.lit(1)),
            "revenue_above": Running.total(revenue),
        },
        after={"revenue_below": Running.total(revenue)},
    )
    grand_total = prior + revenue + F.col("revenue_below")
    prior_decimal = prior.cast("decimal(20, 0)")
    total_decimal = grand_total.cast("decimal(20, 0)")
    abc_class = (
        F.when(prior_decimal * 100 < total_decimal * CLASS_A_PERCENT, "A")
        .when(prior_decimal * 100 < total_decimal * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "branch_id",
        revenue,
        (F.col("branches_above") + 1).alias("branch_rank"),
        (prior + revenue).alias("cumulative_revenue"),
        ((prior + revenue) / grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def branch_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly branch retention, with cohorts defined by the month of first sale.

    Returns one row per cohort and month offset. Any dated fact row makes a branch active in that
    month, and a branch can become active again after a gap.
    """
    gold = read_gold(spark, data_dir)
    months_since = month_index("month") - month_index("cohort_month")
    # Every branch is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_branches").over(Window.partitionBy("cohort_month"))
    return (
        gold.identify(facts_with_date(gold), BRANCH)
        .groupBy("branch_id", month_start(F.col("full_date")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("branch_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(row_count().alias("active_branches"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            "active_branches",
            cohort_size.alias("cohort_size"),
            (F.col("active_branches") / cohort_size).alias("retention"),
            "revenue",
        )
    )

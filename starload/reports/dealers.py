"""Reports on dealers.

Each report aggregates the fact table before applying window functions, so the size of a window
partition depends on the dealer's number of months, days or models rather than its sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_index, month_start
from starload.functions.numbers import total
from starload.plans.car_sales import BRANCH, DEALER, MODEL, facts_with_date, read_gold

TOP_MODELS = 3
TRAILING_DAYS = 28


def top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top three models by revenue, along with the dealer's total revenue.

    Dealers and models are grouped by business id, which combines all surrogate keys of one id.
    Ties are broken by ascending model id.
    """
    gold = read_gold(spark, data_dir)
    window = Window.partitionBy("dealer_id")
    return (
        gold.identify(gold.identify(gold.facts(), MODEL), DEALER)
        .groupBy("dealer_id", "model_id")
        .agg(total("revenue").alias("revenue"), total("units_sold").alias("units"))
        .select(
            "dealer_id",
            F.row_number()
            .over(window.orderBy(F.desc("revenue"), "model_id"))
            .alias("model_rank"),
            "model_id",
            "revenue",
            "units",
            F.sum("revenue").over(window).alias("dealer_revenue"),
        )
        .filter(F.col("model_rank") <= TOP_MODELS)
    )


def dealer_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's monthly revenue with prior-month, prior-year and year-to-date values.

    Offsets are in calendar months, so a comparison is null if the earlier month had no sales.
    Year-over-year growth is null unless the prior-year revenue is positive.
    """
    gold = read_gold(spark, data_dir)
    month_window = Window.partitionBy("dealer_id").orderBy("month_no")
    ytd_window = Window.partitionBy("dealer_id", F.year("month_start")).orderBy(
        "month_no"
    )

    def lag_revenue(months: int) -> Column:
        return F.sum("revenue").over(month_window.rangeBetween(-months, -months))

    base_revenue = F.col("prev_year_revenue")
    yoy_growth = F.when(
        base_revenue > 0, (F.col("revenue") - base_revenue) / base_revenue
    )
    return (
        gold.identify(facts_with_date(gold), DEALER)
        .groupBy("dealer_id", month_start(F.col("full_date")).alias("month_start"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("month_no", month_index("month_start"))
        .withColumn("prev_month_revenue", lag_revenue(1))
        .withColumn("prev_year_revenue", lag_revenue(12))
        .withColumn("year_growth", yoy_growth)
        .withColumn("ytd_revenue", F.sum("revenue").over(ytd_window))
        .drop("month_no")
    )


def dealer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's rolling 28-day revenue and active branch count for each trading day.

    A branch is active from a sale until 28 days pass without one. Each active period emits +1 when
    it starts and -1 when it expires, so a running sum gives the exact distinct branch count
    without exploding each row into 28 windows.
    """
    gold = read_gold(spark, data_dir)
    day = F.col("day")
    branch_window = Window.partitionBy("dealer_id", BRANCH.key).orderBy(day)

    def is_period_boundary(gap: Column) -> Column:
        return F.col(BRANCH.key).isNotNull() & F.coalesce(
            gap >= TRAILING_DAYS, F.lit(True)
        )

    def build_event(event_day: Column, revenue: Column, delta: Column) -> Column:
        return F.struct(
            event_day.alias("day"), revenue.alias("revenue"), delta.alias("branches")
        )

    sale = build_event(day, F.col("revenue"), F.col("opens_spell").cast("int"))
    expiry = build_event(day + TRAILING_DAYS, F.lit(None), F.lit(-1))
    events = F.when(F.col("ends_spell"), F.array(sale, expiry)).otherwise(F.array(sale))
    dealer_window = Window.partitionBy("dealer_id").orderBy(day)
    return (
        gold.identify(facts_with_date(gold), DEALER)
        .groupBy("dealer_id", BRANCH.key, F.unix_date("full_date").alias("day"))
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "opens_spell", is_period_boundary(day - F.lag(day).over(branch_window))
        )
        .withColumn(
            "ends_spell", is_period_boundary(F.lead(day).over(branch_window) - day)
        )
        .select("dealer_id", F.inline(events))
        .groupBy("dealer_id", day)
        .agg(F.sum("revenue").alias("day_revenue"), F.sum("branches").alias("branches"))
        .select(
            "dealer_id",
            F.date_from_unix_date(day).alias("full_date"),
            "day_revenue",
            F.sum("day_revenue")
            .over(dealer_window.rangeBetween(1 - TRAILING_DAYS, 0))
            .alias("revenue_28d"),
            F.sum("branches").over(dealer_window).alias("branches_28d"),
        )
        .filter(F.col("day_revenue").isNotNull())
    )

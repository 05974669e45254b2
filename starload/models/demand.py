"""A forecast of monthly demand per model category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import month_index
from starload.functions.numbers import row_count, row_hash, total
from starload.plans.car_sales import read_sales, sale_date
from starload.runtime import materialize
from starload.sources.tables import SALE_RECORD_SCHEMA

FORECAST_FROM = date(2024, 7, 1)
FORECAST_MONTHS = 6

# Market seasonality is shrunk towards a flat prior, weighted as this many years of data.
_SEASONALITY_PRIOR_YEARS = 0.5

# A category's own seasonality gets weight only when its squared deviation from the market pattern
# exceeds this multiple of the expected sampling noise.
_NOISE_MARGIN = 3


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FORECAST_FROM,
    months: int = FORECAST_MONTHS,
    yearly_growth: float = 1.0,
) -> DataFrame:
    """Forecast monthly units per category from earlier sales, and return them with the actuals.

    Resent records are deduplicated for demand. A category's level comes from its last twelve
    months, or fewer if it is newer. Most categories are too sparse to estimate seasonality and use
    the market's; one that deviates by more than noise is weighted towards its own pattern. A few
    years cannot establish a trend, so none is applied unless `yearly_growth` sets a growth factor.
    """
    month_offset = F.col("ahead")
    units = F.col("units_sold").cast("bigint")
    monthly = materialize(
        read_sales(spark, data_dir)
        .withColumn("ahead", month_index(sale_date()) - month_index(F.lit(first_month)))
        .dropna(subset=["ahead", "model_category"])
        .groupBy(
            "model_category",
            month_offset,
            "units_sold",
            row_hash(SALE_RECORD_SCHEMA.names),
        )
        .agg(row_count().alias("copies"))
        .groupBy("model_category", month_offset)
        .agg(
            total(units * F.col("copies")).alias("units"),
            F.greatest(total(units), F.lit(0)).alias("demand"),
            row_count().alias("records"),
        )
    )
    seasonality, units_per_record = _estimate_market_baseline(
        monthly.filter(month_offset < 0)
    )

    def sum_by_month(col_name: str, offsets: range) -> Column:
        return F.array(
            *(
                total(F.when(month_offset == month, F.col(col_name)))
                for month in offsets
            )
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    history_months = F.least(-F.col("since"), F.lit(12))
    level = F.col("level")
    last_year = F.col("last_year")
    observed, seasonal_shares = (
        F.slice(values, -history_months, history_months)
        for values in (last_year, F.lit(seasonality))
    )
    squared_error = sum_array(
        F.zip_with(
            observed,
            seasonal_shares,
            lambda demand, share: (demand - level * share) ** 2,
        )
    )
    noise_threshold = _NOISE_MARGIN * units_per_record * sum_array(observed)

    def forecast_month(month: int) -> Column:
        season_index = month % 12
        share = seasonality[month % 12]
        seasonal_naive = F.when(
            history_months >= 12 - season_index, last_year[season_index]
        ).otherwise(last_year[11])
        expected = level * share + F.col("own_weight") * (
            seasonal_naive - level * share
        )
        return F.struct(
            F.add_months(F.lit(first_month.replace(day=1)), month).alias("month_start"),
            F.col("actual")[month].alias("actual_units"),
            (expected * yearly_growth ** (month // 12 + 1)).alias("forecast_units"),
        )

    return (
        monthly.groupBy("model_category")
        .agg(
            F.min(month_offset).alias("since"),
            sum_by_month("demand", range(-12, 0)).alias("last_year"),
            sum_by_month("units", range(months)).alias("actual"),
        )
        .filter(F.col("since") < 0)
        .withColumn("level", sum_array(observed) / sum_array(seasonal_shares))
        .withColumn(
            "own_weight",
            F.greatest(1 - F.try_divide(noise_threshold, squared_error), F.lit(0.0)),
        )
        .select(
            "model_category", F.inline(F.array(*map(forecast_month, range(months))))
        )
    )


def _estimate_market_baseline(history: DataFrame) -> tuple[list[float], float]:
    """Estimate the seasonal share of each of the last twelve months, and the mean units per record.

    Only category-years with sales in every month are used, so launches and discontinuations do not
    bias the seasonality. Each is weighted by its minimum monthly demand, which is robust to spikes.
    """
    year = F.floor(F.col("ahead") / 12)
    year_window = Window.partitionBy("model_category", year)
    complete_years = history.select(
        "*",
        row_count().over(year_window).alias("months"),
        F.min("demand").over(year_window).alias("weight"),
        F.try_divide("demand", F.sum("demand").over(year_window)).alias("share"),
    ).filter((F.col("months") == 12) & (F.col("weight") > 0))
    num_years = F.count_distinct(year)
    mean_share = F.sum(F.col("weight") * F.col("share")) / F.sum("weight")
    smoothed_share = (num_years * mean_share + _SEASONALITY_PRIOR_YEARS / 12) / (
        num_years + _SEASONALITY_PRIOR_YEARS
    )
    shares = dict(
        complete_years.groupBy(F.pmod("ahead", F.lit(12))).agg(smoothed_share).collect()
    )
    (units_per_record,) = history.agg(
        F.try_divide(F.sum("demand"), F.sum("records"))
    ).first()
    return [shares.get(month, 1 / 12) for month in range(12)], units_per_record or 1.0

"""Unit price models. All are fitted on log price, so their effects are multiplicative."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.frames import estimate_task_count
from starload.operators.joins import lookup
from starload.operators.medians import medians_by_value_counts
from starload.plans.car_sales import (
    SALE_IDS,
    has_price,
    highest_batch,
    read_sales,
    sale_date,
)
from starload.runtime import cached, materialize

PRICE_EFFECT_SWEEPS = 10

# Prices beyond this factor from their model's median are treated as typos and not trained on.
TYPO_FACTOR = 2

# Each fitted effect is shrunk towards zero, as if this many sales with no effect had been observed.
SHRINKAGE_ROWS = 2

_CELLS_PER_TASK = 10_000
_DAYS_PER_YEAR = 365


def _priced_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a price and a model, adding `log_price`, `sale_date` and `years` since 2000."""
    return (
        sales.filter(has_price() & F.col("model_id").isNotNull())
        .withColumns({"log_price": F.log("rev_per_unit"), "sale_date": sale_date()})
        .withColumn(
            "years", F.datediff("sale_date", F.lit("2000-01-01")) / _DAYS_PER_YEAR
        )
    )


def model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each model's log prices, to show which models gain or lose value.

    A `yearly_slope` of 0.05 means a price increase of about 5% per year. Models need sales on at
    least two distinct days.
    """
    return (
        _priced_sales(read_sales(spark, data_dir))
        .filter(F.col("sale_date").isNotNull())
        .groupBy("model_id")
        .agg(
            row_count().alias("row_count"),
            F.regr_slope("log_price", "years").alias("yearly_slope"),
            F.exp(F.avg("log_price")).alias("typical_price"),
            (F.min("sale_date") < F.max("sale_date")).alias("has_span"),
        )
        .filter("has_span")
        .drop("has_span")
    )


def dealer_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dealer's price premium or discount, controlling for its model mix.

    Model and dealer effects are fitted alternately for ten iterations. A mean over sales equals a
    weighted mean over (dealer, model) aggregates, so sales are read once. The aggregates, at most
    one per dealer and model, are cached by dealer, and each iteration shuffles only model totals.
    """
    weight = F.col("rows")
    price_stats = materialize(
        _priced_sales(read_sales(spark, data_dir))
        .filter(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id", "model_id")
        .agg(row_count().alias("rows"), F.avg("log_price").alias("log_price"))
    )

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(weight * (F.col("log_price") - F.col(effect_col)))

    dealer_window = Window.partitionBy("dealer_id")
    model_effect = (sum_residuals("dealer_effect") / F.sum(weight)).alias(
        "model_effect"
    )
    dealer_effect = sum_residuals("model_effect").over(dealer_window) / F.sum(
        weight
    ).over(dealer_window)
    by_dealer = price_stats.repartition(
        estimate_task_count(price_stats, _CELLS_PER_TASK), "dealer_id"
    )
    with cached(by_dealer.sortWithinPartitions("dealer_id")) as price_stats:
        fitted = price_stats.withColumn("dealer_effect", F.lit(0.0))
        for _ in range(PRICE_EFFECT_SWEEPS):
            model_effects = materialize(fitted.groupBy("model_id").agg(model_effect))
            fitted = lookup(price_stats, model_effects, ["model_id"]).withColumn(
                "dealer_effect", dealer_effect
            )
        price_factor = F.exp(F.first("dealer_effect")).alias("price_factor")
        return materialize(
            fitted.groupBy("dealer_id").agg(
                F.sum(weight).alias("row_count"), price_factor
            )
        )


def predict_prices(
    training: DataFrame, sales: DataFrame, typo_factor: float = TYPO_FACTOR
) -> DataFrame:
    """Fit on `training` and add `predicted_price` to `sales`. Both come from `_priced_sales`.

    Log price is a linear time trend per model, plus a volume discount, plus a dealer markup. Each
    term is fitted on the residuals of the previous ones. An unseen model falls back to the market
    trend, and an unseen dealer to zero markup.
    """
    log_price = F.col("log_price")
    years = F.col("years")
    training = training.select("dealer_id", "model_id", "units_sold", log_price, years)
    approx_medians = medians_by_value_counts(
        training, ["model_id"], F.rint(log_price * 10) / 10
    )
    training = materialize(
        lookup(training, materialize(approx_medians), ["model_id"])
        .filter(F.abs(log_price - F.col("median")) <= math.log(typo_factor))
        .select(*training.columns)
    )

    trend_stats = materialize(
        training.groupBy("model_id").agg(
            F.avg(log_price).alias("level"),
            F.avg(years).alias("centre"),
            F.regr_sxy(log_price, years).alias("rise"),
            F.regr_sxx(log_price, years).alias("spread"),
        )
    )
    predicted_log_price = _trend_log_price(trend_stats)
    effect_tables = [("model_id", trend_stats)]

    def join_effects(df: DataFrame) -> DataFrame:
        joined = df
        for key, table in effect_tables:
            joined = lookup(joined, table, [key], probe=df)
        return joined

    for key, effect_col in (("units_sold", "discount"), ("dealer_id", "markup")):
        effect = F.sum(log_price - predicted_log_price) / (row_count() + SHRINKAGE_ROWS)
        effects = join_effects(training).groupBy(key).agg(effect.alias(effect_col))
        effect_tables.append((key, materialize(effects)))
        predicted_log_price += F.coalesce(effect_col, F.lit(0.0))
    return join_effects(sales).select(
        *sales.columns, F.exp(predicted_log_price).alias("predicted_price")
    )


def _trend_log_price(trend_stats: DataFrame) -> Column:
    """Predict log price from a model's trend, shrinking its slope to the market's if sales are few."""
    market_trend = trend_stats.agg(
        F.avg("level"),
        F.avg("centre"),
        F.sum("rise") / (F.sum("spread") + SHRINKAGE_ROWS),
    )
    market_level, market_centre, market_slope = (
        F.lit(value or 0.0) for value in market_trend.first()
    )
    model_slope = (F.col("rise") + SHRINKAGE_ROWS * market_slope) / (
        F.col("spread") + SHRINKAGE_ROWS
    )
    centred_years = F.col("years") - F.coalesce("centre", market_centre)
    return (
        F.coalesce("level", market_level)
        + F.coalesce(model_slope, market_slope) * centred_years
    )


def unit_price_model(
    spark: SparkSession, data_dir: str, typo_factor: float = TYPO_FACTOR
) -> DataFrame:
    """Train on the earlier batches and predict revenue per unit for each sale in the latest.

    Actual and predicted prices are returned together to expose unusual deals. Training excludes
    prices beyond `typo_factor` from their model's median; pass infinity to keep them all.
    """
    all_sales = read_sales(spark, data_dir)
    is_latest_batch = F.col("batch_no") == F.lit(highest_batch(all_sales))
    sales = _priced_sales(all_sales).dropna(subset=["sale_date", "dealer_id"])
    return predict_prices(
        sales.filter(~is_latest_batch), sales.filter(is_latest_batch), typo_factor
    ).select(
        *SALE_IDS,
        "sale_date",
        F.col("rev_per_unit").alias("actual_price"),
        "predicted_price",
    )

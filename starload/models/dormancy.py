"""Dormancy risk: the probability that a branch has no sales in the next batch."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import epoch_seconds
from starload.functions.numbers import row_count, total
from starload.operators.logistic import fit_logistic
from starload.plans.car_sales import read_landing
from starload.runtime import materialize

# Number of most recent periods that supply training labels, each acting as a "next batch".
_TRAINING_PERIODS = 2

# Lookback for a branch's baseline rate. Newer branches use as many periods as they have.
_BASELINE_PERIODS = 6

# Prior coefficients for the intercept and each feature in `_build_features`: the fewer rows a
# branch sends, the more likely it is to go dormant. A few dozen examples outweigh the prior.
_PRIOR_WEIGHTS = np.array([1.0, -1.5, -0.5, 0.0, 0.0])

_SECONDS_PER_HOUR = 3600


def branch_dormancy_risk(
    spark: SparkSession, data_dir: str, batch_days: int = 91
) -> DataFrame:
    """Predict which branches are absent from the latest batch, alongside the actual outcome.

    Batches vary widely in length, so the earlier ones are bucketed by arrival time into equal
    periods. The period length is the interval between the last two of them, or the expected
    `batch_days` if there is only one. A logistic regression is trained to predict absence in each
    recent period from the preceding ones, and then scores the next period.
    """
    hour = F.floor(epoch_seconds(F.col("landed_at")) / _SECONDS_PER_HOUR).cast("bigint")
    landing = read_landing(spark, data_dir).select(
        "branch_id", "batch_no", hour.alias("hour")
    )
    # Use a high percentile of arrival time as the batch end, so a late outlier does not extend it.
    batches = sorted(
        landing.groupBy("batch_no").agg(F.percentile("hour", 0.995)).collect()
    )
    *batch_ends, _ = [batch_end for _, batch_end in batches] or [None]
    history_end = max(batch_ends, default=0)
    period_hours = (
        max(history_end - sorted(batch_ends)[-2], 1)
        if batch_ends[1:]
        else 24 * batch_days
    )

    is_history = F.col("batch_no") < F.lit(batches[-1][0] if batches else None)
    periods_ago = F.when(
        is_history,
        F.greatest(F.floor((history_end - F.col("hour")) / period_hours), F.lit(0)),
    )
    period_counts = (
        F.count_if(periods_ago == lag)
        for lag in range(_TRAINING_PERIODS + _BASELINE_PERIODS)
    )
    branches = materialize(
        landing.filter(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(
            F.count_if(is_history).alias("history_rows"),
            (F.count_if(~is_history) == 0).alias("dormant"),
            F.max(periods_ago).alias("oldest"),
            F.array(*period_counts).alias("rows"),
        )
        .filter(F.col("history_rows") > 0)
    )
    terms = zip(_fit_weights(branches).tolist(), _build_features(0), strict=True)
    log_odds = sum(weight * feature for weight, feature in terms)
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    return branches.select("branch_id", "history_rows", "dormant", risk)


def _build_features(lag: int) -> list[Column]:
    """Build a branch's features as of `lag` periods before the end of the history.

    The interaction term reflects that an inactive branch with a high baseline has probably closed.
    """
    period_counts = [
        F.col("rows")[period] for period in range(lag, lag + _BASELINE_PERIODS)
    ]
    num_periods = F.least(F.col("oldest") - lag + 1, F.lit(_BASELINE_PERIODS))
    log_baseline = F.log1p(F.try_divide(sum(period_counts), num_periods))
    is_inactive = (period_counts[0] == 0).cast("double")
    return [
        F.lit(1.0),
        log_baseline,
        F.log1p(period_counts[0]),
        is_inactive,
        is_inactive * log_baseline,
    ]


def _fit_weights(branches: DataFrame) -> np.ndarray:
    """Fit the model on all branches, grouped by rounded features so that few rows are collected."""

    def build_example(lag: int) -> Column:
        rounded_features = F.array(
            *(F.round(feature, 1) for feature in _build_features(lag))
        ).alias("features")
        label = (F.col("rows")[lag - 1] == 0).cast("int").alias("missing")
        return F.when(F.col("oldest") >= lag, F.struct(rounded_features, label))

    examples = F.array_compact(
        F.array(*map(build_example, range(1, _TRAINING_PERIODS + 1)))
    )
    grouped = branches.select(F.inline(examples)).groupBy("features")
    label_counts = grouped.agg(total("missing"), row_count())
    training_data = np.array(
        [[*features, *counts] for features, *counts in sorted(label_counts.collect())]
    )
    *design_columns, positives, trials = training_data.reshape(
        -1, len(_PRIOR_WEIGHTS) + 2
    ).T
    return fit_logistic(
        np.column_stack(design_columns),
        positives,
        trials,
        penalty=1,
        prior=_PRIOR_WEIGHTS,
    )

"""Exact medians for groups of any size. Spark's built-in median buffers each group in one task.

The median of n values is the one at position ceil(n / 2). Both functions require non-null values
and return each group's `row_count` and `median`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.joins import lookup
from starload.operators.ordering import Running, with_running_aggregates
from starload.runtime import materialize


def medians_by_value_counts(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute group medians by counting each distinct value. Best for low-cardinality values."""
    frequency = F.col("copies")
    count_below = F.col("below")
    counts = df.groupBy(*group_cols, value.alias("median")).agg(
        row_count().alias("copies")
    )
    cumulative_counts = with_running_aggregates(
        materialize(counts),
        group_cols,
        ["median"],
        before={"below": Running.total(frequency)},
        after={"above": Running.total(frequency)},
    )
    return (
        cumulative_counts.withColumn(
            "row_count", count_below + frequency + F.col("above")
        )
        .filter(
            F.expr("(row_count + 1) div 2").between(
                count_below + 1, count_below + frequency
            )
        )
        .select(*group_cols, "row_count", "median")
    )


def medians_by_bucket(
    df: DataFrame, group_cols: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    """Compute group medians of high-cardinality doubles without shuffling every value.

    `bucket` must be a coarse, non-decreasing function of `value`. The first scan finds each group's
    median bucket, and the second distinguishes only the values within that bucket.
    """
    median_buckets = medians_by_value_counts(df, group_cols, bucket).toDF(
        *group_cols, "_rows", "_middle"
    )
    median_bucket = F.col("_middle")
    masked_value = (
        F.when(bucket < median_bucket, -math.inf)
        .when(bucket > median_bucket, math.inf)
        .otherwise(value)
    )
    joined = lookup(df, materialize(median_buckets), group_cols, null_safe=True)
    return medians_by_value_counts(joined, group_cols, masked_value)

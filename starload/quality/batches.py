"""Per-batch control totals that account for every landing row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.operators.frames import aggregate_sorted
from starload.plans.car_sales import SALE_IDS, SALE_VERSION, read_landing


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's expected effect on the fact table, to reconcile incremental loads.

    Each landing row is classified as superseded within its batch, a new sale, a correction or an
    unchanged resend. Across all batches, `new_sales` sums to the row count of the incrementally
    merged fact table, and `revenue_change` sums to its revenue.
    """
    latest_per_batch = aggregate_sorted(
        read_landing(spark, data_dir),
        [*SALE_IDS, "batch_no"],
        F.max(F.struct(*SALE_VERSION)).alias("latest"),
        row_count().alias("rows"),
    )
    # Each window partition has one row per batch, regardless of how often the sale was sent.
    sale_window = Window.partitionBy(*SALE_IDS).orderBy("batch_no")
    measures = F.struct("latest.revenue", "latest.units_sold")
    prev_measures = F.col("earlier")
    return (
        latest_per_batch.withColumn("earlier", F.lag(measures).over(sale_window))
        .groupBy("batch_no")
        .agg(
            total("rows").alias("landed_rows"),
            total(F.col("rows") - 1).alias("superseded_rows"),
            F.count_if(prev_measures.isNull()).alias("new_sales"),
            F.count_if(prev_measures != measures).alias("corrected_sales"),
            F.count_if(prev_measures == measures).alias("resent_sales"),
            (total("latest.revenue") - total("earlier.revenue")).alias(
                "revenue_change"
            ),
        )
    )

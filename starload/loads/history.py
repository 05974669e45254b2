"""Reconstruct the attribute history that SCD Type 1 updates overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.frames import aggregate_sorted
from starload.operators.ordering import Running, with_running_aggregates
from starload.plans.car_sales import read_landing
from starload.runtime import materialize


def attribute_history(
    df: DataFrame, id_col: str, attribute: str, time_col: str
) -> DataFrame:
    """Return one row per version of a member's attribute, with its validity range and row count.

    If a member has several values at one timestamp, the greatest is used; nulls are ignored. Skewed
    members with very many rows or changes are split across tasks by time.
    """
    value = F.col(attribute)
    timestamp = F.col(time_col)
    df = df.filter(F.col(id_col).isNotNull())
    timeline_df = with_running_aggregates(
        aggregate_sorted(
            df,
            [id_col, time_col],
            F.max(value).alias(attribute),
            row_count().alias("rows"),
        ),
        [id_col],
        [time_col],
        before={
            "previous": Running.greatest(
                F.when(value.isNotNull(), F.struct(timestamp, value))
            )
        },
        after={"later_rows": Running.total(F.col("rows"))},
        probe=df,
    )
    changes_df = timeline_df.filter(
        value.isNotNull() & ~value.eqNullSafe(F.col("previous")[attribute])
    )
    rows_since = (F.col("rows") + F.col("later_rows")).alias("rows_since")
    versions_df = with_running_aggregates(
        materialize(changes_df.select(id_col, time_col, attribute, rows_since)),
        [id_col],
        [time_col],
        before={"earlier_versions": Running.total(F.lit(1))},
        after={"next": Running.least(F.struct(time_col, "rows_since"))},
    )
    return versions_df.select(
        id_col,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        attribute,
        timestamp.alias("valid_from"),
        F.col("next")[time_col].alias("valid_to"),
        (F.col("rows_since") - F.coalesce("next.rows_since", F.lit(0))).alias("rows"),
    )


def dealer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of dealer names, with the number of sales for each version.

    The dimension keeps only the latest name. Here, reverting to an earlier name starts a new
    version, and each version is valid until the next begins.
    """
    history_df = attribute_history(
        read_landing(spark, data_dir), "dealer_id", "dealer_name", "landed_at"
    )
    return history_df.withColumnRenamed("rows", "sale_rows")

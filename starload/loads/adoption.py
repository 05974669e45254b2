"""Taking over gold tables that another tool has registered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import total
from starload.operators.dimension import Dimension
from starload.operators.frames import union_all
from starload.plans.car_sales import CAR_SALES, read_landing
from starload.plans.star import StarTables
from starload.plans.warehouse import Warehouse, layer_schema_name
from starload.runtime import resolve_output_folder


def adopt_and_load(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Load `landing_df` into the tables registered in the gold schema and reconcile the result.

    Returns one row per dimension member after the load, with its prior key, its fact counts before
    and after, and its revenue.
    """
    star = warehouse.star
    existing_tables = {name: warehouse.gold.table(name) for name in star.tables}
    warehouse.load(landing_df, adopt=True)
    before = StarTables(star, existing_tables.__getitem__)
    after = warehouse.registered_tables()

    def reconcile_dimension(dimension: Dimension) -> DataFrame:
        key = F.col(dimension.key).alias("member_key")
        snapshot_dfs = [
            before.members(dimension).select(key, key.alias("prior_key")),
            before.facts().select(key, F.lit(True).alias("before")),
            after.facts().select(key, F.lit(True).alias("after"), "revenue"),
        ]
        members_df = after.members(dimension).select(key, dimension.business_id)
        metrics_df = (
            union_all(snapshot_dfs)
            .groupBy("member_key")
            .agg(
                F.max("prior_key").alias("prior_key"),
                F.count("before").alias("facts_before"),
                F.count("after").alias("facts_after"),
                total("revenue").alias("revenue_after"),
            )
        )
        metric_cols = ["facts_before", "facts_after", "revenue_after"]
        return members_df.join(metrics_df, "member_key", "left").select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.business_id).alias("member_id"),
            "prior_key",
            "member_key",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_cols),
        )

    return union_all(map(reconcile_dimension, star.dimensions))


def warehouse_adoption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, schema: str = "gold"
) -> DataFrame:
    """Adopt the gold tables in `schema`, merge in the sales and return a per-member reconciliation.

    Every member keeps its surrogate key and its facts, and the tables keep their names and any
    extra columns. The other tool's files are copied once and never modified.
    """
    root = resolve_output_folder(spark, out_dir)
    layers = f"{root}/silver", f"{root}/gold", layer_schema_name("silver", root), schema
    return adopt_and_load(
        Warehouse(spark, CAR_SALES, *layers), read_landing(spark, data_dir)
    )

"""Load the orders and shipments fact tables with conformed customer and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import month_start
from starload.functions.numbers import row_count, total
from starload.operators.dimension import Dimension, Feed
from starload.operators.frames import union_all
from starload.operators.joins import KeySample, lookup
from starload.plans.constellation import Constellation, Fact, Role
from starload.plans.warehouse import layer_schema_name
from starload.runtime import materialize, resolve_output_folder
from starload.sources.store import TableStore
from starload.sources.tables import read_table

CUSTOMER = Dimension(
    "customer", "customer_id", feed=Feed("customers", "segment string")
)
DAY = Dimension("date", "day")

_CUSTOMER_ROLE = Role(CUSTOMER, "customer_id", CUSTOMER.key)
_ORDER_DATE_ROLE = Role(DAY, "order_day", "order_date_key")
_SHIP_DATE_ROLE = Role(DAY, "ship_day", "ship_date_key")

ORDERS = Fact("orders", (_CUSTOMER_ROLE, _ORDER_DATE_ROLE), ("value",))
SHIPMENTS = Fact(
    "shipments", (_CUSTOMER_ROLE, _ORDER_DATE_ROLE, _SHIP_DATE_ROLE), ("value",)
)


def shared_dimension_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load orders and shipments with conformed dimensions and compare them by segment and month.

    `backlog_lines` counts the line items shipped in a later month than they were ordered.
    """
    root = resolve_output_folder(spark, out_dir)
    gold = TableStore(spark, f"{root}/gold", layer_schema_name("gold", root))
    with gold.publishing():
        Constellation((ORDERS, SHIPMENTS)).load(gold, _read_sources(spark, data_dir))

    ordered = _denormalize_fact(gold, ORDERS).groupBy(
        "segment", F.col("order_day").alias("month_start")
    )
    shipped = _denormalize_fact(gold, SHIPMENTS).groupBy(
        "segment", F.col("ship_day").alias("month_start")
    )
    metrics_df = union_all(
        [
            ordered.agg(
                row_count().alias("order_count"), F.sum("value").alias("ordered_value")
            ),
            shipped.agg(
                row_count().alias("shipped_lines"),
                F.sum("value").alias("shipped_value"),
                F.count_if(F.col("order_day") < F.col("ship_day")).alias(
                    "backlog_lines"
                ),
            ),
        ]
    )
    keys = ["segment", "month_start"]
    return metrics_df.groupBy(*keys).agg(
        *(total(c).alias(c) for c in metrics_df.drop(*keys).columns)
    )


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    orders_df = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("order_day"),
        F.col("o_totalprice").alias("value"),
    )
    line_items_df = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_shipdate").cast("date").alias("ship_day"),
        F.col("l_extendedprice").alias("value"),
    )
    customers_df = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_mktsegment"
    )
    return {
        ORDERS.name: orders_df,
        SHIPMENTS.name: materialize(
            lookup(line_items_df, orders_df.drop("value"), ["order_id"])
        ),
        CUSTOMER.feed.name: customers_df.toDF("customer_id", "segment"),
    }


def _denormalize_fact(gold: TableStore, fact: Fact) -> DataFrame:
    """Join a fact table to its dimensions, adding `segment` and dates truncated to the month."""
    df = gold.table(fact.table)
    key_sample = KeySample(df, [role.key for role in fact.roles])
    for role in fact.roles:
        attribute = (
            month_start(F.col("day")).alias(role.column)
            if role.dimension == DAY
            else "segment"
        )
        dim_df = gold.table(role.dimension.table).withColumnRenamed(
            role.dimension.key, role.key
        )
        df = lookup(
            df, dim_df.select(role.key, attribute), [role.key], probe=key_sample
        )
    return df

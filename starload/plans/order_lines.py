"""The order lines star schema, which uses the same load steps as car sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension
from starload.operators.joins import KeySample, is_broadcastable, lookup
from starload.operators.silver import Prefix, Ratio
from starload.plans.star import KeyRanges, Star
from starload.sources.tables import read_table

ORDER_DATE = Dimension("date", "order_date")

ORDER_LINES = Star(
    name="order_lines",
    dimensions=(
        Dimension("customer", "customer_id", ("customer_name",)),
        Dimension("supplier", "supplier_id", ("supplier_name",)),
        Dimension("part", "part_id", ("part_category",)),
        ORDER_DATE,
    ),
    measures=("revenue", "units_sold", "rev_per_unit"),
    derivations=(
        Prefix("part_category", "part_name", " "),
        Ratio("rev_per_unit", "revenue", "units_sold"),
    ),
    partitioning=KeyRanges(ORDER_DATE),
)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read denormalized order lines, with nulls for a missing order, customer, supplier or part."""

    def read_columns(table_name: str, **column_mapping: str) -> DataFrame:
        aliased_columns = (
            F.col(source).alias(name) for name, source in column_mapping.items()
        )
        return read_table(spark, data_dir, table_name).select(*aliased_columns)

    lines_df = read_columns(
        "lineitem",
        order_id="l_orderkey",
        supplier_id="l_suppkey",
        part_id="l_partkey",
        revenue="l_extendedprice",
        units_sold="l_quantity",
    )
    orders_df = read_columns(
        "orders",
        order_id="o_orderkey",
        customer_id="o_custkey",
        order_date="o_orderdate",
    ).withColumn("order_date", F.col("order_date").cast("date"))
    customers_df = read_columns(
        "customer", customer_id="c_custkey", customer_name="c_name"
    )
    suppliers_df = read_columns(
        "supplier", supplier_id="s_suppkey", supplier_name="s_name"
    )
    parts_df = read_columns("part", part_id="p_partkey", part_name="p_name")

    # Join customers to orders first, so that every join key is sampled from a plain table scan.
    key_sample = KeySample(lines_df, ["order_id", "supplier_id", "part_id"])
    lookup_dfs = {"supplier_id": suppliers_df, "part_id": parts_df}
    broadcast_keys = [
        key for key, lookup_df in lookup_dfs.items() if is_broadcastable(lookup_df)
    ]
    shuffle_keys = [key for key in reversed(lookup_dfs) if key not in broadcast_keys]
    lookup_dfs["order_id"] = lookup(orders_df, customers_df, ["customer_id"])

    # Keep shuffled rows narrow: orders, the widest lookup, is the last join before the broadcasts.
    for key in (*shuffle_keys, "order_id", *broadcast_keys):
        lines_df = lookup(lines_df, lookup_dfs[key], [key], probe=key_sample)
    return lines_df.select(
        "part_id",
        "supplier_id",
        "order_id",
        "revenue",
        "units_sold",
        "customer_id",
        "order_date",
        "customer_name",
        "supplier_name",
        "part_name",
    )

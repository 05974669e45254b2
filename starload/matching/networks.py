"""Dealer networks: the connected components of the dealer-branch sales graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import has_text
from starload.operators.components import connected_components
from starload.operators.joins import lookup, with_group_aggregates
from starload.plans.car_sales import read_landing
from starload.runtime import materialize


def dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dealers and branches connected by sales into networks, keyed by the minimum dealer id.

    A branch may sell for several dealers, which makes their figures interdependent. Returns one row
    per dealer and per branch, with the size of its network.
    """
    edges = materialize(
        read_landing(spark, data_dir)
        .filter(has_text("dealer_id") & has_text("branch_id"))
        .select("dealer_id", "branch_id")
        .distinct()
    )
    dealers = materialize(connected_components(edges, "dealer_id", "branch_id"))
    min_dealer_per_branch = edges.groupBy("branch_id").agg(
        F.min("dealer_id").alias("dealer_id")
    )
    branches = lookup(min_dealer_per_branch, dealers, ["dealer_id"], probe=edges)
    members = (
        dealers.select(F.lit("dealer"), "dealer_id", "root")
        .union(branches.select(F.lit("branch"), "branch_id", "root"))
        .toDF("member_type", "member_id", "network_id")
    )
    is_dealer = F.col("member_type") == "dealer"
    return with_group_aggregates(
        members,
        ["network_id"],
        F.count_if(is_dealer).alias("network_dealers"),
        F.count_if(~is_dealer).alias("network_branches"),
    )

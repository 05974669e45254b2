"""Integrity checks for the gold tables and reconciliation against the landing data."""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.operators.dimension import Dimension
from starload.operators.frames import aggregate_sorted, union_all
from starload.operators.joins import lookup
from starload.plans.car_sales import (
    CAR_SALES,
    SALE_IDS,
    SALE_VERSION,
    read_gold,
    read_landing,
)
from starload.plans.star import StarTables


def star_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many sales a plain join to the dimensions would leave unmatched or fan out.

    Only match counts are joined, so the fanned-out rows are never materialized.
    """
    gold = read_gold(spark, data_dir)
    landing = read_landing(spark, data_dir)
    match_columns = {
        f"{dimension.name}_matches": dimension for dimension in CAR_SALES.dimensions
    }
    joined_df = landing
    for name, dimension in match_columns.items():
        counts = (
            gold.members(dimension)
            .groupBy(dimension.business_id)
            .agg(row_count().alias(name))
        )
        joined_df = lookup(joined_df, counts, [dimension.business_id], probe=landing)
    fanout = reduce(mul, (F.greatest(name, F.lit(1)) for name in match_columns))
    return (
        joined_df.fillna(0, list(match_columns))
        .groupBy(*match_columns)
        .agg(
            row_count().alias("landing_rows"), total("revenue").alias("landing_revenue")
        )
        .withColumn("joined_rows", F.col("landing_rows") * fanout)
        .withColumn("joined_revenue", F.col("landing_revenue") * fanout)
    )


def audit_dimension(tables: StarTables, dimension: Dimension) -> DataFrame:
    """Return one row counting duplicate IDs, unused members, and null-key and orphan facts."""
    key = F.col(dimension.key)
    fact_count = F.col("facts")
    members = tables.members(dimension)
    fact_refs = tables.facts().select(key, "revenue", F.lit(False).alias("is_member"))
    by_key = (
        union_all([fact_refs, members.select(key, F.lit(True).alias("is_member"))])
        .groupBy(key)
        .agg(
            F.count_if("is_member").alias("members"),
            F.count_if(~F.col("is_member")).alias("facts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    by_id = members.groupBy(dimension.business_id).agg(
        (row_count() > 1).alias("repeated")
    )
    in_dimension = F.col("members") > 0
    is_orphan = key.isNotNull() & ~in_dimension
    return union_all([by_key, by_id.select("repeated")]).agg(
        F.lit(dimension.name).alias("dimension"),
        total("members").alias("member_rows"),
        F.max(F.when(in_dimension, key)).alias("max_key"),
        F.count_if("repeated").alias("repeated_ids"),
        F.count_if(in_dimension & (fact_count == 0)).alias("unused_rows"),
        total(F.when(key.isNull(), fact_count)).alias("null_key_facts"),
        total(F.when(is_orphan, fact_count)).alias("orphan_facts"),
        total(F.when(is_orphan, F.col("revenue"))).alias("orphan_revenue"),
    )


def gold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dimension for duplicate IDs, unused members and referential integrity.

    Returns one row per dimension. An orphan is a fact row whose key is not in the dimension; its
    revenue is missing from any report that joins the two.
    """
    gold = read_gold(spark, data_dir)
    return union_all(
        audit_dimension(gold, dimension) for dimension in CAR_SALES.dimensions
    )


def landing_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, landing-only and gold-only sales per dealer.

    Sales are matched on business IDs, using the latest landing version. A sale is `equal` only if
    it appears exactly once in the fact table, with the same revenue and units.
    """
    version = F.struct(*SALE_VERSION).alias("landed")
    landing_sales = read_landing(spark, data_dir).select(*SALE_IDS, version)
    gold_sales = (
        read_gold(spark, data_dir).with_ids().select(*SALE_IDS, "revenue", "units_sold")
    )
    sales = aggregate_sorted(
        union_all([landing_sales, gold_sales]),
        SALE_IDS,
        F.max("landed").alias("landed"),
        F.count_if(F.col("landed").isNull()).alias("fact_rows"),
        F.sum("revenue").alias("gold_revenue"),
        F.sum("units_sold").alias("gold_units"),
    )
    is_equal = (
        (F.col("fact_rows") == 1)
        & F.col("gold_revenue").eqNullSafe(F.col("landed.revenue"))
        & F.col("gold_units").eqNullSafe(F.col("landed.units_sold"))
    )
    status = (
        F.when(F.col("fact_rows") == 0, "landing_only")
        .when(F.col("landed").isNull(), "gold_only")
        .when(is_equal, "equal")
        .otherwise("different")
    )
    return sales.groupBy("dealer_id", status.alias("status")).agg(
        row_count().alias("sale_count"),
        total("landed.revenue").alias("landing_revenue"),
        total("gold_revenue").alias("gold_revenue"),
    )

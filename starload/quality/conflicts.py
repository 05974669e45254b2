"""Checks for conflicting landing rows that a load would have to resolve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, total
from starload.functions.text import ascii_lower
from starload.operators.joins import with_group_aggregates
from starload.plans.car_sales import (
    BRANCH,
    CAR_SALES,
    DATE,
    DEALER,
    SALE_IDS,
    read_gold,
    read_landing,
    sale_date,
)
from starload.plans.star import MEMBER_COLUMNS


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch and dealer IDs that have multiple names within one batch.

    A load has to pick one name. Every name, including null, is listed with its row count and latest
    arrival time. A name change between batches is a normal rename, not a conflict.
    """
    member_structs = (
        F.struct(
            F.lit(dimension.name).alias("dimension"),
            F.col("batch_no"),
            F.col(dimension.business_id).alias("member_id"),
            F.col(dimension.attributes[0]).alias("member_name"),
        )
        for dimension in (BRANCH, DEALER)
    )
    group_keys = ["dimension", "batch_no", "member_id"]
    name_stats = (
        read_landing(spark, data_dir)
        .select(F.inline(F.array(*member_structs)), "landed_at")
        .groupBy(*group_keys, "member_name")
        .agg(row_count().alias("row_count"), F.max("landed_at").alias("last_landed_at"))
    )
    name_counts = with_group_aggregates(
        name_stats, group_keys, row_count().alias("name_count")
    )
    return name_counts.filter(F.col("name_count") > 1)


def member_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ from a more frequent ID only in ASCII case or surrounding spaces.

    A load matches IDs exactly, so each variant would become a separate member. The result maps each
    variant to its `usual_id`: the most frequent spelling, with ties broken by the smallest ID.
    """
    variants = (
        CAR_SALES.mentions(read_landing(spark, data_dir), "revenue")
        .groupBy(*MEMBER_COLUMNS)
        .agg(row_count().alias("row_count"), total("revenue").alias("revenue"))
        .filter(F.trim("member_id") != "")
        .withColumn("plain_id", ascii_lower(F.trim("member_id")))
    )
    canonical = F.min(
        F.struct((-F.col("row_count")).alias("rarity"), "member_id")
    ).alias("usual")
    return (
        with_group_aggregates(variants, ["dimension", "plain_id"], canonical)
        .select(
            *MEMBER_COLUMNS,
            F.col("usual.member_id").alias("usual_id"),
            "row_count",
            (-F.col("usual.rarity")).alias("usual_rows"),
            "revenue",
        )
        .filter(F.col("member_id") != F.col("usual_id"))
    )


def fact_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales within a batch and report whether their measures differ.

    A merge has to pick one of the duplicates. A `figure_count` of 1 means their measures are
    identical, so the choice does not matter.
    """
    return (
        read_landing(spark, data_dir)
        .groupBy("batch_no", *SALE_IDS, "revenue", "units_sold")
        .agg(row_count().alias("rows"))
        .groupBy("batch_no", *SALE_IDS)
        .agg(
            F.sum("rows").alias("row_count"),
            row_count().alias("figure_count"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .filter(F.col("row_count") > 1)
    )


def date_id_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most frequent sale date for each date ID with the date dimension.

    The ID is opaque and manually entered dates are often wrong, so the mode is used. Ties are
    broken by the earliest date.
    """
    num_rows = F.col("rows")
    has_date = F.col("sale_date").isNotNull()
    mode = F.min(F.when(has_date, F.struct((-num_rows).alias("rarity"), "sale_date")))
    landing_dates = (
        read_landing(spark, data_dir)
        .filter(F.col("date_id").isNotNull())
        .groupBy("date_id", sale_date().alias("sale_date"))
        .agg(row_count().alias("rows"))
        .groupBy("date_id")
        .agg(
            total(num_rows).alias("row_count"),
            total(F.when(~has_date, num_rows)).alias("undated_rows"),
            F.count("sale_date").alias("distinct_dates"),
            mode["sale_date"].alias("usual_date"),
            F.coalesce(-mode["rarity"], F.lit(0)).alias("usual_rows"),
        )
    )
    gold_dates = (
        read_gold(spark, data_dir)
        .members(DATE)
        .groupBy("date_id")
        .agg(F.min_by("full_date", DATE.key).alias("gold_full_date"))
    )
    dates_match = F.coalesce(
        F.col("usual_date") == F.col("gold_full_date"), F.lit(False)
    )
    return landing_dates.join(gold_dates, "date_id", "left").withColumn(
        "agrees", dates_match
    )

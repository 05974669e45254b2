"""Jobs that create or upsert a single dimension, or preview a load's changes to all dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.loads.silver import get_or_build_silver, silver_for_merge
from starload.operators.dimension import (
    Dimension,
    allocate_surrogate_keys,
    classify_members,
    distinct_member_versions,
)
from starload.operators.frames import latest_per_key, union_all
from starload.operators.joins import lookup
from starload.plans.car_sales import (
    BRANCH,
    CAR_SALES,
    DATE,
    DEALER,
    MODEL,
    read_feeds,
    read_gold,
    read_sales,
)
from starload.plans.warehouse import Warehouse
from starload.runtime import parallel_map, materialize


def dim_branch_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the branch dimension: one surrogate key per branch id, with its latest name."""
    return _create_dimension(spark, data_dir, out_dir, BRANCH)


def dim_dealer_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the dealer dimension: one surrogate key per dealer id, with its latest name."""
    return _create_dimension(spark, data_dir, out_dir, DEALER)


def dim_model_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the model dimension: one surrogate key per model id, with its category."""
    return _create_dimension(spark, data_dir, out_dir, MODEL)


def dim_date_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the date dimension: one surrogate key per date id, even if its source dates differ."""
    return _create_dimension(spark, data_dir, out_dir, DATE)


def dim_branch_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the branch dimension: existing branches keep their keys and get their latest names.

    Returns the full dimension table. `prior_key` is null for members inserted by this run.
    """
    return _upsert_dimension(spark, data_dir, out_dir, BRANCH)


def dim_dealer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the dealer dimension: existing dealers keep their keys and get their latest names.

    Returns the full dimension table. `prior_key` is null for members inserted by this run.
    """
    return _upsert_dimension(spark, data_dir, out_dir, DEALER)


def dim_model_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the model dimension: existing models keep their keys and get the derived category.

    Returns the full dimension table. `prior_key` is null for members inserted by this run.
    """
    return _upsert_dimension(spark, data_dir, out_dir, MODEL)


def dim_date_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming date ids into the date dimension, with the calendar feed's attributes.

    New dates get all attributes of their latest feed row; existing dates update only the day and
    weekday. Returns the full dimension table. `prior_key` is null for members inserted by this run.
    """
    return _upsert_dimension(spark, data_dir, out_dir, DATE)


def member_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the incoming members of every dimension as already in gold or new.

    Each distinct (id, attribute) pair appears as `old` once per matching gold key, or as `new` once
    with a null key. This shows how much a load would grow each dimension.
    """
    gold = read_gold(spark, data_dir)
    sales_df = read_sales(spark, data_dir)

    def classify_dimension(dimension: Dimension) -> DataFrame:
        attribute = (
            F.col(dimension.attributes[0]) if dimension.attributes else F.lit(None)
        )
        return classify_members(gold.members(dimension), sales_df, dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.business_id).alias("member_id"),
            attribute.cast("string").alias("attribute"),
            F.col(dimension.key).alias("member_key"),
            F.when(F.col(dimension.key).isNull(), "new")
            .otherwise("old")
            .alias("status"),
        )

    return union_all(parallel_map(spark, classify_dimension, CAR_SALES.dimensions))


def dimension_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and categories that a load would overwrite, since gold keeps no history.

    Returns one row per dimension row and attribute that differs from its latest incoming value.
    """
    gold = read_gold(spark, data_dir)
    sales_df = read_sales(spark, data_dir)

    def find_changes(dimension: Dimension, attribute: str) -> DataFrame:
        id_cols = [dimension.business_id]
        recency = CAR_SALES.recency
        latest_df = latest_per_key(
            distinct_member_versions(sales_df, dimension, recency), id_cols, recency
        )
        new_values_df = latest_df.select(*id_cols, F.col(attribute).alias("new_value"))
        return (
            lookup(
                gold.members(dimension), new_values_df, id_cols, "inner", null_safe=True
            )
            .filter(~F.col(attribute).eqNullSafe(F.col("new_value")))
            .select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("member_key"),
                F.col(dimension.business_id).alias("member_id"),
                F.lit(attribute).alias("attribute"),
                F.col(attribute).alias("old_value"),
                "new_value",
            )
        )

    return union_all(
        find_changes(d, name) for d in CAR_SALES.dimensions for name in d.attributes
    )


def dense_key_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview new members' surrogate keys: consecutive, in id order, after the current maximum.

    Keys are allocated as in a real load, but nothing is published.
    """
    gold = read_gold(spark, data_dir)
    sales_df = read_sales(spark, data_dir)

    def allocate_keys(dimension: Dimension) -> DataFrame:
        members_df = gold.members(dimension)
        id_col = dimension.business_id
        source_ids_df = materialize(sales_df.select(id_col).distinct())
        max_key = members_df.agg(F.max(dimension.key)).first()[0] or 0
        return allocate_surrogate_keys(
            members_df, source_ids_df, dimension, max_key
        ).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(id_col).alias("member_id"),
            F.col(dimension.key).alias("new_key"),
        )

    return union_all(parallel_map(spark, allocate_keys, CAR_SALES.dimensions))


def with_prior_keys(
    members_df: DataFrame, before_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a `prior_key` column: the member's key if it exists in `before_df`, otherwise null."""
    key = dimension.key
    prior_keys_df = before_df.select(key, F.col(key).alias("prior_key"))
    non_key_cols = [name for name in before_df.columns if name != key]
    return lookup(members_df, prior_keys_df, [key]).select(
        key, "prior_key", *non_key_cols
    )


def _create_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.load_dimensions(get_or_build_silver(warehouse, data_dir), dimension)
    return warehouse.gold.table(dimension.table).select(
        dimension.key, *dimension.columns
    )


def _upsert_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    existing = read_gold(spark, data_dir)
    warehouse.adopt(existing, [dimension.table])
    silver = silver_for_merge(warehouse, data_dir, out_dir)
    warehouse.load_dimensions(silver, dimension, feeds=read_feeds(spark, data_dir))
    dimension_df = warehouse.gold.table(dimension.table)
    return with_prior_keys(dimension_df, existing.members(dimension), dimension)

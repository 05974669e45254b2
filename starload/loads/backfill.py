"""Handle late-arriving dimension members by holding their sales instead of storing null keys."""

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import join_matching_labels
from starload.operators.bloom import BroadcastBloomFilter
from starload.operators.dimension import Dimension, min_key_per_id
from starload.operators.increments import find_new_rows
from starload.operators.joins import (
    KeySample,
    is_broadcastable,
    lookup,
    is_estimated_broadcastable,
)
from starload.plans.car_sales import (
    CAR_SALES,
    SALE_IDS,
    SALE_KEYS,
    read_gold,
    read_sales,
)
from starload.plans.loading import insert_facts, load_dimension
from starload.plans.star import StarTables
from starload.plans.warehouse import Warehouse
from starload.runtime import parallel_map, run_in_parallel, materialize

ADMITTED_SALES = "admitted_sales"
HELD_SALES = "held_sales"
RELEASED_SALES = "released_sales"


def _is_unknown(dimension: Dimension) -> Column:
    return F.col(dimension.business_id).isNotNull() & F.col(dimension.key).isNull()


def _unknown_dimension_names(warehouse: Warehouse) -> Column:
    """Return a column listing the dimensions where a row's business id has no surrogate key."""
    return join_matching_labels(
        {d.name: _is_unknown(d) for d in warehouse.star.dimensions}
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _materialize_dimension_keys(spark: SparkSession, tables: StarTables) -> StarTables:
    """Materialize one key per id for each dimension, so joins are planned on actual sizes."""
    star = tables.star
    min_key_dfs = [
        min_key_per_id(tables.members(dimension), dimension)
        for dimension in star.dimensions
    ]
    key_dfs = parallel_map(spark, materialize, min_key_dfs)
    return StarTables(
        star, dict(zip(star.dimension_tables, key_dfs, strict=True)).__getitem__
    )


def _unknown_ids(
    tables: StarTables, rows: DataFrame, dimension: Dimension
) -> DataFrame:
    """Materialize the ids in `rows` missing from the dimension. Only distinct ids are shuffled."""
    id_cols = [dimension.business_id]
    source_ids_df = (
        rows.select(*id_cols)
        .filter(F.col(dimension.business_id).isNotNull())
        .distinct()
    )
    members_df = min_key_per_id(tables.members(dimension), dimension)
    return materialize(
        materialize(source_ids_df).join(members_df.hint("merge"), id_cols, "anti")
    )


def _split_by_unknown_ids(
    tables: StarTables, silver: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `silver` into rows with an unknown id and the remaining rows with their surrogate keys.

    Unmatched rows are materialized with their missing dimensions in `waited_for`. Broadcastable
    dimensions are joined first. Unmatched rows need no keys, so for a large dimension they are
    joined only to its unknown ids, after a Bloom filter has removed most other rows.
    """
    spark = silver.sparkSession
    dimensions = tables.star.dimensions
    key_tables = _materialize_dimension_keys(spark, tables)
    small_dims = [d for d in dimensions if is_broadcastable(key_tables.members(d))]
    large_dims = [d for d in dimensions if d not in small_dims]
    keyed_df = key_tables.with_keys(silver, *small_dims) if small_dims else silver
    maybe_unmatched = _any(map(_is_unknown, small_dims))
    matched_df = keyed_df.filter(~maybe_unmatched)
    if large_dims:
        matched_df = key_tables.with_keys(matched_df, *large_dims).filter(
            ~_any(map(_is_unknown, large_dims))
        )

    unknown_id_dfs = parallel_map(
        spark, partial(_unknown_ids, key_tables, silver), large_dims
    )
    for dimension, ids_df in zip(large_dims, unknown_id_dfs, strict=True):
        keyed_df = BroadcastBloomFilter(ids_df, ids_df.columns).mark(
            keyed_df, f"_may_lack_{dimension.name}"
        )
        maybe_unmatched |= F.col(f"_may_lack_{dimension.name}")
    candidates_df = keyed_df.filter(maybe_unmatched)
    sample = KeySample(silver, [d.business_id for d in large_dims])
    missing_flags = {dimension.name: _is_unknown(dimension) for dimension in dimensions}
    for dimension, ids_df in zip(large_dims, unknown_id_dfs, strict=True):
        flag = f"_lacks_{dimension.name}"
        candidates_df = lookup(
            candidates_df,
            ids_df.withColumn(flag, F.lit(True)),
            ids_df.columns,
            probe=sample,
        )
        missing_flags[dimension.name] = F.col(flag)
    labeled_df = candidates_df.select(
        *silver.columns, join_matching_labels(missing_flags).alias("waited_for")
    )
    return materialize(labeled_df.filter(F.col("waited_for") != "")), matched_df


def load_or_hold(
    warehouse: Warehouse, silver: DataFrame, lookup_tables: StarTables | None = None
) -> None:
    """Insert rows whose members are all in `lookup_tables` into the fact table and hold the rest.

    `lookup_tables` defaults to the warehouse's tables. Only potentially unmatched rows are shuffled
    with all their columns; the rest are pruned to the columns the fact table needs.
    """
    gold = warehouse.gold
    tables = lookup_tables or warehouse.tables()
    with gold.publishing():
        if is_estimated_broadcastable(silver):
            keyed_df = materialize(tables.with_keys(silver))
            keyed_df = keyed_df.withColumn(
                "waited_for", _unknown_dimension_names(warehouse)
            )
            is_unmatched = F.col("waited_for") != ""
            held_df = keyed_df.filter(is_unmatched).select(
                *silver.columns, "waited_for"
            )
            matched_df = keyed_df.filter(~is_unmatched)
        else:
            held_df, matched_df = _split_by_unknown_ids(tables, silver)
        run_in_parallel(
            warehouse.spark,
            lambda: insert_facts(gold, tables, matched_df),
            lambda: gold.write(
                HELD_SALES, gold.read_like(HELD_SALES, held_df).unionByName(held_df)
            ),
        )


def add_inferred_members(warehouse: Warehouse) -> None:
    """Add an inferred member for each unknown id in held rows. Existing members are unchanged."""
    held_df = warehouse.gold.read(HELD_SALES)

    def add_members(dimension: Dimension) -> None:
        ids_df = _unknown_ids(warehouse.tables(), held_df, dimension)
        unmatched_df = lookup(held_df, ids_df, ids_df.columns, "semi")
        load_dimension(warehouse.gold, warehouse.star, dimension, unmatched_df)

    with warehouse.gold.publishing():
        parallel_map(warehouse.spark, add_members, warehouse.star.dimensions)


def release_held_rows(warehouse: Warehouse) -> None:
    """Move held rows whose dimension members now all exist to the fact table, and log them.

    The three tables are published atomically, so each row moves exactly once.
    """
    gold, tables = warehouse.gold, warehouse.tables()
    held_df = gold.read(HELD_SALES)
    is_unmatched = _unknown_dimension_names(warehouse) != ""
    with gold.publishing():
        key_tables = (
            tables
            if is_estimated_broadcastable(held_df)
            else _materialize_dimension_keys(warehouse.spark, tables)
        )
        keyed_df = materialize(key_tables.with_keys(held_df))
        released_df = gold.append(RELEASED_SALES, keyed_df.filter(~is_unmatched))
        run_in_parallel(
            warehouse.spark,
            lambda: insert_facts(gold, tables, released_df),
            lambda: gold.write(
                HELD_SALES, keyed_df.filter(is_unmatched).select(*held_df.columns)
            ),
        )


def late_member_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table without sales of unknown members, then backfill those members and sales.

    Later runs process only newly landed sales. An inferred member counts as unknown until it exists
    in the gold tables in `data_dir`, so all of its sales are reported. Returns the sales that were
    held, with the dimensions they were missing and the surrogate keys they were assigned.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    gold = warehouse.gold
    source_gold = read_gold(spark, data_dir)
    sales_df = read_sales(spark, data_dir)
    warehouse.adopt(source_gold, CAR_SALES.dimension_tables)
    confirmed_members = {
        d.table: gold.read(d.table).join(
            min_key_per_id(source_gold.members(d), d), d.business_id, "semi"
        )
        for d in CAR_SALES.dimensions
    }
    with gold.publishing():
        if ADMITTED_SALES in gold:
            sales_df = find_new_rows(
                sales_df, gold.read(ADMITTED_SALES), F.to_date("landed_at")
            )
        ingested_df = gold.append(ADMITTED_SALES, sales_df)
        load_or_hold(
            warehouse, ingested_df, StarTables(CAR_SALES, confirmed_members.__getitem__)
        )
    add_inferred_members(warehouse)
    release_held_rows(warehouse)
    released_df = warehouse.gold.read(RELEASED_SALES)
    return released_df.select(
        *SALE_IDS, "revenue", "units_sold", "waited_for", *SALE_KEYS
    )

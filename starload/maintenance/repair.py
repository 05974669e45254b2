"""Key repair, deduplication and schema evolution jobs for the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.operators.dimension import Dimension, distinct_member_versions
from starload.operators.frames import aggregate_sorted, latest_per_key
from starload.operators.joins import lookup
from starload.operators.ordering import with_row_number
from starload.plans.car_sales import CAR_SALES, MODEL, read_gold, read_landing
from starload.plans.loading import clear_reserved_keys, write_fact
from starload.plans.periods import archive_table
from starload.plans.star import Star, StarTables
from starload.plans.warehouse import Warehouse
from starload.runtime import parallel_map, materialize


def key_map_table(dimension: Dimension) -> str:
    """Return the name of the table that maps `old_key` to `new_key` for the latest repair."""
    return f"key_map_{dimension.name}"


def repair_keys(warehouse: Warehouse, source: StarTables) -> None:
    """Publish the `source` tables with one member per business ID and consecutive keys from 1.

    Each ID keeps the attributes of its lowest old key. Orphaned foreign keys are set to null.
    """
    gold, star = warehouse.gold, warehouse.star
    if archive_table(star) in gold:
        raise ValueError(
            "the archive of closed periods never changes, so its keys must stay"
        )

    def rekey_dimension(dimension: Dimension) -> DataFrame:
        dim_df = source.members(dimension)
        id_cols = [dimension.business_id]
        min_key_row = F.min_by(F.struct(*dim_df.columns), dimension.key)
        deduped_df = (
            dim_df.groupBy(*id_cols).agg(min_key_row.alias("member")).select("member.*")
        )
        rekeyed_df = with_row_number(deduped_df, dimension.key, id_cols)
        old_keys_df = dim_df.select(*id_cols, F.col(dimension.key).alias("old_key"))
        new_keys_df = rekeyed_df.select(*id_cols, F.col(dimension.key).alias("new_key"))
        gold.write(dimension.table, rekeyed_df)
        gold.write(
            key_map_table(dimension),
            lookup(old_keys_df, new_keys_df, id_cols, null_safe=True),
        )
        return gold.read(key_map_table(dimension))

    existing_df = source.read(star.fact_table)
    with gold.publishing():
        fact_df = existing_df
        key_maps = parallel_map(warehouse.spark, rekey_dimension, star.dimensions)
        for key, key_map_df in zip(star.keys, key_maps, strict=True):
            new_keys_df = key_map_df.select(F.col("old_key").alias(key), "new_key")
            fact_df = lookup(fact_df, new_keys_df, [key], probe=existing_df)
            fact_df = fact_df.withColumn(key, F.col("new_key")).select(
                *existing_df.columns
            )
        write_fact(gold, warehouse.tables(), fact_df)
        clear_reserved_keys(gold)


def gold_key_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, assign consecutive surrogate keys, and rekey the fact table.

    Fact rows resolve to the same business IDs as before. Old-to-new key mappings are published with
    the tables for downstream consumers that store keys. Returns the rekeyed fact table.
    """
    existing_tables = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing_tables, out_dir)
    repair_keys(warehouse, warehouse.tables(otherwise=existing_tables))
    return warehouse.registered_tables().facts()


def deduplicate_facts(fact_df: DataFrame, star: Star) -> DataFrame:
    """Return one row per composite key, with the number of dropped duplicates in `removed_rows`.

    Keeps the latest row if the table has recency columns, or else the one with the highest measures.
    """
    order_cols = [
        *(name for name in star.recency if name in fact_df.columns),
        *star.measures,
    ]
    order_cols += fact_df.drop(*order_cols, *star.keys).columns
    max_row = F.max(F.struct(*order_cols)).alias("kept")
    duplicate_count = (row_count() - 1).alias("removed_rows")
    deduped_df = aggregate_sorted(fact_df, star.keys, max_row, duplicate_count)
    return deduped_df.select("kept.*", *star.keys, "removed_rows")


def fact_duplicate_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table by composite key and report the number of rows removed per key.

    The initial load keeps duplicate sales, and merges never remove them. One row per key is kept
    unchanged; measures are not summed.
    """
    existing_tables = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing_tables, out_dir)
    tables = warehouse.tables(otherwise=existing_tables)
    deduped_df = materialize(deduplicate_facts(tables.whole_facts(), CAR_SALES))
    write_fact(warehouse.gold, tables, deduped_df.drop("removed_rows"))
    return deduped_df.select(*CAR_SALES.fact_columns, "removed_rows")


def add_attribute(
    warehouse: Warehouse, dimension: Dimension, attribute: str, df: DataFrame
) -> None:
    """Add `attribute` to a dimension, backfilled with each ID's latest non-null value in `df`."""
    gold = warehouse.gold
    id_cols = [dimension.business_id]
    recency = warehouse.star.recency
    attribute_dim = Dimension(dimension.name, dimension.business_id, (attribute,))
    versions_df = distinct_member_versions(
        df.filter(F.col(attribute).isNotNull()), attribute_dim, recency
    )
    latest_df = latest_per_key(versions_df, id_cols, recency).select(
        *attribute_dim.columns
    )
    dim_df = gold.read(dimension.table).drop(attribute)
    gold.write(dimension.table, lookup(dim_df, latest_df, id_cols, null_safe=True))


def dim_model_add_attribute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add `product_name` to the model dimension and backfill it from the sales data.

    Each model gets its latest non-null product name. No members are added, and the surrogate keys
    and table name are unchanged.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.adopt(read_gold(spark, data_dir), [MODEL.table])
    add_attribute(warehouse, MODEL, "product_name", read_landing(spark, data_dir))
    return warehouse.gold.table(MODEL.table)

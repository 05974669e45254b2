"""Recover dimension keys for fact rows with a null or orphaned foreign key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.functions.text import join_matching_labels
from starload.operators.bloom import split_by_bloom_filter_if_large
from starload.operators.dimension import Dimension
from starload.operators.frames import union_all
from starload.operators.joins import is_broadcastable, lookup
from starload.plans.car_sales import CAR_SALES, SALE_IDS, read_gold, read_sales
from starload.plans.loading import write_fact
from starload.plans.star import StarTables
from starload.plans.warehouse import Warehouse
from starload.runtime import parallel_map, materialize

RECOVERED_FACTS = "recovered_facts"

_MEASURES = ["revenue", "units_sold"]
_LOG_COLUMNS = ["dimension", "old_key", *SALE_IDS, *_MEASURES]


def recover_keys(warehouse: Warehouse, sales: DataFrame) -> None:
    """Rekey facts missing exactly one dimension member when `sales` has an unambiguous match.

    All sales matching the row's other three business IDs and its measures must have the same
    non-null ID for that dimension, and the fact table must have no other row for that sale.
    """
    gold, tables = warehouse.gold, warehouse.tables()
    missing_dims = join_matching_labels(
        {d.name: F.col(d.business_id).isNull() for d in CAR_SALES.dimensions}
    )
    is_missing_one_dim = F.col("dimension").isin(
        [dimension.name for dimension in CAR_SALES.dimensions]
    )
    with gold.publishing():
        warehouse.load_dimensions(sales)
        fact_df = materialize(tables.with_ids().withColumn("dimension", missing_dims))
        orphaned_df = materialize(fact_df.filter(is_missing_one_dim))
        valid_df = fact_df.filter(F.col("dimension") == "")
        rekey = partial(_rekey_facts, tables, orphaned_df, valid_df, sales)
        rekeyed_df = materialize(
            union_all(parallel_map(warehouse.spark, rekey, CAR_SALES.dimensions))
        )
        combined_df = union_all([fact_df.filter(~is_missing_one_dim), rekeyed_df])
        write_fact(
            gold, tables, combined_df.select(*tables.read(CAR_SALES.fact_table).columns)
        )
        gold.append(
            RECOVERED_FACTS, rekeyed_df.dropna(subset=SALE_IDS).select(*_LOG_COLUMNS)
        )


def _rekey_facts(
    tables: StarTables,
    broken: DataFrame,
    intact: DataFrame,
    sales: DataFrame,
    dimension: Dimension,
) -> DataFrame:
    """Return the `broken` rows missing this dimension, with its ID and key set where recovered."""
    business_id = dimension.business_id
    key = dimension.key
    join_keys = [*(name for name in SALE_IDS if name != business_id), *_MEASURES]
    orphaned_df = broken.filter(F.col("dimension") == dimension.name).drop(business_id)
    has_no_nulls = F.count(business_id) == row_count()
    unambiguous_id = F.when(
        has_no_nulls & (F.min(business_id) == F.max(business_id)), F.min(business_id)
    )
    candidates_df = materialize(
        _semi_join(sales.select(*join_keys, business_id), orphaned_df, join_keys)
        .groupBy(*join_keys)
        .agg(unambiguous_id.alias(business_id))
        .dropna(subset=business_id)
    )
    existing_df = _semi_join(
        intact.select(*SALE_IDS), candidates_df, SALE_IDS
    ).distinct()
    recovered_df = materialize(candidates_df.join(existing_df, SALE_IDS, "anti"))
    joined_df = lookup(
        orphaned_df.withColumnRenamed(key, "old_key"), recovered_df, join_keys
    )
    return tables.with_keys(joined_df, dimension).withColumn(
        key, F.coalesce(key, "old_key")
    )


def _semi_join(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join `rows` to `lookup_df` on `keys`, minimizing the shuffle of unmatched rows."""
    lookup_df = materialize(lookup_df.select(*keys).distinct())
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, "semi")
    candidates_df, _ = split_by_bloom_filter_if_large(rows, lookup_df, keys)
    return lookup(materialize(candidates_df), lookup_df, keys, "semi")


def fact_key_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover missing foreign keys from the landing sales and return the repaired fact rows.

    A fact row with a missing key no longer matches its sale, so a merge would double-count it.
    Dimensions are updated first so that every recovered member has a surrogate key.
    """
    existing_tables = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing_tables, out_dir)
    warehouse.adopt(existing_tables)
    recover_keys(warehouse, read_sales(spark, data_dir))
    return warehouse.gold.read(RECOVERED_FACTS).select(*_LOG_COLUMNS)

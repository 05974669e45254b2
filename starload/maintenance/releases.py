"""Publish and compare releases of the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.frames import union_all
from starload.operators.increments import compare_tables
from starload.plans.car_sales import CAR_SALES, read_feeds, read_gold, read_landing
from starload.plans.warehouse import Warehouse
from starload.sources.store import TableStore


def diff_table(old_store: TableStore, new_store: TableStore, table: str) -> DataFrame:
    """Return a one-row table diff between releases. Updated rows count as removed and added."""
    diff_df = compare_tables(
        old_store.read(table) if table in old_store else None, new_store.read(table)
    )
    return diff_df.select(F.lit(table).alias("table_name"), "*")


def gold_atomic_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landing sales and atomically publish the four dimensions and the fact table.

    Readers get snapshot isolation across all five tables: those that opened gold before the commit
    see the old release and later ones see the new one. The same holds for the `star_sales` view.
    If two loads start from the same release, the second to finish raises `CompetingLoadError`.
    Returns each table's diff between the two releases.
    """
    warehouse = Warehouse.at(spark, CAR_SALES, out_dir)
    warehouse.adopt(read_gold(spark, data_dir))
    old_store = TableStore(spark, warehouse.gold.root)
    warehouse.load(read_landing(spark, data_dir), read_feeds(spark, data_dir))
    new_store = TableStore(spark, warehouse.gold.root)
    diff_df = union_all(
        diff_table(old_store, new_store, table) for table in CAR_SALES.tables
    )
    return diff_df.withColumn("release", F.lit(new_store.release))

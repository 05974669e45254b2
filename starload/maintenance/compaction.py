"""Compact a table's small files and expire the superseded versions."""

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, salted_row_hash, total
from starload.operators.frames import sort_task_count
from starload.operators.increments import checksum
from starload.plans.car_sales import read_gold
from starload.plans.warehouse import Warehouse
from starload.sources.files import HadoopFileSystem
from starload.sources.store import TableStore
from starload.sources.versions import LOAD_NO, partition_name

TARGET_FILE_BYTES = 256 * 1024 * 1024

# Keep the previous release readable for in-flight queries.
RETAINED_RELEASES = 2


def compact(
    store: TableStore, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite partitions that have more files than their size requires, and return their names.

    Bundled partitions are rewritten together, which also purges superseded ones from the bundles.
    The new files are published only if the row checksum is unchanged.
    """
    version = store.version(table)
    sizes = _partition_sizes(store, table)
    partition_col = version.partition_by
    if partition_col == LOAD_NO:
        raise ValueError(
            f"{table} is append-only, and its readers rely on its files staying"
        )

    def get_file_counts(*folders: str) -> tuple[int, int]:
        """Return the current and target file counts across the given folders."""
        num_files, num_bytes = (
            sum(sizes[folder][i] for folder in folders) for i in (0, 1)
        )
        return num_files, math.ceil(num_bytes / target_bytes)

    file_counts = {
        partition: get_file_counts(folder)
        for partition, folder in version.own_folders().items()
    }
    target_counts = {
        partition: target
        for partition, (current, target) in file_counts.items()
        if current > target
    }
    rewrites = []
    if target_counts:
        *offsets, total_files = accumulate(target_counts.values(), initial=0)
        df = store.read(table, target_counts)
        partition = partition_name(partition_col)
        offset = _map_literal(dict(zip(target_counts, offsets, strict=True)))[partition]
        file_no = offset + F.pmod(
            salted_row_hash(df.columns), _map_literal(target_counts)[partition]
        )
        numbered_df = df.withColumn("_file_no", file_no.cast("int"))
        compacted_df = numbered_df.repartitionById(total_files, "_file_no").drop(
            "_file_no"
        )
        rewrites.append((set(target_counts), compacted_df, False))

    bundled = version.folders.keys() - file_counts.keys()
    current, target = get_file_counts(*version.bundle_filters())
    if bundled and (current > target or len(bundled) < sum(version.bundles.values())):
        compacted_df = _repartition_for_bundle(
            store.read(table, bundled), partition_col, len(bundled), target
        )
        rewrites.append((bundled, compacted_df, True))

    for partitions, df, bundle in rewrites:
        with store.publishing():
            expected_checksum = _checksum(store.read(table, partitions))
            store.replace_partitions(
                table, df, partition_col, partitions, bundle=bundle, arranged=True
            )
            if _checksum(store.read(table, partitions)) != expected_checksum:
                raise RuntimeError(f"compacting {table} would have changed its rows")
    return sorted(partition for partitions, *_ in rewrites for partition in partitions)


def _repartition_for_bundle(
    df: DataFrame, column: str, num_partitions: int, num_files: int
) -> DataFrame:
    """Repartition to one task per output file, clustering rows by `column` for data skipping.

    A full file has too many rows to sort in one task. In that case, shuffle into ranges of roughly
    one table partition each, then coalesce so that each task writes its ranges sequentially.
    """
    if sort_task_count(df.sparkSession, df.count()) <= num_files:
        return df.repartitionByRange(num_files, column).sortWithinPartitions(column)
    return df.repartitionByRange(max(num_partitions, num_files), column).coalesce(
        num_files
    )


def fact_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the fact table's small files and expire its superseded versions."""
    existing_tables = read_gold(spark, data_dir)
    warehouse = Warehouse.for_upkeep(spark, existing_tables, out_dir)
    warehouse.adopt(existing_tables, [warehouse.star.fact_table])
    return compact_fact(warehouse)


def compact_fact(warehouse: Warehouse) -> DataFrame:
    """Compact the sales fact table under any partitioning, keeping `RETAINED_RELEASES` releases.

    Returns each partition's row count and revenue after compaction, with its folder's file counts
    before and after. For the whole gold layer, `folders_removed` counts deleted superseded folders
    and `folders_left` lists folders from earlier runs that are safe to delete, one per line.
    """
    gold = warehouse.gold
    fact_table = warehouse.star.fact_table

    def build_file_count_col() -> Column:
        sizes = _partition_sizes(gold, fact_table)
        folders = gold.version(fact_table).folders
        file_counts = {
            partition: sizes[folder][0] for partition, folder in folders.items()
        }
        return _map_literal(file_counts)[F.col("partition")]

    files_before = build_file_count_col()
    compact(gold, fact_table)
    removed_folders, deletable_folders = gold.retire(RETAINED_RELEASES)
    return (
        gold.read(fact_table)
        .groupBy(
            partition_name(gold.version(fact_table).partition_by).alias("partition")
        )
        .agg(row_count().alias("row_count"), total("revenue").alias("revenue"))
        .withColumns(
            {"files_before": files_before, "files_after": build_file_count_col()}
        )
        .withColumn("folders_removed", F.lit(len(removed_folders)))
        .withColumn("folders_left", F.lit("\n".join(deletable_folders)))
    )


def _partition_sizes(store: TableStore, table: str) -> dict[str, tuple[int, int]]:
    """Return the file count and size in bytes of each of the table's folders."""
    fs = HadoopFileSystem(store.spark)
    folders = set(store.version(table).folders.values())
    return {folder: fs.parquet_size(f"{store.root}/{folder}") for folder in folders}


def _map_literal(mapping: dict[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, int>")


def _checksum(df: DataFrame) -> list[int]:
    return df.agg(checksum(df.columns)).first()[0]

"""Tests for atomic table updates in TableStore."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload import CompetingLoadError, TableStore
from starload.runtime import materialize
from starload.sources.files import HadoopFileSystem
from starload.sources.versions import NULL_PARTITION
from tests.support import assert_same_rows, parquet_files, rows_of, table

PARTITIONED_SCHEMA = "value string, part int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), f"schema_{uuid4().hex}")


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    store.write("numbers", spark.range(2))
    original_df = store.read("numbers")
    store.write("numbers", original_df.withColumn("id", F.col("id") + 10))
    assert rows_of(store.table("numbers")) == [(10,), (11,)]
    assert rows_of(original_df) == [(0,), (1,)]


def test_failed_write_raises_and_publishes_nothing(spark, store):
    store.write("first", spark.range(1))
    with pytest.raises(PySparkException, match="disk on fire"), store.publishing():
        store.write("first", spark.range(5))
        store.append("log", spark.range(5))
        store.marks["done"] = True
        store.write(
            "second", spark.range(1).filter(F.raise_error("disk on fire").isNull())
        )
    for reader in (store, TableStore(spark, store.root)):
        assert (reader.read("first").count(), reader.marks, "log" in reader) == (
            1,
            {},
            False,
        )
    assert store.table("first").count() == 1


def test_exactly_one_concurrent_load_is_published(spark, tmp_path):
    writers = [TableStore(spark, str(tmp_path)) for _ in range(6)]
    barrier = Barrier(len(writers))

    def publish(index):
        with writers[index].publishing():
            writers[index].marks["winner"] = index
            barrier.wait(timeout=60)

    with ThreadPoolExecutor(len(writers)) as pool:
        futures = [pool.submit(publish, index) for index in range(len(writers))]
    winner_index = TableStore(spark, str(tmp_path)).marks["winner"]
    assert futures.pop(winner_index).exception() is None
    assert all(isinstance(future.exception(), CompetingLoadError) for future in futures)


def test_replace_partitions_preserves_other_partitions(spark, store):
    store.write(
        "parts",
        table(spark, PARTITIONED_SCHEMA, [("a", 1), ("b", 2), ("c", None)]),
        "part",
    )
    unchanged_path = store.path("parts", "1")
    replacement_df = table(spark, PARTITIONED_SCHEMA, [("d", None), ("e", 3)])
    store.replace_partitions(
        "parts", replacement_df, "part", {"2", "3", NULL_PARTITION}
    )
    assert store.path("parts", "1") == unchanged_path
    for df in (store.read("parts"), store.table("parts")):
        assert_same_rows(df, [("a", 1), ("d", None), ("e", 3)])


def test_replace_partitions_rejects_rows_for_retained_partitions(spark, store):
    store.write("parts", table(spark, PARTITIONED_SCHEMA, [("a", 1)]), "part")
    with pytest.raises(ValueError, match="partitions that stay"):
        store.replace_partitions(
            "parts", table(spark, PARTITIONED_SCHEMA, [("b", 1)]), "part", {"2"}
        )


def test_appended_table_is_readable_as_plain_parquet(spark, store):
    store.append("log", spark.range(1))
    store.append("log", spark.range(2))
    for df in (
        spark.read.parquet(f"{store.root}/log"),
        store.read("log"),
        store.table("log"),
    ):
        assert_same_rows(df, [(0, 1), (0, 2), (1, 2)])


def test_append_interrupted_after_publish_is_recovered(spark, tmp_path, monkeypatch):
    original_move = HadoopFileSystem.move_if_absent

    def fail_on_data_move(fs, source, destination):
        if "/log/" in destination:
            raise InterruptedError
        return original_move(fs, source, destination)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "move_if_absent", fail_on_data_move)
        TableStore(spark, str(tmp_path)).append("log", spark.range(3))
    assert TableStore(spark, str(tmp_path)).read("log").count() == 3


def test_stored_tables_are_registered_in_new_catalog_schema(spark, store):
    store.write("parts", table(spark, PARTITIONED_SCHEMA, [("a", 1)]), "part")
    assert rows_of(
        TableStore(spark, store.root, f"{store.schema}_2").table("parts")
    ) == [("a", 1)]


def test_reopening_store_does_not_alter_partition_locations(spark, store):
    store.write("parts", table(spark, PARTITIONED_SCHEMA, [("a", 1), ("b", 2)]), "part")
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        TableStore(spark, store.root, store.schema)
    assert not [
        call for call in sql_spy.call_args_list if " PARTITION (" in call.args[0]
    ]


def test_managed_table_with_same_name_is_not_replaced(spark, store):
    spark.range(7).write.saveAsTable(f"{store.schema}.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        store.write("numbers", spark.range(1))
    assert store.table("numbers").count() == 7


def test_paths_can_contain_spaces_and_quotes(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/the team's data", f"schema_{uuid4().hex}")
    for value in ("old", "new"):
        store.write("parts", table(spark, PARTITIONED_SCHEMA, [(value, 1)]), "part")
        store.write("whole", table(spark, PARTITIONED_SCHEMA, [(value, 1)]))
    assert (
        rows_of(store.table("parts")) == rows_of(store.table("whole")) == [("new", 1)]
    )


def test_retire_deletes_only_unreferenced_folders_from_same_run(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("numbers", spark.range(1))
    previous_run_files = parquet_files(tmp_path)
    store = TableStore(spark, str(tmp_path))
    for row_count in (2, 3, 4):
        store.write("numbers", spark.range(row_count))
    removed, skipped = store.retire(keep=2)
    assert [Path(folder).name[:2] for folder in (*removed, *skipped)] == ["v2", "v1"]
    assert previous_run_files < parquet_files(tmp_path) and not HadoopFileSystem(
        spark
    ).exists(removed[0])
    assert TableStore(spark, store.root, release=3).read("numbers").count() == 3
    with pytest.raises(ValueError, match="retired"):
        TableStore(spark, store.root, release=2)


def test_retire_preserves_referenced_partitions(spark, store):
    store.write("parts", table(spark, PARTITIONED_SCHEMA, [("a", 1), ("b", 2)]), "part")
    superseded_path = store.path("parts", "2")
    store.replace_partitions(
        "parts", table(spark, PARTITIONED_SCHEMA, [("c", 2)]), "part", {"2"}
    )
    assert store.retire(keep=1) == ([superseded_path], [])
    assert_same_rows(store.table("parts"), [("a", 1), ("c", 2)])


def test_bundled_partitions_can_be_read_and_replaced_individually(spark, store):
    def make_df(*rows):
        return materialize(table(spark, PARTITIONED_SCHEMA, rows).coalesce(1))

    store.write("parts", make_df(("a", 1), ("b", 2), ("c", None)), "part", bundle=True)
    assert len(store.read("parts").inputFiles()) == 1
    store.replace_partitions("parts", make_df(("d", 2)), "part", {"2"}, bundle=True)
    store.replace_partitions("parts", make_df(("e", 3)), "part", {"1"})
    for df in (store.table("parts"), TableStore(spark, store.root).read("parts")):
        assert_same_rows(df, [("c", None), ("d", 2), ("e", 3)])
    assert rows_of(store.read("parts", {"1", "2"})) == [("d", 2)]


def test_retire_drops_unused_pinned_tables_from_catalog(spark, store):
    for value in "abc":
        store.write("parts", table(spark, PARTITIONED_SCHEMA, [(value, 1)]), "part")
    store.retire(keep=1)
    assert spark.sql(f"SHOW TABLES IN {store.schema} LIKE 'parts*'").count() == 2
    assert rows_of(store.table("parts")) == [("c", 1)]

"""Tests that compaction writes a large file without buffering it in memory."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starload import TableStore
from starload.maintenance.compaction import compact
from tests.support import assert_same_rows, physical_plan
from tests.volumes.support import create_session_with_settings


def test_large_bundle_is_compacted_in_partition_order_without_sort(
    spark, tmp_path, monkeypatch
):
    def write_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    session = create_session_with_settings(
        spark, {"spark.starload.sortedRowsPerTask": "50"}
    )
    store = TableStore(session, str(tmp_path))
    df = session.range(0, 400, 1, 4).withColumn("part", F.col("id") % 5)
    store.write("numbers", df, "part", bundle=True)
    original_write = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert compact(store, "numbers") == list("01234")
    assert plans and not any("Sort" in plan for plan in plans)
    (compacted_file,) = store.read("numbers").inputFiles()
    assert pq.read_table(compacted_file)["part"].to_pylist() == sorted(
        n % 5 for n in range(400)
    )
    assert_same_rows(store.read("numbers"), df)
    assert compact(store, "numbers") == []

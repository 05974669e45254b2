"""Tests that reloading the same sales and logging the changes is inexpensive."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload import Dimension, Star, Warehouse
from starload.operators.increments import compare_tables
from starload.plans import loading
from tests.support import physical_plan, rows_of, table
from tests.volumes.support import spy_on_input_row_counts

STAR = Star("takings", (Dimension("shop", "shop_id"),), ("amount",), recency=("batch",))
SCHEMA = "shop_id int, amount int, batch int"
FIRST_BATCH = [(n, n, 0) for n in range(50)]


def test_unchanged_sales_skip_upsert(huge, monkeypatch):
    warehouse = Warehouse.at(huge, STAR)
    warehouse.load_gold(table(huge, SCHEMA, FIRST_BATCH))
    upsert_row_counts = spy_on_input_row_counts(monkeypatch, loading, "upsert")
    warehouse.load_gold(table(huge, SCHEMA, [*FIRST_BATCH, (0, None, 1), (50, 50, 1)]))
    assert upsert_row_counts == [[1, 3]]
    assert rows_of(warehouse.tables().facts().select("amount")) == list(
        zip([None, *range(1, 51)])
    )


def test_strict_reload_rejects_duplicate_source_rows(huge):
    warehouse = Warehouse.at(huge, replace(STAR, recency=()))
    warehouse.load_gold(table(huge, SCHEMA, FIRST_BATCH))
    with pytest.raises(PySparkException, match="ambiguous merge"):
        warehouse.load_gold(table(huge, SCHEMA, [*FIRST_BATCH, FIRST_BATCH[0]]))


def test_compare_tables_avoids_shuffling_new_or_unchanged_table(spark):
    df = spark.range(4)
    for before_df, expected in ((None, (0, 4, 4, 0, 6)), (df, (4, 4, 0, 0, 6))):
        changes_df = compare_tables(before_df, df, F.sum("id").alias("total"))
        assert "hashpartitioning" not in physical_plan(changes_df)
        assert rows_of(changes_df) == [expected]


def test_compare_tables_counts_duplicates_and_distinguishes_null_positions(spark):
    before_df = table(
        spark, "a int, b int", [(1, None), (2, 2), (2, 2), (2, 2), (3, 3)]
    )
    after_df = table(spark, "a int, b int", [(None, 1), (2, 2), (3, 3), (3, 3)])
    assert rows_of(compare_tables(before_df, after_df, F.sum("b").alias("total"))) == [
        (5, 4, 2, 3, 9)
    ]

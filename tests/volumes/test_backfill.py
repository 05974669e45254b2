"""Tests that holding sales with late-arriving dimensions avoids joining every full sales row."""

import pytest

from starload import Warehouse
from starload.loads.backfill import (
    HELD_SALES,
    add_inferred_members,
    load_or_hold,
    release_held_rows,
)
from starload.plans.car_sales import CAR_SALES, SALE_IDS, read_sales
from starload.plans.star import StarTables
from tests.support import physical_plan, rows_of, sale, write_tables
from tests.volumes.support import create_session_with_settings


def test_held_sales_are_written_without_shuffling_all_sales(
    huge, tmp_path, monkeypatch
):
    def write_spy(name, df):
        plans[name] = physical_plan(df)
        original_write(name, df)

    matched_sales = [sale(revenue=n) for n in range(200)] + [sale(dealer_id=None)]
    unmatched_sales = [sale(batch_no=1, branch_id="B2")] * 2
    sales_df = read_sales(
        huge, write_tables(tmp_path, landing_sales=matched_sales + unmatched_sales)
    )
    warehouse = Warehouse.at(huge, CAR_SALES)
    warehouse.load_dimensions(sales_df.filter("batch_no = 0"))
    original_write, plans = warehouse.gold.write, {}
    monkeypatch.setattr(warehouse.gold, "write", write_spy)
    load_or_hold(warehouse, sales_df)
    assert "Exchange" not in plans[HELD_SALES]
    assert (
        rows_of(warehouse.gold.read(HELD_SALES).select("waited_for"))
        == [("branch",)] * 2
    )
    assert warehouse.tables().facts().count() == len(matched_sales)


def test_key_lookups_do_not_recompute_membership_filters(huge, tmp_path, monkeypatch):
    def with_keys_spy(tables, df, *dimensions):
        plans.append(physical_plan(df))
        return original_with_keys(tables, df, *dimensions)

    landing_rows = [sale(), sale(batch_no=1, branch_id="B2")]
    sales_df = read_sales(huge, write_tables(tmp_path, landing_sales=landing_rows))
    warehouse = Warehouse.at(huge, CAR_SALES)
    warehouse.load_dimensions(sales_df.filter("batch_no = 0"))
    original_with_keys = StarTables.with_keys
    plans = []
    monkeypatch.setattr(StarTables, "with_keys", with_keys_spy)
    load_or_hold(warehouse, sales_df)
    assert plans and not any("_sieve_" in plan for plan in plans)


# At a 4k threshold, only the branch dimension is too large to broadcast.
@pytest.mark.parametrize("limit", ["-1", "4k"])
def test_hold_and_release_preserve_null_ids_and_duplicates(spark, tmp_path, limit):
    matched_sales = [sale(branch_id=f"B{n}") for n in range(1000)] + [
        sale(**dict.fromkeys(SALE_IDS))
    ] * 2
    unmatched_sales = [sale(batch_no=1, branch_id="", dealer_id=None)] * 2
    unmatched_sales += [
        sale(batch_no=1, branch_id=branch, date_id="T2")
        for branch in (None, "B1", "N1")
    ]
    data_dir = write_tables(tmp_path, landing_sales=matched_sales + unmatched_sales)
    first_batch_df = read_sales(spark, data_dir).filter("batch_no = 0")
    Warehouse.at(spark, CAR_SALES, data_dir).load_dimensions(first_batch_df)

    session = create_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    )
    warehouse = Warehouse.at(session, CAR_SALES, data_dir)
    sales_df = read_sales(session, data_dir)
    load_or_hold(warehouse, sales_df)
    missing_dimensions = rows_of(warehouse.gold.read(HELD_SALES).select("waited_for"))
    assert missing_dimensions == list(
        zip(["branch", "branch", "branch,date", "date", "date"])
    )
    assert warehouse.tables().facts().count() == len(matched_sales)
    load_or_hold(warehouse, sales_df.filter("batch_no = 2"))
    add_inferred_members(warehouse)
    release_held_rows(warehouse)
    assert warehouse.gold.read(HELD_SALES).isEmpty()
    loaded_df = Warehouse.at(spark, CAR_SALES, data_dir).tables().with_ids()
    assert rows_of(loaded_df.select(*SALE_IDS)) == rows_of(sales_df.select(*SALE_IDS))

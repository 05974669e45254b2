"""Tests that a fact merge only upserts keys that cannot be inserted directly."""

from starload import Dimension, Star, TableStore, Warehouse
from starload.plans import loading
from starload.plans.car_sales import CAR_SALES
from starload.plans.star import KeyRanges, StarTables
from tests.support import landed, rows_of, sale, table
from tests.volumes.support import spy_on_input_row_counts


def test_new_keys_with_single_sale_bypass_upsert(huge, monkeypatch):
    new_sales = [sale(batch_no=1, branch_id=f"N{n}", revenue=n) for n in range(50)]
    duplicates = [
        sale(batch_no=1, branch_id=None, revenue=revenue) for revenue in (60, 61)
    ]
    silver_df = CAR_SALES.silver(
        landed(huge, sale(), sale(batch_no=1, revenue=70), *new_sales, *duplicates)
    )
    warehouse = Warehouse.at(huge, CAR_SALES)
    warehouse.load_gold(silver_df.filter("batch_no = 0"))
    upsert_row_counts = spy_on_input_row_counts(monkeypatch, loading, "upsert")
    warehouse.load_gold(silver_df)
    assert upsert_row_counts == [[1, 4]]
    assert rows_of(warehouse.tables().facts().select("revenue")) == list(
        zip([*range(50), 61, 70])
    )


def test_mostly_new_merge_deduplicates_and_rewrites_only_changed_partitions(
    huge, tmp_path
):
    shop = Dimension("shop", "shop_id")
    key_ranges = KeyRanges(shop, keys_per_range=2)
    star = Star(
        "takings", (shop,), ("amount",), recency=("batch",), partitioning=key_ranges
    )
    dim_shop_df = table(
        huge, "dim_shop_key bigint, shop_id int", [(n, n) for n in range(6)]
    )
    gold = TableStore(huge, str(tmp_path))
    tables = StarTables(star, lambda _: dim_shop_df)

    def merge_batch(rows):
        silver_df = table(huge, "shop_id int, amount int, batch int", rows)
        loading.merge_fact(gold, tables, silver_df, mostly_new=True)
        return gold.version(star.fact_table).folders

    first_batch = [(0, 10, 0), (2, 20, 0), (None, 30, 0)] * 2
    before = merge_batch(first_batch)
    after = merge_batch([*first_batch, (3, 40, 1), (4, 50, 1), (None, None, 1)])
    assert [
        partition for partition in after if after[partition] == before.get(partition)
    ] == ["0"]
    assert merge_batch([]) == after
    stored_df = gold.read(star.fact_table).select(shop.key, "amount")
    assert rows_of(stored_df) == [(None, None), (0, 10), (2, 20), (3, 40), (4, 50)]

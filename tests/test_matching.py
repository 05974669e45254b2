"""Tests for dealer entity resolution. All names are fictional."""

from datetime import datetime, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

from starload import TableStore, matching
from starload.matching.golden_record import CROSSWALK
from starload.operators.near_texts import find_similar_pairs
from tests import properties
from tests.support import (
    assert_same_rows,
    rows_of,
    sale,
    shared_tables_dir,
    table,
    write_tables,
)


def make_dealer_sales(dealer_id, name, branch_id, model_id, count=2, day=0):
    ids = {"dealer_id": dealer_id, "branch_id": branch_id, "model_id": model_id}
    return [
        sale(**ids, dealer_name=name, landed_at=datetime(2023, 1, 1) + timedelta(day))
    ] * count


def generate_dealers():
    """Return synthetic sales and the ground-truth pairs of dealer IDs for the same business."""
    rng, sales, true_pairs = Random(5), [], set()

    def add_sales(dealer_id, name, branch_id, model_ids, days):
        for day in days:
            sales.extend(
                make_dealer_sales(
                    dealer_id, name, branch_id, rng.choice(model_ids), 1, day
                )
            )

    for i in range(100):
        name, other_name = (
            "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(2)
        )
        category = "Ash" if i % 7 else "Elm"
        model_ids = [f"{category}-M{model_no}" for model_no in rng.sample(range(12), 3)]
        old_id, new_id, branch_id = f"D{i}", f"E{i}", f"B{i}"
        early_days = range(0, 300, 3)
        late_days = range(310, 400, 3)
        if i % 5 == 0:
            start_day = rng.randrange(300)
            add_sales(
                old_id,
                "Unknown",
                branch_id,
                model_ids,
                range(start_day, start_day + 40, 2),
            )
        elif i % 5 == 1:
            add_sales(old_id, name, branch_id, model_ids, early_days)
            add_sales(new_id, name, f"{branch_id}x", model_ids, early_days)
        else:
            true_pairs.add((old_id, new_id))
            add_sales(old_id, name, branch_id, model_ids, early_days)
        if i % 5 == 2:
            add_sales(new_id, name, f"{branch_id}x", model_ids, late_days)
        elif i % 5 == 3:
            add_sales(new_id, name[1:], branch_id, model_ids, late_days)
        elif i % 5 == 4:
            add_sales(old_id, f"Renamed {other_name}", branch_id, model_ids, [301, 302])
            add_sales(new_id, f"Renamed {other_name}", branch_id, model_ids, late_days)
    return sales, true_pairs


def test_matching_has_high_precision_and_recall_on_synthetic_dealers(spark, tmp_path):
    sales, true_pairs = generate_dealers()
    data_dir = write_tables(tmp_path, landing_sales=sales)
    golden_records_df = matching.dealer_golden_record(spark, data_dir, data_dir)
    crosswalk = rows_of(TableStore(spark, f"{tmp_path}/dealers").read(CROSSWALK))
    matched_pairs = {
        (a, b)
        for (a, entity_a), (b, entity_b) in combinations(crosswalk, 2)
        if entity_a == entity_b
    }
    assert len(matched_pairs & true_pairs) >= 0.98 * len(matched_pairs)
    assert len(matched_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert golden_records_df.filter("business_name LIKE 'Renamed%'").count() == 20


def test_splitting_large_signature_blocks_preserves_all_pairs(spark, monkeypatch):
    names_df = table(
        spark, "name string", [(f"Alder Cars {i:03}",) for i in range(120)]
    )
    expected_pairs = rows_of(find_similar_pairs(names_df, "name"))
    monkeypatch.setattr("starload.operators.near_texts._TEXTS_PER_BLOCK", 8)
    assert (
        rows_of(find_similar_pairs(names_df, "name")) == expected_pairs
        and len(expected_pairs) > 5000
    )


def test_merging_dealer_ids_requires_more_than_a_name_match(spark, tmp_path):
    sales = [
        *make_dealer_sales("D2", "Alder Cars", "B1", "Ash-M1", count=40),
        *make_dealer_sales("D2", "Slip of the pen", "B1", "Ash-M1", count=1),
        *make_dealer_sales("D1", "Aldre Cars", "B1", "Elm-M1"),
        *make_dealer_sales("D3", "ALDER CARS", "B2", "Ash-M1", count=5, day=30),
        *make_dealer_sales("d2 ", "Alder Car", "B3", "Oak-M1"),
        *make_dealer_sales("D4", "Alder Cars", "B4", "Yew-M1"),
        *make_dealer_sales("D5", "Slip of the pen", "B1", "Ash-M1"),
    ]
    data_dir = write_tables(
        tmp_path, landing_sales=sales, gold_dealer=[(1, "D6", None)]
    )
    golden_records_df = matching.dealer_golden_record(spark, data_dir, str(tmp_path))
    assert_same_rows(
        golden_records_df.select(
            "business_id", "business_name", "dealer_ids", "sale_rows"
        ),
        [
            ("D2", "Alder Cars", 4, 50),
            ("D4", "Alder Cars", 1, 2),
            ("D5", "Slip of the pen", 1, 2),
            ("D6", None, 1, 0),
        ],
    )
    crosswalk_df = TableStore(spark, f"{tmp_path}/dealers").read(CROSSWALK)
    merged_ids_df = crosswalk_df.filter("business_id = 'D2'").select("dealer_id")
    assert rows_of(merged_ids_df) == [("D1",), ("D2",), ("D3",), ("d2 ",)]


def test_dealers_sharing_placeholder_name_are_not_merged(spark, tmp_path):
    models = ["Ash-M1"] * 5 + ["Elm-M1", "Oak-M1"] * 2
    sales_per_dealer = (
        make_dealer_sales(f"D{i}", "Unknown", f"B{i}", model, 9)
        for i, model in enumerate(models)
    )
    sales = [row for rows in sales_per_dealer for row in rows]
    golden_records_df = matching.dealer_golden_record(
        spark, write_tables(tmp_path, landing_sales=sales)
    )
    assert golden_records_df.count() == len(models)


def test_finds_all_near_duplicates_in_shared_tables(spark):
    data_dir = shared_tables_dir("sf0.01")
    pairs = matching.near_duplicate_dealers(spark, data_dir).toArrow()
    assert len(pairs) > 0
    properties.near_duplicate_dealers(pairs, data_dir)


def test_duplicate_rows_of_same_dealer_are_not_paired(spark, tmp_path):
    duplicates = [(key, "D1", "Alder Cars") for key in range(1, 100_001)]
    data_dir = write_tables(
        tmp_path, gold_dealer=[*duplicates, (0, "D2", "alder cars")]
    )
    assert matching.near_duplicate_dealers(spark, data_dir).count() == len(duplicates)

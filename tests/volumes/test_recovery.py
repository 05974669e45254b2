"""Tests that recovering a few fact keys does not shuffle all sales."""

from starload.maintenance import fact_key_recovery, recovery
from tests.support import rows_of, sale, write_tables
from tests.volumes.support import spy_on_input_row_counts


def test_joins_only_sales_matching_facts_with_missing_keys(huge, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        landing_sales=[sale(revenue=n) for n in range(200)],
        gold_branch=[(1, "B1", "North Yard")],
        gold_dealer=[(1, "D1", "Alder Cars")],
        gold_model=[(1, "Ash-M1", "Ash")],
        gold_date=[(1, "T1", None, None, None)],
        gold_fact=[(7, 1, 7.0, None, 1, 1, 1)],
    )
    lookup_row_counts = spy_on_input_row_counts(monkeypatch, recovery, "lookup")
    recovered_rows = rows_of(fact_key_recovery(huge, data_dir))
    assert recovered_rows == [("branch", None, "B1", "D1", "Ash-M1", "T1", 7, 1)]
    assert max(left_count for left_count, _ in lookup_row_counts) == 1

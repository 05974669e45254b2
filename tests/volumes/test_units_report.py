"""Tests that incremental units report maintenance shuffles only duplicate or updated sales."""

from starload import TableStore
from starload.operators import joins
from starload.reports import units, units_report_maintenance
from tests.support import assert_matches_sql, rows_of, sale, write_tables
from tests.volumes.support import spy_on_input_row_counts


def test_compares_only_duplicate_and_superseded_versions(huge, tmp_path, monkeypatch):
    sales = [sale(branch_id=f"B{n}") for n in range(200)]
    sales += [sale(branch_id=None, units_sold=count) for count in (2, 3)]
    sales.append(sale(batch_no=1, branch_id=None, sale_year=2025))
    data_dir = write_tables(tmp_path, landing_sales=sales)
    dedup_row_counts = spy_on_input_row_counts(monkeypatch, units, "latest_per_key")
    lookup_row_counts = spy_on_input_row_counts(monkeypatch, units, "lookup")
    report = units_report_maintenance(huge, data_dir).toArrow()
    assert_matches_sql(report, units_report_maintenance, data_dir)
    assert (dedup_row_counts, lookup_row_counts) == ([[2], [0]], [[1, 1]])


def test_hot_key_detection_skips_stored_versions(huge, tmp_path, monkeypatch):
    sales = [
        sale(),
        sale(date_id=None),
        sale(batch_no=1, date_id=None, units_sold=None),
    ] * 2
    data_dir = write_tables(tmp_path, landing_sales=sales)
    hot_keys_row_counts = spy_on_input_row_counts(monkeypatch, joins, "hot_keys")
    report = units_report_maintenance(huge, data_dir).toArrow()
    assert_matches_sql(report, units_report_maintenance, data_dir)
    assert hot_keys_row_counts == [[0]]


def test_mostly_superseded_bundle_is_compacted(spark, tmp_path):
    date_ids = [None, "T1", "T2", "T3", "T4"]
    sales = [sale(date_id=date_id) for date_id in date_ids]
    sales += [
        sale(batch_no=1, date_id=date_id, units_sold=2, branch_name=None)
        for date_id in date_ids[2:]
    ] * 2
    data_dir = write_tables(tmp_path, landing_sales=sales)
    report = units_report_maintenance(spark, data_dir, data_dir).toArrow()
    assert_matches_sql(report, units_report_maintenance, data_dir)
    store = TableStore(spark, f"{data_dir}/units_reports")
    current_df = store.read(units.CURRENT_VERSIONS).select("date_id", "units_sold")
    assert rows_of(current_df) == list(zip(date_ids, [1, 1, 2, 2, 2], strict=True))
    assert len(store.version(units.CURRENT_VERSIONS).bundles) == 1

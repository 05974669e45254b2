"""Tests for incremental CSV ingestion. All files, including malformed lines, are synthetic."""

from datetime import datetime

from starload import TableStore, ingest, loads
from starload.ingest.gate import VALIDATION_RESULTS, validate_and_land_files
from starload.ingest.landing import (
    ANY_SALES_HEADER,
    LANDED_SALES,
    LEDGER,
    QUARANTINE,
    land_files,
)
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    make_input_df,
    rows_of,
    write_tables,
)


def drop(name, *lines, header=CSV_HEADER, day=1):
    return name, datetime(2024, 10, day), "\r\n".join([header, *lines])


def test_rerun_ingests_only_new_files(spark, tmp_path):
    first = drop("a.csv", csv_line(), "cut,short")
    second = drop("b.csv", csv_line(revenue=7))
    for files in ([first], [first, second], [first, second]):
        store = TableStore(spark, str(tmp_path))
        land_files(store, make_input_df(spark, "csv_drops", files))
    sales_df = spark.read.parquet(f"{tmp_path}/{LANDED_SALES}")
    assert_same_rows(
        sales_df.select("file_name", "revenue"), [("a.csv", 100), ("b.csv", 7)]
    )
    assert_same_rows(
        store.read(QUARANTINE), [("a.csv", 3, "field_count", "cut,short", 1)]
    )
    expected_ledger = [("a.csv", True, 1, 1, 100, 1), ("b.csv", True, 1, 0, 7, 2)]
    assert_same_rows(store.read(LEDGER), expected_ledger)


def test_reads_files_from_directory_regardless_of_extension(spark, tmp_path):
    drop_dir = tmp_path / "csv_drops"
    drop_dir.mkdir()
    line = csv_line(dealer_name='"Söder, Cars"')
    (drop_dir / "a.csv").write_bytes(f"{CSV_HEADER}\r\n{line}\r\n".encode("utf-8-sig"))
    (drop_dir / "notes.txt").write_text(f"{CSV_HEADER}\n{line}", encoding="utf-8")
    sales_df = ingest.csv_landing(spark, str(tmp_path))
    assert (
        rows_of(sales_df.select("line_no", "dealer_name")) == [(2, "Söder, Cars")] * 2
    )


def test_resolves_header_aliases(spark, tmp_path):
    header = "Year,BranchName,Date_ID,Model_ID,Dealer_ID,Branch_ID"
    files_df = make_input_df(
        spark, "csv_drops", [drop("a.csv", "2024,Yard,T1,Oak,D1,B1", header=header)]
    )
    store = TableStore(spark, str(tmp_path))
    land_files(store, files_df, ANY_SALES_HEADER)
    sales_df = store.read(LANDED_SALES).select(
        "branch_id", "sale_year", "branch_name", "revenue"
    )
    assert rows_of(sales_df) == [("B1", 2024, "Yard", None)]


def test_ingests_only_valid_files_and_detects_duplicates_across_runs(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    files = [
        drop("sound.csv", csv_line(), day=5),
        drop("twice.csv", csv_line(), csv_line(revenue=1)),
        drop("renamed.csv", csv_line(), csv_line(date_id="T2", dealer_name=None)),
        drop("zero.csv", csv_line(units_sold=0)),
    ]
    validate_and_land_files(store, make_input_df(spark, "csv_drops", files))
    validate_and_land_files(
        store,
        make_input_df(spark, "csv_drops", [*files, drop("again.csv", csv_line())]),
    )
    assert rows_of(store.read(LANDED_SALES).select("file_name")) == [("sound.csv",)]
    validation_results = dict(
        rows_of(store.read(VALIDATION_RESULTS).select("file_name", "copy_of"))
    )
    assert (
        len(validation_results) == 5 and validation_results["again.csv"] == "sound.csv"
    )


def test_csv_to_gold_load_is_idempotent(spark, tmp_path):
    earlier_file = drop("z.csv", csv_line(), csv_line(branch_id=None))
    later_file = drop("a.csv", csv_line(revenue=60), csv_line(revenue=50), day=2)
    data_dir = write_tables(tmp_path / "input", csv_drops=[earlier_file, later_file])
    for _ in range(2):
        facts_df = loads.csv_to_gold_load(spark, data_dir, str(tmp_path))
        assert_same_rows(
            facts_df.select("branch_id", "revenue"), [(None, 100), ("B1", 50)]
        )

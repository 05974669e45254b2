"""Tests for the CLI and JSON star schema definitions."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv

from starload import TableStore
from starload.__main__ import main
from starload.jobs import all_jobs
from starload.plans.car_sales import CAR_SALES
from starload.plans.description import star_from_json
from tests.support import assert_same_rows, sale, write_tables

ROOT = Path(__file__).parents[1]
EXAMPLE = ROOT / "examples" / "dealer_feed.json"


def load(tmp_path, landing, *options):
    layer_args = [f"--{layer}={tmp_path}/{layer}" for layer in ("silver", "gold")]
    main(["load", f"--landing={landing}", *layer_args, *options])


def test_list_describes_every_job(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in all_jobs())


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_run_writes_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, landing_sales=[sale(), sale(units_sold=2)])
    main(
        [
            "run",
            "units_by_year_branch",
            f"--data={data_dir}",
            f"--result={tmp_path}/report",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [(2024, "North Yard", 3)]
    )


def test_run_passes_parameters_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, landing_sales=[sale(), sale(batch_no=1, revenue=90)]
    )
    run_args = [
        "run",
        "batch_withdrawal",
        f"--data={data_dir}",
        f"--result={tmp_path}/changes",
    ]
    main([*run_args, "--set", "batch_no=1"])
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    assert_same_rows(changes_df.select("withdrawn_revenue", "revenue"), [(90, 100)])
    with pytest.raises(SystemExit, match="no parameter batch"):
        main([*run_args, "--set", "batch=1"])


def test_run_rejects_out_dir_for_stateless_job(tmp_path):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["run", "units_by_year_branch", f"--data={tmp_path}", f"--out={tmp_path}"])


def test_load_merges_batch_by_batch(spark, tmp_path, capsys):
    write_tables(tmp_path, landing_sales=[sale(), sale(batch_no=1, revenue=90)])
    load(tmp_path, tmp_path / "landing_sales.parquet", "--batch-column=batch_no")
    assert_same_rows(spark.table("gold.fact_sales").select("revenue"), [(90,)])
    assert spark.table("silver.sales_batches").count() == 2
    assert "gold.fact_sales: 1 rows" in capsys.readouterr().out


def test_calendar_report_includes_new_dates_after_incremental_load(spark, tmp_path):
    feed = [
        (f"T{n}", date(2024, n, 5), None, None, datetime(2024, 1, 1)) for n in (1, 2)
    ]
    for sales in ([sale()], [sale(), sale(date_id="T2", revenue=70)]):
        write_tables(tmp_path, landing_sales=sales, calendar_feed=feed)
        load(tmp_path, tmp_path / "landing_sales.parquet")
    main(
        [
            "run",
            "dealer_monthly_growth",
            f"--data={tmp_path}",
            f"--result={tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").select(
        "month_start", "revenue"
    )
    assert_same_rows(report_df, [(date(2024, 1, 1), 100), (date(2024, 2, 1), 70)])


def test_retire_lists_superseded_dirs_without_deleting_them(spark, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(1))
    superseded_path = store.path("numbers")
    store.write("numbers", spark.range(2))
    main(["retire", str(tmp_path), "--keep=1"])
    assert capsys.readouterr().out.splitlines() == [superseded_path]
    assert spark.read.parquet(superseded_path).count() == 1


def test_load_upserts_json_star_schema_across_two_runs(spark, tmp_path):
    ids = {"Branch_ID": "B1", "Dealer_ID": "D1", "Model_ID": "Ash-M1", "Date_ID": "T1"}
    first_row = ids | {
        "Revenue": 10,
        "Units_Sold": 2,
        "BranchName": "Yard",
        "DealerName": "Alder",
    }
    updated_row = first_row | {"Revenue": 12, "DealerName": "Elm, Co"}
    second_batch = [updated_row, updated_row | {"Model_ID": "Oak"}]
    columns = (
        f"{name} {'int' if isinstance(first_row[name], int) else 'string'}"
        for name in first_row
    )
    options = [f"--star={EXAMPLE}", "--silver-schema=clean", "--gold-schema=mart"]
    pq.write_table(pa.Table.from_pylist([first_row]), tmp_path / "first.parquet")
    load(tmp_path, tmp_path / "first.parquet", *options)
    write_csv(pa.Table.from_pylist(second_batch), tmp_path / "later.csv")
    load(
        tmp_path,
        tmp_path / "later.csv",
        *options,
        "--format=csv",
        "--columns",
        ",".join(columns),
    )
    joined_df = spark.sql(
        """SELECT DealerName, dim_model_key, model_category, RevPerUnit FROM mart.fact_sales
        JOIN mart.dim_dealer USING (dim_dealer_key) JOIN mart.dim_model USING (dim_model_key)"""
    )
    assert_same_rows(
        joined_df, [("Elm, Co", 1, "Ash", 6.0), ("Elm, Co", 2, "Oak", 6.0)]
    )
    assert spark.table("mart.fact_sales").columns[:3] == [
        "Revenue",
        "Units_sold",
        "RevPerUnit",
    ]


def test_daily_example_matches_car_sales_star_schema():
    star = star_from_json((ROOT / "examples" / "car_sales_by_day.json").read_text())
    assert star == CAR_SALES


def test_rejects_unknown_derivation_kind():
    with pytest.raises(ValueError, match="kind must be one of"):
        star_from_json(EXAMPLE.read_text().replace('"prefix"', '"suffix"'))

"""Tests for the persisted output of the maintenance and validation jobs."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starload import (
    KeyRanges,
    Months,
    TableStore,
    Warehouse,
    loads,
    maintenance,
    quality,
)
from starload.maintenance.compaction import compact
from starload.maintenance.repair import key_map_table
from starload.maintenance.withdrawal import CURRENT_SALES
from starload.operators.frames import latest_per_key
from starload.plans.car_sales import (
    BRANCH,
    CAR_SALES,
    DATE,
    SALE_IDS,
    SALE_VERSION,
    read_gold,
    read_landing,
    read_sales,
)
from starload.quality.landing import ACCEPTED, QUARANTINED
from starload.runtime import parallel_map
from starload.streaming.gold import STREAMED_SALES
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, rows_of, sale, write_tables


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


def facts_with_business_ids(spark, data_dir):
    return (
        read_gold(spark, str(data_dir))
        .with_ids()
        .select(*SALE_IDS, *CAR_SALES.measures)
    )


def test_key_repair_preserves_business_ids_and_is_idempotent(spark, odd, tmp_path):
    first_run_rows = rows_of(maintenance.gold_key_repair(spark, odd, str(tmp_path)))
    assert_same_rows(
        facts_with_business_ids(spark, tmp_path), facts_with_business_ids(spark, odd)
    )
    gold_store = TableStore(spark, f"{tmp_path}/gold")
    assert rows_of(gold_store.read(BRANCH.table).filter("branch_id = 'B1'")) == [
        (3, "B1", None)
    ]
    key_map_df = gold_store.read(key_map_table(BRANCH)).filter("branch_id = 'B1'")
    assert rows_of(key_map_df.select("old_key", "new_key")) == [(3, 3), (7, 3)]
    assert_same_rows(
        maintenance.gold_key_repair(spark, odd, str(tmp_path)), first_run_rows
    )


def test_fact_deduplication_is_idempotent(spark, odd, tmp_path):
    first_run_df = maintenance.fact_duplicate_cleanup(spark, odd, str(tmp_path))
    second_run_df = maintenance.fact_duplicate_cleanup(spark, odd, str(tmp_path))
    assert_same_rows(second_run_df, first_run_df.withColumn("removed_rows", F.lit(0)))


def test_next_load_upserts_recovered_fact_without_duplicating_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        landing_sales=[sale()],
        gold_dealer=[(1, "D1", None)],
        gold_model=[(1, "Ash-M1", None)],
        gold_date=[(1, "T1", None, None, None)],
        gold_fact=[(100, 1, 100.0, 40, 1, 1, 1)],
    )
    recovered_df = maintenance.fact_key_recovery(spark, data_dir, str(tmp_path))
    assert rows_of(recovered_df.select("dimension", "old_key", "branch_id")) == [
        ("branch", 40, "B1")
    ]
    Warehouse.at(spark, CAR_SALES, str(tmp_path)).load(read_landing(spark, data_dir))
    assert rows_of(facts_with_business_ids(spark, tmp_path)) == [
        ("B1", "D1", "Ash-M1", "T1", 100, 1, 100.0)
    ]


@pytest.mark.parametrize("sales", [[sale(), sale(branch_id=None)], [sale()]])
def test_key_recovery_does_not_duplicate_sales(spark, tmp_path, sales):
    data_dir = write_tables(
        tmp_path / "input",
        landing_sales=sales,
        gold_branch=[(1, "B1", None)],
        gold_dealer=[(1, "D1", None)],
        gold_model=[(1, "Ash-M1", None)],
        gold_date=[(1, "T1", None, None, None)],
        gold_fact=[(100, 1, 100.0, key, 1, 1, 1) for key in (1, None)],
    )
    assert maintenance.fact_key_recovery(spark, data_dir, str(tmp_path)).isEmpty()
    Warehouse.at(spark, CAR_SALES, str(tmp_path)).load(read_landing(spark, data_dir))
    assert facts_with_business_ids(spark, tmp_path).count() == 2


def test_maintenance_preserves_existing_partitioning(spark, tmp_path):
    def assert_partitioning_preserved(partitioning):
        star = replace(CAR_SALES, partitioning=partitioning)
        data_dir = write_tables(
            tmp_path / str(star.partition_column), landing_sales=[sale()] * 2
        )
        Warehouse.at(spark, star, data_dir).load(read_landing(spark, data_dir))
        for job_name in (
            "fact_key_recovery",
            "gold_key_repair",
            "fact_duplicate_cleanup",
        ):
            getattr(maintenance, job_name)(spark, data_dir, data_dir)
            assert read_gold(spark, data_dir).star == star
        (report,) = maintenance.fact_compaction(spark, data_dir, data_dir).collect()
        assert report.row_count == 1 and "/gold/fact_sales/v1-" in report.folders_left
        version = TableStore(spark, f"{data_dir}/gold").version(star.fact_table)
        assert version.partition_by == star.partition_column

    parallel_map(
        spark,
        assert_partitioning_preserved,
        [KeyRanges(DATE, 7), Months(DATE, "full_date"), None],
    )


def test_subsequent_loads_do_not_modify_closed_period(spark, tmp_path):
    date_rows = [
        (1, "T1", date(2022, 5, 1), None, None),
        (2, "T2", date(2023, 5, 1), None, None),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        landing_sales=[sale(), sale()],
        gold_date=date_rows,
        gold_fact=[(5, 1, 5.0, None, None, None, key) for key in (1, 2)],
    )

    def close(**options):
        result_df = maintenance.fact_period_close(
            spark, data_dir, str(tmp_path), **options
        )
        return rows_of(result_df.select("place", "revenue"))

    assert close() == [("archive", 5), ("live", 5), *[("set_aside", 100)] * 2]
    later_sales = [sale(), sale(), sale(revenue=9), sale(date_id="T2", revenue=6)]
    later_dir = write_tables(
        tmp_path / "later", landing_sales=later_sales, gold_date=date_rows
    )
    loads.fact_upsert(spark, later_dir, str(tmp_path))
    assert close() == [
        ("archive", 5),
        ("live", 6),
        ("set_aside", 9),
        *[("set_aside", 100)] * 2,
    ]
    with pytest.raises(ValueError, match="cannot be opened again"):
        close(cut_off=date(2020, 1, 1))


def test_repairs_preserve_batch_number_of_streamed_facts(spark, tmp_path):
    data_dir = write_tables(tmp_path, landing_sales=[sale(batch_no=3)])
    Warehouse.at(spark, STREAMED_SALES, data_dir).load(read_landing(spark, data_dir))
    for job_name in ("fact_key_recovery", "gold_key_repair", "fact_duplicate_cleanup"):
        getattr(maintenance, job_name)(spark, data_dir, data_dir)
    facts_df = TableStore(spark, f"{data_dir}/gold").read(CAR_SALES.fact_table)
    assert rows_of(facts_df.select("batch_no")) == [(3,)]


def test_batch_withdrawal_matches_rebuild_without_withdrawn_batches(
    spark, odd, tmp_path
):
    sales_df = read_sales(spark, odd)
    for batch_no in (2, 7):
        maintenance.batch_withdrawal(spark, odd, str(tmp_path), batch_no)
        sales_df = sales_df.filter(F.col("batch_no") != batch_no)
        actual_df = TableStore(spark, f"{tmp_path}/current_sales").read(CURRENT_SALES)
        expected_df = latest_per_key(
            sales_df.select(*actual_df.columns), SALE_IDS, SALE_VERSION
        )
        assert_same_rows(actual_df, expected_df)


def test_sample_contains_exactly_the_referenced_dimension_rows(spark, odd, tmp_path):
    maintenance.star_sample(spark, odd, str(tmp_path), fraction=0.02)
    assert (
        facts_with_business_ids(spark, tmp_path / "sample")
        .exceptAll(facts_with_business_ids(spark, odd))
        .isEmpty()
    )
    audit_df = quality.gold_integrity_audit(spark, f"{tmp_path}/sample")
    assert rows_of(audit_df.select("unused_rows")) == [(0,)] * 4


def test_export_is_partitioned_by_year(spark, odd, tmp_path):
    maintenance.star_flat_export(spark, odd, str(tmp_path))
    partitions = {path.name for path in tmp_path.rglob("sale_year=2*")}
    assert partitions == {"sale_year=2023", "sale_year=2024"}


def test_reader_snapshot_is_isolated_from_later_publish(spark, odd, tmp_path):
    Warehouse.at(spark, CAR_SALES, str(tmp_path)).adopt(read_gold(spark, odd))
    snapshot = read_gold(spark, str(tmp_path))
    maintenance.gold_atomic_publish(spark, odd, str(tmp_path))
    assert_same_rows(snapshot.flat(), read_gold(spark, odd).flat())
    assert read_gold(spark, str(tmp_path)).facts().count() > snapshot.facts().count()


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd, tmp_path):
    quality.landing_validation(spark, odd, str(tmp_path))
    store = TableStore(spark, f"{tmp_path}/validation")
    combined_df = store.read(ACCEPTED).unionByName(
        store.read(QUARANTINED).drop("reasons")
    )
    assert_same_rows(combined_df, read_landing(spark, odd))


def test_compaction_merges_small_files_and_skips_compact_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(0, 800, 1, 8).withColumn("part", (F.col("id") > 0).cast("int"))
    store.write("numbers", df, "part")
    assert compact(store, "numbers") == ["1"]
    assert len(store.read("numbers").inputFiles()) == 2
    assert_same_rows(store.read("numbers"), df)
    assert compact(store, "numbers") == []


def test_compaction_splits_large_table_by_target_file_size(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(
        "numbers", spark.range(0, 40_000, 1, 20).select(F.xxhash64("id").alias("value"))
    )
    compact(store, "numbers", target_bytes=100_000)
    assert len(store.read("numbers").inputFiles()) == 4

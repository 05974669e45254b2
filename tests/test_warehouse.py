"""Tests for successive warehouse loads: key stability, idempotency and failure recovery."""

from dataclasses import replace
from datetime import date
from functools import partial
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starload import (
    CompetingLoadError,
    Dimension,
    KeyRanges,
    Ratio,
    Star,
    Warehouse,
    loads,
)
from starload.loads.backfill import HELD_SALES, load_or_hold, release_held_rows
from starload.operators import joins
from starload.operators.merge import upsert
from starload.plans.car_sales import BRANCH, CAR_SALES, DATE, read_gold
from starload.plans.loading import insert_facts
from starload.plans.order_lines import read_order_lines
from starload.plans.warehouse import FACT_STAGE, LoadStep
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    landed,
    parquet_files,
    physical_plan,
    rows_of,
    sale,
    write_tables,
)

FIRST_BATCH = [
    sale(branch_id="B2", branch_name="South Yard"),
    sale(branch_id="B4", date_id="T2", units_sold=0),
    sale(branch_id=None, branch_name="Nowhere"),
]
SECOND_BATCH = [
    sale(batch_no=1, branch_id="B2", branch_name="Renamed Yard", revenue=150),
    sale(batch_no=1, branch_id="B1", revenue=70, units_sold=2),
    sale(batch_no=1, branch_id=None, branch_name=None, revenue=None),
]
EXPECTED_BRANCHES = [
    (1, None, None),
    (2, "B2", "Renamed Yard"),
    (3, "B4", "North Yard"),
    (4, "B1", "North Yard"),
]
EXPECTED_FACTS = [
    (150, 1, 150.0, 2, 1, 1, 1),
    (100, 0, None, 3, 1, 1, 2),
    (70, 2, 35.0, 4, 1, 1, 1),
    (None, 1, None, None, 1, 1, 1),
]


def collect_gold_tables(warehouse):
    return {name: rows_of(warehouse.gold.table(name)) for name in warehouse.star.tables}


def assert_both_batches_loaded(warehouse):
    assert_same_rows(warehouse.registered_tables().members(BRANCH), EXPECTED_BRANCHES)
    assert_same_rows(warehouse.registered_tables().facts(), EXPECTED_FACTS)


def test_incremental_loads_preserve_keys_and_are_idempotent(spark, tmp_path):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        warehouse = Warehouse.at(spark, CAR_SALES, str(tmp_path))
        warehouse.load(landed(spark, *batch))
    assert_both_batches_loaded(warehouse)
    gold_before = collect_gold_tables(warehouse)
    for rerun_batch in (SECOND_BATCH, []):
        warehouse.load(landed(spark, *rerun_batch))
        assert collect_gold_tables(warehouse) == gold_before
        assert warehouse.silver.table("sales").count() == len(rerun_batch)


def get_fact_files_by_date(warehouse):
    facts_df = warehouse.gold.read("fact_sales").select(
        DATE.key, F.input_file_name().alias("file")
    )
    return dict(
        facts_df.groupBy(DATE.key).agg(F.sort_array(F.collect_set("file"))).collect()
    )


def test_merge_rewrites_only_changed_date_partitions(any_size, tmp_path):
    warehouse = Warehouse.at(any_size, CAR_SALES, str(tmp_path))
    warehouse.load(landed(any_size, *FIRST_BATCH))
    files_before = get_fact_files_by_date(warehouse)
    warehouse.load(landed(any_size, *FIRST_BATCH, *SECOND_BATCH))
    files_after = get_fact_files_by_date(warehouse)
    assert files_after[1] != files_before[1] and files_after[2] == files_before[2]
    assert_both_batches_loaded(warehouse)

    written_files = parquet_files(tmp_path / "gold" / "fact_sales")
    warehouse.load(landed(any_size, *FIRST_BATCH, *SECOND_BATCH))
    assert parquet_files(tmp_path / "gold" / "fact_sales") == written_files


def test_first_load_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, landing_sales=[sale(), sale(batch_no=1, revenue=7)]
    )
    for _ in range(2):
        flat_df = loads.warehouse_first_load(spark, data_dir, data_dir)
        assert rows_of(flat_df.select("revenue")) == [(7,), (100,)]


def test_star_view_stays_consistent_after_each_ddl_statement_and_interruption(
    any_size, tmp_path, monkeypatch
):
    def make_sales_df(name, revenue):
        return landed(
            any_size,
            *(sale(dealer_name=name, revenue=revenue, date_id=d) for d in "ab"),
        )

    def query_view():
        view = f"{warehouse.gold.schema}.star_sales"
        return rows_of(original_sql(f"SELECT dealer_name, revenue FROM {view}"))

    def sql_spy(statement):
        result = original_sql(statement)
        if statement.startswith(("ALTER", "CREATE OR", "DROP")):
            snapshots.append(query_view())
        if should_interrupt and statement.startswith("CREATE OR"):
            raise InterruptedError
        return result

    warehouse = Warehouse.at(any_size, CAR_SALES, str(tmp_path))
    warehouse.load(make_sales_df("Old", 100))
    original_sql, snapshots, should_interrupt = any_size.sql, [], True
    monkeypatch.setattr(any_size, "sql", sql_spy)
    with pytest.raises(InterruptedError):
        warehouse.load(make_sales_df("New", 7))
    should_interrupt = False
    Warehouse.at(any_size, CAR_SALES, str(tmp_path))
    assert len(snapshots) > 5 and snapshots == [[("Old", 100)] * 2] * (
        len(snapshots) - 1
    ) + [[("New", 7)] * 2]


def test_gold_steps_reuse_stored_silver_until_new_data_lands(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input", landing_sales=[sale()])
    loads.silver_refresh(spark, data_dir, str(tmp_path))
    silver_files = parquet_files(tmp_path / "silver")
    loads.dim_dealer_upsert(spark, data_dir, str(tmp_path))
    members_df = loads.dim_branch_first_load(
        spark, f"{tmp_path}/nothing", str(tmp_path)
    )
    assert rows_of(members_df) == [(1, "B1", "North Yard")]
    assert parquet_files(tmp_path / "silver") == silver_files
    write_tables(tmp_path / "input", landing_sales=[sale(), sale(branch_id="B2")])
    assert loads.dim_branch_upsert(spark, data_dir, str(tmp_path)).count() == 2


def test_task_with_missing_input_table_fails_without_publishing(spark):
    warehouse = Warehouse.at(spark, CAR_SALES)
    with pytest.raises(KeyError, match="no table sales"):
        warehouse.run_task("branch")
    warehouse.refresh_silver(landed(spark, sale()))
    with pytest.raises(KeyError, match="no table dim_branch"):
        warehouse.run_task(FACT_STAGE)
    assert warehouse.gold.release == 0


def test_update_column_missing_from_source_or_target_is_rejected(spark):
    warehouse = Warehouse.at(spark, CAR_SALES)
    feed_df = make_input_df(spark, "calendar_feed", [])
    load = partial(warehouse.load_dimensions, landed(spark, sale()))
    with pytest.raises(ValueError, match="source has no column quarter"):
        load(replace(DATE, update=("quarter",)))
    with pytest.raises(ValueError, match="source has no column full_date"):
        load(DATE, feeds={"calendar_feed": feed_df.drop("full_date")})
    load(Dimension("date", "date_id"))
    with pytest.raises(ValueError, match="target has no column full_date"):
        load(DATE, feeds={"calendar_feed": feed_df})


def test_tables_registered_by_another_tool_are_rejected_unless_adopted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        landing_sales=[sale(revenue=7), sale(branch_id="B2")],
        gold_branch=[(40, "B1", "Old Yard")],
        gold_dealer=[(1, "D1", None)],
        gold_model=[(1, "Ash-M1", None)],
        gold_date=[(1, "T1", None, None, None)],
        gold_fact=[(100, 1, 100.0, 40, 1, 1, 1), (5, 1, 5.0, 41, 1, 1, 1)],
    )
    schema = f"other_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in CAR_SALES.tables:
        legacy_df = (
            read_gold(spark, data_dir).read(name).withColumn("remark", F.lit("theirs"))
        )
        legacy_df.write.saveAsTable(
            f"{schema}.{name}", path=f"{tmp_path}/theirs/{name}"
        )
    legacy_files = parquet_files(tmp_path / "theirs")

    def load(star, **kwargs):
        layer_args = (
            f"{tmp_path}/silver",
            f"{tmp_path}/gold",
            f"{schema}_silver",
            schema,
        )
        Warehouse(spark, star, *layer_args).load(landed(spark, sale()), **kwargs)

    with pytest.raises(ValueError, match="another tool has registered"):
        load(CAR_SALES)
    with pytest.raises(ValueError, match="fact_sales has no column sale_day"):
        load(replace(CAR_SALES, measures=("sale_day",)), adopt=True)
    assert spark.table(f"{schema}.fact_sales").count() == 2

    members_df = loads.warehouse_adoption(spark, data_dir, str(tmp_path), schema)
    expected = [
        ("branch", "B1", 40, 40, 1, 1, 7),
        ("branch", "B2", None, 42, 0, 1, 100),
    ]
    assert rows_of(members_df.filter("dimension = 'branch'")) == expected
    loads.warehouse_adoption(spark, data_dir, str(tmp_path), schema)
    facts_df = spark.table(f"{schema}.fact_sales").select("revenue", "remark")
    assert rows_of(facts_df) == [(5, "theirs"), (7, "theirs"), (100, None)]
    assert parquet_files(tmp_path / "theirs") == legacy_files


def test_sampling_order_lines_does_not_recompute_orders_join(
    huge, tmp_path, monkeypatch
):
    sampled_plans, original_sample = [], joins._sample
    monkeypatch.setattr(
        joins,
        "_sample",
        lambda df: sampled_plans.append(physical_plan(df)) or original_sample(df),
    )
    read_order_lines(huge, write_edge_case_tables(tmp_path))
    assert len(sampled_plans) == 2 and not any("Join" in plan for plan in sampled_plans)


@pytest.mark.parametrize("partitioning", [KeyRanges(DATE), None])
def test_small_batch_excludes_unmatched_facts_from_upsert(
    spark, monkeypatch, partitioning
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    warehouse = Warehouse.at(session, replace(CAR_SALES, partitioning=partitioning))
    warehouse.load(landed(session, *FIRST_BATCH))
    unmatched_df = session.range(50_000).selectExpr(
        "1", "1", "1D", "xxhash64(id)", "-1L", "1L", "1L"
    )
    insert_facts(
        warehouse.gold, warehouse.tables(), unmatched_df.toDF(*CAR_SALES.fact_columns)
    )
    target_stats = {}

    def upsert_spy(target, *args, **kwargs):
        target_stats["rows"] = target.count()
        return upsert(target, *args, **kwargs)

    monkeypatch.setattr("starload.plans.loading.upsert", upsert_spy)
    warehouse.load(landed(session, *SECOND_BATCH))
    facts_df = warehouse.registered_tables().facts()
    assert (
        target_stats == {"rows": 2}
        and facts_df.filter("dim_dealer_key < 0").count() == 50_000
    )
    assert_same_rows(facts_df.filter("dim_dealer_key > 0"), EXPECTED_FACTS)


def test_fact_is_repartitioned_when_star_partitioning_changes(spark, tmp_path):
    layouts = [
        (KeyRanges(DATE, 256), {"0"}),
        (KeyRanges(DATE, 1), {"1", "2"}),
        (None, {""}),
    ]
    for batch, (partitioning, partitions) in zip(
        (FIRST_BATCH, SECOND_BATCH, SECOND_BATCH), layouts, strict=True
    ):
        star = replace(CAR_SALES, partitioning=partitioning)
        warehouse = Warehouse.at(spark, star, str(tmp_path))
        warehouse.load(landed(spark, *batch))
        assert warehouse.gold.version("fact_sales").folders.keys() == partitions
    assert_both_batches_loaded(warehouse)
    assert warehouse.gold.table("fact_sales").columns == CAR_SALES.fact_columns


def test_sparse_keys_do_not_exceed_max_partitions(spark):
    facts_df = spark.range(0, 5000 * 2**33, 2**33).toDF(DATE.key)
    assigned_df = KeyRanges(DATE, max_partitions=7).assign(facts_df, None)
    assert rows_of(assigned_df.select("key_range").distinct()) == list(zip(range(7)))


def test_interrupted_load_resumes_at_pending_fact_stage(spark, tmp_path):
    silver_df = CAR_SALES.silver(landed(spark, *FIRST_BATCH, *SECOND_BATCH))
    interrupted_warehouse = Warehouse.at(spark, CAR_SALES, str(tmp_path))
    for step in interrupted_warehouse.pending_steps(silver_df, "batch_no")[:-1]:
        interrupted_warehouse.run_step(silver_df, "batch_no", step)
    assert_same_rows(interrupted_warehouse.gold.read(BRANCH.table), EXPECTED_BRANCHES)

    resumed_warehouse = Warehouse.at(spark, CAR_SALES, str(tmp_path))
    assert resumed_warehouse.pending_steps(silver_df, "batch_no") == [
        LoadStep(1, FACT_STAGE)
    ]
    resumed_warehouse.load_batches(silver_df, "batch_no")
    assert resumed_warehouse.pending_steps(silver_df, "batch_no") == []
    assert_both_batches_loaded(resumed_warehouse)


def test_concurrent_load_is_rejected_and_can_be_retried(spark, tmp_path):
    first_writer, stale_writer = (
        Warehouse.at(spark, CAR_SALES, str(tmp_path)) for _ in range(2)
    )
    first_writer.load(landed(spark, *FIRST_BATCH))
    published_tables = collect_gold_tables(first_writer)
    with pytest.raises(CompetingLoadError):
        stale_writer.load(landed(spark, *SECOND_BATCH))
    assert collect_gold_tables(first_writer) == published_tables

    retry_writer = Warehouse.at(spark, CAR_SALES, str(tmp_path))
    retry_writer.load(landed(spark, *SECOND_BATCH))
    assert_both_batches_loaded(retry_writer)


def test_strict_load_rejects_invalid_input_and_leaves_gold_unchanged(spark):
    category, _ = CAR_SALES.derivations
    strict_ratio = Ratio("rev_per_unit", "revenue", "units_sold", strict=True)
    strict_star = replace(CAR_SALES, recency=(), derivations=(category, strict_ratio))
    warehouse = Warehouse.at(spark, strict_star)
    warehouse.load(landed(spark, sale()))
    gold_before = collect_gold_tables(warehouse)
    invalid_sales_by_error = {
        '2 rows for {"branch_id":"B1"}': [
            sale(),
            sale(branch_name="Other", date_id="T2"),
        ],
        '2 rows for {"dim_branch_key":2': [
            sale(branch_id="B2"),
            sale(branch_id="B2", revenue=1),
        ],
        "cannot divide by units_sold": [sale(units_sold=0)],
    }
    for expected_error, sales in invalid_sales_by_error.items():
        with pytest.raises(PySparkException, match=expected_error):
            warehouse.load(landed(spark, *sales))
        assert collect_gold_tables(warehouse) == gold_before


def test_new_member_does_not_reuse_key_of_orphaned_facts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        landing_sales=[sale(branch_id="B2")],
        gold_branch=[(1, "B1", "North Yard")],
        gold_fact=[(5, 1, 5.0, 2, None, None, None)],
    )
    flat_df = loads.warehouse_incremental_load(spark, data_dir)
    assert_same_rows(flat_df.select("branch_id", "revenue"), [(None, 5), ("B2", 100)])


def test_unchanged_month_partitions_are_not_rewritten(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        landing_sales=[sale(date_id="T2")],
        gold_date=[(key, f"T{key}", date(2024, key, 5), None, None) for key in (1, 2)],
        gold_fact=[(5, 1, 5.0, None, None, None, key) for key in (1, 2)],
    )
    for _ in range(2):
        months_df = loads.fact_partition_upsert(spark, data_dir, str(tmp_path))
        expected = [
            (date(2024, 1, 1), 1, 1, 5, False),
            (date(2024, 2, 1), 1, 1, 100, True),
        ]
        assert_same_rows(months_df, expected)
    assert len(list(tmp_path.rglob("month_start=2024-01-01"))) == 1


def test_append_silver_does_not_rewrite_files_or_duplicate_rows(spark, tmp_path):
    first_batch_df = landed(spark, *FIRST_BATCH)
    warehouse = Warehouse.at(spark, CAR_SALES, str(tmp_path))
    both_batches_df = first_batch_df.union(landed(spark, *SECOND_BATCH))
    warehouse.append_silver(first_batch_df, "batch_no")
    first_batch_files = parquet_files(tmp_path)
    with pytest.raises(InterruptedError), warehouse.silver.publishing():
        warehouse.append_silver(both_batches_df, "batch_no")
        raise InterruptedError
    for _ in range(2):
        Warehouse.at(spark, CAR_SALES, str(tmp_path)).append_silver(
            both_batches_df, "batch_no"
        )
    assert first_batch_files < parquet_files(tmp_path)
    assert spark.read.parquet(f"{tmp_path}/silver/sales_batches").count() == len(
        FIRST_BATCH + SECOND_BATCH
    )


def test_held_sales_are_released_once_and_only_when_all_members_exist(spark):
    matched_sale = sale()
    late_branch_sale = sale(branch_id="B2")
    unmatched_sale = sale(branch_id="B2", date_id="T2")
    warehouse = Warehouse.at(spark, CAR_SALES)
    warehouse.load_dimensions(CAR_SALES.silver(landed(spark, matched_sale)))
    load_or_hold(
        warehouse,
        CAR_SALES.silver(
            landed(
                spark, matched_sale, late_branch_sale, late_branch_sale, unmatched_sale
            )
        ),
    )
    assert warehouse.tables().facts().count() == 1

    warehouse.load_dimensions(landed(spark, late_branch_sale), BRANCH)
    for _ in range(2):
        release_held_rows(warehouse)
        assert rows_of(warehouse.tables().facts().select(BRANCH.key)) == [
            (1,),
            (2,),
            (2,),
        ]
        assert rows_of(warehouse.gold.read(HELD_SALES).select("waited_for")) == [
            ("branch,date",)
        ]


def test_loaded_warehouse_is_readable_as_job_input(spark, tmp_path):
    Warehouse.at(spark, CAR_SALES, str(tmp_path)).load(landed(spark, sale(), sale()))
    flat_df = read_gold(spark, str(tmp_path)).flat()
    assert (
        rows_of(flat_df.select("dealer_name", "revenue")) == [("Alder Cars", 100)] * 2
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"dimensions": ()}, "needs a dimension"),
        ({"measures": ("Branch_ID",)}, "only one part"),
        ({"stores_recency": True}, "no recency"),
        (
            {"partitioning": KeyRanges(Dimension("other", "other_id"))},
            "its own dimensions",
        ),
    ],
)
def test_invalid_star_definitions_are_rejected(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(Star("sales", (BRANCH,), ("revenue",)), **changes)

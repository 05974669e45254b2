"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from starload import loads, quality, reports
from starload.plans.car_sales import DEALER, read_gold, read_sales
from tests.odd_tables import write_edge_case_tables
from tests.support import physical_plan


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def test_silver_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in physical_plan(read_sales(spark, data_dir))


def test_units_report_uses_column_pruning_and_partial_aggregation(spark, data_dir):
    plan = physical_plan(reports.units_by_year_branch(spark, data_dir))
    assert "ReadSchema: struct<units_sold:int,sale_year:int,branch_name:string>" in plan
    assert "partial_sum" in plan


def test_units_report_is_sorted_by_year_then_descending_units(spark, data_dir):
    def get_sort_key(row):
        year, units = row.sale_year, row.total_units
        return year is not None, year or 0, units is None, -(units or 0)

    rows = reports.units_by_year_branch(spark, data_dir).collect()
    assert rows == sorted(rows, key=get_sort_key)


def test_small_dimensions_are_broadcast(spark, data_dir):
    plan = physical_plan(
        read_gold(spark, data_dir).with_keys(read_sales(spark, data_dir))
    )
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_large_dimensions_are_not_broadcast(huge, data_dir):
    plan = physical_plan(
        read_gold(huge, data_dir).with_keys(read_sales(huge, data_dir))
    )
    assert plan.count("SortMergeJoin") == 4


def test_salting_preserves_column_pruning(huge, data_dir):
    keyed_df = read_gold(huge, data_dir).with_keys(read_sales(huge, data_dir), DEALER)
    plan = physical_plan(keyed_df.select(DEALER.key))
    assert "_salt" in plan and "ReadSchema: struct<dealer_id:string>" in plan


def test_measure_filters_are_pushed_down(spark, data_dir):
    plan = physical_plan(reports.category_price_index(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(revenue,0\)", plan)


@pytest.mark.parametrize(
    "job",
    [
        loads.dense_key_allocation,
        loads.fact_merge_changes,
        quality.landing_gold_reconciliation,
        quality.landing_profile,
        reports.branch_revenue_pareto,
        reports.dealer_rolling_revenue,
        reports.star_revenue_cube,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(huge, data_dir, job):
    plan = physical_plan(job(huge, data_dir))
    assert not re.search("SinglePartition|EvalPython|CartesianProduct|NestedLoop", plan)

"""Tests for models and sketches: holdout accuracy, data leakage and determinism."""

import numpy as np
import pytest

from starload import models, sketches
from tests import properties
from tests.properties import SALES, query_rows
from tests.support import (
    assert_same_rows,
    query_duckdb,
    rows_of,
    shared_tables_dir,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request):
    return shared_tables_dir(request.param)


def copy_with_transformed_sales(data_dir, output_dir, sql):
    """Write the result of `sql` over `sales` as a new landing table and return its data directory."""
    table = query_duckdb(data_dir, f"WITH sales AS ({SALES}) {sql}")
    return write_tables(output_dir, landing_sales=table.to_pylist())


def area_under_curve(scores, labels):
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


@pytest.mark.parametrize(
    "job",
    [
        models.dealer_peers,
        models.dealer_segments,
        sketches.approx_active_branches,
        sketches.approx_heavy_keys,
        sketches.approx_price_quantiles,
    ],
)
def test_estimates_are_within_error_bounds(spark, data_dir, job):
    getattr(properties, job.__name__)(job(spark, data_dir).toArrow(), data_dir)


def test_price_model_beats_median_price_baseline(spark, data_dir):
    ((error, baseline_error),) = query_rows(
        data_dir,
        """SELECT median(abs(predicted_price / actual_price - 1)),
            median(abs(median_price / actual_price - 1))
        FROM result JOIN (
            SELECT model_id, median(price) AS median_price FROM sales
            WHERE NOT is_newest AND price > 0 AND sale_date IS NOT NULL AND dealer_id IS NOT NULL
            GROUP BY ALL
        ) USING (model_id)""",
        result=models.unit_price_model(spark, data_dir).toArrow(),
    )
    assert error <= 0.9 * baseline_error


def forecast_errors(spark, data_dir):
    """Return the total absolute errors of the forecast and a trailing 12-month mean baseline."""
    (errors,) = query_rows(
        data_dir,
        """SELECT sum(abs(forecast_units - actual_units)),
            sum(abs(coalesce(mean_units, 0) - actual_units))
        FROM result LEFT JOIN (
            SELECT model_category, sum(units_sold) / 12 AS mean_units FROM sales
            WHERE sale_date BETWEEN '2023-07-01' AND '2024-06-30' GROUP BY ALL
        ) USING (model_category)""",
        result=models.category_demand_forecast(spark, data_dir).toArrow(),
    )
    return errors


def test_the_forecast_beats_the_mean_of_the_last_year(spark, data_dir):
    error, baseline_error = forecast_errors(spark, data_dir)
    assert error <= baseline_error


@pytest.mark.parametrize("batches", [2, 3])
def test_forecast_and_dormancy_stay_accurate_with_less_history(
    spark, data_dir, tmp_path, batches
):
    truncated_dir = copy_with_transformed_sales(
        data_dir, tmp_path, f"FROM sales WHERE batch_no < {batches}"
    )
    test_the_forecast_beats_the_mean_of_the_last_year(spark, truncated_dir)
    test_dormancy_risk_is_calibrated_and_ranks_well(spark, truncated_dir)


def test_forecast_handles_new_and_short_season_categories(spark, tmp_path):
    # Synthetic categories that sell 1,000 units in each of their active months.
    synthetic_sql = """FROM sales UNION ALL BY NAME
        SELECT name || '-M1' AS model_id, 1000 AS units_sold, year AS sale_year, 1 AS sale_day,
            unnest(months) AS sale_month, 0 AS batch_no, TIMESTAMP '2024-01-01' AS landed_at
        FROM (VALUES ('New', 2024, range(5, 13)), ('Spring', 2024, [3, 4]),
            ('Winter', 2023, [11, 12]), ('Winter', 2024, [11, 12])) made_up(name, year, months)"""
    data_dir = copy_with_transformed_sales(
        shared_tables_dir("sf0.01"), tmp_path, synthetic_sql
    )
    forecast_df = models.category_demand_forecast(spark, data_dir)
    rows = forecast_df.filter("model_category IN ('New', 'Spring', 'Winter')").collect()
    assert len(rows) == 18
    assert np.mean([abs(row.forecast_units - row.actual_units) for row in rows]) < 100


def test_segments_are_independent_of_shuffle_partition_count(spark):
    def compute_segments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB"
        )
        return rows_of(models.dealer_segments(session, shared_tables_dir("sf0.1")))

    assert compute_segments(1) == compute_segments(4) == compute_segments(200)


def test_forecast_is_robust_to_heavily_duplicated_sale(spark, tmp_path):
    duplicates_sql = """FROM sales UNION ALL SELECT one.* FROM range(13000),
        (FROM sales WHERE sale_date = '2023-03-15' AND units_sold > 1 ORDER BY ALL LIMIT 1) one"""
    data_dir = copy_with_transformed_sales(
        shared_tables_dir("sf0.01"), tmp_path, duplicates_sql
    )
    error, baseline_error = forecast_errors(spark, data_dir)
    assert error <= baseline_error


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    ((hits, baseline_hits),) = query_rows(
        data_dir,
        """WITH sold AS (
            SELECT DISTINCT dealer_id, model_id, is_newest FROM sales
            WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL
        ), owned AS (FROM sold WHERE NOT is_newest), later AS (FROM sold WHERE is_newest),
        popular AS (
            SELECT dealer_id, model_id
            FROM (SELECT DISTINCT dealer_id FROM owned) d,
                (SELECT model_id, count(*) AS dealers FROM owned GROUP BY ALL) m
            WHERE NOT EXISTS (FROM owned WHERE dealer_id = d.dealer_id AND model_id = m.model_id)
            QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY dealers DESC, model_id) <= 10
        )
        SELECT (SELECT count(*) FROM result JOIN later USING (dealer_id, model_id)),
            (SELECT count(*) FROM popular JOIN later USING (dealer_id, model_id))""",
        result=models.dealer_model_recommendations(spark, data_dir).toArrow(),
    )
    assert hits > baseline_hits


def test_dormancy_risk_is_calibrated_and_ranks_well(spark, data_dir):
    rows = query_rows(
        data_dir,
        """SELECT risk, dormant, coalesce(rows, 0) FROM result LEFT JOIN (
            SELECT branch_id, count(*) AS rows FROM sales
            WHERE batch_no = (SELECT max(batch_no) FROM sales WHERE NOT is_newest) GROUP BY ALL
        ) USING (branch_id)""",
        result=models.branch_dormancy_risk(spark, data_dir).toArrow(),
    )
    risk, dormant, recent_counts = map(np.array, zip(*rows, strict=True))
    assert abs(risk.mean() - dormant.mean()) <= 0.15
    assert (
        area_under_curve(risk, dormant)
        >= area_under_curve(-recent_counts, dormant) - 0.03
    )


@pytest.mark.parametrize(
    ("job", "change", "outcome"),
    [
        (
            models.unit_price_model,
            "if(is_newest, sign(revenue), revenue) AS revenue",
            "actual_price",
        ),
        (
            models.branch_dormancy_risk,
            "if(is_newest, 'B0', branch_id) AS branch_id",
            "dormant",
        ),
        (
            models.dealer_model_recommendations,
            "if(is_newest, 'M0', model_id) AS model_id",
            "none",
        ),
        (
            models.category_demand_forecast,
            "if(sale_date >= '2024-07-01', 99, units_sold) AS units_sold",
            "actual_units",
        ),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, tmp_path, job, change, outcome
):
    original_dir = shared_tables_dir("sf0.01")
    modified_dir = copy_with_transformed_sales(
        original_dir, tmp_path, f"SELECT * REPLACE ({change}) FROM sales"
    )
    assert_same_rows(
        job(spark, modified_dir).drop(outcome), job(spark, original_dir).drop(outcome)
    )


@pytest.mark.parametrize(
    "job", [models.dealer_segments, sketches.approx_active_branches]
)
def test_estimates_are_invariant_to_duplicates_and_row_order(spark, tmp_path, job):
    # Raise branch cardinality so the sketches switch from exact to approximate counting.
    high_cardinality_sql = (
        "SELECT * REPLACE (branch_id || date_id AS branch_id) FROM sales"
    )
    original_dir = copy_with_transformed_sales(
        shared_tables_dir("sf0.01"), tmp_path / "once", high_cardinality_sql
    )
    duplicates_sql = "FROM (FROM sales UNION ALL FROM sales) ORDER BY hash(landed_at)"
    modified_dir = copy_with_transformed_sales(
        original_dir, tmp_path / "twice", duplicates_sql
    )
    assert_same_rows(
        job(spark, modified_dir).drop("row_count"),
        job(spark, original_dir).drop("row_count"),
    )

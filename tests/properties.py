"""Brute-force property checks for jobs whose results cannot be expressed in SQL.

Each check is named after its job and takes the job's result and its input directory.
"""

import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starload import loads
from starload.jobs import sql_definition
from tests.support import assert_same_rows, query_duckdb, rows_of

# Landed sales plus the derived columns shared by the checks.
SALES = """
    SELECT *, split_part(model_id, '-', 1) AS model_category,
        if(revenue > 0 AND units_sold > 0, revenue / units_sold, NULL) AS price,
        if(sale_year BETWEEN 2000 AND 2099,
            try_cast(sale_year || '-' || sale_month || '-' || sale_day AS DATE), NULL) AS sale_date,
        batch_no = max(batch_no) OVER () AS is_newest
    FROM landing_sales
"""

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def query_rows(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    """Run a query with the `sales` CTE in scope and return its sorted rows."""
    return rows_of(
        query_duckdb(
            data_dir, f"WITH sales AS ({SALES}) SELECT * FROM ({sql})", **extra_tables
        )
    )


def edit_distance(a: str, b: str, limit: int = 3) -> int:
    """Return the Levenshtein distance, capped at `limit`."""
    if a == b or limit == 0:
        return 0
    first_diff = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_diff is None:
        return min(abs(len(a) - len(b)), limit)
    a, b = a[first_diff:], b[first_diff:]
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def approx_active_branches(result: pa.Table, data_dir: str) -> None:
    exact_rows = query_rows(
        data_dir,
        """SELECT model_category, sale_year, grouping(sale_year) = 1, count(*),
            count(DISTINCT branch_id), count(DISTINCT dealer_id)
        FROM sales GROUP BY model_category, ROLLUP (sale_year)""",
    )
    for actual, expected in zip(rows_of(result), exact_rows, strict=True):
        assert actual[:4] == expected[:4]
        for estimate, count in zip(actual[4:], expected[4:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def approx_heavy_keys(result: pa.Table, data_dir: str) -> None:
    sales = query_duckdb(
        data_dir, "SELECT branch_id, dealer_id, model_id, date_id FROM landing_sales"
    )
    counts = Counter(item for row in sales.to_pylist() for item in row.items())
    actual_rows = rows_of(result)
    heavy_hitters = {
        item for item, count in counts.items() if count >= 0.01 * len(sales)
    }
    assert heavy_hitters <= {row[:2] for row in actual_rows}
    for name, value, estimate, total_rows in actual_rows:
        assert total_rows == len(sales)
        assert counts[name, value] >= 0.005 * total_rows
        assert abs(estimate - counts[name, value]) <= np.ceil(total_rows / 1000)


def approx_merge_prefilter(result: pa.Table, data_dir: str) -> None:
    changes = query_duckdb(data_dir, sql_definition(loads.fact_merge_changes))
    confusion = Counter()
    for actual, change in zip(rows_of(result), rows_of(changes), strict=True):
        assert actual[:4] == change[:4]
        confusion[change[4] != "insert", actual[5]] += 1
    assert confusion.keys() <= {(True, True), (False, True), (False, False)}
    assert (
        confusion[False, True]
        <= 0.02 * (confusion[False, True] + confusion[False, False]) + 10
    )
    assert [(sum(result["row_count"].to_pylist()),)] == query_rows(
        data_dir, "SELECT count(*) FROM sales"
    )


def approx_price_quantiles(result: pa.Table, data_dir: str) -> None:
    exact_rows = query_rows(
        data_dir,
        """SELECT model_category, sale_year, count(*), list(price ORDER BY price)
        FROM sales WHERE price > 0 GROUP BY ALL""",
    )
    for actual, (*group, count, prices) in zip(
        rows_of(result), exact_rows, strict=True
    ):
        assert actual[:3] == (*group, count)
        for quantile, estimate in zip((0.05, 0.5, 0.95), actual[3:], strict=True):
            min_rank = max(int((quantile - 0.01) * count), 1)
            max_rank = min(int(np.ceil((quantile + 0.01) * count)) + 1, count)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]


def branch_dormancy_risk(result: pa.Table, data_dir: str) -> None:
    expected_sql = """SELECT branch_id, count(*) FILTER (NOT is_newest) AS rows, NOT bool_or(is_newest)
        FROM sales WHERE branch_id IS NOT NULL GROUP BY ALL HAVING rows > 0"""
    assert_same_rows(result.drop_columns("risk"), query_rows(data_dir, expected_sql))
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


def category_demand_forecast(result: pa.Table, data_dir: str) -> None:
    expected_sql = """SELECT model_category, make_date(2024, month, 1) AS month_start,
            coalesce(sum(units_sold) FILTER (date_trunc('month', sale_date) = month_start), 0)
        FROM sales, range(7, 13) months(month)
        WHERE model_id IS NOT NULL
        GROUP BY model_category, month HAVING min(sale_date) < DATE '2024-07-01'"""
    assert_same_rows(
        result.drop_columns("forecast_units"), query_rows(data_dir, expected_sql)
    )
    assert all(0 <= units < np.inf for units in result["forecast_units"].to_pylist())


def dealer_golden_record(result: pa.Table, data_dir: str) -> None:
    expected_sql = """SELECT count(DISTINCT dealer_id), count(batch_no), coalesce(sum(revenue), 0)
        FROM (FROM landing_sales UNION ALL BY NAME FROM gold_dealer) WHERE dealer_id <> ''"""
    totals = (
        sum(result[name].to_pylist()) for name in ("dealer_ids", "sale_rows", "revenue")
    )
    assert [tuple(totals)] == query_rows(data_dir, expected_sql)
    assert len(set(result["business_id"].to_pylist()) - {None}) == len(result)


def dealer_model_recommendations(result: pa.Table, data_dir: str) -> None:
    training_sql = """SELECT dealer_id, list(DISTINCT model_id) FROM sales
        WHERE NOT is_newest AND dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL"""
    models_by_dealer = dict(query_rows(data_dir, training_sql))
    all_models = set().union(*models_by_dealer.values())
    recommendations = defaultdict(list)
    for dealer, *rec in rows_of(result):
        recommendations[dealer].append(rec)
    assert recommendations.keys() <= models_by_dealer.keys()
    for dealer, models in models_by_dealer.items():
        candidates = all_models - set(models)
        ranks, recommended, scores = (
            [rec[i] for rec in recommendations[dealer]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recommended) & candidates) == len(recommended)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def _dealer_count_matrix(
    data_dir: str, feature: str
) -> tuple[dict[str, int], np.ndarray]:
    """Return each dealer's row index and the dealer-by-feature matrix of sales counts."""
    cells = query_rows(
        data_dir,
        f"""SELECT dealer_id, dense_rank() OVER (ORDER BY {feature}), count(*) FROM sales
        WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL GROUP BY dealer_id, {feature}""",
    )
    dealer_index = {
        dealer: i for i, dealer in enumerate(sorted({cell[0] for cell in cells}))
    }
    counts = np.zeros((len(dealer_index), max((cell[1] for cell in cells), default=0)))
    for dealer, column, count in cells:
        counts[dealer_index[dealer], column - 1] = count
    return dealer_index, counts


def dealer_peers(result: pa.Table, data_dir: str) -> None:
    dealer_index, counts = _dealer_count_matrix(data_dir, "model_id")
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    peers = defaultdict(list)
    for dealer, peer, rank, similarity in sorted(
        rows_of(result), key=lambda row: row[2]
    ):
        assert (
            0
            < similarity
            == pytest.approx(cosines[dealer_index[dealer], dealer_index[peer]])
        )
        assert all(
            peer != prev_peer and similarity <= prev_sim
            for prev_peer, prev_sim in peers[dealer]
        )
        peers[dealer].append((peer, similarity))
        assert rank == len(peers[dealer]) <= 5
    assert sum(result["similarity"].to_pylist()) >= 0.9 * np.sort(cosines)[:, -5:].sum()


def dealer_segments(result: pa.Table, data_dir: str) -> None:
    dealer_index, counts = _dealer_count_matrix(data_dir, "model_category")
    rows = rows_of(result)
    assert [row[:2] for row in rows] == list(
        zip(dealer_index, counts.sum(axis=1), strict=True)
    )
    shares = counts / counts.sum(axis=1, keepdims=True)
    segments, distances = (np.array([row[i] for row in rows]) for i in (2, 3))
    assert set(segments) <= set(range(5))
    for segment in set(segments):
        members = shares[segments == segment]
        centroid_distances = np.linalg.norm(members - members.mean(axis=0), axis=1)
        assert distances[segments == segment] == pytest.approx(centroid_distances)
    profiles = list(map(tuple, shares))
    assert len(set(zip(profiles, segments, strict=True))) == len(set(profiles))
    if len(set(profiles)) >= 20:
        assert len(set(segments)) == 5
        assert (distances**2).sum() <= 0.9 * ((shares - shares.mean(axis=0)) ** 2).sum()


def fact_compaction(result: pa.Table, data_dir: str) -> None:
    totals = (sum(result[name].to_pylist()) for name in ("row_count", "revenue"))
    expected_sql = "SELECT count(*), coalesce(sum(revenue), 0) FROM gold_fact"
    assert [tuple(totals)] == query_rows(data_dir, expected_sql)
    assert set(result["files_after"].to_pylist()) <= {1}


def gold_atomic_publish(result: pa.Table, data_dir: str) -> None:
    table_loads = {
        "dim_branch": ("gold_branch", loads.dim_branch_upsert),
        "dim_date": ("gold_date", loads.dim_date_upsert),
        "dim_dealer": ("gold_dealer", loads.dim_dealer_upsert),
        "dim_model": ("gold_model", loads.dim_model_upsert),
        "fact_sales": ("gold_fact", loads.warehouse_incremental_load),
    }
    for actual, (name, (source, job)) in zip(
        rows_of(result), table_loads.items(), strict=True
    ):
        before, after = (
            len(query_duckdb(data_dir, sql))
            for sql in (f"FROM {source}", sql_definition(job))
        )
        assert actual[:3] == (name, before, after)
        assert actual[3] - actual[4] == after - before


def near_duplicate_dealers(result: pa.Table, data_dir: str) -> None:
    dealer_rows = query_rows(
        data_dir, "FROM gold_dealer WHERE dealer_id <> '' AND dealer_name <> ''"
    )
    dealers = [
        (key, dealer, name.translate(_ASCII_LOWER)) for key, dealer, name in dealer_rows
    ]
    expected_pairs = [
        (key_a, key_b, distance)
        for (key_a, id_a, a), (key_b, id_b, b) in combinations(dealers, 2)
        if id_a != id_b
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(result, expected_pairs)


def star_sample(result: pa.Table, data_dir: str) -> None:
    assert (
        query_rows(data_dir, "FROM result EXCEPT ALL FROM gold_fact", result=result)
        == []
    )
    sample_counts = Counter(result["dim_model_key"].to_pylist())
    for key, count in query_rows(
        data_dir, "SELECT dim_model_key, count(*) FROM gold_fact GROUP BY ALL"
    ):
        assert sample_counts[key] >= 1
        assert abs(sample_counts[key] - count / 10) <= 5 * np.sqrt(count / 10) + 1


def stream_dimension_upsert(result: pa.Table, data_dir: str) -> None:
    key = "dim_dealer_key"
    batch_result = query_duckdb(data_dir, sql_definition(loads.dim_dealer_upsert))
    assert_same_rows(result.drop_columns(key), batch_result.drop_columns(key))
    assert_same_rows(
        result.select([key, "prior_key"]), batch_result.select([key, "prior_key"])
    )


def unit_price_model(result: pa.Table, data_dir: str) -> None:
    expected_sql = """SELECT branch_id, dealer_id, model_id, date_id, sale_date, price FROM sales
        WHERE is_newest AND price > 0 AND sale_date IS NOT NULL
            AND dealer_id IS NOT NULL AND model_id IS NOT NULL"""
    assert_same_rows(
        result.drop_columns("predicted_price"), query_rows(data_dir, expected_sql)
    )
    assert all(0 < price < np.inf for price in result["predicted_price"].to_pylist())

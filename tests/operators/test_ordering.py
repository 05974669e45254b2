"""Tests for surrogate keys, running aggregates and medians across range partitions."""

from random import Random
from statistics import median_low

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.operators.medians import medians_by_bucket, medians_by_value_counts
from starload.operators.dimension import Dimension, upsert_members
from starload.operators.ordering import (
    Running,
    with_row_number,
    with_running_aggregates,
)
from tests.support import assert_same_rows, table


@given(
    ids=st.sets(st.one_of(st.none(), st.text(max_size=3)), max_size=40),
    files=st.integers(1, 7),
)
def test_row_numbers_follow_byte_order_for_any_partitioning(huge, ids, files):
    df = table(huge, "id string", zip(ids)).repartition(files)
    sorted_ids = sorted(ids, key=lambda text: (text is not None, (text or "").encode()))
    expected = [(text, row_number) for row_number, text in enumerate(sorted_ids, 1)]
    assert_same_rows(with_row_number(df, "key", ["id"]), expected)


@pytest.mark.parametrize(
    ("highest", "reserved", "first"),
    [(2**40, None, 2**40 + 1), (-5, None, -4), (7, 3, 8), (7, 90, 91)],
)
def test_new_surrogate_keys_follow_existing_and_reserved_keys(
    huge, highest, reserved, first
):
    existing_rows = [(member_id, highest - member_id) for member_id in range(0, 60, 2)]
    new_ids = range(1, 60, 2)
    dim_df = table(huge, "id bigint, dim_a_key bigint", existing_rows)
    source_df = huge.range(60)
    expected = [
        *existing_rows,
        *((member_id, key) for key, member_id in enumerate(new_ids, first)),
    ]
    merged = upsert_members(
        dim_df, source_df, Dimension("a", "id"), reserved_key=reserved
    )
    assert_same_rows(merged, expected)


def test_row_numbering_is_distributed_across_tasks(huge):
    assert len(with_row_number(huge.range(1000), "key", ["id"]).inputFiles()) == 4


def make_skewed_groups():
    """Return (group, position, value) rows: a hot group, a hot null group and many small groups."""
    rng = Random(3)
    groups = [rng.choice(["hot", None, str(rng.randrange(40))]) for _ in range(400)]
    return [(group, pos, rng.randrange(-50, 50)) for pos, group in enumerate(groups)]


@pytest.mark.parametrize("groups", [["g"], []])
def test_running_aggregates_match_brute_force(any_size, groups):
    rows = make_skewed_groups()
    expected = []
    for group, pos, value in rows:
        group_rows = [row for row in rows if not groups or row[0] == group]
        suffix_min = min((v for _, p, v in group_rows if p > pos), default=None)
        expected.append(
            (group, pos, value, sum(v for _, p, v in group_rows if p < pos), suffix_min)
        )
    actual = with_running_aggregates(
        table(any_size, "g string, place int, value int", rows),
        groups,
        ["place"],
        before={"so_far": Running.total(F.col("value"))},
        after={"least_to_come": Running.least(F.col("value"))},
    )
    assert_same_rows(actual, expected)


def test_medians_are_exact(any_size):
    rows = make_skewed_groups()
    values_by_group = {
        group: [v / 7 for g, _, v in rows if g == group] for group, _, _ in rows
    }
    expected = [
        (group, len(vals), median_low(vals)) for group, vals in values_by_group.items()
    ]
    df = table(any_size, "g string, place int, value int", rows)
    value_col = F.col("value") / 7
    assert_same_rows(medians_by_value_counts(df, ["g"], value_col), expected)
    assert_same_rows(
        medians_by_bucket(df, ["g"], value_col, F.floor(value_col)), expected
    )

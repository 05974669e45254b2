"""Tests for the upsert operator."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starload.operators.merge import newer_by, upsert
from tests.support import assert_same_rows, physical_plan, rows_of, table

SCHEMA = "a int, b int, version int, value int"

NULLABLE_SMALL_INTS = st.one_of(st.none(), st.integers(0, 2))
ROWS = st.lists(
    st.tuples(
        NULLABLE_SMALL_INTS,
        NULLABLE_SMALL_INTS,
        NULLABLE_SMALL_INTS,
        NULLABLE_SMALL_INTS,
    ),
    max_size=30,
)


@given(target=ROWS, source=ROWS)
def test_upsert_matches_reference_merge_and_is_idempotent(any_size, target, source):
    latest = {row[:2]: row for row in rows_of(source)}
    inserted = [
        row for key, row in latest.items() if key not in {old[:2] for old in target}
    ]
    expected = [latest.get(row[:2], row) for row in target] + inserted
    source_df = table(any_size, SCHEMA, source)
    for target_rows in (target, expected):
        target_df = table(any_size, SCHEMA, target_rows)
        assert_same_rows(
            upsert(target_df, source_df, ["a", "b"], latest_by=["version"]), expected
        )


def test_updates_only_mapped_columns_and_inserts_full_rows(spark):
    target = table(
        spark, "id int, day string, note string", [(1, "old", "kept"), (2, "a", "b")]
    )
    source = table(
        spark, "id int, Weekday string, note string", [(1, "new", "x"), (3, "c", "d")]
    )
    merged = upsert(target, source, ["ID"], update={"Day": "weekday"})
    assert merged.columns == target.columns
    assert_same_rows(merged, [(1, "new", "kept"), (2, "a", "b"), (3, "c", "d")])


@pytest.mark.parametrize(
    ("update", "complaint"),
    [
        ({"missing": "value"}, "target has no column missing"),
        ({"value": "missing"}, "source has no column missing"),
        ({"a": "b"}, "cannot change the keys"),
    ],
)
def test_rejects_invalid_update_mappings(spark, update, complaint):
    df = table(spark, SCHEMA, [])
    with pytest.raises(ValueError, match=complaint):
        upsert(df, df, ["a"], update=update)


def test_duplicate_source_keys_fail_without_latest_by(spark):
    source = table(spark, SCHEMA, [(None, 1, 1, 1), (None, 2, 2, 2)])
    with pytest.raises(
        PySparkException, match="ambiguous merge: the source has 2 rows"
    ):
        upsert(table(spark, SCHEMA, []), source, ["a"]).collect()


def test_stale_source_row_does_not_overwrite_newer_target_row(spark):
    target = table(spark, SCHEMA, [(1, 0, 5, 0), (2, 0, 5, 0), (3, 0, None, 0)])
    source = table(spark, SCHEMA, [(1, 1, 4, 1), (2, 1, 6, 1), (3, 1, 0, 1)])
    merged = upsert(target, source, ["a"], update_if=newer_by(["version"]))
    assert_same_rows(merged, [(1, 0, 5, 0), (2, 1, 6, 1), (3, 1, 0, 1)])


def test_matches_source_keys_of_narrower_type(spark):
    target = table(spark, "id bigint, value string", [(1, "old")])
    source = table(spark, "id int, value string", [(1, "new")])
    assert_same_rows(upsert(target, source, ["id"]), [(1, "new")])


def test_rejects_incompatible_key_types(spark):
    target = table(spark, "id string", [("007",)])
    source = table(spark, "id int", [(7,)])
    with pytest.raises(ValueError, match="the key id:string comes as int"):
        upsert(target, source, ["id"])


def test_each_side_is_shuffled_once(spark):
    df = table(spark, SCHEMA, [(1, 1, 1, 1), (2, 2, 2, 2)])
    assert (
        physical_plan(upsert(df, df, ["a", "b"], latest_by=["version"])).count(
            "Exchange"
        )
        == 2
    )

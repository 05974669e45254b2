"""Tests that broadcast and salted lookups return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from starload.operators.joins import (
    KeySample,
    hot_keys,
    is_broadcastable,
    lookup,
    salted_join,
    is_estimated_broadcastable,
    split_by_hot_keys,
    with_group_aggregates,
)
from starload.runtime import materialize
from tests.support import assert_same_rows, physical_plan, rows_of, table

LOOKUP_ROWS = [
    (0, "hot"),
    (0, "hot again"),
    (4, "cold"),
    (None, "nobody"),
    (-1, "unused"),
]


def make_skewed_df(spark, hot_key=0):
    """Return 3,000 rows, a third of which share `hot_key`."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, 3000, 1, 8).select(key.alias("key"), "id")


def names(spark):
    return table(spark, "key bigint, name string", LOOKUP_ROWS)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(any_size, how):
    df = make_skewed_df(any_size)
    expected = df.join(names(any_size), "key", how)
    assert_same_rows(lookup(df, names(any_size), ["key"], how), expected)


@pytest.mark.parametrize("null_safe", [False, True])
def test_hot_null_keys_match_only_when_null_safe(any_size, null_safe):
    joined = lookup(
        make_skewed_df(any_size, None), names(any_size), ["key"], null_safe=null_safe
    )
    counts = joined.agg(F.count("id"), F.count_if(F.col("name") == "nobody"))
    assert rows_of(counts) == [(3000, 1000 if null_safe else 0)]


def test_salted_full_join_emits_no_spurious_unmatched_rows(huge):
    # Nine rows are too few to cover every salt value for their key.
    df = huge.range(0, 9, 1, 1).select(F.lit(0).cast("bigint").alias("key"))
    joined = salted_join(df, names(huge), ["key"], "full", hot_keys(df, ["key"]))
    assert_same_rows(joined, df.join(names(huge), "key", "full"))


def test_hot_key_is_spread_across_partitions(huge):
    joined = lookup(make_skewed_df(huge), names(huge), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined.filter("key = 0").select("task").distinct().count() > 1


@pytest.mark.parametrize("shuffled", [False, True])
def test_colocated_duplicates_are_spread_across_partitions(huge, shuffled):
    df = make_skewed_df(huge).select("key")
    df = df.repartition("key") if shuffled else df.coalesce(1)
    joined = lookup(df, names(huge), ["key"], "semi").withColumn(
        "task", F.spark_partition_id()
    )
    row_counts = [
        row["count"]
        for row in joined.filter("key = 0").groupBy("task").count().collect()
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 600


def test_salts_are_independent_of_shuffle_order(huge):
    def get_partition_ids(sort_order):
        df = make_skewed_df(huge).sortWithinPartitions(sort_order).repartition(2, "key")
        joined = salted_join(df, names(huge), ["key"], "semi", hot_keys_df)
        return joined.select("id", F.spark_partition_id())

    hot_keys_df = hot_keys(make_skewed_df(huge), ["key"])
    assert_same_rows(get_partition_ids(F.asc("id")), get_partition_ids(F.desc("id")))


def test_key_sample_is_reusable_across_join_keys(huge):
    sample = KeySample(make_skewed_df(huge), ["key", "id"])
    assert sample.hot_keys(["key"]).count() == 1 and sample.hot_keys(["id"]) is None


def test_long_repeated_strings_are_not_broadcast(spark):
    long_text_df = materialize(
        spark.range(4000).select(
            F.col("id").alias("key"), F.lit("x" * 6000).alias("name")
        )
    )
    assert is_estimated_broadcastable(long_text_df) and not is_broadcastable(
        long_text_df
    )
    assert "Broadcast" not in physical_plan(
        lookup(make_skewed_df(spark), long_text_df, ["key"])
    )


def test_uniform_keys_are_not_hot(huge):
    assert hot_keys(huge.range(3000), ["id"]) is None


def test_split_by_hot_keys_preserves_all_rows(huge):
    df = make_skewed_df(huge, None)
    hot_df, cold_df = split_by_hot_keys(df, ["key"], hot_keys(df, ["key"]))
    assert (hot_df.filter("key IS NULL").count(), cold_df.count()) == (1000, 2000)


def test_broadcasts_only_tables_within_threshold(spark):
    large_df = spark.range(10**12).toDF("key")
    assert "BroadcastHashJoin" in physical_plan(
        lookup(make_skewed_df(spark), names(spark), ["key"])
    )
    assert "Broadcast" not in physical_plan(
        lookup(make_skewed_df(spark), large_df, ["key"])
    )


def test_group_aggregates_treat_null_as_a_group(any_size):
    totals = with_group_aggregates(
        names(any_size), ["key"], F.count("name").alias("names")
    )
    assert_same_rows(totals, [(*row, 2 if row[0] == 0 else 1) for row in LOOKUP_ROWS])

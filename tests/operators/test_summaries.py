"""Tests for sampling and Bloom filters."""

import pytest
from pyspark.sql import functions as F

from starload.operators.bloom import (
    probe_filter,
    required_blocks,
    build_filter,
    split_by_bloom_filter,
)
from starload.operators.sampling import number_duplicates, stratified_sample
from tests.support import assert_same_rows, rows_of, table


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    df = table(spark, "value string", [(None,)] * 7 + [("twice",)] * 2)
    expected = [*((None, number) for number in range(1, 8)), ("twice", 1), ("twice", 2)]
    assert_same_rows(number_duplicates(df, "copy", copies_per_run=3), expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("stratum"), "id")
    sample = rows_of(stratified_sample(df, "stratum", 0.1, seed=1))
    assert (
        rows_of(stratified_sample(df.repartition(3), "stratum", 0.1, seed=1)) == sample
    )
    assert rows_of(stratified_sample(df, "stratum", 0.1, seed=2)) != sample


def test_samples_duplicates_independently_and_covers_every_stratum(spark):
    df = table(spark, "stratum int", zip([*[None] * 5000, *range(50)]))
    counts = dict(
        rows_of(
            stratified_sample(df, "stratum", 0.1, seed=1).groupBy("stratum").count()
        )
    )
    assert 400 < counts.pop(None) < 600
    assert counts == dict.fromkeys(range(50), 1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(any_size):
    keys = any_size.range(40_000).select(
        "id", F.nullif(F.col("id") % 3, F.lit(0)).alias("part")
    )
    is_inserted = F.col("id") < 20_000
    n_blocks = required_blocks(20_000)
    bloom = build_filter(keys.filter(is_inserted), keys.columns, n_blocks)
    probed_df = probe_filter(keys, keys.columns, bloom, n_blocks, "passes")
    positive_counts = dict(
        rows_of(probed_df.groupBy(is_inserted).agg(F.count_if("passes")))
    )
    assert positive_counts[True] == 20_000
    assert positive_counts[False] < 200


@pytest.mark.parametrize(("max_blocks", "most_passing"), [(1000, 150), (0, 5000)])
def test_bloom_split_preserves_all_matching_rows(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr("starload.operators.bloom._MAX_BROADCAST_BLOCKS", max_blocks)
    candidates, rejected = map(
        rows_of, split_by_bloom_filter(spark.range(5000), spark.range(100), ["id"])
    )
    assert candidates[:100] == list(zip(range(100))) and len(candidates) <= most_passing
    assert sorted(candidates + rejected) == list(zip(range(5000)))

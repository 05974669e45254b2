"""Tests that source mixing targets match a brute-force reference and that samples meet them."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.llm import cyclic_weights, mix_sources, named_weights, plan_mix
from starload.llm.jobs import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCS,
    doc,
    documents,
    prose,
    split_words,
)
from tests.support import assert_same_rows, query_duckdb, rows_of, shared_tables_dir

SOURCES = ["a", "B", "b", "～", "😀", "", None, "web", "web", "web"]
ROWS = [
    *EDGE_CASE_DOCS,
    *(doc(n, prose(n, 5 + n % 90), source=SOURCES[n % 10]) for n in range(500)),
]


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in plan], word_counts)
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in brute_force_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.copies for row in source_rows if row.size}
        assert max(epochs) <= 2 and max(epochs) - min(epochs) <= 1


def test_edge_cases_meet_targets(any_size):
    plan = plan_mix(documents(any_size, ROWS, clashing=True), **TRAINING_MIX).collect()
    assert_meets_targets(plan, ROWS)


def test_mix_matches_plan_regardless_of_partitioning(spark, huge):
    plan = plan_mix(documents(spark, ROWS), **TRAINING_MIX).collect()
    copies = {(row.doc_id, row.size): row.copies for row in plan}
    expected = [
        (*r, *CLASHING_COLUMNS)
        for r in ROWS
        for _ in range(copies[r[0], len(split_words(r[1]))])
    ]
    docs = documents(huge, reversed(ROWS), clashing=True).repartition(5)
    assert_same_rows(mix_sources(docs, **TRAINING_MIX), expected)


def test_partial_epoch_mix_matches_plan_without_shuffling_text(spark):
    docs = documents(spark, ROWS)
    options = {**TRAINING_MIX, "budget": 0.3, "seed": 7}
    copies = {
        (row.doc_id, row.size): row.copies
        for row in plan_mix(docs, **options).collect()
    }
    mixed = mix_sources(docs, **options)
    assert not re.search(
        r"\bExchange ", mixed._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        mixed, [r for r in ROWS for _ in range(copies[r[0], len(split_words(r[1]))])]
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = documents(spark, (doc(n, ("good", "poor")[n % 2]) for n in range(6000)))
    mixed = mix_sources(
        docs,
        cyclic_weights([1]),
        budget=0.1,
        quality=lambda text: F.when(text == "good", 3).otherwise(1),
    )
    sample_counts = Counter(row.text for row in mixed.collect())
    assert (
        sample_counts.total() == 600
        and 2.3 < sample_counts["good"] / sample_counts["poor"] < 3.5
    )


def test_budget_beyond_epoch_cap_is_unallocated(spark):
    docs = documents(
        spark, [doc(1, "a b", source="small"), doc(2, "c " * 50, source="unwanted")]
    )
    plan = plan_mix(docs, named_weights({"small": 1}), max_epochs=3)
    assert rows_of(plan.select("doc_id", "target", "copies")) == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), **TRAINING_MIX).count() == 0


def test_job_meets_targets(spark):
    data_dir = shared_tables_dir("sf0.01")
    rows = rows_of(query_duckdb(data_dir, "SELECT doc_id, text FROM documents"))
    assert_meets_targets(source_mix(spark, data_dir).collect(), rows)

"""Tests for quality metrics against a brute-force reference, and for per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from starload.llm import apply_rules, filter_by_rules
from starload.llm.jobs import adaptive_quality_rules
from starload.llm.quality_rules import (
    COUNTS,
    Rule,
    compute_quality_metrics,
    sketch,
    compute_thresholds,
)
from starload.sources.tables import read_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCS,
    doc,
    documents,
    prose,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, shared_tables_dir

REPETITIVE_DOCS = [
    doc(1, "a a a"),
    doc(2, "a a a a"),
    doc(3, "a b c x a b c y A b c"),
    doc(4, "# a\n# a\n\n\n \n \n# a \n<*$%&|>\n# a"),
    doc(5, prose(5, 49)),
    doc(6, prose(6, 50)),
    doc(7, f"{prose(7, 24)} {prose('filler', 48)} {prose(7, 24)}"),
    doc(8, f"{prose(7, 24)} {prose('filler', 47)} {prose(7, 24)}"),
    doc(9, "buy now " * 40_000),
]


def brute_force_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        base_failed,
    )


def prose_with_symbols(seed):
    return prose(seed).replace(".", " | #.")


def test_metrics_match_brute_force(spark):
    rows = [*EDGE_CASE_DOCS, *REPETITIVE_DOCS]
    result = apply_rules(documents(spark, rows, clashing=True))
    expected = [(row[0], *brute_force_metrics(row[1])) for row in rows]
    assert_same_rows(result.select("doc_id", *COUNTS, "base_failed"), expected)
    assert result.where("base_failed AND kept OR kept IS NULL").count() == 0


def test_thresholds_adapt_per_source(any_size):
    passing_rows = [
        *(doc(n, prose(n)) for n in range(300)),
        *(doc(n, prose_with_symbols(n), source="code") for n in range(300, 360)),
        *[doc(360, prose("twice"), None, None)] * 2,
        doc(None, prose("no id")),
    ]
    # Source "tiny" and language "xx" have too few documents to get their own thresholds.
    failing_rows = [
        doc(0, prose_with_symbols("a")),
        doc(401, prose_with_symbols("b"), source="tiny"),
        doc(None, prose_with_symbols("c"), lang="xx"),
        doc(403, prose("d").upper()),
        doc(404, None),
    ]
    filtered_df = filter_by_rules(
        documents(any_size, [*passing_rows, *failing_rows], clashing=True)
    )
    assert_same_rows(filtered_df, [(*row, *CLASHING_COLUMNS) for row in passing_rows])


def test_merged_sketches_approximate_overall_quartiles(spark):
    rules = [Rule("length", "n_words", "n_word_lines", min_spread=0, two_sided=True)]
    sizes = [50 + n * n // 40 for n in range(200)]
    rows = [doc(n, prose(n, size).replace("\n", " ")) for n, size in enumerate(sizes)]
    batches = (documents(spark, batch) for batch in (rows[:70], rows[70:]))
    sketch_a, sketch_b = (
        sketch(compute_quality_metrics(batch), rules) for batch in batches
    )
    bounds = (
        compute_thresholds(sketch_a.union(sketch_b), rules, reach=0)
        .first()
        .fences.length
    )
    assert tuple(bounds) == pytest.approx(np.quantile(sizes, [0.25, 0.75]), rel=0.03)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_rules(documents(spark, [])).count() == 0


def test_plans_contain_no_python_udfs(spark):
    docs = documents(spark, REPETITIVE_DOCS[:4])
    assert not re.search(
        "Python|Pandas|Arrow",
        physical_plan(compute_quality_metrics(docs)) + physical_plan(apply_rules(docs)),
    )


def test_job_output_agrees_with_labels(spark):
    data_dir = shared_tables_dir("sf0.01")
    evaluated_df = adaptive_quality_rules(spark, data_dir).where("NOT base_failed")
    predictions = evaluated_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in predictions if row.quality]) >= 0.99
    assert np.mean([row.kept for row in predictions if not row.quality]) <= 0.05

"""Tests for n-gram scores against an exact-count model, and for frequency filter error rates."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import NgramModel, score_documents
from starload.llm.frequency_filter import FrequencyFilter
from starload.llm.jobs import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    doc,
    documents,
    replace_words,
    prose,
    split_words,
)
from tests.support import assert_same_rows, query_duckdb, rows_of, shared_tables_dir

COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]
ROWS = [
    *EDGE_CASE_DOCS,
    *(doc(n, replace_words(prose(n % 7, 40), 5, n)) for n in range(60)),
]

# With this many bits, the filter has no false positives in these tests.
EXACT_MODEL = NgramModel(
    counts=FrequencyFilter(80), block_bytes=4000, shard_ngrams=9000
)


def brute_force_scores(rows, is_held_out, model):
    """Compute reference scores using plain dictionaries instead of the frequency filter."""

    def iter_ngrams_by_position(tokens):
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - n : end])
                for n in range(1, min(model.order, end) + 1)
            ]

    def estimate_count(ngram):
        if len(ngram) == 1:
            return counts[ngram]
        upper_bound = 2 ** counts[ngram].bit_length() - 1
        return min(
            math.sqrt(upper_bound * (upper_bound + 1) / 2),
            estimate_count(ngram[:-1]),
            estimate_count(ngram[1:]),
        )

    tokenized_docs = [
        (row[0], [None, *split_words(ascii_lower(row[1])), None]) for row in rows
    ]
    train_docs = (
        tokens for doc_id, tokens in tokenized_docs if not is_held_out(doc_id)
    )
    counts = Counter(
        ngram
        for tokens in train_docs
        for ngrams in iter_ngrams_by_position(tokens)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    for doc_id, tokens in tokenized_docs:
        n_known = base_score = score = 0
        for unigram, *higher_order in iter_ngrams_by_position(tokens):
            prob = (counts[unigram] + 0.1) / (total + 0.1 * (len(unigram_counts) + 1))
            n_known = n_known + (counts[unigram] > 0)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order:
                if context_count := estimate_count(ngram[:-1]):
                    weight = model.trust * context_count / (context_count + model.doubt)
                    prob = (
                        weight * estimate_count(ngram) / context_count
                        + (1 - weight) * prob
                    )
            score += math.log10(prob)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ) - 1, n_known, total, base_score, score


def test_filter_never_underestimates_and_rarely_overestimates():
    tags = np.random.default_rng(0).permutation(200_000).astype(np.uint32)
    counts = np.random.default_rng(1).zipf(2, 100_000)
    freq_filter = FrequencyFilter()
    levels = freq_filter.levels(freq_filter.build(tags[:100_000], counts), tags).astype(
        int
    )
    errors = levels - [*(int(count).bit_length() for count in counts), *[0] * 100_000]
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.0005
    )


@pytest.mark.parametrize(
    ("session", "changes"),
    [
        ("spark", {}),
        ("spark", {"order": 4, "max_broadcast_words": 500}),
        ("huge", {"order": 3, "max_broadcast_words": 0, "max_broadcast_bytes": 0}),
    ],
)
def test_edge_cases_match_brute_force(request, session, changes):
    model = replace(EXACT_MODEL, **changes)
    docs = documents(request.getfixturevalue(session), ROWS, clashing=True)
    scored = score_documents(docs, F.col("doc_id") % 4 == 0, model).select(*COLUMNS)
    assert_same_rows(
        scored, brute_force_scores(ROWS, lambda n: n is None or n % 4 == 0, model)
    )


def test_training_word_order_scores_higher_than_reversed(spark):
    reversed_text = " ".join(reversed(split_words(prose(0, 40))))
    docs = documents(spark, [*ROWS, doc(-1, prose(0, 40)), doc(-2, reversed_text)])
    scores = {
        row.doc_id: row for row in score_documents(docs, F.col("doc_id") < 0).collect()
    }
    assert scores[-1].score > scores[-1].base_score + 20 > scores[-2].score + 20


@pytest.mark.parametrize("rows", [[], [doc(1, "nothing was learned")]])
def test_scores_are_zero_without_training_data(spark, rows):
    scored = score_documents(documents(spark, rows), F.lit(True)).select(*COLUMNS)
    assert rows_of(scored) == [(1, True, 4, 0, 0, 0.0, 0.0)] * len(rows)


def test_job_computes_exact_baseline_and_beats_it_on_held_out_docs(spark):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 == 0

    data_dir = shared_tables_dir("sf0.001")
    rows = rows_of(query_duckdb(data_dir, "SELECT doc_id, text FROM documents"))
    expected = list(brute_force_scores(rows, is_held_out, NgramModel()))
    scored = rows_of(language_model_scores(spark, data_dir).select(*COLUMNS))
    assert_same_rows([row[:-1] for row in scored], [row[:-1] for row in expected])
    assert sum(row[-1] for row in scored) == pytest.approx(
        sum(r[-1] for r in expected), rel=0.01
    )
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in scored
            if held_out
        )
        > 0
    )

"""Tests that each stage of the corpus pipeline processes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from starload.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    doc,
    documents,
    replace_words,
    prose,
    split_words,
)

FOOTER = "All rights reserved by the made-up Example Company."
ROWS = [
    *EDGE_CASE_DOCS,
    *(doc(n, f"{prose(n)}\n{FOOTER}", source="ab"[n % 2]) for n in range(60)),
    doc(100, replace_words(prose(0), 1, "near copy")),
    doc(101, f"{prose('junk').replace(' ', '$$$ ')}\n{FOOTER}"),
]


def test_pipeline_applies_every_stage(spark):
    docs = documents(spark, ROWS, clashing=True)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, chunks = results

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert (
        count_ids(filtered)
        == count_ids(cleaned)
        == Counter([*range(60), 100, 9004, 9005, 9008, 9008, None])
    )
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [59]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert count_ids(cleaned) - count_ids(deduplicated) == Counter([100, 9008])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 15_000
        and max(count_ids(mixed).values()) == 2
    )
    assert count_ids(chunk for chunk in chunks if chunk.start == 0) == count_ids(mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "sequence_id" in result.columns

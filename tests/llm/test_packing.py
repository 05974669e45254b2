"""Tests that packing preserves all tokens and fills each window as far as remaining chunks allow."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import Vocabulary, assemble_sequences, pack_documents, tokens
from starload.llm.jobs import packed_sequences, training_vocabulary
from starload.llm.packing import closest_subset_sum, pack_windows
from tests.llm.corpus import EDGE_CASE_DOCS, doc, documents, prose
from tests.support import query_duckdb, rows_of, shared_tables_dir


def expected_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_closest_subset_sum_matches_brute_force(size_counts, capacity):
    choices = product(*(range(count + 1) for count in size_counts.values()))
    sums = (np.dot(counts, list(size_counts)) for counts in choices)
    chosen = closest_subset_sum(size_counts.items(), capacity)
    assert chosen <= Counter(size_counts)
    assert sum(chosen.elements()) == max(total for total in sums if total <= capacity)


def test_finds_packing_that_greedy_longest_first_misses():
    windows = list(pack_windows([5, 4, 4, 3, 2, 2], 10, max_slack=10))
    assert [sorted(size for *_, size in window) for window in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_chunks_only_when_max_slack_is_exceeded():
    assert len(list(pack_windows([6] * 10, 10, max_slack=4))) == 10
    assert len(list(pack_windows([6] * 10, 10, max_slack=0))) == 6


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(training_vocabulary().path)
    encoder = tokens.Encoder(tokenizer.to_str(), training_vocabulary())
    fragments = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0'sAΣİé1.=|\u0338", "<|endoftext|>"]
    )

    @settings(max_examples=200)
    @given(st.lists(st.lists(fragments | st.text()).map("".join), max_size=4))
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


@pytest.mark.parametrize("by_words", [True, False])
def test_edge_case_tokens_are_packed_exactly_once(spark, by_words):
    byte_level = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=70_000
    )
    vocabulary = training_vocabulary() if by_words else byte_level
    rows = [*EDGE_CASE_DOCS, *(doc(n, prose(n, n)) for n in range(150))]
    docs = documents(spark, rows, clashing=True)
    chunks = pack_documents(docs, vocabulary, window=256, pool_bytes=80_000).collect()
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, *pair)
        for chunk in chunks
        for pair in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    )
    tokenized_docs = zip(
        rows, expected_token_ids(vocabulary, [row[1] for row in rows]), strict=True
    )
    assert packed_tokens == Counter(
        (r[0], len(ids), *pair) for r, ids in tokenized_docs for pair in enumerate(ids)
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 256 and np.mean(lengths) > 0.98 * 256


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs = documents(spark, [doc(1, prose(1))] * 300)
    chunks = pack_documents(docs, training_vocabulary(), pool_bytes=50_000).collect()
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values())
        < len(chunks) / 2
    )


def test_sequences_are_concatenated_and_padded(spark):
    vocabulary = training_vocabulary()
    texts = ["one two three", "four"]
    chunks = pack_documents(
        documents(spark, map(doc, [1, 2], texts)), vocabulary, window=8
    )
    (sequence,) = assemble_sequences(chunks, window=8, pad_id=7).collect()
    first, second = expected_token_ids(vocabulary, texts)
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*first, *second, 7, 7]
    assert (sequence.length, sequence.doc_ids, sequence.offsets) == (6, [1, 2], [0, 4])


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), training_vocabulary()).count() == 0


def test_job_covers_every_document_with_little_padding(spark):
    data_dir = shared_tables_dir("sf0.01")
    texts = dict(rows_of(query_duckdb(data_dir, "SELECT doc_id, text FROM documents")))
    ids_by_doc = dict(
        zip(
            texts,
            expected_token_ids(training_vocabulary(), texts.values()),
            strict=True,
        )
    )
    chunks = packed_sequences(spark, data_dir).orderBy("start").collect()
    packed_counts = defaultdict(int)
    for chunk in chunks:
        chunk_tokens = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            packed_counts[chunk.doc_id],
            zlib.crc32(chunk_tokens),
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(sequence_lengths(chunks)) > 0.995 * 2048

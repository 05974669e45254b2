"""Pack tokenized documents into fixed-size context windows using minimum bin slack.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
Documents are split into full-window chunks and one shorter remainder. Chunks are hash-partitioned
into bounded-size pools, which also mixes the sources, and each pool is packed independently.
"""

import math
import os
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    runs,
    range_indices,
    text_slices,
    rebatch_by_key,
)
from starload.llm.rows import ROW_KEY, select_with_row_key
from starload.llm.tokens import Vocabulary, encoder_for
from starload.operators.frames import shuffle_partitions

ID_TYPE = np.dtype("<u4")

_CHUNK_FIELDS = "start bigint, doc_tokens bigint, ids binary"
_CHUNK_SCHEMA = f"doc_id bigint, row_hash bigint, salt bigint, {_CHUNK_FIELDS}"
_PACKED_SCHEMA = (
    f"doc_id bigint, {_CHUNK_FIELDS}, length bigint, sequence_id bigint, offset bigint"
)

# Large slices amortize the cost of word cache lookups.
_SLICE_BYTES = 6 << 20

# A slice of a chunk in a pool: (row index, token offset, token count).
_Segment = tuple[int, int, int]


@dataclass(frozen=True)
class _PackingConfig:
    definition: Broadcast
    vocabulary: Vocabulary
    shuffled_type: np.dtype
    window: int
    max_slack: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = 2048,
    max_slack: int | None = 8,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize the `text` column and pack the tokens into sequences of at most `window` tokens.

    Each sequence starts with the longest chunk left in its pool and is filled with the multiset of
    remaining lengths that best fits the window. If more than `max_slack` positions are still free,
    another chunk is split to fit; with None, only documents longer than a window are split.
    A pool covers about `pool_bytes` of text, and only its last sequence can be underfilled.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `doc_tokens`, `ids`
    (unsigned 32-bit, little-endian), `length`, `sequence_id`, and `offset` in that sequence.
    Sequence ids are unique but not contiguous.

    Null or empty text yields only the end token. Every row is treated as a document, including
    duplicates and rows with a null id. Ties on length are broken by a hash of the text. Other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("the window must hold at least one id")
    spark = docs.sparkSession
    texts = select_with_row_key(docs, "text")
    tokenizer_definition = Path(vocabulary.path).read_text(encoding="utf-8")
    max_token_id = max(
        encoder_for(tokenizer_definition, vocabulary).highest_id, vocabulary.end_id
    )
    packing = _PackingConfig(
        spark.sparkContext.broadcast(tokenizer_definition),
        vocabulary,
        np.min_scalar_type(max_token_id),
        window,
        window if max_slack is None else max_slack,
    )
    text_bytes = texts.agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    ).first()[0]
    n_pools = math.ceil((text_bytes or 1) / pool_bytes)
    pool_id = F.pmod(F.xxhash64(*ROW_KEY, "salt", "start"), F.lit(n_pools)).cast("int")
    pooled_chunks = (
        map_batches(texts, partial(_chunk_documents, packing), _CHUNK_SCHEMA)
        .withColumn("pool", pool_id)
        .repartitionById(min(n_pools, shuffle_partitions(spark)), "pool")
        .sortWithinPartitions("pool", "row_hash", "doc_id", "start")
    )
    return map_batches(pooled_chunks, partial(_pack_pools, packing), _PACKED_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from `pack_documents` into training sequences.

    Returns `sequence_id`, `length` before padding, `ids` padded to the window, and the `doc_ids`
    and `offsets` of the chunks, which can be used to build an attention mask.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def closest_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding `capacity`.

    Reachable sums are tracked in an integer bitset, so adding a length takes a single shift.
    The search stops at the first exact fit, leaving later lengths unused.
    """
    mask, sums, history = (2 << capacity) - 1, 1, []
    for length, count in length_counts:
        if sums >> capacity:
            break
        prev_sums = sums
        for _ in range(min(count, capacity // length)):
            sums |= (sums << length) & mask
        if sums != prev_sums:
            history.append((length, prev_sums))
    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        while not (prev_sums >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


class _PendingSegments:
    """Segments that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._waiting: dict[int, list[_Segment]] = {}

    def add(self, row: int, start: int, length: int) -> None:
        if length not in self._waiting:
            insort(self.lengths, length)
        self._waiting.setdefault(length, []).append((row, start, length))

    def take(self, length: int) -> _Segment:
        segment = self._waiting[length].pop()
        if not self._waiting[length]:
            del (
                self._waiting[length],
                self.lengths[bisect_right(self.lengths, length) - 1],
            )
        return segment

    def up_to(self, capacity: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs that fit, longest first to save short segments for last."""
        for length in reversed(self.lengths[: bisect_right(self.lengths, capacity)]):
            yield length, len(self._waiting[length])


def pack_windows(
    lengths: Iterable[int], window: int, max_slack: int
) -> Iterator[list[_Segment]]:
    """Pack chunks by length, yielding each window as a list of (chunk index, start, length)."""
    pending = _PendingSegments()
    for row, length in enumerate(lengths):
        pending.add(row, 0, length)
    while pending.lengths:
        longest = pending.lengths[-1]
        sequence = [pending.take(longest)]
        selected = list(
            closest_subset_sum(
                pending.up_to(window - longest), window - longest
            ).elements()
        )
        sequence += map(pending.take, selected)
        slack = window - longest - sum(selected)
        if slack > max_slack and pending.lengths:
            row, start, length = pending.take(pending.lengths[-1])
            sequence.append((row, start, slack))
            pending.add(row, start + slack, length - slack)
        yield sequence


def _chunk_documents(packing: _PackingConfig, batches: Batches) -> Batches:
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = encoder_for(packing.definition.value, packing.vocabulary)
    key_counts: Counter[tuple] = Counter()
    for docs in text_slices(batches, _SLICE_BYTES):
        ids, counts = encoder.encode(docs["text"])
        ids = ids.astype(packing.shuffled_type)
        ids = np.insert(ids, np.cumsum(counts), packing.vocabulary.end_id)
        counts = counts + 1
        n_chunks = -(-counts // packing.window)
        doc_indices = np.repeat(np.arange(len(docs)), n_chunks)
        starts = range_indices(np.zeros_like(n_chunks), n_chunks) * packing.window
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in ROW_KEY},
                "salt": _compute_salts(docs, key_counts)[doc_indices],
                "start": starts,
                "doc_tokens": counts[doc_indices],
                "ids": to_binary_array(
                    ids,
                    np.append(
                        lengths_to_offsets(counts)[doc_indices] + starts, len(ids)
                    ),
                ),
            }
        )


def _compute_salts(docs: pa.RecordBatch, key_counts: Counter[tuple]) -> np.ndarray:
    """Salt duplicate rows within a task to spread them across pools.

    Duplicates are interchangeable, so the result does not depend on row order.
    """
    partition_id = TaskContext.get().partitionId()
    salts = []
    for key in zip(*(docs[name].to_pylist() for name in ROW_KEY), strict=True):
        salts.append((partition_id << 32) + key_counts[key] if key in key_counts else 0)
        key_counts[key] += 1
    return np.array(salts, np.int64)


def _pack_pools(packing: _PackingConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "pool"):
        for start, end in runs(batch["pool"].to_numpy()):
            yield _pack_pool(packing, batch.slice(start, end - start))


def _pack_pool(packing: _PackingConfig, pool: pa.RecordBatch) -> pa.RecordBatch:
    chunks = [
        np.frombuffer(ids, packing.shuffled_type) for ids in pool["ids"].to_pylist()
    ]
    sequences = list(pack_windows(map(len, chunks), packing.window, packing.max_slack))
    segments = [segment for sequence in sequences for segment in sequence]
    rows, starts, lengths = np.array(segments, np.int64).T
    sizes = np.array(list(map(len, sequences)))
    offsets = lengths_to_offsets(lengths)
    ids = [chunks[row][start : start + length] for row, start, length in segments]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + starts,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "ids": to_binary_array(np.concatenate(ids, dtype=ID_TYPE), offsets),
            "length": lengths,
            "sequence_id": (pool["pool"][0].as_py() << 32)
            + np.arange(len(sizes)).repeat(sizes),
            "offset": offsets[:-1]
            - offsets[lengths_to_offsets(sizes)[:-1]].repeat(sizes),
        }
    )

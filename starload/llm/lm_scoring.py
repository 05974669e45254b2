"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The corpus is tokenized once into blocks, each with its own vocabulary. Words and n-grams are
pre-aggregated per block before the shuffle, so even the most frequent word costs one entry per
block. Word counts are exact: those of frequent words are broadcast, and the rest are joined back to
the blocks. Higher-order n-grams are counted per shard of the filter, which is broadcast and probed
for every n-gram of every text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from starload.llm.frequency_filter import (
    FrequencyFilter,
    shard_offsets,
    add_shard_prefix,
    levels_to_counts,
)
from starload.llm.rows import as_text, doc_id
from starload.llm.words import extend_hash, hash_strings, split_words
from starload.runtime import materialize, materialize_result

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, "
    "words array<bigint>, trained array<bigint>, tokens binary"
)
_COUNT_SCHEMA = "shard int, once binary, often binary"
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
    "score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters and partitioning settings for an interpolated n-gram model.

    A word's unigram probability is (c + a) / (N + a (V + 1)), given its count c, N training tokens
    and vocabulary size V. Each higher order interpolates the n-gram's conditional frequency with
    the order below, with weight `trust` * n / (n + `doubt`) for a context seen n times.

    Attributes:
        order: Maximum n-gram length, at least 2.
        pseudo_count: Additive smoothing constant, a in the formula above.
        trust: Upper bound on the interpolation weight of each higher order.
        doubt: Context count at which the interpolation weight is half of `trust`.
        counts: Filter that stores the counts for orders 2 and above.
        block_bytes: Bytes of text per block.
        shard_ngrams: N-gram occurrences that one task aggregates into one shard.
        max_broadcast_words: Maximum number of words whose counts are broadcast rather than joined.
        max_broadcast_bytes: Maximum filter size to broadcast. Above it, the probes are shuffled to
            the filter's shards instead. The scores are the same either way.
    """

    order: int = 2
    pseudo_count: float = 0.1
    trust: float = 0.3
    doubt: float = 2.0
    counts: FrequencyFilter = FrequencyFilter()
    block_bytes: int = 6 << 20
    shard_ngrams: int = 2_000_000
    max_broadcast_words: int = 750_000
    max_broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or not 0 <= self.trust < 1
            or min(self.pseudo_count, self.doubt) <= 0
        ):
            raise ValueError(
                "order is 2 or more, trust below 1, pseudo_count and doubt positive"
            )


def score_documents(
    docs: DataFrame, held_out: Column, model: NgramModel | None = None
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document's full `text`.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end token per text,
    which also serves as the first word's context. Returns one row per row of `docs`: `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` (the log10
    probability of the text under the unigram and full models), `train_tokens`, and `perplexity`.

    A null or empty text consists of just the end token. A null `held_out` is treated as true.
    Duplicate rows are all counted. With no training data, every token is the unknown word and has
    probability 1. Other columns are ignored.
    """
    texts = docs.select(doc_id(), F.coalesce(held_out, F.lit(True)), as_text("text"))
    compute = partial(
        _compute_scores, texts.toDF("doc_id", "held_out", "text"), model or NgramModel()
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return materialize_result(docs.sparkSession, compute).withColumn(
        "perplexity", perplexity
    )


@dataclass(frozen=True)
class _Corpus:
    model: NgramModel
    tokens: int
    kinds: int

    @property
    def shards(self) -> int:
        return max(
            math.ceil(self.tokens * (self.model.order - 1) / self.model.shard_ngrams), 1
        )


def _compute_scores(texts: DataFrame, model: NgramModel) -> DataFrame:
    blocks = materialize(
        map_texts(texts, _tokenize, _BLOCK_SCHEMA, model.block_bytes).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    block_words = blocks.select(
        "block", F.posexplode(F.arrays_zip("words", "trained"))
    ).select("block", "pos", F.col("col.words").alias("word"), "col.trained")
    vocabulary = materialize(
        block_words.filter(F.col("trained") > 0)
        .groupBy("word")
        .agg(F.sum("trained").alias("count"))
    )
    corpus, common_words = _summarize_vocabulary(vocabulary, model)

    blocks = blocks.drop("trained")
    shards = materialize(
        map_batches(blocks, partial(_count_ngrams, corpus), _COUNT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda partial_counts: _build_shard(model, partial_counts),
            "shard int, bits binary",
        )
    )
    rare_word_counts = (
        block_words.join(F.broadcast(common_words.select("word")), "word", "anti")
        .join(vocabulary, "word")
        .groupBy("block")
        .agg(
            F.collect_list("pos").alias("known"),
            F.collect_list("count").alias("counts"),
        )
    )
    scoring_input = blocks.join(rare_word_counts, "block", "left")
    broadcast = texts.sparkSession.sparkContext.broadcast
    if (
        shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    ) <= model.max_broadcast_bytes:
        shards_bc = broadcast(dict(map(tuple, shards.toLocalIterator())))
        read_levels = partial(_probe_broadcast, model, shards_bc)
    else:
        scoring_input = scoring_input.join(
            _probe_by_shuffle(blocks, shards, corpus), "block"
        )
        read_levels = _read_joined_levels
    common_bc = broadcast(
        [column.to_numpy() for column in common_words.toArrow().sort_by("word").columns]
    )
    scores = map_batches(
        scoring_input,
        partial(_score_blocks, corpus, common_bc, read_levels),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("train_tokens", F.lit(corpus.tokens).cast("bigint"))


def _summarize_vocabulary(
    vocabulary: DataFrame, model: NgramModel
) -> tuple[_Corpus, DataFrame]:
    """Return the corpus totals and the frequent words to broadcast.

    The count cutoff is the smallest power of two that leaves at most `max_broadcast_words` words.
    """
    level = F.length(F.bin("count"))
    histogram = vocabulary.groupBy(level).agg(F.sum("count"), row_count()).collect()
    n_tokens = vocab_size = cutoff_level = 0
    for bit_length, level_tokens, level_words in sorted(histogram, reverse=True):
        n_tokens = n_tokens + level_tokens
        vocab_size = vocab_size + level_words
        if vocab_size > model.max_broadcast_words:
            cutoff_level = max(cutoff_level, bit_length)
    return _Corpus(model, n_tokens, vocab_size), vocabulary.filter(level > cutoff_level)


def _tokenize(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize documents into one dictionary-encoded block row, with the end token at index 0."""
    words, counts = split_words(pc.ascii_lower(docs["text"]))
    encoded = pa.concat_arrays(
        [pa.array([_END_TOKEN], words.type), words]
    ).dictionary_encode()
    tokens = np.insert(encoded.indices.to_numpy()[1:], np.cumsum(counts), 0).astype(
        "<i4"
    )
    is_training = ~docs["held_out"].to_numpy(zero_copy_only=False).repeat(counts + 1)
    list_values = {
        "doc_ids": docs["doc_id"],
        "held_out": docs["held_out"],
        "lengths": counts + 1,
        "words": hash_strings(encoded.dictionary).view(np.int64),
        "trained": np.bincount(tokens[is_training], minlength=len(encoded.dictionary)),
    }
    # The high bytes of the token ids are mostly zero, so splitting into byte planes compresses well.
    byte_planes = zstandard.compress(
        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )
    columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v)
        for name, v in list_values.items()
    }
    return pa.record_batch({**columns, "tokens": pa.array([byte_planes], pa.binary())})


class _Block:
    """A decoded block row from `_tokenize`, including any columns joined to it."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row = row
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        )
        self.tokens = byte_planes.reshape(4, -1).T.copy().view("<i4").ravel()
        self.lengths = self.list("lengths")
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    @classmethod
    def each(cls, batches: Batches) -> Iterator["_Block"]:
        return (
            cls(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
        )

    def list(self, name: str) -> np.ndarray:
        return self.row[name].flatten().to_numpy(zero_copy_only=False)

    def ngrams(self, corpus: _Corpus) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and a validity mask for the n-grams ending at each token, per order >= 2."""
        token_hashes = self.list("words").view(np.uint64)[self.tokens]
        keys = np.empty((corpus.model.order - 1, len(token_hashes)), np.uint64)
        ngram_hashes = token_hashes
        for row in keys:
            ngram_hashes = extend_hash(np.roll(ngram_hashes, 1), token_hashes)
            row[:] = add_shard_prefix(ngram_hashes, corpus.shards)
        positions = np.arange(len(token_hashes)) - self.starts.repeat(self.lengths)
        return keys, positions >= np.arange(len(keys))[:, None]


def _count_ngrams(corpus: _Corpus, batches: Batches) -> Batches:
    """Count the training n-grams per block and shard.

    `once` holds the tags of singletons, and `often` holds packed (tag, count) pairs for the rest.
    """
    for block in _Block.each(batches):
        keys, is_valid = block.ngrams(corpus)
        is_training = ~block.list("held_out").repeat(block.lengths)
        keys, counts = np.unique(keys[is_valid & is_training], return_counts=True)
        (shard_ids, offsets), is_repeated = shard_offsets(keys), counts > 1
        repeated_offsets = lengths_to_offsets(is_repeated)[offsets]
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "once": to_binary_array(
                    keys[~is_repeated].astype(np.uint32), offsets - repeated_offsets
                ),
                "often": to_binary_array(
                    _pack_tag_counts(keys[is_repeated], counts[is_repeated]),
                    repeated_offsets,
                ),
            }
        )


def _pack_tag_counts(tags: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    return (tags.astype(np.uint64) << np.uint64(32)) | np.uint64(counts)


def _build_shard(model: NgramModel, partial_counts: pa.Table) -> pa.Table:
    singleton_tags = np.frombuffer(
        b"".join(partial_counts["once"].to_pylist()), np.uint32
    )
    repeated_pairs = np.frombuffer(
        b"".join(partial_counts["often"].to_pylist()), np.uint64
    )
    pairs = np.sort(
        np.concatenate([_pack_tag_counts(singleton_tags, 1), repeated_pairs])
    )
    tags = (pairs >> np.uint64(32)).astype(np.uint32)
    group_starts = np.flatnonzero(np.append(True, tags[1:] != tags[:-1]))
    totals = np.add.reduceat(pairs.astype(np.uint32), group_starts, dtype=np.int64)
    bits = model.counts.build(tags[group_starts], totals)
    return pa.table({"shard": partial_counts["shard"][:1], "bits": [bits]})


def _probe_broadcast(
    model: NgramModel, shards: Broadcast, _: _Block, keys: np.ndarray
) -> np.ndarray:
    shard_ids, offsets = shard_offsets(keys)
    queries = zip(
        shard_ids.tolist(), np.split(keys.astype(np.uint32), offsets[1:-1]), strict=True
    )
    return np.hstack(
        [model.counts.levels(shards.value.get(n, b""), tags) for n, tags in queries]
    )


def _probe_by_shuffle(
    blocks: DataFrame, shards: DataFrame, corpus: _Corpus
) -> DataFrame:
    """Look up the `levels` of each block's distinct n-grams, in key order, one binary per shard."""
    ordered_levels = F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"]
    return (
        map_batches(
            blocks,
            partial(_build_shard_queries, corpus),
            "shard int, block bigint, tags binary",
        )
        .groupBy("shard")
        .cogroup(shards.groupBy("shard"))
        .applyInArrow(
            lambda queries, shard: _probe_shard(corpus.model, queries, shard),
            "shard int, block bigint, levels binary",
        )
        .groupBy("block")
        .agg(ordered_levels.alias("levels"))
    )


def _build_shard_queries(corpus: _Corpus, batches: Batches) -> Batches:
    for block in _Block.each(batches):
        keys, is_valid = block.ngrams(corpus)
        keys, _ = np.unique(keys[is_valid], return_counts=True)
        shard_ids, offsets = shard_offsets(keys)
        block_ids = pa.repeat(block.row["block"][0], len(shard_ids))
        tags = to_binary_array(keys.astype(np.uint32), offsets)
        yield pa.record_batch({"shard": shard_ids, "block": block_ids, "tags": tags})


def _probe_shard(model: NgramModel, queries: pa.Table, shard: pa.Table) -> pa.Table:
    tag_buffers = queries["tags"].to_pylist()
    tags = np.frombuffer(b"".join(tag_buffers), np.uint32)
    levels = model.counts.levels(b"".join(shard["bits"].to_pylist()), tags)
    offsets = lengths_to_offsets(
        [len(buffer) // tags.itemsize for buffer in tag_buffers]
    )
    return queries.select(["shard", "block"]).append_column(
        "levels", to_binary_array(levels, offsets)
    )


def _read_joined_levels(block: _Block, _: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(block.list("levels")), np.uint8)


def _score_blocks(
    corpus: _Corpus, common: Broadcast, read_levels: Callable, batches: Batches
) -> Batches:
    model = corpus.model
    normalizer = corpus.tokens + model.pseudo_count * (corpus.kinds + 1)
    for block in _Block.each(batches):
        levels = _token_levels(block, corpus, read_levels)
        counts = _word_counts(block, *common.value)[block.tokens]
        probs = (counts + model.pseudo_count) / normalizer
        n_known = np.add.reduceat(counts > 0, block.starts, dtype=np.int64)
        base_score = np.add.reduceat(np.log10(probs), block.starts)

        positions = np.arange(len(counts)) - block.starts.repeat(block.lengths)
        for min_position, order_levels in enumerate(levels):
            context_counts = np.roll(counts, 1) * (positions >= min_position)
            # Capping at the prefix and suffix counts corrects many Bloom filter false positives.
            counts = np.minimum(
                levels_to_counts(order_levels), np.minimum(context_counts, counts)
            )
            probs += (
                model.trust
                * (counts - context_counts * probs)
                / (context_counts + model.doubt)
            )
        yield pa.record_batch(
            {
                "doc_id": block.row["doc_ids"].flatten(),
                "held_out": block.row["held_out"].flatten(),
                "n_tokens": block.lengths,
                "n_known": n_known,
                "base_score": base_score,
                "score": np.add.reduceat(np.log10(probs), block.starts),
            }
        )


def _word_counts(
    block: _Block, common_words: np.ndarray, common_counts: np.ndarray
) -> np.ndarray:
    """Return the exact training count of each word in the block. `common_words` must be sorted."""
    words = block.list("words")
    counts = np.zeros(len(words))
    indices = np.searchsorted(common_words, words)
    is_common = np.searchsorted(common_words, words, "right") > indices
    counts[is_common] = common_counts[indices[is_common]]
    counts[block.list("known")] = block.list("counts")
    return counts


def _token_levels(block: _Block, corpus: _Corpus, read_levels: Callable) -> np.ndarray:
    """Return each token's n-gram level per order >= 2, probing each distinct n-gram once."""
    keys, is_valid = block.ngrams(corpus)
    distinct_keys, inverse = np.unique(keys[is_valid], return_inverse=True)
    levels = np.zeros(keys.shape, np.uint8)
    levels[is_valid] = read_levels(block, distinct_keys)[inverse]
    return levels

"""Find near-duplicate documents by word shingle similarity, using a MinHash LSH forest.

See Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). In each tree a
document has a label of eight one-byte MinHash symbols, so a label fits in a bigint and a sorted run
of labels forms a prefix trie. The search starts from full labels and shortens the required prefix,
one tree at a time, until the expected recall on this corpus reaches the target. Documents that
share a node are then compared exactly.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.llm.batches import Batches, map_batches, map_texts, lengths_to_offsets
from starload.llm.links import Copies, Metric, cluster_similar_items
from starload.llm.rows import (
    ROW_KEY,
    join_decisions,
    select_with_row_key,
    unwrap_documents,
)
from starload.llm.words import mix64, shingle_hashes, word_hashes
from starload.operators.joins import lookup
from starload.runtime import materialize, materialize_result

_SYMBOLS = 8
_SYMBOL_BITS = 8

# Number of trees sampled to estimate the similarity distribution.
_SAMPLED_TREES = 2

# Cell budget for one dense document-by-shingle matrix.
_MATRIX_CELLS = 1 << 22

_SIGNATURE_SCHEMA = (
    "id bigint, row_hash bigint, fingerprint binary, load double, labels array<bigint>"
)
_MATCH_SCHEMA = "tree int, label bigint, item bigint, matched int"


@dataclass(frozen=True)
class Forest:
    """Similarity criteria and search settings for the LSH forest.

    Attributes:
        threshold: Minimum Jaccard similarity between two documents' shingle sets.
        width: Words per shingle. Words are ASCII-lowercased.
        recall: Target for the expected fraction of similar pairs found.
        trees: Number of trees. More trees allow longer prefixes, and so fewer candidates.
        seed: Seed for the hash functions.
        block_documents: Approximate maximum documents on each side of a comparison in a task.
        block_shingles: Approximate maximum shingles on each side of a comparison in a task.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.99999
    trees: int = 32
    seed: int = 0
    block_documents: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.width > 0):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and width is positive"
            )
        if (1 - self.threshold) ** self.trees > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def depths(self, histogram: Mapping[float, float]) -> list[int]:
        """Return the required prefix length for each tree, given pair counts by similarity.

        A pair with similarity s shares a prefix of d symbols with probability s ** d.
        """
        similarities, pair_counts = np.array(list(histogram.items())).T
        depths = np.full(self.trees, _SYMBOLS)
        while depths.max() > 1:
            miss_probs = np.prod(1 - similarities[:, None] ** depths, axis=1)
            if np.average(miss_probs, weights=pair_counts) <= 1 - self.recall:
                break
            depths[depths.argmax()] -= 1
        return depths.tolist()


def jaccard_join(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Link documents whose full texts are similar, and cluster them into connected components.

    Returns one row per `doc_id`, with `n_links` (the number of directly linked documents),
    `class_id` (the minimum id in its cluster) and `kept` (whether that id is its own). Every link
    is verified on the full sets of 64-bit shingle hashes, and the threshold is inclusive.

    A text shorter than the shingle width forms a single shingle. A text that is null or has no
    words matches nothing. Rows that share an id are one document, and if their texts differ, a hash
    selects the one to compare. Rows with a null id match nothing and collapse into one row, which
    is kept and has a null `class_id`. Other columns are ignored.
    """
    return _cluster_documents(docs, forest or Forest()).select(
        "doc_id",
        "n_links",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Deduplicate `docs` to one document per `jaccard_join` cluster, leaving its rows unchanged.

    Rows with the same id and text are reduced to one. A text that was never compared, because its
    id is null or another text was selected for that id, is also retained.
    """
    clusters = _cluster_documents(docs, forest or Forest())
    duplicates = clusters.filter(F.col("doc_id") != F.col("class_id")).select(*ROW_KEY)
    deduplicated = join_decisions(docs, duplicates, "text", how="anti")
    has_duplicate_ids = clusters.count() < docs.count()
    return unwrap_documents(
        deduplicated.dropDuplicates(ROW_KEY) if has_duplicate_ids else deduplicated
    )


def _cluster_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    def compute() -> DataFrame:
        texts = select_with_row_key(docs, "text")
        copies = Copies.of(
            map_texts(texts, partial(_compute_signatures, forest), _SIGNATURE_SCHEMA)
        )
        matches = materialize(_longest_prefix_matches(copies.items, forest))
        depths = forest.depths(
            _estimate_similarity_histogram(matches, copies.items, forest)
        )
        buckets = materialize(_assign_node_buckets(matches, depths))
        payloads = texts.toDF("item", "row_hash", "payload")
        metric = Metric(
            partial(_jaccard_comparator, forest),
            forest.threshold,
            (1 + forest.threshold) / 2,
        )
        return cluster_similar_items(
            copies, buckets, payloads, metric
        ).withColumnRenamed("id", "doc_id")

    return materialize_result(docs.sparkSession, compute)


def _compute_signatures(forest: Forest, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each document's MinHash label for every tree, and a fingerprint of its words."""
    words, n_words = word_hashes(docs["text"])
    shingles, counts = shingle_hashes(words, n_words, forest.width)
    has_words = counts > 0

    # The shingles are already hashed, so an odd multiplier is enough to permute them.
    n_hashes = forest.trees * _SYMBOLS
    hash_seeds = np.arange(forest.seed * n_hashes, (forest.seed + 1) * n_hashes).astype(
        np.uint64
    )
    multipliers = mix64(hash_seeds + 1).astype(np.uint32) | 1
    values = shingles.astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1][has_words]
    permuted = np.empty_like(values)
    minhashes = np.zeros((n_hashes, len(docs)), np.uint32)
    for row, multiplier in zip(minhashes, multipliers, strict=True):
        row[has_words] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    labels = (
        mix64(minhashes.T.astype(np.uint64)).astype(np.uint8, order="C").view("<i8")
    )

    texts = np.split(words, np.cumsum(n_words)[:-1])
    return pa.record_batch(
        {
            "id": docs["doc_id"],
            "row_hash": docs["row_hash"],
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(text) if len(text) else None for text in texts],
                pa.binary(),
            ),
            "load": np.clip(
                counts / forest.block_shingles, 1 / forest.block_documents, 1
            ),
            "labels": pa.ListArray.from_arrays(
                np.arange(len(docs) + 1) * forest.trees, labels.ravel()
            ),
        }
    )


def _longest_prefix_matches(items: DataFrame, forest: Forest) -> DataFrame:
    """Sort the tries and keep the entries that share a long enough prefix with a neighbour.

    Range partitioning spreads a heavily skewed node across several tasks.
    """
    sort_keys = ["tree", "label", "item"]
    entries = items.select(F.posexplode("labels").alias("tree", "label"), "item")
    tries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    min_depth = min(forest.depths({forest.threshold: 1}))
    return map_batches(tries, partial(_match_neighbours, min_depth), _MATCH_SCHEMA)


def _match_neighbours(shortest: int, batches: Batches) -> Batches:
    """Add `matched`, the longest prefix shared within the tree, and drop rows below `shortest`.

    The length is exact except at batch boundaries, where one neighbour is unavailable and the full
    label length is used as an upper bound.
    """
    for batch in filter(len, batches):
        trees = batch["tree"].to_numpy()
        labels = batch["label"].to_numpy().view(np.uint64)
        differences = (
            (labels[1:] ^ labels[:-1])
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, _SYMBOLS)
        )
        prefix_lengths = (differences == 0).cumprod(axis=1).sum(axis=1) * (
            trees[1:] == trees[:-1]
        )
        matched = np.maximum(
            np.append(prefix_lengths, _SYMBOLS), np.append(_SYMBOLS, prefix_lengths)
        )
        yield batch.append_column("matched", pa.array(matched, pa.int32())).filter(
            matched >= shortest
        )


def _estimate_similarity_histogram(
    matches: DataFrame, items: DataFrame, forest: Forest
) -> dict[float, float]:
    """Estimate the number of similar pairs at each similarity from the leaves of a few trees.

    Each document's labels are compared with those of the first document in its leaf, and the pair
    is weighted by its inverse sampling probability. The estimate is conservative: similarities are
    lowered by one standard error, and one pair is assumed to lie exactly on the threshold.
    """
    leaf_keys = ["tree", "label"]
    leaves = matches.filter(
        (F.col("tree") < _SAMPLED_TREES) & (F.col("matched") == _SYMBOLS)
    )
    representatives = materialize(
        leaves.groupBy(*leaf_keys)
        .agg(F.min("item").alias("item"), row_count().alias("entries"))
        .filter(F.col("entries") > 1)
        .join(items, "item")
        .select(
            *leaf_keys,
            F.col("item").alias("first"),
            F.col("labels").alias("first_labels"),
        )
    )
    pairs = lookup(leaves, representatives, leaf_keys, "inner").filter(
        F.col("item") != F.col("first")
    )
    equal_symbols = _count_equal_symbols(F.col("labels"), F.col("first_labels"))
    histogram = (
        pairs.join(items.select("item", "labels"), "item")
        .groupBy(equal_symbols)
        .count()
    )

    n_hashes = forest.trees * _SYMBOLS
    pair_counts = {forest.threshold: 1.0}
    for n_equal, count in sorted(histogram.collect()):
        estimate = n_equal / n_hashes
        std_error = math.sqrt(estimate * (1 - estimate) / n_hashes)
        if estimate + 2 * std_error >= forest.threshold:
            similarity = max(estimate - std_error, forest.threshold)
            pair_counts[similarity] = pair_counts.get(similarity, 0) + count / (
                _SAMPLED_TREES * similarity**_SYMBOLS
            )
    return pair_counts


def _count_equal_symbols(left: Column, right: Column) -> Column:
    def add_zero_byte_count(acc: Column, bits: Column) -> Column:
        symbols = (
            F.shiftright(bits, index * _SYMBOL_BITS) for index in range(_SYMBOLS)
        )
        return sum(
            ((symbol.bitwiseAND(0xFF) == 0).cast("int") for symbol in symbols), acc
        )

    differences = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
    return F.aggregate(differences, F.lit(0), add_zero_byte_count)


def _assign_node_buckets(matches: DataFrame, depths: list[int]) -> DataFrame:
    """Keep the entries that match to their tree's depth, and hash that node into a `bucket`."""
    prefix = F.expr(f"shiftrightunsigned(label, ({_SYMBOLS} - depth) * {_SYMBOL_BITS})")
    return (
        matches.withColumn("depth", F.get(F.lit(depths), F.col("tree")))
        .filter(F.col("matched") >= F.col("depth"))
        .select("item", F.xxhash64("tree", prefix).alias("bucket"))
    )


def _jaccard_comparator(
    forest: Forest, texts: pa.Array
) -> Callable[[slice, slice], np.ndarray]:
    def compare(left: slice, right: slice) -> np.ndarray:
        tile = texts[left.start : right.stop]
        tile_left = slice(0, left.stop - left.start)
        tile_right = slice(right.start - left.start, None)
        sizes, overlaps = _count_shingle_overlaps(
            *shingle_hashes(*word_hashes(tile), forest.width), tile_left, tile_right
        )
        return overlaps / (sizes[tile_left, None] + sizes[tile_right] - overlaps)

    return compare


def _count_shingle_overlaps(
    shingles: np.ndarray, counts: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the `left` by `right` intersection sizes."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(counts)), counts)[order]
    is_new = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_new | np.append(True, doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_distinct]
    is_new = is_new[is_distinct]
    sizes = np.bincount(doc_indices, minlength=len(counts))

    # Only shingles that occur in at least two texts need a matrix column.
    is_shared = ~(is_new & np.append(is_new[1:], True))
    doc_indices = doc_indices[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1
    overlaps = np.zeros((len(sizes[left]), len(sizes[right])))
    n_columns = int(is_new[is_shared].sum())
    step = max(_MATRIX_CELLS // len(counts), 1)
    for start in range(0, n_columns, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((len(counts), min(step, n_columns - start)), np.float32)
        matrix[doc_indices[cells], columns[cells] - start] = 1
        overlaps += matrix[left] @ matrix[right].T
    return sizes, overlaps

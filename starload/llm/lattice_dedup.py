"""Find near-duplicate embeddings with locality-sensitive hashing (LSH) on the E8 lattice.

See Jégou et al., "Query adaptive locality sensitive hashing" (2008). Each hash table randomly
projects a unit vector onto a few 8-dimensional blocks and quantises each block to its nearest E8
point. The vector is assigned to that cell and, for each block, to the adjacent cell with the
closest boundary (multi-probe LSH). Vectors that collide in a cell are compared exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import Batches, map_batches
from starload.llm.links import Copies, Metric, cluster_similar_items
from starload.runtime import materialize, materialize_result

_BLOCKS = 3
_CELLS_PER_TABLE = 1 + _BLOCKS

# Per-dimension variance of the E8 quantisation error.
_CELL_VARIANCE = 929 / 12960

_TRIAL_PAIRS = 20_000
_VECTORS_PER_STEP = 2048

_BUCKET_SCHEMA = "item bigint, bucket bigint"


@dataclass(frozen=True)
class LatticeTables:
    """LSH tables, defined by a table count, a projection scale and a random seed."""

    count: int
    scale: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        vectors: int,
        threshold: float,
        recall: float,
        false_collisions: float,
        seed: int = 0,
    ) -> "LatticeTables":
        """Size the tables to find a pair at the similarity `threshold` with probability `recall`.

        The cell size is chosen so that each vector collides with about `false_collisions` unrelated
        vectors per table ("strangers" in the error message). The per-table collision probability
        then depends only on the threshold and is estimated by Monte Carlo simulation.
        """
        block_prob = (false_collisions / (max(vectors, 1) * _CELLS_PER_TABLE**2)) ** (
            1 / _BLOCKS
        )
        variance = block_prob ** (-1 / 4) / (2 * math.pi) - 2 * _CELL_VARIANCE
        scale = math.sqrt(max(variance, _CELL_VARIANCE) / 2)

        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, _BLOCKS, 8))
        perturbed = points + rng.normal(
            0, scale * math.sqrt(2 - 2 * threshold), points.shape
        )
        weights = _cell_weights(rng)
        left_cells = probed_cells(points, weights)
        right_cells = probed_cells(perturbed, weights)
        hits = (
            (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2)).sum()
        )
        collision_prob = (hits - 2 * math.sqrt(hits)) / _TRIAL_PAIRS
        if collision_prob <= 0:
            raise ValueError(
                "the threshold is too low for cells this small; allow more strangers"
            )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), scale, seed
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Hash each unit vector to its cells in one table. Each vector size has its own tables."""
        rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
        projection = rng.normal(0, self.scale, (unit_vectors.shape[1], _BLOCKS * 8))
        points = unit_vectors @ projection + rng.uniform(0, 2, _BLOCKS * 8)
        return probed_cells(points.reshape(-1, _BLOCKS, 8), _cell_weights(rng))


def dedup_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    false_collisions: float = 0.1,
    block_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster rows whose `embedding`s have a cosine similarity of at least `threshold`.

    Similarities are computed in double precision, and no pair below the threshold is linked. A pair
    at the threshold is found with probability `recall` regardless of input size, and more similar
    pairs with higher probability; see `LatticeTables.sized_for`. Each task compares two blocks of
    about `block_vectors` vectors each.

    Returns one row per `vec_id`, with `n_links` (the number of other vectors directly linked to
    it), `component_id` (the minimum id in its connected component) and `kept` (whether `vec_id`
    equals `component_id`).

    Null, empty and zero vectors, and vectors containing null or non-finite values, are never
    linked. Neither are vectors of different dimensions. Rows that share an id are deduplicated to
    one vector, chosen by hash if they differ. Rows with a null id are never linked and produce a
    single row, which is kept and has a null `component_id`. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie between 0 and 1")
    embedding = F.col("embedding")
    payloads_df = vectors.select(
        F.col("vec_id").cast("bigint").alias("item"),
        F.xxhash64(embedding, F.size(embedding)).alias("row_hash"),
        embedding.alias("payload"),
    )

    def compute_clusters() -> DataFrame:
        copies = Copies.of(
            _fingerprints(payloads_df).withColumn("load", F.lit(1 / block_vectors))
        )
        tables = LatticeTables.sized_for(
            copies.items.count(), threshold, recall, false_collisions, seed
        )
        join_keys = ["item", "row_hash"]
        distinct_df = materialize(
            payloads_df.join(
                copies.items.select(*join_keys), join_keys, "semi"
            ).dropDuplicates(join_keys)
        )
        buckets_df = map_batches(
            distinct_df, partial(_bucket_vectors, tables), _BUCKET_SCHEMA
        )
        metric = Metric(
            _cosine_comparator, threshold, math.cos(math.acos(threshold) / 2)
        )
        return cluster_similar_items(
            copies, materialize(buckets_df), distinct_df, metric
        )

    return materialize_result(vectors.sparkSession, compute_clusters).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("payload", lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists("payload", lambda value: value != 0)


def _fingerprints(df: DataFrame) -> DataFrame:
    fingerprint = F.struct(
        "row_hash", F.xxhash64(F.lit(1), "payload").alias("second_hash")
    )
    return df.select(
        F.col("item").alias("id"),
        "row_hash",
        F.when(_is_valid_vector(), fingerprint).alias("fingerprint"),
    )


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantise points along the last axis to the nearest E8 lattice point.

    The coordinates of an E8 point are all integers or all half-integers, and have an even sum.
    """
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    int_dist, half_dist = (
        np.square(points - p).sum(-1, keepdims=True) for p in (integers, half_integers)
    )
    return np.where(int_dist <= half_dist, integers, half_integers)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(-1, keepdims=True) == np.arange(8)
    return rounded + np.copysign(
        is_max_error & (rounded.sum(-1, keepdims=True) % 2 == 1), errors
    )


@cache
def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest vectors of E8, which are the offsets to adjacent Voronoi cells."""
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[(np.square(offsets).sum(1) == 2) & (offsets.sum(1) % 2 == 0)]


def probed_cells(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's cell hash, followed by the hash of the nearest adjacent cell per block."""
    nearest = nearest_lattice_points(points)
    offsets = neighbour_steps()
    projections = (points - nearest).reshape(-1, 8).astype(
        np.float32
    ) @ offsets.T.astype(np.float32)
    probe_offsets = offsets[projections.argmax(1)].reshape(points.shape)

    # The hash is linear in the coordinates, so hash(cell + offset) = hash(cell) + hash(offset).
    def hash_coordinates(coordinates: np.ndarray) -> np.ndarray:
        return ((2 * coordinates).astype(np.int64) * weights).sum(-1)

    cell_hashes = hash_coordinates(nearest).sum(-1, keepdims=True)
    return np.hstack([cell_hashes, cell_hashes + hash_coordinates(probe_offsets)])


def _cell_weights(rng: np.random.Generator) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, (_BLOCKS, 8))


def _unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return their flattened values and offsets."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = vectors.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -exponents.repeat(lengths))
    norms = np.sqrt(np.add.reduceat(np.square(values), starts))
    return values / norms.repeat(lengths), offsets - offsets[0]


def _bucket_vectors(tables: LatticeTables, batches: Batches) -> Batches:
    for batch in batches:
        dims = pc.list_value_length(batch["payload"])
        for dim in pc.unique(dims):
            same_dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_batch), _VECTORS_PER_STEP):
                chunk = same_dim_batch.slice(start, _VECTORS_PER_STEP)
                normalized = _unit_vectors(chunk["payload"])[0].reshape(len(chunk), -1)
                cells = np.hstack(
                    [tables.cells(normalized, table) for table in range(tables.count)]
                )
                item_ids = chunk["item"].to_numpy().repeat(cells.shape[1])
                yield pa.record_batch({"item": item_ids, "bucket": cells.ravel()})


def _cosine_comparator(vectors: pa.Array) -> Callable[[slice, slice], np.ndarray]:
    values, offsets = _unit_vectors(vectors)

    def get_unit_vectors(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    return lambda left, right: get_unit_vectors(left) @ get_unit_vectors(right).T

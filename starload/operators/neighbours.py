"""Approximate nearest neighbours by cosine similarity of sparse count vectors.

The vectors are sorted several times by weighted MinHash, so those with the same high-weight
features end up adjacent. Each ordering is split into fixed-size blocks, and neighbours are searched
only within a block. The cost is linear in the number of vectors, even if a third are identical.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.numbers import hash_to_uniform
from starload.operators.ordering import with_row_number
from starload.runtime import materialize

_HASHES_PER_ORDER = 3

# Matrices are multiplied in tiles of this many features, bounding the size of each dense matrix.
_FEATURES_PER_TILE = 4096


def nearest_neighbours(
    counts: DataFrame, k: int, num_orderings: int = 6, block_size: int = 512
) -> DataFrame:
    """Return up to `k` `neighbour` rows per `item`, with exact, positive `similarity` and `rank`.

    `counts` has one row per string `item` and `feature`, with a positive `weight`. Increasing
    `num_orderings` or `block_size` improves recall at a proportional cost.
    """
    sort_keys = F.array(
        *(_sort_key(ordering_idx) for ordering_idx in range(num_orderings))
    )
    entry = F.struct(
        F.xxhash64("feature").alias("feature"), F.col("weight").cast("double")
    )
    counts = materialize(counts.repartition("item"))
    vectors = counts.groupBy("item").agg(F.collect_list(entry).alias("vector"))
    item_keys = materialize(counts.groupBy("item").agg(sort_keys.alias("keys")))
    item_count = max(item_keys.count(), 1)
    blocks_per_ordering = math.ceil(item_count / block_size)
    exploded = item_keys.select("item", F.posexplode("keys").alias("order", "sort_key"))
    indexed = with_row_number(exploded, "place", ["order", "sort_key", "item"])
    block_id = F.expr(f"(place - 1) * {blocks_per_ordering} div {item_count}")
    rank_window = Window.partitionBy("item").orderBy(F.desc("similarity"), "neighbour")
    return (
        indexed.select("item", block_id.alias("block"))
        .join(vectors.hint("merge"), "item")
        .groupBy("block")
        .applyInArrow(
            _top_k_in_block(k), "item string, neighbour string, similarity double"
        )
        .repartition("item")
        .groupBy("item", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )


def _sort_key(ordering_idx: int) -> Column:
    """Build a MinHash aggregate that samples an item's features in proportion to squared weight.

    All items use the same random numbers, so similar items tend to sample the same features.
    """
    min_hashes = []
    for hash_idx in range(_HASHES_PER_ORDER):
        hashed = F.xxhash64("feature", F.lit(ordering_idx), F.lit(hash_idx))
        min_hashes.append(
            F.min_by(hashed, -F.log(hash_to_uniform(hashed)) / F.pow("weight", 2))
        )
    return F.array(*min_hashes)


def _top_k_in_block(k: int) -> Callable[[pa.Table], pa.Table]:
    def find_top_k(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        vectors = block["vector"].combine_chunks()
        features, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        row_idx = pc.list_parent_indices(vectors).to_numpy()
        feature_idx = np.unique(features, return_inverse=True)[1]
        tile_idx, col_idx = np.divmod(feature_idx, _FEATURES_PER_TILE)

        dot_products = np.zeros((len(block), len(block)))
        for tile in np.unique(tile_idx):
            dense = np.zeros((len(block), col_idx.max() + 1))
            dense[row_idx[tile_idx == tile], col_idx[tile_idx == tile]] = weights[
                tile_idx == tile
            ]
            dot_products += dense @ dense.T
        similarities = dot_products / np.sqrt(
            np.outer(dot_products.diagonal(), dot_products.diagonal())
        )
        np.fill_diagonal(similarities, 0)

        top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
        item_idx, rank_idx = np.nonzero(
            np.take_along_axis(similarities, top_k, axis=1) > 0
        )
        neighbour_idx = top_k[item_idx, rank_idx]
        return pa.table(
            {
                "item": block["item"].take(item_idx),
                "neighbour": block["item"].take(neighbour_idx),
                "similarity": similarities[item_idx, neighbour_idx],
            }
        )

    return find_top_k

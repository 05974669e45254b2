"""Item co-occurrence counts, computed without exploding each basket into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tile size for the matrix multiplication, which bounds task memory regardless of catalogue size.
_ITEMS_PER_TILE = 1024


def pair_counts(
    baskets: DataFrame, items_col: str, items_per_tile: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Count the `baskets` that contain each pair of items, with `item_a` < `item_b`.

    `items_col` is an array of distinct strings. Each Arrow batch of baskets is encoded as a binary
    matrix X, and X'X gives all of its pair counts at once. The output per batch is thus bounded by
    the catalogue size, not by the number or size of the baskets.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_items = batch.column(0).flatten()
            distinct_items = flat_items.unique().sort()
            basket_idx = pc.list_parent_indices(batch.column(0)).to_numpy()
            tile_idx, column_idx = np.divmod(
                pc.index_in(flat_items, distinct_items).to_numpy(), items_per_tile
            )
            shape = (batch.num_rows, min(items_per_tile, len(distinct_items)))
            tiles = np.unique(tile_idx)
            for left_tile, right_tile in zip(*np.triu_indices(len(tiles)), strict=True):
                left, right = np.zeros((2, *shape), np.float32)
                left[
                    basket_idx[tile_idx == left_tile], column_idx[tile_idx == left_tile]
                ] = 1
                right[
                    basket_idx[tile_idx == right_tile],
                    column_idx[tile_idx == right_tile],
                ] = 1
                counts = left.T @ right
                a, b = np.nonzero(
                    np.triu(counts, 1) if left_tile == right_tile else counts
                )
                yield pa.record_batch(
                    {
                        "item_a": distinct_items.take(a + left_tile * items_per_tile),
                        "item_b": distinct_items.take(b + right_tile * items_per_tile),
                        "baskets": counts[a, b].astype(np.int64),
                    }
                )

    return (
        baskets.select(items_col)
        .mapInArrow(count_batch_pairs, "item_a string, item_b string, baskets bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )

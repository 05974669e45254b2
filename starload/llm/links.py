"""Verify and cluster items that share a bucket, without materializing candidate pairs.

Exact duplicates are first collapsed into one item. Each item that shares a bucket is then assigned
a home bucket, keyed by the minimum hash among its neighbours, so near-duplicates are usually
co-located. Large home buckets are split into blocks. Two blocks whose items share a bucket form a
tile. One task computes the tile's similarity matrix and emits a link count and one spanning edge
per item. Each pair belongs to only one tile, however many buckets it shares, so every link is
counted once.

The core of a large home bucket is the set of items within half the distance threshold of its most
central item. By the triangle inequality they are all linked, so a core of any size needs no
internal pairwise comparisons.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count
from starload.llm.batches import Batches, map_batches, runs, rebatch_by_key
from starload.operators.components import component_roots
from starload.operators.frames import latest_per_key, union_all
from starload.operators.joins import lookup
from starload.runtime import materialize

# Prevents floating-point error from wrongly placing an item in a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class Metric:
    """A similarity metric and its thresholds.

    Attributes:
        compare: Takes an array of item payloads and returns a function that computes the
            similarity matrix between two slices of it.
        threshold: The minimum similarity for two items to be linked.
        core_threshold: Any two items whose similarity to the same third item exceeds this value
            are guaranteed to be linked.
    """

    compare: Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]
    threshold: float
    core_threshold: float


@dataclass(frozen=True)
class Copies:
    """Rows grouped into sets of exact duplicates.

    Attributes:
        rows: One row per `id`, with its `fingerprint`, which is null if the row cannot be linked.
        items: One row per `fingerprint`, with the row count as `copies`, the minimum id as `item`,
            and the remaining columns of that id's row.
    """

    rows: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "Copies":
        """Group duplicates, keeping the greatest fingerprint per id. Null ids are never linked."""
        masked_df = rows.withColumn(
            "fingerprint", F.when(F.isnotnull("id"), F.col("fingerprint"))
        )
        rows = materialize(latest_per_key(masked_df, ["id"], ["fingerprint"]))
        min_row = F.min(
            F.struct(F.col("id").alias("item"), *rows.drop("id", "fingerprint").columns)
        )
        items_df = (
            rows.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(row_count().alias("copies"), min_row.alias("first"))
            .select("fingerprint", "copies", "first.*")
        )
        return cls(rows, materialize(items_df))


def cluster_similar_items(
    copies: Copies, buckets_df: DataFrame, payloads_df: DataFrame, metric: Metric
) -> DataFrame:
    """Verify all candidates that share a bucket and assign each row of `copies.rows` to a cluster.

    `buckets_df` is a materialized DataFrame of `item` and `bucket`. `copies.items` must have a
    `load` column (the fraction of a block that the item occupies) and a `row_hash` column. `item`
    and `row_hash` form the join key used to look up the `payload` in `payloads_df`.

    Returns `id`, `row_hash`, `n_links` (the number of other ids directly linked to the row) and
    `class_id` (the minimum id in its connected component).
    """
    homes, core_link_dfs = _split_large_home_buckets(
        _assign_home_buckets(buckets_df, copies.items, payloads_df), metric
    )
    tiles_df = _tiles(homes).repartition("tile").sortWithinPartitions("tile", "side")
    tile_links_df = map_batches(
        tiles_df,
        partial(_verify_candidates, metric),
        "item long, links long, root long",
    )
    verified_df = materialize(union_all([tile_links_df, *core_link_dfs]))
    roots_df = component_roots(verified_df.select("item", "root").toDF("high", "low"))
    link_counts_df = verified_df.groupBy("item").agg(F.sum("links").alias("links"))
    clusters_df = materialize(
        copies.items.join(link_counts_df, "item", "left")
        .join(roots_df.toDF("item", "root"), "item", "left")
        .select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "item").alias("class_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return lookup(copies.rows, clusters_df, ["fingerprint"]).select(
        "id",
        "row_hash",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def _assign_home_buckets(
    buckets_df: DataFrame, items_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Assign a `home` bucket to each item that shares a bucket, and join its `payload`.

    The `buckets` column lists the item's shared buckets, and `company` is the sum of their sizes.
    """
    shared_buckets_df = materialize(
        buckets_df.groupBy("bucket")
        .agg(F.min(F.xxhash64("item")).alias("anchor"), row_count().alias("items"))
        .filter(F.col("items") > 1)
    )
    join_keys = ["item", "row_hash"]
    return materialize(
        lookup(buckets_df, shared_buckets_df, ["bucket"], "inner")
        .groupBy("item")
        .agg(
            F.min("anchor").alias("home"),
            F.collect_set("bucket").alias("buckets"),
            F.sum("items").alias("company"),
        )
        .join(items_df.select(*join_keys, "copies", "load"), "item")
        .join(payloads_df, join_keys)
        .dropDuplicates(join_keys)
    )


def _split_large_home_buckets(
    homes: DataFrame, metric: Metric
) -> tuple[DataFrame, list[DataFrame]]:
    """Move the core of each large home bucket into a separate home bucket.

    Returns the assignments with `in_core` and `parts` (the home bucket's block count) added, and
    the links within the cores.
    """
    # Sum as decimals so that the result does not depend on row order.
    n_blocks = (
        F.ceil(F.sum(F.col("load").cast("decimal(18, 9)")))
        .cast("bigint")
        .alias("parts")
    )
    centre_id = F.max(F.struct("company", "item"))["item"].alias("item")
    oversized_df = materialize(
        homes.groupBy("home").agg(n_blocks, centre_id).filter(F.col("parts") > 1)
    )
    if oversized_df.isEmpty():
        return (
            homes.withColumns(
                {"in_core": F.lit(False), "parts": F.lit(1).cast("bigint")}
            ),
            [],
        )

    centres_df = materialize(
        homes.join(oversized_df, "item", "semi").select("home", "payload")
    )
    members_df = homes.select("home", "item", "copies", "load", "payload")
    with_centre_df = lookup(
        members_df, centres_df.toDF("home", "centre"), ["home"], "inner"
    )
    split_df = materialize(
        map_batches(
            with_centre_df.sortWithinPartitions("home"),
            partial(_find_cores, metric),
            "home bigint, item bigint, copies bigint, load double, in_core boolean",
        ).withColumn("home", F.xxhash64("home", "in_core"))
    )
    totals_df = split_df.groupBy("home").agg(
        n_blocks, F.sum("copies").alias("rows"), F.min("item").alias("root")
    )
    with_totals_df = materialize(lookup(split_df, materialize(totals_df), ["home"]))
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    updates_df = with_totals_df.select(
        "item", F.col("home").alias("new_home"), "in_core", "parts"
    )
    reassigned_df = (
        homes.join(updates_df, "item", "left")
        .withColumn("home", F.coalesce("new_home", "home"))
        .fillna({"in_core": False, "parts": 1})
    )
    return reassigned_df, [
        with_totals_df.filter("in_core").select("item", link_count, "root")
    ]


def _find_cores(metric: Metric, batches: Batches) -> Batches:
    for batch in batches:
        for bucket_start, bucket_end in runs(batch["home"].to_numpy()):
            home_bucket = batch[bucket_start:bucket_end]
            for start, end in runs(np.floor(np.cumsum(home_bucket["load"].to_numpy()))):
                block = home_bucket[start:end]
                compare = metric.compare(
                    pa.concat_arrays([block["centre"][:1], block["payload"]])
                )
                (similarities,) = compare(slice(0, 1), slice(1, len(block) + 1))
                in_core = pa.array(similarities > metric.core_threshold + _CORE_MARGIN)
                yield block.drop_columns(["payload", "centre"]).append_column(
                    "in_core", in_core
                )


def _tiles(homes: DataFrame) -> DataFrame:
    """Replicate each item once per block that it must be compared with.

    These are the blocks of its own home bucket (skipped for core items) and of every other home
    bucket that contains one of its candidates.
    """
    home_info = F.struct("home", "parts").alias("host")
    item_buckets_df = materialize(
        homes.select("item", "home", home_info, F.explode("buckets").alias("bucket"))
    )
    bucket_homes_df = materialize(item_buckets_df.select("bucket", "host").distinct())
    candidate_homes_df = (
        lookup(item_buckets_df.drop("host"), bucket_homes_df, ["bucket"], "inner")
        .filter(F.col("host.home") != F.col("home"))
        .groupBy("item")
        .agg(F.collect_set("host").alias("away"))
    )
    own_bucket = F.array_compact(
        F.array(F.when(~F.col("in_core"), F.struct("home", "parts")))
    )
    target_buckets = F.concat(own_bucket, F.coalesce("away", F.array()))
    own_block = F.xxhash64("home", F.pmod(F.hash("item").cast("bigint"), "parts"))
    other_block = F.xxhash64("host.home", "part")
    return (
        homes.join(candidate_homes_df, "item", "left")
        .select(
            "item",
            "copies",
            "payload",
            own_block.alias("own"),
            F.explode(target_buckets).alias("host"),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("host.parts") - 1)))
        .select(
            F.xxhash64(
                F.least("own", other_block), F.greatest("own", other_block)
            ).alias("tile"),
            (
                (F.col("own") > other_block).cast("int")
                - (F.col("own") < other_block).cast("int")
            ).alias("side"),
            "item",
            "copies",
            "payload",
        )
    )


def _verify_candidates(metric: Metric, batches: Batches) -> Batches:
    """Yield each linked item's count of linked rows and its component's minimum id, per tile."""
    for batch in rebatch_by_key(batches, "tile"):
        compare = metric.compare(batch["payload"])
        item_ids, copies, sides = (
            batch[name].to_numpy() for name in ("item", "copies", "side")
        )
        n_links = np.zeros_like(copies)
        roots = item_ids.copy()
        for start, end in runs(batch["tile"].to_numpy()):
            left = right = slice(start, end)
            if sides[start]:
                split_index = start + np.searchsorted(sides[left], 0)
                left = slice(start, split_index)
                right = slice(split_index, end)
            if end - start < 2 or left.start == left.stop or right.start == right.stop:
                continue
            adjacency = compare(left, right) >= metric.threshold
            if left == right:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                n_links[left] += adjacency @ copies[right]
                n_links[right] += copies[left] @ adjacency
                src, dst = np.nonzero(adjacency)
                dst += right.start - start
                roots[start:end] = _min_item_per_component(
                    item_ids[start:end], src, dst
                )
        yield pa.record_batch(
            {"item": item_ids, "links": n_links, "root": roots}
        ).filter(n_links > 0)


def _min_item_per_component(
    item_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each item's connected component, using union-find.

    `src` and `dst` hold the edge endpoints as indices into `item_ids`.
    """
    sorted_ids, ranks = np.unique(item_ids, return_inverse=True)
    parents = np.arange(len(item_ids))
    src = ranks[src]
    dst = ranks[dst]
    while (unmerged := src != dst).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return sorted_ids[parents[ranks]]

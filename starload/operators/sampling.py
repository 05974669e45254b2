"""Deterministic sampling based on row values and a seed, regardless of row order or file layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_count, row_hash, hash_to_uniform

# Duplicates are numbered in chunks of this size so that a large group can be split across tasks.
_COPIES_PER_RUN = 100_000


def number_duplicates(
    df: DataFrame, output_column: str, copies_per_run: int = _COPIES_PER_RUN
) -> DataFrame:
    """Add `output_column`, a 1-based index within each group of identical rows."""
    copy_count = F.col("_copies")
    chunk_start = F.col("_start")
    counts_df = df.groupBy(*df.columns).agg(row_count().alias("_copies"))
    chunk_starts = F.explode(F.sequence(F.lit(1), copy_count, F.lit(copies_per_run)))
    small_groups_df = counts_df.filter(copy_count <= copies_per_run).withColumn(
        "_start", chunk_starts
    )
    large_groups_df = (
        counts_df.filter(copy_count > copies_per_run)
        .withColumn("_start", chunk_starts)
        .repartition("_start")
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + copies_per_run - 1, copy_count)
    )
    return small_groups_df.unionByName(large_groups_df).select(
        *df.columns, F.explode(indices).alias(output_column)
    )


def stratified_sample(
    df: DataFrame, stratum_column: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability `fraction`, keeping at least one row per stratum.

    Every row, including each duplicate, gets an independent random draw. A stratum with no sampled
    rows falls back to the row with its lowest draw, so all of its rows remain equally likely.
    """
    draw = F.col("_draw")
    draws_df = number_duplicates(df, "_copy").select(
        hash_to_uniform(row_hash([*df.columns, "_copy"], seed)).alias("_draw"),
        *df.columns,
    )
    fallback_df = (
        draws_df.groupBy(stratum_column)
        .agg(F.min(F.struct(*draws_df.columns)).alias("_lowest"))
        .select("_lowest.*")
        .filter(draw >= fraction)
    )
    return draws_df.filter(draw < fraction).unionByName(fallback_df).drop("_draw")

"""A split-block Bloom filter stored as a DataFrame, so that it can scale beyond one machine.

Each row is a block of eight 64-bit words, and a key sets one bit in each word of one block. It is
built by aggregation and probed by a join. At 12 bits per key, the false positive rate is about 0.5%.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.numbers import row_hash
from starload.operators.frames import column
from starload.operators.joins import lookup, is_estimated_broadcastable
from starload.runtime import materialize

BITS_PER_KEY = 12

_WORDS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 64
_BIT_INDEX_BITS = 6

# A 32 MiB filter, enough for 22 million keys.
_MAX_BROADCAST_BLOCKS = 1 << 19

# Prevents name collisions between the broadcast filter's columns and the input columns.
_TEMP_COLUMN_PREFIX = "_sieve_"


def required_blocks(key_count: int) -> int:
    """Return the number of blocks needed for a filter of `key_count` keys."""
    return max(1, math.ceil(key_count * BITS_PER_KEY / (len(_WORDS) * _WORD_BITS)))


def build_filter(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the `keys` of `df`, treating null as a regular value."""
    words = (F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
    return _with_hash_columns(df, keys, num_blocks).groupBy("block").agg(*words)


def probe_filter(
    df: DataFrame,
    keys: Sequence[str],
    bloom: DataFrame,
    num_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add the boolean `output_col`, which is false only for keys definitely not in the filter."""
    joined = lookup(_with_hash_columns(df, keys, num_blocks), bloom, ["block"])
    return joined.select(*df.columns, _might_contain().alias(output_col))


class BroadcastBloomFilter:
    """A broadcast Bloom filter over the `keys` of `build_df`, to prefilter rows without a shuffle.

    `build_df` should be materialized, and its key types must match those of the probed rows. The
    filter's size is capped, so the false positive rate rises once the keys exceed its capacity.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self._blocks = max(
            1, min(required_blocks(build_df.count()), _MAX_BROADCAST_BLOCKS)
        )
        self._bloom = materialize(build_filter(build_df, keys, self._blocks))

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean `output_col`, which is false only for keys definitely not in the filter."""
        bloom = self._bloom.toDF(
            *(_TEMP_COLUMN_PREFIX + name for name in self._bloom.columns)
        )
        hashed = _with_hash_columns(df, self._keys, self._blocks, _TEMP_COLUMN_PREFIX)
        joined = hashed.join(F.broadcast(bloom), f"{_TEMP_COLUMN_PREFIX}block", "left")
        return joined.select(
            *map(column, df.columns),
            _might_contain(_TEMP_COLUMN_PREFIX).alias(output_col),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        match_col = f"{_TEMP_COLUMN_PREFIX}passes"
        marked = self.mark(df, match_col)
        return marked.filter(match_col).drop(match_col), marked.filter(
            ~F.col(match_col)
        ).drop(match_col)


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `build_df` on `keys` and rows that definitely do not."""
    return BroadcastBloomFilter(build_df, keys).split(df)


def split_by_bloom_filter_if_large(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_bloom_filter`, but all rows pass if `df` is small or the key types differ."""
    if (
        is_estimated_broadcastable(df)
        or df.select(*keys).dtypes != build_df.select(*keys).dtypes
    ):
        return df, df.filter(F.lit(False))
    return split_by_bloom_filter(df, build_df, keys)


def _might_contain(prefix: str = "") -> Column:
    bit_checks = (
        F.col(prefix + word).bitwiseAND(mask) != 0
        for word, mask in _bit_masks(prefix).items()
    )
    return F.coalesce(reduce(and_, bit_checks), F.lit(False))


def _with_hash_columns(
    df: DataFrame, keys: Sequence[str], num_blocks: int, prefix: str = ""
) -> DataFrame:
    block = F.pmod(row_hash(keys), num_blocks)
    bit_positions = row_hash(keys, 1)
    return df.withColumns({f"{prefix}block": block, f"{prefix}places": bit_positions})


def _bit_masks(prefix: str = "") -> dict[str, Column]:
    """Map each word column to the single-bit mask that a key sets in it."""
    positions_col = f"{prefix}places"
    return {
        word: F.expr(
            f"shiftleft(1L, int(({positions_col} >> {index * _BIT_INDEX_BITS}) & {_WORD_BITS - 1}))"
        )
        for index, word in enumerate(_WORDS)
    }

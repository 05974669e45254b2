"""A log-frequency Bloom filter that stores approximate counts in about one byte per key.

See Talbot and Osborne, "Smoothed Bloom filter language models" (2007). Each count is quantised to
a level equal to its bit length, and the key is inserted once for each level up to that one. A
lookup probes successive levels until the first miss, so the level is never underestimated and the
probability of overestimating it decays geometrically.

The upper 32 bits of a 64-bit key select the shard, and the lower 32 bits are the key's fingerprint
(tag) within that shard. Shards are built independently and sized to their contents.
"""

import math
from dataclasses import dataclass

import numpy as np

from starload.llm.words import mix64

_HALF_BITS = np.uint64(32)
_MAX_LEVEL = 64


def add_shard_prefix(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its shard id, so that sorting groups by shard."""
    shard_ids = ((keys >> _HALF_BITS) * np.uint64(n_shards)) >> _HALF_BITS
    return (shard_ids << _HALF_BITS) | keys.astype(np.uint32)


def shard_offsets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and their offsets for sorted keys from `add_shard_prefix`.

    The offsets hold the start of each shard, followed by the end of the last one.
    """
    shard_ids = (keys >> _HALF_BITS).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(keys))


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's bounds. Level 0 maps to 0."""
    max_counts = np.exp2(np.arange(_MAX_LEVEL + 1)) - 1
    return np.sqrt(max_counts * (max_counts + 1) / 2)[levels]


@dataclass(frozen=True)
class FrequencyFilter:
    """Builds and queries shards. The false positive rate is about 1% at 10 bits per insertion."""

    bits_per_insertion: int = 10

    @property
    def _n_hashes(self) -> int:
        return math.ceil(self.bits_per_insertion / 2)

    def build(self, tags: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a serialized shard from distinct tags and their counts."""
        levels = np.frexp(counts)[1]
        bits = np.zeros(
            64 * (int(levels.sum()) * self.bits_per_insertion // 64 + 1), bool
        )
        for level in range(1, levels.max(initial=0) + 1):
            tags = tags[levels >= level]
            levels = levels[levels >= level]
            hashes = _event_hashes(tags, level)
            for hash_index in range(self._n_hashes):
                bits[_bit_positions(hashes, hash_index, len(bits))] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, shard: bytes, tags: np.ndarray) -> np.ndarray:
        """Look up the level of each tag in a shard. An empty shard returns all zeros."""
        bitmap = np.frombuffer(shard, np.uint8)
        tag_levels = np.zeros(len(tags), np.uint8)
        active_indices = np.arange(len(tags) if shard else 0)
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active_indices):
                break
            hashes = _event_hashes(tags[active_indices], level)
            for hash_index in range(self._n_hashes):
                offsets = _bit_positions(hashes, hash_index, 8 * len(bitmap))
                hits = np.flatnonzero(
                    (bitmap[offsets >> 3] >> (offsets & 7).astype(np.uint8)) & 1
                )
                active_indices = active_indices[hits]
                hashes = hashes[hits]
            tag_levels[active_indices] = level
        return tag_levels


def _event_hashes(tags: np.ndarray, level: int) -> np.ndarray:
    return mix64(tags.astype(np.uint64) | (np.uint64(level) << _HALF_BITS))


def _bit_positions(hashes: np.ndarray, hash_index: int, n_bits: int) -> np.ndarray:
    """Return the bit positions for one hash function, by double hashing with the 32-bit halves."""
    mixed = hashes.astype(np.uint32) + np.uint32(hash_index) * (
        hashes >> _HALF_BITS
    ).astype(np.uint32)
    return ((mixed * np.uint64(n_bits)) >> _HALF_BITS).view(np.int64)

"""Vectorized word splitting, hashing and shingling for text arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starload.llm.batches import lengths_to_offsets, range_indices

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count per text (0 for null)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, including the final end offset."""
    texts = texts.fill_null("")
    content = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
    )
    return content, lengths_to_offsets(pc.binary_length(texts).to_numpy())


def byte_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(map(ord, characters)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of the ASCII-lowercased words and the word count per text."""
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIXERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIXERS[1]
    return values ^ (values >> np.uint64(31))


def extend_hash(prefix_hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + next_word_hashes)


def shingle_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle and the shingle count per text.

    A text shorter than `width` yields one shingle of all its words; an empty text yields none.
    """
    offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[range_indices(offsets[:-1], word_counts)] = hashes
    rolling_hashes = padded[: offsets[-1]]
    for step in range(1, width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO_64 + padded[step : offsets[-1] + step]
        )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return (
        mix64(rolling_hashes[range_indices(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )

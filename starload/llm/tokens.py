"""Batch tokenization of text arrays, using a tokenizer file from the `tokenizers` library."""

import json
import string
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starload.llm.batches import to_binary_array, lengths_to_offsets
from starload.llm.words import byte_mask, split_words, text_bytes

# Size of the per-worker word cache. It keeps the first words seen, which tend to be frequent.
_REMEMBERED_WORDS = 600_000

_STRINGS_PER_CALL = 128


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration.

    Attributes:
        path: The tokenizer's JSON file. It is read once and sent to the executors.
        end_id: The token id appended to every document.
        drops_spaces: Whether the tokenizer splits on ASCII whitespace and discards it. If so, texts
            can be encoded word by word, and each distinct word only needs to be encoded once.
        letter_runs: Whether it also splits between an ASCII letter and following ASCII punctuation,
            and passes words of only a-z to its model unchanged. This leaves far fewer
            distinct words, most of which can skip normalization.
    """

    path: str
    end_id: int
    drops_spaces: bool = False
    letter_runs: bool = False


class Encoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str, vocabulary: Vocabulary) -> None:
        config = json.loads(definition) | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._vocabulary = vocabulary
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._is_cut_before = byte_mask(
            set(string.punctuation) - set(added_token_chars)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words)

    @property
    def highest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self._vocabulary.drops_spaces:
            id_lists = self._encode_each(texts.fill_null(""))
            return id_lists.flatten().to_numpy(), np.diff(id_lists.offsets.to_numpy())
        if self._vocabulary.letter_runs:
            texts = self._spaced(texts)
        words, counts = split_words(texts)
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        new_ids = self._encode_words(encoded.dictionary[num_cached:])
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words = encoded.dictionary[:_REMEMBERED_WORDS]
        self._word_ids = word_ids[:_REMEMBERED_WORDS]
        id_lists = word_ids.take(encoded.indices[num_cached:])
        return id_lists.flatten().to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[lengths_to_offsets(counts)]
        )

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """Insert a space between each letter and the punctuation that follows it."""
        content, offsets = text_bytes(texts)
        split_points = np.flatnonzero(self._is_cut_before[content[1:]]) + 1
        split_points = split_points[
            byte_mask(string.ascii_letters)[content[split_points - 1]]
        ]
        spaced = np.insert(content, split_points, ord(" "))
        return to_binary_array(
            spaced, offsets + np.searchsorted(split_points, offsets)
        ).view(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        if not self._vocabulary.letter_runs:
            return self._encode_each(words)
        is_lowercase = pc.match_substring_regex(words, "^[a-z]+$")
        model = self._tokenizer.model
        token_lists = map(model.tokenize, words.filter(is_lowercase).to_pylist())
        lowercase_ids = _to_list_array(
            [token.id for token in tokens] for tokens in token_lists
        )
        other_ids = self._encode_each(words.filter(pc.invert(is_lowercase)))
        return pa.concat_arrays([other_ids, lowercase_ids]).take(
            np.argsort(pc.sort_indices(is_lowercase))
        )

    def _encode_each(self, strings: pa.Array) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        starts = range(0, len(strings), _STRINGS_PER_CALL)
        batches = (
            encode(strings[start : start + _STRINGS_PER_CALL].to_pylist())
            for start in starts
        )
        return _to_list_array(encoding.ids for encoding in chain.from_iterable(batches))


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    offsets, values = [0], array("I")
    for ids in id_lists:
        values.fromlist(ids)
        offsets.append(len(values))
    return pa.LargeListArray.from_arrays(offsets, np.asarray(values, np.uint32))


@lru_cache(maxsize=1)
def encoder_for(definition: str, vocabulary: Vocabulary) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition, vocabulary)

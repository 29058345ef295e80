"""Vectorized word splitting and a per-word cache of token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmill.llm.batches import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# A flat array of token ids, and the offset at which each word's ids start.
EncodedWords = tuple[np.ndarray, np.ndarray]


class Words:
    """Splits a batch of texts on ASCII whitespace. Text i contains the words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = byte_view(texts)
        self.inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self.inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, self.text_offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def array(self) -> pa.Array:
        return to_binary_array(self.data[self.inside], lengths_to_offsets(self.lengths))


def take_encoded(encoded: EncodedWords, indices: np.ndarray) -> EncodedWords:
    """Return the encodings of the words at ``indices``, in that order."""
    ids, offsets = encoded
    starts = offsets.take(indices)
    lengths = offsets[1:].take(indices) - starts
    return ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)


class WordEncodingCache:
    """Caches an expensive encoder's output per distinct word. Resets when it exceeds ``capacity`` bytes."""

    def __init__(self, capacity: int = 2**25):
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def _places(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], EncodedWords]
    ) -> np.ndarray:
        """Encode and store any cache misses, then return each word's cache index."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = distinct_words.take(misses)
            ids, offsets = encode(new_words)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids.astype(ID_TYPE)])
        return cache_indices

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], EncodedWords]
    ) -> EncodedWords:
        """Return the encodings of ``words``, calling ``encode`` only for cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary, encode)
        return take_encoded(
            take_encoded((self._ids, self._offsets), cache_indices),
            dict_encoded.indices.to_numpy(),
        )

"""Tokenize texts by encoding only their distinct words, producing the same ids as the underlying tokenizer."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewmill.llm.batches import to_binary_array, byte_view, lengths_to_offsets
from viewmill.llm.words import ID_TYPE, EncodedWords, WordEncodingCache, take_encoded

# Letters that remain single letters after normalization and lowercasing, and punctuation that never merges with them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"
_PUNCTUATION = '!"#$%&)*,.:;?'

_WORDS_PER_CALL = 128


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file and validate that it is compatible with ``WordTokenizer``."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    sample_texts = (
        f" One\ttwé{_PUNCTUATION}  three\n",
        f"one twé {_PUNCTUATION} three",
    )
    raw_ids, normalized_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in sample_texts
    )
    if raw_ids != normalized_ids or not getattr(
        tokenizer.model, "end_of_word_suffix", None
    ):
        raise ValueError(
            f"{path} must mark word ends, lower-case its text and drop white space"
        )
    return definition


class WordTokenizer:
    """Encodes whitespace-free words as token ids. ``Word``, ``word`` and ``word,`` share one cached encoding."""

    def __init__(self, definition: str):
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = WordEncodingCache()
        self._parts = WordEncodingCache()

    def __call__(self, words: pa.Array) -> EncodedWords:
        return self._words.look_up(words, self._encode_words)

    def _encode_words(self, words: pa.Array) -> EncodedWords:
        """Encode a word's letters and trailing punctuation separately. Words of any other form are encoded whole."""
        words = words.view(pa.large_string())
        is_splittable = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        first_parts = pc.if_else(
            is_splittable, pc.ascii_rtrim(words, _PUNCTUATION), words
        )
        data, offsets = byte_view(
            pc.if_else(is_splittable, pc.ascii_lower(words), words)
        )
        part_offsets = np.repeat(offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(first_parts).to_numpy()
        ids, offsets = self._parts.look_up(
            to_binary_array(data, part_offsets), self._encode_parts
        )
        return ids, offsets[::2]

    def _encode_parts(self, parts: pa.Array) -> EncodedWords:
        parts = parts.view(pa.large_string())
        is_alphabetic = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$")
        ids, lengths = [], []
        for mask, encode in (
            (pc.invert(is_alphabetic), self._encode_each),
            (is_alphabetic, self._encode_together),
        ):
            texts = parts.filter(mask).to_pylist()
            for start in range(0, len(texts), _WORDS_PER_CALL):
                batch_ids, batch_lengths = encode(
                    texts[start : start + _WORDS_PER_CALL]
                )
                ids.append(batch_ids)
                lengths.append(batch_lengths)
        inverse_permutation = np.argsort(
            np.argsort(is_alphabetic.to_numpy(zero_copy_only=False), kind="stable")
        )
        return take_encoded(
            (np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))),
            inverse_permutation,
        )

    def _encode_each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(parts)
        )

    def _encode_together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic parts as one string, which is twice as fast. Each has exactly one end-of-word token."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(parts)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

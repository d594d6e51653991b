"""Batch text encoding with the ``tokenizers`` library, using a per-word cache to avoid repeated work."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from episeries.llm.kernels import lengths_to_offsets, ranges, split_words
from episeries.llm.token_ids import byte_alphabet

# Bytes of text to encode per call. Every call scans the word cache, so smaller chunks add overhead.
CHUNK_BYTES = 8 * 1024 * 1024

# Approximate limits on each worker's word cache, in number of words and in total bytes of words.
_CACHED_WORDS = 1_700_000
_CACHED_BYTES = 32 * 1024 * 1024

# Most words are "plain": Latin-1 letters, optionally followed by punctuation.
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(0x100)))), ".,:;!?#$%&*"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")
_BYTE_ALPHABET = byte_alphabet()


class TextEncoder:
    """A ``tokenizers`` wrapper with two fast paths, each enabled only if it gives identical ids on probe inputs.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. If it only lowercases plain
    words and splits off their punctuation, those words are passed directly to its model, which takes a third of the time.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.by_word = self._drops_white_space()
        self._tokenize = self._tokenizer.model.tokenize
        self.knows_plain_words = self.by_word and self._agrees_on_plain_words()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self.by_word:
            ids, lengths = _concatenate_ids(
                map(self._ids_of, texts.fill_null("").to_pylist())
            )
            return ids, lengths_to_offsets(lengths)
        words, word_offsets = split_words(texts)
        indices = self._numbered(words.cast(pa.string()))
        lengths = self._lengths[indices]
        return (
            self._ids[ranges(lengths_to_offsets(self._lengths)[indices], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the cache, encoding and adding any uncached words first."""
        if len(self._words) > _CACHED_WORDS or self._words.nbytes > _CACHED_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        encode_word = self._ids_of_word if self.knows_plain_words else self._ids_of
        ids, lengths = _concatenate_ids(
            map(
                encode_word,
                dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False),
            )
        )
        self._words = dict_array.dictionary
        self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate(
            [self._lengths, lengths]
        )
        return dict_array.indices.to_numpy()[n_cached:]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_word(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._ids_of(word)
        letters, punctuation = match[1].lower(), match[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_ALPHABET)
        tokens = (
            self._tokenize(letters) + self._tokenize(punctuation)
            if punctuation
            else self._tokenize(letters)
        )
        return [token.id for token in tokens]

    def _forget(self) -> None:
        self._words, self._ids, self._lengths = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(0, np.int32),
        )

    def _drops_white_space(self) -> bool:
        probe = " One  two,\tthree\n4\v.\fé\r\n's "
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            pre_tokenizer is not None
            and [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a b")]
            == ["a", "b"]
            and all(token.content.split() == [token.content] for token in added_tokens)
            and self._ids_of(probe)
            == [token for word in probe.split() for token in self._ids_of(word)]
        )

    def _agrees_on_plain_words(self) -> bool:
        suffixes = ["", _MARKS, *_MARKS]
        probes = (
            f"{letter}ing{letter}{suffix}"
            for letter, suffix in product(_LETTERS, suffixes)
        )
        return all(self._ids_of_word(word) == self._ids_of(word) for word in probes)


def _concatenate_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("i")
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return np.array(ids, np.uint32), np.array(lengths, np.int32)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the worker's cached encoder, single-threaded by default because Spark already runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)

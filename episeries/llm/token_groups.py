"""Encode texts with a byte-level and a SentencePiece tokenizer, and align their tokens by byte offset."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from episeries.llm.kernels import to_list_array, lengths_to_offsets, ranges
from episeries.llm.token_ids import byte_alphabet

# The character that SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_TEXTS_PER_CALL = 4096


class TokenGroups(NamedTuple):
    """Token alignments for a batch of texts.

    For each text, ``is_exact`` flags whether it round-trips through both tokenizers, ``counts`` holds the numbers of
    A tokens, B tokens, groups and links, and ``written`` holds its groups serialized as ``a1,a2|b1;a3|b2;``. ``links``
    holds the concatenated id pairs of all texts.
    """

    is_exact: np.ndarray
    counts: np.ndarray
    written: pa.Array
    links: np.ndarray


class _Vocabulary:
    """A tokenizer's id-to-bytes mapping and its batch encoding function."""

    def __init__(
        self, token_bytes: list[bytes], encode: Callable[[list[str]], list[list[int]]]
    ) -> None:
        self.spellings = pa.array(token_bytes, pa.binary())
        self._encode = encode
        self.lengths = pc.binary_length(self.spellings).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids, and whether they decode back to its exact bytes."""
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            id_lists = self._encode(
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths += map(len, id_lists)
        ids = np.concatenate(ids)
        offsets = lengths_to_offsets(np.array(lengths))
        decoded = pc.binary_join(
            to_list_array(self.spellings.take(ids), offsets), pa.scalar(b"")
        )
        return to_list_array(ids, offsets), pc.equal(
            decoded, texts.cast(pa.binary())
        ).to_numpy(zero_copy_only=False)


class TokenizerPair:
    """A byte-level tokenizer (A), defined in ``tokenizers`` JSON, paired with a SentencePiece model (B).

    Both expect texts with a leading space, which for B is the prefix that it adds itself. An id pair is encoded as
    the integer ``a * b_size + b``.
    """

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        self._a = _load_byte_level_vocabulary(byte_definition)
        self._b = _load_sentencepiece_vocabulary(piece_model)
        self.b_size = len(self._b.lengths)
        self.pair_count = len(self._a.lengths) * self.b_size
        ids = range(max(len(self._a.lengths), self.b_size))
        self._numerals = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in ",|;"]
        )
        config = json.loads(byte_definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._stop_at_words = (
            (
                config["normalizer"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
            )
            == (None, "ByteLevel", True)
            and all(token["special"] for token in config["added_tokens"])
            and not any(
                re.search(b"[^ ] ", piece) for piece in self._b.spellings.to_pylist()
            )
        )

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prepend a space to each text and split it at boundaries both tokenizers share. Also return per-text offsets.

        Texts are split before every single space between two words, provided no token of either vocabulary spans one.
        """
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        _, offsets_buffer, data_buffer = prefixed.buffers()
        starts = np.frombuffer(offsets_buffer, np.int32, len(prefixed) + 1)
        byte_values = np.frombuffer(data_buffer, np.uint8, starts[-1])
        is_boundary = np.zeros(starts[-1] + 1, bool)
        if self._stop_at_words:
            spaces = np.flatnonzero(byte_values[1:-1] == 0x20) + 1
            before = byte_values[spaces - 1]
            after = byte_values[spaces + 1]
            is_boundary[spaces] = (
                (before > 0x20)
                & (after > 0x20)
                & ~np.isin(after, _MULTIBYTE_SPACE_LEAD_BYTES)
            )
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        ), np.searchsorted(boundaries, starts)

    def align(self, texts: pa.Array) -> TokenGroups:
        """Split each text's tokens into groups at the byte offsets where both an A token and a B token end."""
        (a_lists, a_exact), (b_lists, b_exact) = self._a.encode(texts), self._b.encode(
            texts
        )
        is_exact = a_exact & b_exact
        a_ids, b_ids = (
            id_lists.filter(is_exact).flatten().to_numpy()
            for id_lists in (a_lists, b_lists)
        )
        a_ends = np.cumsum(self._a.lengths[a_ids])
        b_ends = np.cumsum(self._b.lengths[b_ids])
        group_ends, last_a, last_b = np.intersect1d(
            a_ends, b_ends, assume_unique=True, return_indices=True
        )
        a_sizes = np.diff(last_a, prepend=-1)
        b_sizes = np.diff(last_b, prepend=-1)

        first_linked_b = np.repeat(last_b + 1 - b_sizes, a_sizes)
        link_counts = np.repeat(b_sizes, a_sizes)
        links = np.repeat(a_ids.astype(np.int64) * self.b_size, link_counts)
        links += b_ids[ranges(first_linked_b, link_counts)]

        a_positions = np.arange(len(a_ids)) + first_linked_b
        b_positions = np.arange(len(b_ids)) + np.repeat(last_a + 1, b_sizes)
        string_indices = np.empty(len(a_ids) + len(b_ids), np.int32)
        string_indices[a_positions], string_indices[b_positions] = 3 * a_ids, 3 * b_ids
        string_indices[a_positions[last_a]] += 1
        string_indices[b_positions[last_b]] += 2

        group_offsets = np.searchsorted(
            group_ends,
            lengths_to_offsets(pc.binary_length(texts).to_numpy() * is_exact),
            "right",
        )
        per_group_counts = (a_sizes, b_sizes, np.ones_like(a_sizes), a_sizes * b_sizes)
        running_totals = np.stack(
            [lengths_to_offsets(counts)[group_offsets] for counts in per_group_counts]
        )
        serialized = pc.binary_join(
            to_list_array(
                self._numerals.take(string_indices),
                running_totals[0] + running_totals[1],
            ),
            "",
        )
        return TokenGroups(is_exact, np.diff(running_totals), serialized, links)


@lru_cache(maxsize=1)
def shared_pair(byte_definition: str, piece_model: bytes) -> TokenizerPair:
    """Return the worker's cached tokenizers, single-threaded by default because Spark already runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(byte_definition, piece_model)


def _load_byte_level_vocabulary(definition: str) -> _Vocabulary:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    char_to_byte = {
        character: bytes([byte]) for byte, character in enumerate(byte_alphabet())
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return _Vocabulary(
        [
            b"".join(char_to_byte.get(c) or c.encode() for c in token)
            for token in tokens
        ],
        encode,
    )


def _load_sentencepiece_vocabulary(model: bytes) -> _Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)

    def encode(texts: list[str]) -> list[list[int]]:
        return processor.encode([text[1:] for text in texts], num_threads=1)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return _Vocabulary(
        [id_to_bytes(token_id) for token_id in range(processor.get_piece_size())],
        encode,
    )

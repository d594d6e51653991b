"""Byte-level BPE encoding and decoding using the vocabulary file of a public tokenizer.

Text is pre-tokenized into pieces with the standard regex. The bytes of each piece form a doubly linked list, and
adjacent symbols are merged from a priority queue ordered by rank, skipping entries invalidated by earlier merges.
This takes O(n log n) for a piece of any length. Decoding concatenates the tokens' bytes. Both directions match the
``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from episeries.llm.execution import map_batches, materialize_if_needed
from episeries.llm.kernels import Batches, to_list_array, iter_chunks
from episeries.llm.tables import select_by_name, replace_invalid_utf8
from episeries.llm.token_ids import broadcast_vocabulary, byte_alphabet, unpack_ids

# Byte-level pre-tokenization regex, with placeholders for the letter and number character classes.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Per-worker token id cache limits: maximum number of pieces, and maximum piece length in characters.
_CACHED_PIECES, _CACHED_LENGTH = 340_000, 40


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` (token ids packed as little-endian 32-bit integers).

    If ``decode`` is true, the same task also adds ``text``, as in ``decode_documents``, for round-trip validation.

    Special tokens are not added, but any that appear in the text are encoded to their ids. Null or empty text
    produces no ids. Rows are encoded independently, so ``doc_id`` may be null or duplicated. Other columns are
    ignored, and empty input returns an empty result. Tokenizers other than plain byte-level BPE are rejected.
    """
    vocabulary = _load_validated_vocabulary(docs, tokenizer_path)
    text_df = replace_invalid_utf8(
        materialize_if_needed(select_by_name(docs, "doc_id", "text"))
    )
    if decode:
        return map_batches(
            text_df,
            _encode_and_decode_batches,
            "doc_id bigint, ids binary, text string",
            vocabulary=vocabulary,
        )
    return map_batches(
        text_df, _encode, "doc_id bigint, ids binary", vocabulary=vocabulary
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids_df = select_by_name(encoded_df, "doc_id", "ids")
    vocabulary = _load_validated_vocabulary(encoded_df, tokenizer_path)
    return map_batches(
        ids_df,
        _decode_batches,
        "doc_id bigint, ids binary, text string",
        vocabulary=vocabulary,
    )


class BytePairCodec:
    """BPE encoder and decoder built from the merges and vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges, 1)
        }
        self._merged = [-1, *(vocab[left + right] for left, right in merges)]
        self._byte_ids = [vocab[character] for character in alphabet]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known: dict[str, bytes] = {}

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {n: token.encode() for token, n in self._special_ids.items()}
        id_to_bytes |= {
            n: bytes(map(char_to_byte.get, token))
            for token, n in vocab.items()
            if n not in id_to_bytes
        }
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def encode(self, text: str) -> bytes:
        """Encode text to token ids packed as little-endian 32-bit integers."""
        encoded, get_cached = [], self._known.get
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                encoded.append(struct.pack("<I", self._special_ids[part]))
            else:
                encoded += [
                    get_cached(piece) or self._learn(piece)
                    for piece in _pretokenize(part)
                ]
        return b"".join(encoded)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of token ids delimited by ``offsets``."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        return [
            raw.decode(errors="replace")
            for raw in pc.binary_join(
                to_list_array(token_bytes, offsets), b""
            ).to_pylist()
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a piece, lowest rank first, breaking ties by leftmost position."""
        get_rank, length = self._ranks.get, len(piece)
        # -1 marks removed symbols, and a trailing -1 is the sentinel for both ends of the linked list.
        symbols = [*map(self._byte_ids.__getitem__, piece), -1]
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 2))
        queue = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank
        ]
        heapq.heapify(queue)
        while queue:
            rank, left = heapq.heappop(queue)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged_id = self._merged[rank]
            prev_index = prev_links[left]
            next_index = next_links[right]
            symbols[left], symbols[right] = merged_id, -1
            next_links[left], prev_links[next_index] = next_index, left
            if rank := get_rank((symbols[prev_index], merged_id)):
                heapq.heappush(queue, (rank, prev_index))
            if rank := get_rank((merged_id, symbols[next_index])):
                heapq.heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol >= 0]

    def _learn(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._known) >= _CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(_CACHED_PIECES // 4):
                self._known.popitem()
        if len(piece) <= _CACHED_LENGTH:
            self._known[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def _load_validated_vocabulary(df: DataFrame, tokenizer_path: str) -> Broadcast:
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(json.loads(vocabulary.value))
    return vocabulary


def _encode(batches: Batches, vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ids = map(
            _get_codec(vocabulary.value).encode, chunk["text"].fill_null("").to_pylist()
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": pa.array(ids, pa.binary())}
        )


def _decode_batches(
    batches: Batches, vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, column="ids"):
        texts = _get_codec(vocabulary.value).decode(*unpack_ids(chunk["ids"]))
        yield chunk.append_column("text", pa.array(texts, pa.string()))


def _encode_and_decode_batches(
    batches: Batches, vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    return _decode_batches(_encode(batches, vocabulary), vocabulary)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only a byte-level BPE without normalizer, affixes or dropout is supported."
        )


def _pretokenize(text: str) -> list[str]:
    fast, new_char_pattern, strict = _compile_pretokenize_patterns()
    return (
        strict if not text.isascii() and new_char_pattern.search(text) else fast
    ).findall(text, concurrent=False)


@cache
def _compile_pretokenize_patterns() -> tuple[regex.Pattern, re.Pattern, regex.Pattern]:
    """Compile the fast pattern, a detector for text it may split incorrectly, and a slower fallback for that text.

    ``regex`` may support a newer Unicode version than ``tokenizers``, which treats newly added letters and digits
    as punctuation.
    """
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", _all_unicode_characters())
    unassigned = "".join(
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    )
    parts = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed").pre_tokenize_str(
        unassigned
    )
    new_code_points = [ord(character) for part, _ in parts for character in part] or [
        sys.maxunicode
    ]
    blocks = np.split(new_code_points, np.flatnonzero(np.diff(new_code_points) > 1) + 1)
    excluded = "".join(f"{chr(block[0])}-{chr(block[-1])}" for block in blocks)
    return (
        regex.compile(_PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}")),
        re.compile(
            f"[{''.join(chr(code) for code in new_code_points if code <= 0xFFFF)}\U00010000-\U0010ffff]"
        ),
        regex.compile(
            _PRETOKENIZE_PATTERN.format(
                L=rf"[\p{{L}}--[{excluded}]]", N=rf"[\p{{N}}--[{excluded}]]"
            ),
            regex.V1,
        ),
    )


def _all_unicode_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )

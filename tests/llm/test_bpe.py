"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from episeries.llm.bpe import BytePairCodec, decode_documents, encode_documents
from episeries.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from episeries.llm.token_ids import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(PATH)
CODEC = BytePairCodec(Path(PATH).read_text())


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(content: str | None) -> bytes:
    return pack_ids(LIBRARY.encode(content or "", add_special_tokens=False).ids)


@settings(deadline=None, max_examples=300, database=None)
@given(st.text() | st.text(" \n\t\xa0'staeé1.!"))
def test_encode_matches_reference(content):
    assert CODEC.encode(content) == reference_token_ids(content)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(ids):
    decoded = CODEC.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded == [LIBRARY.decode(ids, skip_special_tokens=False)]


def test_pretokenization_matches_reference_across_unicode_versions():
    code_points = [*range(0x550, 0x900), *range(0xE000, sys.maxunicode, 97)]
    for start in range(0, len(code_points), 500):
        content = "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 500]
        )
        assert CODEC.encode(content) == reference_token_ids(content)


@pytest.mark.parametrize(
    "piece", ["a" * 50_001, "ab" * 10_000, " " * 999, "=" * 4097], ids=len
)
def test_encodes_long_pieces_with_tied_and_stale_merges(piece):
    assert CODEC.encode(piece) == reference_token_ids(piece)


def test_edge_case_rows_round_trip():
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
        (9, text(1, 200_000)),
    ]
    expected = [
        (doc_id, reference_token_ids(content), content or "")
        for doc_id, content in rows
    ]
    input_df = with_conflicting_columns(make_documents_df(rows))
    assert_rows_equal(encode_documents(input_df, PATH, decode=True), expected)
    ids_df = make_df(
        "doc_id bigint, ids binary", [*(row[:2] for row in expected), (10, None)]
    )
    assert_rows_equal(
        decode_documents(ids_df, f"file://{PATH}"), [*expected, (10, None, "")]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(make_documents_df(), resolve_tokenizer_path(WORD_TOKENIZER))

"""Test the packed token format: PFOR block encoding and writing and reading token files."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from episeries.llm import pfor
from episeries.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from episeries.llm.text_encoder import TextEncoder
from episeries.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from episeries.llm.token_ids import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TOKENIZER_PATHS = {
    name: resolve_tokenizer_path(name) for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
}
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(path) for name, path in TOKENIZER_PATHS.items()
}
ENCODERS = {
    name: TextEncoder(Path(path).read_text()) for name, path in TOKENIZER_PATHS.items()
}


def library_ids(content: str | None, tokenizer_name: str = WORD_TOKENIZER) -> list[int]:
    return (
        REFERENCE_TOKENIZERS[tokenizer_name]
        .encode(content or "", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0, 100),
    st.integers(0, 99),
)
def test_pfor_pack_unpack_round_trip(
    length, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        0, np.where(rng.random(length) < 0.05, 2**outlier_bits, 2**typical_bits)
    )
    values = (2**32 - 1 - values if seed % 2 else values).astype(np.uint32)
    blocks, offsets = pfor.pack(values, percentile)
    start, stop = sorted(rng.integers(0, length + 1, 2))
    assert np.array_equal(pfor.unpack(blocks, offsets)[:length], values)
    assert np.array_equal(
        pfor.unpack_range(blocks, offsets, start, stop), values[start:stop]
    )


def test_pfor_block_subtracts_minimum_and_patches_outlier():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (300 << 2) + 1
    blocks, offsets = pfor.pack(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    bit_planes = b"\x55" * 16 + b"\x33" * 16
    exception = b"\5,\1"
    assert (blocks, offsets.tolist()) == (header + bit_planes + exception, [0])


@pytest.mark.parametrize("name", TOKENIZER_PATHS)
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text(" \n'sΣÁ̸<1.ßÿ!"),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert (
        ENCODERS[name].by_word
        == ENCODERS[name].knows_plain_words
        == (name == WORD_TOKENIZER)
    )
    ids, offsets = ENCODERS[name].encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        library_ids(content, name) for content in texts
    ]


def test_writes_edge_case_rows_in_order_and_supports_range_reads(spark, tmp_path):
    rows = [
        (None, "last"),
        (50, text(1, 80_000)),
        (51, "after a long one"),
        (-4, "first"),
        *[(20, "twice")] * 2,
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *((100 + n, text(n, n)) for n in range(60))]
    path = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(make_documents_df(rows)),
        path,
        TOKENIZER_PATHS[WORD_TOKENIZER],
        end_id=2**32 - 1,
    )

    stream, expected = [], []
    for doc_id, content in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*library_ids(content), 2**32 - 1]
        expected.append((doc_id, len(stream), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert collect_sorted(read_token_files(spark, path)) == expected
    assert len(list((tmp_path / "tokens" / "segments").glob("*.parquet"))) > 1
    for start, stop in [
        (3, 5),
        (100, len(stream) - 700),
        (len(stream), len(stream) + 9),
    ]:
        range_bytes = b"".join(
            ids for _, ids in collect_sorted(read_token_range(spark, path, start, stop))
        )
        assert np.frombuffer(range_bytes, "<u4").tolist() == stream[start:stop]

    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents_df(), path, TOKENIZER_PATHS[WORD_TOKENIZER], end_id=1
        )


def test_duplicate_ids_are_ordered_by_text_hash_regardless_of_input_order(
    spark, tmp_path
):
    rows = [(7, text(i, 5 + i)) for i in range(12)]
    sorted_by_hash = make_documents_df(rows).orderBy(xxhash64("text")).collect()
    expected = [
        np.array([*library_ids(row.text), 1], "<u4").tobytes() for row in sorted_by_hash
    ]
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        write_token_files(
            make_documents_df(input_rows),
            str(tmp_path / name),
            TOKENIZER_PATHS[WORD_TOKENIZER],
            end_id=1,
        )
        assert [
            row.ids
            for row in read_token_files(spark, str(tmp_path / name))
            .orderBy("start")
            .collect()
        ] == expected

"""Test token alignment against a reference implementation that tokenizes each full text with both libraries."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from episeries.llm import token_alignment
from episeries.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from episeries.llm.token_alignment import AlignmentResult, align_tokenizers
from episeries.llm.token_groups import TokenizerPair
from episeries.llm.token_ids import (
    byte_alphabet,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted


def align(documents_df) -> AlignmentResult:
    return align_tokenizers(
        documents_df,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        resolve_tokenizer_path(PIECE_TOKENIZER),
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}
    return (
        tokenizer,
        SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_TOKENIZER)),
        char_to_byte,
    )


def reference_token_groups(content: str | None) -> list[tuple[list[int], list[int]]]:
    if not content:
        return []
    tokenizer, processor, char_to_byte = libraries()

    def piece_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids_a = tokenizer.encode(f" {content}", add_special_tokens=False).ids
    ids_b = processor.encode(content)
    token_bytes = [
        bytes(map(char_to_byte.get, tokenizer.id_to_token(token_id)))
        for token_id in ids_a
    ], list(map(piece_to_bytes, ids_b))
    if any(b"".join(tokens) != f" {content}".encode() for tokens in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_by_tokenizer = ([[]], [[]])
    for groups, ids, offsets in zip(groups_by_tokenizer, (ids_a, ids_b), end_offsets):
        for token_id, end in zip(ids, offsets):
            groups[-1].append(token_id)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(*groups_by_tokenizer))[:-1]


def reference_alignment(rows: Sequence[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected token pair rows and document rows for (doc_id, text) input rows."""
    groups_per_doc = [reference_token_groups(content) for _, content in rows]
    links_per_doc = [
        [pair for group in groups for pair in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = Counter()
    documents = []
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        documents.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                *scores,
                serialized or None,
            )
        )
    return [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ], documents


@pytest.mark.parametrize("broadcast", [True, False])
def test_matches_reference_on_edge_cases_and_duplicates(
    configure, monkeypatch, broadcast
):
    if not broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    rng = random.Random(0)
    fragments = [
        *" " * 8,
        *"\n\t\r\xa0　 \x85\x1c'.«é日я🙂1",
        "the",
        "'s",
        "ing",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "lost ▁ mark here",
        " ",
        "a ",
        " a",
        text(1, 30_000),
        *["many copies"] * 800,
    ]
    rows = [*enumerate(texts), (None, "one"), (3, "one"), (3, "another")]
    expected_pairs, expected_documents = reference_alignment(rows)
    result = align(with_conflicting_columns(make_documents_df(rows)))
    assert_rows_equal(result.pairs, expected_pairs)
    assert_rows_equal(result.documents, expected_documents)


def test_handles_texts_without_tokens_and_empty_table():
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = make_documents_df([(4,)]).withColumn(
        "text", expr("string(X'61FF')")
    )
    result = align(
        make_documents_df([(1, None), (2, ""), (3, "▁")]).union(invalid_utf8_df)
    )
    assert collect_sorted(result.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, None) for doc_id in (1, 2, 3, 4)
    ]
    assert result.pairs.isEmpty() and align(make_documents_df()).documents.isEmpty()


def test_splits_into_words_only_if_tokens_cannot_span_word_boundaries(spark):
    definition, model = (
        read_vocabulary(spark, resolve_tokenizer_path(name))
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    no_regex_tokenizer = Tokenizer.from_str(definition.decode())
    no_regex_tokenizer.pre_tokenizer.use_regex = False
    texts = pa.array(["a b  c ", "d"])
    assert TokenizerPair(definition.decode(), model).segments(texts)[0].to_pylist() == [
        " a",
        " b  c ",
        " d",
    ]
    assert TokenizerPair(no_regex_tokenizer.to_str(), model).segments(texts)[
        0
    ].to_pylist() == [" a b  c ", " d"]

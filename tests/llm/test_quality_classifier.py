"""Tests for the compression-based quality classifier. All good and bad texts are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest
import zstandard

from episeries.llm.quality_classifier import CompressionClassifier, fit_logistic
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text_for_label(is_good: int, seed: int, length: int = 100) -> str:
    return " ".join(
        np.random.default_rng(seed).choice(generate_words(is_good, 150), length)
    )


@pytest.fixture(scope="module")
def classifier() -> CompressionClassifier:
    rows = [
        *((n, generate_text_for_label(n % 2, n)) for n in range(200)),
        (0, generate_text_for_label(0, 0)),
        (None, "x"),
        (300, None),
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (None, 1),
        (5, None),
        (7, 0),
        (9, 1),
        (300, 1),
        (999, 0),
    ]
    return CompressionClassifier.fit(
        with_conflicting_columns(make_documents_df(rows)),
        make_df(LABELS_SCHEMA, labels),
        sample_rows=50,
    )


def test_classifies_unseen_texts_and_scores_long_texts_in_full(classifier):
    texts = [
        generate_text_for_label(1, 1000),
        generate_text_for_label(0, 1001),
        f"{generate_text_for_label(1, 1, 2000)} {generate_text_for_label(0, 2, 60_000)}",
    ]
    good_score, bad_score, mostly_bad_score = (
        score
        for *_, score in collect_sorted(
            classifier.score(make_documents_df(enumerate(texts)))
        )
    )
    assert good_score > 0.9 and bad_score < 0.1 and bad_score < mostly_bad_score < 0.5


def test_edge_case_scores_depend_only_on_text(classifier):
    rows = [
        (doc_id, content, lang)
        for content in EDGE_CASE_TEXTS
        for doc_id, lang in ((1, "en"), (None, None))
    ]
    scored_rows = collect_sorted(
        classifier.score(with_conflicting_columns(make_documents_df(rows)))
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    assert [row[1:] for row in scored_rows if row[0] == 1] == [
        row[1:] for row in scored_rows if row[0] is None
    ]
    assert len(scored_rows) == len(rows)


def test_margins_and_scores_match_reference_compression(classifier):
    def compressed_size(content: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(content[start : start + 2048]))
            for start in range(0, len(content), 2048)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text_for_label(1, 7, 3000),
        generate_text_for_label(0, 8, 700),
    ]
    expected = []
    for doc_id, content in enumerate((text or "").encode() for text in texts):
        margin = (
            compressed_size(content, classifier.bad)
            - compressed_size(content, classifier.good)
        ) / max(len(content), 1)
        expected.append(
            (
                doc_id,
                margin,
                1 / (1 + np.exp(-classifier.slope * margin - classifier.intercept)),
            )
        )
    assert_rows_equal(classifier.score(make_documents_df(enumerate(texts))), expected)


def test_dictionaries_are_trained_on_untruncated_texts(monkeypatch):
    train_spy = Mock(wraps=zstandard.train_dictionary)
    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    texts = [generate_text_for_label(1, n, 3000) for n in range(30)]
    CompressionClassifier.fit(
        make_documents_df(enumerate(texts)),
        make_df(LABELS_SCHEMA, [(n, 1) for n in range(30)]),
        sample_rows=5,
    )
    assert (
        sum(
            content.encode() in b"".join(train_spy.call_args_list[0].args[1])
            for content in texts
        )
        == 5
    )


def test_save_and_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    assert CompressionClassifier.load(spark, str(tmp_path)) == classifier


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.6, 1), (0, 0, 0.4)]
)
def test_scores_follow_available_labels_with_fewer_than_two_classes(label, low, high):
    documents_df = make_documents_df(
        (n, generate_text_for_label(1, n)) for n in range(20)
    )
    model = CompressionClassifier.fit(
        documents_df, make_df(LABELS_SCHEMA, [(n, label) for n in range(20)])
    )
    assert all(
        low <= score <= high for *_, score in collect_sorted(model.score(documents_df))
    )


def test_fit_logistic_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 20_000)
    is_good = rng.random(20_000) < 1 / (1 + np.exp(-(20 * margins + 1)))
    assert fit_logistic(margins, is_good) == pytest.approx((20, 1), rel=0.05)

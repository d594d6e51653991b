"""Test quality counts against a reference implementation, and adaptive thresholds. Low-quality texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import array, inline

from episeries.llm.quality_rules import (
    QUALITY_SIGNALS,
    OutlierConfig,
    evaluate_quality,
    filter_by_quality,
    merge_sketches,
    sketch_signals,
    text_counts,
    compute_thresholds,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted


def reference_base_counts(content: str | None) -> tuple:
    words = split_words(content)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeats = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    symbols, failed = len(re.findall("[#*$%&|<>]", content or "")), len(
        words
    ) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, kept) for each (doc_id, text, lang, source) row, using exact quartiles."""
    ratios = {}
    for row in rows:
        n_words, chars, symbols, duplicates, repeats, failed = reference_base_counts(
            row[1]
        )
        if not failed:
            lines = sum(bool(split_words(line)) for line in row[1].split("\n"))
            capitals = sum(map(str.isupper, row[1]))
            counts = chars, symbols, capitals, duplicates, repeats
            ratios[row] = np.divide(counts, [n_words, n_words, chars, lines, n_words])

    def smoothed_quartiles(group: tuple) -> np.ndarray:
        group_ratios = [
            values for row, values in ratios.items() if row[2 : 2 + len(group)] == group
        ]
        quartiles = np.quantile(
            group_ratios, [0.25, 0.75], axis=0, method="inverted_cdf"
        )
        return (
            np.average(
                [quartiles, smoothed_quartiles(group[:-1])],
                0,
                [len(group_ratios) ** 2, 50**2],
            )
            if group
            else quartiles
        )

    def is_within_thresholds(row: tuple) -> bool:
        lower, upper = quartiles_by_group[row[2:]]
        margins = np.maximum(
            3 * (upper - lower), [signal.slack for signal in QUALITY_SIGNALS]
        )
        return bool(
            (ratios[row] <= upper + margins).all()
            and ratios[row][0] >= lower[0] - margins[0]
        )

    quartiles_by_group = {
        group: smoothed_quartiles(group) for group in {row[2:] for row in ratios}
    }
    return [(row[0], row in ratios and is_within_thresholds(row)) for row in rows]


def code(seed: int) -> str:
    return " | ".join(generate_words(seed, 60))


def test_base_counts_match_reference_on_edge_cases():
    half_repeated, over_half_repeated = (
        f"{text(1, 25)} {text(2, gap_words)} {text(1, 25)}" for gap_words in (50, 49)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n\na b\na b\r\n \n \n#*$%&|<>!",
        half_repeated,
        over_half_repeated,
    ]
    texts += [
        text(3, 49),
        text(3, 50),
        f"{text(4, 60_000)} {text(4, 10)}",
        "same " * 30_000,
    ]
    rows = [
        *enumerate(texts),
        (None, half_repeated),
        (1, half_repeated),
        (1, half_repeated),
    ]
    verdicts_df = evaluate_quality(with_conflicting_columns(make_documents_df(rows)))
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:7]),
        [(doc_id, *reference_base_counts(content)) for doc_id, content in rows],
    )
    assert verdicts_df.filter("kept is null or kept and base_failed").isEmpty()


def test_outlier_thresholds_are_source_specific():
    rows = [(n, text(n, 80), "en", None) for n in range(60)] + [
        (100 + n, code(n), "en", "code") for n in range(12)
    ]
    rows += [
        (200, code(200), "en", None),
        (201, code(201), "en", "rare"),
        (202, code(202), None, "code"),
    ]
    rows += [
        (203, text(203, 80).upper(), "en", None),
        (204, text(204, 80), "xx", "rare"),
    ]
    rejected_df = evaluate_quality(
        make_documents_df(rows), OutlierConfig(half_weight_docs=5)
    ).filter("not kept")
    outliers_by_doc = {
        doc_id: set(outliers) - {"word_length"}
        for doc_id, outliers in collect_sorted(rejected_df["doc_id", "outliers"])
    }
    assert outliers_by_doc == {
        200: {"symbols"},
        201: {"symbols"},
        202: {"symbols"},
        203: {"capitals"},
    }


def test_source_weight_increases_smoothly_with_document_count():
    rows = [(0, "plain", "en", "web")] * 50_000 + [
        (0, "#", "en", str(n)) for n in range(1, 150) for _ in range(n)
    ]
    counts_df = make_documents_df(rows).select(
        "lang", "source", inline(array(text_counts("text")))
    )
    thresholds_df = compute_thresholds(sketch_signals(counts_df)).filter(
        "source != 'web'"
    )
    upper_bounds = [
        high
        for _, high in collect_sorted(
            thresholds_df.selectExpr("int(source)", "limits.symbols.high")
        )
    ]
    assert (
        upper_bounds[0] < 0.11
        and upper_bounds[-1] > 0.99
        and 0 < np.diff(upper_bounds).min() <= np.diff(upper_bounds).max() < 0.02
    )


def test_merged_batch_sketches_match_full_sketch():
    def build_sketch(seeds: range):
        documents_df = make_documents_df(
            (n, f"{text(n, 60)} {'#' * n}", "en", "web") for n in seeds
        )
        return sketch_signals(
            documents_df.select("lang", "source", inline(array(text_counts("text"))))
        )

    merged_df = merge_sketches(
        build_sketch(range(20)).union(build_sketch(range(20, 50))), "lang", "source"
    )
    assert (
        compute_thresholds(merged_df).collect()
        == compute_thresholds(build_sketch(range(50))).collect()
    )


def test_filter_preserves_schema_and_duplicate_rows():
    valid_row = (1, text(1, 80), None, None, 7)
    input_df = with_conflicting_columns(
        make_documents_df(
            [valid_row, valid_row, (None, *valid_row[1:]), (1, "short"), (2, None)]
        )
    )
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert Counter(row[:5] for row in filtered_df.collect()) == {
        valid_row: 2,
        (None, *valid_row[1:]): 1,
    }

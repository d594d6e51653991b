"""Test URL rules and path templates. All URLs and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from statistics import fmean

import pytest

from episeries.llm.quality_classifier import CompressionClassifier
from episeries.llm.queries import URL_RULES
from episeries.llm.url_filter import UrlRule, filter_urls, label_by_content
from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_quality_classifier import LABELS_SCHEMA, generate_text_for_label
from tests.support import assert_rows_equal, make_df, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def reference_tree_verdicts(pages: list[tuple]) -> list[tuple]:
    """Return (verdict, template, purity) for each (host, path, label) row by recursing through every path level."""
    masked_paths = (
        re.sub(r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}", path.strip("/"))
        for _, path, _ in pages
    )
    path_segments = [
        re.sub("[0-9]+", "{n}", masked_path).split("/") for masked_path in masked_paths
    ]
    verdicts = {}
    prior = fmean(bad for *_, bad in pages if bad is not None)

    def get_labels(page_indexes: list[int]) -> list[bool]:
        return [pages[n][2] for n in page_indexes if pages[n][2] is not None]

    def assign_bucket(labels: list[bool], sibling_labels: list[bool]) -> int:
        if len(labels) < 5 or not sibling_labels:
            return -1
        std_error = (
            fmean(labels + sibling_labels)
            * (1 - fmean(labels + sibling_labels))
            * (1 / len(labels) + 1 / len(sibling_labels))
        ) ** 0.5
        return (
            min(int(5 * fmean(labels)), 4)
            if abs(fmean(labels) - fmean(sibling_labels)) > 3 * std_error
            else -1
        )

    def build_subtree(page_indexes: list[int], template: str, level: int) -> None:
        terminal, descendants = (
            [n for n in page_indexes if (len(path_segments[n]) > level) == is_deeper]
            for is_deeper in (False, True)
        )
        purity = (sum(get_labels(terminal)) + 2 * prior) / (
            len(get_labels(terminal)) + 2
        )
        verdicts.update(
            dict.fromkeys(
                terminal,
                (
                    "block" if get_labels(terminal) and purity >= 0.8 else "allow",
                    template,
                    purity,
                ),
            )
        )
        segments_by_bucket = defaultdict(list)
        for segment in sorted({path_segments[n][level] for n in descendants}):
            splits = (
                [
                    n
                    for n in descendants
                    if (path_segments[n][level] == segment) == is_match
                ]
                for is_match in (True, False)
            )
            segments_by_bucket[assign_bucket(*map(get_labels, splits))].append(segment)
        for bucket, segments in segments_by_bucket.items():
            name = (
                segments[0]
                if len(segments) == 1
                else "*" if bucket < 0 else f"{{{segments[0]}..{segments[-1]}}}"
            )
            build_subtree(
                [n for n in descendants if path_segments[n][level] in segments],
                f"{template}/{name}",
                level + 1,
            )

    for host in {host for host, *_ in pages}:
        build_subtree([n for n, page in enumerate(pages) if page[0] == host], "", 0)
    return [verdicts[n] for n in range(len(pages))]


def test_template_tree_matches_reference_and_blocks_held_out_spam_at_any_depth():
    rng = random.Random(0)
    users = generate_words(1, 200)
    pages = []
    spam_labels = []
    for i in range(6000):
        depth = rng.choice([0, 1, 12])
        section = rng.choice("abcde")
        leaf = rng.choice(["ads", "post", "42"])
        path = "/".join(
            [
                "",
                *["deep"] * depth,
                section,
                rng.choice(users),
                leaf,
                *["x"] * rng.randrange(3),
            ]
        )
        spam_labels.append(section in "ab" or section == "c" and leaf == "ads")
        # Hold out a third of the labels and flip 5% of the rest to simulate label noise.
        pages.append(
            (
                f"h{depth}.org",
                path,
                spam_labels[-1] != (rng.random() < 0.05) if i % 3 else None,
            )
        )
    verdicts_df = filter_urls(
        make_df(
            PAGES_SCHEMA,
            [
                (n, f"http://{host}{path}", bad)
                for n, (host, path, bad) in enumerate(pages)
            ],
        )
    )
    expected = reference_tree_verdicts(pages)
    assert_rows_equal(
        verdicts_df.drop("host", "path", "rule"),
        [(n, *row) for n, row in enumerate(expected)],
    )
    blocked_labels = [
        is_spam
        for is_spam, (verdict, *_) in zip(spam_labels[::3], expected[::3])
        if verdict == "block"
    ]
    assert (
        fmean(blocked_labels) > 0.95
        and sum(blocked_labels) / sum(spam_labels[::3]) > 0.9
    )


def test_longest_matching_rule_takes_precedence_on_edge_case_urls():
    long_path = "/a" * 5000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/x?q=/es/#f",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("://net/fr/\nx#y", "net", "/fr/\nx", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org/a", "block"),
        (f"http://deep.org{long_path}", "deep.org", long_path, None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(PAGES_SCHEMA, [(None, url) for url, *_ in cases])
    )
    verdicts_df = filter_urls(
        pages_df,
        [
            *URL_RULES,
            UrlRule("allow", "tie.org", "/a"),
            UrlRule("block", "tie.org", "/a"),
        ],
    )
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_templates_generalize_labels_to_unseen_urls():
    users = generate_words(1, 30)
    labelled = [
        (f"a.org/users/{user}/{leaf}", leaf == "ads")
        for user in users
        for leaf in ("ads", "posts")
    ]
    labelled += [
        (f"b.org/{section}/{n}", section != "news")
        for section in ("bets", "news", "pills")
        for n in range(30)
    ]
    labelled += [("c.org/only/1", True)]
    unseen = {
        "a.org/users/newcomer/ads": ("/users/*/ads", "block"),
        "a.org/users/newcomer/posts": ("/users/*/posts", "allow"),
        "b.org/pills/777/": ("/{bets..pills}/{n}", "block"),
        "b.org/news/777": ("/news/{n}", "allow"),
        "c.org/only/2": ("/only/{n}", "allow"),
        "d.org/pills/0123456789abcdef01": ("/pills/{id}", "allow"),
    }
    rows = [
        *((0, f"http://{url}", bad) for url, bad in labelled),
        *((1, f"http://{url}") for url in unseen),
    ]
    verdicts_df = filter_urls(make_df(PAGES_SCHEMA, rows)).filter("page_id = 1")
    results_by_url = {
        url: rest
        for url, *rest in collect_sorted(
            verdicts_df.selectExpr("host || path", "template", "verdict", "purity")
        )
    }
    assert {
        url: (template, verdict)
        for url, (template, verdict, _) in results_by_url.items()
    } == unseen
    assert results_by_url["c.org/only/2"][2] == pytest.approx((1 + 2 * 91 / 151) / 3)


def test_pages_are_labelled_by_visible_text():
    labels = [(n, n % 2) for n in range(100)]
    classifier = CompressionClassifier.fit(
        make_documents_df(
            (n, generate_text_for_label(label, n)) for n, label in labels
        ),
        make_df(LABELS_SCHEMA, labels),
    )
    pages = [
        (
            1,
            "u",
            f"<script>{generate_text_for_label(0, 1, 900)}</script><p>{generate_text_for_label(1, 2)} &amp; more</p>",
        ),
        (
            2,
            None,
            f"<p class='{generate_text_for_label(1, 3, 900)}'>{generate_text_for_label(0, 4)}</p>",
        ),
        (3, "u", f"<style>{generate_text_for_label(0, 5)}"),
        (4, "u", None),
    ]
    pages_df = with_conflicting_columns(
        make_df("page_id bigint, url string, html string", pages)
    )
    assert [
        bad for *_, bad in collect_sorted(label_by_content(pages_df, classifier))
    ] == [False, True, None, None]

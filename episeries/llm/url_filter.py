"""Rule-based URL filtering, with a per-host tree of learned path templates as the fallback for unmatched URLs.

Numbers and identifiers in a path are first replaced with wildcards. The tree is then built level by level: siblings
with low support, or whose bad-page rate does not differ significantly from the others', are merged into one branch,
and their subtrees pool their labels. A template is rejected if its smoothed bad-page rate is high. The tree is built
from counts aggregated map-side, so even a host with a third of all pages does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from episeries.llm.expressions import null_to_empty, words
from episeries.llm.quality_classifier import CompressionClassifier
from episeries.llm.tables import select_by_name
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches scripts, styles, tags and character entities.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"

_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeConfig:
    """Parameters for building the template tree and rejecting templates.

    A branch is split from its siblings if it has at least ``min_support`` labelled pages and its bad-page rate is
    more than ``z_score`` standard errors from theirs. Split branches are bucketed by that rate into ``bands``
    equal-width bins and merged within each bin. A template's *purity* is its bad-page rate after adding
    ``smoothing`` pseudo-counts at the corpus-wide rate. It is rejected if its purity is at least ``reject_at``.
    """

    min_support: int = 5
    z_score: float = 3.0
    bands: int = 5
    smoothing: float = 2.0
    reject_at: float = 0.8


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = (), config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Classify pages as allowed or blocked from ``page_id``, ``url`` and the ``bad`` label (null if unknown).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity``. The longest matching rule applies, with ties broken by the longer host, then in favour of blocking.
    Its verdict also overrides the page's label. If no rule matches, the template determines the verdict, and
    templates without labelled pages are allowed.

    The host follows the first ``://``, with A-Z lower-cased. URLs that are null or lack ``://`` get an empty host
    and path, and are classified as one group. Duplicate rows are each counted, and ``page_id`` is only passed
    through. Other columns are ignored, and an empty input returns an empty result.
    """
    url = null_to_empty("url")
    parsed = select_by_name(pages, "page_id", "url", "bad").select(
        "page_id",
        "bad",
        translate(
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    urls = parsed.withColumns(
        {"rule": _match_rule(rules), "shape": normalize_path("path")}
    )
    urls = materialize(
        urls.withColumn("bad", coalesce(col("rule.verdict") == BLOCK, "bad")), "urls"
    )
    scored = join_materialized_lookup(
        urls, materialize(learn_templates(urls, config), "templates"), ["host", "shape"]
    )
    verdict = coalesce("rule.verdict", when(col("rejected"), BLOCK), lit(ALLOW))
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def label_by_content(pages: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return ``page_id``, ``url`` and a ``bad`` label derived from ``html``, for unlabelled crawls.

    A page is ``bad`` if the classifier scores its visible text below 0.5. Pages without visible text get a null label.
    """
    visible_text = array_join(words(regexp_replace("html", _MARKUP_PATTERN, " ")), " ")
    texts = select_by_name(pages, "page_id", "url", "html").select(
        "page_id", "url", visible_text.alias("text")
    )
    scored = classifier.with_scores(texts.withColumn("has_text", col("text") != ""))
    return scored.select(
        "page_id", "url", when(col("has_text"), col("score") < 0.5).alias("bad")
    )


def normalize_path(path: Column | str) -> Column:
    """Strip leading and trailing slashes, and replace long hexadecimal IDs with ``{id}`` and numbers with ``{n}``."""
    ids_masked = regexp_replace(
        btrim(path, lit("/")), r"\b\p{XDigit}[\p{XDigit}-]{15,}+", "{id}"
    )
    return regexp_replace(ids_masked, "[0-9]+", "{n}")


def learn_templates(pages: DataFrame, config: TreeConfig = TreeConfig()) -> DataFrame:
    """Learn the ``template``, ``purity`` and ``rejected`` flag for each ``host`` and ``shape`` from page labels."""
    n_labelled = col("n_labelled")
    n_bad = col("n_bad")
    leaves = pages.groupBy("host", "shape").agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    root_columns = {"rest": split("shape", "/"), "template": lit("")}
    leaves = materialize(leaves.withColumns(root_columns), "leaves")
    prior = leaves.agg(try_divide(F.sum(n_bad), F.sum(n_labelled))).first()[0]
    while not leaves.filter(size("rest") > 0).isEmpty():
        leaves = materialize(_expand_to_next_split(leaves, config), "leaves")

    purity = try_divide(
        n_bad + config.smoothing * (prior or 0.0), n_labelled + config.smoothing
    )
    rejected = (n_labelled > 0) & (purity >= config.reject_at)
    templates = _sum_label_counts(leaves, *_NODE_KEY).select(
        *_NODE_KEY, purity.alias("purity"), rejected.alias("rejected")
    )
    return join_materialized_lookup(
        leaves.select(*_NODE_KEY, "shape"),
        materialize(templates, "templates"),
        _NODE_KEY,
    )


def _expand_to_next_split(leaves: DataFrame, config: TreeConfig) -> DataFrame:
    """Extend each node's templates to the first level at which it splits, or to the end of its paths if it never does.

    All siblings are merged above that level, so every level can be tested in one pass. The number of passes
    therefore grows with the number of nested splits rather than with path depth.
    """
    level_key = [*_NODE_KEY, "level"]
    branch_key = [*_NODE_KEY, "level", "segment"]
    segments = leaves.select(
        *leaves.drop("rest").columns, posexplode("rest").alias("level", "segment")
    )
    children = materialize(_sum_label_counts(segments, *branch_key), "branches")
    parents = _sum_label_counts(children, *level_key).selectExpr(
        *level_key, "n_labelled as all_labelled", "n_bad as all_bad"
    )
    branch_counts = join_materialized_lookup(
        children, materialize(parents, "nodes"), level_key
    )
    grouped = materialize(
        branch_counts.select(*branch_key, _sibling_group(config).alias("group")),
        "branches",
    )

    first, last = F.min("segment"), F.max("segment")
    merged_name = when(col("group") < 0, "*").otherwise(
        format_string("{%s..%s}", first, last)
    )
    names = grouped.groupBy(*level_key, "group").agg(
        when(first == last, first).otherwise(merged_name).alias("name")
    )
    # The collected map is bounded: a node has at most one name per level and band.
    nodes = names.groupBy(*_NODE_KEY).agg(
        F.min(when(col("group") >= 0, col("level"))).alias("level"),
        map_from_entries(collect_list(struct(struct("level", "group"), "name"))).alias(
            "names"
        ),
    )
    with_split = join_materialized_lookup(
        leaves, materialize(nodes, "nodes"), _NODE_KEY
    ).withColumn("segment", get("rest", "level"))
    with_group = join_materialized_lookup(
        with_split, materialize(grouped.filter("group >= 0"), "branches"), branch_key
    )

    def get_segment_name(_: Column, index: Column) -> Column:
        group = coalesce(when(index == col("level"), col("group")), lit(-1))
        return col("names")[struct(index.alias("level"), group.alias("group"))]

    n_consumed = coalesce(col("level") + 1, size("rest"))
    template = concat_ws(
        "/", "template", transform(F.slice("rest", 1, n_consumed), get_segment_name)
    )
    updated_columns = {
        "template": template,
        "rest": F.slice("rest", n_consumed + 1, size("rest")),
    }
    return with_group.withColumns(updated_columns).select(*leaves.columns)


def _sibling_group(config: TreeConfig) -> Column:
    """Return a branch's bad-page rate band if a two-proportion z-test separates it from its siblings, else -1."""
    n_labelled = col("n_labelled")
    n_others = col("all_labelled") - col("n_labelled")
    bad_rate = try_divide("n_bad", n_labelled)
    pooled_rate = try_divide("all_bad", "all_labelled")
    rate_diff = bad_rate - try_divide(col("all_bad") - col("n_bad"), n_others)
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_labelled) + try_divide(lit(1), n_others))
    )
    is_significant = (n_labelled >= config.min_support) & (
        F.abs(rate_diff) > config.z_score * std_error
    )
    return when(
        is_significant, least(floor(bad_rate * config.bands), lit(config.bands - 1))
    ).otherwise(-1)


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_labelled", "n_bad"))
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict == ALLOW),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))

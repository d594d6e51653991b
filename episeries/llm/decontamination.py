"""Benchmark decontamination that is robust to changed numbers, names and units. Runs entirely in the JVM.

Document windows (n-grams) are hash-joined with benchmark windows, both as templates and verbatim. Only an item's
*specific* windows, those shared with the fewest other items, are indexed, so an instruction common to all items
produces no candidates. Each hit is then verified by searching around it for every window of the item. Template matches
count only if their slot values are consistent, which separates a reparameterised question from a chance match.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    rlike,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from episeries.llm import templates
from episeries.llm.execution import materialize_if_needed
from episeries.llm.expressions import index_range, let
from episeries.llm.tables import (
    ROW_KEY,
    alias_columns_by_position,
    join_document_results,
    select_by_name,
    restored,
    with_row_key,
)
from episeries.llm.templates import (
    NAME,
    canonical_form,
    is_slot,
    part_starts,
    slots_agree,
    tokens_of,
)
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

# Broadcast the benchmark index up to this many windows (about 30 MB). Larger indexes use a shuffle join.
MAX_BROADCAST_WINDOWS = 500_000

# Views of a text: its words, its template, and anchors (short template windows that fit between names). Anchors
# detect copies in which names cannot be recognized, and several must match to produce a candidate.
_WORDS, _TEMPLATE, _ANCHORS = range(3)
_ANCHOR_WIDTH, _ENOUGH_ANCHORS = 4, 3

# Search for a window within this many words of the position implied by a hit.
_MAX_OFFSET_DRIFT = 6

_LEAK_COLUMNS = [*ROW_KEY, "family", "item_id", "coverage", "reparameterised"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting a leaked benchmark item.

    Windows span ``window`` words or template parts, and a shorter item forms a single window. A template window needs
    ``min_fixed`` words outside its slots. An item's *own* words are those covered only by its specific windows. A
    document contains the item if specific windows match at least ``enough_tokens`` own words or ``enough_share`` of
    them. If there are too few own words to fill a window, all words of the specific windows are used instead, and the
    required share is 100%.

    An item with fewer than ``min_tokens`` words can occur by chance, so it must match an entire line or sentence.
    """

    window: int = 8
    min_fixed: int = 3
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_tokens: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check whole documents (``doc_id``, ``text``) against benchmark items (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items`` (the number of items matched) and, for the
    item with the highest coverage, ``item_id``, ``coverage`` (the fraction of its words matched) and
    ``reparameterised``. Ties prefer a verbatim match, then the smallest ID. A clean document has null, 0 and false.

    Null and blank texts never match, on either side; see ``find_uncheckable_items``. Each row is checked on its own
    text, whether its ID is null, duplicated or unique. Items with the same template count once, and an item with a null
    ID can still match. Other columns are ignored. With an empty benchmark, every document is clean.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("rank"), "reparameterised", "item_id", "coverage"
        )
    )
    leaks_by_doc = _find_leaks(docs, benchmark, config).groupBy(*ROW_KEY)
    doc_results = leaks_by_doc.agg(
        count_distinct("family").alias("n_items"), best_match.alias("best")
    )
    return join_document_results(
        with_row_key(select_by_name(docs, "doc_id", "text")), doc_results
    ).selectExpr(
        "doc_id",
        "n_items is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        "best.item_id",
        "coalesce(best.coverage, 0d) as coverage",
        "coalesce(best.reparameterised, false) as reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, preserving all columns."""
    contaminated_keys = _find_leaks(docs, benchmark, config).select(*ROW_KEY).distinct()
    return restored(
        join_document_results(
            with_row_key(alias_columns_by_position(docs, "doc_id", "text")),
            contaminated_keys,
            "left_anti",
        ),
        docs,
    )


def find_uncheckable_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items with no letters or digits. Each run logs a warning if any exist."""
    return select_by_name(benchmark, "item_id", "text").filter(
        size(tokens_of("text")) == 0
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a row of ``_LEAK_COLUMNS`` for each matching document-item pair."""
    if uncheckable_count := find_uncheckable_items(benchmark).count():
        log.warning(
            "%d benchmark items have no words and are not checked.", uncheckable_count
        )
    texts = with_row_key(materialize_if_needed(select_by_name(docs, "doc_id", "text")))
    grouped_items = _with_canonical_forms(
        select_by_name(benchmark, "item_id", "text"), "item_id"
    ).groupBy("words", "template")
    item_columns = {
        "item": monotonically_increasing_id(),
        "family": xxhash64("template"),
        "n_words": size("words"),
    }
    items = materialize(
        grouped_items.agg(F.min("item_id").alias("item_id")).withColumns(item_columns),
        "items",
    )

    long_items = items.filter(col("n_words") >= config.min_tokens)
    windows = _build_item_windows(long_items, config)
    leaks = _verified(
        _extract_excerpts(texts, _find_candidates(texts, windows)),
        _build_item_probes(long_items, windows, config),
    )
    short_items = items.filter(col("n_words").between(1, config.min_tokens - 1))
    return (
        leaks
        if short_items.isEmpty()
        else leaks.union(_find_sentence_leaks(texts, short_items, config))
    )


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return item windows for all views, flagging those that are ``specific`` and those to index (``lists``)."""
    views = _explode_views(items).withColumn("view", explode("views"))
    width = when(col("view") == _ANCHORS, _ANCHOR_WIDTH).otherwise(
        least(size("codes"), lit(config.window))
    )
    template_tokens = F.slice("template", col("first") + 1, col("stop") - col("first"))
    has_min_fixed = (
        size(F.filter(template_tokens, lambda token: ~is_slot(token)))
        >= config.min_fixed
    )
    is_informative = (col("view") == _WORDS) | has_min_fixed & (
        (col("view") == _TEMPLATE) | ~array_contains(template_tokens, NAME)
    )
    # Items that differ only in slot values count once per template, with one representative per word repetition pattern.
    group_keys = {
        "owner": when(col("view") == _WORDS, xxhash64("words")).otherwise(
            col("family")
        ),
        "pattern": xxhash64(
            "family", transform("words", lambda word: array_position("words", word))
        ),
    }
    hashed = _hash_windows(
        views.withColumns(group_keys | {"width": width}),
        range(1, max(config.window, _ANCHOR_WIDTH) + 1),
    )
    window_columns = (
        "item",
        "item_id",
        "n_words",
        *group_keys,
        "view",
        "width",
        "first",
        "stop",
        "hash",
    )
    windows = materialize(
        hashed.filter(is_informative).select(*window_columns), "item-windows"
    )

    owner_counts = materialize(
        windows.groupBy("hash").agg(count_distinct("owner").alias("owners")),
        "shared-windows",
    )
    min_owners = F.min("owners").over(Window.partitionBy("item", "view"))
    representatives = windows.groupBy("pattern").agg(
        min_by("item", struct("item_id", "item")).alias("leader")
    )
    enriched = join_materialized_lookup(
        join_materialized_lookup(windows, owner_counts, "hash"),
        materialize(representatives, "leaders"),
        "pattern",
    )
    is_indexed = col("specific") & (
        (col("view") == _WORDS) | (col("item") == col("leader"))
    )
    return materialize(
        enriched.withColumn("specific", col("owners") == min_owners).withColumn(
            "lists", is_indexed
        ),
        "item-windows",
    )


def _find_candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``hits`` of each candidate document: each ``item`` with a possible start ``offset``."""
    indexed_windows = windows.filter("lists")
    is_anchor = col("view") == _ANCHORS
    anchor_count = size(
        collect_set(when(is_anchor, col("hash"))).over(Window.partitionBy("item"))
    )
    required_hits = (
        when(is_anchor, least(anchor_count, lit(_ENOUGH_ANCHORS)))
        .otherwise(1)
        .alias("needed")
    )
    index = materialize(
        indexed_windows.select(
            "hash", "item", "n_words", col("first").alias("asked_at"), required_hits
        ),
        "index",
    )
    # In the shuffle join, adaptive query execution splits partitions skewed by a frequent window.
    index = (
        broadcast(index)
        if index.count() <= MAX_BROADCAST_WINDOWS
        else index.hint("shuffle_hash")
    )

    view_widths = indexed_windows.select("view", "width").distinct().collect() or [
        (_WORDS, 1)
    ]
    view_width_array = array(
        *(
            struct(lit(view).alias("view"), lit(width).alias("width"))
            for view, width in view_widths
        )
    )
    applicable_widths = inline(
        F.filter(
            view_width_array,
            lambda view_width: array_contains("views", view_width.view),
        )
    )
    doc_views = _explode_views(_with_canonical_forms(texts, *ROW_KEY)).select(
        *ROW_KEY, "codes", "bounds", applicable_widths
    )
    hits = _hash_windows(doc_views, {width for _, width in view_widths}).join(
        index, "hash"
    )
    pairs = hits.groupBy(*ROW_KEY, "item", "n_words").agg(
        collect_set(col("first") - col("asked_at")).alias("offsets"),
        (size(collect_set("hash")) >= F.min("needed")).alias("is_candidate"),
    )
    candidate_offsets = pairs.filter("is_candidate").withColumn(
        "offset", explode("offsets")
    )
    return candidate_offsets.groupBy(*ROW_KEY).agg(
        collect_list(struct("item", "offset", "n_words")).alias("hits")
    )


def _extract_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``words`` around each hit, a copy with numbers and units ``marked``, and the item's ``offset`` in them."""
    forms = _with_canonical_forms(
        join_document_results(texts, candidates, "inner"), *ROW_KEY, "hits"
    ).select("*", inline("hits"))
    start = greatest(col("offset") - _MAX_OFFSET_DRIFT, lit(0))
    words, template = (
        F.slice(name, start + 1, col("n_words") + 2 * _MAX_OFFSET_DRIFT)
        for name in ("words", "template")
    )
    excerpt_columns = {
        "words": words,
        "marked": templates.mark_numbers_and_units(words, template),
        "offset": col("offset") - start,
    }
    return materialize(
        forms.withColumns(excerpt_columns).select(*ROW_KEY, "item", *excerpt_columns),
        "excerpts",
    )


def _build_item_probes(
    items: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each item's ``quotes`` and ``patterns`` to search for, its ``own`` words, and how many are ``needed``."""

    def collect_spans(view: int) -> Column:
        return collect_list(
            when(col("view") == view, struct("first", "stop", "specific", "hash"))
        )

    def join_words(first: Column, stop: Column) -> Column:
        return array_join(F.slice("words", first + 1, stop - first), " ")

    def build_part(first: Column, index: Column) -> Column:
        kind = get("template", first)
        stop = coalesce(get("starts", index + 1), "n_words")
        fields = {
            "first": first,
            "kind": kind,
            "length": stop - first,
            "asked": join_words(first, stop),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_pattern(span: Column) -> Column:
        span_parts = F.filter(
            "parts", lambda part: (part.first >= span.first) & (part.first < span.stop)
        )
        # A window repeated within the item may match at another occurrence, so its slots are not checked for consistency.
        is_unique = (
            size(F.filter("patterns", lambda other: other.hash == span.hash)) == 1
        )
        slots = F.filter(span_parts, lambda part: is_slot(part.kind) & is_unique)
        return span.withField(
            "pattern", let(span_parts, templates.window_pattern)
        ).withField("slots", slots)

    item_spans = windows.groupBy("item").agg(
        collect_spans(_WORDS).alias("quotes"),
        collect_spans(_TEMPLATE).alias("patterns"),
    )
    enriched = (
        items.join(item_spans, "item")
        .withColumn("starts", part_starts(col("template")))
        .withColumn("parts", transform("starts", build_part))
        .withColumn(
            "near", _covered_positions(F.filter("quotes", lambda span: span.specific))
        )
        .withColumn(
            "own",
            array_except(
                "near",
                _covered_positions(F.filter("quotes", lambda span: ~span.specific)),
            ),
        )
    )
    has_enough_own_words = size("own") >= least("n_words", lit(config.window))
    required_words = when(
        has_enough_own_words, size("own") * config.enough_share
    ).otherwise(size("near"))
    probe_columns = {
        "quotes": transform(
            "quotes",
            lambda span: span.withField("quote", join_words(span.first, span.stop)),
        ),
        "patterns": transform("patterns", add_pattern),
        "own": when(has_enough_own_words, col("own")).otherwise(col("near")),
        "needed": least(required_words, lit(config.enough_tokens)),
    }
    return materialize(
        enriched.withColumns(probe_columns).select(
            "item", "item_id", "family", "n_words", *probe_columns
        ),
        "probes",
    )


def _verified(excerpts: DataFrame, probes: DataFrame) -> DataFrame:
    def get_search_text(column_name: str, span: Column) -> Column:
        first, stop = (
            greatest(col("offset") + bound, lit(0))
            for bound in (span.first - _MAX_OFFSET_DRIFT, span.stop + _MAX_OFFSET_DRIFT)
        )
        return concat_ws(
            " ", lit(""), F.slice(column_name, first + 1, stop - first), lit("")
        )

    def is_verbatim_match(span: Column) -> Column:
        return get_search_text("words", span).contains(
            concat(lit(" "), span.quote, lit(" "))
        )

    def extract_slot_values(span: Column) -> Column:
        def extract_slot_value(slot: Column, index: Column) -> Column:
            value = call_function(
                "regexp_extract",
                get_search_text("marked", span),
                span.pattern,
                index + 1,
            )
            return slot.dropFields("first", "length").withField(
                "found", translate(value, "#@", "")
            )

        return transform(span.slots, extract_slot_value)

    # Skip pattern matching when the whole item matches verbatim.
    is_partial = size("quoted") < size("quotes")
    compared = (
        join_materialized_lookup(excerpts, probes, "item", "inner")
        .withColumn("quoted", F.filter("quotes", is_verbatim_match))
        .withColumn(
            "matched",
            F.filter(
                "patterns",
                lambda span: is_partial
                & rlike(get_search_text("marked", span), span.pattern),
            ),
        )
        .withColumn(
            "consistent",
            let(
                array_distinct(flatten(transform("matched", extract_slot_values))),
                slots_agree,
            ),
        )
    )
    match_arrays = (F.filter("matched", lambda _: col("consistent")), "quoted")
    spans = concat(
        *(
            transform(
                matches, lambda span: span.dropFields("quote", "pattern", "slots")
            )
            for matches in match_arrays
        )
    )
    positions = {
        "covered": _covered_positions(spans),
        "verbatim": _covered_positions(col("quoted")),
        "evidence": array_intersect(
            "own", _covered_positions(F.filter(spans, lambda span: span.specific))
        ),
    }
    # Longer names shift the words after them, so one copy may match at several offsets.
    position_counts = (
        size(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in positions
    )
    pairs = compared.withColumns(positions).groupBy(
        *ROW_KEY, "item", "item_id", "family", "n_words", "needed"
    )
    result_columns = {
        "coverage": col("covered") / col("n_words"),
        "reparameterised": col("covered") > col("verbatim"),
    }
    return (
        pairs.agg(*position_counts)
        .filter("evidence >= needed")
        .withColumns(result_columns)
        .select(*_LEAK_COLUMNS)
    )


def _find_sentence_leaks(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find leaks of short items that match an entire line or sentence."""
    lines_and_sentences = array_union(
        split("text", "\n"), split("text", r"[\n。！？：]|[.!?:](?!\S)")
    )
    tokenized = texts.select(
        *ROW_KEY, explode(transform(lines_and_sentences, tokens_of)).alias("tokens")
    )
    short_lines = tokenized.filter(size("tokens") < config.min_tokens).withColumn(
        "line", templates.join_and_casefold(tokenized.tokens)
    )
    item_lines = materialize(
        items.select(array_join("words", " ").alias("line"), "family", "item_id"),
        "short-items",
    )
    exact_match_columns = {"coverage": lit(1.0), "reparameterised": lit(False)}
    return (
        join_materialized_lookup(short_lines, item_lines, "line", "inner")
        .withColumns(exact_match_columns)
        .select(*_LEAK_COLUMNS)
    )


def _with_canonical_forms(texts: DataFrame, *passthrough_columns: str) -> DataFrame:
    # Use a generator to stop Catalyst from inlining the whole expression at every downstream reference.
    return texts.select(*passthrough_columns, inline(array(canonical_form("text"))))


def _explode_views(forms: DataFrame) -> DataFrame:
    """Return two rows per text (words and template parts), each with hash ``codes``, ``bounds`` and ``views``."""

    def build_view(starts: Column, token_column: str, *views: int) -> Column:
        codes = transform(starts, lambda start: xxhash64(get(token_column, start)))
        bounds = array_append(starts, size(token_column))
        return struct(
            codes.alias("codes"),
            bounds.alias("bounds"),
            lit(list(views)).alias("views"),
        )

    template_view = let(
        part_starts(col("template")),
        lambda starts: build_view(starts, "template", _TEMPLATE, _ANCHORS),
    )
    return forms.select(
        "*",
        inline(
            array(
                build_view(index_range(size("words")), "words", _WORDS), template_view
            )
        ),
    )


def _hash_windows(views: DataFrame, widths: Iterable[int]) -> DataFrame:
    """Return one row per window of ``width`` codes, with its ``hash`` and word range ``[first, stop)``."""

    def hash_window(width: int) -> Column:
        return xxhash64("view", *(col("codes")[col("start") + i] for i in range(width)))

    return views.withColumn(
        "start", explode(index_range(size("codes") - col("width") + 1))
    ).withColumns(
        {
            "hash": coalesce(
                *(when(col("width") == width, hash_window(width)) for width in widths),
                lit(0),
            ),
            "first": col("bounds")[col("start")],
            "stop": col("bounds")[col("start") + col("width")],
        }
    )


def _covered_positions(spans: Column) -> Column:
    """Return the distinct word positions covered by any of the spans."""
    return array_distinct(
        flatten(transform(spans, lambda span: sequence(span.first, span.stop - 1)))
    )

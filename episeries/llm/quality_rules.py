"""Document quality rules with adaptive thresholds per language and source. Runs entirely in the JVM.

Several ratio signals are computed per document and summarised per language and source with mergeable KLL sketches.
A document is rejected if a signal is an outlier by its group's interquartile range (IQR). Unlike a percentile cutoff,
IQR thresholds reject nothing from a clean source, and are robust while under a quarter of the group is low quality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from episeries.llm.execution import materialize_if_needed
from episeries.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    words,
)
from episeries.llm.tables import (
    ROW_KEY,
    alias_columns_by_position,
    join_document_results,
    select_by_name,
    restored,
    with_row_key,
)
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Sketches are exact up to this many documents. Larger groups have a random rank error of about 0.15%, so thresholds
# are materialized once, and a borderline document may get a different result in another run.
_SKETCH_SIZE = 2048

# Number of salt buckets: up to this many tasks pre-merge a group's partial sketches before the final merge.
_MERGE_FANOUT = 16


@dataclass(frozen=True)
class QualitySignal:
    """The ratio ``count / per``. Thresholds are at least ``slack`` from the quartiles, even in a low-variance group."""

    name: str
    count: str
    per: str
    slack: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return coalesce(try_divide(self.count, self.per), lit(0)).cast("float")


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", slack=2.0, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", slack=0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", slack=0.2),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", slack=0.4),
    QualitySignal("repetition", "n_repeat_words", "n_words", slack=0.35),
)


@dataclass(frozen=True)
class OutlierConfig:
    """Outlier detection settings. Thresholds are ``spreads`` interquartile ranges beyond the quartiles.

    Each (language, source) group's quartiles are shrunk towards its language's, and each language's towards the
    corpus's. A group of n documents weights its own quartiles by ``n**2 / (n**2 + half_weight_docs**2)``, so a few
    low-quality documents cannot set their own thresholds, a large source relies on its own statistics, and the weight
    changes smoothly with group size.
    """

    spreads: float = 3.0
    half_weight_docs: int = 50


def evaluate_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` fields, ``base_failed``, ``kept`` and ``outliers`` for each input row.

    A document fails the base rules if it has fewer than 50 words, or more than half of them are in repeated trigrams.
    Thresholds are computed from the remaining documents, which are kept unless ``outliers`` lists an out-of-range
    signal. Thresholds are inclusive.

    Null or blank text has no words and fails; long text is not truncated. A null ``lang`` or ``source`` is treated as
    a regular group value. Duplicate rows are each counted and get the same result, and ``doc_id`` is only passed
    through. Other columns are ignored, and empty input produces an empty result.
    """
    evaluated = _apply_quality_rules(
        select_by_name(docs, "doc_id", "text", "lang", "source"), config
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluated.select(
        "doc_id", *base_cols, "kept", "outliers", "n_lines", "n_capitals"
    )


def filter_by_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    keyed = with_row_key(
        alias_columns_by_position(docs, "doc_id", "text", "lang", "source"),
        _null_safe_group_key("lang", "source"),
    )
    rejected = _apply_quality_rules(
        keyed.select(*ROW_KEY, "text", "lang", "source"), config
    ).filter("not kept")
    return restored(
        join_document_results(keyed, rejected.select(*ROW_KEY).distinct(), "left_anti"),
        docs,
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts computed over the full text.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: characters matching ``SYMBOL_PATTERN``, and upper-case letters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once, including its first occurrence.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Aggregate ``text_counts`` rows by ``lang`` and ``source`` into ``n_docs`` and a quantile sketch per signal."""
    sketch_aggs = (
        kll_sketch_agg_float(signal.value, _SKETCH_SIZE).alias(signal.name)
        for signal in QUALITY_SIGNALS
    )
    salted = counts_df.withColumn("salt", spark_partition_id() % _MERGE_FANOUT).groupBy(
        "lang", "source", "salt"
    )
    return merge_sketches(
        salted.agg(F.count("*").alias("n_docs"), *sketch_aggs), "lang", "source"
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge ``sketch_signals`` rows by ``keys``, e.g. to roll sources up by language or combine ingestion batches."""
    merge_aggs = (
        kll_merge_agg_float(signal.name, _SKETCH_SIZE).alias(signal.name)
        for signal in QUALITY_SIGNALS
    )
    return sketches.groupBy(*keys).agg(F.sum("n_docs").alias("n_docs"), *merge_aggs)


def compute_thresholds(
    sketches: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return a ``limits`` struct per ``lang`` and ``source``, with each signal's ``low`` and ``high`` thresholds."""
    source_sketches = materialize(
        sketches.withColumns(
            {"language": _null_safe_group_key("lang"), "corpus": lit(0)}
        ),
        "sketches",
    )
    language_sketches = materialize(
        merge_sketches(source_sketches, "corpus", "language"), "sketches"
    )
    level_df = merge_sketches(language_sketches, "corpus").withColumn(
        "quartiles", _signal_quartiles()
    )
    weight = col("n_docs") ** 2 / (col("n_docs") ** 2 + config.half_weight_docs**2)
    blended = zip_with(
        _signal_quartiles(),
        "wider",
        lambda child, parent: parent + weight * (child - parent),
    )
    for group_sketches, parent_key in (
        (language_sketches, "corpus"),
        (source_sketches, "language"),
    ):
        parent_quartiles = materialize(
            level_df.select(parent_key, col("quartiles").alias("wider")), "quartiles"
        )
        level_df = join_materialized_lookup(
            group_sketches, parent_quartiles, parent_key
        ).withColumn("quartiles", blended)
    thresholds = (
        _signal_thresholds(signal, F.slice("quartiles", 2 * i + 1, 2), config)
        for i, signal in enumerate(QUALITY_SIGNALS)
    )
    return level_df.select("lang", "source", struct(*thresholds).alias("limits"))


def _apply_quality_rules(df: DataFrame, config: OutlierConfig) -> DataFrame:
    """Replace ``text`` with its counts and the quality rule results."""
    # Use a generator (inline) so Catalyst does not duplicate the whole expression for each struct field.
    counts_df = materialize_if_needed(df).select(
        *df.drop("text").columns, inline(array(text_counts("text")))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    counts_df = materialize(
        counts_df.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        ),
        "counts",
    )

    group_key = _null_safe_group_key("lang", "source").alias("group")
    thresholds = compute_thresholds(
        sketch_signals(counts_df.filter("not base_failed")), config
    ).select(group_key, "limits")
    joined = join_materialized_lookup(
        counts_df.select("*", group_key), materialize(thresholds, "limits"), "group"
    )
    outliers = array_compact(
        array(*(when(_is_outlier(signal), signal.name) for signal in QUALITY_SIGNALS))
    )
    passes_rules = ~col("base_failed") & (size(outliers) == 0)
    return joined.select(
        *counts_df.columns, passes_rules.alias("kept"), outliers.alias("outliers")
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def trigram_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", *(tokens[start + i] for i in range(3))).alias("words"),
            start.alias("start"),
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram.words == get(sorted_trigrams, i - 1).words) | (
                trigram.words == get(sorted_trigrams, i + 1).words
            )

        return F.filter(sorted_trigrams, is_duplicate)

    duplicates = let(
        sort_array(transform(index_range(size(tokens) - 2), trigram_at)),
        find_duplicates,
    )
    positions = flatten(
        transform(
            duplicates,
            lambda trigram: array(trigram.start, trigram.start + 1, trigram.start + 2),
        )
    )
    return size(array_distinct(positions))


def _signal_quartiles() -> Column:
    """Return a flat array of each signal's lower and upper quartile, read from the sketch columns."""
    quantile_args = [
        (signal.name, lit(rank)) for signal in QUALITY_SIGNALS for rank in (0.25, 0.75)
    ]
    return array(
        *(kll_sketch_get_quantile_float(*args).cast("double") for args in quantile_args)
    )


def _signal_thresholds(
    signal: QualitySignal, quartiles: Column, config: OutlierConfig
) -> Column:
    q1, q3 = quartiles[0], quartiles[1]
    margin = greatest(config.spreads * (q3 - q1), lit(signal.slack))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(
        low.cast("float").alias("low"), (q3 + margin).cast("float").alias("high")
    ).alias(signal.name)


def _is_outlier(signal: QualitySignal) -> Column:
    return ~signal.value.between(
        col(f"limits.{signal.name}.low"), col(f"limits.{signal.name}.high")
    )


def _null_safe_group_key(*columns: str) -> Column:
    """Build a null-safe join key: nulls match each other and never collide with a string value."""
    return to_json(array(*columns))

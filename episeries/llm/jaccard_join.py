"""Near-duplicate grouping with an exact, size-aware Jaccard join on word shingles (after Deng, Tao and Li, 2018).

1. Documents with identical shingle sets are deduplicated into one set.
2. Two similar sets share at least two prefix shingles. *Light* (small) sets generate candidates by enumerating
   their two-shingle subsets, *heavy* (large) sets by scanning single-shingle posting lists and counting matches.
   The size boundary between them minimizes the estimated cost, based on the actual posting list lengths.
3. Candidate pairs that pass the positional and bitmap filters are verified against their full shingle sets.

Only short posting lists are expanded into all pairs. A long list usually indicates a large near-duplicate group:
its members are first compared with one hub set, and then only across the resulting connected components. A pair
is skipped only if it cannot match or is already connected, so the groups are the same as those of the full join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from episeries.llm.components import connected_components
from episeries.llm.execution import materialize_if_needed
from episeries.llm.shingles import BITMAP_WORDS, profile_shingle_sets, with_shingles
from episeries.llm.tables import (
    ROW_KEY,
    alias_columns_by_position,
    join_document_results,
    select_by_name,
    restored,
    with_row_key,
)
from episeries.operators.columns import union_all
from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.sizing import repartition_by_keys
from episeries.runtime.workspace import materialize

# Maximum length of a posting list that is expanded into all pairs.
SHORT_LIST = 16

# Long posting lists are split into tiles of about this many members to spread the comparisons across tasks.
_TILE = 512

# Cost of one subset relative to one scanned posting. A subset is shuffled twice: once to count, once to pair.
_SUBSET_COST = 3

# Sets of at least this size are always heavy, which bounds the histogram used to choose the size boundary.
_ALWAYS_HEAVY = 1024

# Number of hash buckets for sampling pivots; larger than the length of any posting list.
_LOTS = 2**40

_ENTRY = ["signature", "set_id", "size", "reach"]


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, size_boundary: int | None = None
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``component_size`` (its row count). Sets smaller than ``size_boundary`` are light. The boundary
    is chosen by estimated cost unless given, and never affects the result.

    Full texts are compared after ASCII lowercasing; a text with fewer than ``width`` words is a single shingle.
    A null or blank text matches nothing and forms its own group. Rows are matched on text, so duplicate rows share
    a group, while rows that share only an id may not. Null ids are ignored when choosing the smallest; a group with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(docs, width, percent, size_boundary).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Ties on that id are broken by a hash of the row's values. Rows without words are always kept.
    """
    grouped = _assign_duplicate_groups(docs, width, percent, None).filter(
        "component_size > 1"
    )
    is_first = expr(
        "bool_or(row_id = first.row_id and row_text = first.row_text) as is_first"
    )
    duplicates = grouped.groupBy(*ROW_KEY).agg(is_first, count("*").alias("copies"))
    duplicates = materialize(
        duplicates.filter("not is_first or copies > 1"), "duplicates"
    )

    keyed_docs = with_row_key(alias_columns_by_position(docs, "doc_id", "text"))
    unique_docs = restored(
        join_document_results(keyed_docs, duplicates, "left_anti"), docs
    )
    if duplicates.filter("is_first").isEmpty():
        return unique_docs
    row_struct = struct(*alias_columns_by_position(docs).columns)
    tied_rows = join_document_results(
        keyed_docs, duplicates.filter("is_first"), "left_semi"
    )
    deduplicated = tied_rows.groupBy(struct(*ROW_KEY)).agg(
        min_by(row_struct, xxhash64(row_struct.cast("string"))).alias("row")
    )
    return unique_docs.union(restored(deduplicated.select("row.*"), docs))


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, size_boundary: int | None
) -> DataFrame:
    """Return each row's key and set size, plus the group's ``first`` row and size for groups with multiple rows."""
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "width must be at least 1, and percent above 50 and at most 100."
        )
    texts = with_row_key(materialize_if_needed(select_by_name(docs, "doc_id", "text")))
    profiles = materialize(profile_shingle_sets(texts, width, percent), "profiles")
    distinct_sets = profiles.groupBy("digest").agg(
        F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)).alias(
            "first"
        ),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("size", "prefix", "bitmap")),
    )
    sets = materialize(
        distinct_sets.filter("size > 0").withColumn(
            "set_id", monotonically_increasing_id()
        ),
        "sets",
    )

    labelled_sets = _with_component(
        sets, _SetSimilarityJoin(texts, sets, width, percent).components(size_boundary)
    )
    labelled_sets = materialize(
        labelled_sets.select("digest", "component", "first", "copies"), "labelled-sets"
    )
    groups = labelled_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    groups = materialize(groups.filter("component_size > 1"), "groups")
    groups_by_digest = materialize(
        join_materialized_lookup(
            labelled_sets.select("digest", "component"), groups, "component", "inner"
        ),
        "groups",
    )
    return join_materialized_lookup(
        profiles.select("doc_id", *ROW_KEY, "size", "digest"),
        groups_by_digest,
        "digest",
    )


@dataclass(frozen=True)
class _SetSimilarityJoin:
    """Similarity self-join over distinct shingle sets.

    A *posting* (entry) adds a set to the posting list of a ``signature``, which is a shingle or a two-shingle
    subset. Its ``reach`` is an upper bound on the set's overlap with another set, given that the signature is
    among their first two common shingles.
    """

    texts: DataFrame
    sets: DataFrame
    width: int
    percent: int

    def components(self, size_boundary: int | None) -> DataFrame:
        postings = self._entries(size_boundary)
        long_list_postings = postings.filter(col("length") > SHORT_LIST).select(*_ENTRY)
        pairs = self._short_list_pairs(
            postings.filter(col("length") <= SHORT_LIST)
        ).union(self._hub_pairs(long_list_postings))
        components = connected_components(
            self._verified(self._with_close_bitmaps(pairs))
        )
        return self._joined_across(long_list_postings, components)

    def _joined_across(
        self, long_list_postings: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Merge components that are connected by matching pairs in long posting lists.

        Each round compares sampled pivot sets (leaders) with their entire list and then removes them from it. The
        first round uses few pivots; its candidate count estimates how many more can be used before the candidates
        would outnumber the postings.
        """
        num_pivots = SHORT_LIST
        pending_pairs = []
        finished = long_list_postings.isEmpty()
        while not finished:
            postings = self._open_entries(long_list_postings, components, num_pivots)
            pending_pairs.append(
                materialize(self._leader_pairs(postings), "candidates")
            )
            long_list_postings = postings.filter(
                ~col("leads") & (col("outsiders") > num_pivots)
            )
            num_candidates = union_all(pending_pairs).count()
            finished = long_list_postings.isEmpty()
            growth_factor = postings.count() // max(num_candidates, 1)
            # Early verification is only worthwhile if it is likely to merge many of the sets left to compare.
            if num_candidates and (finished or growth_factor < SHORT_LIST):
                components = connected_components(
                    components.union(self._verified(union_all(pending_pairs)))
                )
                pending_pairs = []
            num_pivots = min(num_pivots * max(growth_factor, SHORT_LIST), _LOTS)
        return components

    def _entries(self, size_boundary: int | None) -> DataFrame:
        """Build postings for heavy and light sets, weighted by the number of common shingles a match implies."""
        exploded = self.sets.select(
            "set_id", "size", posexplode("prefix").alias("position", "signature")
        )
        shingle_postings = _drop_singleton_postings(
            exploded.withColumn("reach", expr("least(size, size - position + 1)"))
        )
        size_boundary = (
            choose_size_boundary(shingle_postings, self.percent)
            if size_boundary is None
            else size_boundary
        )
        # Light sets that are large enough to match a heavy set also stay in the single-shingle posting lists.
        heavy_postings = shingle_postings.filter(
            100 * col("size") >= self.percent * size_boundary
        )
        light_postings = _drop_singleton_postings(
            _build_subset_postings(shingle_postings.filter(col("size") < size_boundary))
        )
        return heavy_postings.withColumn("weight", lit(1)).unionByName(
            light_postings.withColumn("weight", lit(2))
        )

    def _short_list_pairs(self, postings: DataFrame) -> DataFrame:
        same_list = expr("a.signature = b.signature and a.set_id < b.set_id")
        joined = postings.alias("a").join(
            postings.alias("b"), same_list & self._within_reach()
        )
        by_pair = joined.groupBy(
            col("a.set_id").alias("one"), col("b.set_id").alias("other")
        )
        return (
            by_pair.agg(F.sum("a.weight").alias("common"))
            .filter("common >= 2")
            .select("one", "other")
        )

    def _hub_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each set with its most frequent hub. A list's hub is the set with the fewest rarer shingles."""
        hub = struct(
            (col("size") - col("reach")).alias("rarer"), "set_id", "size", "reach"
        )
        hubs = materialize(
            postings.groupBy("signature").agg(F.min(hub).alias("a")), "hubs"
        )
        joined = join_materialized_lookup(postings, hubs, "signature").select(
            "a", struct("set_id", "size", "reach").alias("b")
        )
        joined = joined.filter(
            (col("a.set_id") != col("b.set_id")) & self._within_reach()
        )
        pair_counts = joined.groupBy(
            col("a.set_id").alias("one"), col("b.set_id").alias("other")
        ).count()
        most_frequent_hub = min_by("one", struct(-col("count"), "one"))
        return (
            pair_counts.groupBy("other")
            .agg(most_frequent_hub.alias("one"))
            .select("one", "other")
        )

    def _open_entries(
        self, postings: DataFrame, components: DataFrame, num_pivots: int
    ) -> DataFrame:
        """Return the postings of lists that still span multiple components.

        ``leads`` flags about ``num_pivots`` pivots per list, sampled from outside the list's largest component.
        """
        labelled_postings = materialize(
            _with_component(postings.select(*_ENTRY), components), "entries"
        )
        list_stats = (
            labelled_postings.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                F.sum("count").alias("length"),
                F.max(struct("count", "component")).alias("largest"),
            )
            .selectExpr(
                "signature",
                "length",
                "largest.component as majority",
                "length - largest.count as outsiders",
            )
        )
        unresolved = join_materialized_lookup(
            labelled_postings,
            materialize(list_stats.filter("outsiders > 0"), "lists"),
            "signature",
            "inner",
        )
        uniform_hash = pmod(xxhash64("set_id", lit(num_pivots)), lit(_LOTS)) / _LOTS
        is_pivot = (col("component") != col("majority")) & (
            uniform_hash * col("outsiders") < num_pivots
        )
        with_bitmaps = unresolved.join(self.sets.select("set_id", "bitmap"), "set_id")
        return materialize(with_bitmaps.withColumn("leads", is_pivot), "entries")

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each pivot with the sets in its lists that belong to other components and pass both filters."""
        num_tiles = ceil(col("length") / _TILE)
        pivots = postings.filter("leads").withColumn(
            "tile", explode(sequence(lit(0).cast("bigint"), num_tiles - 1))
        )
        members = postings.withColumn("tile", pmod(xxhash64("set_id"), num_tiles))
        same_tile = expr(
            "a.signature = b.signature and a.tile = b.tile and a.component != b.component"
        )
        joined = pivots.alias("a").join(
            members.alias("b"), same_tile & self._within_reach() & self._bitmaps_agree()
        )
        return joined.selectExpr(
            "least(a.set_id, b.set_id) as one", "greatest(a.set_id, b.set_id) as other"
        ).distinct()

    def _with_close_bitmaps(self, pairs: DataFrame) -> DataFrame:
        bitmaps = self.sets.select("set_id", struct("size", "bitmap"))
        with_bitmaps = _join_pair_values(materialize(pairs, "candidates"), bitmaps)
        return materialize(
            with_bitmaps.filter(self._bitmaps_agree()).select("one", "other"),
            "candidates",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold.

        Full shingle sets are larger than their texts, so they are recomputed for the candidates only.
        """
        candidate_ids = pairs.select(
            explode(array("one", "other")).alias("set_id")
        ).distinct()
        candidate_keys = self.sets.join(candidate_ids, "set_id", "left_semi").select(
            "set_id", "first.row_id", "first.row_text"
        )
        texts = join_document_results(self.texts, candidate_keys, "inner").select(
            "set_id", "text"
        )
        texts = repartition_by_keys(texts.dropDuplicates(["set_id"]), "set_id")
        shingles = materialize(with_shingles(texts, self.width), "shingles")
        overlap = F.size(array_intersect("a", "b")).cast("bigint")
        total_size = F.size("a").cast("bigint") + F.size("b")
        return (
            _join_pair_values(pairs, shingles)
            .filter(self._is_enough(overlap, total_size))
            .select("one", "other")
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * total_size

    def _within_reach(self) -> Column:
        return self._is_enough(
            least("a.reach", "b.reach"), col("a.size") + col("b.size")
        )

    def _bitmaps_agree(self) -> Column:
        hamming_distance = expr(
            " + ".join(
                f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
            )
        )
        return (100 + self.percent) * hamming_distance <= (100 - self.percent) * (
            col("a.size") + col("b.size")
        )


def choose_size_boundary(postings: DataFrame, percent: int) -> int:
    """Return the light/heavy size boundary with the lowest estimated cost, given postings with their list ``length``."""
    per_set = (
        postings.filter(col("size") < _ALWAYS_HEAVY)
        .groupBy("set_id", "size")
        .agg(
            count("*").alias("lists"),
            F.sum(least("length", lit(SHORT_LIST)) / 2).alias("scanning"),
        )
    )
    enumeration_cost = _SUBSET_COST * col("lists") * (col("lists") - 1) / 2
    costs = (
        per_set.groupBy("size")
        .agg(F.sum(enumeration_cost).alias("light"), F.sum("scanning").alias("heavy"))
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        return sum(
            light_cost * (size < boundary)
            + heavy_cost * (100 * size >= percent * boundary)
            for size, light_cost, heavy_cost in costs
        )

    return min(range(_ALWAYS_HEAVY + 1), key=estimate_cost)


def _drop_singleton_postings(postings: DataFrame) -> DataFrame:
    """Drop posting lists with a single member and add the list ``length`` to the remaining postings."""
    list_lengths = materialize(
        postings.groupBy("signature")
        .agg(count("*").alias("length"))
        .filter("length > 1"),
        "lists",
    )
    return materialize(
        join_materialized_lookup(
            postings.select(*_ENTRY), list_lengths, "signature", "inner"
        ),
        "entries",
    )


def _build_subset_postings(postings: DataFrame) -> DataFrame:
    """Build one posting for each pair of a set's shared prefix shingles."""
    return (
        postings.groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("signature", "reach"))).alias("shingles"))
        .selectExpr(
            "set_id", "size", "shingles", "posexplode(shingles) as (earlier, b)"
        )
        .selectExpr("set_id", "size", "b", "explode(slice(shingles, 1, earlier)) as a")
        .withColumns(
            {
                "signature": xxhash64("a.signature", "b.signature"),
                "reach": least("a.reach", "b.reach"),
            }
        )
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join both sides of each pair to a (set id, value) lookup table, adding the values as ``a`` and ``b``.

    Both inputs are materialized, so adaptive query execution can split the skewed partition of a hub.
    """
    return pairs.join(values.toDF("one", "a"), "one").join(
        values.toDF("other", "b"), "other"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))

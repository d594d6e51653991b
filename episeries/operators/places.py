"""Matching free-text place names to the city dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, min_by, posexplode

from episeries.functions.names import lookup_key, match_key, place_slug, url_key
from episeries.functions.text import has_text, trim
from episeries.operators.joins import join_lookup, join_materialized_lookup
from episeries.operators.ordering import add_row_numbers
from episeries.operators.series import with_position
from episeries.runtime.workspace import materialize


def build_slug_lookup(cities: DataFrame) -> DataFrame:
    """Build the lookup table from ``place`` slug to ``city_id``."""
    return cities.selectExpr("slug as place", "id as city_id")


def with_place_slug(df: DataFrame, name_col: str) -> DataFrame:
    """Add the ``place`` slug of a free-text name column. In batch mode, each distinct name is normalized only once."""
    if df.isStreaming:
        return df.withColumn("place", place_slug(name_col))
    slug_lookup = materialize(
        df.select(name_col).distinct().withColumn("place", place_slug(name_col)),
        "spellings",
    )
    return join_materialized_lookup(df, slug_lookup, name_col)


def select_cities(cities: DataFrame, slugs: Sequence[str] | None) -> DataFrame:
    """Filter cities by slug, or return all if ``slugs`` is None. Raises ``ValueError`` if no slug matches."""
    if slugs is None:
        return cities
    selected = cities.filter(col("slug").isin(list(slugs)))
    if selected.isEmpty():
        raise ValueError(f"No city has any of the slugs {list(slugs)}.")
    return selected


def filter_cities_with_series(cities: DataFrame, series: DataFrame) -> DataFrame:
    return cities.join(series.selectExpr("city_id as id").distinct(), "id", "left_semi")


def filter_matching_places(
    df: DataFrame, name_col: str, cities: DataFrame
) -> DataFrame:
    """Keep rows whose place name matches one of ``cities``, adding a flag for each match strategy.

    ``by_name`` is an exact match, ``by_slug`` compares slugs, and ``by_folded_name`` ignores accents and case.
    """
    # Normalize and look up each distinct name once, regardless of how many rows use it.
    distinct_names = df.select(name_col).distinct().filter(has_text(name_col))
    strategies = {
        "by_name": (col(name_col), col("name")),
        "by_slug": (place_slug(name_col), col("slug")),
        "by_folded_name": (match_key(name_col), match_key("name")),
    }
    input_keys, city_keys = (
        posexplode(array(*keys)).alias("way", "key")
        for keys in zip(*strategies.values())
    )
    matches = distinct_names.select(name_col, input_keys).join(
        cities.select(city_keys), ["way", "key"], "left_semi"
    )
    flags = matches.groupBy(name_col).agg(
        *(expr(f"bool_or(way = {i}) as {flag}") for i, flag in enumerate(strategies))
    )
    return join_lookup(df, flags, name_col, "inner")


def attach_ids(reports: DataFrame, cities: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``city_id`` and ``source_id`` by exact name match. Rows with an unknown place are flagged ``rejected``."""
    city_ids = cities.groupBy(col("name").alias("municipality")).agg(
        F.min("id").alias("city_id")
    )
    source_ids = sources.selectExpr("name as source", "id as source_id")
    with_ids = join_lookup(
        join_lookup(reports, city_ids, "municipality"), source_ids, "source"
    )
    return with_ids.withColumn("rejected", isnull("city_id"))


def resolve_city_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Resolve each ``request`` to a ``city`` name and ``city_id``, or to nulls if there is no match.

    If several cities share a lookup key, the first by name and then ID is used.
    """
    keyed = cities.select(
        lookup_key("name").alias("_key"),
        expr("struct(name as city, id as city_id) as _city"),
    )
    city_lookup = (
        keyed.groupBy("_key")
        .agg(F.min("_city").alias("_city"))
        .select("_key", "_city.*")
    )
    return join_lookup(
        requests.withColumn("_key", lookup_key("request")), city_lookup, "_key"
    ).drop("_key")


def get_requested_series(
    requests: DataFrame, cities: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the matching city's series for each distinct ``request``, with rows numbered by date."""
    resolved = resolve_city_requests(
        requests, filter_cities_with_series(cities, series)
    ).dropna(subset="city_id")
    return with_position(series.join(resolved, "city_id"), "request")


def list_city_names(cities: DataFrame) -> DataFrame:
    """Return the distinct names as ``city``, with their ``position`` in code-point order and their ``url_key``."""
    return add_row_numbers(
        cities.selectExpr("name as city").distinct(), ["city"]
    ).withColumn("url_key", url_key("city"))


def build_new_cities(reports: DataFrame, cities: DataFrame) -> DataFrame:
    """Build dimension rows for places in ``reports`` that are missing from ``cities``, using the first reported name.

    New IDs are assigned sequentially after the current maximum.
    """
    distinct_names = reports.groupBy("municipality").agg(
        F.min("row_id").alias("row_id")
    )
    with_slugs = distinct_names.withColumn("slug", place_slug("municipality")).dropna(
        subset="slug"
    )
    candidates = with_slugs.groupBy("slug").agg(
        trim(min_by("municipality", "row_id")).alias("name")
    )
    new_cities = add_row_numbers(candidates.join(cities, "slug", "left_anti"), ["slug"])
    max_id = cities.selectExpr("coalesce(max(id), 0)").scalar()
    return new_cities.select((max_id + col("position")).alias("id"), "name", "slug")

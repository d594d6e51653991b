"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episeries.operators.joins import join_materialized_lookup
from episeries.runtime.workspace import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest connected node) from a two-column integer edge list.

    The smallest node of each component is omitted. In each iteration, a node follows its smallest neighbor's parent
    pointer, and its other edges are rewired to the smallest neighbors of their endpoints (based on Liu and Tarjan,
    2019). The edge count therefore never grows, and a path of n nodes converges in about log n iterations. Skew from
    high-degree nodes is handled by map-side aggregation and salted joins.
    """
    pairs_df = edge_list_df.toDF("one", "other")
    while True:
        oriented_df = pairs_df.filter("one != other").selectExpr(
            "greatest(one, other) as upper", "least(one, other) as lower"
        )
        edges_df = materialize(oriented_df.distinct(), "edges")
        parents_df = materialize(
            edges_df.groupBy("upper").agg(F.min("lower").alias("upper_next")),
            "pointers",
        )
        joined_df = join_materialized_lookup(
            join_materialized_lookup(edges_df, parents_df, "upper"),
            parents_df.toDF("lower", "lower_next"),
            "lower",
        )
        if joined_df.filter("lower != upper_next or lower_next is not null").isEmpty():
            return parents_df.toDF("node", "component")
        pairs_df = joined_df.selectExpr(
            "if(lower = upper_next, upper, upper_next) as one",
            "nvl(lower_next, lower) as other",
        )

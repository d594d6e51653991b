"""Global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from episeries.operators.columns import create_local_df
from episeries.runtime.workspace import materialize

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add global 1-based row numbers, offsetting each sorted range partition by the row count of those before it."""
    # Range boundaries are resampled each time a sort runs, so materialize the sorted rows before counting.
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_slot", monotonically_increasing_id()), "sorted"
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_slot", _ROW_BITS))
    partition_sizes = sorted(
        sorted_df.groupBy("_range").count().collect()
    )  # one row per sort partition
    offsets = accumulate((size for _, size in partition_sizes), initial=1)
    offset_rows = [
        {"_range": partition_id, "_first": offset}
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    ]
    with_offsets = sorted_df.join(
        broadcast(
            create_local_df(df.sparkSession, "_range long, _first long", offset_rows)
        ),
        "_range",
    )
    return with_offsets.select(
        *df.columns, (col("_first") + col("_slot") % (1 << _ROW_BITS)).alias(output_col)
    )


def preview_rows(df: DataFrame, order: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with their 1-based ``position``."""
    columns = [*order, *(name for name in df.columns if name not in order)]
    top_rows = (
        df.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(struct(*columns))).alias("top"))
    )
    return top_rows.select(posexplode("top")).selectExpr("pos + 1 as position", "col.*")

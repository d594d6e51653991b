"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from episeries.functions.weeks import require_same_week_convention, get_week_convention
from episeries.runtime.sizing import fits_broadcast, shuffle_partitions
from episeries.runtime.workspace import materialize

# Fraction of rows at which a key is considered hot, which limits the number of hot keys to 100.
HOT_KEY_THRESHOLD = 0.01


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension table or per-key aggregate to a DataFrame whose join keys may be heavily skewed.

    The lookup is broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``, based on the planner's
    estimate or, failing that, its materialized size. Larger lookups use a shuffle join with hot keys salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return join_materialized_lookup(
        df, lookup if fits_broadcast(lookup) else materialize(lookup, "lookup"), on, how
    )


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_lookup``, for a lookup that is already materialized and so has a known size."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how)


def join_series(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join two series on place and date, leaving the result partitioned by place and sorted by date.

    A shuffle join would partition by both columns, forcing the downstream per-place windows to shuffle and
    sort again. A union followed by a window needs only one shuffle and one sort in total.
    Series with different week conventions are rejected.
    """
    require_same_week_convention(get_week_convention(left), get_week_convention(right))
    right_columns = [name for name in right.columns if name not in (key, "date")]
    unioned = left.withColumn("_is_left", lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    same_date_window = (
        Window.partitionBy(key)
        .orderBy("date")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    joined = unioned.withColumns(
        {name: F.max(name).over(same_date_window) for name in right_columns}
    )
    return joined.filter("_is_left").drop("_is_left")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions, replicating the lookup rows of those keys only."""
    num_salts = shuffle_partitions(df.sparkSession) * 4
    key_hash = xxhash64(
        *(col(key).cast("string") for key in keys)
    )  # cast so int and bigint keys hash the same
    is_hot = key_hash.isin(
        df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()[0]
    )
    # Hashing the partition ID spreads even identical rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(num_salts))
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

"""Size checks for choosing join and partitioning strategies for small or large inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, greatest, least, lit

# Minimum split size that Spark uses for a file scan.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Sorted keys take 1-2 bytes each in Parquet but about 100 in a hash table, so file size underestimates broadcast size.
MAX_BROADCAST_ROWS = 200_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is exact for stored files and is not reduced by filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def exceeds_broadcast_rows(row_count: int) -> bool:
    """Return whether the row count is too high to broadcast, regardless of file size."""
    return row_count > MAX_BROADCAST_ROWS


def hint_merge_join_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Add a sort-merge join hint if ``row_count`` exceeds the broadcast row limit."""
    return df.hint("merge") if exceeds_broadcast_rows(row_count) else df


def is_scan(df: DataFrame) -> bool:
    """Return whether the plan is a scan with only filters and projections, so its row order is deterministic."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(documents: DataFrame) -> DataFrame:
    """Repartition scanned documents if the scan is too small to produce one split per core.

    Each document explodes into hundreds of rows, so even a small scan is expensive. Large scans are not shuffled.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(num_cores)
        if estimated_bytes(documents) < num_cores * _MIN_SPLIT_BYTES
        else documents
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by keys without AQE partition coalescing, for work whose cost is not proportional to data size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by keys to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, unless the input is very small.

    One split of well-compressed Parquet can hold tens of millions of rows, too many for a single task to sort.
    """
    return df.hint("rebalance", *keys) if estimated_bytes(df) > _MIN_SPLIT_BYTES else df


def distribute_work_items(work_items: DataFrame, *keys: str) -> DataFrame:
    """Spread small but expensive work items, such as directories or byte ranges, over at least one task per core."""
    spark = work_items.sparkSession
    return work_items.repartition(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), *keys
    )


def split_bytes(spark: SparkSession, file_size: Column) -> Column:
    """The length of a file's splits: a share for every core, but at most ``spark.sql.files.maxPartitionBytes``."""
    bytes_per_core = greatest(
        ceil(file_size / spark.sparkContext.defaultParallelism), lit(_MIN_SPLIT_BYTES)
    )
    return least(
        bytes_per_core,
        lit(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()),
    )

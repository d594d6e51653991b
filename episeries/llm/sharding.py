"""Hilbert curve sharding, which enables file skipping on any of several columns. Runs entirely in the JVM.

Each metadata dimension is quantised into roughly equal-frequency cells. Documents are sorted by their cell's Hilbert
index and split into contiguous ranges. Each range is compact in every dimension, whereas a lexicographic sort only
clusters by its first column. Text is shuffled once, into range partitions of equal byte size that can split even a
single cell or a group of identical rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from episeries.llm.execution import materialize_if_needed
from episeries.llm.expressions import null_to_empty
from episeries.llm.hilbert import hilbert_index
from episeries.llm.tables import alias_columns_by_position
from episeries.runtime.files import Folder, escape_glob
from episeries.runtime.sizing import estimated_bytes, shuffle_partitions
from episeries.runtime.workspace import materialize

_ASSIGNMENT_COLUMNS = ("curve", "slot", "shard", "file")

# Approximate maximum stored bytes per sort task, which also caps the output file size.
_SORT_PARTITION_BYTES = 128 * 1024 * 1024

# Estimated size of a row during a sort, excluding its text.
_ROW_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class ShardLayout:
    """Configuration for assigning documents to shards.

    Attributes:
        dimensions: The columns to cluster by, of any orderable type.
        law: The balancing strategy. ``rows`` keeps shard row counts within one of each other. ``bytes`` keeps each
            shard's total ``document_size`` within one document of the mean.
        bits: Each dimension has ``2**bits`` cells.
        also: Extra columns to keep in addition to ``doc_id``, ``text`` and the dimensions.
    """

    shards: int
    dimensions: tuple[str, ...] = ("lang", "source", "n_chars")
    law: Literal["rows", "bytes"] = "rows"
    bits: int = 8
    also: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.shards < 1 or self.law not in ("rows", "bytes"):
            raise ValueError(
                "A layout has at least one shard, and its law is rows or bytes."
            )
        if conflicts := [
            name for name in self.columns if name.lower() in _ASSIGNMENT_COLUMNS
        ]:
            raise ValueError(
                f"Rename the column {conflicts[0]} to keep it: sharding adds one of that name."
            )

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys(["doc_id", "text", *self.dimensions, *self.also]))


def document_size(text: Column | str) -> Column:
    """Return the text's length in UTF-8 bytes plus one for a terminator. Null is treated as empty."""
    return octet_length(null_to_empty(text)).cast("bigint") + 1


def assign_shards(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return the layout's columns plus ``curve``, ``shard``, ``slot`` and ``file`` for each input row.

    ``curve`` is the Hilbert index, and ``slot`` is the row's position in its shard, numbered without gaps.
    Nulls sort first in each dimension. Within a cell, identical texts are adjacent and ordered by ``doc_id``, which
    may be null or duplicated; duplicate rows each get their own slot. Text is unchanged, even if null or empty.
    Columns not in the layout are ignored. If there are fewer rows than shards, some shards are empty.
    """
    if missing := [name for name in layout.columns if name not in docs.columns]:
        raise ValueError(
            f"Missing {', '.join(missing)} among the columns {', '.join(docs.columns)}."
        )
    aliases = {name: f"_c{docs.columns.index(name)}" for name in layout.columns}
    df = materialize_if_needed(
        alias_columns_by_position(docs).select(*aliases.values())
    )
    axes = [aliases[name] for name in layout.dimensions]

    bounds = _compute_cell_bounds(df, axes, layout.bits)
    cells = {f"cell{i}": _bucketize(axis, bounds[i]) for i, axis in enumerate(axes)}
    sort_keys = {
        "curve": hilbert_index([col(name) for name in cells], layout.bits),
        "content": xxhash64(aliases["text"]),
        "id": col(aliases["doc_id"]),
        "arrival": monotonically_increasing_id(),
    }
    keyed = df.withColumns(cells).withColumns(sort_keys).drop(*cells)
    partitioned = _range_partition_by_weight(
        keyed,
        list(sort_keys),
        document_size(aliases["text"]) + _ROW_OVERHEAD_BYTES,
        _num_sort_partitions(df),
    )
    sorted_runs = _materialize_sorted_runs(partitioned, list(sort_keys))
    run_offset, n_rows = _compute_run_offsets(sorted_runs, lit(1))
    ranked = sorted_runs.withColumn("rank", run_offset + col("place"))

    if layout.law == "rows":
        shard_bounds = [
            -(-n_rows * shard // layout.shards) for shard in range(1, layout.shards)
        ]
    else:
        midpoints, n_bytes = _with_weight_midpoints(
            ranked, document_size(aliases["text"])
        )
        shard_starts = midpoints.groupBy(
            floor(col("centre") * layout.shards / n_bytes)
        ).agg(F.min("rank"))
        shard_bounds = _fill_missing_bounds(shard_starts.collect())
    sharded = ranked.withColumn("shard", _bucketize("rank", shard_bounds))
    return sharded.select(
        *(col(alias).alias(name) for name, alias in aliases.items()),
        "curve",
        (col("rank") - _long_array_literal([0, *shard_bounds])[col("shard")]).alias(
            "slot"
        ),
        "shard",
        # Both are non-decreasing along the curve, so their sum uniquely identifies each (shard, run) pair.
        (col("shard") + col("run")).alias("file"),
    )


def write_shards(docs: DataFrame, path: str, layout: ShardLayout) -> None:
    """Write the ``assign_shards`` output to a new directory, as Parquet files under ``data/shard=<n>`` in slot order.

    ``manifest`` stores each file's row count and min/max statistics per dimension. ``layout.json`` is written last as
    a commit marker, so a directory without it is incomplete.
    """
    spark = docs.sparkSession
    sharded = assign_shards(docs, layout)
    sharded.sortWithinPartitions("shard", "file", "slot").write.partitionBy(
        "shard", "file"
    ).parquet(f"{path}/data")
    min_max_stats = {
        name: struct(
            *(
                agg_fn(_quoted_col(dimension)).alias(dimension)
                for dimension in layout.dimensions
            )
        ).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    }
    by_file = (
        spark.read.schema(sharded.schema)
        .parquet(escape_glob(f"{path}/data"))
        .groupBy("shard", "file")
    )
    by_file.agg(count("*").alias("n_rows"), *min_max_stats.values()).write.parquet(
        f"{path}/manifest"
    )
    Folder(spark, path).create_json(
        "layout.json", vars(layout) | {"schema": sharded.schema.jsonValue()}
    )


def find_matching_files(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Return the manifest rows of files whose min/max statistics overlap the inclusive per-dimension ``ranges``."""
    manifest = spark.read.parquet(escape_glob(f"{path}/manifest"))
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (col("high")[name] >= low) & (col("low")[name] <= high)
        )
    return manifest


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read sharded rows, optionally filtered to the inclusive ``ranges``, pruning files via ``find_matching_files``."""
    schema = StructType.fromJson(Folder(spark, path).read_json("layout.json")["schema"])
    df = spark.read.schema(schema).parquet(escape_glob(f"{path}/data"))
    if ranges:
        # Collects only one id per file, comparable in size to the file listing that every scan already holds.
        file_ids = [
            file_id
            for (file_id,) in find_matching_files(spark, path, ranges)
            .select("file")
            .collect()
        ]
        df = df.filter(col("file").isin(file_ids))
        for name, (low, high) in ranges.items():
            df = df.filter(_quoted_col(name).between(low, high))
    return df


def _compute_cell_bounds(
    df: DataFrame, axes: Sequence[str], bits: int
) -> list[list[Any]]:
    """Return the lower bound of every cell except the first, per axis. Exact ranks make the result deterministic."""
    axis_structs = (
        struct(
            lit(i).alias("axis"),
            *(when(lit(name == axis), col(name)).alias(name) for name in axes),
        )
        for i, axis in enumerate(axes)
    )
    value_counts = materialize(
        df.select(inline(array(*axis_structs))).groupBy("axis", *axes).count(), "values"
    )
    midpoints, total = _with_weight_midpoints(
        _materialize_sorted_runs(
            value_counts.repartitionByRange("axis", *axes), ["axis", *axes]
        ),
        "count",
    )
    # Every axis counts all rows, so each has an equal share of the total. A value is bucketed by its midpoint rank.
    cell = floor(col("centre") * (len(axes) << bits) / total) - shiftleft("axis", bits)
    cell_minimums = (
        midpoints.groupBy("axis", cell.alias("cell"))
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .collect()
    )
    return [
        _fill_missing_bounds(
            [(row.cell, row[axis]) for row in cell_minimums if row[axis] is not None]
        )
        for axis in axes
    ]


def _fill_missing_bounds(bucket_starts: Sequence[tuple[int, Any]]) -> list[Any]:
    """Expand sparse (bucket, lower bound) pairs to a list from bucket 1, backfilling empty buckets from the next."""
    bounds: list[Any] = []
    for bucket, value in sorted(bucket_starts):
        bounds += [value] * (bucket - len(bounds))
    return bounds


def _bucketize(col_name: str, bounds: Sequence[Any]) -> Column:
    """Return the bucket index, i.e. the number of sorted bounds <= the value, by binary search. Null maps to 0."""
    return _binary_search(col(col_name), lit(list(bounds)), len(bounds))


def _binary_search(value: Column, bounds: Column, n_bounds: int) -> Column:
    if not n_bounds:
        return lit(0)
    strides = lit([2**n for n in reversed(range(n_bounds.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )


def _num_sort_partitions(df: DataFrame) -> int:
    return max(
        shuffle_partitions(df.sparkSession),
        math.ceil(estimated_bytes(df) / _SORT_PARTITION_BYTES),
    )


def _range_partition_by_weight(
    df: DataFrame, sort_cols: Sequence[str], weight: Column, num_partitions: int
) -> DataFrame:
    """Range-partition by ``sort_cols`` so each partition's total weight is within one row's weight of the mean.

    Spark's range partitioner balances row counts. The curve clusters the longest texts together, so that would skew
    most bytes into a few partitions. Bounds are found by sorting only keys and weights, collecting one key per range.
    """
    keys = materialize(df.select(*sort_cols, weight.alias("weight")), "keys")
    midpoints, total = _with_weight_midpoints(
        _materialize_sorted_runs(
            keys.repartitionByRange(_num_sort_partitions(keys), *sort_cols), sort_cols
        ),
        "weight",
    )
    sort_key = struct(*sort_cols)
    range_starts = midpoints.groupBy(
        floor(col("centre") * num_partitions / total).alias("range")
    ).agg(F.min(sort_key).alias("key"))
    json_bounds = _fill_missing_bounds(
        range_starts.select("range", to_json("key")).collect()
    )
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"),
        ArrayType(range_starts.schema["key"].dataType),
    )
    return (
        df.withColumn("range", _binary_search(sort_key, bounds, len(json_bounds)))
        .repartitionById(num_partitions, "range")
        .drop("range")
    )


def _materialize_sorted_runs(
    partitioned: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Sort range-partitioned rows and add ``run`` (the partition id) and ``place`` (the row index within it).

    The result is materialized because Spark resamples the range bounds on every evaluation.
    """
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    indexed = partitioned.sortWithinPartitions(*sort_cols).withColumns(
        {"run": spark_partition_id(), "place": row_index}
    )
    return materialize(indexed, "sorted")


def _compute_run_offsets(
    sorted_runs: DataFrame, weight: Column | str
) -> tuple[Column, int]:
    """Return the cumulative weight of the runs before each row's run, and the total. Collects one sum per sort task."""
    run_weights = dict(sorted_runs.groupBy("run").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (run_weights.get(run, 0) for run in range(max(run_weights, default=0) + 1)),
            initial=0,
        )
    )
    return _long_array_literal(offsets)[col("run")], offsets[-1]


def _with_weight_midpoints(
    sorted_runs: DataFrame, weight: Column | str
) -> tuple[DataFrame, int]:
    """Add ``centre``, the cumulative weight of preceding rows plus half the row's own. Also return the total weight."""
    weight = col(weight) if isinstance(weight, str) else weight
    run_offset, total = _compute_run_offsets(sorted_runs, weight)
    running_sum = F.sum(weight).over(Window.partitionBy("run").orderBy("place"))
    return (
        sorted_runs.withColumn("centre", run_offset + running_sum - weight / 2),
        total,
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({'L, '.join(map(str, values))}L)")


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")

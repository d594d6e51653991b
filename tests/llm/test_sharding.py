"""Test the defining properties of the Hilbert curve, and sharding against an in-memory sort."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from episeries.llm.hilbert import hilbert_index
from episeries.llm.sharding import (
    ShardLayout,
    assign_shards,
    find_matching_files,
    read_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_sorted


def curve(dimensions: int, bits: int) -> dict[tuple, int]:
    names = [f"x{axis}" for axis in range(dimensions)]
    points_df = make_df(
        ", ".join(f"{name} int" for name in names),
        product(range(2**bits), repeat=dimensions),
    )
    return {
        row[1:]: row[0]
        for row in collect_sorted(
            points_df.select(hilbert_index(list(map(col, names)), bits), "*")
        )
    }


def random_documents(count: int) -> list[tuple]:
    rng = random.Random(1)
    sources = [*["hot"] * 8, *(f"s{i:02}" for i in range(15)), None]
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(count)]
    return [
        (n, "é" * size, rng.choice("abcd"), rng.choice(sources), size)
        for n, size in enumerate(sizes)
    ]


def assert_contiguous(assignments: list[tuple[int, int]]) -> Counter:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 4), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_adjacent_points_and_subcubes_contiguously(
    dimensions, bits
):
    indexes = curve(dimensions, bits)
    assert list(indexes.values()) == list(range(2 ** (dimensions * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(indexes)
    )
    for level in range(bits):
        cubes = {
            (index >> dimensions * level, *(x >> level for x in point))
            for point, index in indexes.items()
        }
        assert len(cubes) == 2 ** (dimensions * (bits - level))


def test_shards_are_equal_sized_hilbert_ranges_over_quantile_buckets(configure):
    rows = random_documents(1003)
    indexes = curve(3, 3)
    sorted_columns = [
        sorted((row[n] is not None, row[n]) for row in rows) for n in (2, 3, 4)
    ]

    def quantile_bucket(values: list, value: object) -> int:
        key = (value is not None, value)
        return (
            (bisect_left(values, key) + bisect_right(values, key))
            * 8
            // (2 * len(values))
        )

    def collect_assignments() -> list[tuple]:
        return collect_sorted(
            assign_shards(make_documents_df(rows), ShardLayout(16, bits=3)).select(
                "shard", "slot", "curve", "doc_id"
            )
        )

    baseline = collect_assignments()
    assert {row[3]: row[2] for row in baseline} == {
        row[0]: indexes[tuple(map(quantile_bucket, sorted_columns, row[2:]))]
        for row in rows
    }
    assert [row[2] for row in baseline] == sorted(row[2] for row in baseline)
    assert (
        sorted(assert_contiguous([row[:2] for row in baseline]).values())
        == [62] * 5 + [63] * 11
    )
    configure("spark.sql.shuffle.partitions", "7")
    assert collect_assignments() == baseline


def test_balances_shards_by_bytes():
    rows = random_documents(1000)
    shard_bytes = Counter()
    assignments = collect_sorted(
        assign_shards(make_documents_df(rows), ShardLayout(7, law="bytes")).select(
            "shard", "slot", "n_chars"
        )
    )
    assert_contiguous([row[:2] for row in assignments])
    for shard, _, n_chars in assignments:
        shard_bytes[shard] += 2 * n_chars + 1
    max_row_bytes = max(2 * row[4] + 1 for row in rows)
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 7) <= max_row_bytes
        for shard in range(7)
    )


def test_range_filter_on_any_dimension_prunes_files(spark, tmp_path):
    rows = random_documents(4000)
    path = str(tmp_path / "shards [1]")
    write_shards(make_documents_df(rows), path, ShardLayout(64))
    total_files = find_matching_files(spark, path, {}).count()
    for position, name, low, high in (
        (2, "lang", "a", "a"),
        (3, "source", "s12", "s14"),
        (4, "n_chars", 0, 20),
    ):
        assert (
            find_matching_files(spark, path, {name: (low, high)}).count()
            < 0.45 * total_files
        )
        expected = [
            row
            for row in rows
            if row[position] is not None and low <= row[position] <= high
        ]
        assert_rows_equal(
            read_shards(spark, path, {name: (low, high)}).select(
                make_documents_df().columns
            ),
            expected,
        )
    assert read_shards(spark, path, {"lang": ("x", "z")}).isEmpty()
    for file in (tmp_path / "shards [1]" / "data").rglob("*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_identical_rows_are_distributed_across_shards_and_tasks():
    sharded_df = assign_shards(
        make_documents_df([(1, "same", "en", "hot", 4)] * 900), ShardLayout(2)
    )
    assert assert_contiguous(collect_sorted(sharded_df.select("shard", "slot"))) == {
        0: 450,
        1: 450,
    }
    assert (
        max(count for _, count in collect_sorted(sharded_df.groupBy("file").count()))
        < 450
    )


def test_clustered_long_texts_do_not_cause_task_skew(configure):
    configure("spark.sql.shuffle.partitions", "8")
    sizes = [20_000 + i if i % 10 == 0 else i % 50 for i in range(2000)]
    rows = [
        (i % 7 or None, "x" * size, "en", "hot", size) for i, size in enumerate(sizes)
    ]
    # With a single shard, each sort task produces one file.
    file_stats = collect_sorted(
        assign_shards(make_documents_df(rows), ShardLayout(1))
        .groupBy("file")
        .agg(F.sum("n_chars"), F.count("*"))
    )
    assert len(file_stats) == 8 and sum(count for *_, count in file_stats) == len(rows)
    assert max(size for _, size, _ in file_stats) < 1.1 * sum(sizes) / 8


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_edge_case_rows_and_empty_table_round_trip(spark, tmp_path, law):
    edge_case_rows = [
        (i % 3 or None, content, None, None, None)
        for i, content in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    for name, rows in (
        ("odd", [*edge_case_rows, (9, "long " * 400_000, "en", "", -1)]),
        ("empty", []),
    ):
        write_shards(
            with_conflicting_columns(make_documents_df(rows)),
            str(tmp_path / name),
            ShardLayout(16, law=law, also=("a.b", "size")),
        )
        result = read_shards(spark, str(tmp_path / name))
        assert_rows_equal(
            result.drop("curve", "slot", "shard", "file"),
            [(*row, "a.b", "size") for row in rows],
        )
        assert set(
            assert_contiguous(collect_sorted(result.select("shard", "slot")))
        ) <= set(range(16))


def test_rejects_passthrough_column_with_reserved_name():
    with pytest.raises(ValueError, match="Rename the column file"):
        ShardLayout(4, also=("file",))

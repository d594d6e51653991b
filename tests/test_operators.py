"""Example-based tests for the operators, plus accuracy checks of the approximate ones against exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from episeries import Week
from episeries.operators import (
    features,
    merge,
    rollup,
    scaling,
    series,
    splits,
    windows,
)
from episeries.operators.joins import join_lookup
from episeries.operators.ordering import add_row_numbers
from episeries.queries import evaluation, model_inputs, weekly
from episeries.queries.evaluation_sql import SCORED_VALUES
from episeries.queries.model_inputs_sql import SEQUENCE_WINDOWS
from episeries.queries.weekly_sql import NOTIFIED_CASES
from tests.support import (
    assert_rows_equal,
    column,
    day,
    make_df,
    run_sql,
    collect_sorted,
    week,
)


def counts(*values: float | None, kind: str = "bigint", city: int = 1) -> DataFrame:
    return make_df(
        f"city_id bigint, date date, cases {kind}",
        [(city, week(n), value) for n, value in enumerate(values)],
    )


def test_sparse_and_dense_rollups():
    daily_df = make_df(
        "city_id bigint, date date, cases bigint",
        [(1, week(0), 2), (1, day("2024-01-07"), 3), (1, week(2), 4)],
    )
    assert_rows_equal(
        rollup.roll_up(daily_df, ["city_id"], Week.MONDAY_START, ["cases"]),
        [(1, week(0), 5), (1, week(2), 4)],
    )
    dense_df = rollup.roll_up_dense(daily_df, "city_id", Week.SUNDAY_END, ["cases"])
    assert_rows_equal(
        dense_df,
        [
            (1, day("2024-01-07"), 5),
            (1, day("2024-01-14"), 0),
            (1, day("2024-01-21"), 4),
        ],
    )


def test_moving_means_skip_nulls():
    averaged_df = counts(1, None, None, 5).withColumns(
        series.moving_mean_columns("cases", [2], "city_id")
    )
    assert column(averaged_df, "cases_mm2") == [1, 1, None, 5]


def test_fill_missing_forward_fills_infinity_then_replaces_it_with_zero():
    filled_df = series.fill_missing(
        counts(None, 2, math.nan, math.inf, None, kind="double"), "city_id", ["cases"]
    )
    assert column(filled_df, "cases") == [2, 2, 2, 0, 0]


def test_upsert_overwrites_with_null_except_in_keep_known_columns():
    existing_df = make_df("k int, a int, b int", [(1, 5, 5), (2, 6, 6)])
    updates_df = make_df("k int, a int, b int", [(1, None, None), (3, 7, 7)])
    changes = merge.add_change_columns(existing_df, ["k"], 1), merge.add_change_columns(
        updates_df, ["k"], 2, keep_known=["b"]
    )
    assert_rows_equal(
        merge.apply_changes(*changes, ["k"]).select(existing_df.columns),
        [(1, None, 5), (2, 6, 6), (3, 7, 7)],
    )


def test_sliding_windows_are_partitioned_by_place():
    df = (
        counts(1, 2, 3, 4, 5)
        .union(counts(8, 9, 10, city=2))
        .withColumn("features", windows.feature_vector(["cases"]))
    )
    samples_df = windows.build_samples(df, "city_id", "cases", lookback=2, horizon=2)
    assert_rows_equal(
        samples_df.select("origin_date", "x", "y"),
        [(week(1), [[1], [2]], [3, 4]), (week(2), [[2], [3]], [4, 5])],
    )
    assert_rows_equal(
        windows.build_latest_inputs(df, "city_id", 4),
        [(1, week(1), week(4), [[2], [3], [4], [5]])],
    )


@pytest.mark.parametrize(
    ("split", "rows", "expected"),
    [
        (
            lambda: splits.holdout_split(12),
            164,
            [None] * 12 + ["train"] * 80 + ["validation"] * 20 + ["test"] * 52,
        ),
        (
            lambda: splits.tail_split(2, horizon=3),
            19,
            [None] * 2 + ["train"] * 12 + ["validation"] * 3 + [None] * 2,
        ),
        (lambda: splits.tail_split(2), 3, [None, None, "validation"]),
    ],
)
def test_chronological_splits(split, rows, expected):
    assert (
        column(
            series.with_position(counts(*range(rows)), "city_id").withColumn(
                "split", split()
            ),
            "split",
        )
        == expected
    )


def test_scaler_training_rows_end_at_last_training_target():
    indexed_df = series.with_position(counts(*range(19)), "city_id")
    train_df = splits.select_training_rows(
        indexed_df, "city_id", splits.tail_split(2, horizon=3), horizon=3
    )
    assert column(train_df, "cases") == list(range(16))


@pytest.mark.parametrize(
    ("values", "min_max", "z_score"),
    [((1, 3), [[0], [1]], [[-1], [1]]), ((5, 5), [[0], [0]], [[0], [0]])],
)
def test_min_max_and_standard_scalers(spark, tmp_path, values, min_max, z_score):
    df = counts(*values)
    assert (
        column(scaling.fit_range(df, "cases").scaler().apply(df), "features") == min_max
    )
    scaling.fit_standard(df, ["cases"]).save(spark, str(tmp_path))
    assert (
        column(scaling.load_scaler(spark, str(tmp_path)).apply(df), "features")
        == z_score
    )


def test_scaling_raises_for_place_without_scaler():
    scalers = scaling.fit_by_place(counts(1, 2), "city_id", ["cases"])
    with pytest.raises(PySparkException, match="No scaler was saved for the place 2"):
        scalers.apply(counts(1, city=2)).collect()


def test_fixed_origin_keeps_seasonal_features_stable_after_backfill():
    weather_df = make_df("weather_weekly")
    recent_df = counts(1, 2, 3).filter("cases > 1")
    feature_dfs = [
        features.build_features(df, weather_df, origin=week(1))
        for df in (recent_df, counts(1, 2, 3))
    ]
    assert column(feature_dfs[0], "s_sin") == column(feature_dfs[1], "s_sin")[1:]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_without_broadcast_matches_plain_join(spark, configure, how):
    df = spark.range(3000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then null else id end as key"
    )
    lookup_df = spark.range(2000).selectExpr("int(id div 2) as key", "id as value")
    expected = collect_sorted(df.join(lookup_df, "key", how))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_sorted(join_lookup(df, lookup_df, "key", how)) == expected


def test_join_lookup_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 7, id) as key")
    joined_df = join_lookup(
        skewed_df, spark.range(8000).selectExpr("id as key", "id as value"), "key"
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).agg(
        count("value").alias("rows")
    )
    assert max(row.rows for row in partition_sizes.collect()) < 2000


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    numbered_df = add_row_numbers(
        spark.range(1000).selectExpr("id * 37 % 1000 as value"), ["value"]
    )
    assert collect_sorted(numbered_df) == [(value, value + 1) for value in range(1000)]


def test_approx_reporting_coverage_is_close_to_exact_count(spark, medium_dir):
    sql = f"""select coalesce(date_trunc('week', day)::date::varchar, 'all'), count(*), count(distinct code)
              from ({NOTIFIED_CASES}) group by rollup (date_trunc('week', day))"""
    estimated = collect_sorted(weekly.approx_reporting_coverage(spark, medium_dir))
    for (*actual, approx_count), (*expected, exact_count) in zip(
        estimated, sorted(run_sql(sql, medium_dir)[1]), strict=True
    ):
        assert actual == expected
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_forecast_bounds_are_close_to_exact_quantiles(spark, medium_dir):
    residuals = defaultdict(list)
    for _, model, step, predicted, actual in run_sql(SCORED_VALUES, medium_dir)[1]:
        residuals[model, step].append(actual - predicted)
    bounds = collect_sorted(evaluation.approx_forecast_bounds(spark, medium_dir))
    assert {(model, step): n for model, step, n, *_ in bounds} == {
        key: len(values) for key, values in residuals.items()
    }
    for model, step, n, *offsets in bounds:
        sorted_residuals = sorted(residuals[model, step])
        for quantile, offset in zip((0.1, 0.5, 0.9), offsets):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert (
                sorted_residuals[min_rank - 1]
                <= offset
                <= sorted_residuals[max_rank - 1]
            )


def test_random_split_assigns_all_samples_in_expected_proportions(spark, medium_dir):
    assignments = collect_sorted(model_inputs.split_random(spark, medium_dir))
    assert [row[:2] for row in assignments] == sorted(
        run_sql(f"select place, date from ({SEQUENCE_WINDOWS})", medium_dir)[1]
    )
    for year in {date.year for _, date, _ in assignments} | {None}:
        split_sizes = Counter(
            split for _, date, split in assignments if year in (date.year, None)
        )
        for name, fraction in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
            assert abs(
                split_sizes[name] - fraction * split_sizes.total()
            ) <= 2 * math.sqrt(split_sizes.total())

"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from episeries.operators.reports import aggregate_weekly_totals
from episeries.plans.backfill import case_weeks, weather_weeks
from episeries.queries import (
    cleaning,
    evaluation,
    landing,
    model_inputs,
    responses,
    serving,
    weekly,
)
from episeries.sources.case_files import match_headers
from episeries.sources.tables import read_table
from episeries.sources.weather_files import detect_weather_columns


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_query_functions(*modules) -> list:
    functions = [
        function
        for module in modules
        for function in vars(module).values()
        if callable(function)
    ]
    module_functions = [
        function
        for function in functions
        if function.__module__ in {module.__name__ for module in modules}
    ]
    return [
        function
        for function in module_functions
        if function.__doc__ and function.__code__.co_argcount == 2
    ]


@pytest.mark.parametrize(
    "query",
    find_query_functions(cleaning, weekly, responses, landing, evaluation),
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (landing.load_case_files, 0),
        (landing.load_weather_files, 0),
        (responses.flatten_daily_weather, 0),
        (serving.dashboard_kpis, 1),
        (weekly.weekly_by_convention, 1),
        (model_inputs.fill_gaps, 1),
        (model_inputs.training_readiness, 1),
        (model_inputs.horizon_windows, 1),
        (weekly.weekly_dense_weather, 2),
        (responses.pivot_disease_alerts, 2),
    ],
)
def test_hash_shuffle_count(spark, small_dir, query, shuffles):
    assert (
        get_physical_plan(query(spark, small_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_name_normalization_does_not_run_on_raw_rows(spark, small_dir):
    def get_optimized_plan(df: DataFrame) -> str:
        return df._jdf.queryExecution().optimizedPlan().toString()

    for query in (
        weekly.weekly_dense_cases,
        weekly.weekly_dense_weather,
        model_inputs.station_features,
    ):
        assert "java_method" not in get_optimized_plan(query(spark, small_dir))
    for weekly_df in (
        aggregate_weekly_totals(read_table(spark, small_dir, "case_reports")),
        case_weeks(match_headers(landing.inbox_case_files(spark, small_dir))),
        weather_weeks(
            detect_weather_columns(landing.inbox_weather_files(spark, small_dir))
        ),
    ):
        plan_above_explode = get_optimized_plan(weekly_df).partition(
            "posexplode(records"
        )[0]
        plan_below_first_aggregate = plan_above_explode.rpartition("Aggregate")[
            2
        ].partition("+-")[2]
        assert (
            "java_method" in plan_above_explode and "date" in plan_below_first_aggregate
        )
        assert "java_method" not in plan_below_first_aggregate


def test_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "observacao" not in get_physical_plan(
        weekly.weekly_by_convention(spark, small_dir)
    )
    assert "body" not in get_physical_plan(
        responses.pending_alert_requests(spark, small_dir)
    )
    assert "dengue_cases" not in get_physical_plan(
        cleaning.check_constraints(spark, small_dir)
    )
    assert "EqualTo(service,archive)" in get_physical_plan(
        responses.flatten_daily_weather(spark, small_dir)
    )
    assert "StringStartsWith(path,inbox/)" in get_physical_plan(
        landing.classify_files(spark, small_dir)
    )

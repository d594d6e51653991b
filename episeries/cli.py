"""Command-line interface with one subcommand per job. Run ``python -m episeries --help``, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from episeries.learning.recipe import (
    MULTI_HORIZON_CONFIG,
    STATION_CONFIG,
    UNIVARIATE_CONFIG,
    TrainingConfig,
)
from episeries.operators.columns import create_local_df
from episeries.operators.extracts import history_start
from episeries.operators.forecasts import FORECAST_WEEKS
from episeries.operators.indicators import PERIODS
from episeries.plans import (
    backfill,
    ingest,
    multi_horizon,
    publish,
    raw_loads,
    raw_weeks,
    rebuild,
    recover,
    refresh,
    restore,
    retrain,
    station_model,
    store_setup,
    tuning,
    univariate,
)
from episeries.plans.result import JobResult
from episeries.queries.landing import read_landing_files
from episeries.queries.loads import read_store_contents
from episeries.queries.model_inputs import station_features
from episeries.runtime.workspace import materialize
from episeries.session import build_session
from episeries.sources.alert_tree import read_alert_tree
from episeries.sources.csv_files import Dialect
from episeries.sources.header_csv import scan_csv
from episeries.sources.landing import (
    find_case_files,
    find_weather_files,
    read_files_with_origin,
)
from episeries.sources.tables import read_table, stream_table
from episeries.store.migration import migrate
from episeries.store.schemas import CITIES, FACTS, open_table
from episeries.store.table import (
    PARTITION_GRANULARITIES,
    Table,
    open_stored_table,
    read_stored_table,
)
from episeries.store.views import CASES_VIEW, WEATHER_VIEW, open_store
from episeries.streaming import kpis, observations, weekly

ArgumentSpec = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], DataFrame | JobResult | None]

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[ArgumentSpec]]] = {}


def argument(name: str, description: str, **options: Any) -> ArgumentSpec:
    return name, {"help": description, **options}


def register_command(
    name: str, *arguments: ArgumentSpec
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, arguments
        return handler

    return decorator


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


STORE_ARG = argument("store", "folder of the store")
TABLE_ARG = argument("table", "folder of the table to write")
MODEL_ARG = argument("model", "folder of the model")
DATA_DIR_ARG = argument("data_dir", "folder of the input Parquet tables")
PATHS_ARG = argument("paths", "files or folders to read", nargs="+")
START_ARG = argument(
    "--start",
    "drop earlier weeks; five years back by default",
    type=dt.date.fromisoformat,
)
END_ARG = argument("--end", "drop later weeks of weather", type=dt.date.fromisoformat)
SLUGS_ARG = argument("--slugs", "load only these cities", nargs="+")
DELIMITER_ARG = argument(
    "--delimiter",
    "saves a pass over UTF-8 files that are all alike",
    type=Dialect,
    dest="dialect",
)
WEEKS_ARG = argument("--weeks", "weeks to forecast", type=int, default=FORECAST_WEEKS)
TRAINING_ARGS = (
    argument("--epochs", "the most epochs to run", type=int),
    argument("--progress", "folder that keeps finished epochs, to resume from"),
)


@register_command(
    "set-up",
    STORE_ARG,
    argument("--data-dir", "folder of Parquet tables to fill the store from"),
)
def set_up(spark: SparkSession, args: Namespace) -> JobResult:
    """Create the store's tables and populate them, enforcing their constraints."""
    return store_setup.set_up_store(
        spark,
        args.store,
        read_store_contents(spark, args.data_dir) if args.data_dir else {},
    )


@register_command(
    "migrate",
    STORE_ARG,
    argument("name", "table to migrate", choices=FACTS),
    argument("paths", "older data", nargs="*"),
)
def migrate_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a table and any legacy Parquet data to the current schema."""
    return migrate(
        spark, args.paths, f"{args.store}/{args.name}", FACTS[args.name]
    ).read()


@register_command(
    "rebuild",
    TABLE_ARG,
    PATHS_ARG,
    DELIMITER_ARG,
    argument("--date-header", "header of the date column", default="date"),
    argument("--place-header", "header of the place column", default="municipality"),
)
def rebuild_weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the weekly serving table from wide-format case files."""
    return rebuild.rebuild_weekly(
        spark, args.paths, args.table, args.date_header, args.place_header, args.dialect
    )


@register_command("snapshot", TABLE_ARG, PATHS_ARG, WEEKS_ARG, DELIMITER_ARG)
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the weekly serving table and return each place's latest count, trend and forecast."""
    return rebuild.surveillance_snapshot(
        spark, args.paths, args.table, args.weeks, args.dialect
    )


@register_command(
    "scan",
    PATHS_ARG,
    DELIMITER_ARG,
    argument("--columns", "headers of the wanted columns", nargs="+", required=True),
    argument("--date-header", "header of the date column", default="date"),
)
def scan(spark: SparkSession, args: Namespace) -> JobResult:
    """Read the selected columns of every record in large CSV files, regardless of line endings."""
    df, skipped_files = scan_csv(
        spark, args.paths, args.columns, args.date_header, args.dialect
    )
    return JobResult(df, {"skipped_files": skipped_files})


@register_command(
    "scan-alerts",
    argument("root", "folder of geocode=/disease=/year= folders"),
    argument("--geocodes", "read only these places", nargs="+"),
    argument("--diseases", "read only these diseases", nargs="+"),
    argument(
        "--years", "read only these years", type=int, nargs=2, metavar=("FIRST", "LAST")
    ),
)
def scan_alerts(spark: SparkSession, args: Namespace) -> JobResult:
    """Read a partitioned directory of alert files into typed weekly rows."""
    years = args.years and range(args.years[0], args.years[1] + 1)
    df, skipped_files = read_alert_tree(
        spark, args.root, args.geocodes, args.diseases, years
    )
    return JobResult(df, {"skipped_files": skipped_files})


@register_command("resolve-paths", STORE_ARG, PATHS_ARG)
def resolve_paths(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which weather files the given paths resolve to, and which paths are ignored or missing."""
    return backfill.audit_weather_paths(
        args.paths, _read_store_table(spark, args, "cities")
    )


@register_command("backfill-cases", TABLE_ARG, PATHS_ARG)
def backfill_cases(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert case files of any layout. Directories are searched by file name."""
    return backfill.backfill_cases(
        backfill.collect_input_files(spark, args.paths, find_case_files), args.table
    )


@register_command(
    "backfill-weather",
    TABLE_ARG,
    PATHS_ARG,
    argument("--store", "store whose city slugs also name weather files"),
)
def backfill_weather(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert weather files of any layout. Directories are searched by file name."""
    cities = (
        _read_store_table(spark, args, "cities")
        if args.store
        else create_local_df(spark, CITIES.schema)
    )
    files = backfill.collect_input_files(
        spark, args.paths, lambda listing: find_weather_files(listing, cities)
    )
    return backfill.backfill_weather(files, args.table)


@register_command(
    "backfill-features",
    STORE_ARG,
    argument("--cases", "case files or folders", nargs="+", required=True),
    argument("--weather", "weather files or folders", nargs="*", default=[]),
)
def backfill_features(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert case and weather files, skipping missing or unreadable ones, and rebuild the per-place features."""
    cities = _read_store_table(spark, args, "cities")
    weather_files = backfill.collect_input_files(
        spark, args.weather, lambda listing: find_weather_files(listing, cities)
    )
    return backfill.backfill_to_features(
        args.store,
        backfill.collect_input_files(spark, args.cases, find_case_files),
        weather_files,
    )


@register_command(
    "refresh",
    STORE_ARG,
    DATA_DIR_ARG,
    PATHS_ARG,
    START_ARG,
    END_ARG,
    SLUGS_ARG,
    DELIMITER_ARG,
)
def refresh_store(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert daily weather responses and a case extract keyed by municipality code, and return the updated view contents."""
    responses = read_table(spark, args.data_dir, "api_responses")
    end = args.end or args.run_at.date()
    return refresh.refresh_store(
        args.store,
        responses,
        args.paths,
        _resolve_start_date(args),
        end,
        args.slugs,
        args.dialect,
    )


@register_command(
    "weekly-run",
    STORE_ARG,
    DATA_DIR_ARG,
    PATHS_ARG,
    START_ARG,
    DELIMITER_ARG,
    argument("--model", "a saved twelve-week model"),
)
def weekly_run(spark: SparkSession, args: Namespace) -> JobResult:
    """Refresh the store, rebuild its features, and log a forecast for every city, falling back to its latest count."""
    inputs = read_table(spark, args.data_dir, "api_responses"), args.paths
    return refresh.refresh_to_forecasts(
        args.store,
        *inputs,
        args.model,
        args.run_at,
        _resolve_start_date(args),
        args.dialect,
    )


@register_command(
    "ingest-coded", STORE_ARG, PATHS_ARG, START_ARG, SLUGS_ARG, DELIMITER_ARG
)
def ingest_coded(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert a large case extract keyed by municipality code."""
    cities = _read_store_table(spark, args, "cities")
    table_path = f"{args.store}/weekly_cases"
    return ingest.ingest_coded_cases(
        args.paths,
        cities,
        table_path,
        _resolve_start_date(args),
        args.slugs,
        args.dialect,
    )


@register_command(
    "ingest-archive", STORE_ARG, DATA_DIR_ARG, START_ARG, END_ARG, SLUGS_ARG
)
def ingest_archive(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert daily weather responses."""
    responses = read_table(spark, args.data_dir, "api_responses")
    cities = _read_store_table(spark, args, "cities")
    table_path = f"{args.store}/weather_weekly"
    end = args.end or args.run_at.date()
    return ingest.ingest_archive_weather(
        responses, cities, table_path, _resolve_start_date(args), end, args.slugs
    )


@register_command("ingest-epiweeks", STORE_ARG, DATA_DIR_ARG, START_ARG, SLUGS_ARG)
def ingest_epiweeks(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert the epidemiological-week case files referenced by catalog search results."""
    responses = read_table(spark, args.data_dir, "api_responses")
    downloads = read_landing_files(spark, args.data_dir, "downloads")
    cities = _read_store_table(spark, args, "cities")
    table_path = f"{args.store}/epiweek_cases"
    return ingest.ingest_epiweek_cases(
        responses, downloads, cities, table_path, _resolve_start_date(args), args.slugs
    )


@register_command("ingest-alerts", STORE_ARG, DATA_DIR_ARG)
def ingest_alerts(spark: SparkSession, args: Namespace) -> JobResult:
    """Back up the disease alerts and insert their new weeks into the raw cases table."""
    responses = read_table(spark, args.data_dir, "api_responses")
    return raw_loads.ingest_disease_alerts(
        responses, _read_store_table(spark, args, "cities"), args.store, args.run_at
    )


@register_command("restore", STORE_ARG, PATHS_ARG)
def restore_raw_cases(spark: SparkSession, args: Namespace) -> JobResult:
    """Restore timestamped CSV backups into the raw cases table, oldest backup first."""
    return restore.restore_raw_cases(spark, args.store, args.paths)


@register_command(
    "recover",
    STORE_ARG,
    argument("--alerts", "root of a tree of alert files"),
    argument("--backups", "time-stamped CSV backups", nargs="+", default=[]),
)
def recover_case_series(spark: SparkSession, args: Namespace) -> JobResult:
    """Load alert files into the raw cases table, fill gaps from backups, and refresh the weekly aggregates."""
    return recover.recover_case_series(
        spark, args.store, args.run_at, args.alerts, args.backups
    )


@register_command(
    "roll-up",
    STORE_ARG,
    argument(
        "--until",
        "read only rows ingested before this time, in UTC",
        type=_parse_timestamp,
    ),
)
def roll_up_raw_cases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the weekly aggregates of the raw cases table."""
    return raw_weeks.roll_up_raw_cases(spark, args.store, args.until)


@register_command(
    "import-stations",
    TABLE_ARG,
    argument(
        "--export",
        "a file or folder and its source",
        nargs=2,
        metavar=("PATH", "SOURCE"),
        action="append",
        required=True,
    ),
    argument(
        "--keep-missing",
        "store absent readings as null instead of 0",
        action="store_true",
    ),
)
def import_stations(spark: SparkSession, args: Namespace) -> JobResult:
    """Load raw weather station exports into the daily climate table."""
    files = read_files_with_origin(spark, dict(args.export))
    return raw_loads.import_station_exports(
        files, args.table, None if args.keep_missing else 0.0
    )


@register_command(
    "stream",
    argument(
        "feed",
        "what to follow",
        choices=("reports", "notifications", "archives", "polls", "poll-log", "kpis"),
    ),
    STORE_ARG,
    DATA_DIR_ARG,
    argument("--every", "keep running at this interval, such as '5 minutes'"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally process the files added to an input table since the last run."""

    def read_stream(name: str) -> DataFrame:
        return stream_table(spark, args.data_dir, name)

    store = args.store
    trigger_interval = args.every
    cities = _read_store_table(spark, args, "cities")
    match args.feed:
        case "reports":
            queries = [
                weekly.refresh_from_reports(
                    read_stream("case_reports"), f"{store}/live_cases", trigger_interval
                )
            ]
        case "notifications":
            queries = [
                weekly.refresh_from_notifications(
                    read_stream("notifications"),
                    cities,
                    f"{store}/weekly_cases",
                    trigger_interval,
                )
            ]
        case "archives":
            queries = [
                weekly.refresh_from_archives(
                    read_stream("api_responses"),
                    f"{store}/live_weather",
                    trigger_interval,
                )
            ]
        case "polls":
            queries = [
                observations.refresh_daily_weather(
                    read_stream("weather_polls"),
                    cities,
                    f"{store}/raw_weather",
                    trigger_interval,
                )
            ]
        case "poll-log":
            queries = observations.log_observations(
                read_stream("weather_polls"), f"{store}/observations", trigger_interval
            )
        case _:
            queries = [
                kpis.refresh_kpis(
                    read_stream("weekly_cases"), f"{store}/live_kpis", trigger_interval
                )
            ]
    for query in queries:
        query.awaitTermination()


@register_command(
    "features",
    STORE_ARG,
    argument("--origin", "day on which the season starts", type=dt.date.fromisoformat),
)
def build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the wide and compact feature tables."""
    cases = _read_store_table(spark, args, "weekly_cases")
    weather = _read_store_table(spark, args, "weather_weekly")
    publish.store_compact_features(cases, weather, f"{args.store}/features_weekly")
    return publish.store_feature_table(
        cases, weather, f"{args.store}/features_wide", args.origin
    )


@register_command(
    "export",
    STORE_ARG,
    argument("folder", "new folder"),
    argument("--period", "span", choices=PERIODS, default="12m"),
)
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one CSV per city with its cases, temperature and four-week moving average."""
    cases = _read_store_table(spark, args, "weekly_cases")
    weather = _read_store_table(spark, args, "weather_weekly")
    return publish.export_series(cases, weather, args.folder, args.period)


@register_command(
    "train-univariate",
    STORE_ARG,
    MODEL_ARG,
    *TRAINING_ARGS,
    argument(
        "--window",
        "weeks that the model sees",
        type=int,
        default=UNIVARIATE_CONFIG.lookback,
    ),
)
def train_univariate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the univariate next-week model on case counts and evaluate it on each city's final year."""
    cases = _read_store_table(spark, args, "weekly_cases")
    epochs = args.epochs or UNIVARIATE_CONFIG.epochs
    univariate.train(cases, args.model, args.window, epochs, args.progress)
    return univariate.score_test_year(cases, args.model)


@register_command("train-multi-horizon", STORE_ARG, MODEL_ARG, *TRAINING_ARGS)
def train_multi_horizon(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Train the twelve-week model on the wide feature table and return its loss curve."""
    config = _apply_epochs_override(MULTI_HORIZON_CONFIG, args)
    model = multi_horizon.train(
        spark, f"{args.store}/features_wide", args.model, config, args.progress
    )
    return model and model.loss_curve(spark)


@register_command("retrain", STORE_ARG, *TRAINING_ARGS)
def retrain_forecasters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the features, retrain and save the next-week and twelve-week models, and return the run log."""
    return retrain.retrain_forecasters(spark, args.store, args.epochs, args.progress)


@register_command("train-station", DATA_DIR_ARG, MODEL_ARG, *TRAINING_ARGS)
def train_station(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the next-week model on weather station data and return the MSE and MAE for each split."""
    features = materialize(station_features(spark, args.data_dir), "station-features")
    station_model.train(
        features,
        args.model,
        _apply_epochs_override(STATION_CONFIG, args),
        args.progress,
    )
    return (
        station_model.evaluate(features, args.model)
        .select("split", "split_mse", "split_mae")
        .distinct()
    )


@register_command(
    "tune",
    STORE_ARG,
    argument("best", "folder for the best settings"),
    argument("--trials", "settings to try", type=int, default=tuning.TRIALS),
    argument(
        "--thrift",
        "how much to prefer cheap trials; 0 draws evenly",
        type=float,
        default=tuning.THRIFT,
    ),
    *TRAINING_ARGS,
)
def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the next-week model on cases and weather, and save the best hyperparameters."""
    cases = _read_store_table(spark, args, "weekly_cases")
    weather = _read_store_table(spark, args, "weather_weekly")
    epochs = args.epochs or tuning.EPOCHS
    return tuning.tune(
        cases,
        weather,
        args.best,
        args.trials,
        epochs,
        progress_path=args.progress,
        thrift=args.thrift,
    )


@register_command(
    "train-tuned",
    STORE_ARG,
    MODEL_ARG,
    argument("--best", "folder of a finished search"),
    *TRAINING_ARGS,
)
def train_tuned(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the next-week model on cases and weather with the best known hyperparameters."""
    cases = _read_store_table(spark, args, "weekly_cases")
    weather = _read_store_table(spark, args, "weather_weekly")
    hyperparams = (
        tuning.best_settings(spark, args.best) if args.best else tuning.DEFAULT_SETTINGS
    )
    if hyperparams is None:
        raise SystemExit(f"No search has saved settings in {args.best}.")
    tuning.train(
        cases,
        weather,
        args.model,
        _apply_epochs_override(hyperparams.recipe(), args),
        args.progress,
    )
    return tuning.score_validation(cases, weather, args.model)


@register_command(
    "backtest",
    STORE_ARG,
    TABLE_ARG,
    *TRAINING_ARGS,
    argument(
        "--cutoffs",
        "days on which to refit",
        type=dt.date.fromisoformat,
        nargs="+",
        required=True,
    ),
)
def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the next-week model at each cutoff and save its forecast errors over the following year."""
    cases = _read_store_table(spark, args, "weekly_cases")
    return univariate.backtest(
        cases,
        args.cutoffs,
        args.table,
        _apply_epochs_override(UNIVARIATE_CONFIG, args),
        args.progress,
    )


@register_command(
    "forecast",
    STORE_ARG,
    argument("--model", "a twelve-week model; the last count is repeated without one"),
    WEEKS_ARG,
)
def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast every city and record the run in the store's forecast log."""
    log_path = f"{args.store}/forecasts"
    if args.model:
        return multi_horizon.forecast(
            spark, f"{args.store}/features_wide", args.model, log_path, args.run_at
        )
    return publish.log_naive_forecast(
        _read_store_table(spark, args, "weekly_cases"),
        log_path,
        args.run_at,
        args.weeks,
    )


@register_command("roll-forward", STORE_ARG, MODEL_ARG, WEEKS_ARG)
def roll_forward(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast several weeks ahead by applying the univariate next-week model recursively."""
    return univariate.roll_forward(
        _read_store_table(spark, args, "weekly_cases"), args.model, args.weeks
    )


@register_command("score-places", DATA_DIR_ARG, MODEL_ARG)
def score_places(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict next week for every place with the station model."""
    return station_model.score_places(
        station_features(spark, args.data_dir), args.model
    )


@register_command("show", argument("path", "folder of a stored table"))
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a stored table."""
    return read_stored_table(spark, args.path)


@register_command(
    "view",
    STORE_ARG,
    argument("name", "view to read", choices=(CASES_VIEW, WEATHER_VIEW)),
)
def view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read one of the store's compatibility views."""
    return open_store(spark, args.store)[args.name]


@register_command(
    "compact",
    argument("path", "folder of a stored table"),
    argument("--period", "new span", choices=PARTITION_GRANULARITIES),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into a few sorted files, optionally changing its partition granularity."""
    _open_existing_table(spark, args.path).compact(args.period)


@register_command("unused", argument("path", "folder of a stored table"))
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the data directories that a stored table no longer references."""
    print(*_open_existing_table(spark, args.path).unused_folders(), sep="\n")


@register_command(
    "query",
    argument("name", "module and function, such as serving.dashboard_kpis"),
    DATA_DIR_ARG,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    module_name, _, function_name = args.name.partition(".")
    return getattr(import_module(f"episeries.queries.{module_name}"), function_name)(
        spark, args.data_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("episeries").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if isinstance(result, JobResult):
        for name, report in result.reports.items():
            print(name)
            report.show(truncate=80)
        result = result.output
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="episeries", description="Disease surveillance and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        subparser.add_argument(
            "--run-at",
            type=_parse_timestamp,
            help="the time of the run, in UTC; now by default",
        )
        subparser.set_defaults(run=handler, run_at=dt.datetime.now(dt.timezone.utc))
    return parser


def _read_store_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return open_table(spark, args.store, name).read()


def _open_existing_table(spark: SparkSession, path: str) -> Table:
    if table := open_stored_table(spark, path):
        return table
    raise SystemExit(f"There is no stored table at {path}.")


def _resolve_start_date(args: Namespace) -> dt.date:
    return args.start or history_start(args.run_at.date())


def _apply_epochs_override(config: TrainingConfig, args: Namespace) -> TrainingConfig:
    return replace(config, epochs=args.epochs or config.epochs)


if __name__ == "__main__":
    main()

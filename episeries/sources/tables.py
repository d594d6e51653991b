"""Schemas and readers for the Parquet tables in a data directory, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episeries.functions.weeks import Week, with_week_convention

SCHEMAS = {
    # Typed tables written by earlier loads.
    "cities": "id bigint, name string, slug string, ibge_code string, lat double, lon double",
    "data_sources": "id bigint, name string, meta string",
    "weekly_cases": "city_id bigint, date date, cases bigint, total_cases bigint",
    "weather_weekly": "city_id bigint, date date, temp double, prec double, umid double",
    "raw_cases": (
        "city_id bigint, date date, dengue bigint, zika bigint, chik bigint, other bigint, "
        "source_id bigint, ingested_at timestamp"
    ),
    "forecasts": (
        "city_id bigint, run_at timestamp, model_name string, horizon int, start_date date, "
        "yhat array<double>, lower array<double>, upper array<double>, metrics string"
    ),
    # Raw CSV rows, with values still unparsed strings.
    "notifications": (
        "cod_municipio string, dt_notificacao string, quantidade string, observacao string, received_at timestamp"
    ),
    "case_reports": (
        "row_id bigint, file_name string, date string, municipality string, state string, dengue_cases string, "
        "zika_cases string, chikungunya_cases string, febre_amarela_cases string, total_cases string, source string"
    ),
    "station_days": (
        "municipio string, station string, date string, chuva string, pressao_media string, "
        "ponto_orvalho_media string, temp_max string, temp_media string, temp_min string, umi_media string, "
        "umi_min string, vento_rajada_max string, vento_vel_media string"
    ),
    # Raw file contents and API responses.
    "landed_files": "path string, landed_at timestamp, origin string, content binary",
    "api_responses": (
        "response_id bigint, service string, city_id bigint, geocode string, disease string, year int, "
        "fetched_at timestamp, status int, body string"
    ),
    "weather_polls": "poll_id bigint, city string, polled_at timestamp, payload string",
}

_WEEK_CONVENTIONS = {
    "weekly_cases": Week.MONDAY_START,
    "weather_weekly": Week.MONDAY_START,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_week_convention(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)),
        _WEEK_CONVENTIONS.get(name),
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream of its existing and newly arriving files."""
    # The file stream source requires a directory or a glob. Using a glob also supports single-file tables.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )

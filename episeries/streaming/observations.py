"""Streaming queries over polled weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from episeries.functions.dates import to_utc_date
from episeries.functions.names import file_key
from episeries.operators.joins import join_lookup
from episeries.operators.merge import last_per_key
from episeries.runtime.sizing import repartition_by_keys
from episeries.runtime.workspace import cached
from episeries.sources.weather_service import bad_polls, observations, parse_polls
from episeries.store.schemas import POLLED_OBSERVATIONS, RAW_WEATHER
from episeries.store.table import Table
from episeries.streaming.sink import start

LOG_SCHEMA = "poll_id bigint, city string, date timestamp, temp double, rain_1h double, humidity double"
_LOG_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_POLLS_PER_FILE = 5_000_000
_MAX_FOLDER_NAME_LENGTH = 200


def log_observations(
    polls_df: DataFrame, path: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid polls to a CSV log at ``path/log``, partitioned by place, and invalid ones to ``path/rejected``.

    Both are file sinks, which track the files of each micro-batch and so write every poll exactly once.
    """
    parsed_df = parse_polls(polls_df)
    valid_df = observations(parsed_df).withColumn("place", file_key("city"))
    valid_df = valid_df.withColumn(
        "place",
        expr(
            f"if(length(place) between 1 and {_MAX_FOLDER_NAME_LENGTH}, place, md5(city))"
        ),
    )
    # Poll IDs are unique, so splitting each place by ID range bounds the rows per writer for skewed places.
    repartitioned_df = repartition_by_keys(
        valid_df, "place", expr(f"poll_id div {_POLLS_PER_FILE}")
    )
    log_writer = (
        repartitioned_df.writeStream.format("csv")
        .partitionBy("place")
        .options(path=f"{path}/log", **_LOG_CSV_OPTIONS)
    )
    rejected_writer = (
        bad_polls(parsed_df)
        .writeStream.format("parquet")
        .option("path", f"{path}/rejected")
    )
    return [
        start(log_writer, path, "log", trigger_interval),
        start(rejected_writer, path, "rejected", trigger_interval),
    ]


def read_observation_log(spark: SparkSession, path: str) -> DataFrame:
    log_df = spark.read.csv(
        f"{path}/log", f"{LOG_SCHEMA}, place string", multiLine=True, **_LOG_CSV_OPTIONS
    )
    return log_df.drop("place").fillna("", ["city"])


def refresh_daily_weather(
    polls_df: DataFrame,
    cities_df: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily weather per known city and UTC day, keeping the latest poll for each observation timestamp.

    A day has too many possible timestamps for fixed-size state, so observations are stored in a separate table.
    Each micro-batch recomputes the affected days from all their observations, so replays are idempotent.
    """
    spark = polls_df.sparkSession
    city_ids_df = cities_df.selectExpr("slug as city", "id as city_id")
    daily_key = list(RAW_WEATHER.key)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        observations_table = Table(spark, f"{table_path}/moments", POLLED_OBSERVATIONS)
        matched_df = join_lookup(
            batch_df.withColumnRenamed("date", "observed_at"),
            city_ids_df,
            "city",
            "inner",
        )
        with cached(
            POLLED_OBSERVATIONS.conform(
                matched_df.withColumn("date", to_utc_date("observed_at"))
            )
        ) as incoming_df:
            existing_df = observations_table.read_around(incoming_df).join(
                incoming_df.select(daily_key).distinct(), daily_key, "left_semi"
            )
            latest_df = observations_table.upsert(
                last_per_key(
                    existing_df.unionByName(incoming_df),
                    POLLED_OBSERVATIONS.key,
                    ["poll_id"],
                )
            )
        Table(spark, table_path, RAW_WEATHER).upsert(
            _aggregate_daily_weather(latest_df)
        )

    return start(
        observations(parse_polls(polls_df)).writeStream.foreachBatch(process_batch),
        table_path,
        "polls",
        trigger_interval,
    )


def _aggregate_daily_weather(observations_df: DataFrame) -> DataFrame:
    daily_df = observations_df.groupBy("city_id", "date").agg(
        avg("temp").alias("tmed"),
        F.sum("rain_1h").alias("prcp"),
        avg("humidity").alias("umid"),
        count("*").alias("observations"),
    )
    return daily_df.withColumn("ingested_at", current_timestamp())

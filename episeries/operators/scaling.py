"""Feature scalers that are fitted once, persisted and reused at scoring time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    sqrt,
    transform,
    when,
)

from episeries.operators.windows import feature_vector
from episeries.runtime.files import Folder

# Weekly means from a stuck sensor differ by floating-point error, so treat a tiny relative range as constant.
_IS_NON_CONSTANT_SQL = "max(col) - min(col) > 1e-13 * abs(max(col))"

_METADATA_FILE = "scaler.json"


@dataclass(frozen=True)
class Scaler:
    """Per-column ``(value - center) / scale`` scaler shared by all places. ``rows`` is the fitted row count."""

    columns: list[str]
    centers: list[float]
    scales: list[float]
    rows: int

    def vector(self) -> Column:
        """Return the scaled columns as a single array column."""
        params = zip(self.columns, self.centers, self.scales)
        scaled_exprs = (
            f"({name} - double('{center}')) / double('{scale}')"
            for name, center, scale in params
        )
        return expr(f"array({', '.join(scaled_exprs)})")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns as the ``features`` array."""
        return df.withColumn("features", self.vector())

    def window(self, unscaled: Column | str) -> Column:
        """Scale an input window built from unscaled features."""
        centers = lit(self.centers)
        scales = lit(self.scales)
        return transform(
            unscaled,
            lambda row: transform(
                row, lambda value, i: (value - centers[i]) / scales[i]
            ),
        )

    def restore(self, scaled: Column, index: int = 0) -> Column:
        """Inverse-transform a scaled value to the original units of the column at ``index``."""
        return scaled * self.scales[index] + self.centers[index]

    def only(self, columns: Sequence[str]) -> Scaler:
        indices = [self.columns.index(name) for name in columns]
        return Scaler(
            list(columns),
            [self.centers[i] for i in indices],
            [self.scales[i] for i in indices],
            self.rows,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create_json(_METADATA_FILE, asdict(self))


@dataclass(frozen=True)
class PlaceScalers:
    """Per-place z-score scalers. ``statistics`` has one row per place with ``centers`` and ``scales`` arrays."""

    key: str
    columns: list[str]
    statistics: DataFrame

    def apply(self, series_df: DataFrame) -> DataFrame:
        """Add the scaled columns as the ``features`` array. The job fails if a place has no fitted statistics."""
        scaled_sql = ", ".join(
            f"({name} - centers[{i}]) / scales[{i}]"
            for i, name in enumerate(self.columns)
        )
        error_sql = (
            f"raise_error(concat('No scaler was saved for the place ', {self.key}))"
        )
        features_sql = (
            f"if(centers is null, {error_sql}, array({scaled_sql})) as features"
        )
        return series_df.join(self.statistics, self.key, "left").selectExpr(
            *series_df.columns, features_sql
        )

    def by_feature(self) -> DataFrame:
        """Return one row per place and feature, with its ``position``, ``mean`` and ``scale``."""
        exploded_df = self.statistics.select(
            "*", posexplode(lit(self.columns)).alias("index", "feature")
        )
        return exploded_df.selectExpr(
            self.key,
            "feature",
            "index + 1 as position",
            "centers[index] as mean",
            "scales[index] as scale",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.statistics.write.parquet(f"{path}/statistics")
        Folder(spark, path).create_json(
            _METADATA_FILE, {"key": self.key, "columns": self.columns}
        )


def load_scaler(spark: SparkSession, path: str) -> Scaler | PlaceScalers:
    metadata = Folder(spark, path).read_json(_METADATA_FILE)
    if "key" in metadata:
        return PlaceScalers(
            **metadata, statistics=spark.read.parquet(f"{path}/statistics")
        )
    return Scaler(**metadata)


class ValueRange(NamedTuple):
    """A column's minimum and maximum. Both are None if the column has no non-null values."""

    column: str
    low: float | None
    high: float | None
    rows: int

    def scaler(self) -> Scaler:
        """Return a min-max scaler that maps the range to [0, 1]. A constant column maps to 0."""
        return Scaler(
            [self.column],
            [self.low or 0],
            [self.high - self.low if self.high != self.low else 1],
            self.rows,
        )


def fit_range(df: DataFrame, column: str) -> ValueRange:
    return ValueRange(
        column, *df.agg(F.min(column), F.max(column), F.count(column)).first()
    )


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a z-score scaler on all rows, using the population standard deviation."""
    stats = sorted(_column_statistics(df, columns).collect())  # one row per column
    if not stats:
        return Scaler(list(columns), [0.0] * len(columns), [1.0] * len(columns), rows=0)
    _, centers, scales, counts = zip(*stats)
    return Scaler(list(columns), list(centers), list(scales), counts[0])


def fit_weighted(
    df: DataFrame, columns: Sequence[str], weight_cols: Sequence[Column]
) -> list[Scaler]:
    """Fit one z-score scaler per column of frequency weights, in two passes regardless of how many there are."""
    weighted_df = df.select(
        *columns, posexplode(array(*weight_cols)).alias("weighting", "uses")
    ).filter("uses > 0")
    values = weighted_df.select(
        "weighting", "uses", posexplode(feature_vector(columns))
    )
    values = values.withColumn(
        "slot", col("weighting") * len(columns) + col("pos")
    ).groupBy("slot")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("uses") * value) / F.sum("uses")

    num_slots = len(weight_cols) * len(columns)
    centers = [0.0] * num_slots
    scales = [1.0] * num_slots
    counts = [0] * num_slots
    center = when(expr(_IS_NON_CONSTANT_SQL), weighted_mean(col("col"))).otherwise(
        F.min("col")
    )
    for slot, mean, count in values.agg(center, F.sum("uses")).collect():
        centers[slot], counts[slot] = mean, count
    # Center before squaring: subtracting two large sums would lose precision (catastrophic cancellation).
    stddev = sqrt(weighted_mean(F.pow(col("col") - lit(centers)[col("slot")], 2)))
    for slot, scale in values.agg(
        when(expr(_IS_NON_CONSTANT_SQL), stddev).otherwise(1.0)
    ).collect():
        scales[slot] = scale
    slices = (
        slice(start, start + len(columns))
        for start in range(0, num_slots, len(columns))
    )
    return [
        Scaler(list(columns), centers[slc], scales[slc], counts[slc.start])
        for slc in slices
    ]


def fit_by_place(
    series_df: DataFrame, key: str, columns: Sequence[str]
) -> PlaceScalers:
    sorted_stats = expr(
        "sort_array(collect_list(struct(pos, center, scale))) as fitted"
    )
    stats_df = (
        _column_statistics(series_df, columns, key).groupBy(key).agg(sorted_stats)
    )
    return PlaceScalers(
        key,
        list(columns),
        stats_df.selectExpr(key, "fitted.center as centers", "fitted.scale as scales"),
    )


def _column_statistics(
    df: DataFrame, columns: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute the mean and standard deviation per group and column. A constant column gets its value and scale 1."""
    # Unpivot to keep the aggregation narrow. Aggregating dozens of columns is too wide for code generation.
    long_df = df.select(*group_cols, posexplode(feature_vector(columns)))
    return long_df.groupBy(*group_cols, "pos").agg(
        expr(f"if({_IS_NON_CONSTANT_SQL}, avg(col), min(col)) as center"),
        expr(f"if({_IS_NON_CONSTANT_SQL}, stddev_pop(col), 1) as scale"),
        F.count("*").alias("rows"),
    )

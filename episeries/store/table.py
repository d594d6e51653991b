"""A keyed Parquet table with atomic overwrite, upsert and append.

Every write adds a *layer* (a directory) to each time partition it touches. An upsert writes only its batch, as a
*delta* layer, and deltas are merged on read with an aggregation. A partition is compacted once its deltas have as many
rows as its base or become too numerous, which keeps write amplification low even when updates are scattered.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, trunc
from pyspark.sql.types import StructType, TimestampType

from episeries.functions.dates import to_utc_date
from episeries.functions.weeks import (
    Week,
    WeekMismatchError,
    require_same_week_convention,
    get_week_convention,
    with_week_convention,
)
from episeries.operators.columns import conform, create_local_df, union_all
from episeries.operators.merge import (
    CHANGE_COLUMNS,
    apply_changes,
    add_change_columns,
    compact_changes,
)
from episeries.runtime.files import Folder, escape_glob
from episeries.runtime.sizing import (
    exceeds_broadcast_rows,
    rebalance_by_keys,
    hint_merge_join_if_large,
)
from episeries.store.versions import VersionLog, new_data_folder

# Dates outside this range are typos. They go into the first or last partition instead of each creating a new one.
_FIRST_DAY = dt.date(1990, 1, 1)
_LAST_DAY = dt.date(2099, 12, 31)

PARTITION_GRANULARITIES = ("year", "quarter", "month", "week")
MAX_DELTA_LAYERS = 8

# Callbacks invoked with the table after each commit.
POST_WRITE_HOOKS: list[Callable[[Table], None]] = []


@dataclass(frozen=True)
class TableSpec:
    """The schema, partitioning and constraints of a table.

    Attributes:
        schema: The schema as a DDL string.
        key: The primary key columns.
        partition_by: The date or timestamp key column to partition by. Use None for a table
            that is small or only ever overwritten.
        period: The partition granularity for a new table, one of ``PARTITION_GRANULARITIES``.
        week: The week convention of a weekly table.
        not_null: Non-key columns that must not be null.
        unique: An alternate key column.
        foreign_keys: Maps a column to the table whose ``id`` it references.
        generated: Maps a generated column to its SQL expression.
        stand_ins: Maps a column to the fallback column that fills it in rows written before it existed.
    """

    schema: str
    key: tuple[str, ...]
    partition_by: str | None = "date"
    period: str = "year"
    week: Week | None = None
    not_null: tuple[str, ...] = ()
    unique: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to this table's schema. Only the key columns are required."""
        df = conform(df, self.struct(), self.key, self.stand_ins)
        return (
            df.withColumns({name: expr(sql) for name, sql in self.generated.items()})
            if self.generated
            else df
        )


class Layer(NamedTuple):
    """The rows one write added to a partition, none newer than ``version``. Base layers never share a key."""

    folder: str
    period: str = ""
    rows: int = 0
    version: int = 0
    is_delta: bool = False


class Table:
    """A snapshot of the table at ``path`` when it was opened, plus any writes made through this instance.

    Assumes a single writer at a time: a write based on a stale version is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._versions = VersionLog(spark, self.path)
        self._open(*self._versions.latest())
        if self._stored_as.week != spec.week:
            raise WeekMismatchError(
                f"{path} is dated by {self._stored_as.week}, not by {spec.week}."
            )

    @property
    def mark(self) -> Any:
        """The most recent commit marker set by a write, such as the ID of the micro-batch it applied."""
        return self._record.get("mark")

    @property
    def position(self) -> list:
        """The current history ID and version. Each overwrite starts a new history."""
        return [self._record.get("history"), self.version]

    def ensure(self) -> Table:
        """Create the table if it does not exist, or rewrite it if its stored schema or layout is outdated."""
        if not self.version:
            self._publish([])
        elif not self._is_current():
            if dropped_columns := set(self._stored_as.struct().names) - set(
                self.spec.struct().names
            ):
                raise ValueError(
                    f"Migrating {self.path} would drop its columns {', '.join(sorted(dropped_columns))}."
                )
            self.replace(self.read())
        return self

    def read(self) -> DataFrame:
        return self._shown(self._merged(self._layers))

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read only the partitions that ``batch_df`` touches. Dates are clamped, so there are few to collect."""
        periods = {
            period
            for (period,) in batch_df.select(self._period(batch_df))
            .distinct()
            .collect()
        }
        return self._shown(self._merged(self.ensure()._of_periods(periods)))

    def keys_written_since(self, position: Sequence) -> DataFrame | None:
        """Return the keys committed after ``position``, or None if the table has been overwritten since."""
        history, version = position
        if not history or history != self.position[0]:
            return None
        newer_df = self._scan(
            [layer for layer in self._layers if layer.version > version]
        )
        return newer_df.filter(col("_version") > version).select(*self.spec.key)

    def replace(self, df: DataFrame, mark: Any = None) -> Table:
        """Overwrite the table with ``df``."""
        self._publish(self._write(self._changes(df)), mark, history=uuid.uuid4().hex)
        return self

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them as stored."""
        return self._add(self._write(self.ensure()._changes(df)))

    def insert_absent(self, batch_df: DataFrame) -> DataFrame:
        """Insert and return rows with new keys, leaving existing rows unchanged. Expects one row per key."""
        staged_layers = self._write(self.ensure()._changes(batch_df))
        if existing_layers := self._of_periods(
            {layer.period for layer in staged_layers}
        ):
            existing_df = hint_merge_join_if_large(
                self._scan(existing_layers),
                sum(layer.rows for layer in existing_layers),
            )
            staged_layers = self._write(
                self._scan(staged_layers).join(
                    existing_df, list(self.spec.key), "left_anti"
                )
            )
        return self._add(staged_layers)

    def upsert(
        self, batch_df: DataFrame, keep_known: Sequence[str] = (), mark: Any = None
    ) -> DataFrame:
        """Upsert a batch with one row per key, and return that batch with its lineage truncated.

        Columns missing from the batch keep their stored values, as do ``keep_known`` columns where the batch is null.
        ``mark`` is committed atomically with the rows.
        """
        batch_columns = set(batch_df.columns)
        existing_periods = {layer.period for layer in self.ensure()._layers}
        missing_columns = [
            name
            for name in self.spec.struct().names
            if not {name, self.spec.stand_ins.get(name)} & batch_columns
        ]
        new_layers = self._write(
            self._changes(batch_df, [*keep_known, *missing_columns]),
            over=existing_periods,
        )
        layers = [*self._layers, *new_layers]
        to_compact = [
            layer
            for new_layer in new_layers
            for layer in _select_layers_to_compact(
                [layer for layer in layers if layer.period == new_layer.period]
            )
        ]
        if to_compact:
            layers = [layer for layer in layers if layer not in to_compact]
            layers += self._write(
                compact_changes(self._scan(to_compact), self.spec.key),
                {layer.period for layer in layers},
            )
        if new_layers or mark not in (None, self.mark):
            self._publish(layers, mark)
        return self._shown(self._scan(new_layers))

    def compact(self, period: str | None = None) -> Table:
        """Compact all layers into a few files sorted by key, and return a new ``Table`` instance.

        Pass ``period`` to change the partition granularity.
        """
        if period not in (None, *PARTITION_GRANULARITIES):
            raise ValueError(
                f"The period must be one of {', '.join(PARTITION_GRANULARITIES)}, not {period}."
            )
        table = Table(self.spark, self.path, self.spec).ensure()
        merged_df, table._span = table._merged(table._layers), period or table._span
        table._publish(
            table._write(
                merged_df.repartitionByRange(table._period(merged_df), *self.spec.key),
                arranged=True,
            )
        )
        return table

    def unused_folders(self) -> list[str]:
        """List data directories left by old versions and incomplete writes. Safe to delete while the store is idle."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        active_paths = {f"{self.path}/{layer.folder}" for layer in self._layers}
        write_dirs = (
            Folder(self.spark, data_dir.path_of(name)) for name in data_dir.names()
        )
        return [
            path
            for write_dir in write_dirs
            for path in map(write_dir.path_of, write_dir.names())
            if path not in active_paths
        ]

    def _open(self, version: int, metadata: Mapping[str, Any]) -> None:
        self.version, self._record, self._stored_as = (
            version,
            metadata,
            _spec_from_metadata(metadata) if version else self.spec,
        )
        self._layers = [
            *(Layer(*layer) for layer in metadata.get("layers", ())),
            *map(Layer, metadata.get("folders", ())),
        ]
        self._span = self._stored_as.period

    def _add(self, layers: list[Layer]) -> DataFrame:
        if layers:
            self._publish([*self._layers, *layers])
        return self._shown(self._scan(layers))

    def _is_current(self) -> bool:
        matches_spec = (self._stored_as.schema, self._stored_as.partition_by) == (
            self.spec.schema,
            self.spec.partition_by,
        )
        return matches_spec and "folders" not in self._record

    def _of_periods(self, periods: Collection[str]) -> list[Layer]:
        return [layer for layer in self._layers if layer.period in periods]

    def _period(self, df: DataFrame) -> Column:
        if not (column := self.spec.partition_by):
            return lit("all")
        date_col = (
            to_utc_date(column)
            if df.schema[column].dataType == TimestampType()
            else column
        )
        return trunc(
            least(greatest(date_col, lit(_FIRST_DAY)), lit(_LAST_DAY)), self._span
        ).cast("string")

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        schema = f"{self._stored_as.schema}, {CHANGE_COLUMNS}"
        if not (
            paths := [escape_glob(f"{self.path}/{layer.folder}") for layer in layers]
        ):
            return create_local_df(self.spark, schema)
        # The legacy (pre-layer) layout recorded which cells of each directory had been superseded by later writes.
        replaced_cells = self._record.get("replaced", {})
        if superseded_ids := [
            int(folder.split("/")[1][-15:], 16) + cell
            for folder in replaced_cells
            for cell in replaced_cells[folder]
        ]:
            legacy_df = self.spark.read.schema(
                f"{schema}, _cell int, _write bigint"
            ).parquet(*paths)
            return legacy_df.filter(~expr("_write + _cell").isin(superseded_ids))
        return self.spark.read.schema(schema).parquet(*paths)

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        if not (deltas := [layer for layer in layers if layer.is_delta]):
            return self._scan(layers)
        base_layers = [
            layer
            for layer in self._of_periods({delta.period for delta in deltas})
            if not layer.is_delta
        ]
        if exceeds_broadcast_rows(sum(delta.rows for delta in deltas)):
            merged_df = compact_changes(
                self._scan([*base_layers, *deltas]), self.spec.key
            )
        else:
            merged_df = apply_changes(
                self._scan(base_layers), self._scan(deltas), self.spec.key
            )
        unchanged_layers = sorted({*layers} - {*base_layers, *deltas})
        return (
            union_all([merged_df, self._scan(unchanged_layers)])
            if unchanged_layers
            else merged_df
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        is_conformed = self._is_current() and not self.spec.generated
        return with_week_convention(
            df.drop("_version", "_kept") if is_conformed else self.spec.conform(df),
            self.spec.week,
        )

    def _changes(self, df: DataFrame, keep_known: Sequence[str] = ()) -> DataFrame:
        require_same_week_convention(get_week_convention(df), self.spec.week)
        return add_change_columns(
            self.spec.conform(df), self.spec.key, self.version + 1, keep_known
        )

    def _write(
        self, df: DataFrame, over: Collection[str] = (), arranged: bool = False
    ) -> list[Layer]:
        """Stage changes as new layers, marking those in the ``over`` partitions as deltas.

        The layers are not visible until committed. If ``arranged`` is true, ``df`` keeps its Spark partitioning.
        """
        folder = new_data_folder()
        output_df = df.withColumn("period", self._period(df))
        output_df = (
            output_df
            if arranged
            else rebalance_by_keys(output_df, "period", self.spec.key[0])
        )
        output_df.sortWithinPartitions("period", *self.spec.key).write.partitionBy(
            "period"
        ).parquet(f"{self.path}/{folder}")
        written_df = self.spark.read.schema("_version int, period string").parquet(
            escape_glob(f"{self.path}/{folder}")
        )
        row_counts = written_df.groupBy("period").count().collect()
        return [
            Layer(
                f"{folder}/period={period}", period, n, self.version + 1, period in over
            )
            for period, n in row_counts
        ]

    def _publish(
        self, layers: Sequence[Layer], mark: Any = None, history: str | None = None
    ) -> None:
        metadata = {
            name: getattr(self.spec, name)
            for name in ("schema", "key", "partition_by", "generated")
        } | {
            "period": self._span,
            "week": self.spec.week and self.spec.week.value,
            "mark": self.mark if mark is None else mark,
            "history": history or self.position[0] or uuid.uuid4().hex,
            "layers": layers,
        }
        self._versions.publish(metadata, after=self.version)
        self._open(self.version + 1, metadata)
        for hook in POST_WRITE_HOOKS:
            hook(self)


def open_stored_table(spark: SparkSession, path: str) -> Table | None:
    """Open the table at ``path`` with its stored schema and key, or return None if it does not exist."""
    version, metadata = VersionLog(spark, path).latest()
    return Table(spark, path, _spec_from_metadata(metadata)) if version else None


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, falling back to plain Parquet if it has no committed version."""
    table = open_stored_table(spark, path)
    return table.read() if table else spark.read.parquet(path)


def _spec_from_metadata(metadata: Mapping[str, Any]) -> TableSpec:
    layout = (
        metadata["partition_by"],
        metadata["period"],
        metadata["week"] and Week(metadata["week"]),
    )
    return TableSpec(
        metadata["schema"],
        tuple(metadata["key"]),
        *layout,
        generated=metadata.get("generated", {}),
    )


def _select_layers_to_compact(layers: list[Layer]) -> list[Layer]:
    """Select which of a partition's layers to compact.

    Select all layers if the deltas hold at least half the rows. Otherwise, if there are too many deltas, select
    those starting at the first that is no larger than all later ones combined, defaulting to the last two.
    """
    deltas = [layer for layer in layers if layer.is_delta]
    sizes = [delta.rows for delta in deltas]
    if 2 * sum(sizes) >= sum(layer.rows for layer in layers):
        return layers
    start_indices = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return deltas[next(start_indices, -2) :] if len(deltas) > MAX_DELTA_LAYERS else []

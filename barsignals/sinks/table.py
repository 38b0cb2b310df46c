"""Parquet tables with atomic, snapshot-based commits.

Parquet has no transactions, and an overwrite deletes the old data before the new data is durable. Each write
therefore goes to a new directory and is committed by publishing a versioned manifest of the active directories.
Output from a job that fails before committing is invisible to readers. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsignals import runtime
from barsignals.files import StorageDirectory
from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.names import sanitize_filename_expr, sanitize_filename
from barsignals.functions.times import period_start
from barsignals.operators.folding import (
    TEXT_COLUMNS,
    pack_text_columns,
    unpack_text_columns,
)
from barsignals.schema import SERIES_KEYS, TIME_COLUMN

MAX_FOLDERS_PER_PART = 16

_SNAPSHOT_DIR = "_published"
_WRITE_DIR_PREFIX = "write-"
_UNDATED_PARTITION = "undated"
# Name collisions are harmless: the markets share partitions, but every row retains its market column.
_MAX_MARKET_LENGTH = 100
# Files that average fewer rows than this are compacted when their partition is rewritten.
_MIN_ROWS_PER_FILE = 2000


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme: each partition holds one market, one of ``buckets`` symbol hash buckets and one ``span``.

    The span is 'day', 'week', 'month', 'quarter' or 'year'. A partition is the smallest unit of rewrite and has
    at least one file, so choose both settings for the table's expected size.
    """

    span: str = "year"
    buckets: int = 4


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its data directories, schema, `Layout`, and writer metadata (``notes``)."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    layout: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class Published:
    """A directory of writes in which only the data referenced by the latest published `Snapshot` is visible."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = StorageDirectory(spark, path)
        self._known: Snapshot | None = None

    @property
    def current(self) -> Snapshot:
        """The latest snapshot, or an empty version 0 if nothing has been published."""
        if self._known is None or self.folder.exists(
            _get_snapshot_path(self._known.version + 1)
        ):
            names = self.folder.names(_SNAPSHOT_DIR)
            self._known = Snapshot(
                **(
                    json.loads(self.folder.read_text(f"{_SNAPSHOT_DIR}/{names[-1]}"))
                    if names
                    else {}
                )
            )
        return self._known

    @property
    def exists(self) -> bool:
        return self.current.version > 0

    def publish(self, snapshot: Snapshot) -> None:
        """Commit ``snapshot`` as the current version. Fails if another snapshot was published since it was prepared."""
        self.folder.create_text(
            _get_snapshot_path(snapshot.version), json.dumps(asdict(snapshot))
        )
        self._known = snapshot

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories for a retention job to delete while no reader or writer is active."""
        referenced = set(self.current.folders)
        active_write_dirs = {folder.partition("/")[0] for folder in referenced}
        unreferenced = [
            name
            for name in self.folder.names()
            if name.startswith(_WRITE_DIR_PREFIX) and name not in active_write_dirs
        ]
        for write_dir in sorted(active_write_dirs - referenced):
            unreferenced += [
                f"{write_dir}/{partition}"
                for partition in self.folder.names(write_dir)
                if f"{write_dir}/{partition}" not in referenced
            ]
        return [self.folder / name for name in unreferenced]

    def _existing(self) -> Snapshot:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self.current

    def _new_write(self) -> str:
        return (
            f"{_WRITE_DIR_PREFIX}{self.current.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        )


class SnapshotTable(Published):
    """A table partitioned by market, symbol bucket and the ``time`` column, or unpartitioned if ``time`` is None.

    Partitions can be read and overwritten independently. The ``layout`` is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str | None = TIME_COLUMN,
        layout: Layout = Layout(),
    ) -> None:
        super().__init__(spark, path)
        self.time = time
        self._layout = layout

    @property
    def layout(self) -> Layout:
        return Layout(**self.current.layout) if self.current.layout else self._layout

    @property
    def part(self) -> str:
        """The SQL expression for a row's partition name."""
        return f"concat_ws('.', {self._bucket}, coalesce({self._start_of(self.time)}, '{_UNDATED_PARTITION}'))"

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return {
            row.part
            for row in df.selectExpr(f"{self.part} AS part").distinct().collect()
        }

    def read(
        self,
        partitions: Collection[str] | None = None,
        market: str | None = None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``partitions``, ``market`` and ``since``, with partition pruning."""
        start_dates = (
            part_name(folder).rpartition(".")[2] for folder in self._existing().folders
        )
        min_start_date = (
            ""
            if since is None
            else max(
                (day for day in start_dates if day <= since.date().isoformat()),
                default="",
            )
        )
        prefix = (
            ""
            if market is None
            else f"{sanitize_filename(market)[:_MAX_MARKET_LENGTH]}."
        )

        def should_read(partition: str) -> bool:
            return (
                partition.startswith(prefix)
                and partition.rpartition(".")[2] >= min_start_date
                and (partitions is None or partition in partitions)
            )

        return self.narrowed(self._read_parts(should_read), market, since)

    def read_from(self, start_times_df: DataFrame) -> DataFrame:
        """Read each series in ``start_times_df`` from its ``since`` time onward, or in full if that is null.

        Pruning is per bucket, so extra rows may be returned, but an early start only widens the scan of its own bucket.
        """
        bucketed_df = start_times_df.selectExpr(
            f"{self._bucket} AS bucket",
            f"coalesce({self._start_of('since')}, '') AS start",
        )
        min_start_by_bucket = dict(
            aggregate(bucketed_df.groupBy("bucket"), first="min(start)").collect()
        )

        def should_read(partition: str) -> bool:
            bucket, _, start_date = partition.rpartition(".")
            return (
                bucket in min_start_by_bucket
                and start_date >= min_start_by_bucket[bucket]
            )

        return self._read_parts(should_read)

    def narrowed(
        self, df: DataFrame, market: str | None, since: datetime | None
    ) -> DataFrame:
        df = df if market is None else df.where(f"market = {literal(market)}")
        return df if since is None else df.where(f"{self.time} >= {literal(since)}")

    def read_snapshot(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot, whether or not it has been published."""
        schema = StructType.fromJson(snapshot.schema)
        if not snapshot.folders:
            return runtime.create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self.folder / name for name in snapshot.folders)
        )

    def fragmented_parts(self) -> set[str]:
        """Return the partitions that appends have spread over enough directories to need compaction."""
        folder_counts = Counter(map(part_name, self.current.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_PART
        }

    def prepare(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        unchanged_df: DataFrame | None = None,
        **notes: Any,
    ) -> Snapshot:
        """Stage ``df`` as an unpublished snapshot, overwriting the ``replacing`` partitions (all if None) and appending to others.

        ``unchanged_df`` holds additional rows to write that were read from this table, so are already clustered by partition.
        """
        if unchanged_df is not None and (
            self.time is None or _has_small_files(unchanged_df)
        ):
            df = df.unionByName(unchanged_df)
            unchanged_df = None
        base_snapshot = self.current
        write_dir = self._new_write()
        if self.time is None:
            df.write.parquet(self.folder / write_dir)
            new_folders = [write_dir]
        else:
            self._arranged(df, unchanged_df).write.partitionBy("part").parquet(
                self.folder / write_dir
            )
            new_folders = [
                f"{write_dir}/{name}" for name in self.folder.names(write_dir)
            ]
        retained_folders = (
            []
            if replacing is None
            else [
                name
                for name in base_snapshot.folders
                if part_name(name) not in replacing
            ]
        )
        schema = df.schema.jsonValue()
        layout = asdict(self.layout)
        return Snapshot(
            base_snapshot.version + 1,
            retained_folders + new_folders,
            schema,
            layout,
            base_snapshot.notes | notes,
        )

    def overwrite(
        self, df: DataFrame, replacing: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only the ``replacing`` partitions, and return the updated table."""
        self.publish(self.prepare(df, replacing))
        return self.read()

    def replace_series(self, df: DataFrame) -> DataFrame:
        """Overwrite the series present in ``df`` in an unpartitioned table, and return the newly written rows."""
        pending_snapshot = self.prepare(df)
        written_df = self.read_snapshot(pending_snapshot)
        other_series_folders = []
        if self.exists:
            other_series_folders = self.prepare(
                self.read().join(written_df, list(SERIES_KEYS), "left_anti")
            ).folders
        self.publish(
            replace(
                pending_snapshot,
                folders=pending_snapshot.folders + other_series_folders,
            )
        )
        return written_df

    @property
    def _bucket(self) -> str:
        market = f"coalesce(left({sanitize_filename_expr('market')}, {_MAX_MARKET_LENGTH}), '')"
        return (
            f"concat_ws('.', {market}, pmod(xxhash64(symbol), {self.layout.buckets}))"
        )

    def _start_of(self, time: str) -> str:
        return f"string({period_start(time, self.layout.span)})"

    def _read_parts(self, should_read: Callable[[str], bool]) -> DataFrame:
        snapshot = self._existing()
        folders = [
            folder for folder in snapshot.folders if should_read(part_name(folder))
        ]
        return self.read_snapshot(replace(snapshot, folders=folders))

    def _arranged(self, df: DataFrame, unchanged_df: DataFrame | None) -> DataFrame:
        """Cluster rows by table partition into evenly sized tasks, and sort them to enable data skipping on symbol.

        Rebalancing splits only partitions that exceed the advisory size, so each of the others becomes one file.
        Small inputs are repartitioned instead, because rebalancing would leave one task to write all their files.
        """
        has_text_columns = {(name, "string") for name in TEXT_COLUMNS} <= set(df.dtypes)

        def with_partition_column(input_df: DataFrame) -> DataFrame:
            return (
                pack_text_columns(input_df) if has_text_columns else input_df
            ).selectExpr("*", f"{self.part} AS part")

        if runtime.is_small(df):
            clustered_df = with_partition_column(df).repartition(
                runtime.get_shuffle_partitions(self.spark), "part"
            )
        else:
            clustered_df = with_partition_column(df).hint("rebalance", "part")
        if unchanged_df is not None:
            clustered_df = clustered_df.unionByName(with_partition_column(unchanged_df))
        sorted_df = clustered_df.sortWithinPartitions("part", "symbol", self.time)
        return (
            unpack_text_columns(sorted_df, (*df.columns, "part"))
            if has_text_columns
            else sorted_df
        )


def part_name(folder: str) -> str:
    """Extract the partition name (market, bucket and start date) from a folder path, e.g. ``market_etf.2.2024-01-01``."""
    return folder.partition("/part=")[2]


def _has_small_files(df: DataFrame) -> bool:
    return runtime.estimate_input_rows(df) < _MIN_ROWS_PER_FILE * len(df.inputFiles())


def _get_snapshot_path(version: int) -> str:
    return f"{_SNAPSHOT_DIR}/{version:012d}.json"

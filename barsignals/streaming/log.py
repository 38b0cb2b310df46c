"""Append-only change log tables for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.times import period_start
from barsignals.operators.versions import latest_per_key
from barsignals.schema import SERIES_KEYS
from barsignals.sinks.table import SnapshotTable, part_name

BATCH_ID_COLUMN = "batch_id"


class StoredBatch(NamedTuple):
    """The stored rows of one micro-batch and the table partitions they were written to."""

    rows: DataFrame
    parts: frozenset[str]


class ChangeLog:
    """A merge-on-read log: each micro-batch is appended once, and readers see the highest version per key.

    A batch writes only its own changes, regardless of table size. Without ``keys``, rows are not
    deduplicated. ``version`` defaults to the batch ID column.
    """

    def __init__(
        self,
        table: SnapshotTable,
        keys: Sequence[str] = (),
        version: str = BATCH_ID_COLUMN,
    ) -> None:
        self.table = table
        self.keys = tuple(keys)
        self.version = version

    def record(self, df: DataFrame, batch_id: int) -> StoredBatch:
        """Append a batch idempotently. The batch ID is committed with the rows, so a replay appends nothing."""
        last_batch_id = self.table.current.notes.get(BATCH_ID_COLUMN)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.table.folder.path} is at batch {last_batch_id}, but the stream's progress at {batch_id}"
            )
        if batch_id != last_batch_id:
            self._compact()
            folder_count = len(self.table.current.folders)
            pending = self.table.prepare(
                df.selectExpr("*", f"{batch_id}L AS {BATCH_ID_COLUMN}"), replacing=()
            )
            self.table.publish(
                replace(
                    pending,
                    notes={
                        BATCH_ID_COLUMN: batch_id,
                        "folders": pending.folders[folder_count:],
                    },
                )
            )
        snapshot = self.table.current
        batch_folders = snapshot.notes["folders"]
        return StoredBatch(
            self.table.read_snapshot(replace(snapshot, folders=batch_folders)),
            frozenset(map(part_name, batch_folders)),
        )

    def versions(self, scope_df: DataFrame | None = None) -> DataFrame:
        """Return the stored rows with their batch ID, including superseded versions.

        If ``scope_df`` is given, the result contains at least the rows in that scope.
        """
        return self.table.read() if scope_df is None else self.table.read_from(scope_df)

    def around(self, stored_batch: StoredBatch, period: str = "day") -> DataFrame:
        """Return a superset of the `versions` that share a series and calendar ``period`` with the batch's rows.

        If the batch affects few (series, period) pairs, the others are filtered out before any shuffle.
        """
        versions_df = self.table.read(stored_batch.parts)
        if runtime.is_small(versions_df, jobs=3):
            return versions_df
        period_expr = f"{period_start(self.table.time, period)} AS _period"
        affected_keys_df = stored_batch.rows.selectExpr(
            *SERIES_KEYS, period_expr
        ).distinct()
        collected_keys = runtime.collect_if_small(affected_keys_df)
        if collected_keys is None:
            return versions_df
        broadcast_keys_df = runtime.broadcast_collected(
            collected_keys, affected_keys_df
        )
        return (
            versions_df.selectExpr("*", period_expr)
            .join(broadcast_keys_df, affected_keys_df.columns, "left_semi")
            .select(versions_df.columns)
        )

    def resolve(self, versions: DataFrame, **aggregations: str) -> DataFrame:
        """Return the latest row per key in ``versions``, with ``aggregations`` computed over all of the key's versions."""
        return self._newest(versions, **aggregations).drop(BATCH_ID_COLUMN)

    def current(self) -> DataFrame:
        return self.resolve(self.versions())

    def _newest(self, versions: DataFrame, **aggregations: str) -> DataFrame:
        return (
            latest_per_key(versions, self.keys, self.version, **aggregations)
            if self.keys
            else versions
        )

    def _compact(self) -> None:
        if partitions := self.table.fragmented_parts():
            self.table.overwrite(self._newest(self.table.read(partitions)), partitions)

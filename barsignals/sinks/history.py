"""Signal history stored as a Parquet table that supports upserts keyed on market, symbol and time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.functions.expressions import aggregate, case_when
from barsignals.operators import merging
from barsignals.operators.cleaning import (
    HAS_KEY,
    KEY_REJECT_RULES,
    conform_to_result_schema,
    stored_results,
)
from barsignals.operators.folding import pack_text_columns, unpack_text_columns
from barsignals.operators.selection import build_symbol_filter
from barsignals.operators.sieve import KeyBloomFilter
from barsignals.operators.versions import latest_per_key
from barsignals.schema import HISTORY_SCHEMA, KEY_COLUMNS, RESULT_COLUMNS
from barsignals.sinks.table import Layout, Snapshot, SnapshotTable

_MAX_ID_BUCKETS = 1 << 16


class _RowDistribution(NamedTuple):
    """Row counts per table partition and per id bucket."""

    parts: dict[str, int]
    buckets: dict[int, int]

    @property
    def size(self) -> int:
        return sum(self.parts.values())


class SignalHistory:
    """A table of results with a stable surrogate ``id``. Merges are atomic and never delete rows.

    ``imported`` holds external rows that seed the table. The first merge copies them
    as part of its own write, and they are ignored once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        imported: DataFrame | None = None,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.table = SnapshotTable(spark, path, layout=layout)
        self._id_buckets = min(
            4 * runtime.get_shuffle_partitions(spark), _MAX_ID_BUCKETS
        )
        self._imported = None if imported is None else stored_results(imported)

    def read(
        self, market: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the history, optionally filtered by ``market`` and the inclusive start time ``since``."""
        if self.table.exists:
            return self.table.read(market=market, since=since)
        df = (
            runtime.create_local_df(self.spark, [], HISTORY_SCHEMA)
            if self._imported is None
            else self._imported
        )
        return self.table.narrowed(df, market, since)

    def read_with_origin(self, since: datetime | None = None) -> DataFrame:
        """Read the history with ``stored_id``: the id for imported rows, and null for rows inserted by a merge."""
        return with_stored_id(self.read(since=since), self._ids()["last_imported_id"])

    def create(self) -> None:
        """Create the table, seeded with any imported rows, if it does not exist."""
        if not self.table.exists:
            self.table.publish(self.table.prepare(self.read(), **self._ids()))

    def merge(self, results: DataFrame) -> None:
        """Upsert results, raising on null or duplicate keys. Materialize them first, as they are scanned repeatedly."""
        pending_snapshot = self.prepare(results)
        if pending_snapshot is not None:
            self.table.publish(pending_snapshot)

    def stage_and_merge(self, results: DataFrame) -> None:
        """Materialize results in a scratch directory, then `merge` them."""
        with runtime.scratch(self.spark) as scratch_dir:
            self.merge(
                runtime.materialize(conform_to_result_schema(results), scratch_dir)
            )

    def prepare(self, results: DataFrame) -> Snapshot | None:
        """Stage the upsert of ``results`` and return the unpublished snapshot, or None if nothing changes.

        A single join, pruned to the partitions and symbols in the results, detects the changes. Partitions are
        rewritten only if they have updated rows or are fragmented; new rows are appended. For large tables,
        Bloom filters keep non-matching rows out of the comparison and the shuffle.
        """
        results, base_snapshot = results.selectExpr(*RESULT_COLUMNS), self.table.current
        source_counts, id_state = runtime.run_in_parallel(
            self.spark, lambda: self._checked_census(results), self._ids
        )
        if not source_counts.parts:
            return None
        upsert = merging.Upsert(
            results,
            few=source_counts.size
            <= runtime.setting(self.spark, runtime.BROADCAST_ROWS_CONF),
        )

        with runtime.scratch(self.spark) as scratch_dir:
            partitions_to_rewrite: set[str] = set()
            unchanged_df = None
            if base_snapshot.version:
                target_df = self.table.read(source_counts.parts).where(
                    build_symbol_filter(results)
                )
                if not upsert.few:
                    target_df = KeyBloomFilter(results, source_counts.size).candidates(
                        target_df
                    )
                changes_df = runtime.materialize(upsert.changes(target_df), scratch_dir)
                change_counts = self._census(
                    changes_df, "outcome = 'updated'", "outcome = 'inserted'"
                )
                if not change_counts.parts and not change_counts.buckets:
                    return None
                insert_counts, partitions_to_rewrite = change_counts.buckets, {
                    *change_counts.parts,
                    *self.table.fragmented_parts(),
                }
                inserts_df = changes_df.where("outcome = 'inserted'").select(
                    *RESULT_COLUMNS
                )
                updates = replace(
                    upsert, results=changes_df.where("outcome = 'updated'")
                )
                existing_df = self.table.read(partitions_to_rewrite)
                if not runtime.is_small(existing_df):
                    bloom_filter = KeyBloomFilter(updates.results, change_counts.size)
                    existing_df, unchanged_df = bloom_filter.candidates(
                        existing_df
                    ), bloom_filter.others(existing_df)
                existing_df = updates.applied_to(existing_df)
            elif self._imported is not None:
                inserts_df = runtime.materialize(
                    upsert.inserts(self._imported), scratch_dir
                )
                existing_df, insert_counts = (
                    upsert.applied_to(self._imported),
                    self._census(inserts_df).buckets,
                )
            else:
                inserts_df, existing_df, insert_counts = (
                    results,
                    self.read(),
                    source_counts.buckets,
                )

            inserts_with_ids_df = merging.assign_ids(
                pack_text_columns(inserts_df),
                id_state["last_id"],
                self._id_buckets,
                insert_counts,
            )
            id_state["last_id"] += sum(insert_counts.values())
            pending_snapshot = self.table.prepare(
                existing_df.union(
                    unpack_text_columns(inserts_with_ids_df, existing_df.columns)
                ),
                partitions_to_rewrite,
                unchanged_df,
                **id_state,
            )
        # Optimistic concurrency: publishing fails if another writer has committed this version in the meantime.
        return replace(pending_snapshot, version=base_snapshot.version + 1)

    def compact(self, quarantine: SnapshotTable) -> DataFrame:
        """Deduplicate the table, keeping the highest id per key, and return those rows with a ``copies`` count.

        Superseded rows and rows with a missing key are written to ``quarantine`` before the change is published.
        """
        history_df = self.read()
        next_version = self.table.current.version + 1
        keyed_df = history_df.where(HAS_KEY)
        reason_expr = case_when(*KEY_REJECT_RULES, otherwise="superseded")
        with runtime.scratch(self.spark) as scratch_dir:
            unchanged_df = None
            if self.table.exists and not runtime.is_small(history_df):
                duplicate_filter = merging.build_duplicate_key_filter(
                    keyed_df, scratch_dir
                )
                keyed_df, unchanged_df = duplicate_filter.candidates(
                    keyed_df
                ), duplicate_filter.others(keyed_df).selectExpr("*", "1L AS copies")
            latest_df = unpack_text_columns(
                latest_per_key(
                    pack_text_columns(keyed_df), KEY_COLUMNS, "id", copies="count(*)"
                ),
                (*history_df.columns, "copies"),
            )
            pending_snapshot = self.table.prepare(
                latest_df, None, unchanged_df, **self._ids()
            )
            compacted_df = self.table.read_snapshot(pending_snapshot)
            dropped_df = keyed_df.union(history_df.where(f"NOT ({HAS_KEY})")).join(
                compacted_df.select("id"), "id", "left_anti"
            )
            quarantine.overwrite(dropped_df.selectExpr("*", f"{reason_expr} AS reason"))
        self.table.publish(
            replace(
                pending_snapshot,
                version=next_version,
                schema=compacted_df.drop("copies").schema.jsonValue(),
            )
        )
        return compacted_df

    def _checked_census(self, results: DataFrame) -> _RowDistribution:
        invalid_keys_df = (
            results.groupBy(*KEY_COLUMNS).count().where(f"count > 1 OR NOT ({HAS_KEY})")
        )
        distribution, invalid_row = runtime.run_in_parallel(
            self.spark, lambda: self._census(results), invalid_keys_df.first
        )
        if invalid_row:
            raise ValueError(
                f"results need whole and distinct keys, but {invalid_row[:-1]} occurs {invalid_row[-1]} time(s)"
            )
        return distribution

    def _census(
        self,
        df: DataFrame,
        partition_condition: str = "true",
        bucket_condition: str = "true",
    ) -> _RowDistribution:
        """Count the rows matching each condition per partition and per id bucket, collecting both in a single job."""
        assignments_df = df.selectExpr(
            f"if({partition_condition}, {self.table.part}, null) AS part",
            f"if({bucket_condition}, {merging.id_bucket_expr(self._id_buckets)}, null) AS bucket",
        )
        groups = aggregate(
            assignments_df.groupingSets([["part"], ["bucket"]], "part", "bucket"),
            size="count(*)",
        ).collect()
        return _RowDistribution(
            parts={
                group.part: group.size for group in groups if group.part is not None
            },
            buckets={
                group.bucket: group.size for group in groups if group.bucket is not None
            },
        )

    def _ids(self) -> dict[str, int]:
        if self.table.exists:
            return dict(self.table.current.notes)
        max_id = 0 if self._imported is None else get_max_id(self._imported)
        return {"last_id": max_id, "last_imported_id": max_id}


def get_max_id(history_df: DataFrame) -> int:
    return aggregate(history_df, largest="coalesce(max(id), 0)").first().largest


def with_stored_id(history_df: DataFrame, last_imported_id: int) -> DataFrame:
    """Add ``stored_id``, which equals ``id`` up to ``last_imported_id`` and is null for newer rows."""
    return history_df.selectExpr(
        "id", f"if(id <= {last_imported_id}, id, null) AS stored_id", *RESULT_COLUMNS
    )

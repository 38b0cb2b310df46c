"""Streaming jobs that maintain the latest bar versions, daily rollups and sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.windows import SeriesWindow
from barsignals.jobs.workspace import Workspace
from barsignals.operators import incremental
from barsignals.operators.cleaning import HAS_KEY, get_missing_key_rows, normalize_bars
from barsignals.operators.resampling import resample
from barsignals.operators.versions import latest_per_key
from barsignals.schema import (
    BAR_SCHEMA,
    FEED_SCHEMA,
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    SERIES_KEYS,
    TIME_COLUMN,
)
from barsignals.streaming.job import StreamJob
from barsignals.streaming.log import BATCH_ID_COLUMN

SESSION_GAP = timedelta(minutes=90)


class BarIngest(StreamJob):
    """Maintains the latest version of each bar from a feed with duplicate, out-of-order and corrected messages."""

    schema = FEED_SCHEMA

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.messages = self.state("messages", (*KEY_COLUMNS, "feed_id"))
        self.bars = self.log("current_bars", KEY_COLUMNS)
        self.quarantine = self.log("quarantine/feed_messages", time=None)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = (
            normalize_bars(batch_df)
            .where(HAS_KEY)
            .selectExpr(*KEY_COLUMNS, "feed_id", *NUMERIC_COLUMNS)
        )
        recorded_batch, _ = runtime.run_in_parallel(
            self.spark,
            lambda: self.messages.record(keyed_df, batch_id),
            lambda: self.quarantine.record(get_missing_key_rows(batch_df), batch_id),
        )
        messages_df = self.messages.resolve(
            self.messages.around(recorded_batch),
            is_new=f"min({BATCH_ID_COLUMN}) = {batch_id}",
        )
        latest_df = latest_per_key(
            messages_df,
            KEY_COLUMNS,
            "feed_id",
            versions="count(*)",
            changed="bool_or(is_new)",
        )
        self.bars.record(
            latest_df.where("changed").selectExpr(
                *KEY_COLUMNS, "feed_id", "versions", *NUMERIC_COLUMNS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.bars.current()


class DailyRollup(StreamJob):
    """Aggregates intraday bars into daily bars. Affected days are recomputed, so corrections fully replace old values."""

    schema = BAR_SCHEMA

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.bars = self.state("bars", KEY_COLUMNS, "bar_id")
        self.days = self.log(
            "daily_rollup", (*SERIES_KEYS, "bar_date"), time="bar_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            normalize_bars(stream_df)
            .where(HAS_KEY)
            .selectExpr(*KEY_COLUMNS, "bar_id", *PRICE_COLUMNS, "volume")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        recorded_batch = self.bars.record(batch_df, batch_id)
        bars_df = self.bars.resolve(
            self.bars.around(recorded_batch), last_batch=f"max({BATCH_ID_COLUMN})"
        )
        daily_df = resample(
            bars_df, "day", "bar_date", touched=f"max(last_batch) = {batch_id}"
        )
        self.days.record(daily_df.where("touched").drop("touched"), batch_id)

    def result(self) -> DataFrame:
        return self.days.current()


class BarSessions(StreamJob):
    """Sessionizes each series, splitting where bars are more than ``gap`` apart. A late bar can merge two sessions.

    Sessions are keyed and partitioned by end time, so a batch only reads those that end near or after its bars.
    A session that is merged into another is deleted with a tombstone row (``bars = 0``).
    """

    schema = BAR_SCHEMA

    def __init__(self, workspace: Workspace, gap: timedelta = SESSION_GAP) -> None:
        super().__init__(workspace)
        self.gap = gap
        self.times = self.state("times", KEY_COLUMNS)
        self.sessions = self.log(
            "bar_sessions", (*SERIES_KEYS, "end_time"), time="end_time"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(HAS_KEY).select(*KEY_COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        recorded_batch = self.times.record(batch_df, batch_id)
        bar_times_df = aggregate(
            self.times.around(recorded_batch).groupBy(*KEY_COLUMNS),
            is_new=f"min({BATCH_ID_COLUMN}) = {batch_id}",
        )
        # Bars in the same gap-sized tumbling window always share a session. Pre-aggregating by window
        # reduces each series to a few rows per day, regardless of bar frequency.
        time_bucket_expr = f"({TIME_COLUMN} - {literal(datetime.min)}) div {literal(self.gap)} AS stretch"
        intervals_df = aggregate(
            bar_times_df.where("is_new")
            .selectExpr(*KEY_COLUMNS, time_bucket_expr)
            .groupBy(*SERIES_KEYS, "stretch"),
            start_time=f"min({TIME_COLUMN})",
            end_time=f"max({TIME_COLUMN})",
            bars="count(*)",
        ).selectExpr(*SERIES_KEYS, "start_time", "end_time", "bars", "false AS stored")
        if self.sessions.table.exists:
            intervals_df = intervals_df.unionByName(
                self._within_reach(recorded_batch.rows).selectExpr(
                    "*", "true AS stored"
                )
            )
        self.sessions.record(self._united(intervals_df), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.current().where("bars > 0")

    def _within_reach(self, batch_df: DataFrame) -> DataFrame:
        earliest_changes = incremental.get_earliest_changes(batch_df)
        session_versions_df = self.sessions.versions(
            incremental.apply_lookback_margin(earliest_changes.rows, self.gap)
        )
        candidates_df = (
            earliest_changes.attach(session_versions_df)
            .where(f"end_time >= since - {literal(self.gap)}")
            .drop("since")
        )
        return self.sessions.resolve(candidates_df).where("bars > 0")

    def _united(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals into sessions, returning those with new bars plus tombstones for the sessions they replace."""
        window = SeriesWindow(SERIES_KEYS, "start_time")
        session_start_expr = f"if(start_time <= {window.earlier('max(end_time)')} + {literal(self.gap)}, 0, 1) AS opens"
        sessionized_df = intervals_df.selectExpr("*", session_start_expr).selectExpr(
            "*", f"{window.running('sum(opens)')} AS session"
        )
        sessions_df = aggregate(
            sessionized_df.groupBy(*SERIES_KEYS, "session"),
            united="struct(min(start_time) AS start_time, max(end_time) AS end_time, sum(bars) AS bars)",
            replaced="collect_list(if(stored, struct(start_time, end_time, 0L AS bars), null))",
            changed="NOT bool_and(stored)",
        )
        tombstones_expr = (
            "filter(replaced, session -> session.end_time < united.end_time)"
        )
        return sessions_df.where("changed").selectExpr(
            *SERIES_KEYS, f"inline(array_append({tombstones_expr}, united))"
        )

"""Streaming monitoring jobs: watchlist alerts, a trade signal dashboard, and per-market RSI pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions import signals
from barsignals.functions.expressions import aggregate, finite_or_null, with_columns
from barsignals.functions.times import period_start
from barsignals.functions.windows import SeriesWindow
from barsignals.jobs.workspace import Workspace
from barsignals.operators.cleaning import HAS_KEY, normalize_bars
from barsignals.operators.incremental import full_history_scope
from barsignals.operators.reports import merge_series_statuses, compute_series_status
from barsignals.operators.selection import explode_watchlist_symbols
from barsignals.operators.skew import join_lookup
from barsignals.schema import (
    BAR_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    KEY_COLUMNS,
    SERIES_KEYS,
    TIME_COLUMN,
)
from barsignals.streaming.job import StreamJob
from barsignals.streaming.log import BATCH_ID_COLUMN

_WINDOW_HOURS, _SLIDE_HOURS = 24, 6
_PRESSURE_CONDITIONS = {
    "bars": "true",
    "overbought": "rsi_14 >= 70",
    "oversold": "rsi_14 <= 30",
}


class WatchlistAlerts(StreamJob):
    """Emits exactly one alert per watchlist and feed message when a watched symbol has a Bollinger Band or RSI signal."""

    schema = FEED_SCHEMA

    def __init__(self, workspace: Workspace, watchlists: DataFrame) -> None:
        super().__init__(workspace)
        self.watched = runtime.materialize_for_reuse(
            explode_watchlist_symbols(watchlists)
        )
        self.firing = self.state("firing", ["feed_id"])
        self.alerts = self.log("watchlist_alerts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        label_exprs = {
            signal.column: signal.label(SeriesWindow())
            for signal in (signals.bollinger(), signals.rsi())
        }
        labelled_df = with_columns(normalize_bars(stream).where(HAS_KEY), label_exprs)
        has_signal = " OR ".join(f"{column} != ''" for column in label_exprs)
        return labelled_df.where(has_signal).selectExpr(
            "feed_id", *KEY_COLUMNS, "close_price", *label_exprs
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stored_batch = self.firing.record(batch, batch_id)
        messages_df = self.firing.resolve(
            self.firing.around(stored_batch),
            is_new=f"min({BATCH_ID_COLUMN}) = {batch_id}",
        )
        # A few symbols appear on very many watchlists, so the watchlists are the skewed side to distribute.
        alerts_df = join_lookup(self.watched, messages_df.where("is_new"), SERIES_KEYS)
        self.alerts.record(
            alerts_df.selectExpr("watchlist_id", *batch.columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.current()


class SignalBoard(StreamJob):
    """Maintains each series' coverage and latest trade signal from a stream of stored results.

    A later version can retract a signal, making an older one the latest again. The board is therefore merged
    from one summary per series and table partition, and a batch recomputes only the affected summaries.
    """

    schema = HISTORY_SCHEMA

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.rows = self.state("rows", KEY_COLUMNS, "id")
        self.summaries = self.state(
            "summaries", (*SERIES_KEYS, "period_start"), time="period_start"
        )
        self.board = self.log("signal_board", SERIES_KEYS, time=None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(HAS_KEY).selectExpr(
            *KEY_COLUMNS, "id", "close_price", "Trade_Signal", "Signal_Strength"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stored_batch = self.rows.record(batch, batch_id)
        partition_period = self.rows.table.layout.span
        latest_df = self.rows.resolve(self.rows.around(stored_batch, partition_period))
        with_period_df = latest_df.selectExpr(
            "*", f"{period_start(TIME_COLUMN, partition_period)} AS period_start"
        )
        summary_batch = self.summaries.record(
            compute_series_status(with_period_df, self.summaries.keys), batch_id
        )
        affected_df = self.summaries.versions(
            full_history_scope(summary_batch.rows)
        ).join(summary_batch.rows, list(SERIES_KEYS), "left_semi")
        summaries_df = self.summaries.resolve(affected_df)
        self.board.record(
            merge_series_statuses(summaries_df).drop("close_price"), batch_id
        )

    def result(self) -> DataFrame:
        return self.board.current()


class MarketPressure(StreamJob):
    """Counts total, overbought and oversold bars (by RSI) per market in 24-hour windows that slide by six hours.

    Each batch applies a delta to the counts, so a correction retracts the previous version's contribution.
    """

    schema = BAR_SCHEMA

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.bars = self.state("bars", KEY_COLUMNS, "bar_id")
        self.windows = self.log(
            "market_pressure", ("market", "window_start"), time=None
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(HAS_KEY).selectExpr(
            *KEY_COLUMNS, "bar_id", f"{finite_or_null('rsi_14')} AS rsi_14"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        def build_delta_expr(condition: str) -> str:
            flag_expr = f"if({condition}, 1, 0)"
            return f"max_by({flag_expr}, bar_id) - coalesce(max_by({flag_expr}, if({BATCH_ID_COLUMN} < {batch_id}, bar_id, null)), 0)"

        versions_df = self.bars.around(self.bars.record(batch, batch_id))
        bar_deltas_df = aggregate(
            versions_df.groupBy(*KEY_COLUMNS),
            **{
                name: build_delta_expr(condition)
                for name, condition in _PRESSURE_CONDITIONS.items()
            },
        )

        sum_exprs = {name: f"sum({name})" for name in _PRESSURE_CONDITIONS}
        slide = f"INTERVAL {_SLIDE_HOURS} HOURS"
        bucket_expr = f"cast(date({TIME_COLUMN}) AS timestamp_ntz) + {slide} * (hour({TIME_COLUMN}) div {_SLIDE_HOURS}) AS block"
        window_starts = ", ".join(
            f"block - {slide} * {step}" for step in range(_WINDOW_HOURS // _SLIDE_HOURS)
        )
        changes_df = aggregate(
            bar_deltas_df.selectExpr("*", bucket_expr).groupBy("market", "block"),
            **sum_exprs,
        ).selectExpr(
            "market",
            f"explode(array({window_starts})) AS window_start",
            *sum_exprs,
            "true AS touched",
        )
        if self.windows.table.exists:
            changes_df = changes_df.unionByName(
                self.windows.current().selectExpr("*", "false AS touched")
            )
        totals_df = aggregate(
            changes_df.groupBy(*self.windows.keys),
            **sum_exprs,
            touched="bool_or(touched)",
        )
        self.windows.record(totals_df.where("touched").drop("touched"), batch_id)

    def result(self) -> DataFrame:
        return self.windows.current()

"""Run the streaming jobs by replaying a stored table in arrival order, including a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs.workspace import Workspace
from barsignals.sources.dataset import DAILY_RESULTS_TABLE, Dataset
from barsignals.streaming.bars import BarIngest, BarSessions, DailyRollup
from barsignals.streaming.job import split_by_arrival, replay
from barsignals.streaming.monitors import MarketPressure, SignalBoard, WatchlistAlerts
from barsignals.streaming.signals import FeedToHistory, LiveSignals, VerdictRetractions


def stream_bar_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest daily bars from a feed with duplicate, out-of-order and corrected messages."""
    feed_df = Dataset(spark, data_dir).table("bar_feed")
    return replay(
        BarIngest(Workspace.at(spark, output_dir)), split_by_arrival(feed_df, "feed_id")
    )


def stream_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label and score hourly bars as they arrive, and return the results."""
    bars_df = Dataset(spark, data_dir).bars("1h")
    return replay(
        LiveSignals(Workspace.at(spark, output_dir)),
        split_by_arrival(bars_df, "bar_id"),
    )


def stream_feed_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the results of every symbol affected by the feed into the history table, and return that table."""
    dataset = Dataset(spark, data_dir)
    bars_df = dataset.bars()
    feed_df = dataset.table("bar_feed")
    workspace = Workspace.at(spark, output_dir)
    job = FeedToHistory(
        workspace,
        bars_df,
        workspace.history(DAILY_RESULTS_TABLE, dataset.stored_results()),
    )
    return replay(job, split_by_arrival(feed_df, "feed_id"))


def stream_verdict_retractions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a message for each daily trade signal, and an update or retraction when the feed changes it."""
    dataset = Dataset(spark, data_dir)
    bars_df = dataset.bars()
    feed_df = dataset.table("bar_feed")
    return replay(
        VerdictRetractions(Workspace.at(spark, output_dir), bars_df),
        split_by_arrival(feed_df, "feed_id"),
    )


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per watchlist for each incoming bar of its symbols with a Bollinger band or RSI signal."""
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.table("bar_feed")
    job = WatchlistAlerts(Workspace.at(spark, output_dir), dataset.table("watchlists"))
    return replay(job, split_by_arrival(feed_df, "feed_id"))


def stream_signal_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live summary of each symbol's coverage and latest trade signal as results are written."""
    results_df = Dataset(spark, data_dir).stored_results()
    return replay(
        SignalBoard(Workspace.at(spark, output_dir)), split_by_arrival(results_df, "id")
    )


def stream_market_pressure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count overbought and oversold hourly bars per market over a one-day sliding window."""
    bars_df = Dataset(spark, data_dir).bars("1h")
    return replay(
        MarketPressure(Workspace.at(spark, output_dir)),
        split_by_arrival(bars_df, "bar_id"),
    )


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly bars into daily bars as they arrive."""
    bars_df = Dataset(spark, data_dir).bars("1h")
    return replay(
        DailyRollup(Workspace.at(spark, output_dir)),
        split_by_arrival(bars_df, "bar_id"),
    )


def stream_bar_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each instrument's hourly bars to reveal trading halts and feed outages."""
    bars_df = Dataset(spark, data_dir).bars("1h")
    return replay(
        BarSessions(Workspace.at(spark, output_dir)),
        split_by_arrival(bars_df, "bar_id"),
    )

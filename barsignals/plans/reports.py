"""Reports on stored and newly computed results. Pass a workspace as ``data_dir`` to report on saved job output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators import alerts, markets, reports
from barsignals.operators.analysis import STANDARD
from barsignals.operators.cleaning import (
    HAS_KEY,
    deduplicate_history,
    deduplicate_history_unordered,
)
from barsignals.operators.inventory import time_bounds
from barsignals.operators.selection import explode_watchlist_symbols
from barsignals.schema import RESULT_NUMERIC_COLUMNS
from barsignals.sources.dataset import Dataset


def report_run_summary(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Return the end-of-run summary: coverage, trade signal counts, strengths and latest signals per symbol."""
    return reports.summarize_run(STANDARD.apply(Dataset(spark, data_dir).bars(period)))


def filter_actionable(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> DataFrame:
    """Return the stored bars that have an actionable trade signal, with their side and score."""
    return reports.get_actionable_bars(
        _load_history(spark, data_dir, "Signal_Strength", *RESULT_NUMERIC_COLUMNS), side
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored bars per symbol and the share that have a trade signal."""
    return reports.compute_coverage(_load_history(spark, data_dir))


def report_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each trade signal as a share of each symbol's bars, most frequent first."""
    return reports.compute_signal_distribution(_load_history(spark, data_dir))


def report_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum score per symbol, separately for buy and sell signals."""
    return reports.compute_signal_strength(
        _load_history(spark, data_dir, "Buy_Signals", "Sell_Signals")
    )


def report_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three stored trade signals per symbol, oldest first."""
    return reports.get_latest_trade_signals(
        _load_history(spark, data_dir, "Signal_Strength")
    )


def report_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trade signals by market and month, with market subtotals and a grand total."""
    return markets.compute_monthly_rollup(_load_history(spark, data_dir))


def screen_latest_signals(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Run the daily screener, returning each market's strongest recent buy and sell candidates."""
    bars_df = Dataset(spark, data_dir).bars()
    return markets.screen_candidates(
        STANDARD.apply(bars_df).rows,
        time_bounds(bars_df.where(HAS_KEY), ["market"]),
        top,
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bullish, flagged, buy-signal and sell-signal instruments per market and day, with a running net total."""
    return markets.compute_market_breadth(
        STANDARD.apply(Dataset(spark, data_dir).bars()).rows
    )


def watchlist_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored close and latest trade signal for each symbol on each watchlist."""
    watchlist_symbols_df = explode_watchlist_symbols(
        Dataset(spark, data_dir).table("watchlists")
    )
    return reports.build_watchlist_digest(
        watchlist_symbols_df,
        _load_history(spark, data_dir, "Signal_Strength", "close_price"),
    )


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the stored trade signals into alerts, with a one-week cooldown after each unless the side changes."""
    return alerts.throttle(
        deduplicate_history(Dataset(spark, data_dir).stored_results(), ["Trade_Signal"])
    )


def _load_history(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return deduplicate_history_unordered(
        Dataset(spark, data_dir).stored_results(), ("Trade_Signal", *values)
    )

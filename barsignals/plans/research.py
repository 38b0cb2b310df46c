"""Signal research queries: confirmation, forward returns, backtests and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions import signals
from barsignals.jobs.workspace import Workspace
from barsignals.operators import (
    confirmation,
    correlation,
    neighbours,
    outcomes,
    patterns,
    portfolio,
    sketches,
    trading,
)
from barsignals.operators.analysis import STANDARD, label_bars
from barsignals.operators.cleaning import deduplicate_bars, deduplicate_history
from barsignals.operators.replay import replay_arrivals
from barsignals.operators.series import SeriesFrame
from barsignals.schema import LABELS
from barsignals.sources.dataset import Dataset

PROFILED_COLUMNS = ("rsi_14", "k_value", "cci", "willr", "volume")


def confirm_hourly_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hourly trade signal against the trend of the last completed daily bar."""
    data = Dataset(spark, data_dir)
    return confirmation.confirm_with_daily(
        STANDARD.apply(data.bars("1h")).rows, STANDARD.apply(data.bars("1d")).rows
    )


def confirm_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored MACD divergence as confirmed by a later cross, expired or pending."""
    return confirmation.confirm_divergences(
        _load_history(spark, data_dir, ["MACD_Div", "MACD_Cross"])
    )


def replay_point_in_time(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Compute each bar's trade signal as of its first arrival, and flag whether later data changed it."""
    return replay_arrivals(Dataset(spark, data_dir).bars(period))


def trend_spells(spark: SparkSession, data_dir: str, period: str = "1h") -> DataFrame:
    """Split each series into streaks of consecutive bullish or bearish bars."""
    return confirmation.find_label_streaks(
        label_bars(Dataset(spark, data_dir).bars(period), [signals.trend()]), "Trend"
    )


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns at three horizons, and the highest and lowest return, after each stored trade signal."""
    return outcomes.compute_forward_returns(
        _load_history(spark, data_dir, ["close_price", "Trade_Signal"])
    )


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's hit rate and mean forward return, with the market average as a baseline."""
    return outcomes.compute_hit_rates(
        _load_history(spark, data_dir, ["close_price", *LABELS])
    )


def signal_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for label pairs, to find labels that a score double-counts."""
    return patterns.compute_cooccurrence(_load_history(spark, data_dir, LABELS).rows)


def frequent_signal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all label sets that occur together on at least 1% of stored bars."""
    return patterns.find_frequent_itemsets(_load_history(spark, data_dir, LABELS).rows)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each opening buy signal with the next sell signal and compute the round-trip return."""
    return trading.build_round_trips(
        _load_history(spark, data_dir, ["close_price", "Trade_Signal"])
    )


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signal strategy with buy-and-hold per symbol: final equity, winning trades and maximum drawdown."""
    return trading.compute_performance(
        _load_history(spark, data_dir, ["close_price", "Trade_Signal"])
    )


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each market's stored trade signals in a portfolio of up to five positions and return its equity curve."""
    return portfolio.run_backtest(
        _load_history(spark, data_dir, ["close_price", "Trade_Signal", "Buy_Signals"])
    )


def walk_forward_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market and quarter, evaluate the previous quarter's best scoring profile out of sample."""
    profiles = Dataset(spark, data_dir).table("score_profiles")
    return outcomes.evaluate_walk_forward(
        _load_history(spark, data_dir, ["close_price", *LABELS]), profiles
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five most correlated peers in the same market."""
    return correlation.find_top_correlated_peers(
        _load_bars(spark, data_dir, "1d", ["close_price"])
    )


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments that are directly or transitively correlated and so represent the same exposure."""
    return correlation.find_correlated_groups(
        _load_bars(spark, data_dir, "1d", ["close_price"])
    )


def similar_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each instrument's latest bar, find the ten most similar earlier bars of other instruments in its market."""
    return neighbours.find_similar_setups(
        _load_bars(spark, data_dir, "1d", neighbours.STATE_COLUMNS)
    )


def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Estimate indicator quantiles per market, to check whether the fixed overbought and oversold thresholds fit."""
    return sketches.estimate_quantiles(
        _load_bars(spark, data_dir, period, PROFILED_COLUMNS), PROFILED_COLUMNS
    )


def approx_signalling_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct symbols per trade signal by month and year."""
    monthly_sketches = sketches.build_monthly_signal_sketches(
        _load_history(spark, data_dir, ["Trade_Signal"]).rows
    )
    return sketches.estimate_signalling_symbols(
        Workspace.at(spark, output_dir)
        .report("verdict_sketches")
        .overwrite(monthly_sketches)
    )


def _load_history(
    spark: SparkSession, data_dir: str, values: Sequence[str]
) -> SeriesFrame:
    return deduplicate_history(Dataset(spark, data_dir).stored_results(), values)


def _load_bars(
    spark: SparkSession, data_dir: str, period: str, needs: Sequence[str]
) -> DataFrame:
    return deduplicate_bars(Dataset(spark, data_dir).bars(period), needs).rows

"""Queries that compute scores and trade signals from raw bars or stored labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.expressions import filter_without_pushdown
from barsignals.functions.scores import HAS_VERDICT, MIN_SIGNALS, SIDE, SIDE_SCORE
from barsignals.operators import sweeps
from barsignals.operators.analysis import STANDARD, Analysis, add_scores
from barsignals.operators.cleaning import deduplicate_history, stored_results
from barsignals.operators.profiles import score_by_profiles
from barsignals.schema import KEY_COLUMNS, LABELS, RESULT_VALUE_COLUMNS
from barsignals.sources.dataset import Dataset

THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def score_bars(
    spark: SparkSession,
    data_dir: str,
    period: str = "1d",
    analysis: Analysis = STANDARD,
) -> DataFrame:
    """Compute each bar's signal labels (14 by default), buy and sell scores, trade signal and signal strength."""
    bars = Dataset(spark, data_dir).bars(period, needs=analysis.inputs)
    return analysis.apply(bars).rows.selectExpr(*KEY_COLUMNS, *RESULT_VALUE_COLUMNS)


def score_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the buy score of each stored row from its labels."""
    return _rescore_stored_results(spark, data_dir).select("id", "Buy_Signals")


def score_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sell score of each stored row from its labels."""
    return _rescore_stored_results(spark, data_dir).select("id", "Sell_Signals")


def classify_trade(
    spark: SparkSession, data_dir: str, min_signals: float = MIN_SIGNALS
) -> DataFrame:
    """Recompute the scores, trade signal and signal strength of each stored row using the standard weights."""
    rescored = _rescore_stored_results(spark, data_dir, min_signals)
    return rescored.selectExpr(
        "id", "Buy_Signals", "Sell_Signals", "Trade_Signal", "Signal_Strength"
    )


def signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's trade side, score and formatted signal strength using the standard weights."""
    return _rescore_stored_results(spark, data_dir).selectExpr(
        "id", f"{SIDE} AS side", f"{SIDE_SCORE} AS score", "Signal_Strength"
    )


def score_custom_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade signals from stored labels using each scoring profile's rules, weights and threshold."""
    data = Dataset(spark, data_dir)
    scored = score_by_profiles(
        deduplicate_history(data.stored_results(), LABELS).rows,
        data.table("score_profiles"),
    )
    trade_signals = filter_without_pushdown(scored, HAS_VERDICT)
    return trade_signals.selectExpr(
        "profile_id", *KEY_COLUMNS, "Buy_Signals", "Sell_Signals", "Trade_Signal"
    )


def explain_verdicts(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Break down each trade signal into the indicator signals that contributed to it."""
    return sweeps.explain_trade_signals(
        STANDARD.apply(Dataset(spark, data_dir).bars(period)).rows
    )


def sweep_min_signals(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count each market's trade signals, conflicts and hits at each minimum score threshold."""
    return sweeps.sweep_thresholds(
        STANDARD.apply(Dataset(spark, data_dir).bars()), thresholds
    )


def _rescore_stored_results(
    spark: SparkSession, data_dir: str, min_signals: float = MIN_SIGNALS
) -> DataFrame:
    return add_scores(
        stored_results(Dataset(spark, data_dir).stored_results(), LABELS),
        min_signals=min_signals,
    )

"""Queries that compute individual signals over a bar table, add custom signals and sweep signal parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions import signals
from barsignals.functions.expressions import case_when
from barsignals.functions.scores import Rule
from barsignals.functions.signals import Signal
from barsignals.operators.analysis import STANDARD, compute_single_signal
from barsignals.operators.sweeps import sweep_signals
from barsignals.schema import KEY_COLUMNS
from barsignals.sources.dataset import Dataset

# Example custom signal: the bar opens outside the previous bar's high-low range.
OPENING_GAP = Signal(
    column="Gap_Signal",
    inputs=("open_price", "high_price", "low_price"),
    label=lambda bars: case_when(
        (f"open_price < {bars.lag('low_price')}", "gap_down"),
        (f"open_price > {bars.lag('high_price')}", "gap_up"),
    ),
    lookback=1,
)
OPENING_GAP_RULES = (
    Rule("buy", "Gap_Signal", "gap_up", 1.0),
    Rule("sell", "Gap_Signal", "gap_down", 1.0),
)

# Parameter grid for each tunable signal: (name, signal factory, parameter names, values to try).
SWEEPS = (
    (
        "signal_macd_divergence",
        signals.macd_divergence,
        ("lookback",),
        [(5,), (10,), (20,)],
    ),
    (
        "signal_return_anomaly",
        signals.return_anomaly,
        ("window", "threshold"),
        [(20, 2.5), (20, 3), (60, 3)],
    ),
    (
        "signal_volume_anomaly",
        signals.volume_anomaly,
        ("window", "threshold"),
        [(10, 1.5), (20, 1.5), (20, 2)],
    ),
    (
        "signal_rsi",
        signals.rsi,
        ("overbought", "oversold", "near"),
        [(70, 30, 5), (80, 20, 5)],
    ),
    ("signal_cci", signals.cci, ("overbought", "oversold"), [(100, -100), (200, -200)]),
    (
        "signal_willr",
        signals.williams_r,
        ("overbought", "oversold"),
        [(-20, -80), (-10, -90)],
    ),
)


def signal_ma_cross(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Detect crossovers of the 5-bar and 20-bar moving averages."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.ma_cross()
    )


def signal_macd_cross(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Detect golden and death crosses between the MACD line and its signal line."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.macd_cross()
    )


def signal_ema_cross(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Detect crossovers of the 12-bar and 26-bar exponential moving averages."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.ema_cross()
    )


def signal_momentum(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Detect bars where momentum turns positive or negative."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.momentum()
    )


def signal_kd(spark: SparkSession, data_dir: str, period: str = "1h") -> DataFrame:
    """Detect stochastic overbought and oversold zones, and K/D crossovers outside those zones."""
    return compute_single_signal(Dataset(spark, data_dir).bars(period), signals.kd())


def signal_cci(spark: SparkSession, data_dir: str, period: str = "1h") -> DataFrame:
    """Detect Commodity Channel Index (CCI) zero crossings and overbought and oversold zones."""
    return compute_single_signal(Dataset(spark, data_dir).bars(period), signals.cci())


def signal_macd_divergence(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Detect new closing highs and lows that the MACD line does not confirm."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.macd_divergence()
    )


def signal_return_anomaly(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Flag bars whose return is more than three standard deviations from the rolling mean."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.return_anomaly()
    )


def signal_volume_anomaly(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Flag bars whose volume is well above the rolling average."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.volume_anomaly()
    )


def signal_bollinger(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Flag bars that close outside the Bollinger Bands."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.bollinger()
    )


def signal_trend(spark: SparkSession, data_dir: str, period: str = "1d") -> DataFrame:
    """Label each bar bullish or bearish by comparing its close with the 20-bar moving average."""
    return compute_single_signal(Dataset(spark, data_dir).bars(period), signals.trend())


def signal_rsi(spark: SparkSession, data_dir: str, period: str = "1d") -> DataFrame:
    """Flag RSI values that are overbought, oversold or near either threshold."""
    return compute_single_signal(Dataset(spark, data_dir).bars(period), signals.rsi())


def signal_support_resistance(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Label closes near or beyond a Bollinger Band as near support or resistance."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.support_resistance()
    )


def signal_willr(spark: SparkSession, data_dir: str, period: str = "1d") -> DataFrame:
    """Flag overbought and oversold Williams %R values."""
    return compute_single_signal(
        Dataset(spark, data_dir).bars(period), signals.williams_r()
    )


def add_custom_signal(
    spark: SparkSession,
    data_dir: str,
    signal: Signal = OPENING_GAP,
    rules: tuple[Rule, ...] = OPENING_GAP_RULES,
) -> DataFrame:
    """Compute daily scores and trade signals with a custom signal (opening gaps by default) added to the standard set."""
    results = (
        STANDARD.extended(signal, *rules).apply(Dataset(spark, data_dir).bars()).rows
    )
    return results.selectExpr(
        *KEY_COLUMNS, signal.column, "Buy_Signals", "Sell_Signals", "Trade_Signal"
    )


def sweep_signal_parameters(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Measure how often each tunable signal fires per market across different lookbacks and thresholds."""
    variants = {
        (name, "/".join(map(str, values))): build_signal(
            **dict(zip(param_names, values))
        )
        for name, build_signal, param_names, param_grid in SWEEPS
        for values in param_grid
    }
    return sweep_signals(Dataset(spark, data_dir).bars(period), variants)

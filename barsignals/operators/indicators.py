"""Compute the fourteen technical indicators for resampled bars, which don't include them.

The input is the output of `resampling.resample`: complete prices and at most one row per series and calendar
day. This bounds the length of a series, so it fits in one task regardless of the source frequency.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barsignals.functions.expressions import with_columns
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.resampling import ALL_PRICES_POSITIVE, resample
from barsignals.schema import INDICATORS, PRICE_COLUMNS, SERIES_KEYS, TIME_COLUMN

ROLLING_INDICATORS = ("ma5", "ma20", "bb_upper", "bb_lower", "cci", "willr", "mom")
SMOOTHED_INDICATORS = ("ema12", "ema26", "dif", "macd", "rsi_14", "k_value", "d_value")

# Rounding removes floating-point noise from summation order, so mathematically equal values compare as equal.
INDICATOR_DECIMALS = 8


def add_rolling_indicators(bars: DataFrame, order_by: str) -> DataFrame:
    """Add moving averages, Bollinger bands, CCI, Williams %R and momentum. Each is null until its window is full."""
    window = SeriesWindow(SERIES_KEYS, order_by)
    typical_price = "((high_price + low_price + close_price) / 3)"
    rolling_df = with_columns(
        bars,
        {
            "ma5": _full_window_aggregate(window, "avg(close_price)", 5),
            "ma20": _full_window_aggregate(window, "avg(close_price)", 20),
            "mom": f"close_price - {window.lag('close_price', 10)}",
            "_spread": _full_window_aggregate(window, "stddev_pop(close_price)", 20),
            "_typical": _full_window_aggregate(
                window, f"collect_list({typical_price})", 20
            ),
            "_typical_mean": _full_window_aggregate(
                window, f"avg({typical_price})", 20
            ),
            "_highest": _full_window_aggregate(window, "max(high_price)", 14),
            "_lowest": _full_window_aggregate(window, "min(low_price)", 14),
        },
    )
    mean_deviation = "aggregate(_typical, 0D, (total, price) -> total + abs(price - _typical_mean)) / 20"
    indicators_df = with_columns(
        with_columns(rolling_df, {"_deviation": mean_deviation}),
        {
            "bb_upper": "ma20 + 2 * _spread",
            "bb_lower": "ma20 - 2 * _spread",
            "cci": f"if(_deviation >= 1e-9, ({typical_price} - _typical_mean) / (0.015D * _deviation), null)",
            "willr": "try_divide(-100 * (_highest - close_price), _highest - _lowest)",
        },
    )
    return indicators_df.select(*bars.columns, *ROLLING_INDICATORS)


def add_smoothed_indicators(bars: DataFrame, order_by: str) -> DataFrame:
    """Add EMA, MACD, RSI and KD. These are recursive, so they can't be expressed as window functions."""
    window = SeriesWindow(SERIES_KEYS, order_by)
    lowest_low = _full_window_aggregate(window, "min(low_price)", 9)
    highest_high = _full_window_aggregate(window, "max(high_price)", 9)
    rsv_expr = f"coalesce(try_divide(100 * (close_price - {lowest_low}), {highest_high} - {lowest_low}), 50)"
    schema = StructType(
        [
            *bars.schema,
            *(StructField(name, DoubleType()) for name in SMOOTHED_INDICATORS),
        ]
    )

    def process_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(order_by)
        smoothed = _compute_smoothed_indicators(
            series["close_price"].to_numpy(), series["_position"].to_numpy()
        )
        for name in SMOOTHED_INDICATORS:
            series = series.append_column(
                name, pa.array(smoothed[name], from_pandas=True)
            )
        return series.drop_columns("_position")

    return (
        with_columns(bars, {"_position": rsv_expr})
        .groupBy(*SERIES_KEYS)
        .applyInArrow(process_series, schema)
    )


def resample_with_indicators(bars: DataFrame, period: str) -> DataFrame:
    """Resample clean bars whose prices are all positive to a longer ``period`` and add all indicators."""
    resampled_df = resample(bars.where(ALL_PRICES_POSITIVE), period)
    indicators_df = add_smoothed_indicators(
        add_rolling_indicators(resampled_df, "period_start"), "period_start"
    )
    return indicators_df.selectExpr(
        *SERIES_KEYS,
        f"cast(period_start AS timestamp_ntz) AS {TIME_COLUMN}",
        *PRICE_COLUMNS,
        "volume",
        *(f"round({name}, {INDICATOR_DECIMALS}) AS {name}" for name in INDICATORS),
    )


def _full_window_aggregate(
    window: SeriesWindow, agg_expr: str, window_size: int
) -> str:
    return f"if({window.over('row_number()')} >= {window_size}, {window.trailing(agg_expr, window_size)}, null)"


def _exponential_smoothing(values: np.ndarray, alpha: float) -> np.ndarray:
    """Apply exponential smoothing, seeded with the first value."""
    return np.fromiter(
        accumulate(values.tolist(), lambda level, x: level + alpha * (x - level)),
        float,
        len(values),
    )


def _compute_smoothed_indicators(
    close: np.ndarray, rsv: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the smoothed indicators of one series.

    ``rsv`` (raw stochastic value) is the close's position in the recent range. It starts at 50, as do K and D.
    """
    ema12 = _exponential_smoothing(close, 2 / 13)
    ema26 = _exponential_smoothing(close, 2 / 27)
    change = np.diff(close)
    avg_gain = _exponential_smoothing(np.maximum(change, 0), 1 / 14)
    avg_loss = _exponential_smoothing(np.maximum(-change, 0), 1 / 14)
    with np.errstate(invalid="ignore"):
        rsi = np.concatenate([[np.nan], 100 * avg_gain / (avg_gain + avg_loss)])
    k_value = _exponential_smoothing(rsv, 1 / 3)
    return {
        "ema12": ema12,
        "ema26": ema26,
        "dif": ema12 - ema26,
        "macd": _exponential_smoothing(ema12 - ema26, 2 / 10),
        "rsi_14": rsi,
        "k_value": k_value,
        "d_value": _exponential_smoothing(k_value, 1 / 3),
    }

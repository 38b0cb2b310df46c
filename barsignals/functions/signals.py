"""The fourteen standard signals. Each maps a bar's numeric columns to one label, or '' if none applies.

Labels are in Traditional Chinese to match the result tables; each docstring explains their meaning.
If several conditions match, the first takes precedence. Comparisons with null are treated as false.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from barsignals.functions.expressions import Expression, case_when, literal
from barsignals.functions.windows import SeriesWindow

# Derived input column: close / previous close - 1, with null closes forward-filled.
BAR_RETURN = "_bar_return"

# Labels referenced by other modules.
BULLISH, BEARISH = "偏多", "偏空"
GOLDEN_CROSS = "黃金交叉"
DEATH_CROSS = "死亡交叉"
BOTTOM_DIVERGENCE = "底背離"
TOP_DIVERGENCE = "頂背離"
ANOMALY = "Anomaly"


@dataclass(frozen=True)
class Signal:
    """A signal definition: its output label column, numeric input columns and lookback in bars.

    ``label`` takes the series window and returns a SQL string or a Column. It must not read more than
    ``lookback`` preceding bars, since long series are labeled in slices that overlap by that many rows.
    """

    column: str
    inputs: tuple[str, ...]
    label: Callable[[SeriesWindow], Expression]
    lookback: int = 0


def _rowwise_signal(
    column: str, inputs: tuple[str, ...], *cases: tuple[str, str], otherwise: str = ""
) -> Signal:
    return Signal(column, inputs, lambda _: case_when(*cases, otherwise=otherwise))


def _crossover_signal(
    column: str, fast_col: str, slow_col: str, up_label: str, down_label: str
) -> Signal:
    def build_label(w: SeriesWindow) -> str:
        return case_when(
            (w.crosses_above(fast_col, slow_col), up_label),
            (w.crosses_below(fast_col, slow_col), down_label),
        )

    return Signal(column, (fast_col, slow_col), build_label, lookback=1)


def _validate_window_size(size: int, min_size: int) -> None:
    if size < min_size:
        raise ValueError(f"the window must hold at least {min_size} bars, not {size}")


def ma_cross() -> Signal:
    """Flag the 5-bar moving average crossing above or below the 20-bar moving average."""
    return _crossover_signal("MA_Cross", "ma5", "ma20", "突破MA20", "跌破MA20")


def macd_cross() -> Signal:
    """Flag golden and death crosses between the MACD line (``dif``) and its signal line (``macd``)."""
    return _crossover_signal("MACD_Cross", "dif", "macd", GOLDEN_CROSS, DEATH_CROSS)


def ema_cross() -> Signal:
    """Flag golden and death crosses between the 12-bar and 26-bar exponential moving averages."""
    return _crossover_signal(
        "EMA_Cross", "ema12", "ema26", "EMA黃金交叉", "EMA死亡交叉"
    )


def momentum(column: str = "mom") -> Signal:
    """Flag momentum turning positive or negative."""

    def build_label(w: SeriesWindow) -> str:
        return case_when(
            (w.crosses_above(column, "0"), "動量轉正"),
            (w.crosses_below(column, "0"), "動量轉負"),
        )

    return Signal("MOM_Signal", (column,), build_label, lookback=1)


def kd(
    k: str = "k_value", d: str = "d_value", overbought: float = 80, oversold: float = 20
) -> Signal:
    """Flag stochastic K and D both being oversold or overbought; otherwise, K crossing above or below D."""
    upper = literal(overbought)
    lower = literal(oversold)

    def build_label(w: SeriesWindow) -> str:
        return case_when(
            (f"{k} < {lower} AND {d} < {lower}", "KD超賣"),
            (f"{k} > {upper} AND {d} > {upper}", "KD超買"),
            (w.crosses_above(k, d), "K上穿D"),
            (w.crosses_below(k, d), "K下穿D"),
        )

    return Signal("KD_Signal", (k, d), build_label, lookback=1)


def cci(column: str = "cci", overbought: float = 100, oversold: float = -100) -> Signal:
    """Flag the commodity channel index crossing above or below zero; otherwise, being oversold or overbought."""

    def build_label(w: SeriesWindow) -> str:
        return case_when(
            (w.crosses_above(column, "0"), "CCI上穿零軸"),
            (w.crosses_below(column, "0"), "CCI下穿零軸"),
            (f"{column} <= {literal(oversold)}", "CCI超賣"),
            (f"{column} >= {literal(overbought)}", "CCI超買"),
        )

    return Signal("CCI_Signal", (column,), build_label, lookback=1)


def bollinger() -> Signal:
    """Flag a close strictly below the lower Bollinger band or strictly above the upper band."""
    return _rowwise_signal(
        "BB_Signal",
        ("close_price", "bb_upper", "bb_lower"),
        ("close_price < bb_lower", "突破下軌"),
        ("close_price > bb_upper", "突破上軌"),
    )


def support_resistance() -> Signal:
    """Flag a close near support or resistance: within 2% of a Bollinger band, or beyond it."""
    return _rowwise_signal(
        "SR_Signal",
        ("close_price", "bb_upper", "bb_lower"),
        ("close_price <= bb_lower * 1.02D", "接近支撐位"),
        ("close_price >= bb_upper * 0.98D", "接近壓力位"),
    )


def trend() -> Signal:
    """Label a close above the 20-bar moving average as bullish, and all else (including ties and nulls) as bearish."""
    return _rowwise_signal(
        "Trend",
        ("close_price", "ma20"),
        ("close_price > ma20", BULLISH),
        otherwise=BEARISH,
    )


def rsi(
    column: str = "rsi_14",
    overbought: float = 70,
    oversold: float = 30,
    near: float = 5,
) -> Signal:
    """Flag an RSI that is nearly oversold or nearly overbought (within ``near`` points), oversold or overbought."""
    upper = literal(overbought)
    lower = literal(oversold)
    return _rowwise_signal(
        "RSI_Signal",
        (column,),
        (f"{column} > {lower} AND {column} <= {literal(oversold + near)}", "接近超賣"),
        (
            f"{column} < {upper} AND {column} >= {literal(overbought - near)}",
            "接近超買",
        ),
        (f"{column} <= {lower}", "超賣"),
        (f"{column} >= {upper}", "超買"),
    )


def williams_r(
    column: str = "willr", overbought: float = -20, oversold: float = -80
) -> Signal:
    """Flag an oversold or overbought Williams %R."""
    return _rowwise_signal(
        "WILLR_Signal",
        (column,),
        (f"{column} <= {literal(oversold)}", "WILLR超賣"),
        (f"{column} >= {literal(overbought)}", "WILLR超買"),
    )


def macd_divergence(lookback: int = 10) -> Signal:
    """Flag top or bottom divergence: a new closing high or low that the MACD line doesn't confirm.

    Both values are compared with the preceding ``lookback`` bars, which must all be present and non-null.
    """
    _validate_window_size(lookback, 1)

    def build_label(w: SeriesWindow) -> str:
        def lookback_agg(agg_expr: str) -> str:
            return w.preceding(agg_expr, lookback)

        return case_when(
            (f"{lookback_agg('count(close_price, dif)')} < {lookback}", ""),
            (
                f"close_price > {lookback_agg('max(close_price)')} AND dif < {lookback_agg('max(dif)')}",
                TOP_DIVERGENCE,
            ),
            (
                f"close_price < {lookback_agg('min(close_price)')} AND dif > {lookback_agg('min(dif)')}",
                BOTTOM_DIVERGENCE,
            ),
        )

    return Signal("MACD_Div", ("close_price", "dif"), build_label, lookback)


def return_anomaly(window: int = 20, threshold: float = 3) -> Signal:
    """Flag a return more than ``threshold`` sample standard deviations from its ``window``-bar rolling mean.

    The window includes the current bar and must be full, so no z-score exceeds ``(window - 1) / √window``.
    """
    _validate_window_size(window, 2)

    def build_label(w: SeriesWindow) -> str:
        def rolling_agg(agg_func: str) -> str:
            return w.trailing(f"{agg_func}({BAR_RETURN})", window)

        z_score = f"nanvl(try_divide({BAR_RETURN} - {rolling_agg('avg')}, {rolling_agg('stddev_samp')}), 0)"
        return case_when(
            (
                f"{rolling_agg('count')} = {window} AND abs({z_score}) > {literal(threshold)}",
                ANOMALY,
            )
        )

    return Signal("Anomaly", (BAR_RETURN,), build_label, lookback=window - 1)


def volume_anomaly(window: int = 20, threshold: float = 1.5) -> Signal:
    """Flag volume above ``threshold`` times its rolling mean over up to ``window`` bars, including the current bar."""
    _validate_window_size(window, 1)

    def build_label(w: SeriesWindow) -> str:
        return case_when(
            (
                f"volume > {w.trailing('avg(volume)', window)} * {literal(threshold)}",
                "量能異常",
            )
        )

    return Signal("Volume_Anomaly", ("volume",), build_label, lookback=window - 1)


# Listed in export column order.
STANDARD_SIGNALS = (
    ma_cross(),
    bollinger(),
    macd_cross(),
    trend(),
    macd_divergence(),
    return_anomaly(),
    rsi(),
    kd(),
    support_resistance(),
    volume_anomaly(),
    ema_cross(),
    cci(),
    williams_r(),
    momentum(),
)

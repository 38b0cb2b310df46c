"""Weighted buy and sell scores, and the verdict (``Trade_Signal``) derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from barsignals.functions.expressions import case_when, is_in, literal, quoted
from barsignals.schema import BUY, SELL, STRONG_BUY, STRONG_SELL

# Minimum score for a verdict. A strong verdict requires one additional point.
MIN_SIGNALS = 3.0

# Default weights: one per scored label column, plus one for an RSI that is near its threshold.
STANDARD_WEIGHTS = {
    "macd_div": 2.0,
    "ma_cross": 1.5,
    "macd_cross": 1.4,
    "ema_cross": 1.3,
    "rsi_signal": 1.2,
    "bb_signal": 1.0,
    "kd_signal": 1.0,
    "cci_signal": 0.9,
    "willr_signal": 0.8,
    "volume_anomaly": 0.7,
    "mom_signal": 0.6,
    "trend": 0.5,
    "rsi_near": 0.4,
}

# Standard rules for each side as (label column, label, weight name), in summation order.
SCORED_LABELS = {
    "buy": (
        ("MA_Cross", "突破MA20", "ma_cross"),
        ("MACD_Cross", "黃金交叉", "macd_cross"),
        ("EMA_Cross", "EMA黃金交叉", "ema_cross"),
        ("KD_Signal", "K上穿D", "kd_signal"),
        ("RSI_Signal", "超賣", "rsi_signal"),
        ("RSI_Signal", "接近超賣", "rsi_near"),
        ("BB_Signal", "突破下軌", "bb_signal"),
        ("MACD_Div", "底背離", "macd_div"),
        ("Trend", "偏多", "trend"),
        ("Volume_Anomaly", "量能異常", "volume_anomaly"),
        ("CCI_Signal", "CCI超賣", "cci_signal"),
        ("CCI_Signal", "CCI上穿零軸", "cci_signal"),
        ("WILLR_Signal", "WILLR超賣", "willr_signal"),
        ("MOM_Signal", "動量轉正", "mom_signal"),
        ("KD_Signal", "KD超賣", "kd_signal"),
    ),
    "sell": (
        ("MA_Cross", "跌破MA20", "ma_cross"),
        ("MACD_Cross", "死亡交叉", "macd_cross"),
        ("EMA_Cross", "EMA死亡交叉", "ema_cross"),
        ("KD_Signal", "K下穿D", "kd_signal"),
        ("RSI_Signal", "超買", "rsi_signal"),
        ("RSI_Signal", "接近超買", "rsi_near"),
        ("BB_Signal", "突破上軌", "bb_signal"),
        ("MACD_Div", "頂背離", "macd_div"),
        ("Trend", "偏空", "trend"),
        ("KD_Signal", "KD超買", "kd_signal"),
        ("CCI_Signal", "CCI超買", "cci_signal"),
        ("CCI_Signal", "CCI下穿零軸", "cci_signal"),
        ("WILLR_Signal", "WILLR超買", "willr_signal"),
        ("MOM_Signal", "動量轉負", "mom_signal"),
    ),
}

# SQL expressions that require the score and verdict columns.
HAS_VERDICT = "Trade_Signal != ''"
IS_BUY = is_in("Trade_Signal", (BUY, STRONG_BUY))
IS_SELL = is_in("Trade_Signal", (SELL, STRONG_SELL))
SIDE = f"CASE WHEN {IS_BUY} THEN 'buy' WHEN {IS_SELL} THEN 'sell' END"
SIDE_SCORE = f"CASE WHEN {IS_BUY} THEN Buy_Signals WHEN {IS_SELL} THEN Sell_Signals END"


class Rule(NamedTuple):
    """A scoring rule that adds ``weight`` to ``side`` ('buy' or 'sell') when ``column`` equals ``label``."""

    side: str
    column: str
    label: str
    weight: float


def standard_rules(weights: Mapping[str, float] | None = None) -> tuple[Rule, ...]:
    """Return the standard rules, with ``weights`` overriding the default weights by name."""
    merged_weights = STANDARD_WEIGHTS | dict(weights or {})
    if unknown_keys := merged_weights.keys() - STANDARD_WEIGHTS.keys():
        raise ValueError(
            f"unknown weights {sorted(unknown_keys)}; choose from {list(STANDARD_WEIGHTS)}"
        )
    return tuple(
        Rule(side, column, label, merged_weights[weight_name])
        for side, labels in SCORED_LABELS.items()
        for column, label, weight_name in labels
    )


def score_expr(rules: Iterable[Rule], side: str) -> str:
    """Sum the weights of the matching rules for ``side`` as doubles, in the order given.

    The floating-point sum is not rounded, so order matters: 1.4 + 0.7 + 0.9 is slightly less than 3.
    """
    terms = (
        f"if({quoted(rule.column)} = {literal(rule.label)}, {literal(rule.weight)}, 0D)"
        for rule in rules
        if rule.side == side
    )
    return f"({' + '.join(['0D', *terms])})"


def verdict_expr(
    min_signals: str, buy_score: str = "Buy_Signals", sell_score: str = "Sell_Signals"
) -> str:
    """Derive the verdict from the buy and sell scores. Any sell takes precedence, even over a strong buy."""
    return case_when(
        (f"{sell_score} >= {min_signals} + 1", STRONG_SELL),
        (f"{sell_score} >= {min_signals}", SELL),
        (f"{buy_score} >= {min_signals} + 1", STRONG_BUY),
        (f"{buy_score} >= {min_signals}", BUY),
    )


def signal_strength_expr(winning_score: str = SIDE_SCORE) -> str:
    """Format the winning side and its score to one decimal, e.g. 多頭4.2分 (long) or 空頭3.1分 (short)."""
    return f"coalesce(concat(if({IS_BUY}, '多頭', '空頭'), {format_one_decimal(winning_score)}, '分'), '')"


def format_one_decimal(number: str) -> str:
    """Format a double to one decimal, rounding its exact value half to even: 3.15 and 3.25 give 3.1 and 3.2."""
    tenths = f"rint({number} * 10)"
    # format_number costs about as much as all signals combined, so use it only for ties and large values.
    use_fast_path = f"abs({number}) < 1e6 AND abs({number} * 10 - {tenths}) < 0.5D"
    return f"if({use_fast_path}, string({tenths} / 10), replace(format_number({number}, 1), ','))"

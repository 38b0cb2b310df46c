"""What-if analysis: score attribution for trade signals, and parameter sweeps over signal settings and thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from barsignals.functions.expressions import (
    aggregate,
    filter_without_pushdown,
    comma_join,
    literal,
    quoted,
    with_columns,
)
from barsignals.functions.scores import (
    HAS_VERDICT,
    IS_BUY,
    IS_SELL,
    SIDE_SCORE,
    Rule,
    verdict_expr,
)
from barsignals.functions.signals import Signal
from barsignals.operators.analysis import STANDARD_RULES, label_bars
from barsignals.operators.outcomes import DEFAULT_HORIZON
from barsignals.operators.reports import SIGNAL_COUNT_COLUMNS
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS


def explain_trade_signals(
    results_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per trade signal and matched rule on the signal's side, with the rule's share of the score."""

    def build_rules_array(side: str) -> str:
        rule_structs = (
            f"struct({literal(rule.column.lower())} AS signal_name, {literal(rule.label)} AS signal_label,"
            f" {literal(rule.weight)} AS weight)"
            for rule in rules
            if rule.side == side
        )
        return f"array({comma_join(rule_structs)})"

    columns = dict.fromkeys(rule.column for rule in rules)
    label_cases = " ".join(
        f"WHEN {literal(column.lower())} THEN {quoted(column)}" for column in columns
    )
    return (
        filter_without_pushdown(results_df, HAS_VERDICT)
        .selectExpr(
            "*",
            f"inline(if({IS_BUY}, {build_rules_array('buy')}, {build_rules_array('sell')}))",
        )
        .where(f"signal_label = CASE signal_name {label_cases} END")
        .selectExpr(
            *KEY_COLUMNS,
            "signal_name",
            "Trade_Signal",
            "signal_label",
            "weight",
            f"try_divide(weight, {SIDE_SCORE}) AS score_share",
        )
    )


def sweep_signals(
    bars_df: DataFrame, variants: Mapping[tuple[str, str], Signal]
) -> DataFrame:
    """Count the bars and symbols labelled by each signal variant, per market and ``(rule_name, setting)``.

    All variants are computed in one pass over the bars.
    """
    signals = [
        replace(signal, column=f"_variant_{index}")
        for index, signal in enumerate(variants.values())
    ]
    series_counts_df = aggregate(
        label_bars(bars_df, signals).rows.groupBy(*SERIES_KEYS),
        bars="count(*)",
        **{signal.column: f"count_if({signal.column} != '')" for signal in signals},
    )
    stack_args = comma_join(
        f"{literal(rule)}, {literal(setting)}, {signal.column}"
        for (rule, setting), signal in zip(variants, signals)
    )
    unpivoted_df = series_counts_df.selectExpr(
        "market",
        "bars",
        f"stack({len(signals)}, {stack_args}) AS (rule_name, setting, labelled)",
    )
    return aggregate(
        unpivoted_df.groupBy("market", "rule_name", "setting"),
        bars="sum(bars)",
        labelled_bars="sum(labelled)",
        labelled_symbols="count_if(labelled > 0)",
    )


def sweep_thresholds(
    results: SeriesFrame, thresholds: Sequence[float], horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Count trade signals, buy/sell conflicts and correct predictions per market and threshold.

    A trade signal is evaluated against the close ``horizon`` bars later, provided both closes are positive.
    """
    future_close_df = results.windowed(
        lambda window: {"_later": window.lead("close_price", horizon)}, after=horizon
    ).rows
    moves_df = future_close_df.selectExpr(
        "*",
        "if(close_price > 0 AND _later > 0, sign(_later - close_price), null) AS move",
    )
    # Score pairs have low cardinality, so pre-aggregate and apply the thresholds to the counts instead of every bar.
    counts_df = aggregate(
        moves_df.groupBy("market", "Buy_Signals", "Sell_Signals", "move"),
        bars="count(*)",
    ).selectExpr(
        "*", f"explode(array({comma_join(map(literal, thresholds))})) AS min_signals"
    )

    def count_bars_if(condition: str) -> str:
        return f"sum(if({condition}, bars, 0))"

    return aggregate(
        with_columns(counts_df, {"Trade_Signal": verdict_expr("min_signals")}).groupBy(
            "market", "min_signals"
        ),
        **{
            name: count_bars_if(f"Trade_Signal = {literal(label)}")
            for name, label in SIGNAL_COUNT_COLUMNS.items()
        },
        conflicts=count_bars_if("least(Buy_Signals, Sell_Signals) >= min_signals"),
        judged=count_bars_if(f"{HAS_VERDICT} AND move IS NOT NULL"),
        hits=count_bars_if(f"({IS_BUY} AND move > 0) OR ({IS_SELL} AND move < 0)"),
    )

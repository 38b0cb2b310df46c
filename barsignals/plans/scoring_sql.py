"""DuckDB SQL that defines the expected results of the queries in `scoring`."""

from barsignals.plans import common_sql as sql

_RESCORED = sql.with_scores(
    f"(SELECT id, {', '.join(sql.LABELS)} FROM trade_signals_1d)"
)

SCORED_BARS = f"SELECT * FROM {sql.DAILY_RESULTS}"
BUY_SCORES = f"SELECT id, Buy_Signals FROM {_RESCORED}"
SELL_SCORES = f"SELECT id, Sell_Signals FROM {_RESCORED}"
TRADE_SIGNALS = f"SELECT id, Buy_Signals, Sell_Signals, Trade_Signal, Signal_Strength FROM {_RESCORED}"
SIGNAL_STRENGTHS = f"SELECT id, {sql.SIDE} AS side, {sql.SIDE_SCORE} AS score, Signal_Strength FROM {_RESCORED}"

PROFILE_SIGNALS = f"""
    SELECT profile_id, {sql.KEY}, Buy_Signals, Sell_Signals, Trade_Signal
    FROM {sql.with_profile_scores(sql.HISTORY)} WHERE Trade_Signal != ''"""

_RULE_ROWS = ", ".join(
    f"('{side}', '{column}', '{label}', {weight}::DOUBLE)"
    for side in sql.RULES
    for column, label, weight in sql.parse_rules(side)
)

SIGNAL_RULE_CONTRIBUTIONS = f"""
    SELECT {sql.KEY}, signal_name, Trade_Signal, signal_label, weight, weight / ({sql.SIDE_SCORE}) AS score_share
    FROM {sql.unpivot_fired_labels(sql.DAILY_RESULTS)}
    JOIN (VALUES {_RULE_ROWS}) rules(side, signal_name, signal_label, weight) USING (signal_name, signal_label)
    WHERE side = {sql.SIDE}"""

SIGNALS_PER_THRESHOLD = f"""
    SELECT market, min_signals,
        count(*) FILTER (Trade_Signal = '強烈買入') AS strong_buys, count(*) FILTER (Trade_Signal = '買入') AS buys,
        count(*) FILTER (Trade_Signal = '賣出') AS sells, count(*) FILTER (Trade_Signal = '強烈賣出') AS strong_sells,
        count(*) FILTER (Buy_Signals >= min_signals AND Sell_Signals >= min_signals) AS conflicts,
        count(*) FILTER (Trade_Signal != '' AND close_price > 0 AND later > 0) AS judged,
        count(*) FILTER (close_price > 0 AND later > 0
            AND ({sql.IS_BUY} AND later > close_price OR {sql.IS_SELL} AND later < close_price)) AS hits
    FROM (
        SELECT *, {sql.trade_signal_expr('min_signals')} AS Trade_Signal
        FROM (SELECT market, Buy_Signals, Sell_Signals, close_price,
                  lead(close_price, 5) OVER ({sql.SERIES_WINDOW}) AS later FROM {sql.DAILY_RESULTS}),
            (SELECT halves / 2 AS min_signals FROM range(4, 11) steps(halves)))
    GROUP BY ALL"""

"""Reference DuckDB SQL for the queries in `signals`."""

from barsignals.plans import common_sql as sql


def _build_label_query(bars_sql: str, label_column: str) -> str:
    return f"SELECT {sql.KEY}, {label_column} FROM {sql.with_labels(bars_sql, {label_column: sql.LABEL_RULES[label_column]})}"


MA_CROSSES = _build_label_query(sql.DAILY_BARS, "MA_Cross")
MACD_CROSSES = _build_label_query(sql.HOURLY_BARS, "MACD_Cross")
EMA_CROSSES = _build_label_query(sql.DAILY_BARS, "EMA_Cross")
MOMENTUM_TURNS = _build_label_query(sql.DAILY_BARS, "MOM_Signal")
KD_LABELS = _build_label_query(sql.HOURLY_BARS, "KD_Signal")
CCI_LABELS = _build_label_query(sql.HOURLY_BARS, "CCI_Signal")
MACD_DIVERGENCES = _build_label_query(sql.HOURLY_BARS, "MACD_Div")
RETURN_ANOMALIES = _build_label_query(sql.HOURLY_BARS, "Anomaly")
VOLUME_ANOMALIES = _build_label_query(sql.HOURLY_BARS, "Volume_Anomaly")
BAND_BREAKS = _build_label_query(sql.DAILY_BARS, "BB_Signal")
TRENDS = _build_label_query(sql.DAILY_BARS, "Trend")
RSI_ZONES = _build_label_query(sql.DAILY_BARS, "RSI_Signal")
SUPPORT_AND_RESISTANCE = _build_label_query(sql.DAILY_BARS, "SR_Signal")
WILLIAMS_R_ZONES = _build_label_query(sql.DAILY_BARS, "WILLR_Signal")

_GAP_LABEL_EXPR = """CASE WHEN open_price < lag(low_price) OVER w THEN 'gap_down'
    WHEN open_price > lag(high_price) OVER w THEN 'gap_up' ELSE '' END"""

SCORES_WITH_GAPS = f"""
    SELECT *, {sql.trade_signal_expr()} AS Trade_Signal FROM (
        SELECT {sql.KEY}, Gap_Signal, Buy_Signals + if(Gap_Signal = 'gap_up', 1, 0) AS Buy_Signals,
            Sell_Signals + if(Gap_Signal = 'gap_down', 1, 0) AS Sell_Signals
        FROM {sql.with_scores(sql.with_labels(sql.DAILY_BARS, sql.LABEL_RULES | {'Gap_Signal': _GAP_LABEL_EXPR}))})"""

_SWEEP_SETTINGS = (
    ("signal_macd_divergence", sql.divergence, [(5,), (10,), (20,)]),
    ("signal_return_anomaly", sql.return_anomaly, [(20, 2.5), (20, 3), (60, 3)]),
    ("signal_volume_anomaly", sql.volume_anomaly, [(10, 1.5), (20, 1.5), (20, 2)]),
    ("signal_rsi", sql.rsi, [(70, 30, 5), (80, 20, 5)]),
    ("signal_cci", sql.cci, [(100, -100), (200, -200)]),
    ("signal_willr", sql.williams_r, [(-20, -80), (-10, -90)]),
)

LABEL_COUNTS_PER_SETTING = f"WITH bars AS {sql.DAILY_BARS} " + " UNION ALL ".join(
    f"""SELECT market, '{rule_name}' AS rule_name, '{'/'.join(map(str, params))}' AS setting, count(*) AS bars,
            count(*) FILTER (found != '') AS labelled_bars,
            count(DISTINCT symbol) FILTER (found != '') AS labelled_symbols
        FROM {sql.with_labels('bars', {'found': rule(*params)})} GROUP BY market"""
    for rule_name, rule, param_sets in _SWEEP_SETTINGS
    for params in param_sets
)

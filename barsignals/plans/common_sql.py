"""DuckDB SQL fragments shared by the reference queries. Subqueries are wrapped in parentheses."""

INDICATORS = "ma5 ma20 bb_upper bb_lower dif macd rsi_14 k_value d_value ema12 ema26 cci willr mom".split()
NUMERIC_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    *INDICATORS,
]
LABELS = (
    "MA_Cross BB_Signal MACD_Cross Trend MACD_Div RSI_Signal KD_Signal SR_Signal Volume_Anomaly EMA_Cross"
    " CCI_Signal WILLR_Signal MOM_Signal Anomaly"
).split()
VALUE_COLUMNS = [
    "close_price",
    "Trade_Signal",
    "Signal_Strength",
    "Buy_Signals",
    "Sell_Signals",
    *LABELS,
]

KEY = "market, symbol, datetime"
NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_COLUMNS)
VALUE_COLUMNS_SQL = ", ".join(f"{name} AS {name}" for name in VALUE_COLUMNS)
HAS_KEY = "symbol IS NOT NULL AND datetime IS NOT NULL"
SERIES_WINDOW = "PARTITION BY market, symbol ORDER BY datetime"
IS_BUY = "Trade_Signal IN ('買入', '強烈買入')"
IS_SELL = "Trade_Signal IN ('賣出', '強烈賣出')"
SIDE = f"CASE WHEN {IS_BUY} THEN 'buy' WHEN {IS_SELL} THEN 'sell' END"
SIDE_SCORE = f"CASE WHEN {IS_BUY} THEN Buy_Signals WHEN {IS_SELL} THEN Sell_Signals END"

# The standard scoring rules as 'column label weight', in the order their weights are summed.
RULES = {
    "buy": "ma_cross 突破MA20 1.5; macd_cross 黃金交叉 1.4; ema_cross EMA黃金交叉 1.3; kd_signal K上穿D 1.0;"
    " rsi_signal 超賣 1.2; rsi_signal 接近超賣 0.4; bb_signal 突破下軌 1.0; macd_div 底背離 2.0; trend 偏多 0.5;"
    " volume_anomaly 量能異常 0.7; cci_signal CCI超賣 0.9; cci_signal CCI上穿零軸 0.9; willr_signal WILLR超賣 0.8;"
    " mom_signal 動量轉正 0.6; kd_signal KD超賣 1.0",
    "sell": "ma_cross 跌破MA20 1.5; macd_cross 死亡交叉 1.4; ema_cross EMA死亡交叉 1.3; kd_signal K下穿D 1.0;"
    " rsi_signal 超買 1.2; rsi_signal 接近超買 0.4; bb_signal 突破上軌 1.0; macd_div 頂背離 2.0; trend 偏空 0.5;"
    " kd_signal KD超買 1.0; cci_signal CCI超買 0.9; cci_signal CCI下穿零軸 0.9; willr_signal WILLR超買 0.8;"
    " mom_signal 動量轉負 0.6",
}


def parse_rules(side: str) -> list[list[str]]:
    return [rule.split() for rule in RULES[side].split(";")]


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def with_finite(table: str, columns: list[str] = NUMERIC_COLUMNS) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in columns)}) FROM {table})"


def latest(table: str, version: str) -> str:
    return f"""(SELECT * FROM {table} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {version} DESC) = 1)"""


def _crossover_cases(line: str, level: str, up_label: str, down_label: str) -> str:
    return f"""WHEN {line} > {level} AND lag({line}) OVER w <= lag({level}) OVER w THEN '{up_label}'
        WHEN {line} < {level} AND lag({line}) OVER w >= lag({level}) OVER w THEN '{down_label}'"""


def divergence(bars: int = 10) -> str:
    lookback = f"OVER (w ROWS BETWEEN {bars} PRECEDING AND 1 PRECEDING)"
    return f"""CASE WHEN count(close_price) {lookback} < {bars} OR count(dif) {lookback} < {bars} THEN ''
        WHEN close_price > max(close_price) {lookback} AND dif < max(dif) {lookback} THEN '頂背離'
        WHEN close_price < min(close_price) {lookback} AND dif > min(dif) {lookback} THEN '底背離' ELSE '' END"""


def return_anomaly(bars: int = 20, limit: float = 3) -> str:
    rolling = f"OVER (w ROWS {bars - 1} PRECEDING)"
    return f"""CASE WHEN count(change) {rolling} = {bars} AND min(change) {rolling} < max(change) {rolling}
        AND abs(change - avg(change) {rolling}) / stddev_samp(change) {rolling} > {limit} THEN 'Anomaly' ELSE '' END"""


def volume_anomaly(bars: int = 20, factor: float = 1.5) -> str:
    return f"if(volume > avg(volume) OVER (w ROWS {bars - 1} PRECEDING) * {factor}::DOUBLE, '量能異常', '')"


def rsi(high: int = 70, low: int = 30, margin: int = 5) -> str:
    return f"""CASE WHEN rsi_14 >= {high} THEN '超買' WHEN rsi_14 >= {high - margin} THEN '接近超買'
        WHEN rsi_14 <= {low} THEN '超賣' WHEN rsi_14 <= {low + margin} THEN '接近超賣' ELSE '' END"""


def cci(high: int = 100, low: int = -100) -> str:
    return f"""CASE {_crossover_cases('cci', '0', 'CCI上穿零軸', 'CCI下穿零軸')}
        WHEN cci <= {low} THEN 'CCI超賣' WHEN cci >= {high} THEN 'CCI超買' ELSE '' END"""


def williams_r(high: int = -20, low: int = -80) -> str:
    return f"CASE WHEN willr <= {low} THEN 'WILLR超賣' WHEN willr >= {high} THEN 'WILLR超買' ELSE '' END"


LABEL_RULES = {
    "MA_Cross": f"CASE {_crossover_cases('ma5', 'ma20', '突破MA20', '跌破MA20')} ELSE '' END",
    "BB_Signal": "CASE WHEN close_price < bb_lower THEN '突破下軌' WHEN close_price > bb_upper THEN '突破上軌' ELSE '' END",
    "MACD_Cross": f"CASE {_crossover_cases('dif', 'macd', '黃金交叉', '死亡交叉')} ELSE '' END",
    "Trend": "if(close_price > ma20, '偏多', '偏空')",
    "MACD_Div": divergence(),
    "Anomaly": return_anomaly(),
    "RSI_Signal": rsi(),
    "KD_Signal": f"""CASE WHEN k_value < 20 AND d_value < 20 THEN 'KD超賣'
        WHEN k_value > 80 AND d_value > 80 THEN 'KD超買' {_crossover_cases('k_value', 'd_value', 'K上穿D', 'K下穿D')} ELSE '' END""",
    "SR_Signal": """CASE WHEN close_price <= bb_lower * 1.02::DOUBLE THEN '接近支撐位'
        WHEN close_price >= bb_upper * 0.98::DOUBLE THEN '接近壓力位' ELSE '' END""",
    "Volume_Anomaly": volume_anomaly(),
    "EMA_Cross": f"CASE {_crossover_cases('ema12', 'ema26', 'EMA黃金交叉', 'EMA死亡交叉')} ELSE '' END",
    "CCI_Signal": cci(),
    "WILLR_Signal": williams_r(),
    "MOM_Signal": f"CASE {_crossover_cases('mom', '0', '動量轉正', '動量轉負')} ELSE '' END",
}


def with_labels(bars: str, rules: dict[str, str] = LABEL_RULES) -> str:
    """Add one label column per rule to ``bars``. Rules may use the window ``w`` and the bar's return ``change``."""
    return f"""(
        SELECT * EXCLUDE (filled, change), {', '.join(f'{rule} AS {name}' for name, rule in rules.items())}
        FROM (
            SELECT *, filled / nullif(lag(filled) OVER ({SERIES_WINDOW}), 0) - 1 AS change
            FROM (SELECT *, last_value(close_price IGNORE NULLS) OVER ({SERIES_WINDOW}) AS filled FROM {bars}))
        WINDOW w AS ({SERIES_WINDOW}))"""


def trade_signal_expr(threshold: str = "3") -> str:
    return f"""CASE WHEN Sell_Signals >= {threshold} + 1 THEN '強烈賣出' WHEN Sell_Signals >= {threshold} THEN '賣出'
        WHEN Buy_Signals >= {threshold} + 1 THEN '強烈買入' WHEN Buy_Signals >= {threshold} THEN '買入' ELSE '' END"""


def with_scores(relation: str) -> str:
    """Add the buy and sell scores, trade signal and signal strength to a labelled ``relation``."""
    buy_score, sell_score = (
        " + ".join(
            f"if({column} = '{label}', {weight}::DOUBLE, 0::DOUBLE)"
            for column, label, weight in parse_rules(side)
        )
        for side in RULES
    )
    return f"""(
        SELECT *, CASE WHEN {IS_BUY} THEN printf('多頭%.1f分', Buy_Signals)
            WHEN {IS_SELL} THEN printf('空頭%.1f分', Sell_Signals) ELSE '' END AS Signal_Strength
        FROM (SELECT *, {trade_signal_expr()} AS Trade_Signal
              FROM (SELECT *, {buy_score} AS Buy_Signals, {sell_score} AS Sell_Signals FROM {relation})))"""


def build_results_query(bars: str) -> str:
    return f"(SELECT {KEY}, {VALUE_COLUMNS_SQL} FROM {with_scores(with_labels(bars))})"


def upsert_into_history(results: str) -> str:
    """Select the stored history after upserting ``results``. Inserted rows get a null id, as theirs is arbitrary."""
    merged_columns = ", ".join(
        f"if(fresh.market IS NULL, stored.{name}, fresh.{name}) AS {name}"
        for name in VALUE_COLUMNS
    )
    return f"""(
        SELECT id AS stored_id, market, datetime, symbol, {merged_columns}
        FROM trade_signals_1d stored FULL JOIN {results} fresh USING ({KEY}))"""


def parse_symbols(entries: str) -> str:
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    tokens = f"flatten(list_transform(coalesce({entries}, []), lambda entry: string_split(entry, ',')))"
    trimmed = f"list_transform({tokens}, lambda piece: regexp_replace(piece, '^{whitespace}|{whitespace}$', '', 'g'))"
    return f"list_distinct(list_filter({trimmed}, lambda piece: piece != ''))"


DAILY_BARS = latest(with_finite("stock_data_1d"), "bar_id")
HOURLY_BARS = latest(with_finite("stock_data_1h"), "bar_id")
FEED_BARS = latest(with_finite("bar_feed"), "feed_id")
DAILY_RESULTS = build_results_query(DAILY_BARS)
HOURLY_RESULTS = build_results_query(HOURLY_BARS)
BARS_AFTER_FEED = f"""(
    SELECT {KEY}, CASE WHEN feed_id IS NULL THEN 'kept' WHEN bar_id IS NULL THEN 'inserted' ELSE 'replaced' END
        AS outcome, {', '.join(f'if(feed_id IS NULL, loaded.{name}, feed.{name}) AS {name}' for name in NUMERIC_COLUMNS)}
    FROM {DAILY_BARS} loaded FULL JOIN {FEED_BARS} feed USING ({KEY}))"""

HISTORY = latest(f"(SELECT id, {KEY}, {VALUE_COLUMNS_SQL} FROM trade_signals_1d)", "id")
PRICED_HISTORY = (
    f"(SELECT * FROM {HISTORY} WHERE isfinite(close_price) AND close_price > 0)"
)
HISTORY_WITH_OUTCOMES = f"""(
    SELECT *, lead(close_price, 5) OVER w AS later_close, lead(datetime, 5) OVER w AS later_time
    FROM {PRICED_HISTORY} WINDOW w AS ({SERIES_WINDOW}) QUALIFY later_close IS NOT NULL)"""

WATCHED_SYMBOLS = f"(SELECT watchlist_id, market, unnest({parse_symbols('entries')}) AS symbol FROM watchlists)"
WATCHED_BARS = f"""(
    SELECT * FROM {DAILY_BARS} bar WHERE EXISTS (
        SELECT 1 FROM watchlists LEFT JOIN {WATCHED_SYMBOLS} watched USING (watchlist_id)
        WHERE watchlists.market = bar.market AND coalesce(watched.symbol, '2317') IN (bar.symbol, 'Unknown')))"""


def unpivot_fired_labels(relation: str) -> str:
    """Unpivot the label columns of ``relation`` to ``signal_name`` and ``signal_label``, dropping null and ''."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest({[name.lower() for name in LABELS]}) AS signal_name,
                unnest([{', '.join(LABELS)}]) AS signal_label FROM {relation})
        WHERE signal_label != '')"""


def with_profile_scores(relation: str) -> str:
    """Cross join the stored results in ``relation`` with the profiles, recomputing the scores and trade signal."""
    label_cases = " ".join(f"WHEN '{name.lower()}' THEN {name}" for name in LABELS)

    def build_score_expr(side: str) -> str:
        rule_matches = f"r.side = '{side}' AND isfinite(r.weight) AND r.signal_label = CASE r.signal_name {label_cases} END"
        weights = f"list_transform(coalesce(rules, []), lambda r: if({rule_matches}, r.weight, 0::DOUBLE))"
        return f"list_reduce(list_prepend(0::DOUBLE, {weights}), lambda total, weight: total + weight)"

    return f"""(
        SELECT *, {trade_signal_expr('threshold')} AS Trade_Signal FROM (
            SELECT stored.* EXCLUDE (Buy_Signals, Sell_Signals, Trade_Signal), profile_id,
                coalesce({finite_or_null('min_signals')}, 3) AS threshold,
                {build_score_expr('buy')} AS Buy_Signals, {build_score_expr('sell')} AS Sell_Signals
            FROM {relation} stored, score_profiles))"""

"""Reference DuckDB SQL for the queries in `upkeep`."""

from barsignals.plans import common_sql as sql

_ALL_BARS = "(SELECT '1d' AS bar_period, * FROM stock_data_1d UNION ALL SELECT '1h', * FROM stock_data_1h)"
_QUALITY_CHECKS = {
    "no_symbol": "symbol IS NULL",
    "odd_symbol": "symbol = '' OR length(symbol) > 20 OR starts_with(symbol, ' ') OR ends_with(symbol, ' ')",
    "no_time": "datetime IS NULL",
    "superseded": f"{sql.HAS_KEY} AND bar_id < newest",
    "bad_close": "close_price IS NULL OR close_price <= 0",
    "bad_range": "high_price < low_price",
    "bad_volume": "volume < 0",
    "missing_indicator": " OR ".join(f"{name} IS NULL" for name in sql.INDICATORS),
    "bad_oscillator": "least(rsi_14, k_value, d_value, -willr) < 0 OR greatest(rsi_14, k_value, d_value, -willr) > 100",
}

BAR_QUALITY_VIOLATIONS = f"""
    WITH bars AS (
        SELECT *, max(bar_id) OVER (PARTITION BY bar_period, {sql.KEY}) AS newest FROM {sql.with_finite(_ALL_BARS)})
    """ + " UNION ALL ".join(
    f"SELECT bar_period, bar_id, '{check_name}' AS fault FROM bars WHERE {condition}"
    for check_name, condition in _QUALITY_CHECKS.items()
)

MISMATCHED_AVERAGES = f"""
    SELECT * FROM (
        SELECT {sql.KEY}, unnest(['ma5', 'ma20', 'ema12', 'ema26']) AS indicator,
            unnest([ma5, ma20, ema12, ema26]) AS delivered, unnest(expectations) AS expected
        FROM (
            SELECT *, [
                if(count(close_price) OVER short = 5, avg(close_price) OVER short, NULL),
                if(count(close_price) OVER long = 20, avg(close_price) OVER long, NULL),
                lag(ema12) OVER w + 2 / 13 * (close_price - lag(ema12) OVER w),
                lag(ema26) OVER w + 2 / 27 * (close_price - lag(ema26) OVER w)] AS expectations
            FROM {sql.DAILY_BARS}
            WINDOW w AS ({sql.SERIES_WINDOW}), short AS ({sql.SERIES_WINDOW} ROWS 4 PRECEDING),
                long AS ({sql.SERIES_WINDOW} ROWS 19 PRECEDING)))
    WHERE abs(delivered - expected) > 0.005 * abs(delivered) + 1e-7"""

MISSING_DAYS = f"""
    WITH days AS (SELECT DISTINCT market, symbol, datetime::DATE AS day FROM stock_data_1d WHERE {sql.HAS_KEY}),
    steps AS (SELECT *, lead(day) OVER (PARTITION BY market, symbol ORDER BY day) AS next_day FROM days)
    SELECT market, symbol, min(trading_day) AS gap_start, max(trading_day) AS gap_end, count(*) AS missing_days
    FROM steps JOIN (SELECT DISTINCT market, day AS trading_day FROM days) USING (market)
    WHERE day < trading_day AND trading_day < next_day GROUP BY market, symbol, day"""

BARS_AFTER_FEED = f"SELECT * FROM {sql.BARS_AFTER_FEED}"

RESULTS_CHANGED_BY_FEED = f"""
    WITH old AS {sql.DAILY_RESULTS}
    SELECT {sql.KEY}, if(known, 'updated', 'inserted') AS outcome, {sql.VALUE_COLUMNS_SQL}
    FROM (SELECT * FROM {sql.build_results_query(sql.BARS_AFTER_FEED)} EXCEPT SELECT * FROM old)
    LEFT JOIN (SELECT {sql.KEY}, true AS known FROM old) USING ({sql.KEY})"""

BACKFILLED_RANGE = f"""
    SELECT * FROM {sql.upsert_into_history(sql.DAILY_RESULTS)}
    WHERE datetime >= TIMESTAMP '2024-10-01' AND datetime < TIMESTAMP '2024-12-01'"""

SIGNAL_DIFFERENCES = f"""
    SELECT {sql.KEY},
        CASE WHEN id IS NULL THEN 'missing' WHEN fresh.market IS NULL THEN 'no_bar' ELSE 'changed' END AS finding,
        id AS stored_id, stored.Trade_Signal AS stored_verdict, fresh.Trade_Signal AS fresh_verdict
    FROM {sql.HISTORY} stored FULL JOIN {sql.DAILY_RESULTS} fresh USING ({sql.KEY})
    WHERE finding != 'changed' OR stored_verdict IS DISTINCT FROM fresh_verdict"""

COMPACTED_HISTORY = f"""
    SELECT id, market, datetime, symbol, {sql.VALUE_COLUMNS_SQL}, copies
    FROM {sql.HISTORY}
    JOIN (SELECT {sql.KEY}, count(*) AS copies FROM trade_signals_1d GROUP BY ALL) USING ({sql.KEY})"""

_VALUES_STRUCT = f"struct_pack({', '.join(sql.VALUE_COLUMNS)})"
_EARLY_BARS = sql.latest(
    sql.with_finite("(FROM stock_data_1h WHERE loaded_at < TIMESTAMP '2024-12-24')"),
    "bar_id",
)

SERIES_AFTER_CYCLE = f"""
    WITH analysed AS MATERIALIZED (
        SELECT '1d' AS bar_period, stored_id, {sql.KEY}, {sql.VALUE_COLUMNS_SQL}
        FROM {sql.upsert_into_history(sql.DAILY_RESULTS)} WHERE {sql.HAS_KEY}
        UNION ALL SELECT '1h', NULL, * FROM {sql.build_results_query(_EARLY_BARS)}),
    surviving AS (
        SELECT bar_period, {sql.KEY}, {_VALUES_STRUCT} AS old, count(*) OVER same - 1 AS dropped
        FROM analysed WINDOW same AS (PARTITION BY bar_period, {sql.KEY})
        QUALIFY stored_id IS NULL OR stored_id = max(stored_id) OVER same),
    revised AS (
        SELECT '1d' AS bar_period, {sql.KEY}, {_VALUES_STRUCT} AS new FROM ({RESULTS_CHANGED_BY_FEED})
        UNION ALL SELECT '1h', {sql.KEY}, {_VALUES_STRUCT} FROM {sql.HOURLY_RESULTS}),
    bars AS (
        SELECT *, coalesce(new, old) AS last, (coalesce(new, old)).Trade_Signal != '' AS judged
        FROM surviving FULL JOIN revised USING (bar_period, {sql.KEY}))
    SELECT bar_period, market, symbol, count(*) AS total_bars, count(*) FILTER (judged) AS signal_bars,
        count(*) FILTER (dropped IS NULL) AS inserted,
        count(*) FILTER (dropped IS NOT NULL AND last IS DISTINCT FROM old) AS updated,
        coalesce(sum(dropped), 0)::BIGINT AS dropped, max(datetime) AS last_time,
        max(datetime) FILTER (judged) AS verdict_time,
        arg_max(last.Trade_Signal, datetime) FILTER (judged) AS Trade_Signal,
        arg_max_null(last.Signal_Strength, datetime) FILTER (judged) AS Signal_Strength
    FROM bars GROUP BY bar_period, market, symbol"""

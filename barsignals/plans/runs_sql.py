"""DuckDB SQL that defines the expected results of the jobs in `runs`.

The ``id`` column is omitted because new IDs may be assigned in any order.
"""

from barsignals.plans import common_sql as sql
from barsignals.plans.scans_sql import CONFORMED_BATCH, PARSED_TIME, RESOLVED_REQUESTS

_STORED_COLUMNS = f"market, datetime, symbol, {sql.VALUE_COLUMNS_SQL}"

HISTORY_WITH_WATCHED_RESULTS = f"SELECT * FROM {sql.upsert_into_history(sql.build_results_query(sql.WATCHED_BARS))}"
HISTORY_WITH_ALL_RESULTS = f"SELECT * FROM {sql.upsert_into_history(sql.DAILY_RESULTS)}"
HOURLY_RESULT_TABLE = f"SELECT {_STORED_COLUMNS} FROM {sql.HOURLY_RESULTS}"
STORABLE_DAILY_RESULTS = (
    f"SELECT {_STORED_COLUMNS} FROM {sql.DAILY_RESULTS} WHERE length(symbol) <= 20"
)

_UNKNOWN_SYMBOL_BARS = f"""(
    SELECT * REPLACE ({PARSED_TIME} AS datetime), '' AS market, 'Unknown' AS symbol FROM {sql.with_finite('prices')})"""

UNKNOWN_SYMBOL_RESULT_TABLE = f"""
    SELECT datetime, symbol, {sql.VALUE_COLUMNS_SQL} FROM {sql.build_results_query(sql.latest(_UNKNOWN_SYMBOL_BARS, 'bar_id'))}"""

_ALL_PERIOD_RESULTS = f"""(
    SELECT '1d' AS bar_period, * FROM {sql.DAILY_RESULTS} UNION ALL SELECT '1h', * FROM {sql.HOURLY_RESULTS})"""

REQUEST_OUTCOMES = f"""
    WITH runs AS (
        SELECT *, source_table IN ('stock_data_1d', 'stock_data_1h') AND market IN ('market_stock_tw',
            'market_stock_us', 'market_etf', 'market_index', 'market_forex', 'market_crypto', 'market_futures') AS known
        FROM ({RESOLVED_REQUESTS})),
    series AS (
        SELECT bar_period, market, symbol, count(*) AS bars, count(*) FILTER (Trade_Signal != '') AS verdicts
        FROM {_ALL_PERIOD_RESULTS} GROUP BY ALL)
    SELECT request_id, runs.symbol, runs.market, target_table,
        CASE WHEN NOT known THEN 'no_table' WHEN count(bars) = 0 THEN 'no_data' ELSE 'done' END AS status,
        coalesce(sum(bars), 0)::BIGINT AS bars, coalesce(sum(verdicts), 0)::BIGINT AS verdicts
    FROM runs LEFT JOIN series ON known AND source_table = 'stock_data_' || bar_period
        AND runs.market = series.market AND runs.symbol IN (series.symbol, 'Unknown')
    GROUP BY request_id, runs.symbol, runs.market, target_table, known"""

ROW_COUNT_AUDIT = f"""
    WITH read AS (
        SELECT bar_period, market, count(*) AS rows_read, count(*) FILTER (NOT ({sql.HAS_KEY})) AS rejected,
            count(*) FILTER ({sql.HAS_KEY}) - count(DISTINCT (symbol, datetime)) FILTER ({sql.HAS_KEY}) AS superseded
        FROM (SELECT '1d' AS bar_period, * FROM stock_data_1d UNION ALL SELECT '1h', * FROM stock_data_1h)
        GROUP BY ALL),
    stored AS (SELECT '1d' AS bar_period, {sql.KEY}, count(*) AS copies FROM trade_signals_1d GROUP BY ALL),
    saved AS (
        SELECT bar_period, market, count(copies) AS updated, count(*) - count(copies) AS inserted,
            count(*) FILTER (Trade_Signal != '') AS verdicts
        FROM {_ALL_PERIOD_RESULTS} LEFT JOIN stored USING (bar_period, {sql.KEY}) GROUP BY ALL)
    SELECT read.*, coalesce(updated, 0) AS updated, coalesce(inserted, 0) AS inserted,
        coalesce(verdicts, 0) AS verdicts, (coalesce(kept, 0) + coalesce(inserted, 0))::BIGINT AS stored_rows
    FROM read LEFT JOIN saved USING (bar_period, market)
    LEFT JOIN (SELECT bar_period, market, sum(copies) AS kept FROM stored GROUP BY ALL) USING (bar_period, market)"""

EXPORTED_BARS = f"SELECT * REPLACE (nullif(note, '') AS note) FROM {sql.with_scores(sql.with_labels(sql.DAILY_BARS))}"

EXPORTED_FILES = f"""
    SELECT market, symbol, regexp_replace(symbol, '[^0-9A-Za-z]+', '_', 'g') || '_stock_data_1h.csv' AS export_name,
        count(*) AS bars, count(*) FILTER (Trade_Signal != '') AS verdicts,
        min(datetime) AS first_time, max(datetime) AS last_time
    FROM {sql.HOURLY_RESULTS} GROUP BY ALL"""

_WATCHED_AFTER_FEED = f"""(
    SELECT * FROM {sql.BARS_AFTER_FEED} bar WHERE EXISTS (
        SELECT 1 FROM watchlists LEFT JOIN {sql.WATCHED_SYMBOLS} watched USING (watchlist_id)
        WHERE watchlists.market = bar.market AND coalesce(watched.symbol, '2317') IN (bar.symbol, 'Unknown')))"""

ACCUMULATED_FILES = f"""
    WITH second AS MATERIALIZED {sql.build_results_query(_WATCHED_AFTER_FEED)},
    exported AS (
        SELECT *, row_number() OVER (PARTITION BY market, symbol, Trade_Signal != '' ORDER BY datetime DESC) AS age
        FROM (FROM second UNION ALL FROM {sql.DAILY_RESULTS} ANTI JOIN second USING (market, symbol)))
    SELECT market, symbol, regexp_replace(symbol, '[^0-9A-Za-z]+', '_', 'g') || '_stock_data_1d.csv' AS export_name,
        count(*) AS bars, count(*) FILTER (Trade_Signal != '') AS verdicts,
        min(datetime) AS first_time, max(datetime) AS last_time,
        coalesce(string_agg(format('{{}}: {{}} ({{}})', datetime::DATE, Trade_Signal, Signal_Strength), '; '
            ORDER BY datetime) FILTER (Trade_Signal != '' AND age <= 3), '') AS latest_signals
    FROM exported GROUP BY market, symbol"""

ACCEPTED_BATCH = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({CONFORMED_BATCH})) WHERE {sql.HAS_KEY} AND length(symbol) <= 20
    QUALIFY count(*) OVER (PARTITION BY {sql.KEY}) = 1"""

HISTORY_WITH_BATCH = f"SELECT * FROM {sql.upsert_into_history(f'({ACCEPTED_BATCH})')}"

ID_ORIGINS = f"SELECT {sql.KEY}, if(stored_id IS NULL, 'assigned', 'kept') AS origin FROM ({HISTORY_WITH_BATCH})"

DATABASE_HISTORY_WITH_BATCH = f"""
    SELECT * FROM {sql.with_finite(f'({HISTORY_WITH_BATCH})', ['close_price', 'Buy_Signals', 'Sell_Signals'])}"""

_COMBINED_RUN_RESULTS = f"""(
    FROM ({ACCEPTED_BATCH}) UNION ALL BY NAME
    FROM {sql.build_results_query(sql.WATCHED_BARS)} ANTI JOIN ({ACCEPTED_BATCH}) USING ({sql.KEY})
    WHERE length(symbol) <= 20)"""

DATABASE_HISTORY_WITH_BOTH_RUNS = f"""
    FROM {sql.with_finite(sql.upsert_into_history(_COMBINED_RUN_RESULTS), ['close_price', 'Buy_Signals', 'Sell_Signals'])}"""

"""DuckDB SQL that defines the expected results of the queries in `scans`."""

from barsignals.plans import common_sql as sql

NUMBERED_BARS = f"""
    SELECT {sql.KEY}, row_number() OVER ({sql.SERIES_WINDOW}) AS bar_no, bar_id, {sql.NUMERIC_COLUMNS_SQL} FROM {sql.DAILY_BARS}"""

_RANGES_CTE = """
    WITH RECURSIVE starts AS (
        SELECT market, 1 AS range_no, min(datetime) AS range_start, max(datetime) AS last_time
        FROM stock_data_1h WHERE datetime IS NOT NULL GROUP BY market
        UNION ALL
        SELECT market, range_no + 1, range_start + INTERVAL 3 MONTH, last_time
        FROM starts WHERE range_start + INTERVAL 3 MONTH <= last_time),
    ranges AS (SELECT market, range_no, range_start, range_start + INTERVAL 3 MONTH AS range_end FROM starts)"""
_IN_RANGE = (
    "bar.market = ranges.market AND datetime >= range_start AND datetime < range_end"
)

ROWS_PER_RANGE = f"""{_RANGES_CTE}
    SELECT ranges.*, count(bar_id) AS row_count, count(DISTINCT symbol) AS symbols
    FROM ranges LEFT JOIN stock_data_1h bar ON {_IN_RANGE} GROUP BY ALL
    UNION ALL
    SELECT market, 0, NULL, NULL, count(*), count(DISTINCT symbol)
    FROM stock_data_1h WHERE datetime IS NULL GROUP BY market"""

ROWS_WITH_RANGE = f"""{_RANGES_CTE}
    SELECT bar_id, coalesce(range_no, 0) AS range_no, bar.market, symbol, datetime, close_price
    FROM {sql.with_finite('stock_data_1h')} bar LEFT JOIN ranges ON {_IN_RANGE}"""

ROWS_OF_ONE_SYMBOL = f"""
    SELECT bar_id, row_number() OVER (ORDER BY datetime NULLS LAST, bar_id) AS row_no, datetime, close_price, volume
    FROM {sql.with_finite('stock_data_1h')} WHERE market = 'market_crypto' AND symbol = 'ZYQORA-USD'"""

ROW_ORDER = f"""
    SELECT bar_id, {sql.KEY}, row_number() OVER ({sql.SERIES_WINDOW} NULLS LAST, bar_id) AS row_no FROM stock_data_1h"""

RESOLVED_REQUESTS = f"""
    SELECT request_id, unnest(if(len(symbols) = 0, ['2317'], symbols)) AS symbol, market, source_table,
        'trade_signals' || if(contains(source_table, '_'), '_' || string_split(source_table, '_')[-1], '')
            AS target_table
    FROM (
        SELECT request_id, {sql.parse_symbols('list_concat(symbol_args, symbol_opts)')} AS symbols,
            coalesce(database_arg, CASE WHEN market_flag IN ('tw', 'us') THEN 'market_stock_' || market_flag
                WHEN market_flag IN ('etf', 'index', 'forex', 'crypto', 'futures') THEN 'market_' || market_flag
                ELSE 'market_stock_tw' END) AS market,
            coalesce(table_arg, if(period_flag = '1h', 'stock_data_1h', 'stock_data_1d')) AS typed,
            replace(replace(string_split(typed, '.')[-1], '[', ''), ']', '') AS source_table
        FROM run_requests)"""

_ALL_PERIOD_KEYS = f"""(
    SELECT '1d' AS bar_period, {sql.KEY} FROM stock_data_1d UNION ALL SELECT '1h', {sql.KEY} FROM stock_data_1h)"""

REQUESTED_DATASETS = f"""
    SELECT market, source_table, requests, coalesce(row_count, 0) AS row_count, coalesce(symbols, 0) AS symbols
    FROM (SELECT market, source_table, count(DISTINCT request_id) AS requests FROM ({RESOLVED_REQUESTS}) GROUP BY ALL)
    LEFT JOIN (
        SELECT market, 'stock_data_' || bar_period AS source_table, count(*) AS row_count,
            count(DISTINCT symbol) AS symbols
        FROM {_ALL_PERIOD_KEYS} GROUP BY ALL) USING (market, source_table)"""

WATCHED_CLOSES = f"SELECT {sql.KEY}, bar_id, close_price FROM {sql.WATCHED_BARS}"

PARSED_TIME = r"""
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND datetime NOT LIKE '0000%' THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"""

PARSED_TIMES = (
    f"SELECT bar_id, datetime AS raw_datetime, {PARSED_TIME} AS datetime FROM prices"
)

BARS_PER_INSTRUMENT = f"""
    SELECT bar_period, market, symbol, count(*) AS row_count, count(DISTINCT datetime) AS bar_count,
        min(datetime) AS first_time, max(datetime) AS last_time
    FROM {_ALL_PERIOD_KEYS} GROUP BY ALL"""

MARKET_TIME_BOUNDS = f"""
    SELECT bar_period, market, count(*) AS row_count, min(datetime) AS first_time, max(datetime) AS last_time
    FROM {_ALL_PERIOD_KEYS} GROUP BY ALL"""

CONFORMED_BATCH = f"""
    SELECT market, datetime, symbol, {sql.VALUE_COLUMNS_SQL}
    FROM (SELECT *, '' AS Anomaly
          FROM {sql.with_finite('signal_batch', ['close_price', 'buy_signals', 'sell_signals'])})"""

"""DuckDB SQL that defines the expected results of the queries in `reports`."""

from barsignals.plans import common_sql as sql

_COVERAGE_AGGS = """count(*) AS total_bars, count(*) FILTER (Trade_Signal != '') AS signal_bars,
    100 * signal_bars / total_bars AS signal_pct"""

RUN_SUMMARY = f"""
    SELECT market, symbol, {_COVERAGE_AGGS},
        count(*) FILTER (Trade_Signal = '強烈買入') AS strong_buys, count(*) FILTER (Trade_Signal = '買入') AS buys,
        count(*) FILTER (Trade_Signal = '賣出') AS sells, count(*) FILTER (Trade_Signal = '強烈賣出') AS strong_sells,
        avg(Buy_Signals) FILTER ({sql.IS_BUY}) AS avg_buy, max(Buy_Signals) FILTER ({sql.IS_BUY}) AS max_buy,
        avg(Sell_Signals) FILTER ({sql.IS_SELL}) AS avg_sell, max(Sell_Signals) FILTER ({sql.IS_SELL}) AS max_sell,
        coalesce(string_agg(format('{{}}: {{}} ({{}})', datetime::DATE, Trade_Signal, Signal_Strength), '; '
            ORDER BY datetime) FILTER (Trade_Signal != '' AND age <= 3), '') AS latest_signals
    FROM (
        SELECT *, row_number() OVER (PARTITION BY market, symbol, Trade_Signal != '' ORDER BY datetime DESC) AS age
        FROM {sql.DAILY_RESULTS})
    GROUP BY market, symbol"""

ACTIONABLE_BARS = f"""
    SELECT {sql.KEY}, {sql.SIDE} AS side, Trade_Signal, Signal_Strength, {sql.finite_or_null(sql.SIDE_SCORE)} AS score,
        {sql.finite_or_null('close_price')} AS close_price
    FROM {sql.HISTORY} WHERE side IS NOT NULL"""

COVERAGE = f"SELECT market, symbol, {_COVERAGE_AGGS} FROM {sql.HISTORY} GROUP BY market, symbol"

SIGNAL_DISTRIBUTION = f"""
    SELECT market, symbol, Trade_Signal, bars, 100 * bars / total_bars AS pct_of_bars,
        (row_number() OVER (PARTITION BY market, symbol ORDER BY bars DESC, Trade_Signal))::INT AS rank_no
    FROM (SELECT market, symbol, Trade_Signal, count(*) AS bars FROM {sql.HISTORY}
          WHERE Trade_Signal != '' GROUP BY ALL)
    JOIN ({COVERAGE}) USING (market, symbol)"""

STRENGTH_PER_SIDE = f"""
    SELECT market, symbol, side, count(*) AS bars, avg(score) AS avg_score, max(score) AS max_score
    FROM ({ACTIONABLE_BARS}) GROUP BY ALL"""

LAST_THREE_SIGNALS = f"""
    SELECT market, symbol, (row_number() OVER ({sql.SERIES_WINDOW}))::INT AS seq_no,
        strftime(datetime, '%Y-%m-%d') AS signal_date, Trade_Signal, Signal_Strength
    FROM (SELECT * FROM {sql.HISTORY} WHERE Trade_Signal != '' QUALIFY row_number() OVER ({sql.SERIES_WINDOW} DESC) <= 3)"""

MARKET_ROLLUP = f"WITH history AS {sql.HISTORY} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {market} AS market, {month} AS bar_month, count(*) AS bars,
            count(*) FILTER ({sql.IS_BUY}) AS buy_bars, count(*) FILTER ({sql.IS_SELL}) AS sell_bars,
            count(DISTINCT (history.market, symbol)) AS instruments,
            count(DISTINCT (history.market, symbol)) FILTER ({sql.IS_BUY} OR {sql.IS_SELL}) AS signalling_instruments
        FROM history GROUP BY 1, 2, 3"""
    for grain, market, month in (
        ("month", "market", "strftime(datetime, '%Y-%m')"),
        ("market", "market", "'all'"),
        ("total", "'all'", "'all'"),
    )
)

STRONGEST_CANDIDATES = f"""
    SELECT market, side,
        (row_number() OVER (PARTITION BY market, side ORDER BY score DESC, datetime DESC, symbol))::INT AS rank_no,
        symbol, datetime, Trade_Signal, score, close_price
    FROM (
        SELECT *, {sql.SIDE} AS side, round({sql.SIDE_SCORE}, 1) AS score
        FROM (SELECT *, max(datetime) OVER (PARTITION BY market) AS last_time FROM {sql.DAILY_RESULTS})
        WHERE Trade_Signal != '' QUALIFY row_number() OVER ({sql.SERIES_WINDOW} DESC) = 1)
    WHERE last_time::DATE - datetime::DATE <= 7 QUALIFY rank_no <= 20"""

MARKET_BREADTH = f"""
    SELECT *, (sum(buy_symbols - sell_symbols) OVER (PARTITION BY market ORDER BY bar_date))::BIGINT AS net_line
    FROM (
        SELECT market, datetime::DATE AS bar_date, count(*) AS symbols, avg((Trend = '偏多')::INT) AS bullish_share,
            count(*) FILTER (Anomaly = 'Anomaly') AS anomalies,
            count(*) FILTER ({sql.IS_BUY}) AS buy_symbols, count(*) FILTER ({sql.IS_SELL}) AS sell_symbols
        FROM (SELECT * FROM {sql.DAILY_RESULTS}
              QUALIFY datetime = max(datetime) OVER (PARTITION BY market, symbol, datetime::DATE))
        GROUP BY ALL)"""

LATEST_ROWS = f"""(
    SELECT market, symbol, datetime AS last_time, close_price FROM {sql.HISTORY}
    QUALIFY row_number() OVER ({sql.SERIES_WINDOW} DESC) = 1)"""
LATEST_SIGNALS = f"""(
    SELECT market, symbol, datetime AS verdict_time, Trade_Signal, Signal_Strength FROM {sql.HISTORY}
    WHERE Trade_Signal != '' QUALIFY row_number() OVER ({sql.SERIES_WINDOW} DESC) = 1)"""

WATCHLIST_DIGEST = f"""
    SELECT watchlist_id, symbol, market, last_time, close_price, verdict_time, Trade_Signal, Signal_Strength
    FROM {sql.WATCHED_SYMBOLS} LEFT JOIN {LATEST_ROWS} USING (market, symbol) LEFT JOIN {LATEST_SIGNALS} USING (market, symbol)"""

THROTTLED_ALERTS = f"""
    WITH RECURSIVE verdicts AS MATERIALIZED (
        SELECT {sql.KEY}, side, Trade_Signal, row_number() OVER ({sql.SERIES_WINDOW}) AS step FROM ({ACTIONABLE_BARS})),
    walk AS (
        SELECT market, symbol, step, side, datetime AS alert_time FROM verdicts WHERE step = 1
        UNION ALL
        SELECT market, symbol, later.step, later.side,
            if(later.side != walk.side OR later.datetime >= alert_time + INTERVAL 168 HOUR, later.datetime, alert_time)
        FROM walk JOIN verdicts later USING (market, symbol) WHERE later.step = walk.step + 1)
    SELECT {sql.KEY}, side, Trade_Signal, suppressed
    FROM (SELECT market, symbol, alert_time AS datetime, count(*) - 1 AS suppressed FROM walk GROUP BY ALL)
    JOIN verdicts USING ({sql.KEY})"""

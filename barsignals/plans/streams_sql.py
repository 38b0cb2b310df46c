"""Reference DuckDB SQL for the final state of the jobs in `streams`, which is independent of micro-batch boundaries."""

from barsignals.plans import common_sql as sql
from barsignals.plans.reports_sql import COVERAGE, LATEST_ROWS, LATEST_SIGNALS

CURRENT_FEED_BARS = f"""
    SELECT {sql.KEY}, feed_id, versions, {sql.NUMERIC_COLUMNS_SQL} FROM {sql.FEED_BARS}
    JOIN (SELECT {sql.KEY}, count(DISTINCT feed_id) AS versions FROM bar_feed GROUP BY ALL) USING ({sql.KEY})"""

HOURLY_RESULTS = f"SELECT * FROM {sql.HOURLY_RESULTS}"

_AFFECTED_SERIES_BARS = f"(SELECT * FROM {sql.BARS_AFTER_FEED} SEMI JOIN {sql.FEED_BARS} USING (market, symbol))"

HISTORY_WITH_AFFECTED_SERIES = f"SELECT * FROM {sql.upsert_into_history(sql.build_results_query(_AFFECTED_SERIES_BARS))}"

SIGNALS_AFTER_FEED = f"""
    SELECT {sql.KEY}, Trade_Signal, Signal_Strength FROM {sql.build_results_query(sql.BARS_AFTER_FEED)}
    WHERE Trade_Signal != ''"""

WATCHLIST_ALERTS = f"""
    SELECT DISTINCT watchlist_id, feed_id, {sql.KEY}, close_price,
        {sql.LABEL_RULES['BB_Signal']} AS BB_Signal, {sql.LABEL_RULES['RSI_Signal']} AS RSI_Signal
    FROM {sql.with_finite('bar_feed')} JOIN {sql.WATCHED_SYMBOLS} USING (market, symbol)
    WHERE datetime IS NOT NULL AND (BB_Signal != '' OR RSI_Signal != '')"""

SIGNAL_BOARD = f"""
    SELECT market, symbol, total_bars, signal_bars, last_time, verdict_time, Trade_Signal, Signal_Strength
    FROM ({COVERAGE}) JOIN {LATEST_ROWS} USING (market, symbol) LEFT JOIN {LATEST_SIGNALS} USING (market, symbol)"""

MARKET_PRESSURE = f"""
    SELECT market, time_bucket(INTERVAL 6 HOUR, datetime) - to_hours(6 * step) AS window_start, count(*) AS bars,
        count(*) FILTER (rsi_14 >= 70) AS overbought, count(*) FILTER (rsi_14 <= 30) AS oversold
    FROM {sql.HOURLY_BARS}, range(4) steps(step) GROUP BY ALL"""

DAILY_ROLLUP = f"""
    SELECT market, symbol, datetime::DATE AS bar_date,
        first(open_price ORDER BY datetime) FILTER (open_price IS NOT NULL) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY datetime) FILTER (close_price IS NOT NULL) AS close_price,
        sum(volume) AS volume, count(*) AS bars
    FROM {sql.HOURLY_BARS} GROUP BY 1, 2, 3"""

BAR_SESSIONS = f"""
    SELECT market, symbol, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS bars
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 90 MINUTE) OVER ({sql.SERIES_WINDOW}) AS session
        FROM (SELECT *, datetime - lag(datetime) OVER ({sql.SERIES_WINDOW}) AS pause
              FROM (SELECT DISTINCT {sql.KEY} FROM stock_data_1h WHERE {sql.HAS_KEY})))
    GROUP BY market, symbol, session"""

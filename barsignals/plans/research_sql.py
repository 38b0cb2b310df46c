"""DuckDB SQL that defines the expected results of the exact (non-approximate) queries in `research`."""

from barsignals.plans import common_sql as sql

HOURLY_SIGNALS_WITH_DAILY_TREND = f"""
    SELECT hourly.market, hourly.symbol, hourly.datetime, hourly.Trade_Signal, daily.datetime AS daily_time,
        daily.Trend AS daily_trend, daily.Trade_Signal AS daily_verdict,
        (hourly.{sql.IS_BUY}) = (daily.Trend = '偏多') AS confirmed
    FROM {sql.HOURLY_RESULTS} hourly LEFT JOIN {sql.DAILY_RESULTS} daily
        ON daily.market = hourly.market AND daily.symbol = hourly.symbol
        AND hourly.datetime::DATE - daily.datetime::DATE BETWEEN 1 AND 7
    WHERE hourly.Trade_Signal != ''
    QUALIFY row_number() OVER (
        PARTITION BY hourly.market, hourly.symbol, hourly.datetime ORDER BY daily.datetime DESC) = 1"""

DIVERGENCE_OUTCOMES = f"""
    WITH steps AS (
        SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS step, count(*) OVER (PARTITION BY market, symbol) AS steps
        FROM {sql.HISTORY})
    SELECT own.market, own.symbol, own.datetime, own.MACD_Div,
        CASE WHEN count(later.step) > 0 THEN 'confirmed' WHEN own.step + 10 <= own.steps THEN 'expired'
            ELSE 'pending' END AS status,
        min(later.datetime) AS confirm_time, min(later.step - own.step)::INT AS bars_waited
    FROM steps own LEFT JOIN steps later ON later.market = own.market AND later.symbol = own.symbol
        AND later.step - own.step BETWEEN 1 AND 10
        AND later.MACD_Cross = if(own.MACD_Div = '底背離', '黃金交叉', '死亡交叉')
    WHERE own.MACD_Div IN ('底背離', '頂背離')
    GROUP BY own.market, own.symbol, own.datetime, own.MACD_Div, own.step, own.steps"""

# Build a separate series for each arrival, keyed by its first bar_id, from the last 20 bars known at that point.
_POINT_IN_TIME_BARS = f"""(
    SELECT * REPLACE (first_bar_id::VARCHAR AS symbol)
    FROM seen JOIN {sql.with_finite('stock_data_1d')} USING (bar_id))"""

POINT_IN_TIME_SIGNALS = f"""
    WITH arrivals AS (
        SELECT {sql.KEY}, min(bar_id) AS first_bar_id FROM stock_data_1d WHERE {sql.HAS_KEY} GROUP BY ALL),
    seen AS (
        SELECT first_bar_id, max(bar_id) AS bar_id FROM arrivals JOIN stock_data_1d known USING (market, symbol)
        WHERE known.datetime <= arrivals.datetime AND bar_id <= first_bar_id GROUP BY first_bar_id, known.datetime
        QUALIFY row_number() OVER (PARTITION BY first_bar_id ORDER BY known.datetime DESC) <= 20)
    SELECT arrivals.*, early.close_price, early.Buy_Signals, early.Sell_Signals, early.Trade_Signal,
        today.Trade_Signal AS final_signal, early.Trade_Signal != today.Trade_Signal AS overturned
    FROM arrivals JOIN {sql.DAILY_RESULTS} today USING ({sql.KEY}) JOIN {sql.build_results_query(_POINT_IN_TIME_BARS)} early
        ON early.symbol = first_bar_id::VARCHAR AND early.datetime = arrivals.datetime"""

TREND_STREAKS = f"""
    SELECT market, symbol, min(datetime) AS start_time, max(datetime) AS end_time, Trend, count(*) AS bars,
        first(close_price ORDER BY datetime) AS start_close, last(close_price ORDER BY datetime) AS end_close
    FROM (
        SELECT *, row_number() OVER ({sql.SERIES_WINDOW})
            - row_number() OVER (PARTITION BY market, symbol, Trend ORDER BY datetime) AS spell
        FROM (SELECT *, {sql.LABEL_RULES['Trend']} AS Trend FROM {sql.HOURLY_BARS}))
    GROUP BY market, symbol, Trend, spell"""

FORWARD_RETURNS = f"""
    SELECT {sql.KEY}, Trade_Signal, lead(close_price, 1) OVER w / close_price - 1 AS return_1,
        lead(close_price, 5) OVER w / close_price - 1 AS return_5,
        lead(close_price, 20) OVER w / close_price - 1 AS return_20,
        if(count(*) OVER ahead = 20, max(close_price) OVER ahead / close_price - 1, NULL) AS highest_20,
        if(count(*) OVER ahead = 20, min(close_price) OVER ahead / close_price - 1, NULL) AS lowest_20
    FROM {sql.PRICED_HISTORY}
    WINDOW w AS ({sql.SERIES_WINDOW}), ahead AS ({sql.SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)
    QUALIFY {sql.IS_BUY} OR {sql.IS_SELL}"""

HIT_RATES = f"""
    WITH judged AS (SELECT *, later_close / close_price - 1 AS outcome FROM {sql.HISTORY_WITH_OUTCOMES})
    SELECT market, signal_name, signal_label, count(*) AS cases, avg((later_close > close_price)::INT) AS up_share,
        avg(outcome) AS mean_return, market_return
    FROM {sql.unpivot_fired_labels('judged')}
    JOIN (SELECT market, avg(outcome) AS market_return FROM judged GROUP BY market) USING (market) GROUP BY ALL"""

_ITEMS_CTE = f"""
    history AS MATERIALIZED {sql.HISTORY},
    items AS MATERIALIZED (SELECT id, signal_name || '=' || signal_label AS item FROM {sql.unpivot_fired_labels('history')})"""

LABEL_PAIRS = f"""
    WITH {_ITEMS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS total FROM items)
    SELECT a.item AS item_a, b.item AS item_b, a.total AS rows_a, b.total AS rows_b, count(*) AS rows_both,
        count(*) * (SELECT count(*) FROM history) / (a.total * b.total) AS lift
    FROM counted a JOIN counted b ON a.id = b.id AND a.item < b.item GROUP BY 1, 2, 3, 4"""

FREQUENT_LABEL_SETS = f"""
    WITH RECURSIVE {_ITEMS_CTE},
    subsets AS (
        SELECT id, item AS signal_set, item AS last_item, 1 AS set_size FROM items
        UNION ALL
        SELECT id, signal_set || '|' || item, item, set_size + 1
        FROM subsets JOIN items USING (id) WHERE item > last_item)
    SELECT signal_set, set_size, count(*) AS row_count, count(*) / (SELECT count(*) FROM history) AS support
    FROM subsets GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM history)"""

_STEPS_CTE = f"steps AS MATERIALIZED (SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS step FROM {sql.PRICED_HISTORY})"

ROUND_TRIPS = f"""
    WITH {_STEPS_CTE},
    legs AS (
        SELECT market, symbol, min(step) FILTER ({sql.IS_BUY}) AS bought, min(step) FILTER ({sql.IS_SELL}) AS sold
        FROM (SELECT *, count(*) FILTER ({sql.IS_SELL}) OVER (
                  {sql.SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sells_before FROM steps)
        GROUP BY market, symbol, sells_before)
    SELECT legs.market, legs.symbol, entry.datetime AS entry_time, entry.close_price AS entry_price,
        exit.datetime AS exit_time, exit.close_price AS exit_price, sold - bought AS bars_held,
        exit.close_price / entry.close_price - 1 AS trip_return
    FROM legs JOIN steps entry ON entry.market = legs.market AND entry.symbol = legs.symbol AND entry.step = bought
    LEFT JOIN steps exit ON exit.market = legs.market AND exit.symbol = legs.symbol AND exit.step = sold"""

STRATEGY_PERFORMANCE = f"""
    WITH trips AS MATERIALIZED ({ROUND_TRIPS}),
    growth AS (
        SELECT {sql.KEY}, close_price, if(EXISTS (
                SELECT 1 FROM trips WHERE trips.market = bar.market AND trips.symbol = bar.symbol
                AND entry_time < datetime AND (exit_time IS NULL OR datetime <= exit_time)),
            close_price / lag(close_price) OVER ({sql.SERIES_WINDOW}), 1) AS factor
        FROM {sql.PRICED_HISTORY} bar),
    curve AS (
        SELECT *, max(equity) OVER ({sql.SERIES_WINDOW}) AS peak
        FROM (SELECT *, product(factor) OVER ({sql.SERIES_WINDOW}) AS equity FROM growth)),
    tally AS (
        SELECT market, symbol, count(exit_time) AS closed, count(*) FILTER (exit_price > entry_price) AS won
        FROM trips GROUP BY ALL)
    SELECT market, symbol, coalesce(closed, 0) AS closed_trips, coalesce(won, 0) AS winning_trips,
        arg_max(equity, datetime) AS final_equity, min(equity / peak) AS lowest_peak_ratio,
        arg_max(close_price, datetime) / arg_min(close_price, datetime) AS hold_equity
    FROM curve LEFT JOIN tally USING (market, symbol) GROUP BY ALL"""

QUARTERLY_PROFILE_CHOICES = f"""
    WITH judged AS (
        SELECT *, date_trunc('quarter', datetime)::DATE AS quarter_start FROM {sql.HISTORY_WITH_OUTCOMES}
        WHERE date_trunc('quarter', later_time) = date_trunc('quarter', datetime)),
    merits AS (
        SELECT market, quarter_start, profile_id, count(*) FILTER (Trade_Signal != '') AS calls,
            sum(sign(later_close - close_price) * (({sql.IS_BUY})::INT - ({sql.IS_SELL})::INT))::BIGINT AS merit
        FROM {sql.with_profile_scores('judged')} GROUP BY ALL)
    SELECT market, own.quarter_start, profile_id, previous.merit AS prior_merit, own.calls, own.merit
    FROM merits own JOIN merits previous USING (market, profile_id)
    WHERE previous.quarter_start + INTERVAL 3 MONTH = own.quarter_start
    QUALIFY row_number() OVER (PARTITION BY market, own.quarter_start ORDER BY previous.merit DESC, profile_id) = 1"""

_CORRELATIONS_CTE = f"""
    closes AS MATERIALIZED (
        SELECT market, symbol, datetime::DATE AS day, arg_max(close_price, datetime) AS close
        FROM {sql.DAILY_BARS} WHERE close_price > 0 GROUP BY ALL),
    changes AS (
        SELECT *, close / lag(close) OVER (PARTITION BY market, symbol ORDER BY day) - 1 AS change
        FROM closes QUALIFY change IS NOT NULL),
    pairs AS MATERIALIZED (
        SELECT market, own.symbol, peer.symbol AS peer_symbol, corr(own.change, peer.change) AS correlation,
            count(*) AS shared_days
        FROM changes own JOIN changes peer USING (market, day) WHERE own.symbol != peer.symbol GROUP BY ALL
        HAVING count(*) >= 60 AND min(own.change) < max(own.change) AND min(peer.change) < max(peer.change))"""

CLOSEST_PEERS = f"""
    WITH {_CORRELATIONS_CTE}
    SELECT market, symbol,
        (row_number() OVER (PARTITION BY market, symbol ORDER BY round(correlation, 9) DESC, peer_symbol))::INT
            AS rank_no, peer_symbol, correlation, shared_days
    FROM pairs QUALIFY rank_no <= 5"""

COMOVING_GROUPS = f"""
    WITH RECURSIVE {_CORRELATIONS_CTE},
    reach AS (
        SELECT DISTINCT market, symbol AS origin, symbol FROM closes
        UNION
        SELECT market, origin, peer_symbol FROM reach JOIN pairs USING (market, symbol) WHERE correlation >= 0.7)
    SELECT market, origin AS symbol, min(reach.symbol) AS group_symbol, count(*) AS group_size
    FROM reach GROUP BY market, origin"""

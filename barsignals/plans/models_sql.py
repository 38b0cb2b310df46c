"""DuckDB reference SQL for the queries in `models` that have exact results."""

from barsignals.plans import common_sql as sql

# Isotonic regression by the max-min formula: the maximum over interval starts of the minimum pooled rate over ends.
CALIBRATED_SCORES = f"""
    WITH counts AS MATERIALIZED (
        SELECT side, floor(score * 10 + 0.5)::INT AS score_tenths, count(*) AS cases, count(*) FILTER (hit) AS hits
        FROM (SELECT unnest(['buy', 'sell']) AS side, unnest([Buy_Signals, Sell_Signals]) AS score,
                  unnest([later_close > close_price, later_close < close_price]) AS hit FROM {sql.HISTORY_WITH_OUTCOMES})
        WHERE score BETWEEN 0 AND 100 GROUP BY ALL),
    pooled AS (
        SELECT side, low.score_tenths AS start, high.score_tenths,
            sum(high.hits) OVER stretch / sum(high.cases) OVER stretch AS rate
        FROM counts low JOIN counts high USING (side) WHERE low.score_tenths <= high.score_tenths
        WINDOW stretch AS (PARTITION BY side, low.score_tenths ORDER BY high.score_tenths))
    SELECT side, score_tenths, cases, hits, max(least_rate) AS probability
    FROM (SELECT *, min(rate) OVER (PARTITION BY side, start ORDER BY score_tenths DESC) AS least_rate FROM pooled)
    JOIN counts USING (side, score_tenths) GROUP BY ALL"""

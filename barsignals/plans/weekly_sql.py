"""Reference DuckDB SQL for the queries in `weekly`."""

from barsignals.plans import common_sql as sql

WEEKLY_BARS = f"""
    SELECT market, symbol, date_trunc('week', datetime)::DATE AS week_start,
        arg_min(open_price, datetime) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, datetime) AS close_price, sum(volume) AS volume, count(*) AS bars
    FROM {sql.DAILY_BARS} daily
    WHERE daily.open_price > 0 AND daily.high_price > 0 AND daily.low_price > 0 AND daily.close_price > 0
    GROUP BY 1, 2, 3"""

_WEEKLY_WINDOW = "PARTITION BY market, symbol ORDER BY week_start"


def _rolling_aggregate(agg_expr: str, num_weeks: int) -> str:
    return f"if(row_number() OVER ({_WEEKLY_WINDOW}) >= {num_weeks}, {agg_expr} OVER ({_WEEKLY_WINDOW} ROWS {num_weeks - 1} PRECEDING), NULL)"


ROLLING_INDICATORS = f"""
    SELECT market, symbol, week_start, ma5, ma20, ma20 + 2 * spread AS bb_upper, ma20 - 2 * spread AS bb_lower,
        if(deviation >= 1e-9, (typical - mean_typical) / (0.015::DOUBLE * deviation), NULL) AS cci,
        -100 * (highest - close_price) / nullif(highest - lowest, 0) AS willr, mom
    FROM (
        SELECT *, list_avg(list_transform(typicals, lambda price: abs(price - mean_typical))) AS deviation
        FROM (
            SELECT *, {_rolling_aggregate('avg(close_price)', 5)} AS ma5, {_rolling_aggregate('avg(close_price)', 20)} AS ma20,
                {_rolling_aggregate('stddev_pop(close_price)', 20)} AS spread, {_rolling_aggregate('list(typical)', 20)} AS typicals,
                {_rolling_aggregate('avg(typical)', 20)} AS mean_typical, {_rolling_aggregate('max(high_price)', 14)} AS highest,
                {_rolling_aggregate('min(low_price)', 14)} AS lowest, close_price - lag(close_price, 10) OVER ({_WEEKLY_WINDOW}) AS mom
            FROM (SELECT *, (high_price + low_price + close_price) / 3 AS typical FROM ({WEEKLY_BARS}))))"""

SMOOTHED_INDICATORS = f"""
    WITH RECURSIVE weeks AS MATERIALIZED (
        SELECT market, symbol, week_start, close_price, row_number() OVER ({_WEEKLY_WINDOW}) AS step,
            close_price - lag(close_price) OVER ({_WEEKLY_WINDOW}) AS change,
            coalesce(100 * (close_price - {_rolling_aggregate('min(low_price)', 9)})
                / nullif({_rolling_aggregate('max(high_price)', 9)} - {_rolling_aggregate('min(low_price)', 9)}, 0), 50) AS rsv
        FROM ({WEEKLY_BARS})),
    walk AS (
        SELECT market, symbol, week_start, step, close_price AS ema12, close_price AS ema26, 0::DOUBLE AS macd,
            NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, 50::DOUBLE AS k_value, 50::DOUBLE AS d_value
        FROM weeks WHERE step = 1
        UNION ALL
        SELECT market, symbol, weeks.week_start, weeks.step,
            ema12 + 2 / 13 * (close_price - ema12) AS fast, ema26 + 2 / 27 * (close_price - ema26) AS slow,
            macd + 2 / 10 * (fast - slow - macd),
            coalesce(gain + 1 / 14 * (greatest(change, 0) - gain), greatest(change, 0)),
            coalesce(loss + 1 / 14 * (greatest(-change, 0) - loss), greatest(-change, 0)),
            k_value + 1 / 3 * (rsv - k_value) AS next_k, d_value + 1 / 3 * (next_k - d_value)
        FROM walk JOIN weeks USING (market, symbol) WHERE weeks.step = walk.step + 1)
    SELECT market, symbol, week_start, ema12, ema26, ema12 - ema26 AS dif, macd,
        100 * gain / nullif(gain + loss, 0) AS rsi_14, k_value, d_value
    FROM walk"""

_COMPLETE_WEEKS = f"""(
    SELECT market, symbol, week_start::TIMESTAMP AS datetime, close_price, volume,
        {', '.join(f'round({name}, 8) AS {name}' for name in sql.INDICATORS)}
    FROM ({WEEKLY_BARS}) JOIN ({ROLLING_INDICATORS}) USING (market, symbol, week_start)
    JOIN ({SMOOTHED_INDICATORS}) USING (market, symbol, week_start))"""

WEEKLY_RESULTS = f"SELECT * FROM {sql.build_results_query(_COMPLETE_WEEKS)}"

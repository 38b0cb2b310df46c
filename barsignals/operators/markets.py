"""Market-level aggregations across instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.scores import HAS_VERDICT, IS_BUY, IS_SELL, SIDE, SIDE_SCORE
from barsignals.functions.signals import ANOMALY, BULLISH
from barsignals.functions.times import format_year_month, period_start
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.versions import latest_per_key
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN


def compute_monthly_rollup(results: DataFrame) -> DataFrame:
    """Count trade signals and instruments per market and month, per market, and in total."""
    with_month = results.selectExpr(
        *SERIES_KEYS, f"{period_start(TIME_COLUMN, 'month')} AS month", "Trade_Signal"
    )
    # Pre-aggregate to one row per series and month so the rollup doesn't replicate every bar.
    monthly_df = aggregate(
        with_month.groupBy(*SERIES_KEYS, "month"),
        bars="count(*)",
        buys=f"count_if({IS_BUY})",
        sells=f"count_if({IS_SELL})",
    ).selectExpr("*", "struct(market, symbol) AS series")
    measures = {
        "bars": "sum(bars)",
        "buy_bars": "sum(buys)",
        "sell_bars": "sum(sells)",
        "instruments": "count(DISTINCT series)",
        "signalling_instruments": "count(DISTINCT if(buys + sells > 0, series, null))",
    }
    return (
        aggregate(
            monthly_df.rollup("market", "month"), level="int(grouping_id())", **measures
        )
        .where("bars > 0")
        .selectExpr(
            "CASE level WHEN 0 THEN 'month' WHEN 1 THEN 'market' ELSE 'total' END AS grain",
            "coalesce(market, 'all') AS market",
            f"coalesce({format_year_month('month')}, 'all') AS bar_month",
            *measures,
        )
    )


def screen_candidates(
    results: DataFrame, market_bounds: DataFrame, top_n: int = 20, max_age_days: int = 7
) -> DataFrame:
    """Return each market's ``top_n`` buy and sell candidates, ranked by the score of each series' latest trade signal.

    Signals more than ``max_age_days`` older than the market's ``last_time`` are excluded.
    """
    signals_df = results.selectExpr(
        *KEY_COLUMNS, "Trade_Signal", "Buy_Signals", "Sell_Signals", "close_price"
    )
    rank_expr = SeriesWindow(
        ("market", "side"), f"score DESC, {TIME_COLUMN} DESC, symbol"
    ).over("row_number()")
    return (
        latest_per_key(
            signals_df, SERIES_KEYS, f"if({HAS_VERDICT}, {TIME_COLUMN}, null)"
        )
        .join(market_bounds, "market")
        .where(f"datediff(date(last_time), date({TIME_COLUMN})) <= {max_age_days}")
        .selectExpr("*", f"{SIDE} AS side", f"round({SIDE_SCORE}, 1) AS score")
        .selectExpr(
            "market",
            "side",
            f"{rank_expr} AS rank_no",
            "symbol",
            TIME_COLUMN,
            "Trade_Signal",
            "score",
            "close_price",
        )
        .where(f"rank_no <= {top_n}")
    )


def compute_market_breadth(results: DataFrame) -> DataFrame:
    """Summarize, per market and date, how many series ended the day bullish, anomalous or with a buy or sell signal.

    ``net_line`` is the cumulative sum of buys minus sells. Its window holds one row per calendar day.
    """
    flags = {
        "bullish": f"Trend = {literal(BULLISH)}",
        "flagged": f"Anomaly = {literal(ANOMALY)}",
        "bought": IS_BUY,
        "sold": IS_SELL,
    }
    end_of_day_flags = aggregate(
        results.selectExpr("*", f"date({TIME_COLUMN}) AS bar_date").groupBy(
            *SERIES_KEYS, "bar_date"
        ),
        **{
            name: f"max_by({condition}, {TIME_COLUMN})"
            for name, condition in flags.items()
        },
    )
    daily_df = aggregate(
        end_of_day_flags.groupBy("market", "bar_date"),
        symbols="count(*)",
        bullish_share="count_if(bullish) / count(*)",
        anomalies="count_if(flagged)",
        buy_symbols="count_if(bought)",
        sell_symbols="count_if(sold)",
    )
    net_line_expr = SeriesWindow(("market",), "bar_date").running(
        "sum(buy_symbols - sell_symbols)"
    )
    return daily_df.selectExpr("*", f"{net_line_expr} AS net_line")

"""Resample OHLCV bars to a longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate
from barsignals.functions.times import period_start
from barsignals.schema import PRICE_COLUMNS, SERIES_KEYS, TIME_COLUMN

ALL_PRICES_POSITIVE = " AND ".join(f"{price} > 0" for price in PRICE_COLUMNS)


def resample(
    bars: DataFrame, period: str, period_column: str = "period_start", **extra_aggs: str
) -> DataFrame:
    """Aggregate to one bar per series and calendar day, week, month, quarter or year.

    Nulls are ignored, so the open is the first non-null open and the close is the last non-null close.
    ``period_column`` holds the period's start date, and ``extra_aggs`` are additional aggregate expressions.
    """
    return aggregate(
        bars.selectExpr(
            "*", f"{period_start(TIME_COLUMN, period)} AS {period_column}"
        ).groupBy(*SERIES_KEYS, period_column),
        open_price=f"min_by(open_price, if(open_price IS NULL, null, {TIME_COLUMN}))",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price=f"max_by(close_price, if(close_price IS NULL, null, {TIME_COLUMN}))",
        volume="sum(volume)",
        bars="count(*)",
        **extra_aggs,
    )

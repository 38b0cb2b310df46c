"""Signal analysis on weekly bars, which are resampled from daily bars because the source doesn't provide them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.jobs.analysis import analyze
from barsignals.jobs.workspace import Workspace
from barsignals.operators import indicators
from barsignals.operators.cleaning import deduplicate_bars
from barsignals.operators.resampling import ALL_PRICES_POSITIVE, resample
from barsignals.schema import (
    KEY_COLUMNS,
    PRICE_COLUMNS,
    RESULT_VALUE_COLUMNS,
    SERIES_KEYS,
)
from barsignals.sources.dataset import Dataset

WEEKLY_TABLE = "stock_data_1w"


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly (Monday to Sunday), using only bars whose OHLC prices are all positive."""
    return resample(
        _load_daily_bars(spark, data_dir).where(ALL_PRICES_POSITIVE),
        "week",
        "week_start",
    )


def weekly_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger bands, CCI, Williams %R and momentum for the weekly bars."""
    weekly_df = indicators.add_rolling_indicators(
        resample_weekly(spark, data_dir), "week_start"
    )
    return weekly_df.selectExpr(
        *SERIES_KEYS, "week_start", *indicators.ROLLING_INDICATORS
    )


def weekly_smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive indicators (EMA, MACD, RSI and KD) for the weekly bars."""
    prices_df = resample_weekly(spark, data_dir).drop("open_price", "volume", "bars")
    weekly_df = indicators.add_smoothed_indicators(prices_df, "week_start")
    return weekly_df.selectExpr(
        *SERIES_KEYS, "week_start", *indicators.SMOOTHED_INDICATORS
    )


def analyze_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the weekly bars with their indicators as a bar table, analyse it, and return its result table."""
    workspace = Workspace.at(spark, output_dir)
    weekly_df = workspace.table(WEEKLY_TABLE).overwrite(
        indicators.resample_with_indicators(_load_daily_bars(spark, data_dir), "week")
    )
    return (
        analyze(weekly_df, WEEKLY_TABLE, workspace)
        .history.read()
        .selectExpr(*KEY_COLUMNS, *RESULT_VALUE_COLUMNS)
    )


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(
        Dataset(spark, data_dir).bars(), (*PRICE_COLUMNS, "volume")
    ).rows

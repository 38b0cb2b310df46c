"""Queries that scan bar tables and resolve requests and watchlists to the matching rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.expressions import literal
from barsignals.functions.names import BAR_TABLES, DEFAULT_SYMBOL
from barsignals.functions.times import parse_time
from barsignals.operators import inventory, selection
from barsignals.operators.cleaning import (
    conform_to_result_schema,
    deduplicate_bars,
    normalize_bars,
)
from barsignals.schema import KEY_COLUMNS, NUMERIC_COLUMNS, SERIES_KEYS, TIME_COLUMN
from barsignals.sources.dataset import Dataset


def scan_bars(spark: SparkSession, data_dir: str, period: str = "1d") -> DataFrame:
    """Return the latest version of each bar, numbered in time order within its series."""
    bars = deduplicate_bars(
        Dataset(spark, data_dir).bars(period, needs=NUMERIC_COLUMNS)
    )
    return bars.numbered("bar_no").rows.selectExpr(
        *KEY_COLUMNS, "bar_no", "bar_id", *NUMERIC_COLUMNS
    )


def scan_bars_chunked(
    spark: SparkSession, data_dir: str, period: str = "1h"
) -> DataFrame:
    """Count each market's rows per three-month range, to verify that chunking neither drops nor duplicates rows."""
    return inventory.count_by_time_range(Dataset(spark, data_dir).bars(period))


def union_chunks(spark: SparkSession, data_dir: str, period: str = "1h") -> DataFrame:
    """Return the rows of all three-month ranges, including duplicates, tagged with their range number."""
    bars = normalize_bars(Dataset(spark, data_dir).bars(period))
    ranges = inventory.build_time_ranges(
        inventory.time_bounds(bars, ["market"]), ["market"]
    )
    return inventory.assign_time_ranges(bars, ranges, ["market"]).selectExpr(
        "bar_id", "range_no", *KEY_COLUMNS, "close_price"
    )


def scan_symbol(
    spark: SparkSession,
    data_dir: str,
    market: str = "market_crypto",
    period: str = "1h",
    symbol: str = "ZYQORA-USD",
) -> DataFrame:
    """Return all rows for one symbol, numbered in time order. Pass '' or 'Unknown' to read every symbol in the market."""
    bars = normalize_bars(
        Dataset(spark, data_dir).bars(period, market, [symbol]),
        ("close_price", "volume"),
    )
    series_columns = SERIES_KEYS[1:] if selection.selects_all_symbols([symbol]) else ()
    return inventory.add_row_numbers(bars, "row_no").selectExpr(
        "bar_id", "row_no", TIME_COLUMN, "close_price", "volume", *series_columns
    )


def scan_market_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets requested by flag or by name, with their row counts (zero for a missing dataset)."""
    data = Dataset(spark, data_dir)
    tables = {table: data.table(table) for table in BAR_TABLES.values()}
    return inventory.summarize_requested_datasets(
        selection.resolve_requests(data.table("run_requests")), tables
    )


def order_bars(spark: SparkSession, data_dir: str, period: str = "1h") -> DataFrame:
    """Number the rows of each series by timestamp, with nulls last and ties broken by load order."""
    bars = Dataset(spark, data_dir).bars(period).select("bar_id", *KEY_COLUMNS)
    return inventory.add_row_numbers(bars, "row_no")


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its symbols, market, source table and target table."""
    return selection.resolve_requests(
        Dataset(spark, data_dir).table("run_requests")
    ).drop("export_csv")


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated daily bars for symbols on any watchlist."""
    bars = deduplicate_bars(
        load_watched_bars(Dataset(spark, data_dir), ["close_price"])
    )
    return bars.rows.selectExpr(*KEY_COLUMNS, "bar_id", "close_price")


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string timestamps in the ``prices`` table. Invalid values become null and their rows are kept."""
    prices = Dataset(spark, data_dir).table("prices")
    return prices.selectExpr(
        "bar_id",
        f"{TIME_COLUMN} AS raw_datetime",
        f"{parse_time(TIME_COLUMN)} AS {TIME_COLUMN}",
    )


def count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct timestamp count and time bounds of each instrument in both bar tables."""
    return inventory.count_bars(
        _load_all_period_keys(Dataset(spark, data_dir)), ("bar_period", *SERIES_KEYS)
    )


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last timestamp of each market in both bar tables."""
    return inventory.time_bounds(
        _load_all_period_keys(Dataset(spark, data_dir)), ("bar_period", "market")
    )


def conform_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the pending batch of results to the result table schema."""
    return conform_to_result_schema(Dataset(spark, data_dir).table("signal_batch"))


def load_watched_bars(data: Dataset, needs: Sequence[str] = ()) -> DataFrame:
    """Load the daily bars for watchlist symbols. An empty watchlist falls back to the default symbol."""
    watched_symbols = selection.explode_watchlist_symbols(
        data.table("watchlists"), DEFAULT_SYMBOL
    )
    return selection.select_series(data.bars(needs=needs), watched_symbols)


def _load_all_period_keys(data: Dataset) -> DataFrame:
    daily, hourly = (
        data.bars(period).selectExpr(f"{literal(period)} AS bar_period", *KEY_COLUMNS)
        for period in BAR_TABLES
    )
    return daily.unionByName(hourly)

"""Resolve watchlists and user requests to series, and filter tables to those series."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions import names
from barsignals.functions.expressions import (
    is_in,
    literal,
    quoted,
    prepend_constant_columns,
)
from barsignals.operators.skew import join_skewed
from barsignals.schema import SERIES_KEYS, UNKNOWN_SYMBOL, has_column, require_columns

_MAX_PUSHED_SYMBOLS = 1000


def selects_all_symbols(symbols: Sequence[str]) -> bool:
    """Return whether ``symbols`` selects the whole table: it is empty, or contains an empty symbol or 'Unknown'."""
    return not symbols or not all(symbols) or UNKNOWN_SYMBOL in symbols


def select_symbols(
    df: DataFrame, market: str | None, symbols: Sequence[str] = ()
) -> DataFrame:
    """Filter to some or all symbols of a market, using predicates that can be pushed down to the scan.

    A table without a market column is assumed to contain only that market.
    """
    if market is not None and has_column(df, "market"):
        df = df.where(f"market = {literal(market)}")
    elif market is not None:
        df = prepend_constant_columns(df, {"market": market})
    if selects_all_symbols(symbols):
        return df
    require_columns(df, "bars", text=["symbol"])
    return df.where(is_in("symbol", symbols))


def explode_watchlist_symbols(
    watchlists: DataFrame, default_symbol: str | None = None
) -> DataFrame:
    """Return one row per watchlist and distinct symbol. Empty watchlists fall back to ``default_symbol``, if set."""
    require_columns(
        watchlists,
        "watch lists",
        text=["market"],
        numbers=["watchlist_id"],
        lists=["entries"],
    )
    symbols_expr = names.parse_symbol_list("entries", default=default_symbol)
    return watchlists.selectExpr(
        "watchlist_id", f"explode({symbols_expr}) AS symbol", "market"
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and symbol, with the market and table names resolved from its arguments.

    An explicit database or table takes precedence over the flag, and the flag over the default.
    """
    require_columns(
        requests,
        "requests",
        text=["market_flag", "period_flag", "database_arg", "table_arg"],
        numbers=["request_id"],
        lists=["symbol_args", "symbol_opts"],
    )
    table_expr = f"coalesce(table_arg, {names.resolve_bar_table('period_flag')})"
    return requests.selectExpr(
        "request_id",
        f"explode({names.parse_symbol_list('symbol_args', 'symbol_opts', default=names.DEFAULT_SYMBOL)}) AS symbol",
        f"coalesce(database_arg, {names.resolve_market('market_flag')}) AS market",
        f"{names.unqualified_table_name(table_expr)} AS source_table",
        f"{names.result_table_name(table_expr)} AS target_table",
        "coalesce(export_csv, false) AS export_csv",
    )


def select_series(df: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Filter to the series in ``requested_series`` without duplicating rows. Symbol 'Unknown' selects a whole market."""
    keys_df = (
        requested_series.where("market IS NOT NULL")
        .select(*SERIES_KEYS)
        .distinct()
        .selectExpr("*", "true AS _named")
    )
    collected_keys = runtime.collect_if_small(keys_df)
    if collected_keys is None:
        wildcard_markets = keys_df.where(
            f"symbol = {literal(UNKNOWN_SYMBOL)}"
        ).selectExpr("market", "true AS _whole")
        flagged_df = join_skewed(df, keys_df, SERIES_KEYS, "left").join(
            runtime.broadcast_if_small(wildcard_markets), "market", "left"
        )
        selected_df = flagged_df.where("_whole OR _named")
    else:
        in_wildcard_market = is_in(
            "market",
            collected_keys.filter(pc.field("symbol") == UNKNOWN_SYMBOL)[
                "market"
            ].to_pylist(),
        )
        prefiltered_df = df.where(
            f"{in_wildcard_market} OR {_build_scan_filter(collected_keys['symbol'].to_pylist())}"
        )
        lookup_df = runtime.broadcast_collected(collected_keys, keys_df)
        selected_df = prefiltered_df.join(lookup_df, list(SERIES_KEYS), "left").where(
            f"{in_wildcard_market} OR _named"
        )
    return selected_df.selectExpr(*map(quoted, df.columns))


class SeriesLookup:
    """A lookup table with one row per series, computed once for joining to much larger tables.

    A small lookup is broadcast and its symbols are pushed down to the scan; a large one uses a shuffle join.
    """

    def __init__(self, series: DataFrame) -> None:
        self._fetched = runtime.collect_if_small(series)
        if self._fetched is None:
            self.rows = runtime.checkpoint(series)
        else:
            self.rows = series.sparkSession.createDataFrame(
                self._fetched, series.schema
            )

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the lookup on the series keys, adding the lookup's other columns."""
        if self._fetched is None:
            return join_skewed(df, self.rows, SERIES_KEYS, large=True)
        return df.where(_build_scan_filter(self._fetched["symbol"].to_pylist())).join(
            F.broadcast(self.rows), list(SERIES_KEYS)
        )


def build_symbol_filter(df: DataFrame) -> str:
    """Build a pushdown predicate matching the symbols in ``df``, or ``true`` if there are too many."""
    return _build_scan_filter(
        [
            row.symbol
            for row in df.select("symbol").distinct().take(_MAX_PUSHED_SYMBOLS + 1)
        ]
    )


def _build_scan_filter(symbols: Sequence[str]) -> str:
    distinct_symbols = sorted(set(symbols))
    return (
        is_in("symbol", distinct_symbols)
        if len(distinct_symbols) <= _MAX_PUSHED_SYMBOLS
        else "true"
    )

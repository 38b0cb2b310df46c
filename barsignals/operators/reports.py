"""Reports over newly computed or stored results with one row per bar.

Functions that take ``keys`` group by series by default; with empty keys they aggregate over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.expressions import (
    aggregate,
    finite_or_null,
    comma_join,
    literal,
)
from barsignals.functions.scores import HAS_VERDICT, IS_BUY, IS_SELL, SIDE, SIDE_SCORE
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import HAS_KEY, deduplicate_history_unordered
from barsignals.operators.folding import PACKED_VALUE_COLUMNS, pack_text_columns
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_skewed
from barsignals.schema import (
    BUY,
    KEY_COLUMNS,
    SELL,
    SERIES_KEYS,
    STRONG_BUY,
    STRONG_SELL,
    TIME_COLUMN,
)

LATEST_SIGNAL_COUNT = 3

SIGNAL_COUNT_COLUMNS = {
    "strong_buys": STRONG_BUY,
    "buys": BUY,
    "sells": SELL,
    "strong_sells": STRONG_SELL,
}
_COVERAGE_AGGS = {
    "total_bars": "count(*)",
    "signal_bars": f"count_if({HAS_VERDICT})",
    "signal_pct": f"try_divide(100 * count_if({HAS_VERDICT}), count(*))",
}
_SUMMARY_AGGS = {
    **_COVERAGE_AGGS,
    **{
        name: f"count_if(Trade_Signal = {literal(trade_signal)})"
        for name, trade_signal in SIGNAL_COUNT_COLUMNS.items()
    },
    "avg_buy": f"avg(if({IS_BUY}, Buy_Signals, null))",
    "max_buy": f"max(if({IS_BUY}, Buy_Signals, null))",
    "avg_sell": f"avg(if({IS_SELL}, Sell_Signals, null))",
    "max_sell": f"max(if({IS_SELL}, Sell_Signals, null))",
}
_SIGNAL_LINE_STRUCT = f"struct({TIME_COLUMN}, concat(date({TIME_COLUMN}), ': ', Trade_Signal, ' (', Signal_Strength, ')') AS line)"


def get_actionable_bars(results: DataFrame, side: str | None = None) -> DataFrame:
    """Return bars with a buy or sell signal and the score for that side, optionally filtered to one ``side``."""
    side_filter = {None: f"{IS_BUY} OR {IS_SELL}", "buy": IS_BUY, "sell": IS_SELL}[side]
    return results.where(side_filter).selectExpr(
        *KEY_COLUMNS,
        f"{SIDE} AS side",
        "Trade_Signal",
        "Signal_Strength",
        f"{finite_or_null(SIDE_SCORE)} AS score",
        f"{finite_or_null('close_price')} AS close_price",
    )


def compute_coverage(
    results: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the total bar count, and the count and percentage of bars with a trade signal."""
    return aggregate(results.groupBy(*keys), **_COVERAGE_AGGS)


def compute_signal_distribution(
    results: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count and rank trade signals by frequency. Percentages are of all bars, including those without a signal."""
    partition_clause = f"PARTITION BY {comma_join(keys)}" if keys else ""
    return (
        aggregate(results.groupBy(*keys, "Trade_Signal"), bars="count(*)")
        .selectExpr(
            "*", f"100 * bars / sum(bars) OVER ({partition_clause}) AS pct_of_bars"
        )
        .where(HAS_VERDICT)
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY bars DESC, Trade_Signal) AS rank_no",
        )
    )


def compute_signal_strength(
    results: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the mean and maximum score separately for buy and sell signals."""
    scores = results.where(f"{IS_BUY} OR {IS_SELL}").selectExpr(
        *keys, f"{SIDE} AS side", f"{finite_or_null(SIDE_SCORE)} AS score"
    )
    return aggregate(
        scores.groupBy(*keys, "side"),
        bars="count(*)",
        avg_score="avg(score)",
        max_score="max(score)",
    )


def get_latest_trade_signals(
    results: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    count: int = LATEST_SIGNAL_COUNT,
) -> DataFrame:
    """Return the latest ``count`` trade signals, numbered oldest first. Each task shuffles only its local top N."""
    signals_df = results.where(HAS_VERDICT)
    partition_clause = f"PARTITION BY {comma_join(keys)}" if keys else ""
    order_columns = [TIME_COLUMN, *(name for name in SERIES_KEYS if name not in keys)]
    if keys:
        recency_rank = f"row_number() OVER ({partition_clause} ORDER BY {comma_join(f'{name} DESC' for name in order_columns)})"
        latest_df = signals_df.selectExpr("*", f"{recency_rank} AS age").where(
            f"age <= {count}"
        )
    else:
        latest_df = signals_df.orderBy(*map(F.desc, order_columns)).limit(count)
    return latest_df.selectExpr(
        *keys,
        f"row_number() OVER ({partition_clause} ORDER BY {comma_join(order_columns)}) AS seq_no",
        f"string(date({TIME_COLUMN})) AS signal_date",
        "Trade_Signal",
        "Signal_Strength",
    )


def summarize_run(results: SeriesFrame) -> DataFrame:
    """Summarize coverage, signal counts, scores and the latest trade signals per series in a single pass."""

    def count_later_signals(window: SeriesWindow) -> dict[str, str]:
        signal_count = f"count_if({HAS_VERDICT})"
        return {
            "_later": f"{window.whole(signal_count)} - {window.running(signal_count)}"
        }

    latest_per_slice = f"collect_list(if({HAS_VERDICT} AND _later < {LATEST_SIGNAL_COUNT}, {_SIGNAL_LINE_STRUCT}, null))"
    latest_per_series = f"reverse(slice(sort_array({latest_per_slice}, false), 1, {LATEST_SIGNAL_COUNT}))"
    grouped = results.per_slice(count_later_signals).rows.groupBy(*SERIES_KEYS)
    return aggregate(
        grouped,
        **_SUMMARY_AGGS,
        latest_signals=f"array_join({latest_per_series}.line, '; ')",
    )


def summarize_stored_results(results: DataFrame) -> DataFrame:
    """Compute `summarize_run` for results that are cheap to scan twice. Tasks shuffle only a few rows per series."""
    recency_rank = SeriesWindow(SERIES_KEYS, f"{TIME_COLUMN} DESC").over("row_number()")
    latest_df = (
        results.where(HAS_VERDICT)
        .selectExpr("*", f"{recency_rank} AS _age")
        .where(f"_age <= {LATEST_SIGNAL_COUNT}")
    )
    lines_expr = (
        f"array_join(sort_array(collect_list({_SIGNAL_LINE_STRUCT})).line, '; ')"
    )
    lines_df = aggregate(latest_df.groupBy(*SERIES_KEYS), latest_signals=lines_expr)
    summary_df = aggregate(results.groupBy(*SERIES_KEYS), **_SUMMARY_AGGS)
    return summary_df.join(lines_df, list(SERIES_KEYS), "left").fillna(
        "", "latest_signals"
    )


def compute_series_status(
    results: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each series' bar counts, latest bar time and close, and latest trade signal."""
    bar_statuses = results.selectExpr(
        "*",
        "1L AS total_bars",
        f"if({HAS_VERDICT}, 1L, 0L) AS signal_bars",
        f"{TIME_COLUMN} AS last_time",
        f"if({HAS_VERDICT}, {TIME_COLUMN}, null) AS verdict_time",
    )
    return merge_series_statuses(bar_statuses, keys)


def merge_series_statuses(
    statuses: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge `compute_series_status` results for disjoint time ranges into one status per group."""
    return aggregate(
        statuses.groupBy(*keys),
        total_bars="sum(total_bars)",
        signal_bars="sum(signal_bars)",
        last_time="max(last_time)",
        close_price="max_by(close_price, last_time)",
        verdict_time="max(verdict_time)",
        Trade_Signal="max_by(Trade_Signal, verdict_time)",
        Signal_Strength="max_by(Signal_Strength, verdict_time)",
    )


def summarize_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each series' status in the ``after`` history, with its insert, update and delete counts since ``before``."""
    old_df, new_df = (
        pack_text_columns(df.where(HAS_KEY)).selectExpr(
            "id", *SERIES_KEYS, f"struct({comma_join(PACKED_VALUE_COLUMNS)}) AS {alias}"
        )
        for df, alias in ((before, "old"), (after, "new"))
    )
    changes = aggregate(
        old_df.join(new_df, ["id", *SERIES_KEYS], "full").groupBy(*SERIES_KEYS),
        inserted="count_if(old IS NULL)",
        updated="count_if(old != new)",
        dropped="count_if(new IS NULL)",
    )
    statuses = compute_series_status(
        deduplicate_history_unordered(
            after, ("close_price", "Trade_Signal", "Signal_Strength")
        )
    )
    latest_columns = ("last_time", "verdict_time", "Trade_Signal", "Signal_Strength")
    return statuses.join(changes, list(SERIES_KEYS)).select(
        *SERIES_KEYS, "total_bars", "signal_bars", *changes.columns[2:], *latest_columns
    )


def build_watchlist_digest(
    watchlist_symbols: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the latest close and trade signal for every symbol on every watchlist."""
    latest_df = compute_series_status(results).drop("total_bars", "signal_bars")
    return join_skewed(watchlist_symbols, latest_df, SERIES_KEYS, "left").select(
        *watchlist_symbols.columns, *latest_df.drop(*SERIES_KEYS).columns
    )

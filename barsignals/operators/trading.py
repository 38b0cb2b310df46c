"""Backtest of the trade signals: enter on the first buy signal and exit on the next sell signal, at the close.

The strategy is long-only and has no transaction costs. Only rows with a positive close are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate
from barsignals.functions.scores import IS_BUY, IS_SELL
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import HAS_PRICE
from barsignals.operators.series import SLICE_COLUMN, SeriesFrame
from barsignals.schema import SERIES_KEYS, TIME_COLUMN


def build_round_trips(results: SeriesFrame) -> DataFrame:
    """Return one row per round trip with its entry, exit, holding period and return. Open trades have a null exit."""

    def build_exit_columns(window: SeriesWindow) -> dict[str, str]:
        return {
            "exit_time": window.lead(TIME_COLUMN),
            "exit_price": window.lead("close_price"),
            "bars_held": f"{window.lead('_row_no')} - _row_no",
        }

    # Entries and exits alternate, so the exit for an entry is the next position change.
    position_changes = _with_position_flags(
        results.where(HAS_PRICE).numbered("_row_no")
    ).where("_holds != _held")
    return (
        position_changes.windowed(build_exit_columns, after=1)
        .rows.where("_holds")
        .selectExpr(
            *SERIES_KEYS,
            f"{TIME_COLUMN} AS entry_time",
            "close_price AS entry_price",
            "exit_time",
            "exit_price",
            "bars_held",
            "exit_price / close_price - 1 AS trip_return",
        )
    )


def compute_performance(results: SeriesFrame) -> DataFrame:
    """Return closed and winning trade counts, final equity, maximum drawdown and buy-and-hold equity per series.

    Equity is tracked in log space. Each slice is aggregated as if it started at 0, and a window over the
    few slice summaries then offsets them to their cumulative level.
    """

    def build_equity_columns(window: SeriesWindow) -> dict[str, str]:
        return {
            "_level": window.running(
                "sum(if(_held, ln(close_price / _previous_close), 0D))"
            ),
            "_entry_price": window.running(
                "last(if(_holds AND NOT _held, close_price, null), true)"
            ),
        }

    def build_drawdown_column(window: SeriesWindow) -> dict[str, str]:
        return {"_fall": f"_level - {window.running('max(_level)')}"}

    is_exit = "_held AND NOT _holds"
    slice_stats_df = aggregate(
        _with_position_flags(results.where(HAS_PRICE))
        .per_slice(build_equity_columns, build_drawdown_column)
        .slices.groupBy(*SERIES_KEYS, SLICE_COLUMN),
        first_close=f"min_by(close_price, {TIME_COLUMN})",
        last_close=f"max_by(close_price, {TIME_COLUMN})",
        growth=f"max_by(_level, {TIME_COLUMN})",
        peak="max(_level)",
        trough="min(_level)",
        fall="min(_fall)",
        closed=f"count_if({is_exit})",
        won=f"count_if({is_exit} AND close_price > _entry_price)",
        last_entry_price=f"max_by(_entry_price, {TIME_COLUMN})",
        inherited_exit_price=f"max(if({is_exit} AND _entry_price IS NULL, close_price, null))",
    )
    series_window = SeriesWindow(SERIES_KEYS, SLICE_COLUMN)
    cumulative_df = slice_stats_df.selectExpr(
        "*",
        f"coalesce({series_window.earlier('sum(growth)')}, 0) AS base",
        f"inherited_exit_price > {series_window.earlier('last(last_entry_price, true)')} AS won_inherited",
    ).selectExpr(
        "*",
        f"least(fall, base + trough - {series_window.earlier('max(base + peak)')}) AS deepest_fall",
    )
    return aggregate(
        cumulative_df.groupBy(*SERIES_KEYS),
        closed_trips="sum(closed)",
        winning_trips="sum(won) + count_if(won_inherited)",
        final_equity="exp(sum(growth))",
        lowest_peak_ratio="exp(min(deepest_fall))",
        hold_equity=f"max_by(last_close, {SLICE_COLUMN}) / min_by(first_close, {SLICE_COLUMN})",
    )


def _with_position_flags(priced_results: SeriesFrame) -> SeriesFrame:
    """Add flags for whether a position is open before (``_held``) and after (``_holds``) each row.

    A position is open if and only if the most recent trade signal was a buy.
    """

    def build_position_columns(window: SeriesWindow) -> dict[str, str]:
        return {
            "_held": f"coalesce({window.earlier('last(_buys, true)')}, false)",
            "_holds": f"coalesce({window.running('last(_buys, true)')}, false)",
            "_previous_close": window.lag("close_price"),
        }

    with_buy_flag = priced_results.with_columns(
        {"_buys": f"CASE WHEN {IS_BUY} THEN true WHEN {IS_SELL} THEN false END"}
    )
    return with_buy_flag.windowed(build_position_columns, before=1, carry=["_buys"])

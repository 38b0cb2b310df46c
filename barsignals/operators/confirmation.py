"""Signal confirmation and trend streak detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import (
    aggregate,
    filter_without_pushdown,
    is_in,
    comma_join,
    literal,
)
from barsignals.functions.scores import HAS_VERDICT, IS_BUY
from barsignals.functions.signals import (
    BEARISH,
    BOTTOM_DIVERGENCE,
    BULLISH,
    DEATH_CROSS,
    GOLDEN_CROSS,
    TOP_DIVERGENCE,
)
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.series import SeriesFrame
from barsignals.operators.versions import latest_per_key
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN


def confirm_with_daily(
    intraday: DataFrame, daily: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Join each intraday verdict to the latest completed daily bar and flag whether the daily trend confirms it.

    The as-of join is implemented as an equi-join: each day's last bar is exploded to the later dates for which
    it is the latest, up to ``max_age_days`` of them. The window contains one row per calendar day.
    """
    daily_bars = daily.selectExpr(
        *SERIES_KEYS,
        f"date({TIME_COLUMN}) AS day",
        f"{TIME_COLUMN} AS daily_time",
        "Trend AS daily_trend",
        "Trade_Signal AS daily_verdict",
    )
    valid_until_expr = f"least(date_add(day, {max_age_days}), {SeriesWindow(SERIES_KEYS, 'day').lead('day')})"
    daily_lookup = (
        latest_per_key(daily_bars, (*SERIES_KEYS, "day"), "daily_time")
        .selectExpr("*", f"{valid_until_expr} AS last_day")
        .selectExpr(
            *SERIES_KEYS,
            "explode(sequence(date_add(day, 1), last_day)) AS day",
            *daily_bars.columns[-3:],
        )
    )
    verdicts = filter_without_pushdown(intraday, HAS_VERDICT).selectExpr(
        *KEY_COLUMNS, "Trade_Signal", f"date({TIME_COLUMN}) AS day"
    )
    return verdicts.join(daily_lookup, [*SERIES_KEYS, "day"], "left").selectExpr(
        *KEY_COLUMNS,
        "Trade_Signal",
        "daily_time",
        "daily_trend",
        "daily_verdict",
        f"daily_trend = if({IS_BUY}, {literal(BULLISH)}, {literal(BEARISH)}) AS confirmed",
    )


def confirm_divergences(results: SeriesFrame, max_wait_bars: int = 10) -> DataFrame:
    """Match each MACD divergence to the first confirming cross within the next ``max_wait_bars`` rows.

    An unconfirmed divergence is 'pending' until that many rows have followed it, and 'expired' from then on.
    """

    def build_lookahead_exprs(window: SeriesWindow) -> dict[str, str]:
        def find_next_cross(cross_label: str) -> str:
            return window.following(
                f"min(if(MACD_Cross = {literal(cross_label)}, _place, null))",
                max_wait_bars,
            )

        confirm_row_number = f"if(MACD_Div = {literal(BOTTOM_DIVERGENCE)}, {find_next_cross(GOLDEN_CROSS)}, {find_next_cross(DEATH_CROSS)})"
        lead_times = comma_join(
            window.lead(TIME_COLUMN, offset) for offset in range(1, max_wait_bars + 1)
        )
        return {
            "bars_waited": f"{confirm_row_number} - _place",
            "_times": f"array({lead_times})",
        }

    with_lookahead = results.windowed(
        lambda window: {"_place": window.over("row_number()")},
        build_lookahead_exprs,
        after=max_wait_bars,
    )
    return with_lookahead.rows.where(
        is_in("MACD_Div", (BOTTOM_DIVERGENCE, TOP_DIVERGENCE))
    ).selectExpr(
        *KEY_COLUMNS,
        "MACD_Div",
        "CASE WHEN bars_waited IS NOT NULL THEN 'confirmed'"
        " WHEN element_at(_times, -1) IS NOT NULL THEN 'expired' ELSE 'pending' END AS status",
        "element_at(_times, bars_waited) AS confirm_time",
        "bars_waited",
    )


def find_label_streaks(labelled: SeriesFrame, column: str) -> DataFrame:
    """Return each maximal streak of consecutive bars with the same label in ``column``, with its first and last close."""

    def mark_streak_starts(window: SeriesWindow) -> dict[str, str]:
        return {
            "start_time": f"if({column} = {window.lag(column)}, null, {TIME_COLUMN})"
        }

    def forward_fill_start_time(window: SeriesWindow) -> dict[str, str]:
        return {"start_time": window.running("last(start_time, true)")}

    with_start_time = labelled.windowed(mark_streak_starts, before=1).windowed(
        forward_fill_start_time, carry=["start_time"]
    )
    return aggregate(
        with_start_time.rows.groupBy(*SERIES_KEYS, "start_time", column),
        end_time=f"max({TIME_COLUMN})",
        bars="count(*)",
        start_close=f"min_by(close_price, {TIME_COLUMN})",
        end_close=f"max_by(close_price, {TIME_COLUMN})",
    ).selectExpr(
        *SERIES_KEYS,
        "start_time",
        "end_time",
        column,
        "bars",
        "start_close",
        "end_close",
    )

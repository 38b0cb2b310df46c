"""Incremental scoring: recompute only around changed bars, with the same results as a full run.

A bar's result depends on the preceding ``lookback`` bars and on the last close before those. Once
``lookback`` bars with a close separate two bars, the earlier one can't affect the later one. This bounds
both how far a change propagates and how much history must be read before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.analysis import STANDARD, Analysis
from barsignals.operators.selection import SeriesLookup
from barsignals.schema import SERIES_KEYS, TIME_COLUMN

# How far before a series' earliest change to scan for lookback bars. Affects cost only, not results.
LOOKBACK_MARGIN = timedelta(days=56)

# Reads a table for the given series. It may prune other series, and rows before each series' ``since`` time.
Reader = Callable[[DataFrame], DataFrame]

_WEEK_INDEX = f"int(floor(unix_date(date({TIME_COLUMN})) / 7))"
_UNAFFECTED, _LOOKED_BACK_ON, _DUE = range(3)
_SCOPE_COLUMNS = ("since", "first_week", "roles", "settled")


def make_table_reader(df: DataFrame) -> Reader:
    """Create a `Reader` for a plain table. Its time filter lets the scan skip older files."""

    def read(start_times: DataFrame) -> DataFrame:
        min_time = (
            aggregate(
                start_times, first="if(count(since) = count(*), min(since), null)"
            )
            .first()
            .first
        )
        return (
            df
            if min_time is None
            else df.where(f"{TIME_COLUMN} >= {literal(min_time)}")
        )

    return read


def get_earliest_changes(changes: DataFrame) -> SeriesLookup:
    """Return each series' earliest change time as ``since``, or null if any of its change times is null."""
    return SeriesLookup(
        aggregate(
            changes.groupBy(*SERIES_KEYS),
            since=f"if(count({TIME_COLUMN}) = count(*), min({TIME_COLUMN}), null)",
        )
    )


def apply_lookback_margin(start_times: DataFrame, margin: timedelta) -> DataFrame:
    """Shift ``since`` back by ``margin``, or set it to null if it would fall before the minimum date."""
    since_expr = f"if(since >= {literal(datetime.min + margin)}, since - {literal(margin)}, null) AS since"
    return start_times.selectExpr(*SERIES_KEYS, since_expr)


def full_history_scope(series: DataFrame) -> DataFrame:
    """Build the `Reader` input that requests the full history of the given series."""
    return series.selectExpr(*SERIES_KEYS, "CAST(null AS timestamp_ntz) AS since")


@dataclass(frozen=True)
class IncrementalUpdate:
    """Recomputed ``results`` for every bar that a set of changes can affect, and possibly a few others."""

    results: DataFrame
    scope: SeriesLookup
    is_due: str

    def counterparts(self, reader: Reader) -> DataFrame:
        """Read another table's rows for the same series and times as the results."""
        scoped_df = self.scope.attach(reader(self.scope.rows))
        return scoped_df.where(self.is_due).drop(*_SCOPE_COLUMNS)


@contextmanager
def revise(
    bars: Reader, changes: DataFrame, version: str, analysis: Analysis = STANDARD
) -> Iterator[IncrementalUpdate]:
    """Yield the `IncrementalUpdate` for new, late or corrected bars. It is only valid inside the ``with`` block.

    ``bars`` reads all versions of the keyed, normalized bars, including the changed ones, and ``version``
    orders them. ``changes`` holds the changed keys; a null time marks the whole series as changed.
    """
    start_times = get_earliest_changes(changes)
    recent_bars = bars(
        apply_lookback_margin(
            start_times.rows.where("since IS NOT NULL"), LOOKBACK_MARGIN
        )
    )
    in_margin = f"coalesce({TIME_COLUMN} >= since - {literal(LOOKBACK_MARGIN)}, false)"
    week_roles = _classify_weeks(
        start_times.attach(recent_bars).where(in_margin), changes, analysis.lookback
    )
    scope = SeriesLookup(start_times.rows.join(week_roles, list(SERIES_KEYS), "left"))
    role_expr = f"get(roles, {_WEEK_INDEX} - first_week)"
    needs_recompute = (
        f"(since IS NULL OR ({TIME_COLUMN} >= since AND {role_expr} = {_DUE}))"
    )
    # Series that are new, halted or have long gaps in their closes lack a full lookback within the margin.
    full_scan_series = SeriesLookup(scope.rows.where("since IS NULL OR NOT settled"))
    bars_near_changes = scope.attach(recent_bars).where(
        f"{in_margin} AND {role_expr} != {_UNAFFECTED}"
    )
    full_history = full_scan_series.attach(
        bars(full_history_scope(full_scan_series.rows))
    )
    input_bars = bars_near_changes.unionByName(full_history.where(f"NOT {in_margin}"))
    flagged_df = input_bars.selectExpr("*", f"{needs_recompute} AS _due").drop(
        *_SCOPE_COLUMNS
    )
    with runtime.scratch(changes.sparkSession) as scratch_dir:
        scored_df = analysis.apply(
            runtime.materialize(flagged_df, scratch_dir), version
        ).rows
        yield IncrementalUpdate(
            scored_df.where("_due").drop("_due"), scope, needs_recompute
        )


def _classify_weeks(bars: DataFrame, changes: DataFrame, lookback: int) -> DataFrame:
    """Return each series' weekly ``roles`` starting at ``first_week``, and whether those weeks cover its lookback.

    A day counts as one close if no version of any of its bars has a null close. This can only undercount, and
    as a bitmask it aggregates without shuffling the bars. The windows hold one row per calendar week.
    """
    day_bit = f"shiftleft(1, weekday(date({TIME_COLUMN})))"
    day_flags = bars.selectExpr(
        *SERIES_KEYS,
        f"{_WEEK_INDEX} AS week",
        f"{day_bit} AS day",
        "close_price IS NULL AS lacks_close",
        "false AS changed",
    ).union(
        changes.where(f"{TIME_COLUMN} IS NOT NULL").selectExpr(
            *SERIES_KEYS, _WEEK_INDEX, "0", "false", "true"
        )
    )
    weekly_df = aggregate(
        day_flags.groupBy(*SERIES_KEYS, "week"),
        closes="bit_count(bit_or(day) & ~bit_or(if(lacks_close, day, 0)))",
        changed="bool_or(changed)",
    )

    asc_window = SeriesWindow(SERIES_KEYS, "week")
    desc_window = SeriesWindow(SERIES_KEYS, "week DESC")
    cumulative_df = weekly_df.selectExpr(
        "*",
        f"{asc_window.running('sum(closes)')} - closes AS earlier",
        f"coalesce({asc_window.lead('week')} - week, 1) AS weeks_to_next",
    )
    closes_since_change = (
        f"earlier - {asc_window.running('max(if(changed, earlier + closes, null))')}"
    )
    closes_until_change = (
        f"{desc_window.running('min(if(changed, earlier, null))')} - earlier - closes"
    )
    role_expr = (
        f"CASE WHEN changed OR {closes_since_change} < {lookback} THEN {_DUE}"
        f" WHEN {closes_until_change} < {lookback} THEN {_LOOKED_BACK_ON} ELSE {_UNAFFECTED} END"
    )
    return aggregate(
        cumulative_df.selectExpr(
            "*", f"array_repeat(tinyint({role_expr}), weeks_to_next) AS roles"
        ).groupBy(*SERIES_KEYS),
        first_week="min(week)",
        roles="flatten(sort_array(collect_list(struct(week, roles))).roles)",
        settled=f"min(if(changed, earlier, null)) >= {lookback}",
    )

"""Profile a bar table: row counts, time bounds, row numbers and calendar ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal, with_columns
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_lookup
from barsignals.schema import SERIES_KEYS, TIME_COLUMN

RANGE_MONTHS = 3


def time_bounds(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count and the first and last time, grouped by ``keys`` or for the whole table."""
    return aggregate(
        df.groupBy(*keys),
        row_count="count(*)",
        first_time=f"min({TIME_COLUMN})",
        last_time=f"max({TIME_COLUMN})",
    )


def count_bars(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Like `time_bounds`, plus ``bar_count``: the number of distinct times, which reveals duplicate rows."""
    return aggregate(
        df.groupBy(*keys),
        row_count="count(*)",
        bar_count=f"count(DISTINCT {TIME_COLUMN})",
        first_time=f"min({TIME_COLUMN})",
        last_time=f"max({TIME_COLUMN})",
    )


def summarize_requested_datasets(
    runs: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count requests, rows and symbols for each market and source table referenced by the resolved requests."""
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS source_table", *SERIES_KEYS)
        for name, df in tables.items()
    )
    dataset_keys = ["market", "source_table"]
    dataset_counts = aggregate(
        reduce(DataFrame.unionByName, tagged_dfs).groupBy(*dataset_keys),
        row_count="count(*)",
        symbols="count(DISTINCT symbol)",
    )
    request_counts = aggregate(
        runs.groupBy(*dataset_keys), requests="count(DISTINCT request_id)"
    )
    return request_counts.join(dataset_counts, dataset_keys, "left").fillna(0)


def add_row_numbers(
    df: DataFrame, output_column: str, tie_break: str = "bar_id"
) -> DataFrame:
    """Number the rows of each series in time order, with ties broken by ``tie_break`` and null times last."""
    with_sort_key = with_columns(
        df,
        {
            "_position": f"struct({TIME_COLUMN} IS NULL AS undated, {TIME_COLUMN}, {tie_break})"
        },
    )
    return (
        SeriesFrame.of(with_sort_key, order="_position")
        .numbered(output_column)
        .rows.drop("_position")
    )


def build_time_ranges(
    bounds: DataFrame, keys: Sequence[str] = (), months: int = RANGE_MONTHS
) -> DataFrame:
    """Cover each row of `time_bounds` with half-open ranges of ``months``, with ``range_no`` starting at 1.

    Each range starts where the previous one ends, so August 31 is followed by November 30 and then February 28.
    """
    interval = f"INTERVAL {months} MONTHS"
    num_steps = (
        f"({_month_index('last_time')} - {_month_index('first_time')}) div {months}"
    )
    range_starts = (
        f"aggregate(array_repeat(0, int({num_steps})), array(first_time),"
        f" (starts, _) -> array_append(starts, element_at(starts, -1) + {interval}))"
    )
    return (
        bounds.selectExpr(
            *keys, "last_time", f"posexplode({range_starts}) AS (step, range_start)"
        )
        .where("range_start <= last_time")
        .selectExpr(
            *keys,
            "step + 1 AS range_no",
            "range_start",
            f"range_start + {interval} AS range_end",
        )
    )


def assign_time_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of all ranges, tagged with ``range_no``. Rows with a null time are assigned to range 0.

    Files are scanned once rather than once per range: each row joins only to the ranges that overlap its month.
    """
    months_expr = f"explode(sequence({_month_index('range_start')}, {_month_index('range_end')})) AS _month"
    with_month = df.selectExpr("*", f"{_month_index(TIME_COLUMN)} AS _month")
    joined_df = join_lookup(
        with_month, ranges.selectExpr("*", months_expr), [*keys, "_month"], "left"
    )
    matched_df = joined_df.where(
        f"{TIME_COLUMN} IS NULL OR (range_start <= {TIME_COLUMN} AND {TIME_COLUMN} < range_end)"
    )
    return matched_df.drop("_month", "range_start", "range_end").fillna(0, "range_no")


def count_by_time_range(df: DataFrame, keys: Sequence[str] = ("market",)) -> DataFrame:
    """Count the rows and symbols in each time range of a table, including empty ranges.

    Scans the table twice: once to find the bounds and once to count.
    """
    ranges = runtime.materialize_for_reuse(
        build_time_ranges(time_bounds(df, keys), keys)
    )
    range_counts = aggregate(
        assign_time_ranges(df, ranges, keys).groupBy(*keys, "range_no"),
        row_count="count(*)",
        symbols="count(DISTINCT symbol)",
    )
    return ranges.join(range_counts, [*keys, "range_no"], "full").fillna(
        0, ["row_count", "symbols"]
    )


def _month_index(time_column: str) -> str:
    return f"(year({time_column}) * 12 + month({time_column}))"

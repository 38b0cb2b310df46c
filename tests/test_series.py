"""Tests for slicing long series: window results must not change, and no task may process an entire long series."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals import STANDARD, Dataset
from barsignals.operators.series import SLICE_COLUMN, SeriesFrame
from barsignals.plans import research, scans, scoring, signals
from barsignals.runtime import create_local_df
from tests.frames import get_executed_plan, collect_sorted_tuples

SCHEMA = "name string, place int, version int, value int, kept boolean"

# Each segment is a run of consecutive rows, described as (length, has_value, passes_filter).
SEGMENTS_STRATEGY = st.lists(
    st.tuples(st.integers(1, 40), st.booleans(), st.booleans()), min_size=3, max_size=10
)


def make_series_frame(spark, rows):
    return SeriesFrame.of(create_local_df(spark, rows, SCHEMA), ["name"], "place")


@settings(max_examples=6, deadline=None, database=None)
@given(SEGMENTS_STRATEGY, st.integers(1, 25), st.integers(1, 25))
def test_windows_span_short_and_empty_slices(
    scaled_spark, segments, lag_offset, lead_offset
):
    flags = [
        (has_value, passes_filter)
        for length, has_value, passes_filter in segments
        for _ in range(length)
    ]
    rows = [
        (None, position, 1, position if has_value else None, passes_filter)
        for position, (has_value, passes_filter) in enumerate(flags)
    ]
    stale_rows = [(None, position, 0, -1, True) for position in range(0, len(rows), 7)]

    def build_window_columns(window):
        return {
            "back": window.lag("place", lag_offset),
            "ahead": window.lead("place", lead_offset),
            "known": window.earlier("last(value, true)"),
        }

    series = (
        make_series_frame(scaled_spark, [*rows, *stale_rows, ("other", 0, 0, 5, True)])
        .latest("version")
        .where("kept")
    )
    actual_df = (
        series.numbered("number")
        .windowed(
            build_window_columns, before=lag_offset, after=lead_offset, carry=["value"]
        )
        .rows
    )

    positions, values = ([row[column] for row in rows if row[4]] for column in (1, 3))
    expected = [
        (
            index + 1,
            position,
            positions[index - lag_offset] if index >= lag_offset else None,
            (
                positions[index + lead_offset]
                if index + lead_offset < len(positions)
                else None
            ),
            next(
                (value for value in reversed(values[:index]) if value is not None), None
            ),
        )
        for index, position in enumerate(positions)
    ]
    assert (
        collect_sorted_tuples(
            actual_df.where("name IS NULL"), "number", "place", "back", "ahead", "known"
        )
        == expected
    )


def test_hot_series_is_sliced_evenly_despite_uneven_density(scaled_spark):
    hot_rows = [
        ("hot", position if position < 9000 else position * 1000, 0, 0, True)
        for position in range(10_000)
    ]
    other_rows = [
        (f"s{series_id}", position, 0, 0, True)
        for series_id in range(200)
        for position in range(100)
    ]
    series = make_series_frame(scaled_spark, hot_rows + other_rows)
    slice_sizes = Counter(collect_sorted_tuples(series.long, "name", SLICE_COLUMN))
    assert {name for name, _ in slice_sizes} == {"hot"}
    assert (
        sum(slice_sizes.values()) == len(hot_rows)
        and max(slice_sizes.values()) < len(hot_rows) / 10
    )
    assert series.short.count() == len(other_rows) and not series.cuts.crowded


def test_heavily_duplicated_key_is_partially_aggregated_before_shuffle(scaled_spark):
    duplicate_rows = [("a", 3, version, version, True) for version in range(3000)]
    series = make_series_frame(
        scaled_spark, [*duplicate_rows, ("a", 4, 0, 7, True)]
    ).latest("version")
    assert collect_sorted_tuples(series.rows, "place", "value") == [(3, 2999), (4, 7)]
    assert "partial_max_by" in get_executed_plan(series.rows)


def test_scoring_uses_one_shuffle_one_sort_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(scoring.score_bars(spark, data_dir))
    assert (plan.count("Exchange "), plan.count(" Sort "), plan.count("FileScan")) == (
        1,
        1,
        1,
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def score_unnamed_series(spark, data_dir):
    return STANDARD.apply(Dataset(spark, data_dir).table("prices")).rows


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_bars,
        score_unnamed_series,
        signals.signal_kd,
        research.trend_spells,
        research.forward_returns,
    ],
)
def test_slice_boundary_rows_reuse_existing_shuffle(scaled_spark, data_dir, query):
    plan = get_executed_plan(query(scaled_spark, data_dir))
    assert "ReusedExchange" in plan and "NestedLoop" not in plan
    assert (
        len(
            re.findall(
                rf"- Exchange hashpartitioning\(.*{SLICE_COLUMN}.*ENSURE_REQUIREMENTS",
                plan,
            )
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    scanned_columns = (
        get_executed_plan(signals.signal_rsi(spark, data_dir))
        .partition("FileScan parquet [")[2]
        .partition("]")[0]
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "bar_id",
        "market",
        "symbol",
        "datetime",
        "rsi_14",
    ]
    pushed_filters = get_executed_plan(scans.scan_symbol(spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert (
        "EqualTo(market,market_crypto)" in pushed_filters
        and "EqualTo(symbol," in pushed_filters
    )

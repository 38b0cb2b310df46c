"""Tests for input selection and cleaning."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from barsignals import Dataset, runtime
from barsignals.functions.times import parse_time
from barsignals.operators import inventory
from barsignals.operators.cleaning import (
    conform_to_result_schema,
    deduplicate_bars,
    get_missing_key_rows,
    normalize_bars,
)
from barsignals.operators.selection import select_series, explode_watchlist_symbols
from barsignals.plans.scans import scan_symbol
from barsignals.runtime import create_local_df
from barsignals.schema import RESULT_COLUMNS
from tests.frames import (
    make_close_prices_df,
    day,
    get_executed_plan,
    make_series_df,
    collect_sorted_tuples,
)


def test_watchlist_symbols_are_split_trimmed_and_deduplicated(spark):
    watchlists = [
        (1, "m", ["A, B", "", None, "　A\t"]),
        (2, "m", ["A"]),
        (3, "other", ["C"]),
        (4, "m", [" , "]),
    ]
    symbols_df = explode_watchlist_symbols(
        create_local_df(
            spark, watchlists, "watchlist_id int, market string, entries array<string>"
        ),
        "D",
    )
    bars_df = make_close_prices_df(spark, *((symbol, 0, 1.0) for symbol in "ABCDa"))
    assert collect_sorted_tuples(select_series(bars_df, symbols_df), "symbol") == [
        ("A",),
        ("B",),
        ("D",),
    ]


@pytest.mark.parametrize("symbol", ["", "Unknown"])
def test_scan_without_symbol_reads_entire_market(spark, data_dir, symbol):
    market_df = Dataset(spark, data_dir).bars("1h").where("market = 'market_forex'")
    assert (
        scan_symbol(spark, data_dir, "forex", "1h", symbol).count()
        == market_df.count()
        > 0
    )
    assert scan_symbol(spark, data_dir, "forex", "1h", "nowhere").isEmpty()


def test_time_ranges_start_at_end_of_previous_range(spark):
    timestamps = [
        datetime(2023, 8, 31, 9),
        datetime(2023, 11, 30, 8),
        datetime(2024, 5, 29, 9),
        None,
    ]
    df = create_local_df(spark, zip(timestamps), "datetime timestamp_ntz").selectExpr(
        "'m' AS market", "'A' AS symbol", "*"
    )
    assert collect_sorted_tuples(
        inventory.count_by_time_range(df),
        "range_no",
        "string(range_start)",
        "row_count",
    ) == [
        (0, None, 1),
        (1, "2023-08-31 09:00:00", 2),
        (2, "2023-11-30 09:00:00", 0),
        (3, "2024-02-29 09:00:00", 0),
        (4, "2024-05-29 09:00:00", 1),
    ]


def test_lenient_parsing_accepts_formats_rejected_by_strict_parsing(spark):
    raw_df = create_local_df(
        spark,
        zip(["2024-03-10", "2024-03-10 02:30:00", "2024-03-10T02:30", "bad"]),
        "text string",
    )
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            raw_df, "text", parse_time("text"), parse_time("text", lenient=True)
        )
    ] == [
        (None, datetime(2024, 3, 10)),
        (dst_gap_time, dst_gap_time),
        (None, dst_gap_time),
        (None, None),
    ]
    assert (
        normalize_bars(raw_df.toDF("datetime"), lenient_times=True).dropna().count()
        == 3
    )


def test_normalize_bars_casts_types_and_ignores_column_name_case(spark):
    schema = "DateTime date, Close_Price decimal(9,2), volume int"
    df = create_local_df(spark, [(date(2024, 1, 1), Decimal("1.50"), 7)], schema)
    assert tuple(normalize_bars(df, ["close_price"]).first()) == (
        "Unknown",
        "Unknown",
        day(0),
        1.5,
        7.0,
    )


def test_deduplication_without_bar_id_is_order_independent(spark):
    low_df, high_df = (
        make_series_df(spark, close_price=[close]).drop("bar_id") for close in (1, 2)
    )
    assert (
        collect_sorted_tuples(deduplicate_bars(low_df.union(high_df)).rows)
        == collect_sorted_tuples(deduplicate_bars(high_df.union(low_df)).rows)
        == collect_sorted_tuples(high_df)
    )


def test_quarantined_rows_keep_raw_values(spark):
    df = create_local_df(
        spark, [(1, "2024-01-01 00:00:00"), (2, "soon")], "bar_id int, datetime string"
    )
    assert collect_sorted_tuples(get_missing_key_rows(df)) == [(2, "soon", "no_time")]


def test_missing_result_columns_are_filled_with_defaults(spark):
    conformed_df = conform_to_result_schema(
        create_local_df(spark, [(None, 1.0)], "TREND string, volume double")
    )
    assert conformed_df.columns == list(RESULT_COLUMNS)
    assert collect_sorted_tuples(conformed_df, "symbol", "Anomaly", "Trend") == [
        ("Unknown", "", None)
    ]
    assert collect_sorted_tuples(conformed_df, "Buy_Signals", "datetime") == [
        (None, None)
    ]


def test_lookup_is_broadcast_only_within_threshold(spark, scaled_spark):
    for session, expected_join in (
        (spark, "BroadcastHashJoin"),
        (scaled_spark, "SortMergeJoin"),
    ):
        assert expected_join in get_executed_plan(
            session.range(100).join(runtime.broadcast_if_small(session.range(5)), "id")
        )

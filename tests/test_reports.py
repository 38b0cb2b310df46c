"""Tests for reports and trade statistics against hand-computed results."""

from __future__ import annotations

from pytest import approx, fixture, mark

from barsignals.operators import alerts, reports, trading
from barsignals.operators.series import SeriesFrame
from barsignals.runtime import create_local_df
from tests.frames import day, collect_sorted_tuples

SCHEMA = (
    "market string, symbol string, datetime timestamp_ntz, Trade_Signal string, close_price double,"
    " Buy_Signals double, Sell_Signals double, Signal_Strength string"
)


def history(spark, rows):
    """Build one series from ``(day number, trade signal, value)`` tuples, using the value as the close and both scores."""
    return create_local_df(
        spark,
        [
            ("m", "A", day(n), trade_signal, *[value] * 3, "s")
            for n, trade_signal, value in rows
        ],
        SCHEMA,
    )


@fixture
def ten_bars(spark):
    signals_by_day = {
        2: ("買入", 3.0),
        4: ("買入", 3.4),
        6: ("強烈買入", 4.4),
        9: ("賣出", 3.2),
    }
    return history(
        spark,
        [
            (day_number, *signals_by_day.get(day_number, ("", 1.0)))
            for day_number in range(10)
        ],
    )


@mark.parametrize("keys", [(), ("symbol",)])
def test_reports_per_symbol_and_overall(ten_bars, keys):
    assert collect_sorted_tuples(
        reports.compute_coverage(ten_bars, keys).drop(*keys)
    ) == [(10, 4, 40.0)]
    assert collect_sorted_tuples(
        reports.compute_signal_distribution(ten_bars, keys),
        "rank_no",
        "Trade_Signal",
        "pct_of_bars",
    ) == [
        (1, "買入", 20.0),
        (2, "強烈買入", 10.0),
        (3, "賣出", 10.0),
    ]
    assert collect_sorted_tuples(
        reports.compute_signal_strength(ten_bars, keys).drop(*keys)
    ) == [("buy", 3, approx(3.6), 4.4), ("sell", 1, 3.2, 3.2)]
    assert collect_sorted_tuples(
        reports.get_latest_trade_signals(ten_bars, keys), "seq_no", "signal_date"
    ) == [
        (1, "2024-01-05"),
        (2, "2024-01-07"),
        (3, "2024-01-10"),
    ]


def test_coverage_of_empty_input_returns_only_total_row(ten_bars):
    assert collect_sorted_tuples(
        reports.compute_coverage(ten_bars.limit(0), keys=())
    ) == [(0, 0, None)]


def test_suppressed_signals_do_not_reset_cooldown(spark):
    trade_signals = [
        (0, "買入"),
        (4, "強烈買入"),
        (6.9, "買入"),
        (7, "買入"),
        (8, "賣出"),
        (9, "買入"),
        (10, ""),
    ]
    throttled_df = alerts.throttle(
        SeriesFrame.of(history(spark, [(*row, 1.0) for row in trade_signals]))
    )
    assert collect_sorted_tuples(throttled_df, "datetime", "suppressed") == [
        (day(0), 2),
        (day(7), 0),
        (day(8), 0),
        (day(9), 0),
    ]


def test_long_signal_run_is_throttled_without_collecting_it(scaled_spark):
    every_third_day_df = history(
        scaled_spark, [(3 * step, "買入", 1.0) for step in range(60)]
    )
    throttled_df = alerts.throttle(SeriesFrame.of(every_third_day_df))
    assert collect_sorted_tuples(throttled_df, "datetime", "suppressed") == [
        (day(9 * step), 2) for step in range(20)
    ]


def test_round_trips_and_performance_metrics(spark):
    bars = [
        ("賣出", 9),
        ("買入", 10),
        ("買入", 20),
        ("", 0),
        ("", 12),
        ("賣出", 15),
        ("", 30),
        ("買入", 20),
        ("", 18),
    ]
    series = SeriesFrame.of(
        history(spark, [(day_number, *bar) for day_number, bar in enumerate(bars)])
    )
    assert collect_sorted_tuples(
        trading.build_round_trips(series),
        "entry_time",
        "exit_time",
        "bars_held",
        "trip_return",
    ) == [
        (day(1), day(5), 3, 0.5),
        (day(7), None, None, None),
    ]
    assert trading.compute_performance(series).first()[2:] == approx(
        (1, 1, 1.5 * 0.9, 0.6, 2.0)
    )

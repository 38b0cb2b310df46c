"""Test the predefined queries on small synthetic tables against hand-calculated edge cases."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.plans import (
    models,
    reports,
    research,
    scans,
    scoring,
    signals,
    upkeep,
    weekly,
)
from barsignals.schema import (
    BAR_SCHEMA,
    BUY,
    HISTORY_SCHEMA,
    SELL,
    STRONG_BUY,
    STRONG_SELL,
)
from tests.frames import day, collect_sorted_tuples

SCHEMAS = {
    "daily": ("stock_data_1d", BAR_SCHEMA),
    "hourly": ("stock_data_1h", BAR_SCHEMA),
    "stored": ("trade_signals_1d", HISTORY_SCHEMA),
    "lists": (
        "watchlists",
        "watchlist_id bigint, market string, entries array<string>",
    ),
    "profiles": (
        "score_profiles",
        "profile_id bigint, min_signals double,"
        " rules array<struct<side: string, signal_name: string, signal_label: string, weight: double>>",
    ),
    "requests": (
        "run_requests",
        "request_id bigint, symbol_args array<string>, symbol_opts array<string>, market_flag string,"
        " period_flag string, database_arg string, table_arg string, export_csv boolean",
    ),
}

# Buy score 3.5: oversold RSI (1.2), close below the lower band (1.0), bullish trend (0.5), oversold Williams %R (0.8).
BUY_INDICATORS = {
    "close_price": 10,
    "ma20": 9,
    "rsi_14": 20,
    "bb_lower": 11,
    "willr": -90,
}
# Sell score 4.5: the opposite conditions plus overbought stochastic K and D.
SELL_INDICATORS = {
    "close_price": 10,
    "ma20": 11,
    "rsi_14": 80,
    "bb_upper": 9,
    "willr": -10,
    "k_value": 90,
    "d_value": 90,
}


def row(day_offset, symbol="A", market="m", **values):
    return {
        "market": market,
        "symbol": symbol,
        "datetime": None if day_offset is None else day(day_offset),
        **values,
    }


def make_price_row(day_offset, close, **values):
    prices = {
        "open_price": close,
        "high_price": close + 1,
        "low_price": close - 1,
        "close_price": close,
    }
    return row(day_offset, **prices | values)


def make_rows_with_forward_close(symbol, forward_close, start=0, **values):
    """Build a history row with a close of 10, followed by five rows whose last close is ``forward_close``."""
    rows = [
        row(start + n, symbol, close_price=forward_close if n == 5 else 10)
        for n in range(6)
    ]
    return [rows[0] | values, *rows[1:]]


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in record
        )
        for record in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, assigning 1-based IDs in each table's first column."""

    def run_query(plan, *columns, **tables):
        for alias, (table_name, ddl) in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                {schema.names[0]: row_id, **values}
                for row_id, values in enumerate(tables.get(alias, []), 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        return collect_sorted_tuples(plan(spark, str(tmp_path)), *columns)

    return run_query


def test_counts_bounds_and_ordering_include_duplicates_and_null_keys(run):
    bars = [
        row(2),
        row(None),
        row(1),
        row(2),
        row(None, symbol=None),
        row(5, market="n"),
    ]
    assert run(scans.count_bars, daily=bars[:1], hourly=bars[:5]) == [
        ("1d", "m", "A", 1, 1, day(2), day(2)),
        ("1h", "m", None, 1, 0, None, None),
        ("1h", "m", "A", 4, 2, day(1), day(2)),
    ]
    assert run(scans.time_bounds, daily=bars) == [
        ("1d", "m", 5, day(1), day(2)),
        ("1d", "n", 1, day(5), day(5)),
    ]
    assert run(scans.order_bars, "bar_id", "row_no", hourly=bars) == [
        (1, 2),
        (2, 4),
        (3, 1),
        (4, 3),
        (5, 1),
        (6, 1),
    ]


def test_explicit_dataset_overrides_flags_and_flags_override_default(run):
    flags = {"market_flag": "us", "period_flag": "1h"}
    requests = [
        {},
        flags,
        flags,
        flags | {"database_arg": "m", "table_arg": "[dbo].[stock_data_1d]"},
    ]
    bars = [row(1), row(2), row(1, "B"), row(1, market="market_stock_us")]
    assert run(
        scans.scan_market_period, requests=requests, daily=bars, hourly=bars
    ) == [
        ("m", "stock_data_1d", 1, 3, 2),
        ("market_stock_tw", "stock_data_1d", 1, 0, 0),
        ("market_stock_us", "stock_data_1h", 2, 1, 1),
    ]


def test_trade_signal_explanation_includes_only_winning_side(run):
    bars = [row(1, **BUY_INDICATORS, cci=150), row(1, "B", rsi_14=20)]
    assert run(
        scoring.explain_verdicts, "signal_name", "weight", "score_share", daily=bars
    ) == approx_rows(
        ("bb_signal", 1.0, 1 / 3.5),
        ("rsi_signal", 1.2, 1.2 / 3.5),
        ("trend", 0.5, 0.5 / 3.5),
        ("willr_signal", 0.8, 0.8 / 3.5),
    )


def test_threshold_sweep_counts_trade_signals_conflicts_and_hits(run):
    # The buy bar also has a sell score of 3.2, and the close is higher five bars later.
    conflicting_bar = row(
        0,
        **BUY_INDICATORS
        | {"k_value": 90, "d_value": 90, "cci": 150, "ema12": 1, "ema26": 2},
    )
    bars = [
        row(-1, ema12=2, ema26=2),
        conflicting_bar,
        *(row(n, close_price=11) for n in range(1, 6)),
    ]
    assert [record[1:] for record in run(scoring.sweep_min_signals, daily=bars)] == [
        (2.0, 0, 0, 0, 1, 1, 1, 0),
        (2.5, 0, 0, 1, 0, 1, 1, 0),
        (3.0, 0, 0, 1, 0, 1, 1, 0),
        (3.5, 0, 1, 0, 0, 0, 1, 1),
        *((threshold, 0, 0, 0, 0, 0, 0, 0) for threshold in (4.0, 4.5, 5.0)),
    ]


def test_parameter_sweep_counts_labeled_bars_per_setting(run):
    bars = [
        row(1, rsi_14=65, cci=100, willr=-10),
        row(1, "B", rsi_14=75, cci=200, willr=-20),
        row(2, "B", rsi_14=35),
    ]
    result = run(signals.sweep_signal_parameters, daily=bars)
    assert len(result) == 15 and {record[3] for record in result} == {3}
    assert {record[1:3]: record[4:] for record in result if record[4]} == {
        ("signal_rsi", "70/30/5"): (3, 2),
        ("signal_rsi", "80/20/5"): (1, 1),
        ("signal_cci", "100/-100"): (2, 2),
        ("signal_cci", "200/-200"): (1, 1),
        ("signal_willr", "-20/-80"): (2, 2),
        ("signal_willr", "-10/-90"): (1, 1),
    }


def test_hourly_trade_signal_joins_daily_bar_one_to_seven_days_old(run):
    hourly = [
        row(0.5, **BUY_INDICATORS),
        row(1, **BUY_INDICATORS),
        row(7.5, **SELL_INDICATORS),
        row(8, **BUY_INDICATORS),
    ]
    result = run(
        research.confirm_hourly_with_daily,
        hourly=hourly,
        daily=[row(0, **BUY_INDICATORS)],
    )
    assert [record[2:] for record in result] == [
        (day(0.5), BUY, None, None, None, None),
        (day(1), BUY, day(0), "偏多", BUY, True),
        (day(7.5), STRONG_SELL, day(0), "偏多", BUY, False),
        (day(8), BUY, None, None, None, None),
    ]


def test_divergence_requires_matching_crossover_within_ten_rows(run):
    divergences = {0: "底背離", 1: "底背離", 2: "頂背離", 3: "頂背離", 11: "底背離"}
    history = [
        row(n, MACD_Div=divergences.get(n), MACD_Cross="黃金交叉" if n == 11 else "")
        for n in range(13)
    ]
    assert run(
        research.confirm_divergences,
        "datetime",
        "status",
        "confirm_time",
        "bars_waited",
        stored=history,
    ) == [
        (day(0), "expired", None, None),
        (day(1), "confirmed", day(11), 10),
        (day(2), "expired", None, None),
        (day(3), "pending", None, None),
        (day(11), "pending", None, None),
    ]


def test_trend_runs_span_time_gaps_and_treat_ties_as_bearish(run):
    bars = [
        row(n, close_price=close, ma20=5)
        for n, close in [(0, 6), (90, 7), (91, 5), (92, None), (93, 8)]
    ]
    assert [record[2:] for record in run(research.trend_spells, hourly=bars)] == [
        (day(0), day(90), "偏多", 2, 6.0, 7.0),
        (day(91), day(92), "偏空", 2, 5.0, None),
        (day(93), day(93), "偏多", 1, 8.0, 8.0),
    ]


def test_forward_returns_skip_invalid_closes_and_require_full_horizon(run):
    history = [
        row(n, close_price=10 + n, Trade_Signal={0: BUY, 1: SELL}.get(n))
        for n in range(21)
    ]
    history.append(row(0.5, close_price=0, Trade_Signal=BUY))
    assert [
        record[3:] for record in run(research.forward_returns, stored=history)
    ] == approx_rows(
        (BUY, 0.1, 0.5, 2.0, 2.0, 0.1), (SELL, 1 / 11, 5 / 11, None, None, None)
    )


def test_signal_hit_rates_use_all_market_rows_as_baseline(run):
    history = (
        make_rows_with_forward_close("A", 12, Trend="偏多")
        + make_rows_with_forward_close("B", 10, Trend="偏多")
        + make_rows_with_forward_close("C", 5, Trend="")
    )
    assert run(research.signal_hit_rates, stored=history) == approx_rows(
        ("m", "trend", "偏多", 2, 0.5, 0.1, -0.1)
    )


def test_cooccurrence_lift_includes_unlabeled_rows(run):
    history = [
        row(1, Trend="偏多", Anomaly="Anomaly"),
        row(2, Trend="偏多"),
        row(3, Trend=""),
        row(4),
        row(5),
    ]
    assert run(research.signal_cooccurrence, stored=history) == [
        ("anomaly=Anomaly", "trend=偏多", 1, 2, 1, 2.5)
    ]


def test_frequent_itemsets_require_at_least_one_percent_support(run):
    labels_by_day = {
        0: {"Trend": "t", "Anomaly": "a", "MA_Cross": "x"},
        1: {"Trend": "t", "Anomaly": "a"},
        2: {"Trend": "t"},
    }
    history = [row(n, **labels_by_day.get(n, {})) for n in range(201)]
    expected = [
        ("anomaly=a", 1, 2, 0.01),
        ("anomaly=a|trend=t", 2, 2, 0.01),
        ("trend=t", 1, 3, 0.015),
    ]
    assert run(research.frequent_signal_sets, stored=history[:200]) == expected
    assert run(research.frequent_signal_sets, "signal_set", stored=history) == [
        ("trend=t",)
    ]


def test_walk_forward_uses_best_profile_from_previous_quarter(run):
    profiles = [
        {"min_signals": 1, "rules": [(side, "trend", "偏多", 1)]}
        for side in ("sell", "buy", "buy")
    ]
    # C's outcome falls in the next quarter, so it is excluded from evaluation.
    history = (
        make_rows_with_forward_close("A", 11, Trend="偏多")
        + make_rows_with_forward_close("B", 9, 100, Trend="偏多")
        + make_rows_with_forward_close("C", 1, 86, Trend="偏多")
    )
    result = run(research.walk_forward_profiles, stored=history, profiles=profiles)
    assert result == [("m", date(2024, 4, 1), 2, 1, 1, -1)]


def test_calibration_pools_scores_with_decreasing_hit_rates(run):
    cases = [(0.95, 11), (2.0, 9), (2.04, 10), (3.0, 11), (100.1, 11)]
    history = [
        record
        for n, (score, close) in enumerate(cases)
        for record in make_rows_with_forward_close(f"S{n}", close, Buy_Signals=score)
    ]
    assert run(models.calibrate_scores, stored=history) == approx_rows(
        ("buy", 10, 1, 1, 1 / 3), ("buy", 20, 2, 0, 1 / 3), ("buy", 30, 1, 1, 1.0)
    )


def test_audit_flags_moving_averages_outside_half_percent_tolerance(run):
    averages = [(1, 87), (1, 89), (1, 100), (1, None), (100.5, 1), (100.6, None)]
    bars = [
        row(n, close_price=100, ma5=sma, ema12=ema)
        for n, (sma, ema) in enumerate(averages)
    ]
    assert [
        record[2:] for record in run(upkeep.audit_indicators, daily=bars)
    ] == approx_rows(
        (day(2), "ema12", 100.0, 89 + 22 / 13), (day(5), "ma5", 100.6, 100.0)
    )


def test_missing_bars_are_reported_only_for_market_trading_days(run):
    bars = [row(n, "B") for n in (0, 1, 2, 4.5, 7, 9)] + [
        row(1.5),
        row(7),
        row(7),
        row(3, market="n"),
    ]
    assert run(upkeep.find_missing_bars, daily=bars) == [
        ("m", "A", date(2024, 1, 3), date(2024, 1, 5), 2)
    ]


def test_reconciliation_uses_latest_stored_signal_and_distinguishes_null_from_empty(
    run,
):
    bars = [row(0, **BUY_INDICATORS), row(1), row(2)]
    history = [
        row(0, Trade_Signal=SELL),
        row(0, Trade_Signal=BUY),
        row(1),
        row(3, Trade_Signal=""),
    ]
    assert [
        record[2:]
        for record in run(upkeep.reconcile_history, daily=bars, stored=history)
    ] == [
        (day(1), "changed", 3, None, ""),
        (day(2), "missing", None, None, ""),
        (day(3), "no_bar", 4, "", None),
    ]


def test_weekly_resampling_aggregates_valid_bars_from_monday_to_sunday(run):
    bars = [
        make_price_row(0, 10, volume=1),
        make_price_row(2, 50, low_price=0),
        make_price_row(3, 20),
        make_price_row(6.9, 15, volume=2),
        make_price_row(7, 5),
    ]
    assert [record[2:] for record in run(weekly.resample_weekly, daily=bars)] == [
        (date(2024, 1, 1), 10.0, 21.0, 9.0, 15.0, 3.0, 3),
        (date(2024, 1, 8), 5.0, 6.0, 4.0, 5.0, None, 1),
    ]


def test_rolling_indicators_are_null_until_window_is_full(run):
    bars = [make_price_row(14 * week, 11 + week) for week in range(20)]
    result = [
        record[3:] for record in run(weekly.weekly_rolling_indicators, daily=bars)
    ]
    assert [column.count(None) for column in zip(*result)] == [
        4,
        19,
        19,
        19,
        19,
        13,
        10,
    ]
    # Closes 11 to 30 have mean 20.5, variance 399/12 and mean absolute deviation 5.
    band_offset = 2 * sqrt(399 / 12)
    assert result[-1:] == approx_rows(
        (
            28.0,
            20.5,
            20.5 + band_offset,
            20.5 - band_offset,
            9.5 / 0.075,
            -100 / 15,
            10.0,
        )
    )


def test_smoothed_indicators_start_from_the_first_week(run):
    bars = [
        make_price_row(7 * week, close)
        for week, close in enumerate([100, 451, *[100] * 7])
    ]
    result = [
        record[3:] for record in run(weekly.weekly_smoothed_indicators, daily=bars)
    ]
    first_week = (100.0, 100.0, 0.0, 0.0, None, 50.0, 50.0)
    second_week = (154.0, 126.0, 28.0, 5.6, 100.0, 50.0, 50.0)
    assert result[:2] == approx_rows(first_week, second_week)
    k_value = 50 + (100 / 353 - 50) / 3
    assert [result[8][4:]] == approx_rows((1300 / 14, k_value, 50 + (k_value - 50) / 3))


def test_rollup_counts_distinct_instruments_per_level(run):
    history = [
        row(30, Trade_Signal=STRONG_BUY),
        row(31, Trade_Signal=SELL),
        row(31, "B"),
        row(0, market="n"),
    ]
    assert run(reports.report_market_rollup, stored=history) == [
        ("market", "m", "all", 3, 1, 1, 2, 1),
        ("market", "n", "all", 1, 0, 0, 1, 0),
        ("month", "m", "2024-01", 1, 1, 0, 1, 1),
        ("month", "m", "2024-02", 2, 0, 1, 2, 1),
        ("month", "n", "2024-01", 1, 0, 0, 1, 0),
        ("total", "all", "all", 4, 1, 1, 3, 1),
    ]


def test_screener_ranks_latest_trade_signal_per_symbol_in_past_week(run):
    bars = [
        row(2, "old", **BUY_INDICATORS),
        row(3, "C", **BUY_INDICATORS),
        row(4, "A", **SELL_INDICATORS),
        row(5, "A", **BUY_INDICATORS),
    ]
    bars += [
        row(5, "B", **BUY_INDICATORS),
        row(3, "D", **BUY_INDICATORS, cci=-150),
        row(10, "quiet"),
    ]
    assert run(
        reports.screen_latest_signals, "side", "rank_no", "symbol", "score", daily=bars
    ) == [
        ("buy", 1, "D", 4.4),
        ("buy", 2, "A", 3.5),
        ("buy", 3, "B", 3.5),
        ("buy", 4, "C", 3.5),
    ]


def test_market_breadth_uses_latest_bar_per_date_and_accumulates_net_signals(run):
    bars = [
        row(0, **SELL_INDICATORS),
        row(0.5, **BUY_INDICATORS),
        row(0, "B", **BUY_INDICATORS),
        row(1, **SELL_INDICATORS),
        row(1, "B"),
    ]
    assert run(reports.market_breadth, daily=bars) == [
        ("m", date(2024, 1, 1), 2, 1.0, 0, 2, 0, 2),
        ("m", date(2024, 1, 2), 2, 0.0, 0, 0, 1, 1),
    ]


def test_watchlist_digest_reports_latest_close_and_trade_signal_independently(run):
    history = [
        row(1, close_price=5, Trade_Signal=BUY, Signal_Strength="s"),
        row(2, Trade_Signal=""),
        row(3, "B", "n"),
    ]
    watchlists = [
        {"market": "m", "entries": [" A,　B,,A", None]},
        {"market": "m", "entries": []},
    ]
    assert run(reports.watchlist_digest, stored=history, lists=watchlists) == [
        (1, "A", "m", day(2), None, day(1), BUY, "s"),
        (1, "B", "m", None, None, None, None, None),
    ]

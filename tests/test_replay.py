"""Tests for point-in-time replay: hand-computed signals, and lookbacks checked by brute force across load orders."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from barsignals import STANDARD, Analysis, Rule, runtime
from barsignals.functions import signals
from barsignals.operators.arrivals import build_point_in_time_lookbacks
from barsignals.operators.replay import replay_arrivals
from barsignals.operators.series import join_as_of
from tests.frames import day, make_series_df, collect_sorted_tuples

KEY_SCHEMA = "market string, symbol string, datetime timestamp_ntz"
MOMENTUM_ANALYSIS = Analysis(
    (signals.momentum(),), (Rule("buy", "MOM_Signal", "動量轉正", 3),)
)


def generate_load_orders() -> list[tuple[str, int]]:
    """Return ``(symbol, day number)`` pairs in load order, with one symbol per arrival pattern."""
    days, rng = list(range(90)), random.Random(0)
    load_orders = {
        "in order": days,
        "newest first": days[::-1],
        "start, then newest first": days[:6] + days[:5:-1],
        "shuffled": rng.sample(days, len(days)),
        "corrected at random": rng.choices(days, k=200),
        "overlapping downloads": [
            day_number
            for today in days
            for day_number in range(max(today - 2, 0), today + 1)
        ],
        "one bar sent again and again": [
            day_number for today in days for day_number in (today, 40)
        ],
        "short": [2, 0, 1, 0],
    }
    return [
        (symbol, day_number)
        for symbol, day_numbers in load_orders.items()
        for day_number in day_numbers
    ]


def test_replay_scores_each_bar_with_data_available_on_arrival(spark):
    # Day 1 arrives late, day 3 is corrected before day 4 arrives, and day 5 is corrected only after day 6 arrives.
    loads = [
        (0, -1.0),
        (2, 1.0),
        (1, 1.0),
        (3, 1.0),
        (3, -1.0),
        (4, 1.0),
        (5, 1.0),
        (6, 1.0),
        (5, -1.0),
    ]
    rows = [
        (bar_id, "m", "A", day(day_number), float(bar_id), mom)
        for bar_id, (day_number, mom) in enumerate(loads)
    ]
    rows += [(9, "m", None, day(0), 1.0, 1.0), (10, "m", "A", None, 1.0, 1.0)]
    bars_df = runtime.create_local_df(
        spark, rows, f"bar_id long, {KEY_SCHEMA}, close_price double, mom double"
    )
    columns = (
        "datetime",
        "first_bar_id",
        "close_price",
        "Trade_Signal",
        "final_signal",
        "overturned",
    )
    assert collect_sorted_tuples(
        replay_arrivals(bars_df, MOMENTUM_ANALYSIS), *columns
    ) == [
        (day(0), 0, 0.0, "", "", False),
        (day(1), 2, 2.0, "買入", "買入", False),
        (day(2), 1, 1.0, "買入", "", True),
        (day(3), 3, 3.0, "", "", False),
        (day(4), 5, 5.0, "買入", "買入", False),
        (day(5), 6, 6.0, "", "", False),
        (day(6), 7, 7.0, "", "買入", True),
    ]


@pytest.mark.parametrize("session", ["spark", "scaled_spark"])
def test_lookbacks_contain_versions_known_on_arrival(request, session):
    loads, lookback = generate_load_orders(), 5
    rows = [
        ("m", symbol, day(day_number), load_seq)
        for load_seq, (symbol, day_number) in enumerate(loads)
    ]
    lookbacks_df = build_point_in_time_lookbacks(
        runtime.create_local_df(
            request.getfixturevalue(session), rows, f"{KEY_SCHEMA}, moment long"
        ),
        lookback,
    )

    def get_versions_as_of(symbol, as_of_seq):
        return {
            day(day_number): load_seq
            for load_seq, (loaded_symbol, day_number) in enumerate(
                loads[: as_of_seq + 1]
            )
            if loaded_symbol == symbol
        }

    runs, arrivals = defaultdict(list), []
    for symbol, run, bar_time, load_seq, is_arrival in collect_sorted_tuples(
        lookbacks_df, "symbol", "run", "datetime", "moment", "arrival"
    ):
        versions = get_versions_as_of(symbol, load_seq)
        runs[symbol, run].append((bar_time, versions[bar_time]))
        if is_arrival:
            arrivals.append(load_seq)
            expected_versions = sorted(
                version for version in versions.items() if version[0] <= bar_time
            )
            assert (
                runs[symbol, run][-lookback - 1 :] == expected_versions[-lookback - 1 :]
            )
    assert sorted(arrivals) == sorted(map(loads.index, set(loads)))


def test_in_order_series_forms_single_run_without_duplicates(spark):
    versions_df = make_series_df(spark, mom=[0.0] * 50).withColumnRenamed(
        "bar_id", "moment"
    )
    assert (
        collect_sorted_tuples(
            build_point_in_time_lookbacks(versions_df, 19), "run", "arrival"
        )
        == [(0, True)] * 50
    )


def test_replay_rejects_return_based_rules(spark):
    return_based_analysis = Analysis(
        rules=(*STANDARD.rules, Rule("buy", "Anomaly", signals.ANOMALY, 1))
    )
    with pytest.raises(ValueError, match="returns"):
        replay_arrivals(make_series_df(spark, close_price=[1.0]), return_based_analysis)


def test_as_of_join_carries_latest_state_across_slices(scaled_spark):
    probes_df = runtime.create_local_df(
        scaled_spark,
        [("a", n) for n in range(100)] + [("b", 50)],
        "name string, at long",
    )
    changes = [("a", 10, "first"), ("a", 80, None), ("a", 90, "last")]
    states_df = runtime.create_local_df(
        scaled_spark, changes, "name string, at long, value string"
    )
    values = [
        value
        for _, _, value in collect_sorted_tuples(
            join_as_of(probes_df, states_df, ["name"], "at")
        )
    ]
    assert values == [None] * 10 + ["first"] * 70 + [None] * 10 + ["last"] * 10 + [None]

"""Tests that incremental scoring around changed bars finds every change that a full recompute finds."""

from __future__ import annotations

import random

import pytest

from barsignals import Analysis, Signal
from barsignals.functions.signals import BAR_RETURN
from barsignals.operators.incremental import make_table_reader, revise
from barsignals.runtime import create_local_df
from tests.frames import day, collect_sorted_tuples

SCHEMA = "market string, symbol string, datetime timestamp_ntz, bar_id int, close_price double"
COLUMNS = ("symbol", "datetime", "Returns")

# Serializes the full lookback window of the longest standard signal, so any effect of a change shows in the output.
PROBE_ANALYSIS = Analysis(
    (
        Signal(
            "Returns",
            (BAR_RETURN,),
            lambda bars: f"string({bars.trailing(f'collect_list({BAR_RETURN})', 20)})",
            19,
        ),
    ),
    rules=(),
)


def generate_bars_and_changes(seed):
    """Generate daily, intraday and sparse series, each with a long run of null closes, plus a few changed bars."""
    rng = random.Random(seed)
    existing_rows = []
    changes = [("m", "new", day(500), 2, 1.0)]
    for symbol, step in (("daily", 1), ("hourly", 1 / 8), ("sparse", 9)):
        null_range = range(rng.randrange(300, 400), rng.randrange(450, 600))
        existing_rows += [
            (
                "m",
                symbol,
                day(n * step),
                1,
                None if n in null_range else rng.uniform(1, 9),
            )
            for n in range(1500)
        ]
        change_positions = (
            null_range.start - 1,
            null_range.stop + rng.randrange(30),
            rng.randrange(1500) + 0.5,
            1500,
        )
        changes += [
            ("m", symbol, day(n * step), 2, rng.choice((None, 5.0, 7.0)))
            for n in rng.sample(change_positions, 3)
        ]
    return existing_rows, changes


@pytest.mark.parametrize("seed", range(3))
def test_revision_includes_all_changed_results_and_few_unchanged(
    spark, scaled_spark, seed
):
    existing_rows, changes = generate_bars_and_changes(seed)
    before, after = (
        set(
            collect_sorted_tuples(
                PROBE_ANALYSIS.apply(create_local_df(spark, rows, SCHEMA)).rows,
                *COLUMNS,
            )
        )
        for rows in (existing_rows, existing_rows + changes)
    )
    bars_reader = make_table_reader(
        create_local_df(scaled_spark, existing_rows + changes, SCHEMA)
    )
    with revise(
        bars_reader,
        create_local_df(scaled_spark, changes, SCHEMA),
        "bar_id",
        PROBE_ANALYSIS,
    ) as revision:
        revised_rows = collect_sorted_tuples(revision.results, *COLUMNS)
        matched_keys = collect_sorted_tuples(
            revision.counterparts(bars_reader), *COLUMNS[:2]
        )

    assert after - before <= set(revised_rows) <= after
    assert len(revised_rows) == len(set(revised_rows)) < len(after) / 3
    assert set(matched_keys) == {row[:2] for row in revised_rows}

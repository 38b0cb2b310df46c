"""Tests for correlations, connected components, nearest neighbours and sketches against brute-force results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsignals import Dataset
from barsignals.operators import correlation, neighbours
from barsignals.operators.cleaning import deduplicate_bars
from barsignals.operators.components import find_connected_components
from barsignals.plans import common_sql, research, research_sql
from barsignals.runtime import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.frames import make_close_prices_df, day, collect_sorted_tuples


@pytest.fixture
def bars(spark, awkward_dir):
    return deduplicate_bars(Dataset(spark, awkward_dir).bars()).rows


def test_peers_and_groups_match_reference_sql_with_small_blocks(bars, awkward_dir):
    expected_groups = run_sql(awkward_dir, research_sql.COMOVING_GROUPS)
    assert max(expected_groups["group_size"].to_pylist()) > 1
    assert_same_rows(
        correlation.find_correlated_groups(bars, block_symbols=2), expected_groups
    )
    assert_same_rows(
        correlation.find_top_correlated_peers(bars, block_symbols=2),
        run_sql(awkward_dir, research_sql.CLOSEST_PEERS),
    )


def test_peers_break_ties_by_symbol_and_exclude_constant_returns_on_shared_days(spark):
    price_path = np.cumprod(1 + np.random.default_rng(1).normal(0, 0.02, 200))
    identical_series_rows = [
        (symbol, day_index, close)
        for symbol in "HGFEDCB"
        for day_index, close in enumerate(price_path[:70])
    ]
    initially_constant_return_rows = [
        ("A", day_index, 2.0**day_index) for day_index in range(71)
    ]
    initially_constant_return_rows += [
        ("A", 71 + day_index, initially_constant_return_rows[-1][2] * close)
        for day_index, close in enumerate(price_path)
    ]
    peers_df = correlation.find_top_correlated_peers(
        make_close_prices_df(
            spark, *identical_series_rows, *initially_constant_return_rows
        ),
        block_symbols=3,
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(
            peers_df.where("symbol = 'D'"), "rank_no", "peer_symbol"
        )
    ] == list("BCEFG")
    assert peers_df.where("'A' IN (symbol, peer_symbol)").isEmpty()


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [("a", *pair) for pair in zip(path_nodes, path_nodes[1:])] + [
        ("b", 150, leaf) for leaf in range(120, 140)
    ]
    edges_df = create_local_df(
        spark, [*edges, ("b", 7, 7)], "scope string, node int, neighbour int"
    )
    components_df = find_connected_components(edges_df, ["scope"])
    expected = [("a", node, 100) for node in range(101, 160)] + [
        ("b", node, 120) for node in (*range(121, 140), 150)
    ]
    assert collect_sorted_tuples(components_df) == expected


def assert_nearest_neighbors(bars_df, cell_rows):
    states_pdf = neighbours.get_oscillator_states(bars_df).toArrow().to_pandas()
    actual_pdf = (
        neighbours.find_similar_setups(bars_df, cell_rows=cell_rows)
        .toArrow()
        .to_pandas()
        .sort_values("rank_no")
    )
    queries_pdf = (
        states_pdf.sort_values("datetime").groupby(["market", "symbol"]).tail(1)
    )
    for _, query in queries_pdf.iterrows():
        other_symbols_pdf = states_pdf[
            (states_pdf.market == query.market) & (states_pdf.symbol != query.symbol)
        ]
        candidates_pdf = other_symbols_pdf[
            other_symbols_pdf.datetime < query.datetime
        ].set_index(["symbol", "datetime"])[neighbours.STATE_COLUMNS]
        distances = (
            (candidates_pdf - query[neighbours.STATE_COLUMNS].astype(float)) ** 2
        ).sum(axis=1) ** 0.5
        matches_pdf = actual_pdf[
            (actual_pdf.market == query.market) & (actual_pdf.symbol == query.symbol)
        ]
        match_keys = list(zip(matches_pdf.match_symbol, matches_pdf.match_time))
        assert list(matches_pdf.distance) == pytest.approx(sorted(distances)[:10])
        assert list(matches_pdf.distance) == pytest.approx(
            [distances[key] for key in match_keys]
        )
        assert (
            list(matches_pdf.rank_no) == list(range(1, len(set(match_keys)) + 1))
            and (matches_pdf.datetime == query.datetime).all()
        )


@pytest.mark.parametrize("cell_rows", [20, neighbours.ROWS_PER_CELL])
def test_similar_setups_are_exact_nearest_neighbours(bars, cell_rows):
    assert_nearest_neighbors(bars, cell_rows)


def test_sharded_search_handles_many_identical_states(spark):
    rng = random.Random(5)
    rows = [
        (
            "m",
            f"s{series_id}",
            day(day_index),
            *([50.0] * 5 if rng.random() < 0.6 else rng.choices(range(100), k=5)),
        )
        for series_id in range(12)
        for day_index in range(1 + 6 * series_id)
    ]
    state_schema = ", ".join(f"{name} double" for name in neighbours.STATE_COLUMNS)
    assert_nearest_neighbors(
        create_local_df(
            spark,
            rows,
            f"market string, symbol string, datetime timestamp_ntz, {state_schema}",
        ),
        10,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    bars_pdf = run_sql(data_dir, f"SELECT * FROM {common_sql.HOURLY_BARS}").to_pandas()
    estimates = research.approx_indicator_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * 5 * bars_pdf.market.nunique()
    for row in estimates:
        values = bars_pdf[bars_pdf.market == row.market][row.indicator].dropna()
        quantile = row.pct / 100
        assert row.value_count == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_yearly_distinct_symbol_estimates_are_merged_from_monthly_sketches(
    spark, awkward_dir, workspace
):
    exact_counts = run_sql(
        awkward_dir,
        f"""SELECT market, Trade_Signal, left(datetime::VARCHAR, width) AS span, count(*), count(DISTINCT symbol)
            FROM {common_sql.HISTORY}, (VALUES (7), (4)) spans(width) WHERE Trade_Signal != '' GROUP BY ALL""",
    )
    expected = sorted(tuple(row.values()) for row in exact_counts.to_pylist())
    estimated = collect_sorted_tuples(
        research.approx_signalling_symbols(spark, awkward_dir, workspace.root)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in expected]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )
    assert workspace.report("verdict_sketches").read().count() == sum(
        "-" in row[2] for row in expected
    )

"""Tests that small changes to a large table shuffle few rows and cause no data loss."""

from __future__ import annotations

import pytest

from barsignals import Layout, Workspace
from barsignals.operators import merging
from barsignals.operators.cleaning import conform_to_result_schema
from barsignals.operators.folding import (
    TEXT_COLUMNS,
    pack_text_columns,
    unpack_text_columns,
)
from barsignals.operators.sieve import KeyBloomFilter
from barsignals.operators.versions import latest_per_key
from barsignals.runtime import create_local_df
from tests.frames import make_close_prices_df, collect_sorted_tuples


def make_minute_results(spark, num_rows, close_expr="id"):
    datetime_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS datetime"
    )
    df = spark.range(num_rows).selectExpr(
        "'m' AS market", "'A' AS symbol", datetime_expr, f"{close_expr} AS close_price"
    )
    return conform_to_result_schema(df)


@pytest.fixture
def history(scaled_spark, tmp_path):
    """Create a history table with 5,000 keys, the first ten of which are duplicated."""
    df = make_minute_results(scaled_spark, 5000).union(
        make_minute_results(scaled_spark, 10, "id + 5000")
    )
    workspace = Workspace(scaled_spark, str(tmp_path), Layout(buckets=1))
    history = workspace.history(
        "signals", df.selectExpr("bigint(close_price) AS id", "*")
    )
    history.create()
    return history


def test_merge_joins_only_candidate_stored_rows(history, monkeypatch):
    applied_to = merging.Upsert.applied_to
    joined_counts = []
    monkeypatch.setattr(
        merging.Upsert,
        "applied_to",
        lambda *args: joined_counts.append(args[1].count()) or applied_to(*args),
    )
    history.merge(make_minute_results(history.spark, 20, "-1"))
    expected = [(n, -1.0 if n % 5000 < 20 else float(n)) for n in range(5010)]
    assert collect_sorted_tuples(history.read(), "id", "close_price") == expected
    assert 30 <= sum(joined_counts) < 300


def test_compaction_ranks_only_candidate_duplicates(history, tmp_path, monkeypatch):
    ranked_counts = []
    quarantine = Workspace(history.spark, str(tmp_path)).quarantine("dropped")
    monkeypatch.setattr(
        "barsignals.sinks.history.latest_per_key",
        lambda df, *args, **kwargs: ranked_counts.append(df.count())
        or latest_per_key(df, *args, **kwargs),
    )
    assert collect_sorted_tuples(history.compact(quarantine), "id", "copies") == [
        (n, 1 + n // 5000) for n in range(10, 5010)
    ]
    assert collect_sorted_tuples(quarantine.read(), "id", "reason") == [
        (n, "superseded") for n in range(10)
    ]
    assert 20 <= sum(ranked_counts) < 300


def test_text_column_packing_round_trips_without_collisions(spark):
    # Synthetic values that resemble the delimiter and its escape sequences.
    edge_cases = [None, "", ";", "~", "~n", "~s", "~t", "~~;;", "~tn", "買入", " \n"]
    pairs = [(first, second) for first in edge_cases for second in edge_cases]
    rows = [(n, *pair * (len(TEXT_COLUMNS) // 2)) for n, pair in enumerate(pairs)]
    packed_df = pack_text_columns(
        create_local_df(
            spark,
            rows,
            ", ".join(["n int", *(f"{name} string" for name in TEXT_COLUMNS)]),
        )
    )
    assert len(set(collect_sorted_tuples(packed_df, "_texts"))) == len(rows)
    assert (
        collect_sorted_tuples(unpack_text_columns(packed_df, ("n", *TEXT_COLUMNS)))
        == rows
    )


@pytest.mark.parametrize("size", [0, 100])
def test_bloom_filter_of_any_size_preserves_rows_and_has_no_false_negatives(
    spark, size
):
    df = make_close_prices_df(
        spark, *((symbol, n, float(n)) for symbol in ("A", None) for n in range(200))
    )
    bloom_filter = KeyBloomFilter(df.where("close_price < 50"), size)
    assert collect_sorted_tuples(
        bloom_filter.candidates(df).union(bloom_filter.others(df))
    ) == collect_sorted_tuples(df)
    assert bloom_filter.others(df).where("close_price < 50").isEmpty()

"""Query plan behaviour on large inputs: scan counts, task skew and cleanup of intermediate data."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from barsignals import Workspace, runtime
from barsignals.learning.weights import learn_weights
from barsignals.operators.cleaning import conform_to_result_schema
from barsignals.operators.patterns import find_frequent_itemsets
from barsignals.operators.profiles import score_by_profiles
from barsignals.operators.series import SeriesFrame
from barsignals.plans import reports, research, scans, signals
from barsignals.schema import LABELS
from barsignals.streaming.monitors import SignalBoard, WatchlistAlerts
from tests.frames import make_close_prices_df, get_executed_plan


@pytest.fixture
def spreading_spark(spark):
    """Return a session with the small-input shortcut, broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    conf = {
        runtime.SMALL_INPUT_ROWS_CONF: 0,
        runtime.MIN_TASK_ROWS_CONF: 100,
        runtime.BROADCAST_ROWS_CONF: 0,
    }
    conf |= {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def get_max_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize(
    "plan",
    [
        signals.signal_rsi,
        reports.filter_actionable,
        reports.report_coverage,
        scans.scan_bars_chunked,
    ],
)
def test_order_independent_queries_scan_once_regardless_of_series_length(
    scaled_spark, data_dir, plan
):
    scan_lines = [
        line
        for line in get_executed_plan(plan(scaled_spark, data_dir)).splitlines()
        if "FileScan" in line
    ]
    assert len([line for line in scan_lines if Path(data_dir).name in line]) == 1


def test_hot_label_combination_is_distributed_across_tasks(
    spreading_spark, awkward_dir
):
    labelled_df = conform_to_result_schema(
        spreading_spark.range(4000).selectExpr("id AS close_price")
    )
    profiles_df = spreading_spark.read.parquet(
        f"{awkward_dir}/score_profiles.parquet"
    ).limit(1)
    assert (
        get_max_task_share(score_by_profiles(labelled_df, profiles_df, max_inlined=0))
        < 0.3
    )


def test_hot_watchlist_symbol_is_distributed_across_tasks(
    spreading_spark, tmp_path, monkeypatch
):
    watchlists_df = spreading_spark.range(4000).selectExpr(
        "id AS watchlist_id", "'m' AS market", "array('A') AS entries"
    )
    job = WatchlistAlerts(Workspace(spreading_spark, str(tmp_path)), watchlists_df)
    max_task_shares = []
    monkeypatch.setattr(
        job.alerts,
        "record",
        lambda alerts_df, _: max_task_shares.append(get_max_task_share(alerts_df)),
    )
    job.absorb(
        make_close_prices_df(spreading_spark, ("A", 1, 1.0)).selectExpr(
            "1L AS feed_id", "*"
        ),
        0,
    )
    assert max_task_shares[0] < 0.3


def test_signal_board_reads_summaries_only_for_affected_buckets(
    spark, workspace, monkeypatch
):
    job = SignalBoard(workspace)
    scanned_folders = set()
    job.absorb(
        job.prepare(
            make_close_prices_df(
                spark, *((f"S{n}", 1, 1.0) for n in range(40))
            ).selectExpr("1L AS id", "*")
        ),
        0,
    )
    original_read = job.summaries.table.read_snapshot
    monkeypatch.setattr(
        job.summaries.table,
        "read_snapshot",
        lambda snapshot: scanned_folders.update(snapshot.folders)
        or original_read(snapshot),
    )
    job.absorb(
        job.prepare(
            make_close_prices_df(spark, ("S1", 2, 1.0)).selectExpr("2L AS id", "*")
        ),
        1,
    )
    assert len(scanned_folders) == 2 < len(job.summaries.table.current.folders)


def test_itemsets_with_infrequent_subsets_are_pruned(spark, monkeypatch):
    labels_df = spark.range(20).selectExpr(
        *(f"string(id) AS {name}" for name in LABELS)
    )
    original_materialize = runtime.materialize
    row_counts = []
    monkeypatch.setattr(
        runtime,
        "materialize",
        lambda *args: row_counts.append(args[0].count()) or original_materialize(*args),
    )
    assert find_frequent_itemsets(labels_df, Fraction(1, 10)).isEmpty()
    assert max(row_counts) == 20 * len(LABELS)


@pytest.mark.parametrize("session", ["spark", "scaled_spark"])
def test_learns_weight_for_every_label_at_high_cardinality(request, session):
    bars_df = (
        request.getfixturevalue(session)
        .range(3000 * 6)
        .selectExpr(
            "string(id div 6) AS symbol",
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 6)) AS datetime",
            "if(id % 6 = 5, 100 + id div 6 % 2, 100) AS close_price",
            "string(id div 6) AS Trend",
        )
    )
    weights = (
        learn_weights(SeriesFrame.of(conform_to_result_schema(bars_df)))
        .where("signal_name = 'trend'")
        .collect()
    )
    # Each label has one return of 0% or 1%. A regularization penalty of 3 scales its deviation from the mean by 1/4.
    expected = [(int(row.signal_label) % 2 - 0.5) / 4 for row in weights]
    assert len(weights) == 3000 and np.allclose(
        [row.weight for row in weights], expected
    )


@pytest.mark.parametrize(
    "plan",
    [research.similar_setups, research.comoving_groups, research.frequent_signal_sets],
)
def test_multi_step_jobs_clean_up_intermediate_data(
    spark, awkward_dir, tmp_path, monkeypatch, plan
):
    monkeypatch.setattr(runtime, "shared_root", lambda _: str(tmp_path))
    assert not plan(spark, awkward_dir).isEmpty()
    assert len(list(tmp_path.iterdir())) == 1

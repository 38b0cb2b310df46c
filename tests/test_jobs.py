"""Tests for the side effects and idempotency of the batch jobs."""

from __future__ import annotations
from datetime import datetime

import pytest

from barsignals import Dataset, runtime
from barsignals.files import StorageDirectory
from barsignals.jobs.requests import Request, run_request
from barsignals.plans import upkeep, weekly
from barsignals.plans.common_sql import BARS_AFTER_FEED, build_results_query
from barsignals.schema import INDICATORS, KEY_COLUMNS, RESULT_VALUE_COLUMNS
from tests.comparing import assert_same_rows, run_sql
from tests.frames import collect_sorted_tuples

NULL_KEY_CONDITION = "symbol IS NULL OR datetime IS NULL"


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_invalid_bars_are_quarantined_unmodified(spark, data, workspace):
    invalid_df = upkeep.validate_bars(spark, data.root, workspace.root).where(
        "bar_period = '1d'"
    )
    quarantined_df = workspace.quarantine("stock_data_1d_faults").read()
    assert_same_rows(
        quarantined_df.drop("faults"),
        data.bars().join(invalid_df, "bar_id", "left_semi"),
    )


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, data, workspace
):
    assert not upkeep.refresh_signals_incremental(
        spark, data.root, workspace.root
    ).isEmpty()
    refreshed_df = (
        workspace.history("trade_signals_1d")
        .read()
        .select(*KEY_COLUMNS, *RESULT_VALUE_COLUMNS)
    )
    assert_same_rows(
        refreshed_df,
        run_sql(data.root, f"SELECT * FROM {build_results_query(BARS_AFTER_FEED)}"),
    )
    assert upkeep.refresh_signals_incremental(
        spark, data.root, workspace.root
    ).isEmpty()


def test_single_symbol_runs_produce_one_file_and_summary_per_symbol(data, workspace):
    for symbol in ("AB", "A.B", "AB"):
        summary_df = run_request(
            Request([symbol], market="us", period="1h", export_csv=True),
            data,
            workspace,
        )
        assert collect_sorted_tuples(summary_df, "symbol") == [(symbol,)]
    saved_summaries = collect_sorted_tuples(
        workspace.report("stock_data_1h").read(), "symbol", "total_bars"
    )
    assert [symbol for symbol, _ in saved_summaries] == ["A.B", "AB"]
    assert (
        collect_sorted_tuples(
            workspace.series_export("stock_data_1h").list_files(), "symbol", "bars"
        )
        == saved_summaries
    )


def test_compaction_keeps_or_quarantines_every_row_and_is_idempotent(
    spark, data, workspace
):
    compacted_df = upkeep.compact_history(spark, data.root, workspace.root)
    dropped_df = workspace.quarantine("trade_signals_1d_compaction").read()
    assert collect_sorted_tuples(
        compacted_df.select("id").union(dropped_df.select("id"))
    ) == collect_sorted_tuples(data.stored_results(), "id")
    recompacted_df = workspace.history("trade_signals_1d").compact(
        workspace.quarantine("again")
    )
    assert (
        recompacted_df.count() == compacted_df.count()
        and workspace.quarantine("again").read().isEmpty()
    )


def test_weekly_job_writes_weekly_bars_table(spark, data, workspace):
    results_df = weekly.analyze_weekly(spark, data.root, workspace.root)
    weekly_bars_df = workspace.table("stock_data_1w").read()
    assert set(INDICATORS) < set(weekly_bars_df.columns) and collect_sorted_tuples(
        weekly_bars_df, *KEY_COLUMNS
    ) == collect_sorted_tuples(results_df, *KEY_COLUMNS)


def test_scratch_directory_is_under_shared_root_and_cleaned_up(spark):
    with runtime.scratch(spark) as scratch_dir:
        assert runtime.materialize(spark.range(3), scratch_dir).count() == 3
        assert scratch_dir.startswith(
            StorageDirectory(spark, runtime.shared_root(spark)).path
        )
    assert not StorageDirectory(spark, scratch_dir).exists()

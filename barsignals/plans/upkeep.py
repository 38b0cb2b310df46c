"""Data quality checks and incremental table maintenance between full runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.functions.expressions import literal
from barsignals.functions.names import BAR_TABLES
from barsignals.jobs import maintenance
from barsignals.jobs.analysis import Export, analyze
from barsignals.jobs.workspace import Workspace
from barsignals.operators import quality, reports
from barsignals.operators.analysis import STANDARD
from barsignals.operators.cleaning import deduplicate_bars, deduplicate_history
from barsignals.schema import TIME_COLUMN
from barsignals.sources.dataset import DAILY_RESULTS_TABLE, Dataset
from barsignals.streaming.job import split_by_arrival, replay
from barsignals.streaming.signals import LiveSignals


def validate_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both bar tables before a run, returning all violations per row and quarantining the invalid rows."""
    dataset = Dataset(spark, data_dir)
    return maintenance.validate(
        {period: dataset.bars(period) for period in BAR_TABLES},
        Workspace.at(spark, output_dir),
    )


def audit_indicators(
    spark: SparkSession, data_dir: str, period: str = "1d"
) -> DataFrame:
    """Find source moving averages that are inconsistent with the stored close prices and could cause false crossovers."""
    required_columns = (
        "close_price",
        *quality.SIMPLE_AVERAGES,
        *quality.EXPONENTIAL_AVERAGES,
    )
    return quality.audit_averages(
        deduplicate_bars(Dataset(spark, data_dir).bars(period), required_columns)
    )


def find_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing from each series. Lookback windows are row-based and would silently skip them."""
    return quality.find_missing_days(Dataset(spark, data_dir).bars())


def apply_bar_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new, late and corrected bars into the daily bar table, and return that table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)
    bar_table = workspace.table(BAR_TABLES["1d"])
    quarantine = workspace.quarantine("bar_feed")
    return maintenance.apply_feed(
        dataset.table("bar_feed"), bar_table, quarantine, dataset.bars()
    ).drop("feed_id", "bar_id")


def refresh_signals_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored daily results from the feed, and return the changed rows.

    If the workspace has no results yet, they are first computed from the source bars.
    """
    dataset = Dataset(spark, data_dir, output_dir)
    bars_df = dataset.bars()
    history = Workspace.at(spark, output_dir).history(DAILY_RESULTS_TABLE)
    if not history.table.exists:
        history.stage_and_merge(STANDARD.apply(Dataset(spark, data_dir).bars()).rows)
    return maintenance.refresh(bars_df, dataset.table("bar_feed"), history)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Recompute and save the daily results in ``[start, end)``, and return the history for that range."""
    dataset = Dataset(spark, data_dir, output_dir)
    history = Workspace.at(spark, output_dir).history(
        DAILY_RESULTS_TABLE, dataset.stored_results()
    )
    maintenance.backfill(dataset.bars(), start, end, history)
    return (
        history.read_with_origin(since=start)
        .where(f"{TIME_COLUMN} < {literal(end)}")
        .drop("id")
    )


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed trade signals, returning those that are missing, changed or have no matching bar."""
    dataset = Dataset(spark, data_dir)
    history = deduplicate_history(dataset.stored_results(), ["Trade_Signal"])
    return quality.reconcile(history.rows, STANDARD.apply(dataset.bars()).rows)


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the history with one row per key, quarantining duplicates and rows with null keys.

    If the workspace has no history yet, it is initialized from the dataset's stored results.
    """
    workspace = Workspace.at(spark, output_dir)
    history = workspace.history(
        DAILY_RESULTS_TABLE, Dataset(spark, data_dir, output_dir).stored_results()
    )
    return history.compact(workspace.quarantine(f"{DAILY_RESULTS_TABLE}_compaction"))


def run_workspace_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream_from: datetime = datetime(2024, 12, 24),
) -> DataFrame:
    """Run analysis, feed merge, refresh, compaction and streaming in one workspace, and summarize changes per series.

    Hourly bars loaded before ``stream_from`` are analysed in batch; the rest are then processed as a stream.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)

    def run_daily_cycle() -> DataFrame:
        history = analyze(
            dataset.bars(),
            BAR_TABLES["1d"],
            workspace,
            imported=dataset.stored_results(),
        ).history
        baseline_df = history.read()
        for job in (apply_bar_feed, refresh_signals_incremental, compact_history):
            job(spark, data_dir, workspace.root)
        return reports.summarize_changes(baseline_df, history.read()).selectExpr(
            "'1d' AS bar_period", "*"
        )

    def run_hourly_cycle() -> DataFrame:
        batch_filter = f"coalesce(loaded_at < {literal(stream_from)}, false)"
        batch_df = dataset.bars("1h").where(batch_filter)
        replay_df = dataset.bars("1h").where(f"NOT {batch_filter}")
        history = analyze(
            batch_df, BAR_TABLES["1h"], workspace, export=Export.IN_TIME_ORDER
        ).history
        baseline_df = history.read()
        replay(
            LiveSignals(workspace, loaded=batch_df),
            split_by_arrival(replay_df, "bar_id"),
        )
        return reports.summarize_changes(baseline_df, history.read()).selectExpr(
            "'1h' AS bar_period", "*"
        )

    return DataFrame.union(
        *runtime.run_in_parallel(spark, run_daily_cycle, run_hourly_cycle)
    )

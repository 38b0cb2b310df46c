"""Streams under the worst delivery: shuffled rows, repeated files, crashes in mid-batch, constant compaction."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from barsignals import Dataset, Layout, Workspace
from barsignals.operators.versions import latest_per_key
from barsignals.plans import streams_sql
from barsignals.schema import KEY_COLUMNS
from barsignals.sinks.table import Published
from barsignals.streaming.bars import BarIngest, BarSessions, DailyRollup
from barsignals.streaming.job import replay
from barsignals.streaming.log import ChangeLog
from barsignals.streaming.monitors import MarketPressure, SignalBoard, WatchlistAlerts
from barsignals.streaming.signals import FeedToHistory, LiveSignals, VerdictRetractions
from tests.comparing import assert_same_rows, run_sql
from tests.frames import make_close_prices_df, day, collect_sorted_tuples

# Each job with the table that it follows, its further arguments, and the SQL for its final state.
JOBS = {
    FeedToHistory: (
        "bar_feed",
        lambda data, workspace: (
            data.bars(),
            workspace.history("signals", data.stored_results()),
        ),
        streams_sql.HISTORY_WITH_AFFECTED_SERIES,
    ),
    VerdictRetractions: (
        "bar_feed",
        lambda data, _: (data.bars(),),
        streams_sql.SIGNALS_AFTER_FEED,
    ),
    LiveSignals: ("stock_data_1h", lambda *_: (), streams_sql.HOURLY_RESULTS),
    BarIngest: ("bar_feed", lambda *_: (), streams_sql.CURRENT_FEED_BARS),
    DailyRollup: ("stock_data_1h", lambda *_: (), streams_sql.DAILY_ROLLUP),
    BarSessions: ("stock_data_1h", lambda *_: (), streams_sql.BAR_SESSIONS),
    MarketPressure: ("stock_data_1h", lambda *_: (), streams_sql.MARKET_PRESSURE),
    SignalBoard: ("trade_signals_1d", lambda *_: (), streams_sql.SIGNAL_BOARD),
    WatchlistAlerts: (
        "bar_feed",
        lambda data, _: (data.table("watchlists"),),
        streams_sql.WATCHLIST_ALERTS,
    ),
}


class WriteFailureInjector:
    """Lets a workspace publish a set number of writes more, and fails those after them."""

    def __init__(self) -> None:
        self.allowed: dict[str, int] = {}

    def guard(self, publish):
        def guarded(table, snapshot):
            for root in [
                root for root in list(self.allowed) if f"{root}/" in table.folder.path
            ]:
                self.allowed[root] -= 1
                if self.allowed[root] < 0:
                    raise OSError("storage is unavailable")
            publish(table, snapshot)

        return guarded


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Gives each job after a rough ride. The jobs run side by side, as they mostly wait."""
    data = Dataset(spark, awkward_dir)
    outages = WriteFailureInjector()

    def ride(job_type, root):
        table, arguments, _ = JOBS[job_type]
        workspace = Workspace(spark, root, Layout("quarter", buckets=2))

        def restarted():
            return job_type(workspace, *arguments(data, workspace))

        first, second, third = data.table(table).randomSplit([1.0, 1.0, 1.0], seed=3)
        replay(restarted(), [first])
        outages.allowed[root] = 1
        with pytest.raises(StreamingQueryException, match="unavailable"):
            replay(restarted(), [second])
        del outages.allowed[root]
        job = restarted()
        replay(job, [third.union(first)])
        # Spark repeats a finished batch too, if it stopped before noting that.
        job.absorb(job.prepare(third.union(first)), 2)
        return job

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(Published, "publish", outages.guard(Published.publish))
        patch.setattr("barsignals.sinks.table.MAX_FOLDERS_PER_PART", 1)
        rides = {
            job: pool.submit(ride, job, str(tmp_path_factory.mktemp(job.__name__)))
            for job in JOBS
        }
    return lambda job_type: rides[job_type].result()


@pytest.mark.parametrize("job_type", JOBS)
def test_the_final_state_does_not_depend_on_the_delivery(
    finished, awkward_dir, job_type
):
    result = finished(job_type).result().drop("id")
    if job_type is VerdictRetractions:
        standing = latest_per_key(result, KEY_COLUMNS, "revision").where(
            "action != 'withdraw'"
        )
        result = standing.select(*KEY_COLUMNS, "Trade_Signal", "Signal_Strength")
    assert_same_rows(result, run_sql(awkward_dir, JOBS[job_type][2]))


def test_messages_about_a_bar_form_an_unbroken_chain(finished):
    standing, actions = {}, set()
    for message in finished(VerdictRetractions).result().orderBy("batch_id").collect():
        key = message[:3]
        verdict = (message.Trade_Signal, message.Signal_Strength)
        revision, held = standing.get(key, (0, ("", "")))
        assert (
            message.revision,
            (message.previous_signal, message.previous_strength),
        ) == (revision + 1, held)
        assert verdict != held
        assert message.action == (
            "issue" if not held[0] else "amend" if verdict[0] else "withdraw"
        )
        standing[key] = (message.revision, verdict)
        actions.add(message.action)
    assert actions == {"issue", "amend", "withdraw"}


def test_inserted_rows_keep_their_ids_in_later_batches(spark, finished):
    table = finished(FeedToHistory).history.table
    replaced = spark.read.option("recursiveFileLookup", True).parquet(
        *table.unused_folders()
    )
    final = collect_sorted_tuples(table.read(), "id", *KEY_COLUMNS)
    assert (
        set() < set(collect_sorted_tuples(replaced, "id", *KEY_COLUMNS)) <= set(final)
    )
    assert len({row[0] for row in final}) == len(final)


def test_messages_without_a_key_are_quarantined(spark, finished, awkward_dir):
    keyless = (
        Dataset(spark, awkward_dir)
        .table("bar_feed")
        .where("symbol IS NULL OR datetime IS NULL")
    )
    assert (
        set(collect_sorted_tuples(finished(BarIngest).quarantine.current(), "feed_id"))
        == set(collect_sorted_tuples(keyless, "feed_id"))
        != set()
    )


def test_a_late_bar_unites_two_sessions_across_table_parts(spark, workspace):
    def bars_at(*hours):
        return make_close_prices_df(
            spark, *(("A", hour / 24, 1.0) for hour in hours)
        ).select(*KEY_COLUMNS)

    job = BarSessions(replace(workspace, layout=Layout("day")))
    job.absorb(bars_at(22, 23, 26, 27, 28.75), 0)
    assert [row[-1] for row in collect_sorted_tuples(job.result())] == [2, 2, 1]
    job.absorb(bars_at(24.5, 26), 1)
    assert [row[2:] for row in collect_sorted_tuples(job.result())] == [
        (day(22 / 24), day(27 / 24), 5),
        (*[day(28.75 / 24)] * 2, 1),
    ]


@pytest.mark.parametrize("time", ["datetime", None])
def test_compacting_a_log_keeps_the_rows_of_all_batches(
    spark, workspace, monkeypatch, time
):
    monkeypatch.setattr("barsignals.sinks.table.MAX_FOLDERS_PER_PART", 1)
    changes = ChangeLog(workspace.table("changes", time), KEY_COLUMNS)
    for batch in range(3):
        changes.record(make_close_prices_df(spark, ("A", batch, 1.0)), batch)
    assert len(changes.table.current.folders) == 2 and changes.current().count() == 3


def test_a_log_refuses_a_stream_that_has_lost_its_progress(spark, workspace):
    changes = ChangeLog(workspace.table("changes"), KEY_COLUMNS)
    changes.record(make_close_prices_df(spark, ("A", 1, 1.0)), 5)
    with pytest.raises(ValueError, match="at batch 5"):
        changes.record(make_close_prices_df(spark, ("A", 2, 1.0)), 0)

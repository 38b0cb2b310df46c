"""Tests for the Parquet tables: upserts, ID assignment, and reader isolation from incomplete writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from barsignals import Layout, Workspace, runtime
from barsignals.sinks.table import part_name
from tests.frames import make_close_prices_df, day, collect_sorted_tuples


def collect_history_rows(history):
    return collect_sorted_tuples(
        history.read(), "id", "symbol", "datetime", "close_price"
    )


@pytest.fixture
def history(spark, workspace):
    stored_df = make_close_prices_df(spark, ("A", 1, 10.0), ("A", 2, 11.0)).selectExpr(
        "bigint(close_price) - 9 AS id", "*"
    )
    return workspace.history("signals", stored_df)


def test_upsert_preserves_ids_and_history_and_is_idempotent(spark, history):
    results_df = make_close_prices_df(spark, ("A", 2, None), ("B", 2, 20.0))
    history.merge(results_df)
    assert collect_history_rows(history) == [
        (1, "A", day(1), 10.0),
        (2, "A", day(2), None),
        (3, "B", day(2), 20.0),
    ]
    assert collect_sorted_tuples(history.read_with_origin(), "id", "stored_id") == [
        (1, 1),
        (2, 2),
        (3, None),
    ]
    snapshot = history.table.current
    history.merge(results_df)
    assert history.table.current == snapshot and not history.table.unused_folders()


def test_merge_rewrites_only_changed_partitions(spark, history):
    unchanged_df = make_close_prices_df(spark, ("A", 1, 10.0)).union(
        make_close_prices_df(spark, ("A", 400, 1.0), market="n")
    )
    history.merge(unchanged_df.union(make_close_prices_df(spark, ("A", 400, 12.0))))
    folders_before = set(history.table.current.folders)
    history.merge(
        unchanged_df.union(
            make_close_prices_df(spark, ("A", 400, 13.0), ("A", 401, 14.0))
        )
    )
    [changed_partition] = history.table.parts_of(
        make_close_prices_df(spark, ("A", 400, 0.0))
    )
    assert changed_partition.startswith("m.") and changed_partition.endswith(
        ".2025-01-01"
    )
    assert list(
        map(part_name, folders_before - set(history.table.current.folders))
    ) == [changed_partition]
    assert list(map(part_name, history.table.unused_folders())) == [changed_partition]
    assert [row[0] for row in collect_history_rows(history)] == [1, 2, 3, 4, 5]


def test_single_symbol_merge_reads_and_rewrites_only_its_bucket(
    spark, workspace, monkeypatch
):
    history = replace(workspace, layout=Layout(buckets=8)).history("signals")
    history.merge(
        make_close_prices_df(
            spark,
            *((f"S{n}", day_number, 1.0) for n in range(40) for day_number in (1, 400)),
        )
    )
    folders_before = set(history.table.current.folders)
    stored_rows = collect_history_rows(history)
    scanned_folders = set()
    read_snapshot = history.table.read_snapshot
    monkeypatch.setattr(
        history.table,
        "read_snapshot",
        lambda snapshot: scanned_folders.update(snapshot.folders)
        or read_snapshot(snapshot),
    )

    updates_df = make_close_prices_df(spark, ("S7", 1, 2.0), ("S7", 400, 2.0))
    history.merge(updates_df)
    assert len(folders_before) == 16 and scanned_folders == folders_before - set(
        history.table.current.folders
    )
    assert set(map(part_name, scanned_folders)) == history.table.parts_of(updates_df)
    assert collect_history_rows(history) == [
        (*row[:3], 2.0 if row[1] == "S7" else 1.0) for row in stored_rows
    ]


def test_read_from_prunes_partitions_by_start_time_per_bucket(spark, workspace):
    table = workspace.table("bars")
    table.overwrite(
        make_close_prices_df(
            spark,
            *(
                (f"S{n}", day_number, 1.0)
                for n in range(40)
                for day_number in (1, 400, 800)
            ),
        )
    )
    start_times_df = make_close_prices_df(
        spark, ("S0", 1, 0.0), *((f"S{n}", 800, 0.0) for n in range(1, 40))
    )
    df = table.read_from(start_times_df.withColumnRenamed("datetime", "since"))
    assert len(df.inputFiles()) == Layout.buckets + 2
    assert (
        df.where("symbol = 'S0'").count() == 3
        and df.select("symbol").distinct().count() == 40
    )


def test_table_keeps_configured_layout_regardless_of_size(
    spark, scaled_spark, tmp_path
):
    for session in (spark, scaled_spark):
        workspace = Workspace(session, str(tmp_path / str(id(session))))
        workspace.history("plain").merge(make_close_prices_df(session, ("A", 1, 1.0)))
        replace(workspace, layout=Layout("month", 64)).history("fine").merge(
            make_close_prices_df(session, ("A", 1, 1.0))
        )
        assert (workspace.table("plain").layout, workspace.table("fine").layout) == (
            Layout(),
            Layout("month", 64),
        )


@pytest.mark.parametrize("rows", [[("B", 1, 1.0), ("B", 1, 1.0)], [(None, 1, 1.0)]])
def test_merge_rejects_duplicate_or_null_keys(spark, history, rows):
    with pytest.raises(ValueError, match="whole and distinct keys"):
        history.merge(make_close_prices_df(spark, *rows))
    assert not history.table.exists


def test_merge_updates_duplicate_stored_key_if_either_row_differs(spark, workspace):
    stored_df = make_close_prices_df(spark, ("A", 1, 1.0), ("A", 1, 2.0)).selectExpr(
        "bigint(close_price) AS id", "*"
    )
    history = workspace.history("signals", stored_df)
    history.create()
    history.merge(make_close_prices_df(spark, ("A", 1, 1.0)))
    assert collect_history_rows(history) == [
        (1, "A", day(1), 1.0),
        (2, "A", day(1), 1.0),
    ]


def test_inserts_are_appended_until_partition_needs_compaction(
    spark, history, monkeypatch
):
    monkeypatch.setattr("barsignals.sinks.table.MAX_FOLDERS_PER_PART", 2)
    history.create()
    folder_counts = []
    for day_number in (3, 4, 5):
        history.merge(make_close_prices_df(spark, ("A", day_number, 1.0)))
        folder_counts.append(len(history.table.current.folders))
    assert folder_counts == [2, 3, 1]
    assert [(row[0], row[2]) for row in collect_history_rows(history)] == [
        (day_number, day(day_number)) for day_number in range(1, 6)
    ]


def test_read_prunes_partitions_by_market_and_time(spark, history):
    history.merge(
        make_close_prices_df(spark, ("A", 400, 1.0), ("A", 500, 2.0)).union(
            make_close_prices_df(spark, ("A", 1, 3.0), market="n/舊")
        )
    )
    market_df = history.read(market="n/舊")
    recent_df = history.read(since=day(450))
    assert (
        collect_sorted_tuples(market_df, "close_price"),
        collect_sorted_tuples(recent_df, "close_price"),
    ) == ([(3.0,)], [(2.0,)])
    assert len(market_df.inputFiles()) == len(recent_df.inputFiles()) == 1


def test_ids_are_independent_of_input_partitioning(spark, workspace):
    results_df = make_close_prices_df(
        spark,
        *((symbol, day_number, 1.0) for symbol in "ABC" for day_number in range(50)),
    )
    first = workspace.history("first")
    second = workspace.history("second")
    first.merge(results_df.coalesce(1))
    second.merge(results_df.repartition(7))
    assert collect_history_rows(first) == collect_history_rows(second)
    assert [row[0] for row in collect_history_rows(first)] == list(range(1, 151))


def test_uncommitted_and_failed_writes_are_invisible_to_readers(
    spark, workspace, history
):
    history.create()
    stored_rows = collect_history_rows(history)
    history.prepare(make_close_prices_df(spark, ("A", 1, 99.0), ("B", 1, 1.0)))
    with pytest.raises(Exception, match="disk on fire"):
        history.table.overwrite(
            history.read().where("id = 1 OR raise_error('disk on fire') IS NULL")
        )
    assert collect_history_rows(workspace.history("signals")) == stored_rows
    history.merge(make_close_prices_df(spark, ("C", 1, 5.0)))
    assert collect_history_rows(history) == [*stored_rows, (3, "C", day(1), 5.0)]


def test_conflicting_commit_fails_without_overwriting_first_writer(
    spark, workspace, history
):
    history.create()
    pending_write = history.prepare(make_close_prices_df(spark, ("B", 1, 1.0)))
    workspace.history("signals").merge(make_close_prices_df(spark, ("C", 1, 2.0)))
    with pytest.raises(FileExistsError):
        history.table.publish(pending_write)
    assert [row[1] for row in collect_history_rows(history)] == ["A", "A", "C"]


def test_merge_fails_if_concurrent_writer_commits_first(
    spark, workspace, history, monkeypatch
):
    history.create()
    original_prepare = history.table.prepare

    def prepare_after_concurrent_commit(*args, **kwargs):
        workspace.history("signals").merge(make_close_prices_df(spark, ("C", 1, 2.0)))
        return original_prepare(*args, **kwargs)

    monkeypatch.setattr(history.table, "prepare", prepare_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        history.merge(make_close_prices_df(spark, ("A", 1, 1.0)))
    assert [row[1] for row in collect_history_rows(history)] == ["A", "A", "C"]


def test_multi_month_partition_below_advisory_size_is_written_as_one_file(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(runtime.SMALL_INPUT_ROWS_CONF, 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Workspace(session, str(tmp_path)).table("bars")
    stored_df = table.overwrite(
        make_close_prices_df(
            session, *(("A", day_number, 1.0) for day_number in range(360))
        )
    )
    assert stored_df.count() == 360 and len(stored_df.inputFiles()) == 1


def test_empty_merge_does_not_create_table(spark, workspace):
    history = workspace.history("signals")
    history.merge(make_close_prices_df(spark))
    assert history.read().isEmpty() and not Path(workspace.root).exists()

"""Tests for CSV exports, verified with Python's csv module."""

from __future__ import annotations

import codecs
import csv
import uuid
from pathlib import Path

import pytest

from barsignals import STANDARD, Dataset, Workspace
from barsignals.files import StorageDirectory
from barsignals.operators.cleaning import deduplicate_bars
from barsignals.operators.series import SeriesFrame
from tests.frames import make_close_prices_df, collect_sorted_tuples


def read_exported_files(export):
    """Yield the data rows of each file in path order, asserting that it has a single, leading UTF-8 BOM."""
    for path in sorted(Path(export.folder.path.removeprefix("file:")).rglob("*.csv")):
        assert (
            path.read_bytes().startswith(codecs.BOM_UTF8)
            and path.read_bytes().count(codecs.BOM_UTF8) == 1
        )
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            yield list(csv.DictReader(csv_file))


def test_table_export_is_sorted_by_time_and_preserves_strings(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    results_df = STANDARD.apply(Dataset(session, awkward_dir).bars()).rows
    export = Workspace(session, str(tmp_path)).table_export("bars")
    export.write(results_df)

    files = list(read_exported_files(export))
    rows = [row for file in files for row in file]
    assert len(files) > 1 and list(rows[0]) == results_df.columns
    assert [row["datetime"] for row in rows] == sorted(row["datetime"] for row in rows)
    exported_rows = sorted(
        (int(row["bar_id"]), row["symbol"], row["note"], row["Trade_Signal"])
        for row in rows
    )
    assert exported_rows == collect_sorted_tuples(
        results_df, "bar_id", "symbol", "coalesce(note, '')", "Trade_Signal"
    )


def test_series_export_writes_one_sorted_file_per_series_despite_skew_or_name_collisions(
    scaled_spark, tmp_path
):
    series_lengths = {
        "A.B": 3,
        "A-B": 4,
        "a/b": 5,
        "0050": 2,
        "": 1,
        "長" * 300: 2,
        "x" * 300: 2,
        "hot": 200,
    }
    df = make_close_prices_df(
        scaled_spark,
        *(
            (symbol, n, float(n))
            for symbol, length in series_lengths.items()
            for n in range(length)
        ),
    )
    series = SeriesFrame.of(df)
    export = Workspace(scaled_spark, str(tmp_path / "with space")).series_export(
        "stock_data_1h"
    )
    export.write(series)

    assert series.long is not None
    exported_series = sorted(
        [(row["symbol"], float(row["close_price"])) for row in file]
        for file in read_exported_files(export)
    )
    assert exported_series == sorted(
        [(symbol, float(n)) for n in range(length)]
        for symbol, length in series_lengths.items()
    )


def test_table_export_overwrites_previous_export_with_more_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    export = Workspace(session, str(tmp_path)).table_export("bars")
    export.write(
        make_close_prices_df(
            session, *(("A", day_number, 1.0) for day_number in range(30))
        )
    )
    user_file = Path(export.folder.path.removeprefix("file:"), "read me.txt")
    user_file.write_text("mine")

    export.write(make_close_prices_df(session, ("0050", 1, None)))
    files = list(read_exported_files(export))
    assert len(files) > 2 and [row["symbol"] for file in files for row in file] == [
        "0050"
    ]
    assert collect_sorted_tuples(export.read(), "symbol", "close_price", "Trend") == [
        ("0050", None, "")
    ]
    assert user_file.read_text() == "mine"


def test_reexporting_series_overwrites_only_its_file(spark, workspace):
    export = workspace.series_export("bars")

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(workspace.export_root).rglob("*.csv")
        }

    export.write(
        SeriesFrame.of(
            make_close_prices_df(spark, ("A", 1, 1.0), ("A", 2, 1.0), ("^B", 1, 2.0))
        )
    )
    mtimes_before = get_file_mtimes()
    export.write(SeriesFrame.of(make_close_prices_df(spark, ("A", 1, 3.0))))
    assert sorted(path.name for path in mtimes_before) == [
        "A_bars.csv",
        "symbol_B_bars.csv",
    ]
    assert [
        path.name
        for path, mtime in get_file_mtimes().items()
        if mtimes_before[path] != mtime
    ] == ["A_bars.csv"]
    assert collect_sorted_tuples(export.read(), "symbol", "close_price") == [
        ("A", 3.0),
        ("^B", 2.0),
    ]


@pytest.fixture
def mount(spark, tmp_path):
    """Return a ViewFs URI for ``tmp_path`` that is only accessible through the Hadoop FileSystem API."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_sliced_and_unsliced_exports_are_byte_identical_on_hadoop_filesystem(
    spark, scaled_spark, awkward_dir, tmp_path, mount
):
    file_contents = []
    for session in (spark, scaled_spark):
        bars = deduplicate_bars(Dataset(session, awkward_dir).bars())
        Workspace(session, mount).series_export("bars").write(bars)
        file_contents.append(
            {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
        )
    assert bars.long is not None and file_contents[0] == file_contents[1] != {}


def test_local_export_names_files_on_executors_and_leaves_no_stale_checksums(
    spark, tmp_path, mount, monkeypatch
):
    series = SeriesFrame.of(
        make_close_prices_df(
            spark, ('A,"\n長', 2, None), ('A,"\n長', 1, 1.0), ("^B", 1, 2.0)
        )
    )
    export = Workspace(spark, str(tmp_path)).series_export("bars")
    renamed_on_driver = []
    put_in_place = StorageDirectory.put_in_place
    monkeypatch.setattr(
        StorageDirectory,
        "put_in_place",
        lambda *args: renamed_on_driver.append(args[2]) or put_in_place(*args),
    )
    export.write(series)
    assert renamed_on_driver == ["_columns.json"]

    executor_output = {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
    Workspace(spark, mount).series_export("bars").write(series)
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*.csv")
    } == executor_output

    export.write(series.with_columns({"close_price": "-1D"}))
    assert collect_sorted_tuples(export.read(), "close_price") == [(-1.0,)] * 3

"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

from barsignals.cli import main, get_query_registry
from tests.frames import collect_sorted_tuples


def test_analyze_saves_exports_and_prints_with_custom_weights(
    spark, awkward_dir, workspace, tmp_path, capsys
):
    (tmp_path / "weights.json").write_text('{"trend": 9}')
    path_args = [
        "--data",
        awkward_dir,
        "--workspace",
        workspace.root,
        "--output",
        str(tmp_path / "csv"),
    ]
    analysis_args = [
        "--market",
        "us",
        "--period",
        "1h",
        "--weights",
        str(tmp_path / "weights.json"),
    ]
    assert main(["analyze", "AB, A.B", "nowhere", *analysis_args, *path_args]) == 0

    saved_df = workspace.history("trade_signals_1h").read()
    assert set(collect_sorted_tuples(saved_df, "symbol")) == {("A.B",), ("AB",)}
    assert saved_df.where("greatest(Buy_Signals, Sell_Signals) < 9").isEmpty()
    assert (
        len([path for path in (tmp_path / "csv").rglob("*.csv") if path.is_file()]) == 2
    )
    assert "latest_signals" in capsys.readouterr().out


def test_analyze_treats_table_without_symbols_as_single_series(
    spark, awkward_dir, workspace
):
    assert (
        main(
            [
                "analyze",
                "Unknown",
                "--table",
                "prices",
                "--data",
                awkward_dir,
                "--workspace",
                workspace.root,
            ]
        )
        == 0
    )
    assert set(
        collect_sorted_tuples(workspace.history("trade_signals").read(), "symbol")
    ) == {("Unknown",)}


def test_analyze_writes_nothing_for_missing_symbols_or_tables(
    spark, awkward_dir, workspace, capsys
):
    path_args = ["--data", awkward_dir, "--workspace", workspace.root]
    assert main(["analyze", "nowhere", *path_args]) == 0
    assert main(["analyze", "--table", "quotes", *path_args]) == 1
    captured = capsys.readouterr()
    assert "No bars" in captured.out and "no table 'quotes'" in captured.err
    assert not Path(workspace.root).exists()


def test_lists_and_runs_registered_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_registry()
    )
    assert (
        main(
            [
                "run",
                "time_bounds",
                "--data",
                awkward_dir,
                "--save",
                str(tmp_path / "bounds"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bounds")).count() == 10

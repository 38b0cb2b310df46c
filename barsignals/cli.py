"""Command-line interface for analyzing symbols and running the built-in queries and jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barsignals.functions.names import BAR_TABLES, MARKETS
from barsignals.functions.scores import MIN_SIGNALS, standard_rules
from barsignals.functions.times import PERIODS
from barsignals.jobs.requests import Request, run_request
from barsignals.jobs.workspace import Workspace
from barsignals.operators.analysis import Analysis
from barsignals.plans import (
    models,
    reports,
    research,
    runs,
    scans,
    scoring,
    signals,
    streams,
    upkeep,
    weekly,
)
from barsignals.sinks.table import Layout
from barsignals.sources.database import Database
from barsignals.sources.dataset import Dataset

_QUERY_MODULES = (
    runs,
    scans,
    signals,
    scoring,
    reports,
    upkeep,
    weekly,
    research,
    models,
    streams,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries and jobs, keyed by name."""
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(query_fn).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsignals", description="Trading signals from price bars, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    analyze_parser = subparsers.add_parser(
        "analyze", help="analyse symbols, save their results and print a summary"
    )
    analyze_parser.set_defaults(command=_handle_analyze)
    analyze_parser.add_argument(
        "symbols", nargs="*", help="separated by spaces or commas; 'Unknown' means all"
    )
    analyze_parser.add_argument("--market", choices=MARKETS)
    analyze_parser.add_argument("--period", choices=BAR_TABLES)
    analyze_parser.add_argument(
        "--database", help="a market's full name, in place of --market"
    )
    analyze_parser.add_argument(
        "--table", help="a bar table's name, in place of --period"
    )
    analyze_parser.add_argument(
        "--output",
        nargs="?",
        const="",
        metavar="DIR",
        help="export CSV, by default to the workspace",
    )
    analyze_parser.add_argument(
        "--min-signals",
        type=float,
        default=MIN_SIGNALS,
        help="the score that a verdict needs",
    )
    analyze_parser.add_argument(
        "--weights",
        type=_load_json_file,
        metavar="FILE",
        help="a JSON object of weights to change",
    )
    analyze_parser.add_argument(
        "--lenient-times",
        action="store_true",
        help="also read dates and ISO times stored as text",
    )
    analyze_parser.add_argument(
        "--span",
        choices=PERIODS,
        default=Layout.span,
        help="the time in one part of a new table",
    )
    analyze_parser.add_argument(
        "--buckets",
        type=int,
        default=Layout.buckets,
        help="a new table's symbol groups per market",
    )
    analyze_parser.add_argument(
        "--workspace",
        required=True,
        metavar="DIR",
        help="where tables and reports are kept",
    )
    source_group = analyze_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", metavar="DIR", help="a folder of Parquet tables"
    )
    source_group.add_argument(
        "--jdbc-url",
        metavar="URL",
        help="a database; {market} stands for the market's name",
    )
    analyze_parser.add_argument(
        "--jdbc-properties",
        type=_load_json_file,
        default={},
        metavar="FILE",
        help="a JSON object",
    )

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made query or job over a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_handle_run)
    run_parser.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="NAME",
        help="see the list command",
    )
    run_parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="a folder of Parquet tables, or a workspace",
    )
    run_parser.add_argument(
        "--workspace",
        metavar="DIR",
        help="where a job keeps its tables; by default a new folder",
    )
    run_parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result here as Parquet instead of printing it",
    )

    for subparser in (analyze_parser, run_parser):
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
    subparsers.add_parser(
        "list", help="list the ready-made queries and jobs"
    ).set_defaults(command=_handle_list)
    return parser


def _handle_analyze(options: argparse.Namespace) -> int:
    rules = standard_rules(options.weights)
    analysis = Analysis(
        rules=rules,
        min_signals=options.min_signals,
        lenient_times=options.lenient_times,
    )
    request = Request(
        options.symbols,
        options.market,
        options.period,
        options.database,
        options.table,
        options.output is not None,
    )
    spark = _get_spark_session()
    if options.data:
        source = Dataset(spark, options.data)
    else:
        source = Database(spark, options.jdbc_url, options.jdbc_properties)
    workspace = Workspace(
        spark, options.workspace, Layout(options.span, options.buckets), options.output
    )
    summary_df = run_request(request, source, workspace, analysis)
    if summary_df.isEmpty():
        print("No bars were found, so nothing was saved.")
        return 0
    summary_df.orderBy("market", "symbol").show(
        options.show, truncate=False, vertical=True
    )
    if request.export_csv:
        print(f"The CSV files are in the table's folder under {workspace.export_root}")
    return 0


def _handle_run(options: argparse.Namespace) -> int:
    query_fn = get_query_registry()[options.name]
    output_kwargs = (
        {"output_dir": options.workspace}
        if "output_dir" in inspect.signature(query_fn).parameters
        else {}
    )
    result_df = query_fn(_get_spark_session(), options.data, **output_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def _handle_list(_: argparse.Namespace) -> int:
    lines = (
        f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}\n"
        for name, query_fn in get_query_registry().items()
    )
    sys.stdout.write("".join(lines))
    return 0


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("barsignals").getOrCreate()


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"can't read {path}: {error}") from error

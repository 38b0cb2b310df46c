"""Run analysis requests, either individually or batched into one job per bar table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.functions.expressions import aggregate, case_when, is_in, literal
from barsignals.functions.names import MARKETS
from barsignals.jobs.analysis import Export, analyze
from barsignals.jobs.database import analyze_in_database
from barsignals.jobs.workspace import Workspace
from barsignals.operators.analysis import STANDARD, Analysis
from barsignals.operators.selection import (
    resolve_requests,
    select_series,
    select_symbols,
)
from barsignals.operators.skew import join_skewed
from barsignals.schema import SERIES_KEYS, UNKNOWN_SYMBOL
from barsignals.sources.database import Database
from barsignals.sources.dataset import Dataset

_REQUEST_SCHEMA = (
    "request_id bigint, symbol_args array<string>, symbol_opts array<string>, market_flag string,"
    " period_flag string, database_arg string, table_arg string, export_csv boolean"
)
_COUNTS_SCHEMA = (
    "source_table string, market string, symbol string, bars bigint, verdicts bigint"
)


@dataclass(frozen=True)
class Request:
    """A user's analysis request. ``database`` overrides ``market``, and ``table`` overrides ``period``.

    Each entry in ``symbols`` may be a comma-separated list; 'Unknown' selects all symbols.
    """

    symbols: Sequence[str] = ()
    market: str | None = None
    period: str | None = None
    database: str | None = None
    table: str | None = None
    export_csv: bool = False

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Convert this request to a single-row DataFrame with the request table schema."""
        row = (
            1,
            list(self.symbols),
            None,
            self.market,
            self.period,
            self.database,
            self.table,
            self.export_csv,
        )
        return runtime.create_local_df(spark, [row], _REQUEST_SCHEMA)


def run_request(
    request: Request,
    source: Dataset | Database,
    workspace: Workspace,
    analysis: Analysis = STANDARD,
) -> DataFrame:
    """Run one request against any bar table in ``source`` and return a per-symbol summary.

    For a database, results are written back to it; ``{market}`` in its URL is replaced with the market name.
    For a dataset, results are written to ``workspace``, merged over the dataset's result table if it has one.
    """
    resolved_rows = resolve_requests(request.as_frame(workspace.spark)).collect()
    market = resolved_rows[0].market
    source_table = resolved_rows[0].source_table
    target_table = resolved_rows[0].target_table
    symbols = [row.symbol for row in resolved_rows]
    export_mode = Export.PER_SERIES if request.export_csv else Export.NONE
    if isinstance(source, Database):
        database = replace(source, url=source.url.replace("{market}", market))
        options = {
            "market": market,
            "symbols": symbols,
            "analysis": analysis,
            "export": export_mode,
        }
        return analyze_in_database(
            database, request.table or source_table, workspace, **options
        ).summary
    if not source.has_table(source_table):
        raise FileNotFoundError(f"{source.root} has no table {source_table!r}")
    imported_df = source.table(target_table) if source.has_table(target_table) else None
    bars_df = select_symbols(source.table(source_table), market, symbols)
    return analyze(
        bars_df,
        source_table,
        workspace,
        analysis=analysis,
        imported=imported_df,
        export=export_mode,
    ).summary


def run_requests(
    requests_df: DataFrame,
    bar_tables: Mapping[str, DataFrame],
    workspace: Workspace,
    imported_results: Mapping[str, DataFrame] | None = None,
    analysis: Analysis = STANDARD,
) -> DataFrame:
    """Run all requests and return the status, bar count and verdict count per request and symbol.

    ``bar_tables`` and ``imported_results`` (previously stored results) are both keyed by bar table name. Each
    series is analyzed once, even if several requests include it. An unknown market or table gets the status
    'no_table', and a symbol without bars gets 'no_data'; neither blocks the other requests.
    """
    spark = workspace.spark
    resolved_df = resolve_requests(requests_df)
    has_table = (
        f"{is_in('market', MARKETS.values())} AND {is_in('source_table', bar_tables)}"
    )

    def analyze_table(table_name: str, any_export: bool) -> DataFrame:
        requested_df = resolved_df.where(
            f"{has_table} AND source_table = {literal(table_name)}"
        )
        result = analyze(
            select_series(bar_tables[table_name], requested_df),
            table_name,
            workspace,
            analysis=analysis,
            imported=(imported_results or {}).get(table_name),
            export=Export.PER_SERIES if any_export else Export.NONE,
            export_only=requested_df.where("export_csv"),
        )
        # Count each series under its own symbol and under the wildcard symbol, which gives the market total.
        symbol_expr = (
            f"explode(array_distinct(array(symbol, {literal(UNKNOWN_SYMBOL)})))"
        )
        exploded_df = result.summary.selectExpr(
            f"{literal(table_name)} AS source_table",
            "market",
            f"{symbol_expr} AS symbol",
            "total_bars",
            "signal_bars",
        )
        return aggregate(
            exploded_df.groupBy("source_table", *SERIES_KEYS),
            bars="sum(total_bars)",
            verdicts="sum(signal_bars)",
        )

    requested_tables = aggregate(
        resolved_df.where(has_table).groupBy("source_table"),
        any_export="bool_or(export_csv)",
    ).collect()
    table_count_dfs = runtime.run_in_parallel(
        spark, *(partial(analyze_table, *row) for row in requested_tables)
    )
    counts_df = reduce(
        DataFrame.unionByName,
        table_count_dfs,
        runtime.create_local_df(spark, [], _COUNTS_SCHEMA),
    )
    status_expr = case_when(
        (f"NOT ({has_table})", "no_table"),
        ("bars IS NULL", "no_data"),
        otherwise="done",
    )
    return join_skewed(
        resolved_df, counts_df, ["source_table", *SERIES_KEYS], "left"
    ).selectExpr(
        "request_id",
        "symbol",
        "market",
        "target_table",
        f"{status_expr} AS status",
        "coalesce(bars, 0) AS bars",
        "coalesce(verdicts, 0) AS verdicts",
    )

"""Read access to a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsignals.files import StorageDirectory
from barsignals.functions.names import BAR_TABLES, MARKETS
from barsignals.operators.selection import select_symbols
from barsignals.schema import SERIES_KEYS, TIME_COLUMN, require_columns
from barsignals.sinks.table import SnapshotTable

DAILY_RESULTS_TABLE = "trade_signals_1d"


@dataclass(frozen=True)
class Dataset:
    """Tables stored as ``<root>/<name>.parquet``, each a single file or a directory with any partitioning.

    Snapshot tables that jobs have saved in ``workspace`` (or in ``root`` if no workspace is set) take precedence.
    """

    spark: SparkSession
    root: str
    workspace: str | None = None

    def has_table(self, name: str) -> bool:
        return self._saved(name).exists or StorageDirectory(
            self.spark, self.root
        ).exists(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        snapshot_table = self._saved(name)
        return (
            snapshot_table.read()
            if snapshot_table.exists
            else self.spark.read.parquet(f"{self.root}/{name}.parquet")
        )

    def bars(
        self,
        period: str = "1d",
        market: str | None = None,
        symbols: Sequence[str] = (),
        needs: Sequence[str] = (),
    ) -> DataFrame:
        """Read the raw bars for a period, optionally filtered by market (a name or an alias like 'us') and symbols.

        The table must contain the key columns, ``bar_id`` and the numeric columns listed in ``needs``.
        """
        if period not in BAR_TABLES:
            raise ValueError(
                f"unknown period {period!r}; choose from {list(BAR_TABLES)}"
            )
        if symbols and market is None:
            raise ValueError(
                "symbols need a market, since the same symbol can be in several"
            )
        bars_df = self.table(BAR_TABLES[period])
        require_columns(
            bars_df,
            BAR_TABLES[period],
            text=SERIES_KEYS,
            times=[TIME_COLUMN],
            numbers=["bar_id", *needs],
        )
        return select_symbols(bars_df, MARKETS.get(market, market), symbols)

    def stored_results(self) -> DataFrame:
        """Read the daily results of previous runs."""
        return self.table(DAILY_RESULTS_TABLE)

    def _saved(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.workspace or self.root}/{name}")

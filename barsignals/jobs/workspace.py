"""The output directory where jobs store their tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.schema import TIME_COLUMN
from barsignals.sinks.csv import SeriesExport, TableExport
from barsignals.sinks.history import SignalHistory
from barsignals.sinks.table import Layout, SnapshotTable


@dataclass(frozen=True)
class Workspace:
    """Resolves output tables and paths under ``root``.

    ``layout`` controls how new tables are partitioned, and ``exports`` overrides the CSV export directory.
    """

    spark: SparkSession
    root: str
    layout: Layout = Layout()
    exports: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Return the workspace at ``root``, or a new one in the cluster's shared directory if omitted."""
        return cls(spark, root or runtime.new_temp_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, time: str | None = TIME_COLUMN) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), time, self.layout)

    def history(self, name: str, imported_df: DataFrame | None = None) -> SignalHistory:
        return SignalHistory(self.spark, self.path(name), imported_df, self.layout)

    def quarantine(self, name: str) -> SnapshotTable:
        """Return the table of rows that the last run rejected from the input ``name``."""
        return self.table(f"quarantine/{name}", time=None)

    def report(self, name: str) -> SnapshotTable:
        return self.table(f"reports/{name}", time=None)

    def model(self, name: str) -> SnapshotTable:
        return self.table(f"models/{name}", time=None)

    @property
    def export_root(self) -> str:
        return self.exports or self.path("exports")

    def table_export(self, table: str) -> TableExport:
        return TableExport(self.spark, f"{self.export_root}/{table}/by_time")

    def series_export(self, table: str) -> SeriesExport:
        return SeriesExport(self.spark, f"{self.export_root}/{table}/by_symbol", table)

"""CSV exports for spreadsheets: UTF-8 with a byte order mark, a header, and standard quoting.

Spark tasks write the files to a hidden staging directory. Each file is then renamed to a deterministic path,
replacing the output of any earlier run. CSV readers never see partial files or duplicate bars.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsignals import runtime
from barsignals.files import StorageDirectory
from barsignals.functions.expressions import aggregate, literal, quoted
from barsignals.functions.names import (
    export_filename,
    sanitize_filename_expr,
    sanitize_filename,
)
from barsignals.operators.series import SLICE_COLUMN, SeriesFrame
from barsignals.schema import SERIES_KEYS, TIME_COLUMN, forbid_columns

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_VERBATIM_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COLUMNS_FILE = "_columns.json"
_FOLDER_COLUMN = "series_folder"
_PART_FILE_PATTERN = re.compile(r"part-\d{8}\.csv")
_MAX_NAME_LENGTH = 80
_LINES_PER_BLOCK = 1000
_RENAMING_THREADS = 16
_STAGED_FILE_SCHEMA = "draft string, name string, has_checksum boolean"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.RLock()


class _Export:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = StorageDirectory(spark, path)

    def read(self) -> DataFrame:
        """Read all CSV files under the export directory using the schema of the latest export.

        CSV can't distinguish null from an empty string, so an empty ``note`` is read as null and other empty strings as ''.
        """
        df = self._read_files()
        return df.fillna(
            "",
            [name for name, dtype in df.dtypes if dtype == "string" and name != "note"],
        )

    def _read_files(self) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(json.loads(self.folder.read_text(_COLUMNS_FILE)))
        )
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.csv",
        }
        with _limit_listing_parallelism(self.spark):
            return reader.options(**options).csv(self.folder.path)

    @contextmanager
    def _drafting(self, schema: StructType) -> Iterator[StorageDirectory]:
        with self.folder.temporary("_draft") as path:
            staging_dir = StorageDirectory(self.spark, path)
            yield staging_dir
            staging_dir.create_text(_COLUMNS_FILE, schema.json())
            self.folder.put_in_place(staging_dir / _COLUMNS_FILE, _COLUMNS_FILE)


class TableExport(_Export):
    """Exports a full table as numbered part files, sorted by time within and across files."""

    def write(self, rows: DataFrame) -> None:
        """Overwrite the previous export. Any leftover part files are replaced with header-only files.

        The global sort samples its input first, so pass a materialized DataFrame to avoid recomputation.
        """
        with self._drafting(rows.schema) as staging_dir:
            _write_csv(rows.orderBy(TIME_COLUMN, *SERIES_KEYS), staging_dir / "rows")
            staged_names = sorted(
                staging_dir.names("rows"), key=lambda name: int(name.split("-")[1])
            )
            files = {
                f"part-{index:08d}.csv": staging_dir / f"rows/{name}"
                for index, name in enumerate(staged_names)
            }
            if stale_names := [
                name
                for name in self.folder.names()
                if _PART_FILE_PATTERN.fullmatch(name) and name not in files
            ]:
                header = (
                    self.spark.range(1)
                    .select(_build_csv_header(rows.columns))
                    .first()[0]
                )
                for name in stale_names:
                    staging_dir.create_text(name, f"{header}\n")
                    files[name] = staging_dir / name
            for name, staged_path in files.items():
                self.folder.put_in_place(staged_path, name)


class SeriesExport(_Export):
    """Exports one file per series, sorted by time, to ``<market>.<symbol>.<hash>/<symbol>_<table>.csv``.

    Names are sanitized to ASCII letters and digits, and the hash prevents collisions between sanitized symbols. Spark
    and Hadoop ignore files with a leading underscore, so such file names start with ``symbol_`` instead.
    """

    def __init__(self, spark: SparkSession, path: str, table: str) -> None:
        super().__init__(spark, path)
        self.table = table

    def write(self, series: SeriesFrame) -> None:
        """Overwrite the files for the given series, leaving all other files unchanged."""
        forbid_columns(series.rows, "exported rows", [_FOLDER_COLUMN])
        market, symbol = (
            f"left({sanitize_filename_expr(name)}, {_MAX_NAME_LENGTH})"
            for name in SERIES_KEYS
        )
        key_hash = "md5(to_json(array(market, symbol)))"
        series_with_folder = series.with_columns(
            {_FOLDER_COLUMN: f"concat_ws('.', {market}, {symbol}, {key_hash})"}
        )

        with self._drafting(series.rows.schema) as staging_dir:
            if self.folder.mounted_at is None:
                self._write_through_hadoop(series_with_folder, staging_dir)
            else:
                self._write_mounted(series_with_folder, staging_dir)

    def list_files(self) -> DataFrame:
        """Return one row per exported file, with summary statistics computed from its contents."""
        lines_df = self._read_files().selectExpr(
            *(f"coalesce({name}, '') AS {name}" for name in SERIES_KEYS),
            TIME_COLUMN,
            "Trade_Signal",
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS line",
        )
        aggregations = {
            "bars": "count(*)",
            "verdicts": "count(Trade_Signal)",
            "first_time": f"min_by({TIME_COLUMN}, line)",
            "last_time": f"max_by({TIME_COLUMN}, line)",
        }
        file_stats_df = aggregate(
            lines_df.groupBy("file", *SERIES_KEYS), **aggregations
        )
        return file_stats_df.selectExpr(
            *SERIES_KEYS,
            f"{export_filename('symbol', literal(self.table))} AS export_name",
            *aggregations,
        )

    def _write_mounted(self, series: SeriesFrame, drafts: StorageDirectory) -> None:
        """Write formatted, sorted lines to temp files directly from tasks, then commit them once all are written.

        On a mounted directory, Hadoop may spawn several processes for every file it creates or replaces. It is
        still needed to replace files that have a Hadoop checksum, which would otherwise become stale.
        """
        root = self.folder.mounted_at
        formatter_inputs = (
            (_format_short_series, series.short),
            (_format_long_series, series.long),
        )
        write_partition = partial(
            _write_temp_files, drafts.mounted_at, root, self.table
        )
        encoded_dfs = (
            formatter(df).selectExpr(_FOLDER_COLUMN, "binary(text) AS text")
            for formatter, df in formatter_inputs
            if df is not None
        )
        manifest_dfs = (
            df.mapInArrow(write_partition, _STAGED_FILE_SCHEMA) for df in encoded_dfs
        )
        manifest_df = runtime.materialize(
            reduce(DataFrame.union, manifest_dfs), drafts.path
        )
        if manifest_df.where("has_checksum").isEmpty():
            manifest_df.foreach(partial(_commit_temp_file, drafts.mounted_at, root))
        else:
            self._write_through_hadoop(series, drafts)

    def _write_through_hadoop(
        self, series: SeriesFrame, drafts: StorageDirectory
    ) -> None:
        write_jobs = {}
        if series.short is not None:
            write_jobs["short"] = lambda: _write_csv(
                series.short.repartition(*SERIES_KEYS), drafts / "short", _FOLDER_COLUMN
            )
        if series.long is not None:
            writer = (
                _format_long_series(series.long)
                .write.option("maxRecordsPerFile", 0)
                .partitionBy(_FOLDER_COLUMN)
            )
            write_jobs["long"] = lambda: writer.text(drafts / "long")
        runtime.run_in_parallel(self.spark, *write_jobs.values())
        partition_dirs = [
            f"{subdir}/{name}" for subdir in write_jobs for name in drafts.names(subdir)
        ]
        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            list(
                pool.map(
                    lambda partition_dir: self._put_in_place(drafts, partition_dir),
                    partition_dirs,
                )
            )

    def _put_in_place(self, drafts: StorageDirectory, partition_dir: str) -> None:
        [staged_name] = drafts.names(partition_dir)
        self.folder.put_in_place(
            drafts / f"{partition_dir}/{staged_name}",
            _build_file_path(partition_dir.partition("=")[2], self.table),
        )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at a few tasks per core, instead of one task per directory."""
    with _LISTING_LOCK:
        original_value = spark.conf.get(_LISTING_PARALLELISM_CONF)
        spark.conf.set(
            _LISTING_PARALLELISM_CONF,
            min(int(original_value), 4 * spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_CONF, original_value)


def _build_file_path(folder: str, table: str) -> str:
    name = re.sub(
        "^_", "symbol_", f"{folder.split('.')[1]}_{sanitize_filename(table)}.csv"
    )
    return f"{re.sub('^(?=[_.])', 'market', folder)}/{name}"


def _write_temp_files(
    drafts: str, root: str, table: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each series to a temp file unique to this task attempt, and yield a manifest of temp and target names."""
    rows = (
        row
        for batch in batches
        for row in zip(batch[_FOLDER_COLUMN].to_pylist(), batch["text"].to_pylist())
    )
    manifest = []
    for folder, series_rows in groupby(rows, itemgetter(0)):
        temp_name = uuid.uuid4().hex
        target_name = _build_file_path(folder, table)
        with Path(drafts, temp_name).open("xb") as file:
            file.writelines(text + b"\n" for _, text in series_rows)
        checksum_path = Path(root, target_name).with_name(
            f".{Path(target_name).name}.crc"
        )
        manifest.append(
            {
                "draft": temp_name,
                "name": target_name,
                "has_checksum": checksum_path.exists(),
            }
        )
    if manifest:
        yield pa.RecordBatch.from_pylist(manifest)


def _commit_temp_file(drafts: str, root: str, file: Row) -> None:
    target = Path(root, file.name)
    target.parent.mkdir(exist_ok=True)
    try:
        Path(drafts, file.draft).replace(target)
    except FileNotFoundError:
        # Another attempt of this task may have moved it already.
        if not target.exists():
            raise


def _format_output_columns(rows: DataFrame, *excluded_columns: str) -> list[Column]:
    """Return the output columns, casting timestamps to strings so fractional seconds appear only when nonzero."""
    columns = (
        (F.col(quoted(name)), name, dtype)
        for name, dtype in rows.dtypes
        if name not in excluded_columns
    )
    return [
        (column.cast("string") if dtype == "timestamp_ntz" else column).alias(name)
        for column, name, dtype in columns
    ]


def _to_csv_line(columns: list[Column]) -> Column:
    return F.to_csv(F.struct(*columns), _CSV_OPTIONS | _VERBATIM_OPTIONS)


def _build_csv_header(column_names: list[str]) -> Column:
    return F.concat(
        F.lit(_BYTE_ORDER_MARK), _to_csv_line([F.lit(name) for name in column_names])
    )


def _write_csv(rows: DataFrame, path: str, partition_column: str | None = None) -> None:
    """Write rows in their existing order or, with ``partition_column``, as one time-sorted file per task and value."""
    if partition_column:
        rows = rows.sortWithinPartitions(partition_column, TIME_COLUMN)
    # Prefix the first column name with the byte order mark so that each file starts with it.
    output_df = rows.select(*_format_output_columns(rows)).toDF(
        _BYTE_ORDER_MARK + rows.columns[0], *rows.columns[1:]
    )
    writer = output_df.write.options(
        **_CSV_OPTIONS, **_VERBATIM_OPTIONS, maxRecordsPerFile=0
    )
    (writer.partitionBy(partition_column) if partition_column else writer).csv(path)


def _format_short_series(rows: DataFrame) -> DataFrame:
    """Format short series as ``text`` lines matching `_write_csv`, with each series sorted within a single partition."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {_FOLDER_COLUMN} ORDER BY {TIME_COLUMN})"
    )
    header = F.when(
        F.expr(row_number_expr) == 1,
        _build_csv_header([name for name in rows.columns if name != _FOLDER_COLUMN]),
    )
    lines_df = rows.select(
        _FOLDER_COLUMN,
        TIME_COLUMN,
        F.concat_ws(
            "\n", header, _to_csv_line(_format_output_columns(rows, _FOLDER_COLUMN))
        ).alias("text"),
    )
    return lines_df.sortWithinPartitions(_FOLDER_COLUMN, TIME_COLUMN).drop(TIME_COLUMN)


def _format_long_series(rows: DataFrame) -> DataFrame:
    """Format long series as blocks of CSV ``text``; the counterpart of `_format_short_series`.

    Slices are sorted and formatted in parallel, so the task that writes a file only has to order the blocks.
    """
    columns = [
        name for name in rows.columns if name not in (_FOLDER_COLUMN, SLICE_COLUMN)
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY market, symbol, {SLICE_COLUMN} ORDER BY {TIME_COLUMN})"
    lines_df = rows.select(
        *SERIES_KEYS,
        SLICE_COLUMN,
        _FOLDER_COLUMN,
        TIME_COLUMN,
        _to_csv_line(_format_output_columns(rows, _FOLDER_COLUMN, SLICE_COLUMN)).alias(
            "line"
        ),
    )
    blocks_df = aggregate(
        lines_df.selectExpr(
            "*", f"{row_number_expr} div {_LINES_PER_BLOCK} AS block"
        ).groupBy(*SERIES_KEYS, SLICE_COLUMN, _FOLDER_COLUMN, "block"),
        text=f"array_join(sort_array(collect_list(struct({TIME_COLUMN}, line))).line, '\\n')",
    )
    numbered_df = blocks_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {_FOLDER_COLUMN} ORDER BY {SLICE_COLUMN}, block) AS place",
    )
    header = F.when(F.col("place") == 1, _build_csv_header(columns))
    sorted_df = numbered_df.sortWithinPartitions(_FOLDER_COLUMN, SLICE_COLUMN, "block")
    return sorted_df.select(
        _FOLDER_COLUMN, F.concat_ws("\n", header, "text").alias("text")
    )

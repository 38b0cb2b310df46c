"""Session settings, the shared working directory and the size checks used to choose execution plans.

This whole module is serialized with any operator whose methods run on executors, so everything in it must be picklable.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignals.files import StorageDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Session tuning settings. They affect how work is distributed, never the results.
MIN_TASK_ROWS_CONF = "spark.barsignals.shareRows"
SMALL_INPUT_ROWS_CONF = "spark.barsignals.smallInputRows"
BROADCAST_ROWS_CONF = "spark.barsignals.broadcastRows"
_DEFAULTS = {
    MIN_TASK_ROWS_CONF: 25_000,
    SMALL_INPUT_ROWS_CONF: 100_000,
    BROADCAST_ROWS_CONF: 100_000,
}

MAX_TASKS = 1 << 16

# Typical bits per value in Parquet: prices compress poorly, while labels and keys compress very well.
_STORED_DOUBLE_BITS, _STORED_OTHER_BITS = 24, 4


def setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_task_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per task: a quarter of a shuffle partition, or the configured minimum if larger.

    Skewed keys with twice as many rows are split. The target scales with ``total_rows`` to stay within `MAX_TASKS` tasks.
    """
    return max(
        setting(spark, MIN_TASK_ROWS_CONF),
        total_rows // min(4 * get_shuffle_partitions(spark), MAX_TASKS) + 1,
    )


def shared_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may do without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="barsignals-"))
    return (
        f"{(root or sc.getCheckpointDir()).rstrip('/')}/barsignals-{sc.applicationId}"
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory for intermediate tables, which must not be read after the ``with`` block exits."""
    return StorageDirectory(spark, shared_root(spark)).temporary()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so that it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = f"{folder or shared_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of `materialize` in micro-batches, since Spark can clean up its own checkpoints."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def estimate_input_rows(rows: DataFrame) -> int:
    """Estimate how many rows are scanned to compute ``rows``, without running a job. Very large if the size is unknown."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_rows = 0
    for scan in map(scans.apply, range(scans.size())):
        stats, scan_schema = scan.stats(), scan.schema()
        if stats.rowCount().isDefined():
            total_rows += int(str(stats.rowCount().get()))
        else:
            num_doubles = scan_schema.catalogString().count(":double")
            row_bits = _STORED_DOUBLE_BITS * num_doubles + _STORED_OTHER_BITS * max(
                scan_schema.size() - num_doubles, 1
            )
            total_rows += 8 * int(str(stats.sizeInBytes())) // row_bits
    return total_rows


def is_small(rows: DataFrame, jobs: int = 1) -> bool:
    """Return whether the input is too small to justify running ``jobs`` extra Spark jobs to optimize the plan."""
    return estimate_input_rows(rows) < jobs * setting(
        rows.sparkSession, SMALL_INPUT_ROWS_CONF
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark can optimize for its size and read it without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if it exceeds the broadcast row limit."""
    limit = setting(rows.sparkSession, BROADCAST_ROWS_CONF)
    arrow_table = rows.limit(limit + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= limit else None


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse: collect it to the driver if small, otherwise write it to Parquet."""
    arrow_table = collect_if_small(rows)
    return (
        materialize(rows)
        if arrow_table is None
        else rows.sparkSession.createDataFrame(arrow_table, rows.schema)
    )


def broadcast_collected(arrow_table: pa.Table, source_df: DataFrame) -> DataFrame:
    """Convert a size-bounded Arrow table collected from ``source_df`` into the broadcast side of a join."""
    return F.broadcast(
        source_df.sparkSession.createDataFrame(arrow_table, source_df.schema)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast the lookup side of a join if it is within the row limit, otherwise hint a sort-merge join."""
    arrow_table = collect_if_small(rows)
    return (
        rows.hint("merge")
        if arrow_table is None
        else broadcast_collected(arrow_table, rows)
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

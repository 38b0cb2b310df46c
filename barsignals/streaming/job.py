"""Base class for streaming jobs, and helpers for replaying a stored table through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsignals.functions.expressions import literal
from barsignals.jobs.workspace import Workspace
from barsignals.schema import TIME_COLUMN
from barsignals.sources.inbox import read_file_stream
from barsignals.streaming.log import BATCH_ID_COLUMN, ChangeLog


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint in one workspace, so it can be stopped and resumed anywhere.

    Spark retries an incomplete micro-batch, so every step in `absorb` must be idempotent.
    """

    schema: ClassVar[str]

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, which also enable column pruning at the source."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream matching `schema`. Without a ``trigger``, process the available data and stop."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.absorb)
        checkpoint_path = self.workspace.path(f"progress/{type(self).__name__}")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger or {"availableNow": True})
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files added to ``input_dir`` since the last run, then stop."""
        query = self.start(
            read_file_stream(self.spark, input_dir, self.schema, files_per_batch)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def log(
        self,
        name: str,
        keys: Sequence[str] = (),
        version_column: str = BATCH_ID_COLUMN,
        time: str | None = TIME_COLUMN,
    ) -> ChangeLog:
        return ChangeLog(self.workspace.table(name, time), keys, version_column)

    def state(
        self,
        name: str,
        keys: Sequence[str],
        version_column: str = BATCH_ID_COLUMN,
        time: str | None = TIME_COLUMN,
    ) -> ChangeLog:
        """Return a change log for this job's internal state."""
        return self.log(
            f"state/{type(self).__name__}/{name}", keys, version_column, time
        )


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by quantiles of ``arrival_column``, which must be numeric and non-null."""
    quantiles = df.approxQuantile(
        arrival_column, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    bounds = pairwise(map(literal, [float("-inf"), *quantiles, float("inf")]))
    return [
        df.where(f"{arrival_column} > {low} AND {arrival_column} <= {high}")
        for low, high in bounds
    ]


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Replay stored batches through a job and return its result. The query stops and restarts between batches."""
    input_dir = job.workspace.path(f"inbox/{type(job).__name__}")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(input_dir)
    return job.result()

"""Streaming source that reads Parquet files from a landing directory with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new files from ``path``. ``files_per_batch`` rate-limits the processing of a backlog."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

"""Shared Spark helpers for the text operators: row keys and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import runtime

TEXT_OR_EMPTY = "coalesce(text, '')"

# Distinguishes rows with the same id but different text. As a struct, it also joins correctly on null ids.
ROW_KEY = f"named_struct('doc_id', doc_id, 'version', hash({TEXT_OR_EMPTY}))"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as compressed Parquet, clean up its shuffle files, and read it back.

    A multi-step job then needs only as much local disk as its largest step, and losing an executor only
    reruns tasks from the current step.
    """
    spark = df.sparkSession
    path = f"{directory or runtime.shared_root(spark)}/rows-{uuid.uuid4().hex}"
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_rows_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose `ROW_KEY` matches a ``key`` in ``excluded_keys``, preserving all columns."""
    keyed_rows = docs.select(F.expr(ROW_KEY).alias("key"), F.struct("*").alias("row"))
    return keyed_rows.join(
        runtime.broadcast_if_small(excluded_keys.select("key")), "key", "left_anti"
    ).select("row.*")

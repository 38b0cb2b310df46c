"""Joins for skewed tables, where a few hot keys may account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle and nothing downstream
reuses its partitioning. That rules out joining an aggregate back to its source, so these joins salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import (
    aggregate,
    comma_join,
    literal,
    quoted,
    null_safe_join_condition,
)

_SAMPLES_PER_SHARD = 16


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    large: bool = False,
) -> DataFrame:
    """Inner, left or anti join ``df``, whose rows should be distinct, to ``lookup_df``, salting the hot keys.

    Sampling finds the keys, including null keys, with too many rows for one task. Their rows are hashed into shards,
    and the matching rows of ``lookup_df`` are replicated to each shard. The result doesn't depend on the sample.
    Set ``large`` if ``lookup_df`` has too many rows to broadcast, regardless of its compressed size.
    """
    hot_keys_df = None if runtime.is_small(df) else _find_hot_keys(df, keys)
    if hot_keys_df is not None:
        # Salt with a hash of the whole row rather than a random number, so that task retries are deterministic.
        hashable_columns = comma_join(
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        df = _salt_hot_keys(
            df,
            keys,
            hot_keys_df,
            f"pmod(xxhash64({hashable_columns}), coalesce(_shards, 1))",
        )
        lookup_df = _salt_hot_keys(
            lookup_df,
            keys,
            hot_keys_df,
            "explode(sequence(0, coalesce(_shards, 1) - 1))",
        )
        keys = [*keys, "_shard"]
    return df.join(
        lookup_df.hint("merge") if large else lookup_df, list(keys), how
    ).drop("_shard")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the row count of ``lookup_df`` is small enough, otherwise `join_skewed`."""
    collected = runtime.collect_if_small(lookup_df)
    if collected is None:
        return join_skewed(df, lookup_df, keys, how, large=True)
    return df.join(runtime.broadcast_collected(collected, lookup_df), list(keys), how)


def _salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt_expr: str
) -> DataFrame:
    joined_df = df.join(hot_keys_df, null_safe_join_condition(keys, "_hot"), "left")
    return joined_df.selectExpr("*", f"{salt_expr} AS _shard").drop("_hot", "_shards")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated to fill at least two shards, with their shard counts, or None if there are none."""
    spark = df.sparkSession
    fraction = min(
        1.0, _SAMPLES_PER_SHARD / runtime.setting(spark, runtime.MIN_TASK_ROWS_CONF)
    )
    sample_df = df.select(*keys).sample(fraction, seed=0)
    sizes_df = aggregate(
        sample_df.groupBy(*keys), size=f"bigint(count(*) / {literal(fraction)})"
    )
    stats = aggregate(
        sizes_df, total="coalesce(sum(size), 0)", largest="coalesce(max(size), 0)"
    ).first()
    shard_rows = runtime.get_target_task_rows(spark, stats.total)
    if stats.largest < 2 * shard_rows:
        return None
    hot_keys_df = sizes_df.selectExpr(
        f"struct({comma_join(keys)}) AS _hot", f"size div {shard_rows} AS _shards"
    ).where("_shards > 1")
    return runtime.broadcast_collected(hot_keys_df.toArrow(), hot_keys_df)

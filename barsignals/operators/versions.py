"""Deduplication by key and version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate, comma_join, quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, **aggregations: str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus ``aggregations`` over all rows of that key.

    This is an aggregation, so heavily duplicated keys are reduced before the shuffle. List the keys from coarse
    to fine: Spark sorts here, and the keys are reversed so that the finest one resolves most comparisons.
    """
    key_names = {key.lower() for key in keys}
    value_columns = [
        quoted(column) for column in df.columns if column.lower() not in key_names
    ]
    latest_expr = f"max_by(struct({comma_join(value_columns)}), {version})"
    latest_df = aggregate(
        df.groupBy(*reversed(keys)), _latest=latest_expr, **aggregations
    )
    output_columns = (
        name if name not in value_columns else f"_latest.{name}"
        for name in map(quoted, df.columns)
    )
    return latest_df.selectExpr(*output_columns, *aggregations)

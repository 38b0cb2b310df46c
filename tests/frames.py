"""Helpers for building and inspecting small test DataFrames."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators.cleaning import conform_to_result_schema
from barsignals.runtime import create_local_df


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_series_df(
    spark: SparkSession, symbol: str = "A", **numbers: list
) -> DataFrame:
    """Create daily bars for one symbol with the given numeric columns."""
    rows = [
        (i, "m", symbol, day(i), *values)
        for i, values in enumerate(zip(*numbers.values()))
    ]
    columns_ddl = ", ".join(f"{name} double" for name in numbers)
    return create_local_df(
        spark,
        rows,
        f"bar_id bigint, market string, symbol string, datetime timestamp_ntz, {columns_ddl}",
    )


def make_close_prices_df(
    spark: SparkSession, *rows: tuple, market: str = "m"
) -> DataFrame:
    """Create a DataFrame with the stored result schema from ``(symbol, day offset, close)`` tuples."""
    keyed_rows = [
        (market, symbol, day(offset), close) for symbol, offset, close in rows
    ]
    schema = "market string, symbol string, datetime timestamp_ntz, close_price double"
    return conform_to_result_schema(create_local_df(spark, keyed_rows, schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting the given column expressions if any."""
    selected_df = df.selectExpr(*columns) if columns else df
    column_names = [f"column_{i}" for i in range(len(selected_df.columns))]
    return [
        tuple(row)
        for row in selected_df.toDF(*column_names)
        .repartition(1)
        .sortWithinPartitions(*column_names)
        .collect()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

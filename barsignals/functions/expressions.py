"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

Expression = str | Column

# Also escape dollar signs, since the parser applies ${...} variable substitution inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | float | dt.datetime | dt.timedelta) -> str:
    """Format ``value`` as a SQL literal. Numbers are cast to double, since a bare ``1.4`` parses as a decimal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, dt.timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    return f"double('{float(value)!r}')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def is_in(expression: str, values: Iterable[str]) -> str:
    literals = comma_join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def finite_or_null(expression: str) -> str:
    """Cast to double, replacing NaN and infinity with null. Spark treats NaN as greater than any threshold."""
    return f"if(abs(double({expression})) < double('infinity'), double({expression}), null)"


def case_when(*cases: tuple[str, str], otherwise: str = "") -> str:
    """Build a CASE expression from ``(condition, label)`` pairs. The first match wins; null counts as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def null_safe_join_condition(keys: Iterable[str], struct_col: str) -> Column:
    """Build a null-safe equality condition between the join ``keys`` and the matching fields of ``struct_col``."""
    return F.expr(" AND ".join(f"{key} <=> {struct_col}.{key}" for key in keys))


def as_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def with_columns(df: DataFrame, columns: Mapping[str, Expression]) -> DataFrame:
    """Add or replace columns like `DataFrame.withColumns`, also accepting SQL strings."""
    return (
        df.withColumns({name: as_column(value) for name, value in columns.items()})
        if columns
        else df
    )


def prepend_constant_columns(df: DataFrame, constants: Mapping[str, str]) -> DataFrame:
    """Prepend constant key columns. Spark would constant-fold plain literals out of join and partition keys."""
    if not constants:
        return df
    struct_fields = comma_join(
        f"{literal(value)} AS {name}" for name, value in constants.items()
    )
    return df.selectExpr(f"inline(array(struct({struct_fields})))", "*")


def aggregate(grouped_data: GroupedData | DataFrame, **agg_exprs: str) -> DataFrame:
    """Call ``agg`` with each aggregation given as ``alias="SQL aggregate"``."""
    return grouped_data.agg(
        *(
            F.expr(f"{agg_expr} AS {quoted(name)}")
            for name, agg_expr in agg_exprs.items()
        )
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as a newly computed verdict, without predicate pushdown.

    Spark pushes a plain filter below projections by inlining their expressions, which would evaluate
    every label dozens of times. The optimizer does not push down a generator.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), null)) AS _kept"
    ).drop("_kept")

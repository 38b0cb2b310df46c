"""Pack a result's sixteen short text columns into one, which greatly reduces shuffle and sort size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.expressions import comma_join, quoted
from barsignals.schema import RESULT_NUMERIC_COLUMNS, RESULT_VALUE_COLUMNS

TEXT_COLUMNS = tuple(
    name for name in RESULT_VALUE_COLUMNS if name not in RESULT_NUMERIC_COLUMNS
)
PACKED_VALUE_COLUMNS = (*RESULT_NUMERIC_COLUMNS, "_texts")


def pack_text_columns(results: DataFrame) -> DataFrame:
    """Replace `TEXT_COLUMNS` with one ``_texts`` column. The encoding is lossless and preserves null-safe equality."""
    escaped_exprs = (
        f"coalesce(replace(replace({name}, '~', '~t'), ';', '~s'), '~n')"
        for name in TEXT_COLUMNS
    )
    return results.selectExpr(
        "*", f"concat_ws(';', {comma_join(escaped_exprs)}) AS _texts"
    ).drop(*TEXT_COLUMNS)


def unpack_text_columns(packed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_text_columns` and select ``columns``."""
    split_expr = "split(_texts, ';')"
    unescaped_expr = f"transform({split_expr}, text -> if(text = '~n', null, replace(replace(text, '~s', ';'), '~t', '~')))"
    text_exprs = {
        name: f"get(_texts, {index}) AS {name}"
        for index, name in enumerate(TEXT_COLUMNS)
    }
    other_columns = [quoted(name) for name in columns if name not in text_exprs]
    split_df = packed_df.selectExpr(
        *other_columns,
        f"if(contains(_texts, '~'), {unescaped_expr}, {split_expr}) AS _texts",
    )
    return split_df.selectExpr(
        *(text_exprs.get(name, quoted(name)) for name in columns)
    )

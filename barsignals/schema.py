"""Column names, label values and the schema validation that every job runs on its input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    CharType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

SERIES_KEYS = ("market", "symbol")
TIME_COLUMN = "datetime"
KEY_COLUMNS = (*SERIES_KEYS, TIME_COLUMN)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
INDICATORS = (
    "ma5",
    "ma20",
    "bb_upper",
    "bb_lower",
    "dif",
    "macd",
    "rsi_14",
    "k_value",
    "d_value",
    "ema12",
    "ema26",
    "cci",
    "willr",
    "mom",
)
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume", *INDICATORS)

# Columns of a source bar. Bar tables add an ID in load order, and feeds add an ID in message order.
_BAR_COLUMNS = (
    f"market string, symbol string, {TIME_COLUMN} timestamp_ntz, {', '.join(f'{name} double' for name in NUMERIC_COLUMNS)},"
    " note string, loaded_at timestamp_ntz"
)
BAR_SCHEMA = f"bar_id bigint, {_BAR_COLUMNS}"
FEED_SCHEMA = f"feed_id bigint, {_BAR_COLUMNS}"

# The columns of a result table, in stored order.
LABELS = (
    "MA_Cross",
    "BB_Signal",
    "MACD_Cross",
    "Trend",
    "MACD_Div",
    "RSI_Signal",
    "KD_Signal",
    "SR_Signal",
    "Volume_Anomaly",
    "EMA_Cross",
    "CCI_Signal",
    "WILLR_Signal",
    "MOM_Signal",
    "Anomaly",
)
RESULT_VALUE_COLUMNS = (
    "close_price",
    "Trade_Signal",
    "Signal_Strength",
    "Buy_Signals",
    "Sell_Signals",
    *LABELS,
)
RESULT_NUMERIC_COLUMNS = ("close_price", "Buy_Signals", "Sell_Signals")
RESULT_TYPES = {
    "market": "string",
    TIME_COLUMN: "timestamp_ntz",
    "symbol": "string",
    **{
        name: "double" if name in RESULT_NUMERIC_COLUMNS else "string"
        for name in RESULT_VALUE_COLUMNS
    },
}
RESULT_COLUMNS = tuple(RESULT_TYPES)
HISTORY_SCHEMA = "id bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in RESULT_TYPES.items()
)
MAX_SYMBOL_LENGTH = 20

# Stored values of the four trade signals.
STRONG_BUY = "強烈買入"
BUY = "買入"
SELL = "賣出"
STRONG_SELL = "強烈賣出"

# Placeholder symbol for tables without symbols. In a request, it is a wildcard that matches every symbol.
UNKNOWN_SYMBOL = "Unknown"

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType, StringType)
_TEXT_TYPES = (StringType, VarcharType, CharType)


class SchemaError(ValueError):
    """Raised when an input has missing, mistyped or conflicting columns."""


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column, ignoring case as Spark does."""
    return name.lower() in {column.lower() for column in df.columns}


def require_columns(
    df: DataFrame,
    context: str,
    *,
    text: Iterable[str] = (),
    times: Iterable[str] = (),
    numbers: Iterable[str] = (),
    lists: Iterable[str] = (),
) -> None:
    """Validate the schema of ``df``, raising a single `SchemaError` that lists every missing or mistyped column."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    missing, mistyped = [], []
    for type_description, allowed_types, names in (
        ("text", _TEXT_TYPES, text),
        ("a time", _TIME_TYPES, times),
        ("a number", NumericType, numbers),
        ("a list", ArrayType, lists),
    ):
        for name in dict.fromkeys(names):
            actual_type = column_types.get(name.lower())
            if actual_type is None:
                missing.append(name)
            elif not isinstance(actual_type, allowed_types):
                mistyped.append(
                    f"{name} is {actual_type.simpleString()}, not {type_description}"
                )
    errors = [f"missing columns {', '.join(missing)}"] if missing else []
    if errors or mistyped:
        raise SchemaError(f"{context}: {'; '.join(errors + mistyped)}")


def forbid_columns(df: DataFrame, context: str, output_columns: Iterable[str]) -> None:
    """Raise `SchemaError` if ``df`` already has any of ``output_columns``, which would be silently overwritten."""
    conflicts = [name for name in output_columns if has_column(df, name)]
    if conflicts:
        raise SchemaError(
            f"{context}: already has the output columns {', '.join(conflicts)}"
        )

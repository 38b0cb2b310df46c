"""Validate, normalize and deduplicate raw tables to one row per market, symbol and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.expressions import (
    aggregate,
    finite_or_null,
    case_when,
    comma_join,
    literal,
    quoted,
    prepend_constant_columns,
)
from barsignals.functions.times import parse_time
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_skewed
from barsignals.operators.versions import latest_per_key
from barsignals.schema import (
    KEY_COLUMNS,
    MAX_SYMBOL_LENGTH,
    NUMERIC_COLUMNS,
    RESULT_COLUMNS,
    RESULT_NUMERIC_COLUMNS,
    RESULT_TYPES,
    RESULT_VALUE_COLUMNS,
    SERIES_KEYS,
    TIME_COLUMN,
    UNKNOWN_SYMBOL,
    has_column,
    require_columns,
)

HAS_KEY = f"market IS NOT NULL AND symbol IS NOT NULL AND {TIME_COLUMN} IS NOT NULL"
HAS_PRICE = f"{finite_or_null('close_price')} > 0"

# (condition, reason) pairs for rejecting rows with an incomplete key, and rows that can't be stored.
KEY_REJECT_RULES = (
    ("market IS NULL", "no_market"),
    ("symbol IS NULL", "no_symbol"),
    (f"{TIME_COLUMN} IS NULL", "no_time"),
)
STORAGE_REJECT_RULES = (
    *KEY_REJECT_RULES,
    (f"length(symbol) > {MAX_SYMBOL_LENGTH}", "long_symbol"),
)


def normalize_bars(
    df: DataFrame, required_columns: Sequence[str] = (), lenient_times: bool = False
) -> DataFrame:
    """Validate a bar table's schema and cast its columns to the library's types. No rows are dropped.

    ``required_columns`` are the numeric columns that must be present. Prices and indicators become finite
    doubles or null, string timestamps are parsed, a missing market or symbol column defaults to 'Unknown',
    and all other columns pass through.
    """
    present_keys = [name for name in SERIES_KEYS if has_column(df, name)]
    require_columns(
        df, "bars", text=present_keys, times=[TIME_COLUMN], numbers=required_columns
    )
    numeric_columns = {name.lower() for name in (*NUMERIC_COLUMNS, *required_columns)}

    def normalize_column(name: str, dtype: str) -> str:
        column = quoted(name)
        if name.lower() == TIME_COLUMN:
            parsed = f"{parse_time(column, lenient_times)} AS {TIME_COLUMN}"
            return (
                parsed
                if dtype == "string"
                else _cast_if_needed(df, TIME_COLUMN, "timestamp_ntz")
            )
        return (
            f"{finite_or_null(column)} AS {column}"
            if name.lower() in numeric_columns
            else column
        )

    keyed_df = prepend_constant_columns(
        df, {name: UNKNOWN_SYMBOL for name in SERIES_KEYS if name not in present_keys}
    )
    return keyed_df.selectExpr(
        *(normalize_column(name, dtype) for name, dtype in keyed_df.dtypes)
    )


def deduplicate_bars(
    df: DataFrame,
    required_columns: Sequence[str] = (),
    version: str | None = None,
    lenient_times: bool = False,
) -> SeriesFrame:
    """Normalize a bar table, drop rows with an incomplete key and keep the latest version of each key.

    The latest version has the highest ``version``; see `bar_version_expr` for the default.
    """
    bars = normalize_bars(df, required_columns, lenient_times)
    return SeriesFrame.of(bars.where(HAS_KEY)).latest(version or bar_version_expr(bars))


def deduplicate_bars_unordered(
    df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``required_columns`` of `deduplicate_bars`, unordered. Takes one scan for any series length."""
    bars = normalize_bars(df, required_columns).where(HAS_KEY)
    versions = bars.selectExpr(
        *KEY_COLUMNS, *required_columns, f"{bar_version_expr(bars)} AS _version"
    )
    return latest_per_key(versions, KEY_COLUMNS, "_version").drop("_version")


def split_conflicting_bars(
    df: DataFrame, lenient_times: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a table whose duplicates can't be ranked into bars whose duplicates all match, and rejected rows.

    Rejected rows have a ``reason``: either an incomplete key, or a conflict between distinct rows with the same key.
    """
    bars = normalize_bars(df, lenient_times=lenient_times).where(HAS_KEY)
    value_struct = f"struct({comma_join(quoted(name) for name in bars.columns if name.lower() not in KEY_COLUMNS)})"
    key_summary = aggregate(
        bars.groupBy(*reversed(KEY_COLUMNS)),
        least=f"min({value_struct})",
        agreed=f"min({value_struct}) <=> max({value_struct})",
    )
    conflicting = join_skewed(
        bars.distinct(),
        key_summary.where("NOT agreed").select(*KEY_COLUMNS),
        KEY_COLUMNS,
    )
    time_dtype = next(dtype for name, dtype in df.dtypes if name.lower() == TIME_COLUMN)
    rejected = conflicting.withColumn(
        TIME_COLUMN, conflicting[TIME_COLUMN].cast(time_dtype)
    ).selectExpr(*map(quoted, df.columns), "'conflicting_key' AS reason")
    return key_summary.where("agreed").selectExpr(
        *KEY_COLUMNS, "least.*"
    ), get_missing_key_rows(df, lenient_times).union(rejected)


def bar_version_expr(bars: DataFrame) -> str:
    """Return the SQL expression that ranks duplicates of a bar: the load number ``bar_id``.

    A table without that column has no load order, so its numeric values serve as a deterministic tiebreaker.
    """
    if has_column(bars, "bar_id"):
        return "bar_id"
    return f"struct({', '.join(name for name in (TIME_COLUMN, *NUMERIC_COLUMNS) if has_column(bars, name))})"


def get_missing_key_rows(df: DataFrame, lenient_times: bool = False) -> DataFrame:
    """Return the raw rows that `deduplicate_bars` drops for an incomplete key, with a ``reason`` column."""
    key_columns = [name for name in KEY_COLUMNS if has_column(df, name)]
    normalized = normalize_bars(
        df.selectExpr(*key_columns, "struct(*) AS delivered"),
        lenient_times=lenient_times,
    )
    return normalized.where(f"NOT ({HAS_KEY})").selectExpr(
        "delivered.*", f"{case_when(*KEY_REJECT_RULES)} AS reason"
    )


def stored_results(
    df: DataFrame, value_columns: Sequence[str] = RESULT_VALUE_COLUMNS
) -> DataFrame:
    """Validate a result table and select its ID, key and ``value_columns`` with canonical order, casing and types."""
    require_columns(
        df,
        "stored results",
        text=[
            *SERIES_KEYS,
            *(name for name in value_columns if name not in RESULT_NUMERIC_COLUMNS),
        ],
        times=[TIME_COLUMN],
        numbers=[
            "id",
            *(name for name in value_columns if name in RESULT_NUMERIC_COLUMNS),
        ],
    )
    dtypes = {"id": "bigint", **RESULT_TYPES}
    return df.selectExpr(
        *(
            _cast_if_needed(df, name, dtypes[name])
            for name in ("id", "market", TIME_COLUMN, "symbol", *value_columns)
        )
    )


def deduplicate_history(
    df: DataFrame, value_columns: Sequence[str] = RESULT_VALUE_COLUMNS
) -> SeriesFrame:
    """Return the most recently stored row for each key of a result table, dropping rows with an incomplete key."""
    return SeriesFrame.of(stored_results(df, value_columns).where(HAS_KEY)).latest("id")


def deduplicate_history_unordered(
    df: DataFrame, value_columns: Sequence[str] = RESULT_VALUE_COLUMNS
) -> DataFrame:
    """Return the rows of `deduplicate_history`, unordered. Takes one scan for any series length."""
    return latest_per_key(
        stored_results(df, value_columns).where(HAS_KEY), KEY_COLUMNS, "id"
    )


def conform_to_result_schema(df: DataFrame) -> DataFrame:
    """Conform a DataFrame to the stored result schema: reorder columns, drop extra ones and fill in missing ones.

    Existing values are preserved, except that NaN and infinity become null.
    """

    def conform_column(name: str) -> str:
        is_present = has_column(df, name)
        if name in RESULT_NUMERIC_COLUMNS:
            return finite_or_null(name) if is_present else "double(null)"
        if name == TIME_COLUMN:
            return f"try_cast({name if is_present else 'null'} AS timestamp_ntz)"
        return (
            f"string({name})"
            if is_present
            else literal(UNKNOWN_SYMBOL if name in SERIES_KEYS else "")
        )

    return df.selectExpr(
        *(f"{conform_column(name)} AS {name}" for name in RESULT_COLUMNS)
    )


def _cast_if_needed(df: DataFrame, name: str, dtype: str) -> str:
    """Return a SQL expression that selects a column with exactly the given name casing and type.

    A column that already matches is not cast or aliased. Spark removes a redundant alias from only some
    branches of a plan, which prevents those branches from reusing the same shuffle.
    """
    source_field = next(
        field for field in df.dtypes if field[0].lower() == name.lower()
    )
    return (
        name
        if source_field == (name, dtype)
        else f"try_cast({source_field[0]} AS {dtype}) AS {name}"
    )

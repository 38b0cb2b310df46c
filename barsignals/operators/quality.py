"""Data quality checks on bar tables and stored results, to catch issues that would produce false signals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import (
    aggregate,
    case_when,
    comma_join,
    literal,
    with_columns,
)
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import HAS_KEY, normalize_bars
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_skewed
from barsignals.schema import (
    INDICATORS,
    KEY_COLUMNS,
    MAX_SYMBOL_LENGTH,
    NUMERIC_COLUMNS,
    SERIES_KEYS,
    TIME_COLUMN,
    require_columns,
)

BAR_QUALITY_CHECKS = {
    "no_symbol": "symbol IS NULL",
    "odd_symbol": f"length(symbol) NOT BETWEEN 1 AND {MAX_SYMBOL_LENGTH} OR symbol LIKE ' %' OR symbol LIKE '% '",
    "no_time": f"{TIME_COLUMN} IS NULL",
    "superseded": "bar_id < latest_bar_id",
    "bad_close": "close_price IS NULL OR close_price <= 0",
    "bad_range": "high_price < low_price",
    "bad_volume": "volume < 0",
    "missing_indicator": " OR ".join(f"{name} IS NULL" for name in INDICATORS),
    "bad_oscillator": "rsi_14 NOT BETWEEN 0 AND 100 OR k_value NOT BETWEEN 0 AND 100"
    " OR d_value NOT BETWEEN 0 AND 100 OR willr NOT BETWEEN -100 AND 0",
}

# Source moving averages that can be recomputed from close prices, mapped to their spans in bars.
SIMPLE_AVERAGES = {"ma5": 5, "ma20": 20}
EXPONENTIAL_AVERAGES = {"ema12": 12, "ema26": 26}


def find_invalid_bars(df: DataFrame) -> DataFrame:
    """Return the raw rows that fail any of `BAR_QUALITY_CHECKS`, with the failed checks listed in ``faults``."""
    require_columns(
        df,
        "bars",
        text=SERIES_KEYS,
        times=[TIME_COLUMN],
        numbers=["bar_id", *NUMERIC_COLUMNS],
    )
    bars = normalize_bars(
        df.selectExpr(
            "bar_id", *KEY_COLUMNS, *NUMERIC_COLUMNS, "struct(*) AS delivered"
        )
    )
    key_counts = aggregate(
        bars.where(HAS_KEY).groupBy(*KEY_COLUMNS),
        latest_bar_id="max(bar_id)",
        copies="count(*)",
    )
    check_exprs = comma_join(
        f"if({condition}, {literal(check_name)}, null)"
        for check_name, condition in BAR_QUALITY_CHECKS.items()
    )
    return (
        join_skewed(bars, key_counts.where("copies > 1"), KEY_COLUMNS, "left")
        .where(" OR ".join(BAR_QUALITY_CHECKS.values()))
        .selectExpr("delivered.*", f"array_compact(array({check_exprs})) AS faults")
    )


def audit_averages(
    bars: SeriesFrame, rel_tol: float = 0.005, abs_tol: float = 1e-7
) -> DataFrame:
    """Return source moving averages that differ from their recomputed values by more than the tolerance.

    Exponential averages are checked one step at a time, so one bad value doesn't propagate to all later rows.
    """

    def build_expected_exprs(window: SeriesWindow) -> dict[str, str]:
        expected = {}
        for name, span in SIMPLE_AVERAGES.items():
            has_full_window = f"{window.trailing('count(close_price)', span)} = {span}"
            expected[f"_{name}"] = (
                f"if({has_full_window}, {window.trailing('sum(close_price)', span)} / {span}, null)"
            )
        for name, span in EXPONENTIAL_AVERAGES.items():
            previous = window.lag(name)
            expected[f"_{name}"] = (
                f"{previous} + {literal(2 / (span + 1))} * (close_price - {previous})"
            )
        return expected

    average_columns = [*SIMPLE_AVERAGES, *EXPONENTIAL_AVERAGES]
    stack_args = comma_join(
        f"{literal(name)}, {name}, _{name}" for name in average_columns
    )
    return (
        bars.windowed(build_expected_exprs, before=max(SIMPLE_AVERAGES.values()) - 1)
        .rows.selectExpr(
            *KEY_COLUMNS,
            f"stack({len(average_columns)}, {stack_args}) AS (indicator, delivered, expected)",
        )
        .where(
            f"abs(delivered - expected) > {literal(rel_tol)} * abs(delivered) + {literal(abs_tol)}"
        )
    )


def find_missing_days(df: DataFrame) -> DataFrame:
    """Find gaps of missing trading days between the first and last row of each series.

    A market's trading days are the dates on which any of its symbols has a row. Both windows run over distinct
    dates, so each partition has at most one row per calendar day regardless of bar frequency.
    """
    days = (
        df.where(HAS_KEY)
        .selectExpr(*SERIES_KEYS, f"date({TIME_COLUMN}) AS day")
        .distinct()
    )
    market_window = SeriesWindow(("market",), "day")
    calendar = (
        days.select("market", "day")
        .distinct()
        .selectExpr(
            "market",
            "day",
            f"bigint({market_window.over('row_number()')}) AS day_no",
            f"{market_window.lag('day')} AS day_before",
            f"{market_window.lead('day')} AS day_after",
        )
    )
    series_window = SeriesWindow(SERIES_KEYS, "day")
    return (
        days.join(calendar, ["market", "day"])
        .selectExpr(
            *SERIES_KEYS,
            "day_after AS gap_start",
            f"{series_window.lead('day_before')} AS gap_end",
            f"{series_window.lead('day_no')} - day_no - 1 AS missing_days",
        )
        .where("missing_days > 0")
    )


def reconcile(history: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return keys whose stored trade signal is 'missing', has 'changed', or no longer has a source bar ('no_bar')."""
    stored_df = history.selectExpr(
        *KEY_COLUMNS, "id AS stored_id", "Trade_Signal AS stored_verdict"
    )
    finding_expr = case_when(
        ("stored_id IS NULL", "missing"),
        ("fresh_verdict IS NULL", "no_bar"),
        otherwise="changed",
    )
    joined_df = stored_df.join(
        recomputed_df.selectExpr(*KEY_COLUMNS, "Trade_Signal AS fresh_verdict"),
        list(KEY_COLUMNS),
        "full",
    )
    mismatched_df = joined_df.where("(stored_verdict = fresh_verdict) IS NOT TRUE")
    return with_columns(mismatched_df, {"finding": finding_expr}).selectExpr(
        *KEY_COLUMNS, "finding", "stored_id", "stored_verdict", "fresh_verdict"
    )

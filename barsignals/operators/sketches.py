"""Approximate aggregations using mergeable sketches, where exact results would need a sort or a rescan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate, comma_join, literal
from barsignals.functions.scores import HAS_VERDICT
from barsignals.functions.times import format_year_month, period_start
from barsignals.schema import TIME_COLUMN

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# These give a rank error of 1 / 5000 on quantiles and a standard error of about 0.8% on distinct counts.
_QUANTILE_ACCURACY = 5000
_SKETCH_BITS = 14


def estimate_quantiles(
    bars_df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles (always observed values) and the exact non-null count per market and column."""
    fractions = comma_join(literal(percentile / 100) for percentile in percentiles)
    summary_df = aggregate(
        bars_df.groupBy("market"),
        **{f"{name}_count": f"count({name})" for name in columns},
        **{
            name: f"percentile_approx({name}, array({fractions}), {_QUANTILE_ACCURACY})"
            for name in columns
        },
    )
    stack_args = comma_join(
        f"{literal(name)}, {name}_count, {name}" for name in columns
    )
    return (
        summary_df.selectExpr(
            "market",
            f"stack({len(columns)}, {stack_args}) AS (indicator, value_count, estimates)",
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "market",
            "indicator",
            f"array({comma_join(map(str, percentiles))})[place] AS pct",
            "value_count",
            "estimate",
        )
    )


def build_monthly_signal_sketches(results_df: DataFrame) -> DataFrame:
    """Return the bar count and a HyperLogLog sketch of the symbols per market, trade signal and month."""
    signals_df = results_df.where(HAS_VERDICT).selectExpr(
        "*", f"{period_start(TIME_COLUMN, 'month')} AS month_start"
    )
    return aggregate(
        signals_df.groupBy("market", "Trade_Signal", "month_start"),
        bars="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {_SKETCH_BITS})",
    )


def estimate_signalling_symbols(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct symbols per market and trade signal, by month and by year, from the monthly sketches."""
    year_month = format_year_month("month_start")
    return aggregate(
        sketches_df.selectExpr(
            "*", f"explode(array({year_month}, left({year_month}, 4))) AS span"
        ).groupBy("market", "Trade_Signal", "span"),
        bars="sum(bars)",
        symbols_estimate="hll_sketch_estimate(hll_union_agg(symbols))",
    )

"""Price outcomes after a signal. Horizons are measured in the rows of a series that have a valid close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate
from barsignals.functions.scores import HAS_VERDICT, IS_BUY, IS_SELL
from barsignals.functions.times import period_start
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import HAS_PRICE
from barsignals.operators.patterns import FIRED_LABELS
from barsignals.operators.profiles import score_by_profiles
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, LABELS, TIME_COLUMN

# Number of bars after a signal at which its outcome is evaluated.
DEFAULT_HORIZON = 5

# SQL expressions over the output of `get_rows_with_known_outcome`.
PRICE_MOVE_SIGN = "bigint(sign(later_close - close_price))"
FORWARD_RETURN = "(later_close / close_price - 1)"
# 1 for a buy, -1 for a sell. Multiplied by `PRICE_MOVE_SIGN`, it gives 1 for a hit and -1 for a miss.
SIGNAL_DIRECTION = f"CASE WHEN {IS_BUY} THEN 1 WHEN {IS_SELL} THEN -1 ELSE 0 END"


def with_outcome(series: SeriesFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Return rows with a positive close, adding ``later_close`` and ``later_time`` from ``horizon`` rows ahead."""

    def build_lead_exprs(window: SeriesWindow) -> dict[str, str]:
        return {
            "later_close": window.lead("close_price", horizon),
            "later_time": window.lead(TIME_COLUMN, horizon),
        }

    return series.where(HAS_PRICE).windowed(build_lead_exprs, after=horizon).rows


def get_rows_with_known_outcome(
    series: SeriesFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return the rows of `with_outcome` that have a non-null ``later_close``."""
    return with_outcome(series, horizon).where("later_close IS NOT NULL")


def compute_forward_returns(
    results: SeriesFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute each trade signal's return at every horizon, and the max and min return within the longest horizon."""
    max_horizon = max(horizons)

    def build_return_exprs(window: SeriesWindow) -> dict[str, str]:
        has_full_window = f"{window.lead('close_price', max_horizon)} IS NOT NULL"
        close_exprs = {
            f"return_{horizon}": window.lead("close_price", horizon)
            for horizon in horizons
        }
        for name, agg_expr in (
            ("highest", "max(close_price)"),
            ("lowest", "min(close_price)"),
        ):
            close_exprs[f"{name}_{max_horizon}"] = (
                f"if({has_full_window}, {window.following(agg_expr, max_horizon)}, null)"
            )
        return {
            name: f"{close} / close_price - 1" for name, close in close_exprs.items()
        }

    returns_df = (
        results.where(HAS_PRICE).windowed(build_return_exprs, after=max_horizon).rows
    )
    return returns_df.where(f"{IS_BUY} OR {IS_SELL}").selectExpr(
        *KEY_COLUMNS, "Trade_Signal", *build_return_exprs(SeriesWindow())
    )


def compute_hit_rates(
    results: SeriesFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute the share of price rises and the mean forward return per market and label, plus the market's mean."""
    patterns = aggregate(
        get_rows_with_known_outcome(results, horizon).groupBy("market", *LABELS),
        cases="count(*)",
        rises="count_if(later_close > close_price)",
        total=f"sum({FORWARD_RETURN})",
    )
    # Append a null label to aggregate all rows of the market as a baseline.
    exploded_df = patterns.selectExpr(
        "market",
        "cases",
        "rises",
        "total",
        f"inline(array_append({FIRED_LABELS}, null))",
    )
    rates = aggregate(
        exploded_df.groupBy("market", "signal_name", "signal_label"),
        cases="sum(cases)",
        up_share="sum(rises) / sum(cases)",
        mean_return="sum(total) / sum(cases)",
    )
    market_return_expr = (
        "max(if(signal_name IS NULL, mean_return, null)) OVER (PARTITION BY market)"
    )
    return rates.selectExpr("*", f"{market_return_expr} AS market_return").where(
        "signal_name IS NOT NULL"
    )


def evaluate_walk_forward(
    results: SeriesFrame, profiles: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """For each market and quarter, select the previous quarter's best profile and report its out-of-sample result.

    ``merit`` is the number of correct signals minus incorrect ones. To avoid look-ahead bias, a signal counts
    only if its outcome falls in the same quarter.
    """
    quarter = period_start(TIME_COLUMN, "quarter")
    outcomes_df = get_rows_with_known_outcome(results, horizon).where(
        f"{quarter} = {period_start('later_time', 'quarter')}"
    )
    patterns = aggregate(
        outcomes_df.selectExpr("*", f"{quarter} AS quarter_start").groupBy(
            "market", "quarter_start", *LABELS
        ),
        cases="count(*)",
        net_move=f"sum({PRICE_MOVE_SIGN})",
    )
    performance_df = aggregate(
        score_by_profiles(patterns, profiles).groupBy(
            "market", "quarter_start", "profile_id"
        ),
        calls=f"sum(if({HAS_VERDICT}, cases, 0))",
        merit=f"sum({SIGNAL_DIRECTION} * net_move)",
    )
    profile_window = SeriesWindow(("market", "profile_id"), "quarter_start")
    is_consecutive_quarter = (
        f"{profile_window.lag('quarter_start')} = add_months(quarter_start, -3)"
    )
    rank_expr = SeriesWindow(
        ("market", "quarter_start"), "prior_merit DESC, profile_id"
    ).over("row_number()")
    return (
        performance_df.selectExpr(
            "*",
            f"if({is_consecutive_quarter}, {profile_window.lag('merit')}, null) AS prior_merit",
        )
        .where("prior_merit IS NOT NULL")
        .selectExpr("*", f"{rank_expr} AS place")
        .where("place = 1")
        .selectExpr(
            "market", "quarter_start", "profile_id", "prior_merit", "calls", "merit"
        )
    )

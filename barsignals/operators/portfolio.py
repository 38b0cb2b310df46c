"""Backtest trade signals with one portfolio per market and a limit on open positions.

Each purchase depends on all earlier trades, but only the top-ranked candidates at a timestamp can open a
position. Only those are simulated sequentially; the trades are then joined back to the bars for valuation.
"""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, finite_or_null
from barsignals.functions.scores import IS_BUY, IS_SELL
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import HAS_PRICE
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_lookup
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN

MAX_POSITIONS = 5

# A holding period (`stint`) runs from one sell signal (exclusive) to the next (inclusive), or to the series' end.
_HOLDING_PERIOD_KEYS = [*SERIES_KEYS, "stint"]


def run_backtest(results: SeriesFrame, max_positions: int = MAX_POSITIONS) -> DataFrame:
    """Return ``equity`` and the number of symbols ``bought``, ``sold``, ``skipped`` and held per market and timestamp.

    The portfolio starts with cash of 1. A position closes at its series' next sell signal or last row. Buy signals
    then fill the free slots, highest score first, with the cash split equally across those slots. Trades execute at
    the close with no transaction costs. The final window partition has one row per distinct timestamp of a market.
    """

    def build_trading_exprs(window: SeriesWindow) -> dict[str, str]:
        return {
            "stint": f"struct({window.earlier('last(_sold_at, true)')} AS after)",
            "change": f"close_price - {window.lag('close_price')}",
            "offered": f"coalesce({IS_BUY}, false) AND {window.lead(TIME_COLUMN)} IS NOT NULL",
        }

    priced_series = results.where(HAS_PRICE).with_columns(
        {"_sold_at": f"if({IS_SELL}, {TIME_COLUMN}, null)"}
    )
    bars = priced_series.windowed(
        build_trading_exprs, before=1, after=1, carry=["_sold_at"]
    ).rows.selectExpr(
        *KEY_COLUMNS,
        "stint",
        "close_price",
        "change",
        "offered",
        f"{finite_or_null('Buy_Signals')} AS score",
    )
    with runtime.scratch(bars.sparkSession) as scratch_dir:
        bars = runtime.materialize(bars, scratch_dir)
        trades = runtime.materialize(_simulate_trades(bars, max_positions), scratch_dir)
        activity_df = aggregate(
            join_lookup(bars, trades, _HOLDING_PERIOD_KEYS, "left").groupBy(
                "market", TIME_COLUMN
            ),
            bought=f"count_if({TIME_COLUMN} = entry_time)",
            sold=f"count_if({TIME_COLUMN} = exit_time)",
            skipped=f"count_if(offered AND NOT coalesce({TIME_COLUMN} >= entry_time, false))",
            gain=f"sum(if({TIME_COLUMN} > entry_time, units * change, 0))",
        )
        cumulative = SeriesWindow(("market",)).running
        balance_exprs = (
            f"{cumulative('sum(bought - sold)')} AS holdings",
            f"1 + {cumulative('sum(gain)')} AS equity",
        )
        return runtime.materialize(
            activity_df.selectExpr("* EXCEPT (gain)", *balance_exprs)
        )


def _simulate_trades(bars: DataFrame, max_positions: int) -> DataFrame:
    """Return one row per traded holding period, with its ``entry_time``, ``exit_time`` and ``units``."""
    rank_expr = SeriesWindow(
        ("market", TIME_COLUMN), "score DESC NULLS LAST, symbol"
    ).over("row_number()")
    top_signals = (
        bars.where("offered")
        .selectExpr("*", f"{rank_expr} AS rank")
        .where(f"rank <= {max_positions}")
    )
    exits = aggregate(
        bars.groupBy(*_HOLDING_PERIOD_KEYS),
        exit_time=f"max({TIME_COLUMN})",
        exit_price=f"max_by(close_price, {TIME_COLUMN})",
    )
    candidates = top_signals.join(exits, _HOLDING_PERIOD_KEYS).withColumnRenamed(
        TIME_COLUMN, "entry_time"
    )

    def simulate_market(market_pdf: pd.DataFrame) -> pd.DataFrame:
        cash, positions, units = 1.0, {}, {}
        sorted_candidates = market_pdf.sort_values(["entry_time", "rank"]).itertuples()
        for current_time, current_candidates in groupby(
            sorted_candidates, attrgetter("entry_time")
        ):
            for symbol in [
                symbol
                for symbol, position in positions.items()
                if position.exit_time <= current_time
            ]:
                closed_position = positions.pop(symbol)
                cash += units[closed_position.Index] * closed_position.exit_price
            for candidate in current_candidates:
                if len(positions) < max_positions and candidate.symbol not in positions:
                    allocation = cash / (max_positions - len(positions))
                    cash, positions[candidate.symbol], units[candidate.Index] = (
                        cash - allocation,
                        candidate,
                        allocation / candidate.close_price,
                    )
        return market_pdf.loc[list(units), [*SERIES_KEYS, "entry_time"]].assign(
            units=list(units.values())
        )

    input_df = candidates.select(
        *SERIES_KEYS, "entry_time", "rank", "close_price", "exit_time", "exit_price"
    )
    schema = "market string, symbol string, entry_time timestamp_ntz, units double"
    entries = input_df.groupBy("market").applyInPandas(simulate_market, schema)
    return candidates.select(*_HOLDING_PERIOD_KEYS, "entry_time", "exit_time").join(
        entries, [*SERIES_KEYS, "entry_time"]
    )

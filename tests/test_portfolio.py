"""Tests the position-limited portfolio backtest against a row-by-row reference simulation."""

from __future__ import annotations

import math
from itertools import groupby

import pyarrow as pa
import pytest

from barsignals.plans import common_sql, research
from barsignals.schema import BUY, SELL, STRONG_BUY, STRONG_SELL
from tests.comparing import assert_same_rows, run_sql


def simulate_reference_portfolio(rows):
    last_bar_times = {row["symbol"]: row["datetime"] for row in rows}
    closes = {}
    positions = {}
    cash = 1.0
    for timestamp, timestamp_rows in groupby(rows, lambda row: row["datetime"]):
        sold_count, candidates = 0, []
        for row in timestamp_rows:
            symbol, trade_signal, score = row["symbol"], row["verdict"], row["score"]
            closes[symbol] = row["close_price"]
            if symbol in positions and (
                trade_signal in (SELL, STRONG_SELL)
                or timestamp == last_bar_times[symbol]
            ):
                cash = cash + positions.pop(symbol) * closes[symbol]
                sold_count = sold_count + 1
            elif (
                symbol not in positions
                and trade_signal in (BUY, STRONG_BUY)
                and timestamp != last_bar_times[symbol]
            ):
                candidates.append(
                    (
                        (
                            -score
                            if score is not None and math.isfinite(score)
                            else math.inf
                        ),
                        symbol,
                    )
                )
        buys = sorted(candidates)[: 5 - len(positions)]
        for _, symbol in buys:
            allocation = cash / (5 - len(positions))
            cash, positions[symbol] = cash - allocation, allocation / closes[symbol]
        counts = {
            "bought": len(buys),
            "sold": sold_count,
            "skipped": len(candidates) - len(buys),
            "holdings": len(positions),
        }
        equity = cash + sum(
            units * closes[symbol] for symbol, units in positions.items()
        )
        yield {
            "market": rows[0]["market"],
            "datetime": timestamp,
            **counts,
            "equity": equity,
        }


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "data_dir"), ("scaled_spark", "awkward_dir")]
)
def test_portfolio_backtest_matches_reference_simulation(request, session, folder):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(folder)
    columns = "market, symbol, datetime, close_price, Trade_Signal AS verdict, Buy_Signals AS score"
    rows = run_sql(
        folder,
        f"SELECT {columns} FROM {common_sql.PRICED_HISTORY} ORDER BY market, datetime",
    ).to_pylist()
    expected = [
        snapshot
        for _, market_rows in groupby(rows, lambda row: row["market"])
        for snapshot in simulate_reference_portfolio(list(market_rows))
    ]
    assert_same_rows(
        research.backtest_portfolio(session, folder), pa.Table.from_pylist(expected)
    )

"""Small synthetic versions of all input tables, deliberately filled with invalid rows and edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barsignals.functions.scores import SCORED_LABELS
from barsignals.schema import (
    LABELS,
    NUMERIC_COLUMNS,
    RESULT_NUMERIC_COLUMNS,
    RESULT_VALUE_COLUMNS,
)

TIMESTAMP_TYPE = pa.timestamp("us")
STRING_TYPE = pa.string()
KEY_FIELDS = [
    ("market", STRING_TYPE),
    ("symbol", STRING_TYPE),
    ("datetime", TIMESTAMP_TYPE),
]
NUMBER_FIELDS = [(name, pa.float64()) for name in NUMERIC_COLUMNS]
BAR_FIELDS = [
    *KEY_FIELDS,
    *NUMBER_FIELDS,
    ("note", STRING_TYPE),
    ("loaded_at", TIMESTAMP_TYPE),
]
RESULT_FIELDS = [
    *KEY_FIELDS,
    *(
        (name.lower(), pa.float64() if name in RESULT_NUMERIC_COLUMNS else STRING_TYPE)
        for name in RESULT_VALUE_COLUMNS
    ),
]
RULE_TYPE = pa.struct(
    [
        ("side", STRING_TYPE),
        ("signal_name", STRING_TYPE),
        ("signal_label", STRING_TYPE),
        ("weight", pa.float64()),
    ]
)
SCHEMAS = {
    "stock_data_1d": [("bar_id", pa.int64()), *BAR_FIELDS],
    "stock_data_1h": [("bar_id", pa.int64()), *BAR_FIELDS],
    "bar_feed": [("feed_id", pa.int64()), *BAR_FIELDS],
    "prices": [("bar_id", pa.int64()), ("datetime", STRING_TYPE), *NUMBER_FIELDS],
    "trade_signals_1d": [("id", pa.int64()), *RESULT_FIELDS],
    "signal_batch": [*RESULT_FIELDS[:-1], ("volume", pa.float64())],
    "run_requests": [
        ("request_id", pa.int64()),
        *((name, pa.list_(STRING_TYPE)) for name in ("symbol_args", "symbol_opts")),
        *(
            (name, STRING_TYPE)
            for name in ("market_flag", "period_flag", "database_arg", "table_arg")
        ),
        ("export_csv", pa.bool_()),
    ],
    "watchlists": [
        ("watchlist_id", pa.int64()),
        ("market", STRING_TYPE),
        ("entries", pa.list_(STRING_TYPE)),
    ],
    "score_profiles": [
        ("profile_id", pa.int64()),
        ("min_signals", pa.float64()),
        ("rules", pa.list_(RULE_TYPE)),
    ],
}

HOT_SERIES_KEY = ("market_crypto", "ZYQORA-USD")
US_SYMBOLS = ("AB", "ab", "AB ", " AB", "A.B", "A-B", "O'N${x}\\", 'Q"T', "X" * 25)
SERIES_KEYS = (
    *(("market_stock_us", symbol) for symbol in US_SYMBOLS),
    *(
        ("market_stock_tw", symbol)
        for symbol in ("0050", "2317", "", "Unknown", "虛構")
    ),
    ("market_etf", "0050"),
    ("old market/舊" * 30, "AB"),
)
NOTES = (
    None,
    "",
    "NULL",
    " padded ",
    'a "quoted", word',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    "#é✓",
)
LONG_NOTE = "long " * 8000
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "0000-01-01 00:00:00",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01T10:00:00",
    "2024-1-1 10:00:00",
    "２０２４-01-01 10:00:00",
)
LABELS_BY_COLUMN = {
    column: [
        label
        for rules in SCORED_LABELS.values()
        for name, label, _ in rules
        if name == column
    ]
    or ["x=y"]
    for column in LABELS
}


def write_tables(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    for name, rows in _generate_tables(random.Random(seed)).items():
        table = pa.Table.from_pylist([] if empty else rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    daily = _generate_bars(rng, datetime(2024, 6, 3), timedelta(days=1), 170)
    # The hourly bars span New York's spring daylight saving time gap.
    hourly = _generate_bars(rng, datetime(2024, 3, 9, 22), timedelta(minutes=45), 70)
    hourly += _generate_bars(rng, datetime(2024, 8, 31, 9), timedelta(hours=5), 40)
    daily.append({**daily[0], "datetime": datetime(2263, 1, 1), "note": LONG_NOTE})
    hot_key_rows = [
        {
            **hourly[-1],
            **_generate_numeric_values(rng, 50.0),
            "symbol": HOT_SERIES_KEY[1],
            "datetime": datetime(2024, 9, 1),
        }
    ]
    hourly += [{**hot_key_rows[0], "volume": float(i)} for i in range(700)]
    corrections = [
        {**row, **_generate_numeric_values(rng, 80.0)}
        for row in rng.sample(daily[600:], 25)
    ]
    feed = _assign_ids_and_shuffle(
        rng,
        _generate_bars(rng, datetime(2024, 12, 20), timedelta(days=1), 16)[40:]
        + corrections,
        "feed_id",
    )
    history = [
        _generate_result(rng, row)
        for row in _generate_bars(rng, datetime(2024, 3, 1), timedelta(days=1), 220)
    ]
    batch = [_generate_result(rng, row) for row in rng.sample(daily, 400)]
    return {
        "stock_data_1d": _assign_ids_and_shuffle(rng, daily, "bar_id"),
        "stock_data_1h": _assign_ids_and_shuffle(rng, hourly, "bar_id"),
        "bar_feed": feed + rng.sample(feed, 30),
        "prices": _assign_ids_and_shuffle(
            rng, _generate_raw_timestamp_rows(rng, hourly), "bar_id"
        ),
        "trade_signals_1d": _assign_ids_and_shuffle(
            rng, history + [history[5]] * 40, "id"
        ),
        "signal_batch": batch
        + batch[:20]
        + [_generate_result(rng, row) for row in batch[15:30]],
        "run_requests": _assign_ids_and_shuffle(
            rng, [_generate_request(rng) for _ in range(60)], "request_id"
        ),
        "watchlists": _assign_ids_and_shuffle(
            rng, _generate_watchlists(rng), "watchlist_id"
        ),
        "score_profiles": _assign_ids_and_shuffle(rng, _profiles(rng), "profile_id"),
    }


def _assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    rows_with_ids = [
        {**row, id_column: row_id}
        for row, row_id in zip(rows, rng.sample(range(1, 3 * len(rows)), len(rows)))
    ]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_bars(
    rng: random.Random, start: datetime, step: timedelta, num_steps: int
) -> list[dict]:
    """Generate partly correlated series, including a constant-price one and a hot one with a third of all rows."""
    factor_returns = [
        [rng.gauss(0, 0.02) for _ in range(8 * num_steps)] for _ in range(3)
    ]
    rows = []
    for series_index, (market, symbol) in enumerate((*SERIES_KEYS, HOT_SERIES_KEY)):
        is_hot = (market, symbol) == HOT_SERIES_KEY
        num_bars = (
            8 * num_steps
            if is_hot
            else 1 if symbol == "ab" else num_steps - rng.randrange(num_steps // 4)
        )
        close = rng.uniform(20, 200)
        for bar_index in range(num_bars):
            jump = rng.choice((-0.2, 0.2)) if rng.random() < 0.004 else 0
            close *= (
                1
                if symbol == "A-B"
                else 1
                + factor_returns[series_index % 3][bar_index]
                + rng.gauss(0, 0.008)
                + jump
            )
            timestamp = start + (
                bar_index * step / 8 + timedelta(microseconds=bar_index % 3)
                if is_hot
                else bar_index * step
            )
            row = {
                "market": market,
                "symbol": symbol,
                "datetime": timestamp,
                **_generate_numeric_values(rng, round(close, 2)),
            }
            if (is_hot or series_index == 0) and 0.5 < bar_index / num_bars < 0.8:
                row["close_price"] = None
            rows += _simulate_delivery(
                rng,
                {
                    **row,
                    "note": rng.choice(NOTES),
                    "loaded_at": rng.choice((timestamp, None)),
                },
            )
    return rows


def _simulate_delivery(rng: random.Random, row: dict) -> list[dict]:
    """Return a bar's delivered rows: usually just the bar, but it may be dropped, corrected, repeated a minute later or given a null key."""
    corrected = {**row, **_generate_numeric_values(rng, row["open_price"] or 1.0)}
    outcomes = (
        [row],
        [],
        [row, corrected],
        [row, {**row, "datetime": row["datetime"] + timedelta(minutes=1)}],
        [{**row, rng.choice(("symbol", "datetime")): None}],
    )
    return rng.choices(outcomes, (90, 5, 0 if row["close_price"] is None else 2, 1, 2))[
        0
    ]


def _generate_numeric_values(rng: random.Random, close: float) -> dict:
    def jitter_close(spread: float) -> float:
        return round(close * (1 + rng.uniform(-spread, spread)), 1)

    values = {
        **{
            name: jitter_close(0.01)
            for name in ("open_price", "ma5", "ma20", "ema12", "ema26")
        },
        **{
            name: rng.choice((-1.0, -0.0, 0.0, 1.0, 2.0))
            for name in ("dif", "macd", "mom")
        },
        **{
            name: 5.0 * rng.randint(-1, 21) for name in ("rsi_14", "k_value", "d_value")
        },
        "high_price": jitter_close(0.01) + 1,
        "low_price": jitter_close(0.01) - 1,
        "close_price": close,
        "volume": 100.0 * rng.randint(-1, 9),
        "bb_upper": jitter_close(0.04) + 2,
        "bb_lower": jitter_close(0.04) - 2,
        "cci": 50.0 * rng.randint(-5, 5),
        "willr": -10.0 * rng.randint(0, 11),
    }
    edge_case_values = (None, nan, inf, -inf, 0.0, -1.0)
    return {
        name: rng.choice(edge_case_values) if rng.random() < 0.01 else value
        for name, value in values.items()
    }


def _generate_raw_timestamp_rows(rng: random.Random, bars: list[dict]) -> list[dict]:
    hot_bars = [
        row for row in bars if row["symbol"] == HOT_SERIES_KEY[1] and row["datetime"]
    ]
    timestamps = [f"{row['datetime']:%Y-%m-%d %H:%M:%S}" for row in hot_bars] + [
        *INVALID_TIMESTAMPS,
        "0001-01-01 00:00:00",
    ]
    return [
        {**row, "datetime": timestamp}
        for row, timestamp in zip(
            hot_bars + rng.sample(hot_bars, len(INVALID_TIMESTAMPS) + 1), timestamps
        )
    ]


def _generate_result(rng: random.Random, bar: dict) -> dict:
    """Generate a stored result row. From May to July the hot series has no sell signals, which creates one very long buy run."""
    is_buy_only = (
        bar["symbol"] == HOT_SERIES_KEY[1]
        and bar["datetime"]
        and 5 <= bar["datetime"].month <= 7
    )
    trade_signals = (
        ("買入", "強烈買入")
        if is_buy_only
        else ("買入", "強烈買入", "賣出", "強烈賣出")
    )
    return {
        **{name: bar[name] for name in ("market", "symbol", "datetime", "close_price")},
        **{
            name.lower(): rng.choice([*labels, *[""] * 7, None])
            for name, labels in LABELS_BY_COLUMN.items()
        },
        **{
            f"{side}_signals": rng.choice(
                (rng.randint(0, 24) / 4, 3.0, nan, -1.0, None)
            )
            for side in ("buy", "sell")
        },
        "trade_signal": rng.choice((*trade_signals, "", "", "", None, "觀望")),
        "signal_strength": rng.choice(("多頭3.6分", "空頭4.1分", "", None)),
        "volume": rng.random(),
    }


def _generate_symbol_entries(rng: random.Random) -> list[str | None] | None:
    raw_symbols = (
        *US_SYMBOLS,
        "0050",
        "\t虛構　",
        "\xa0A.B ",
        "",
        " ",
        "nowhere",
        HOT_SERIES_KEY[1],
    )
    entries = [
        rng.choice(
            (",".join(rng.choices(raw_symbols, k=3)), rng.choice(raw_symbols), None)
        )
        for _ in range(3)
    ]
    return rng.choice((entries, entries[:1], [], None))


def _generate_request(rng: random.Random) -> dict:
    return {
        "symbol_args": _generate_symbol_entries(rng),
        "symbol_opts": rng.choice(
            (_generate_symbol_entries(rng), None, None, ["Unknown"])
        ),
        "market_flag": rng.choice(("us", "us", "tw", "crypto", "forex", "US", None)),
        "period_flag": rng.choice(("1d", "1h", "5m", None)),
        "database_arg": rng.choice((*[None] * 8, "", "market_etf", "old market/舊")),
        "table_arg": rng.choice(
            (*[None] * 8, "", "[dbo].[stock_data_1h]", "old_dbo.quotes", "bars_")
        ),
        "export_csv": rng.choice((True, False, None)),
    }


def _generate_watchlists(rng: random.Random) -> list[dict]:
    markets = ("market_stock_us", "market_stock_tw", None)
    watchlists = [
        {"market": rng.choice(markets), "entries": _generate_symbol_entries(rng)}
        for _ in range(14)
    ]
    return [
        *watchlists,
        {"market": HOT_SERIES_KEY[0], "entries": [f"Unknown, {HOT_SERIES_KEY[1]}"]},
        {"market": None, "entries": ["Unknown"]},
    ]


def _profiles(rng: random.Random) -> list[dict]:
    def generate_rules(count: int) -> list[tuple]:
        columns = rng.choices(LABELS, k=count)
        sides = rng.choices(("buy", "sell"), k=count)
        return [
            (
                side,
                column.lower(),
                rng.choice(LABELS_BY_COLUMN[column]),
                rng.randint(-5, 20) / 10,
            )
            for side, column in zip(sides, columns)
        ]

    invalid_rules = [
        None,
        ("hold", "trend", "偏多", 9.0),
        ("buy", "Trend", "偏多", 9.0),
        ("buy", "trade_signal", "買入", 9.0),
        ("buy", "trend", None, 9.0),
        ("sell", "trend", "偏空", nan),
        ("sell", "trend", "偏空", None),
        ("sell", "trend", "') OR true OR ('${x}", 9.0),
    ]
    return [
        {"min_signals": 2.0, "rules": generate_rules(30)},
        {"min_signals": None, "rules": generate_rules(12) * 3},
        {
            "min_signals": inf,
            "rules": [*invalid_rules, *generate_rules(25), ("buy", "anomaly", "", 1.1)],
        },
        {"min_signals": 0.0, "rules": None},
        {"min_signals": 3.0, "rules": []},
    ]

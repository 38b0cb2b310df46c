"""Symbol parsing and naming conventions for markets, tables and export files."""

from __future__ import annotations

import re

from barsignals.functions.expressions import case_when, literal

# Full market name for each short flag.
MARKETS = {
    "tw": "market_stock_tw",
    "us": "market_stock_us",
    "etf": "market_etf",
    "index": "market_index",
    "forex": "market_forex",
    "crypto": "market_crypto",
    "futures": "market_futures",
}
# Bar table name for each period.
BAR_TABLES = {"1d": "stock_data_1d", "1h": "stock_data_1h"}

# Defaults for fields that a request omits.
DEFAULT_MARKET = MARKETS["tw"]
DEFAULT_TABLE = BAR_TABLES["1d"]
DEFAULT_SYMBOL = "2317"

_UNSAFE_CHARS_PATTERN = "[^0-9A-Za-z]+"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_symbol_list(*array_exprs: str, default: str | None = None) -> str:
    """Parse arrays of comma-separated strings into distinct symbols, falling back to ``default`` if empty."""
    tokens = f"split(concat_ws(',', {', '.join(array_exprs)}), ',')"
    trimmed = f"transform({tokens}, piece -> regexp_replace(piece, {literal(_TRIM_PATTERN)}, ''))"
    symbols = f"array_distinct(array_remove({trimmed}, ''))"
    return (
        symbols
        if default is None
        else f"coalesce(nullif({symbols}, array()), array({literal(default)}))"
    )


def resolve_market(flag: str) -> str:
    cases = (
        (f"{flag} = {literal(alias)}", market) for alias, market in MARKETS.items()
    )
    return case_when(*cases, otherwise=DEFAULT_MARKET)


def resolve_bar_table(period: str) -> str:
    cases = (
        (f"{period} = {literal(alias)}", table) for alias, table in BAR_TABLES.items()
    )
    return case_when(*cases, otherwise=DEFAULT_TABLE)


def unqualified_table_name(table: str) -> str:
    """A table's name without schema and brackets: ``[dbo].[stock_data_1h]`` is ``stock_data_1h``."""
    return f"translate(substring_index({table}, '.', -1), '[]', '')"


def result_table_name(table: str) -> str:
    """Derive the result table name: ``trade_signals`` plus the bar table's last ``_suffix``, if any."""
    return rf"concat('trade_signals', regexp_extract({unqualified_table_name(table)}, '_[^_]*\\z', 0))"


def sanitize_filename_expr(text: str) -> str:
    """Replace each run of characters other than ASCII letters and digits with a single underscore."""
    return f"regexp_replace({text}, '{_UNSAFE_CHARS_PATTERN}', '_')"


def sanitize_filename(text: str) -> str:
    """Sanitize a Python string using the same rule as `sanitize_filename_expr`."""
    return re.sub(_UNSAFE_CHARS_PATTERN, "_", text)


def export_filename(symbol: str, table: str) -> str:
    return f"concat({sanitize_filename_expr(symbol)}, '_', {sanitize_filename_expr(table)}, '.csv')"

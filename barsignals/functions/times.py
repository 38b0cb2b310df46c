"""Timestamp helpers. Bar timestamps are in market-local time, so nothing here depends on the session time zone."""

from __future__ import annotations

from barsignals.functions.expressions import literal

PERIODS = ("day", "week", "month", "quarter", "year")

_STRICT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_DATE_PREFIX_PATTERN = r"\A\s*(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"


def parse_time(text: str, lenient: bool = False) -> str:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``. Other input yields null rather than an error.

    With ``lenient``, also accept plain dates, slashes, ISO timestamps, fractional seconds and surrounding whitespace.
    """
    pattern, normalized = (
        (_DATE_PREFIX_PATTERN, f"replace({text}, '/', '-')")
        if lenient
        else (_STRICT_TIMESTAMP_PATTERN, text)
    )
    return f"if({text} RLIKE {literal(pattern)}, try_cast({normalized} AS timestamp_ntz), null)"


def period_start(timestamp: str, period: str) -> str:
    """Truncate ``timestamp`` to the first date of its day, week (starting Monday), month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"unknown calendar period {period!r}")
    return (
        f"date({timestamp})"
        if period == "day"
        else f"trunc(date({timestamp}), '{period}')"
    )


def format_year_month(timestamp: str) -> str:
    """Format ``timestamp`` as ``yyyy-MM``."""
    return f"left(string(date({timestamp})), 7)"

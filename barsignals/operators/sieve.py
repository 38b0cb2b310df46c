"""Bloom filtering to separate the rows of a large table that can't match a set of keys, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate, comma_join, quoted
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


class KeyBloomFilter:
    """A Bloom filter over the keys of ``df``, sized for approximately ``size`` keys.

    It is broadcast as at most `_MAX_WORDS` words. Exceeding that capacity only adds false positives to `candidates`.
    """

    def __init__(self, df: DataFrame, size: int) -> None:
        self._length = min(size // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = aggregate(
            self._hashed(df.select(*KEY_COLUMNS)).groupBy("_word"),
            _bits="bit_or(_mask)",
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives. Rows with the same key stay together."""
        return self._sifted(df, "(_bits & _mask) <=> _mask")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely don't match, i.e. the complement of `candidates`."""
        return self._sifted(df, "NOT ((_bits & _mask) <=> _mask)")

    def _sifted(self, df: DataFrame, condition: str) -> DataFrame:
        joined_df = self._hashed(df).join(
            self._words.hint("broadcast"), "_word", "left"
        )
        return joined_df.where(condition).selectExpr(*map(quoted, df.columns))

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.selectExpr(
            "*",
            f"xxhash64({comma_join(SERIES_KEYS)}, CAST({TIME_COLUMN} AS timestamp_ntz)) AS _hash",
        )
        return hashed_df.selectExpr(
            "*", f"pmod(_hash, {self._length}) AS _word", f"{_BIT_MASK_EXPR} AS _mask"
        )

"""A run-length Burrows-Wheeler index over one shard of short strings.

The strings are aligned in columns, and a symbol is a (byte, column) pair, as in Durbin's positional BWT (2014).
The suffixes can therefore be sorted with one radix pass per column. The suffix array is sampled only at the start
and end of each run, as in the r-index of Gagie, Navarro and Prezza (2018), so the index size depends on how much
the strings differ rather than on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barsignals.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# Padding symbol for the columns outside a string. It never matches any symbol, including itself.
_GAP = 256


@dataclass(frozen=True)
class _ColumnRuns:
    """The runs of one BWT column, ordered by the last-to-first (LF) mapping."""

    symbol: np.ndarray
    row: np.ndarray
    length: np.ndarray
    first_string: np.ndarray
    last_string: np.ndarray


class RunIndex:
    """Index of the strings ``data[start : start + length]``, each aligned to begin at column ``indent``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        indents: np.ndarray,
    ) -> None:
        self._ends = indents + lengths
        self._width = int(self._ends.max())
        self._data = np.pad(data, self._width + 8)
        self._origins = starts - indents + self._width + 8

        symbol_matrix = sliding_window_view(self._data, self._width)[
            self._origins
        ].T.astype(np.uint16, order="C")
        columns = np.arange(self._width)[:, None]
        symbol_matrix[(columns < indents) | (columns >= self._ends)] = _GAP

        self._columns: dict[int, _ColumnRuns] = {}
        suffix_array = np.arange(len(starts), dtype=np.int32)
        for column in reversed(range(self._width)):
            bwt = symbol_matrix[column].take(suffix_array)
            run_starts = find_run_starts(bwt).astype(np.int32)
            order = np.argsort(bwt.take(run_starts), kind="stable")
            run_starts, run_lengths = run_starts.take(order), np.diff(
                run_starts, append=np.int32(len(bwt))
            ).take(order)
            samples = suffix_array.take(run_starts), suffix_array.take(
                run_starts + run_lengths - 1
            )
            self._columns[column] = _ColumnRuns(
                bwt.take(run_starts), run_starts, run_lengths, *samples
            )
            suffix_array = suffix_array.take(np.argsort(bwt, kind="stable"))

    @property
    def runs(self) -> int:
        return sum(len(runs.row) for runs in self._columns.values())

    def matching_statistics(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each column, last to first, with every string's longest match against any other from that column.

        A suffix has its longest common prefix (LCP) with one of its two neighbours in sorted order. Neighbours
        within a run stay adjacent, so their LCP grows by one. A suffix only gets a new neighbour at a run boundary,
        where the suffix array samples identify the pair and the LCP is computed directly from the text.
        """
        suffix_array = np.arange(len(self._ends), dtype=np.int32)
        lcp = np.zeros(len(suffix_array) + 1, np.int32)
        for column, runs in self._columns.items():
            source_rows = concat_ranges(runs.row, runs.length)
            run_offsets = lengths_to_offsets(runs.length)
            suffix_array = suffix_array.take(source_rows)
            lcp[:-1] = lcp.take(source_rows) + 1
            first_gap_run = int(np.searchsorted(runs.symbol, _GAP))
            neighbours = (
                runs.first_string[1:first_gap_run],
                runs.last_string[:first_gap_run][:-1],
            )
            lcp[run_offsets[1:first_gap_run]] = self._common_length(*neighbours, column)
            lcp[0] = lcp[run_offsets[first_gap_run] :] = 0

            match_lengths = np.empty(len(suffix_array), np.int32)
            match_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
            yield column, match_lengths

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, column: int
    ) -> np.ndarray:
        """Return the LCP length of each pair, starting at ``column``. Most pairs differ within the first eight bytes."""
        left_offsets = self._origins.take(left) + column
        right_offsets = self._origins.take(right) + column
        words = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        diff_bits = words[left_offsets] ^ words[right_offsets]
        lcp = (np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3).astype(
            np.int32
        )

        long_matches = np.flatnonzero(lcp == 8)
        suffixes = sliding_window_view(self._data, self._width - column + 1)
        mismatches = (
            suffixes[left_offsets[long_matches]]
            != suffixes[right_offsets[long_matches]]
        )
        mismatches[:, -1] = True
        lcp[long_matches] = mismatches.argmax(axis=1)
        return np.minimum(
            lcp, np.minimum(self._ends.take(left), self._ends.take(right)) - column
        )

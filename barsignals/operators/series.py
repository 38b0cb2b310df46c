"""Window operations over many time series, some of which may be too large for a single task.

A window partitioned by symbol sends a whole series to one task. `SeriesFrame` does that only for
series that are known to be short. A long series is split by time into slices of roughly equal size, and
each slice is padded with the neighbouring rows its windows need. Results never depend on the boundaries.

Data collected or broadcast here has one entry per slice, and `runtime.get_target_task_rows` bounds the slice count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import (
    Expression,
    aggregate,
    is_in,
    comma_join,
    quoted,
    null_safe_join_condition,
    with_columns,
)
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.versions import latest_per_key
from barsignals.schema import SERIES_KEYS, TIME_COLUMN

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_MAX_PUSHED_KEYS = 1000
_OVERLAP_COLUMN = "_borrowed"

WindowStep = Callable[[SeriesWindow], Mapping[str, Expression]]


@dataclass(frozen=True)
class SliceBoundaries:
    """The boundaries at which the long series of a table are split into slices.

    ``table`` has one row per long series: ``_series`` (its keys) and ``_cuts`` (ascending boundary values).
    ``crowded`` is true if some order value is heavily duplicated, a skew that slicing cannot reduce.
    ``scan_filter`` is a predicate that matches all long series and can be pushed down to file and database scans.
    """

    table: DataFrame
    any_short_series: bool
    most_cuts: int
    crowded: bool
    scan_filter: str

    def short_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        return (
            df.join(self.table, null_safe_join_condition(keys, "_series"), "left_anti")
            if self.any_short_series
            else None
        )

    def long_rows(self, df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
        """Return the rows of the long series with a slice index: the number of boundaries at or before the row."""
        joined_df = df.where(self.scan_filter).join(
            self.table, null_safe_join_condition(keys, "_series")
        )
        # Binary search over the boundaries, resolving one bit of the slice index per iteration.
        sliced_df = joined_df.selectExpr("*", f"0 AS {SLICE_COLUMN}")
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"{SLICE_COLUMN} + {1 << bit}"
            boundary_reached = f"try_element_at(_cuts, {candidate}) <= {order}"
            sliced_df = with_columns(
                sliced_df,
                {SLICE_COLUMN: f"if({boundary_reached}, {candidate}, {SLICE_COLUMN})"},
            )
        return sliced_df.drop("_series", "_cuts")


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: str
) -> SliceBoundaries | None:
    """Count rows per series and sample boundaries for those too large for one task. Return None if there are none."""
    if runtime.is_small(df):
        return None
    sizes_df = aggregate(df.groupBy(*keys), size="count(*)")
    stats = aggregate(
        sizes_df, series="count(*)", total="sum(size)", longest="max(size)"
    ).first()
    task_rows = runtime.get_target_task_rows(df.sparkSession, stats.total or 0)
    if not stats.series or stats.longest < 2 * task_rows:
        return None

    # Slices are hash-partitioned, so it takes many small slices to balance the tasks.
    slice_rows = max(task_rows // _SLICES_PER_TASK, 1)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sample_df = df.select(*keys, order).sample(stride / slice_rows, seed=0)
    boundaries_df = (
        aggregate(sample_df.groupBy(*keys), marks=f"sort_array(collect_list({order}))")
        .where(f"size(marks) >= {2 * task_rows * stride // slice_rows}")
        .selectExpr(
            f"struct({comma_join(keys)}) AS _series",
            f"transform(sequence(1, size(marks) div {stride} - 1), cut -> marks[int(cut * {stride})]) AS _cuts",
            f"size(marks) - size(array_distinct(marks)) >= {_SAMPLES_PER_SLICE} AS crowded",
        )
    )
    collected = boundaries_df.toArrow()
    if not collected.num_rows:
        return None
    key_values = [series[keys[-1]] for series in collected["_series"].to_pylist()]
    can_push_down = len(key_values) <= _MAX_PUSHED_KEYS and all(
        isinstance(value, str) for value in key_values
    )
    return SliceBoundaries(
        table=runtime.broadcast_collected(collected, boundaries_df).drop("crowded"),
        any_short_series=collected.num_rows < stats.series,
        most_cuts=max(map(len, collected["_cuts"])),
        crowded=any(collected["crowded"].to_pylist()),
        scan_filter=is_in(keys[-1], key_values) if can_push_down else "true",
    )


@dataclass(frozen=True)
class SeriesFrame:
    """A table of time series: ``short`` holds the unsliced series, ``long`` the rest with their slice index."""

    short: DataFrame | None
    long: DataFrame | None
    keys: tuple[str, ...]
    order: str
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COLUMN
    ) -> SeriesFrame:
        """Wrap ``df`` as one series per value of ``keys``, ordered by the non-null column ``order``."""
        return cls(
            None, None, tuple(keys), order, find_slice_boundaries(df, keys, order)
        ).like(df)

    def like(self, df: DataFrame) -> SeriesFrame:
        """Wrap other rows of the same series, reusing the slice boundaries instead of recounting."""
        if self.cuts is None:
            return replace(self, short=df, long=None)
        short_df = self.cuts.short_rows(df, self.keys)
        long_df = self.cuts.long_rows(df, self.keys, self.order)
        return replace(self, short=short_df, long=long_df)

    @property
    def slices(self) -> DataFrame:
        """All rows with their slice index, which increases with time and is 0 for a short series."""
        parts = self._apply(
            lambda short_df: short_df.selectExpr("*", f"0 AS {SLICE_COLUMN}"),
            lambda long_df: long_df,
        )
        return reduce(
            DataFrame.unionByName,
            (part for part in (parts.short, parts.long) if part is not None),
        )

    @property
    def rows(self) -> DataFrame:
        return self.short if self.long is None else self.slices.drop(SLICE_COLUMN)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> SeriesFrame:
        """Apply a row-wise transformation, which must pass through any columns it doesn't use."""
        return self._apply(transform, transform)

    def where(self, condition: Expression) -> SeriesFrame:
        return self.map(lambda df: df.where(condition))

    def with_columns(self, columns: Mapping[str, Expression]) -> SeriesFrame:
        return self.map(lambda df: with_columns(df, columns))

    def latest(self, version: str) -> SeriesFrame:
        """Deduplicate each series on its order column, keeping the row with the highest ``version``.

        This sorts by series and order column, so later windows reuse both the shuffle and the sort.
        """

        def deduplicate_by_sort(
            df: DataFrame, partition_keys: tuple[str, ...]
        ) -> DataFrame:
            newest_first = SeriesWindow(partition_keys, f"{self.order}, {version} DESC")
            is_duplicate = (
                f"{newest_first.lag(self.order)} <=> {self.order} AS _repeated"
            )
            return (
                df.selectExpr("*", is_duplicate)
                .where("NOT _repeated")
                .drop("_repeated")
            )

        def deduplicate_long(df: DataFrame) -> DataFrame:
            if self.cuts.crowded:
                return latest_per_key(df, (*self._slice_keys, self.order), version)
            return deduplicate_by_sort(df, self._slice_keys)

        return self._apply(
            lambda short_df: deduplicate_by_sort(short_df, self.keys), deduplicate_long
        )

    def windowed(
        self,
        *steps: WindowStep,
        before: int = 0,
        after: int = 0,
        carry: Sequence[str] = (),
    ) -> SeriesFrame:
        """Add the window columns of each step in sequence. Order values must be unique within a series.

        Combined, the steps may look ``before`` rows back and ``after`` rows ahead. They may also read
        the last non-null value of any column in ``carry``, with unbounded lookback.
        """
        before = max(before, 1) if carry else before

        def apply_steps(df: DataFrame, partition_keys: tuple[str, ...]) -> DataFrame:
            window = SeriesWindow(partition_keys, self.order)
            return reduce(lambda acc, step: with_columns(acc, step(window)), steps, df)

        def apply_with_overlap(df: DataFrame) -> DataFrame:
            overlap_dfs = []
            if before:
                overlap_dfs.append(self._overlap(df, before, carry, backwards=False))
            if after:
                overlap_dfs.append(self._overlap(df, after, (), backwards=True))
            padded_df = reduce(
                DataFrame.unionByName,
                overlap_dfs,
                df.selectExpr("*", f"false AS {_OVERLAP_COLUMN}"),
            )
            return (
                apply_steps(padded_df, self._slice_keys)
                .where(f"NOT {_OVERLAP_COLUMN}")
                .drop(_OVERLAP_COLUMN)
            )

        return self._apply(
            lambda short_df: apply_steps(short_df, self.keys), apply_with_overlap
        )

    def per_slice(self, *steps: WindowStep) -> SeriesFrame:
        """Add window columns computed independently per slice, for callers that merge the slices themselves."""
        return self.windowed(*steps)

    def numbered(self, name: str) -> SeriesFrame:
        """Add a 1-based row number per series. Order values must be unique within a series."""
        numbered_slices = self.per_slice(
            lambda window: {name: f"bigint({window.over('row_number()')})"}
        )

        def add_slice_offsets(long_df: DataFrame) -> DataFrame:
            rows_before = SeriesWindow(self.keys, SLICE_COLUMN).earlier("sum(count)")
            offsets_df = (
                self.long.groupBy(*self._slice_keys)
                .count()
                .selectExpr(
                    f"struct({comma_join(self._slice_keys)}) AS _of",
                    f"coalesce({rows_before}, 0) AS _offset",
                )
            )
            joined_df = long_df.join(
                F.broadcast(offsets_df),
                null_safe_join_condition(self._slice_keys, "_of"),
            )
            return with_columns(joined_df, {name: f"{name} + _offset"}).drop(
                "_of", "_offset"
            )

        return numbered_slices._apply(lambda short_df: short_df, add_slice_offsets)

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, SLICE_COLUMN)

    def _apply(
        self,
        short_fn: Callable[[DataFrame], DataFrame],
        long_fn: Callable[[DataFrame], DataFrame],
    ) -> SeriesFrame:
        return replace(
            self,
            short=None if self.short is None else short_fn(self.short),
            long=None if self.long is None else long_fn(self.long),
        )

    def _overlap(
        self, df: DataFrame, num_rows: int, carry: Sequence[str], backwards: bool
    ) -> DataFrame:
        """Return copies of the ``num_rows`` rows before (or after) each slice, assigned to that slice.

        Only the outermost ``num_rows`` rows of a slice can be needed by another. Each of these edge rows is copied
        to the slices of the next ``num_rows`` edge rows, which also handles short or empty slices.
        """
        slice_window = SeriesWindow(self._slice_keys, self.order)
        series_window = SeriesWindow(self.keys, self.order)
        shifted_slice = (slice_window.lag if backwards else slice_window.lead)(
            SLICE_COLUMN, num_rows
        )
        neighbour_slices = (
            series_window.preceding if backwards else series_window.following
        )(f"collect_set({SLICE_COLUMN})", num_rows)

        def forward_fill(window: SeriesWindow) -> dict[str, str]:
            return {column: window.running(f"last({column}, true)") for column in carry}

        edges_df = with_columns(
            df,
            {_OVERLAP_COLUMN: f"{shifted_slice} IS NULL", **forward_fill(slice_window)},
        ).where(_OVERLAP_COLUMN)
        routed_df = with_columns(
            edges_df,
            {
                "_to": f"array_remove({neighbour_slices}, {SLICE_COLUMN})",
                **forward_fill(series_window),
            },
        )
        return (
            routed_df.withColumn(SLICE_COLUMN, F.explode("_to"))
            .drop("_to")
            .repartition(*self._slice_keys)
        )


def join_as_of(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Join each row of ``left_df`` to the latest ``right_df`` row with the same key at or before its ``order``.

    The right-side columns are null if there is no match. On both sides, order values must be unique within a key.
    A key with many rows on either side is sliced like any other long series.
    """
    value_columns = comma_join(
        quoted(name) for name in right_df.columns if name not in (*keys, order)
    )
    union_df = left_df.unionByName(
        right_df.selectExpr(*keys, order, f"struct({value_columns}) AS _state"),
        allowMissingColumns=True,
    )
    events = SeriesFrame.of(
        union_df.selectExpr("*", f"struct({order}, _state IS NULL AS asks) AS _event"),
        keys,
        "_event",
    )
    filled = events.windowed(
        lambda window: {"_state": window.running("last(_state, true)")},
        carry=["_state"],
    )
    return filled.rows.where("_event.asks").selectExpr(
        *map(quoted, left_df.columns), "_state.*"
    )

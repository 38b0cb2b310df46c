"""Point-in-time lookbacks: the preceding bars of a series that were available when each bar first arrived.

A *moment* is a load number. A bar's lookback skips bars that had not arrived as of its moment, so it can extend
arbitrarily far back. The bar's own time slice is searched first. If that has too few available bars, an index of
each slice's earliest arrivals determines how many to read from each earlier slice, and an as-of join fetches them.
No task holds more than one slice, regardless of the order in which a series was loaded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.series import SLICE_COLUMN, SeriesFrame, join_as_of
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN

_SLICE_KEY = (*SERIES_KEYS, SLICE_COLUMN)
_SLICE_BASE_SCHEMA = f"market string, symbol string, {SLICE_COLUMN} int, moment long"

# Level n holds the minimum arrival moment of each aligned block of 2**n bars.
_RangeMinTable = list[np.ndarray]

# Maps each long series to the sorted slice IDs of its slices' earliest arrivals and a range-minimum table of their moments.
_SliceIndex = dict[tuple[str, str], tuple[np.ndarray, _RangeMinTable]]


def build_point_in_time_lookbacks(versions: DataFrame, lookback: int) -> DataFrame:
    """Return each key in ``versions`` (key, moment) with the ``lookback`` preceding keys available at its first moment.

    Adjacent bars that saw the same versions share a ``run``, so a series that arrived in order has one row per bar,
    and no series has more than ``lookback + 1`` rows per bar. Each row has its key, its ``run``, the as-of ``moment``
    that selects its version, and an ``arrival`` flag that is false for rows included only as lookback context.
    """
    with runtime.scratch(versions.sparkSession) as scratch_dir:
        version_stats = aggregate(
            versions.groupBy(*KEY_COLUMNS),
            moment="min(moment)",
            last="max(moment)",
            versions="count(*)",
        )
        bars = SeriesFrame.of(runtime.materialize(version_stats, scratch_dir))
        schema = f"{_SLICE_BASE_SCHEMA}, {TIME_COLUMN} timestamp_ntz, run long, arrival boolean, lacking long"
        runs = bars.slices.groupBy(*_SLICE_KEY).applyInArrow(
            lambda table: _build_arrival_runs(table, lookback), schema
        )
        columns = (*KEY_COLUMNS, "run", "moment", "arrival")
        if bars.long is None:
            return runtime.materialize(runs.select(*columns))
        runs = runtime.materialize(runs, scratch_dir)
        cross_slice_rows = _fill_from_earlier_slices(
            runs.where("lacking > 0"), bars.long, lookback, scratch_dir
        )
        return runtime.materialize(runs.select(*columns).unionByName(cross_slice_rows))


def _fill_from_earlier_slices(
    incomplete_arrivals: DataFrame, bars: DataFrame, lookback: int, scratch_dir: str
) -> DataFrame:
    """Fetch the lookback rows that ``incomplete_arrivals`` could not find in their own slice."""
    slice_index = _broadcast_slice_index(bars, lookback)
    source_slices = incomplete_arrivals.groupBy(*_SLICE_KEY).applyInArrow(
        lambda table: _find_source_slices(table, slice_index, lookback),
        _SLICE_BASE_SCHEMA,
    )
    requests = source_slices.groupBy(*_SLICE_KEY, "moment").count()
    slice_tails = bars.groupBy(*_SLICE_KEY).applyInArrow(
        lambda table: _build_slice_tails(table, lookback),
        f"{_SLICE_BASE_SCHEMA}, times array<timestamp_ntz>",
    )
    # Rename the slice column: the as-of join needs that name to re-slice any slice with very many requests.
    join_inputs = (
        runtime.materialize(df.withColumnRenamed(SLICE_COLUMN, "supplier"), scratch_dir)
        for df in (requests, slice_tails)
    )
    return join_as_of(*join_inputs, (*SERIES_KEYS, "supplier"), "moment").selectExpr(
        *SERIES_KEYS,
        f"explode(slice(times, 1, int(count))) AS {TIME_COLUMN}",
        "moment AS run",
        "moment",
        "false AS arrival",
    )


def _broadcast_slice_index(bars: DataFrame, lookback: int) -> Broadcast[_SliceIndex]:
    """Broadcast the first ``lookback`` arrivals of each slice. `runtime.get_target_task_rows` bounds the slice count."""
    rank_expr = SeriesWindow(_SLICE_KEY, "moment").over("row_number()")
    earliest_arrivals = (
        bars.selectExpr(*_SLICE_KEY, "moment", f"{rank_expr} AS rank")
        .where(f"rank <= {lookback}")
        .toArrow()
    )
    by_series = earliest_arrivals.sort_by(SLICE_COLUMN).group_by(
        SERIES_KEYS, use_threads=False
    )
    aggregated = by_series.aggregate([(SLICE_COLUMN, "list"), ("moment", "list")])
    series_keys = zip(*(aggregated[name].to_pylist() for name in SERIES_KEYS))
    entries = (
        (slice_ids.values.to_numpy(), _build_range_min_table(moments.values.to_numpy()))
        for slice_ids, moments in zip(
            aggregated[f"{SLICE_COLUMN}_list"], aggregated["moment_list"]
        )
    )
    return bars.sparkSession.sparkContext.broadcast(dict(zip(series_keys, entries)))


def _build_arrival_runs(bars: pa.Table, lookback: int) -> pa.Table:
    """Group a slice's arrivals into runs and add the in-slice lookback rows for the first bar of each run."""
    bars = bars.sort_by(TIME_COLUMN)
    first_moments, last_moments, version_counts = (
        bars[name].to_numpy() for name in ("moment", "last", "versions")
    )
    row_indices = np.arange(len(bars))
    lookback_indices = _find_latest_arrived(
        _build_range_min_table(first_moments), row_indices, first_moments, lookback
    )
    missing_counts = (lookback_indices < 0).sum(axis=1) * (
        bars[SLICE_COLUMN][0].as_py() > 0
    )

    def get_visible_version(indices: np.ndarray) -> np.ndarray:
        """Return the version of ``indices`` visible to each bar, or the bar's own moment if it may be an intermediate one."""
        conditions = [
            indices < 0,
            last_moments[indices] <= first_moments,
            version_counts[indices] == 2,
        ]
        return np.select(
            conditions,
            [0, last_moments[indices], first_moments[indices]],
            first_moments,
        )

    continues_run = (missing_counts == 0) & (row_indices > 0)
    for newer, older in zip([row_indices, *lookback_indices.T], lookback_indices.T):
        continues_run[1:] &= (older[1:] == newer[:-1]) & (
            get_visible_version(older)[1:] == get_visible_version(newer)[:-1]
        )
    run_starts = np.flatnonzero(~continues_run)
    anchor_indices, lag_indices = np.nonzero(lookback_indices[run_starts] >= 0)
    anchor_indices = run_starts[anchor_indices]
    return _with_slice_key(
        bars,
        moment=first_moments[np.concatenate([row_indices, anchor_indices])],
        datetime=bars[TIME_COLUMN].take(
            np.concatenate([row_indices, lookback_indices[anchor_indices, lag_indices]])
        ),
        run=first_moments[
            np.concatenate([run_starts[np.cumsum(~continues_run) - 1], anchor_indices])
        ],
        arrival=np.arange(len(row_indices) + len(anchor_indices)) < len(row_indices),
        lacking=np.pad(missing_counts, (0, len(anchor_indices))),
    )


def _find_source_slices(
    bars: pa.Table, slice_index: Broadcast[_SliceIndex], lookback: int
) -> pa.Table:
    """Return one row per bar missing from an arrival's lookback, with the earlier slice that contains it."""
    slice_ids, min_table = slice_index.value[
        tuple(bars[name][0].as_py() for name in SERIES_KEYS)
    ]
    matches = _find_latest_arrived(
        min_table,
        np.searchsorted(slice_ids, bars[SLICE_COLUMN].to_numpy()),
        bars["moment"].to_numpy(),
        lookback,
    )
    row_indices, lag_indices = np.nonzero(
        (matches >= 0) & (np.arange(lookback) < bars["lacking"].to_numpy()[:, None])
    )
    requests = bars.select([*SERIES_KEYS, "moment"]).take(row_indices)
    return requests.add_column(
        len(SERIES_KEYS),
        SLICE_COLUMN,
        pa.array(slice_ids[matches[row_indices, lag_indices]]),
    )


def _build_slice_tails(bars: pa.Table, lookback: int) -> pa.Table:
    """Return a slice's latest available ``times``, in descending order, for each moment at which they change."""
    bars = bars.sort_by(TIME_COLUMN)
    moments = bars["moment"].to_numpy()
    tail_indices = _find_latest_arrived(
        _build_range_min_table(moments),
        np.full(len(bars), len(bars)),
        moments,
        lookback,
    )
    tail_changed = tail_indices[:, -1] <= np.arange(len(bars))
    tail_indices = tail_indices[tail_changed]
    offsets = np.append(0, np.cumsum((tail_indices >= 0).sum(axis=1)))
    times = pa.ListArray.from_arrays(
        offsets,
        bars[TIME_COLUMN].take(tail_indices[tail_indices >= 0]).combine_chunks(),
    )
    return _with_slice_key(bars, moment=moments[tail_changed], times=times)


def _with_slice_key(bars: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {name: pa.repeat(bars[name][0], len(columns["moment"])) for name in _SLICE_KEY}
        | columns
    )


def _build_range_min_table(moments: np.ndarray) -> _RangeMinTable:
    levels = [moments]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))
    return levels


def _find_latest_arrived(
    min_table: _RangeMinTable, ends: np.ndarray, moments: np.ndarray, lookback: int
) -> np.ndarray:
    """Return the last ``lookback`` indices before each end that had arrived by its moment, descending and padded with -1."""
    matches = np.empty((len(ends), lookback), np.int32)
    for lag_index in range(lookback):
        candidates = ends - 1
        unarrived = np.flatnonzero(
            (candidates >= 0) & (min_table[0][candidates] > moments)
        )
        if len(unarrived):
            candidates[unarrived] = (
                _skip_unarrived(min_table, ends[unarrived], moments[unarrived]) - 1
            )
        matches[:, lag_index], ends = candidates, np.maximum(candidates, 0)
    return matches


def _skip_unarrived(
    min_table: _RangeMinTable, ends: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Move each end back past the bars that had not arrived, using increasing and then decreasing block sizes."""

    def skip_block(level: int, is_aligned: np.ndarray) -> np.ndarray:
        can_skip = (
            is_aligned & (ends > 0) & (min_table[level][(ends >> level) - 1] > moments)
        )
        return np.where(can_skip, ends - (1 << level), ends)

    for level in range(len(min_table)):
        ends = skip_block(level, ends % (2 << level) == 1 << level)
    for level in reversed(range(len(min_table))):
        ends = skip_block(level, ends % (1 << level) == 0)
    return ends

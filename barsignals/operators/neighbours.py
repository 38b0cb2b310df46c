"""Nearest-neighbour search for the earlier bars most similar to each series' latest bar.

The search is exact. A k-d tree, fitted to a bounded sample, partitions the bars into cells. Each probe first
searches its own cell to get an upper bound on its match distance, then only the cells within that bound.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.versions import latest_per_key
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN

# The oscillators that form a bar's state vector, and the divisors that normalize them to a common scale.
OSCILLATOR_SCALES = {
    "rsi_14": 100,
    "k_value": 100,
    "d_value": 100,
    "willr": 100,
    "cci": 400,
}
STATE_COLUMNS = list(OSCILLATOR_SCALES)

ROWS_PER_CELL = 16_384
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 16
_PROBE_BATCH_SIZE = 128
_BLOCK_KEYS = ["market", "cell", "shard"]
_MATCH_SCHEMA = (
    f"market string, symbol string, {TIME_COLUMN} timestamp_ntz,"
    " match_symbol string, match_time timestamp_ntz, distance double"
)


def get_oscillator_states(bars: DataFrame) -> DataFrame:
    """Return the key and scaled oscillators of each bar, dropping bars with a missing oscillator."""
    scaled_exprs = (
        f"{name} / {scale} AS {name}" for name, scale in OSCILLATOR_SCALES.items()
    )
    return bars.dropna(subset=STATE_COLUMNS).selectExpr(*KEY_COLUMNS, *scaled_exprs)


class KdTree(NamedTuple):
    """A k-d tree stored as a complete binary tree in heap order. Cells are its leaves, identified by node index."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Split each node at the median of the axis with the largest interquartile range."""
        axes = np.zeros(1 << depth, np.int8)
        cuts = np.zeros(1 << depth)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                sorted_values = np.sort(node_points, axis=0)
                q1, median, q3 = sorted_values[
                    np.array([1, 2, 3]) * len(node_points) // 4
                ]
                axes[node] = np.argmax(q3 - q1)
                cuts[node] = median[axes[node]]
            is_right = node_points[:, axes[node]] >= cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, cuts)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes

    def cells_within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Return the cells whose minimum distance to ``point`` is strictly less than ``radius``."""
        nodes = np.ones(int(radius > 0), np.int32)
        axis_distances = np.zeros((int(radius > 0), len(point)))
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offset = point[axes] - self.cuts[nodes]
            far_child_distances = axis_distances.copy()
            far_child_distances[np.arange(len(nodes)), axes] = np.abs(offset)
            in_radius = np.linalg.norm(far_child_distances, axis=1) < radius
            nodes = np.concatenate(
                [2 * nodes + (offset >= 0), (2 * nodes + (offset < 0))[in_radius]]
            )
            axis_distances = np.concatenate(
                [axis_distances, far_child_distances[in_radius]]
            )
        return nodes


def find_similar_setups(
    bars: DataFrame, num_matches: int = 10, cell_rows: int = ROWS_PER_CELL
) -> DataFrame:
    """For each series' latest bar, find the ``num_matches`` nearest earlier bars of other symbols in its market."""
    with runtime.scratch(bars.sparkSession) as scratch_dir:
        states = runtime.materialize(get_oscillator_states(bars), scratch_dir)
        return runtime.materialize(
            _find_nearest_states(states, num_matches, cell_rows, scratch_dir)
        )


def _find_nearest_states(
    states: DataFrame, num_matches: int, cell_rows: int, scratch_dir: str
) -> DataFrame:
    tree = _fit_tree(states, cell_rows)

    @F.pandas_udf("int")
    def assign_cell(*features: pd.Series) -> pd.Series:
        return pd.Series(tree.cell_of(np.column_stack(features)))

    @F.pandas_udf("array<int>")
    def find_cells_within(radius: pd.Series, *features: pd.Series) -> pd.Series:
        return pd.Series(
            [
                tree.cells_within(*query)
                for query in zip(np.column_stack(features), radius)
            ],
            dtype=object,
        )

    indexed_states = runtime.materialize(
        states.withColumn("cell", assign_cell(*STATE_COLUMNS)), scratch_dir
    )
    # The tree can't split identical states, so oversized cells are hashed into shards that are searched separately.
    cell_stats = runtime.broadcast_if_small(
        aggregate(
            indexed_states.groupBy("market", "cell"),
            shards=f"ceil(count(*) / {2 * cell_rows})",
            oldest=f"min({TIME_COLUMN})",
        )
    )
    shard_expr = f"pmod(xxhash64(symbol, {TIME_COLUMN}), shards) AS shard"

    def assign_shards(df: DataFrame) -> DataFrame:
        return df.join(cell_stats, ["market", "cell"]).selectExpr(
            *KEY_COLUMNS, *STATE_COLUMNS, "cell", shard_expr
        )

    candidates = assign_shards(indexed_states)
    probes = assign_shards(latest_per_key(indexed_states, SERIES_KEYS, TIME_COLUMN))
    local_matches = runtime.materialize(
        _search_blocks(probes, candidates, num_matches), scratch_dir
    )
    search_radii = aggregate(
        local_matches.groupBy(*SERIES_KEYS),
        radius=f"if(count(*) = {num_matches}, max(distance), null)",
    )
    expanded_probes = (
        probes.join(search_radii, list(SERIES_KEYS), "left")
        .selectExpr(
            *KEY_COLUMNS,
            *STATE_COLUMNS,
            "struct(cell, shard) AS home",
            "coalesce(radius, double('infinity')) AS radius",
        )
        .withColumn("cell", F.explode(find_cells_within("radius", *STATE_COLUMNS)))
        .join(cell_stats, ["market", "cell"])
        .where(f"oldest < {TIME_COLUMN}")
        .selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .where("struct(cell, shard) != home")
        .select(*candidates.columns)
    )
    rank_expr = SeriesWindow(SERIES_KEYS, "distance, match_time, match_symbol").over(
        "row_number()"
    )
    return (
        local_matches.unionByName(
            _search_blocks(expanded_probes, candidates, num_matches)
        )
        .selectExpr(
            *SERIES_KEYS,
            f"{rank_expr} AS rank_no",
            TIME_COLUMN,
            "match_symbol",
            "match_time",
            "distance",
        )
        .where(f"rank_no <= {num_matches}")
    )


def _fit_tree(states: DataFrame, cell_rows: int) -> KdTree:
    """Fit a k-d tree to a sample. The sample only determines cell boundaries; every bar is still searched."""
    row_count = states.count()
    depth = min((row_count // cell_rows).bit_length(), _MAX_DEPTH)
    fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / max(row_count, 1))
    sample = states.select(*STATE_COLUMNS).sample(fraction, seed=0).toArrow()
    return KdTree.fit(
        np.column_stack([column.to_numpy() for column in sample.columns]), depth
    )


def _search_blocks(
    probes: DataFrame, candidates: DataFrame, num_matches: int
) -> DataFrame:
    """Find each probe's nearest eligible candidates within its assigned block."""

    def process_block(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        probe_indices, candidate_indices, distances = _find_nearest_neighbours(
            probe_table, candidate_table, num_matches
        )
        matches = candidate_table.select(["symbol", TIME_COLUMN]).take(
            candidate_indices
        )
        return pa.table(
            [
                *probe_table.select(KEY_COLUMNS).take(probe_indices).columns,
                *matches.columns,
                distances,
            ],
            names=output_columns,
        )

    output_columns = [*KEY_COLUMNS, "match_symbol", "match_time", "distance"]
    # Both sides derive from the same table, so re-alias one side to avoid ambiguous column references.
    aliased_candidates = candidates.toDF(*candidates.columns)
    return (
        probes.groupBy(*_BLOCK_KEYS)
        .cogroup(aliased_candidates.groupBy(*_BLOCK_KEYS))
        .applyInArrow(process_block, _MATCH_SCHEMA)
    )


def _find_nearest_neighbours(
    probes: pa.Table, candidates: pa.Table, num_matches: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of probes and their nearest eligible candidates, and the distances between them."""
    k = min(num_matches, candidates.num_rows)
    nearest_indices = np.zeros((probes.num_rows, k), int)
    distances = np.zeros((probes.num_rows, k))
    symbols = candidates["symbol"].unique()
    symbol_ids = pc.index_in(candidates["symbol"], symbols).to_numpy()
    times = candidates[TIME_COLUMN].to_numpy()
    features = {name: candidates[name].to_numpy() for name in STATE_COLUMNS}
    for start in range(0, probes.num_rows if k else 0, _PROBE_BATCH_SIZE):
        batch, batch_slice = probes.slice(start, _PROBE_BATCH_SIZE), slice(
            start, start + _PROBE_BATCH_SIZE
        )
        squared_distances = sum(
            (batch[name].to_numpy()[:, None] - values) ** 2
            for name, values in features.items()
        )
        same_symbol = (
            pc.index_in(batch["symbol"], symbols).fill_null(-1).to_numpy()[:, None]
            == symbol_ids
        )
        squared_distances[
            same_symbol | (times >= batch[TIME_COLUMN].to_numpy()[:, None])
        ] = np.nan
        nearest_indices[batch_slice] = np.argpartition(
            squared_distances, k - 1, axis=1
        )[:, :k]
        distances[batch_slice] = np.sqrt(
            np.take_along_axis(squared_distances, nearest_indices[batch_slice], axis=1)
        )
    eligible = ~np.isnan(distances)
    return np.nonzero(eligible)[0], nearest_indices[eligible], distances[eligible]

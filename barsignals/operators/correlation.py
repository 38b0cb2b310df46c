"""Pairwise correlation of daily returns within a market.

Each pair is correlated over its own shared dates, so no index applies and every pair must be evaluated, but
pairs are never materialized as rows. Symbols are hashed into blocks, each task correlates two blocks using
matrix products, and it emits only each symbol's top peers or a spanning forest of the correlation graph.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, finite_or_null
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.components import find_connected_components
from barsignals.operators.skew import join_skewed
from barsignals.schema import SERIES_KEYS, TIME_COLUMN

MIN_SHARED_DAYS = 60
SYMBOLS_PER_BLOCK = 512

# Correlations equal to this many decimals are tied. Ties are broken by peer symbol.
_TIE_DECIMALS = 9
# Below this ratio of variance to mean square, catastrophic cancellation makes sums of squares unreliable.
_CANCELLATION_THRESHOLD = 1e-4


class CorrelationTile(NamedTuple):
    """Correlation matrix between two blocks of sorted symbols, with NaN for pairs that aren't comparable."""

    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    shared_days: np.ndarray

    def transposed(self) -> CorrelationTile:
        return CorrelationTile(
            self.right, self.left, self.correlation.T, self.shared_days.T
        )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``days`` and ``returns`` arrays for each series with a positive close, with at most one entry per day."""
    daily_closes = aggregate(
        bars.where("close_price > 0")
        .selectExpr("*", f"unix_date(date({TIME_COLUMN})) AS day")
        .groupBy(*SERIES_KEYS, "day"),
        close=f"max_by(close_price, {TIME_COLUMN})",
    )
    return_expr = finite_or_null(
        f"close / {SeriesWindow(SERIES_KEYS, 'day').lag('close')} - 1"
    )
    daily_returns = daily_closes.selectExpr(
        *SERIES_KEYS, "day", f"{return_expr} AS change"
    )
    collected_df = aggregate(
        daily_returns.groupBy(*SERIES_KEYS),
        path="collect_list(if(change IS NULL, null, struct(day, change)))",
    )
    return collected_df.selectExpr(
        *SERIES_KEYS, "path.day AS days", "path.change AS returns"
    )


def find_top_correlated_peers(
    bars: DataFrame,
    num_peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's exact top ``num_peers`` peers in its market, ranked by daily return correlation."""

    def select_top_peers(tile: CorrelationTile) -> pd.DataFrame:
        views = [tile] if tile.left is tile.right else [tile, tile.transposed()]
        return pd.concat(_top_k_per_row(view, num_peers) for view in views)

    output_schema = "symbol string, peer_symbol string, correlation double, shared_days bigint, rounded double"
    rank_expr = SeriesWindow(SERIES_KEYS, "rounded DESC, peer_symbol").over(
        "row_number()"
    )
    with runtime.scratch(bars.sparkSession) as scratch_dir:
        returns = runtime.materialize(compute_daily_returns(bars), scratch_dir)
        candidates = _map_tiles(
            returns, select_top_peers, output_schema, min_days, block_symbols
        )
        ranked_df = candidates.selectExpr(
            *SERIES_KEYS,
            f"{rank_expr} AS rank_no",
            "peer_symbol",
            "correlation",
            "shared_days",
        )
        return runtime.materialize(ranked_df.where(f"rank_no <= {num_peers}"))


def find_correlated_groups(
    bars: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_SHARED_DAYS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into connected components of strongly correlated pairs, each labelled by its smallest symbol."""
    group_keys = ["market", "group_symbol"]
    build_edges = partial(_build_spanning_edges, min_correlation=min_correlation)
    with runtime.scratch(bars.sparkSession) as scratch_dir:
        returns = runtime.materialize(compute_daily_returns(bars), scratch_dir)
        edges = _map_tiles(
            returns,
            build_edges,
            "node string, neighbour string",
            min_days,
            block_symbols,
        )
        components = find_connected_components(
            edges, ["market"], scratch_dir
        ).withColumnRenamed("node", "symbol")
        joined_df = returns.join(components, list(SERIES_KEYS), "left")
        members = runtime.materialize(
            joined_df.selectExpr(*SERIES_KEYS, "coalesce(root, symbol) AS group_symbol")
        )
    group_sizes = aggregate(members.groupBy(*group_keys), group_size="count(*)")
    return join_skewed(members, group_sizes, group_keys).select(
        *members.columns, "group_size"
    )


def _map_tiles(
    returns: DataFrame,
    reduce_tile: Callable[[CorrelationTile], pd.DataFrame],
    output_schema: str,
    min_days: int,
    block_symbols: int,
) -> DataFrame:
    """Apply ``reduce_tile`` to every unordered pair of blocks within each market."""
    returns = returns.where(f"size(days) >= {min_days}")
    block_counts = aggregate(
        returns.groupBy("market"), blocks=f"ceil(count(*) / {block_symbols})"
    )
    replicated_df = (
        returns.join(runtime.broadcast_if_small(block_counts), "market")
        .selectExpr(
            "*",
            "pmod(xxhash64(symbol), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            *returns.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )

    def process_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        market, low_block, high_block = key
        pdf = pdf.sort_values("symbol")
        left = pdf[pdf["block"] == low_block]
        right = left if low_block == high_block else pdf[pdf["block"] == high_block]
        if left.empty or right.empty:
            return pd.DataFrame()
        return reduce_tile(_correlate_blocks(left, right, min_days)).assign(
            market=market
        )

    # An explicit partition count stops AQE from coalescing these small but expensive groups into one task.
    repartitioned_df = replicated_df.repartition(
        runtime.get_shuffle_partitions(returns.sparkSession), "market", "low", "high"
    )
    return repartitioned_df.groupBy("market", "low", "high").applyInPandas(
        process_tile, f"market string, {output_schema}"
    )


def _correlate_blocks(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int
) -> CorrelationTile:
    calendar = np.unique(np.concatenate([*left["days"], *right["days"]]))
    x = _align_to_calendar(left, calendar)
    y = _align_to_calendar(right, calendar)
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    x_centered, y_centered = (
        np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
        for values in (x, y)
    )

    shared_days = has_x @ has_y.T
    sum_x = x_centered @ has_y.T
    sum_y = has_x @ y_centered.T
    sum_sq_x = (x_centered * x_centered) @ has_y.T
    sum_sq_y = has_x @ (y_centered * y_centered).T
    with np.errstate(invalid="ignore", divide="ignore"):
        sq_dev_x = sum_sq_x - sum_x * sum_x / shared_days
        sq_dev_y = sum_sq_y - sum_y * sum_y / shared_days
        correlation = (
            x_centered @ y_centered.T - sum_x * sum_y / shared_days
        ) / np.sqrt(sq_dev_x * sq_dev_y)

    comparable = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if left is right:
        np.fill_diagonal(comparable, False)
    correlation[~comparable] = np.nan
    unstable = comparable & (
        (sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x)
        | (sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row, column in zip(*np.nonzero(unstable)):
        correlation[row, column] = _stable_correlation(x[row], y[column])

    left_symbols = left["symbol"].to_numpy()
    right_symbols = left_symbols if left is right else right["symbol"].to_numpy()
    return CorrelationTile(
        left_symbols,
        right_symbols,
        np.clip(correlation, -1, 1),
        shared_days.astype(np.int64),
    )


def _align_to_calendar(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build a returns matrix with one row per symbol, one column per date and NaN for missing values."""
    matrix = np.full((len(block), len(calendar)), np.nan)
    for row, (days, returns) in enumerate(zip(block["days"], block["returns"])):
        matrix[row, np.searchsorted(calendar, days)] = returns
    return matrix


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_finite = np.isfinite(x) & np.isfinite(y)
    x, y = x[both_finite], y[both_finite]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _top_k_per_row(tile: CorrelationTile, k: int) -> pd.DataFrame:
    rounded = np.round(tile.correlation, _TIE_DECIMALS)
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    columns = top_indices.ravel()
    top_pairs = {
        "symbol": tile.left[rows],
        "peer_symbol": tile.right[columns],
        "correlation": tile.correlation[rows, columns],
        "shared_days": tile.shared_days[rows, columns],
        "rounded": rounded[rows, columns],
    }
    return pd.DataFrame(top_pairs).dropna(subset="correlation")


def _build_spanning_edges(
    tile: CorrelationTile, min_correlation: float
) -> pd.DataFrame:
    """Link each symbol to the smallest symbol of its component in the tile, giving at most one edge per symbol."""
    symbols, node_ids = np.unique(
        np.concatenate([tile.left, tile.right]), return_inverse=True
    )
    rows, columns = np.nonzero(tile.correlation >= min_correlation)
    src = node_ids[rows]
    dst = node_ids[len(tile.left) + columns]
    roots = np.arange(len(symbols))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    non_root = roots != np.arange(len(symbols))
    return pd.DataFrame(
        {"node": symbols[non_root], "neighbour": symbols[roots[non_root]]}
    )

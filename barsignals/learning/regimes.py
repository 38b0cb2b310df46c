"""K-means clustering of oscillator states into regimes.

Clusters are initialized from quantile buckets of stochastic K rather than from random centroids. No iteration
increases the squared error, so the result is at least as tight as that bucketing, and reruns are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import (
    aggregate,
    comma_join,
    literal,
    with_columns,
)
from barsignals.operators.neighbours import STATE_COLUMNS
from barsignals.schema import KEY_COLUMNS

DEFAULT_NUM_REGIMES = 6

Point = Sequence[float]


def fit_regimes(
    states_df: DataFrame,
    num_regimes: int = DEFAULT_NUM_REGIMES,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit k-means and return each ``regime`` with its assignment centroid (``centre``), ``mean`` and bar count.

    ``states_df`` is scanned once per iteration, so materialize it first. Iteration stops when at most a
    ``tolerance`` fraction of the bars is closer to another regime's mean than to its own. Convergence is
    guaranteed because any iteration that reassigns a bar reduces the error.
    """
    quantiles = states_df.approxQuantile(
        "k_value", [i / num_regimes for i in range(1, num_regimes)], 0.001
    )
    bucket_expr = " + ".join(
        ["0", *(f"int(k_value > {literal(quantile)})" for quantile in quantiles)]
    )
    clusters = _summarize(
        with_columns(states_df, {"regime": bucket_expr, "previous": "-1"})
    )
    centroids: list[Point] = []
    while clusters:
        new_centroids = _reseed_empty_clusters(
            states_df, [cluster.mean for cluster in clusters], num_regimes
        )
        previous_df = (
            _assign_nearest_centroid(states_df, centroids, "previous")
            if centroids
            else states_df.selectExpr("*", "-1 AS previous")
        )
        new_clusters = _summarize(
            _assign_nearest_centroid(previous_df, new_centroids, "regime")
        )
        converged = sum(cluster.moved for cluster in new_clusters) <= tolerance * sum(
            cluster.bars for cluster in new_clusters
        )
        if converged and len(clusters) == len(centroids) == len(new_centroids):
            break
        centroids, clusters = new_centroids, new_clusters
    return runtime.create_local_df(
        states_df.sparkSession,
        (
            (regime_id, centroids[cluster.regime], cluster.mean, cluster.bars)
            for regime_id, cluster in enumerate(clusters)
        ),
        "regime int, centre array<double>, mean array<double>, bars bigint",
    )


def assign_regimes(states_df: DataFrame, regimes_df: DataFrame) -> DataFrame:
    """Assign each bar to a fitted regime and compute its distance from that regime's mean."""
    regime_rows = sorted(regimes_df.select("regime", "centre", "mean").collect())
    if not regime_rows:
        return states_df.selectExpr(
            *KEY_COLUMNS, "int(null) AS regime", "double(null) AS distance"
        )
    distance_branches = " ".join(
        f"WHEN {row.regime} THEN {_squared_distance(row.mean)}" for row in regime_rows
    )
    assigned_df = _assign_nearest_centroid(
        states_df, [row.centre for row in regime_rows], "regime"
    )
    return assigned_df.selectExpr(
        *KEY_COLUMNS, "regime", f"sqrt(CASE regime {distance_branches} END) AS distance"
    )


def _squared_distance(point: Point) -> str:
    diffs = (
        f"({column} - {literal(value)})" for column, value in zip(STATE_COLUMNS, point)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _centroid_distances(centroids: Sequence[Point]) -> str:
    return f"array({comma_join(map(_squared_distance, centroids))})"


def _assign_nearest_centroid(
    states_df: DataFrame, centroids: Sequence[Point], output_col: str
) -> DataFrame:
    nearest_expr = (
        f"int(array_position(_distances, array_min(_distances))) - 1 AS {output_col}"
    )
    return states_df.selectExpr(
        "*", f"{_centroid_distances(centroids)} AS _distances"
    ).selectExpr(*states_df.columns, nearest_expr)


def _summarize(assigned_df: DataFrame) -> list:
    """Collect the mean, size and reassignment count of each non-empty cluster, sorted by regime ID."""
    stats_df = aggregate(
        assigned_df.groupBy("regime"),
        mean=f"array({comma_join(f'avg({column})' for column in STATE_COLUMNS)})",
        bars="count(*)",
        moved="count_if(regime != previous)",
    )
    return sorted(stats_df.collect())


def _reseed_empty_clusters(
    states_df: DataFrame, centroids: list[Point], num_regimes: int
) -> list[Point]:
    """Reseed empty clusters with the states farthest from their nearest centroid, until no distinct state is left."""
    while len(centroids) < num_regimes:
        distances_df = states_df.selectExpr(
            f"array({comma_join(STATE_COLUMNS)}) AS state",
            f"array_min({_centroid_distances(centroids)}) AS gap",
        )
        farthest_state = (
            aggregate(
                distances_df.where("gap > 1e-24"), state="max(struct(gap, state)).state"
            )
            .first()
            .state
        )
        if farthest_state is None:
            break
        centroids = [*centroids, farthest_state]
    return centroids

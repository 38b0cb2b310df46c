"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in
few iterations even on long chains, never increases the edge count, and uses only aggregations and equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.operators.skew import join_skewed


def find_connected_components(
    input_edges: DataFrame,
    partition_keys: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(node, neighbour)`` to its ``root``, the smallest node in its component.

    Roots themselves have no row. Each distinct value of ``partition_keys`` is a separate graph. The result is
    materialized in ``folder``, and intermediate results are deleted.
    """
    node_key = [*partition_keys, "node"]

    def symmetrize(edges: DataFrame) -> DataFrame:
        return edges.selectExpr(
            *partition_keys,
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        )

    def add_min_neighbour(edges: DataFrame, scratch_dir: str) -> DataFrame:
        min_neighbours = aggregate(
            edges.groupBy(*node_key), smallest="least(node, min(neighbour))"
        )
        return join_skewed(
            edges, runtime.materialize(min_neighbours, scratch_dir), node_key
        )

    def has_converged(edges: DataFrame) -> bool:
        degrees = aggregate(
            symmetrize(edges).groupBy(*node_key),
            links="count(*)",
            downward="count_if(neighbour < node)",
        )
        return degrees.where("downward > 0 AND links > 1").isEmpty()

    # Orient every edge from the larger node to the smaller one.
    oriented_edges = input_edges.where("node != neighbour").selectExpr(
        *partition_keys,
        "greatest(node, neighbour) AS node",
        "least(node, neighbour) AS neighbour",
    )
    with runtime.scratch(input_edges.sparkSession) as scratch_dir:
        edges = runtime.materialize(oriented_edges.distinct(), scratch_dir)
        while not has_converged(edges):
            large_star_edges = (
                add_min_neighbour(symmetrize(edges), scratch_dir)
                .where("neighbour > node")
                .selectExpr(
                    *partition_keys, "neighbour AS node", "smallest AS neighbour"
                )
            )
            small_star_edges = add_min_neighbour(
                large_star_edges, scratch_dir
            ).selectExpr(
                *partition_keys,
                "if(neighbour = smallest, node, neighbour) AS node",
                "smallest AS neighbour",
            )
            edges = runtime.materialize(small_star_edges.distinct(), scratch_dir)
        return runtime.materialize(edges.withColumnRenamed("neighbour", "root"), folder)

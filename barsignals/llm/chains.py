"""Traversal of byte-offset chains in files by pointer jumping.

Files are read in blocks. Each block has *candidates*: possible record start offsets, each with the offset of its
successor. The actual records are the candidates reachable from the start of the file. Pointer jumping runs within
each block first, so the number of distributed passes is logarithmic in the number of blocks per file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate
from barsignals.llm.tables import materialize_table

_NODE_KEY = ["file", "offset"]


def filter_reachable(candidates_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the candidates (file, block, offset, successor) that are reachable from offset 0 of their file.

    Each successor must be greater than its offset. A chain ends when its next offset matches no candidate.
    """
    block_counts_df = aggregate(
        candidates_df.groupBy("file"), blocks="count(DISTINCT block)"
    )
    max_blocks = (
        aggregate(block_counts_df, most="coalesce(max(blocks), 1)").first().most
    )
    exits_df = candidates_df.groupBy("file", "block").applyInArrow(
        _resolve_block_exits, candidates_df.schema
    )

    edges_df = materialize_table(
        exits_df.selectExpr(*_NODE_KEY, "successor"), scratch_dir
    )
    entry_points_df = edges_df.where("offset = 0").select(*_NODE_KEY)
    for remaining_passes in reversed(range((max_blocks - 1).bit_length())):
        entry_points_df = materialize_table(
            entry_points_df.union(
                edges_df.join(entry_points_df, _NODE_KEY, "left_semi").select(
                    "file", "successor"
                )
            ),
            scratch_dir,
        )
        if remaining_passes:
            # Most candidates in a block share one exit offset, so only double the pointers of possible entry points.
            targets_df = (
                edges_df.selectExpr("file", "successor AS offset")
                .union(entry_points_df)
                .distinct()
            )
            next_edges_df = edges_df.selectExpr(
                "file", "offset AS successor", "successor AS further"
            )
            two_hop_df = edges_df.join(targets_df, _NODE_KEY).join(
                next_edges_df, ["file", "successor"]
            )
            edges_df = materialize_table(
                two_hop_df.selectExpr(*_NODE_KEY, "further AS successor"), scratch_dir
            )

    flagged_df = candidates_df.join(
        entry_points_df.selectExpr("*", "true AS entered"), _NODE_KEY, "left"
    )
    projected_df = flagged_df.select(*candidates_df.columns, "entered")
    return projected_df.groupBy("file", "block").applyInArrow(
        _filter_reachable_from_entry, candidates_df.schema
    )


def _build_successor_index(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the block sorted by offset and each row's successor index, or its own if the successor is absent."""
    block = block.sort_by("offset")
    offsets = block["offset"].to_numpy()
    successors = block["successor"].to_numpy()
    indices = np.minimum(np.searchsorted(offsets, successors), len(block) - 1)
    return block, np.where(
        offsets[indices] == successors, indices, np.arange(len(block))
    )


def _resolve_block_exits(block: pa.Table) -> pa.Table:
    """Replace each successor with the first offset on its chain that is not a candidate in this block."""
    block, pointers = _build_successor_index(block)
    for _ in range(len(block).bit_length()):
        pointers = pointers[pointers]
    return block.drop_columns("successor").append_column(
        "successor", block["successor"].take(pointers)
    )


def _filter_reachable_from_entry(block: pa.Table) -> pa.Table:
    """Keep the rows reachable from the block's entry point, if it has one."""
    block, pointers = _build_successor_index(block)
    is_reachable = block["entered"].is_valid().to_numpy()
    for _ in range(len(block).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return block.drop_columns("entered").filter(is_reachable)

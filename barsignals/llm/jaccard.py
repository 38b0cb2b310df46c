"""Exact Jaccard similarity self-join on word shingles, and clustering of the resulting near-duplicates.

Candidate pairs are found with R-trees over count vectors, then verified against the shingle sets. A single tree
over the whole corpus would prune very little, because the bounding box of a few unrelated texts contains most
others too. The sets are therefore partitioned into *cells* without losing any matches, and each cell is indexed
separately:

1. Identical sets are deduplicated before the join.
2. A set is pruned if it has too many corpus-unique shingles to reach the threshold with any other set.
3. Prefix filtering: with shingles ordered from rare to common, two matching sets must share a shingle in their
   prefixes. A set is assigned to the cell of each prefix shingle, and a shingle's cell is the first set that
   contains it. Near-duplicates are thus co-located in a small number of cells.

Large cells are split into tiles of bounded size. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.llm.batches import (
    Batches,
    limit_batch_bytes,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_key,
)
from barsignals.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_similarity_threshold,
)
from barsignals.llm.shingles import build_shingle_sets
from barsignals.llm.tables import (
    ROW_KEY,
    TEXT_OR_EMPTY,
    freeing_shuffles,
    materialize_table,
    exclude_rows_by_key,
)
from barsignals.operators.components import find_connected_components
from barsignals.operators.skew import join_skewed

# The prefilter checks as many of a set's shingles as a match may be missing, plus this fraction of the rest.
_SCREENED_PART = Fraction(1, 16)

_MIN_KEY_AGG = "min_by(key, struct(key.doc_id IS NULL, key))"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words has one
    shingle. Null or blank text has no shingles and matches nothing. Repeated rows are treated as ordinary
    duplicates, and columns other than ``doc_id`` and ``text`` are ignored. ``tile_sets`` and ``tile_shingles``
    control the amount of work per tree and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_sets: int = 128
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in its component.

        Sets that are already connected are not compared, so a large near-duplicate cluster takes linear work.
        """
        return self._labelled(docs).select("key.doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ID in each connected component. Rows without words are always kept."""
        labelled = self._labelled(docs).where("n_shingles > 0")
        keys = materialize_table(
            aggregate(
                labelled.groupBy("key"), leads="bool_or(leads)", repeated="count(*) > 1"
            )
        )
        unique_docs = exclude_rows_by_key(docs, keys.where("repeated OR NOT leads"))
        duplicate_keys = keys.where("repeated AND leads").select("key")
        if duplicate_keys.isEmpty():
            return unique_docs
        rows = docs.selectExpr(f"{ROW_KEY} AS key", "struct(*) AS row").join(
            runtime.broadcast_if_small(duplicate_keys), "key"
        )
        return unique_docs.union(
            aggregate(rows.groupBy("key"), row="min_by(row, to_json(row))").select(
                "row.*"
            )
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and a mapping from each row to its set.

        A set is identified by the minimum ID among its documents. Each pair appears once as
        ``(left_id, right_id, similarity)``, and the mapping is ``(doc_id, n_shingles, set_id)``. A cluster of n
        distinct near-duplicates has about n^2/2 pairs, so prefer `components` unless the pairs are needed.
        """
        with runtime.scratch(docs.sparkSession) as folder, freeing_shuffles(
            docs.sparkSession
        ):
            rows, nodes, sets = self._sets(docs, folder)
            members = self._members(sets, folder).selectExpr(
                "*", "pmod(xxhash64(node), chunks) AS chunk"
            )
            tiles = members.selectExpr(
                "*", "explode(sequence(0, chunks - 1)) AS other"
            ).selectExpr(
                "xxhash64(cell, least(chunk, other), greatest(chunk, other)) AS tile",
                *(
                    "node",
                    "reach",
                    "node AS root",
                    "chunk <= other AS probes",
                    "chunk >= other AS indexed",
                ),
            )
            edges = self._links(tiles, sets, spanning=False).distinct()
            for endpoint in ("node", "neighbour"):
                edges = edges.join(
                    nodes.selectExpr(
                        f"node AS {endpoint}", f"key.doc_id AS {endpoint}_id"
                    ),
                    endpoint,
                )
            id_pairs = edges.selectExpr(
                "least(node_id, neighbour_id) AS left_id",
                "greatest(node_id, neighbour_id) AS right_id",
                "similarity",
            )
            set_ids = nodes.selectExpr("digest", "key.doc_id AS set_id")
            membership = join_skewed(rows, set_ids, ["digest"], "left").selectExpr(
                "key.doc_id",
                "size AS n_shingles",
                "coalesce(set_id, key.doc_id) AS set_id",
            )
            return materialize_table(id_pairs), materialize_table(membership)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _least_overlap(self) -> str:
        """SQL expression for the minimum overlap that a set of ``size`` shingles must have with any match."""
        return (
            f"((size * {self._ratio.numerator} - 1) div {self._ratio.denominator} + 1)"
        )

    def _labelled(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``n_shingles``, ``component_id`` and ``leads`` (represents its component) per row."""
        with runtime.scratch(docs.sparkSession) as folder, freeing_shuffles(
            docs.sparkSession
        ):
            rows, nodes, sets = self._sets(docs, folder)
            roots = self._roots(self._members(sets, folder), sets, folder)
            set_roots = nodes.join(roots, "node", "left").selectExpr(
                "digest", "key", "coalesce(root, node) AS root"
            )
            set_roots = materialize_table(set_roots, folder)
            representatives = aggregate(set_roots.groupBy("root"), leader=_MIN_KEY_AGG)
            set_labels = join_skewed(
                set_roots.drop("key"),
                materialize_table(representatives, folder),
                ["root"],
            )
            labelled = join_skewed(rows, set_labels, ["digest"], "left").selectExpr(
                "key",
                "size AS n_shingles",
                "coalesce(leader, key).doc_id AS component_id",
                "key = leader AS leads",
            )
            return materialize_table(labelled)

    def _sets(
        self, docs: DataFrame, folder: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set digest, a ``node`` ID per distinct set, and the shingles of the candidate sets."""
        texts = docs.selectExpr(f"{ROW_KEY} AS key", f"{TEXT_OR_EMPTY} AS text")
        schema = f"key {texts.schema['key'].dataType.simpleString()}, digest binary, size long, least array<long>"
        rows = materialize_table(texts.mapInArrow(self._summarize, schema), folder)
        distinct_sets = aggregate(
            rows.where("size > 0").groupBy("digest"),
            key=_MIN_KEY_AGG,
            size="first(size)",
            least="first(least)",
        )
        nodes = materialize_table(
            distinct_sets.selectExpr("*", "monotonically_increasing_id() AS node"),
            folder,
        )

        by_shingle = nodes.selectExpr("node", "explode(least) AS shingle").groupBy(
            "shingle"
        )
        unique_counts = (
            aggregate(by_shingle, node="min(node)", sets="count(*)")
            .where("sets = 1")
            .groupBy("node")
            .count()
        )
        candidates = nodes.join(unique_counts, "node", "left").where(
            f"size - nvl(count, 0) >= {self._least_overlap}"
        )
        candidates = materialize_table(candidates.select("key", "node"), folder)

        node_texts = (
            texts.join(candidates.hint("shuffle_hash"), "key")
            .dropDuplicates(["key"])
            .select("node", "text")
        )
        sets = materialize_table(
            node_texts.mapInArrow(
                self._shingle, "node long, size long, shingles array<long>"
            ),
            folder,
        )
        return rows.drop("least"), nodes.drop("least"), sets

    def _summarize(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each set's digest, size and prefix (``least``), which holds a known fraction of any match's overlap."""
        threshold = self._ratio
        for batch in limit_batch_bytes(batches, "text", 4 << 20):
            sets = build_shingle_sets(batch["text"], self.width)
            min_overlaps = (ceil(threshold * len(shingles)) for shingles in sets)
            prefixes = [
                s[: len(s) - overlap + ceil(_SCREENED_PART * overlap)]
                for s, overlap in zip(sets, min_overlaps)
            ]
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "size": sizes,
                    "least": _to_list_array(prefixes),
                }
            )

    def _shingle(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", 4 << 20):
            sets = build_shingle_sets(batch["text"], self.width)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": list(map(len, sets)),
                    "shingles": _to_list_array(sets),
                }
            )

    def _members(self, sets: DataFrame, folder: str) -> DataFrame:
        """Return the nodes in each ``cell``, with its number of ``chunks`` and its most typical member (``hub``).

        ``reach`` is an upper bound on a node's overlap with any match whose rarest shared shingle is in this cell.
        """
        shingles = sets.selectExpr("node", "explode(shingles) AS shingle")
        frequencies = aggregate(
            shingles.groupBy("shingle"), frequency="count(*)", cell="min(node)"
        ).where("frequency > 1")
        shared = join_skewed(
            shingles,
            materialize_table(frequencies, folder).hint("shuffle_hash"),
            ["shingle"],
        )
        ranked = (
            shared.groupBy("node", "frequency", "cell")
            .count()
            .join(sets.select("node", "size"), "node")
        )
        ranked = ranked.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY node ORDER BY frequency DESC, cell) AS reach",
        )
        assignments = ranked.where(f"reach >= {self._least_overlap}").groupBy(
            "node", "size", "cell"
        )
        assignments = materialize_table(
            aggregate(assignments, reach="max(reach)"), folder
        )

        cells = aggregate(
            assignments.groupBy("cell"),
            members="count(*)",
            smallest="min(size)",
            hub="max_by(node, struct(reach / size, node))",
            chunks=f"greatest(ceil(count(*) / {self.tile_sets}), ceil(sum(size) / {self.tile_shingles}))",
        )
        members = join_skewed(
            assignments, materialize_table(cells.where("members > 1"), folder), ["cell"]
        ).where(
            f"reach * {self._ratio.denominator} >= (size + smallest - reach) * {self._ratio.numerator}"
        )
        return materialize_table(
            members.selectExpr(
                "cell", "node", "reach", "hub", "least(chunks, members) AS chunks"
            ),
            folder,
        )

    def _roots(self, members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
        """Return the component ``root`` of every matched node, excluding the roots themselves.

        Each chunk of a cell is first joined with itself and the cell's hub, which connects most of a near-duplicate
        cluster. Only nodes left outside the hub's component (``stray``) are then compared with the other chunks.
        """
        chunk_ids_expr = "if(node = hub, sequence(0, chunks - 1), array(pmod(xxhash64(node), chunks)))"
        tiles = members.selectExpr(
            "*", f"explode({chunk_ids_expr}) AS chunk"
        ).selectExpr(
            "xxhash64(cell, chunk) AS tile",
            "node",
            "reach",
            "node AS root",
            "true AS probes",
            "true AS indexed",
        )
        roots = find_connected_components(
            self._links(tiles, sets, spanning=True), folder=folder
        )
        if members.where("chunks > 1").isEmpty():
            return roots

        chunked = members.where("chunks > 1").join(roots, "node", "left")
        chunked = materialize_table(
            chunked.selectExpr("* EXCEPT (root)", "coalesce(root, node) AS root"),
            folder,
        )
        hub_roots = aggregate(
            chunked.groupBy("cell"),
            main="max(if(node = hub, root, -1))",
            members="count(*)",
        )
        chunked = join_skewed(
            chunked, materialize_table(hub_roots, folder), ["cell"]
        ).selectExpr("*", "root != main AS stray")
        bands = aggregate(
            chunked.where("stray").groupBy("cell"),
            bands="ceil(count(*) * max(chunks / members))",
        )
        bands = materialize_table(bands, folder)
        if bands.isEmpty():
            return roots

        chunked = join_skewed(chunked, bands, ["cell"])
        probe_side = chunked.where("stray").selectExpr(
            "*",
            "pmod(xxhash64(node), bands) AS band",
            "explode(sequence(0, chunks - 1)) AS chunk",
            "true AS probes",
        )
        index_side = chunked.selectExpr(
            "*",
            "explode(sequence(0, bands - 1)) AS band",
            "pmod(xxhash64(node), chunks) AS chunk",
            "false AS probes",
        )
        tiles = probe_side.unionByName(index_side).selectExpr(
            "xxhash64(cell, band, chunk) AS tile",
            "node",
            "reach",
            "root",
            "probes",
            "NOT probes AS indexed",
        )
        edges = self._links(tiles, sets, spanning=True).select("node", "neighbour")
        return find_connected_components(
            edges.union(roots.select("node", "root")), folder=folder
        )

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        """Return verified edges between each tile's probe and indexed nodes; only a spanning forest if ``spanning``."""
        n_partitions = runtime.get_shuffle_partitions(tiles.sparkSession)
        partitioned = (
            tiles.join(sets, "node")
            .repartition(n_partitions, "tile")
            .sortWithinPartitions("tile", "node")
        )
        search = partial(_search_tiles, threshold=self._ratio, spanning=spanning)
        return partitioned.mapInArrow(
            search, "node long, neighbour long, similarity double"
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(array) for array in arrays])),
        np.concatenate(arrays),
    )


def _search_tiles(
    batches: Batches, threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
        ):
            if edges := list(
                _search_tile(batch.slice(start, end - start), threshold, spanning)
            ):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*edges)],
                    ["node", "neighbour", "similarity"],
                )


def _search_tile(
    tile: pa.RecordBatch, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    probes, indexed = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("probes", "indexed")
    )
    if len(tile) < 2 or not len(probes) or not len(indexed):
        return
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    vectors = build_count_vectors(sets, tile["reach"].to_numpy())
    left, right = CountTree(vectors.take(indexed)).candidates(
        vectors.take(probes), threshold
    )
    left, right = np.minimum(probes[left], indexed[right]), np.maximum(
        probes[left], indexed[right]
    )

    # Emit edges between the nodes' roots, which preserves connectivity and keeps the forest shallow.
    roots = tile["root"].to_numpy().copy()
    for i, j in dict.fromkeys(zip(left.tolist(), right.tolist())):
        if roots[i] == roots[j]:
            continue
        overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        total_size = len(sets[i]) + len(sets[j])
        if meets_similarity_threshold(overlap, total_size, threshold):
            min_root, max_root = sorted((int(roots[i]), int(roots[j])))
            yield max_root, min_root, overlap / (total_size - overlap)
            if spanning:
                roots[roots == max_root] = min_root

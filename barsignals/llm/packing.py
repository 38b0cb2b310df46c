"""Sequence packing: combine documents into training sequences that each match a target source mixture.

Each source is a queue of its documents' tokens, with the documents ordered by hash. Deficit round-robin interleaves
the queues into one stream, which is split into sequences, so only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate, is_in
from barsignals.llm.batches import (
    Batches,
    to_binary_array,
    limit_batch_bytes,
    flatten_strings,
    concat_ranges,
    find_run_starts,
)
from barsignals.llm.deficits import RoundSchedule
from barsignals.llm.encoding import Vocabulary
from barsignals.llm.tables import TEXT_OR_EMPTY, materialize_table
from barsignals.operators.skew import join_lookup

_PIECE_SCHEMA = "source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TURN_SCHEMA = "source string, start long, length long, ids binary, doc_tokens long, in_source long, round long"
_QUEUE_COLUMNS = [
    "doc_id",
    "source",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "queue",
    "ahead",
]


@dataclass(frozen=True)
class SequencePacker:
    """Packs each document's token IDs, followed by ``end_id``, into sequences of ``window`` tokens.

    ``mixture`` maps sources to positive weights. By default, and for sources missing from ``mixture``, the weight
    is the source's share of all tokens; only this default mixture can be sustained to the end of the stream. When
    a source is exhausted, the others continue in their relative proportions. The mixture is accurate to a few
    tokens in every ``windows_per_round`` sequences; values above one give longer pieces. The ``max_queues`` largest
    sources and those in ``mixture`` get dedicated queues. The rest share one queue, scheduled by a second level of
    deficit round-robin, so proportions are preserved for any number of sources. Each task computes offsets for
    about ``lane_tokens`` tokens of a queue.
    """

    vocabulary: Vocabulary
    window: int = 4096
    end_id: int = 2
    mixture: Mapping[str | None, float] | None = None
    windows_per_round: int = 1
    max_queues: int = 64
    lane_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 < weight < float("inf") for weight in (self.mixture or {}).values()
        ):
            raise ValueError(
                "weights must be positive; filter out the sources that aren't wanted"
            )

    def pieces(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per document piece. Every token belongs to exactly one piece.

        The columns are ``doc_id``, ``source``, the piece's ``start`` in its document, its ``length``, its ``ids``
        as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` in that sequence.
        Null text is treated as empty and yields only ``end_id``, null is a valid source, duplicate rows are all
        packed, and other columns are ignored. The result doesn't depend on how ``docs_df`` is partitioned.
        """
        doc_id_ddl = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"
        texts_df = docs_df.selectExpr(
            "doc_id", "string(source) AS source", f"{TEXT_OR_EMPTY} AS text"
        )
        encoded_df = materialize_table(
            texts_df.mapInArrow(
                self._encode,
                f"{doc_id_ddl}, source string, doc_tokens long, ids binary",
            )
        )
        queues_df, queue_totals, weights = self._queues(encoded_df)
        if not queue_totals.any():
            return runtime.create_local_df(
                docs_df.sparkSession, [], f"{doc_id_ddl}, {_PIECE_SCHEMA}"
            )
        rounds = RoundSchedule.plan(
            queue_totals, weights, self.window * self.windows_per_round
        )
        dedicated_df, shared_df = (
            encoded_df.join(F.broadcast(queues_df), F.expr("source <=> name"), how)
            for how in ("inner", "anti")
        )
        queued_df = self._lined_up(dedicated_df.drop("name")).selectExpr(
            "*", "0L AS start", "doc_tokens AS length"
        )
        queued_df = queued_df.select(*_QUEUE_COLUMNS)
        if queue_totals[-1]:
            queued_df = queued_df.union(
                self._shared_queue(shared_df, rounds, doc_id_ddl).select(
                    *_QUEUE_COLUMNS
                )
            )
        return queued_df.mapInArrow(
            partial(_split_into_pieces, rounds=rounds, window=self.window),
            f"{doc_id_ddl}, {_PIECE_SCHEMA}",
        )

    def sequences(self, pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``input_ids`` and ``piece_offsets`` for masking.

        A sequence is padded to ``window`` tokens unless its length is a power of two.
        """
        sequences_df = aggregate(
            pieces_df.groupBy("sequence_id"),
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, ids)))",
        )

        @F.arrow_udf("array<int>")
        def concat_and_pad(piece_lists: pa.Array) -> pa.Array:
            sequences = (
                np.frombuffer(b"".join(pieces.as_py()), "<i4") for pieces in piece_lists
            )
            return pa.array(
                [_pad_ids(ids, self.window, pad_id) for ids in sequences],
                pa.list_(pa.int32()),
            )

        offsets_col = F.col("parts.offset").alias("piece_offsets")
        return sequences_df.select(
            "sequence_id",
            "n_tokens",
            concat_and_pad("parts.ids").alias("input_ids"),
            offsets_col,
        )

    def _encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Tokenize each document and append ``end_id``. IDs are stored as uint16 if all IDs in the batch fit."""
        for batch, ids, offsets in self.vocabulary.encode(batches):
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            binary_ids = to_binary_array(
                ids.astype("<u2" if ids.max() < 1 << 16 else "<u4"), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "doc_tokens": np.diff(offsets),
                    "ids": binary_ids,
                }
            )

    def _queues(
        self, encoded_df: DataFrame
    ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return the sources with a dedicated ``queue``, and all queues' token counts and weights (shared queue last)."""
        mixture = self.mixture or {}
        source_sizes_df = aggregate(
            encoded_df.groupBy("source"), tokens="sum(doc_tokens)"
        )
        in_mixture = F.expr(
            f"if(source IS NULL, {None in mixture}, {is_in('source', set(mixture) - {None})})"
        )
        top_sources = source_sizes_df.orderBy(
            in_mixture.desc(), F.desc("tokens"), "source"
        ).take(self.max_queues + len(mixture))
        total_tokens = (
            aggregate(encoded_df, tokens="coalesce(sum(doc_tokens), 0)").first().tokens
        )

        queue_totals = np.array(
            [
                *(row.tokens for row in top_sources),
                total_tokens - sum(row.tokens for row in top_sources),
            ],
            np.int64,
        )
        weights = queue_totals / max(total_tokens, 1)
        weights[:-1] = [
            mixture.get(row.source, share) for row, share in zip(top_sources, weights)
        ]
        queue_rows = [
            (row.source, queue_id, row.tokens)
            for queue_id, row in enumerate(top_sources)
        ]
        schema = "name string, queue int, queue_tokens long"
        return (
            runtime.create_local_df(encoded_df.sparkSession, queue_rows, schema),
            queue_totals,
            weights,
        )

    def _lined_up(self, docs_df: DataFrame) -> DataFrame:
        """Add each document's token offset (``ahead``) in its ``queue``, returning runs of consecutive documents.

        A queue of ``queue_tokens`` tokens is range-partitioned into buckets (``lane``) by the hash that orders it.
        """
        hashed_df = docs_df.selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({self.seed}L, doc_id, doc_tokens), 11) AS place",
        )
        bucket_expr = f"floor(place / pow(2, 53) * (queue_tokens div {self.lane_tokens} + 1)) AS lane"
        return _add_queue_offsets(
            hashed_df.selectExpr("*", bucket_expr),
            "doc_tokens",
            "place, doc_id, ids, source",
        )

    def _shared_queue(
        self, docs_df: DataFrame, rounds: RoundSchedule, doc_id_ddl: str
    ) -> DataFrame:
        """Split the shared queue's documents by round-robin turn and add each part's token offset (``ahead``).

        Per-source totals stay in a table instead of being collected to the driver. Initial deficits are staggered;
        otherwise equal-sized sources would all emit their remainder tokens in the same round.
        """
        shared_queue_id = len(rounds.totals) - 1
        num_buckets = rounds.totals[shared_queue_id] // self.lane_tokens + 1
        source_sizes_df = aggregate(
            docs_df.groupBy("source"), queue_tokens="sum(doc_tokens)"
        ).selectExpr(
            "*",
            f"{shared_queue_id} AS queue",
            f"pmod(xxhash64({self.seed}L, source), {num_buckets}) AS lane",
        )
        with runtime.scratch(docs_df.sparkSession) as scratch_dir:
            # Wrap the source in a struct to make the join key null-safe.
            sources_df = _add_queue_offsets(
                materialize_table(source_sizes_df, scratch_dir),
                "queue_tokens",
                "source",
            ).selectExpr("struct(source) AS queue", "queue_tokens", "ahead AS deficit")
            queued_df = join_lookup(
                docs_df.selectExpr("*", "struct(source) AS queue"),
                materialize_table(sources_df, scratch_dir),
                ["queue"],
            )
            turns_df = materialize_table(
                self._lined_up(queued_df).mapInArrow(
                    partial(_split_by_turn, rounds=rounds),
                    f"{doc_id_ddl}, {_TURN_SCHEMA}",
                )
            )
        rounds_per_bucket = max(
            self.lane_tokens // (self.window * self.windows_per_round), 1
        )
        bucketed_df = turns_df.selectExpr(
            "*", f"{shared_queue_id} AS queue", f"round div {rounds_per_bucket} AS lane"
        )
        return _add_queue_offsets(bucketed_df, "length", "round, source, in_source")


def _add_queue_offsets(
    bucketed_df: DataFrame, size_col: str, order_by: str
) -> DataFrame:
    """Add ``ahead``, the exclusive prefix sum of ``size_col`` per ``queue``, ordered by ``lane`` and then ``order_by``.

    Only bucket totals are accumulated across a queue, in two stages, so no task processes much of even the largest.
    """
    bucket_totals_df = aggregate(
        bucketed_df.groupBy("queue", "lane"), tokens=f"sum({size_col})"
    ).selectExpr("*", "lane >> 8 AS road")
    group_offsets_df = aggregate(
        bucket_totals_df.groupBy("queue", "road"), tokens="sum(tokens)"
    ).selectExpr(
        "queue",
        "road",
        "sum(tokens) OVER (PARTITION BY queue ORDER BY road) - tokens AS before_road",
    )
    bucket_offsets_df = bucket_totals_df.join(
        group_offsets_df, ["queue", "road"]
    ).selectExpr(
        "queue",
        "lane",
        "before_road + sum(tokens) OVER (PARTITION BY queue, road ORDER BY lane) - tokens AS before",
    )
    bucket_window = (
        f"OVER (PARTITION BY queue, lane ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    )
    return bucketed_df.join(
        bucket_offsets_df.hint("merge"), ["queue", "lane"]
    ).selectExpr(
        *bucketed_df.columns,
        f"before + sum({size_col}) {bucket_window} - {size_col} AS ahead",
    )


def _split_by_turn(batches: Batches, rounds: RoundSchedule) -> Iterator[pa.RecordBatch]:
    """Split the shared queue's documents at their source's turn boundaries and assign each part a ``round``.

    For every token scheduled from the shared queue, a source's deficit grows by its share of that queue.
    Deficits are integers scaled by the shared queue's token count, so the shares are exact.
    """
    shared_queue_id = len(rounds.totals) - 1
    shared_tokens = int(rounds.totals[-1])
    for batch in limit_batch_bytes(batches, "ids", 1 << 18):
        source_offsets, sizes, quantum = (
            batch[name].to_numpy() for name in ("ahead", "doc_tokens", "queue_tokens")
        )
        # Use Python integers because this product can overflow int64.
        required_credit = (
            (source_offsets.astype(object) + 1) * shared_tokens
            - batch["deficit"].to_numpy()
            - 1
        )
        first_due_position = (required_credit // quantum).astype(np.int64)
        remainder = (required_credit % quantum).astype(np.int64)
        step, step_remainder = np.divmod(shared_tokens, quantum)
        row_indices = np.repeat(np.arange(len(batch)), sizes)
        token_indices = concat_ranges(np.zeros_like(sizes), sizes)
        due_positions = (
            first_due_position[row_indices]
            + token_indices * step[row_indices]
            + (remainder[row_indices] + token_indices * step_remainder[row_indices])
            // quantum[row_indices]
        )
        token_rounds = rounds.round_serving(shared_queue_id, due_positions)

        split_points = find_run_starts(row_indices, token_rounds)
        row_indices = row_indices[split_points]
        starts = token_indices[split_points]
        data, byte_offsets = flatten_strings(batch["ids"])
        byte_starts = (
            byte_offsets[row_indices]
            + starts * (np.diff(byte_offsets) // sizes)[row_indices]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "source": batch["source"].take(row_indices),
                "start": starts,
                "length": np.diff(split_points, append=len(token_indices)),
                "ids": to_binary_array(data, np.append(byte_starts, len(data))),
                "doc_tokens": sizes[row_indices],
                "in_source": source_offsets[row_indices] + starts,
                "round": token_rounds[split_points],
            }
        )


def _split_into_pieces(
    batches: Batches, rounds: RoundSchedule, window: int
) -> Iterator[pa.RecordBatch]:
    """Split runs of consecutive documents, or document parts, at row, queue turn and sequence boundaries."""
    for batch in limit_batch_bytes(batches, "ids", 1 << 18):
        queue_ids, queue_offsets, sizes, starts = (
            batch[name].to_numpy() for name in ("queue", "ahead", "length", "start")
        )
        data, byte_offsets = flatten_strings(batch["ids"])
        bytes_per_id = np.diff(byte_offsets) // sizes
        gaps = queue_offsets - (np.cumsum(sizes) - sizes)
        for run_start, run_end in pairwise(
            [*find_run_starts(queue_ids, gaps, bytes_per_id), len(batch)]
        ):
            ids = (
                data[byte_offsets[run_start] : byte_offsets[run_end]]
                .view(f"<u{bytes_per_id[run_start]}")
                .astype("<u4")
            )
            begin = queue_offsets[run_start]
            end = queue_offsets[run_start] + len(ids)
            turn_starts, stream_positions = rounds.turns(
                queue_ids[run_start], begin, end
            )
            shift_changes = find_run_starts(stream_positions - turn_starts)
            turn_starts, shifts = (
                turn_starts[shift_changes],
                (stream_positions - turn_starts)[shift_changes],
            )

            first_boundaries = (turn_starts + shifts) // window + 1
            boundary_counts = (
                (np.append(turn_starts[1:], end) + shifts - 1) // window
                + 1
                - first_boundaries
            )
            sequence_starts = concat_ranges(
                first_boundaries, boundary_counts
            ) * window - np.repeat(shifts, boundary_counts)
            split_points = np.unique(
                np.concatenate(
                    [turn_starts, queue_offsets[run_start:run_end], sequence_starts]
                )
            )

            row_indices = (
                run_start
                + np.searchsorted(
                    queue_offsets[run_start:run_end], split_points, side="right"
                )
                - 1
            )
            stream_offsets = (
                split_points
                + shifts[np.searchsorted(turn_starts, split_points, side="right") - 1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "source": batch["source"].take(row_indices),
                    "start": starts[row_indices]
                    + split_points
                    - queue_offsets[row_indices],
                    "length": np.diff(split_points, append=end),
                    "ids": to_binary_array(ids, np.append(split_points, end) - begin),
                    "doc_tokens": batch["doc_tokens"].take(row_indices),
                    "sequence_id": stream_offsets // window,
                    "offset": stream_offsets % window,
                }
            )


def _pad_ids(ids: np.ndarray, window: int, pad_id: int) -> np.ndarray:
    return (
        ids
        if len(ids).bit_count() == 1
        else np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
    )

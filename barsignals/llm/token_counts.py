"""Exact token counts, including for texts that are too long to encode in a single call.

A long text is split into overlapping chunks that can be encoded on any executor. The split points (``seam``) are
arbitrary, so a chunk's first and last tokens may be wrong. However, a tokenizer carries no state across pre-token
boundaries. The first chunk is correct up to its last few boundaries; if the next chunk shares one of the earlier
ones, it is correct from that point on, and so on through the text. The counts are spliced at these shared
boundaries. An overlap with no shared boundary is widened and retried, until the two chunks are eventually merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.llm.batches import Batches, limit_batch_bytes, lengths_to_offsets
from barsignals.llm.encoding import Vocabulary
from barsignals.llm.tables import TEXT_OR_EMPTY, materialize_table

_CHUNK_COLUMNS = ["row", "seam", "overlap", "next_seam", "end"]
_CHUNK_WINDOW = "OVER (PARTITION BY row ORDER BY seam)"
_BOUNDARY_FIELDS = ["position", "before", "token"]
_BOUNDARIES_TYPE = "array<struct<position: long, before: long, token: long>>"
_OVERLAP_GROWTH_FACTOR = 8

# Maximum pre-tokenizer lookahead past a boundary (e.g. for the contraction 'll), excluding special tokens.
_LOOKAHEAD = 4


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, ``n_tokens`` and number of spliced chunks ``n_chunks``.

    The count equals that of tokenizing the whole text without adding special tokens, regardless of
    ``chunk_chars`` and the initial ``overlap``. Null text is treated as empty, duplicate rows are each
    counted, and other columns are ignored.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most chunk_chars")
    texts = docs.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text")
    is_long = f"octet_length(text) > {chunk_chars + overlap}"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, n_chunks long"
    short_counts = texts.where(f"NOT {is_long}").mapInArrow(
        partial(_count_unchunked_texts, vocabulary=vocabulary), schema
    )

    with runtime.scratch(docs.sparkSession) as scratch_dir:
        long_texts = texts.where(is_long).selectExpr(
            "*",
            "monotonically_increasing_id() AS row",
            "length(text) AS chars",
            "bigint(octet_length(text)) AS n_bytes",
        )
        long_texts = materialize_table(long_texts, scratch_dir)
        long_counts = _count_chunked_texts(
            long_texts, vocabulary, chunk_chars, overlap, scratch_dir
        )
        return short_counts.union(
            materialize_table(
                long_texts.join(long_counts, "row").select(*short_counts.columns)
            )
        )


def _count_chunked_texts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    stride: int,
    overlap: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``row``. Retries re-encode only the chunks next to a failed splice."""
    split_points = texts.selectExpr(
        "row",
        "chars",
        f"explode(sequence(0, greatest(chars - {overlap}, 0), {stride})) AS seam",
        f"{overlap} AS overlap",
    )
    encoded = None
    while True:
        chunks = split_points.selectExpr(
            "*",
            f"coalesce(lead(seam) {_CHUNK_WINDOW}, chars) AS next_seam",
            f"least(lead(seam + overlap) {_CHUNK_WINDOW}, chars) AS end",
        )
        if encoded is None:
            encoded = _encode(chunks, texts, vocabulary)
        else:
            reencoded = _encode(
                chunks.join(encoded, _CHUNK_COLUMNS, "left_anti"), texts, vocabulary
            )
            encoded = (
                encoded.join(chunks, _CHUNK_COLUMNS, "left_semi")
                .drop("splice")
                .unionByName(reencoded)
            )

        splice_offsets_expr = """flatten(transform(earlier, a -> transform(
            filter(head, b -> b.position = a.position AND b.token = a.token), b -> a.before - b.before)))"""
        spliced = encoded.selectExpr(
            "*", f"lag(tail) {_CHUNK_WINDOW} AS earlier"
        ).selectExpr(
            "* EXCEPT (earlier)",
            f"if(seam = 0, 0, get({splice_offsets_expr}, 0)) AS splice",
        )
        encoded = materialize_table(spliced, scratch_dir)
        if encoded.where("splice IS NULL").isEmpty():
            # `splice` is the offset that converts a chunk's token indices to those of the previous chunk.
            total_tokens_expr = "sum(splice) + max_by(n_tokens, seam)"
            return aggregate(
                encoded.groupBy("row"), n_tokens=total_tokens_expr, n_chunks="count(*)"
            )
        widened_overlap_expr = f"if(splice IS NULL, overlap * {_OVERLAP_GROWTH_FACTOR}, overlap) AS overlap"
        split_points = encoded.selectExpr(
            "row", "chars", "seam", widened_overlap_expr
        ).where(f"overlap <= {stride}")


def _encode(chunks: DataFrame, texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each chunk, adding ``n_tokens`` and the pre-token boundaries in its ``head`` and ``tail`` overlaps."""
    chunk_ddl = chunks.schema.toDDL().replace(" NOT NULL", "")
    chunks_by_row = aggregate(
        chunks.groupBy("row"),
        chunks=f"collect_list(struct({', '.join(chunks.columns)}))",
    )
    chunk_texts = (
        texts.join(chunks_by_row, "row")
        .select("text", "chunks")
        .mapInArrow(_slice_chunks, f"{chunk_ddl}, text string")
    )
    return chunk_texts.repartition(
        runtime.get_shuffle_partitions(texts.sparkSession), "row", "seam"
    ).mapInArrow(
        partial(_find_boundaries, vocabulary=vocabulary),
        f"{chunk_ddl}, n_tokens long, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}",
    )


def _slice_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Slice texts into chunks in Python, since Spark's ``substring`` would rescan from the start for every chunk."""
    for batch in limit_batch_bytes(batches, "text"):
        texts_with_chunks = zip(batch["text"].to_pylist(), batch["chunks"].to_pylist())
        chunk_texts = [
            text[chunk["seam"] : chunk["end"]]
            for text, chunks in texts_with_chunks
            for chunk in chunks
        ]
        yield pa.RecordBatch.from_struct_array(batch["chunks"].flatten()).append_column(
            "text", pa.array(chunk_texts)
        )


def _find_boundaries(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in limit_batch_bytes(batches, "text"):
        encoder = encoder or vocabulary.encoder()
        counts, heads, tails = [], [], []
        for chunk in batch.to_pylist():
            segmentation = encoder.segment(
                chunk["text"],
                skipped=range(chunk["overlap"], chunk["next_seam"] - chunk["seam"]),
            )
            position = segmentation.position + chunk["seam"]
            boundaries = np.column_stack(
                [position, segmentation.before, segmentation.token]
            )
            # The chunk's end may truncate a special token or a contraction, which shifts the preceding boundary.
            stable_boundaries = boundaries[
                position < chunk["end"] - encoder.longest_special - _LOOKAHEAD
            ][:-1]
            counts.append(segmentation.n_tokens)
            heads.append(
                boundaries[
                    (position > chunk["seam"])
                    & (position < chunk["seam"] + chunk["overlap"])
                ]
            )
            tails.append(
                stable_boundaries[stable_boundaries[:, 0] > chunk["next_seam"]]
            )
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counts)
        )
        yield with_counts.append_column(
            "head", _build_boundary_arrays(heads)
        ).append_column("tail", _build_boundary_arrays(tails))


def _build_boundary_arrays(chunk_boundaries: list[np.ndarray]) -> pa.ListArray:
    boundaries = pa.StructArray.from_arrays(
        list(np.concatenate(chunk_boundaries).T), _BOUNDARY_FIELDS
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(rows) for rows in chunk_boundaries])),
        boundaries,
    )


def _count_unchunked_texts(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch, _, offsets in vocabulary.encode(batches):
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        counts = {
            "n_tokens": np.diff(offsets),
            "n_chunks": np.ones(len(batch), np.int64),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": n_bytes, **counts})

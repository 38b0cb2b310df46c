"""Exact substring deduplication: find and remove every long passage that occurs more than once in a corpus.

The corpus is too large for a single suffix array, so it is sharded such that identical passages are co-located:

1. Each window of ``length`` bytes is assigned an *anchor*, its minimizer: the fixed-length substring with the
   smallest hash. Identical windows get the same anchor. Consecutive windows that share an anchor form a *piece*.
2. A piece whose anchor is unique cannot contain a repeat. The remaining pieces are sharded by anchor, with at
   most two copies of each, regardless of how often they occur in the corpus.
3. Each shard builds a run-length Burrows-Wheeler index, whose matching statistics identify the repeated windows.

An anchor with many distinct pieces, such as a common footer, would skew its shard. Those pieces are flagged as
``crowded`` and reprocessed with whole windows as anchors, which leaves one distinct piece per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barsignals import runtime
from barsignals.functions.expressions import aggregate
from barsignals.llm.batches import (
    Batches,
    limit_batch_bytes,
    flatten_strings,
    find_run_starts,
    rebatch_by_key,
)
from barsignals.llm.run_index import RunIndex
from barsignals.llm.tables import ROW_KEY, TEXT_OR_EMPTY, materialize_table
from barsignals.operators.skew import join_skewed

_BYTES_IF_HAS_SPANS = "if(size(spans) > 0, bytes, NULL)"
_PIECE_KEY = ["anchor", "digest"]
_MATCH_SCHEMA = pa.schema(
    {
        "anchor": "int64",
        "digest": "int64",
        "begin": "int32",
        "end": "int32",
        "copies": "int64",
        "bytes": "binary",
    }
)
_WINDOWS_PER_BLOCK = 1 << 16
_SHARD_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


def find_repeats(
    docs: DataFrame, length: int = 200, max_variants: int = 1000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated ``spans`` (begin, end) and ``kept`` bytes.

    A byte of the UTF-8 text is repeated if it is part of a ``length``-byte substring that also occurs at another
    position, in the same row or any other. Every occurrence is reported, so duplicate rows match each other. Null
    text is treated as empty, and text shorter than ``length`` is kept in full. Other columns are ignored. Anchors
    with more than ``max_variants`` distinct pieces are split to avoid skew, which doesn't affect the result.
    """
    return _with_repeat_spans(
        docs.select("doc_id", "text"), length, max_variants
    ).select(
        "row.doc_id",
        F.expr("bigint(length(bytes))").alias("n_bytes"),
        "spans",
        F.coalesce(
            F.arrow_udf(_remove_spans_as_bytes, "binary")(
                F.expr(_BYTES_IF_HAS_SPANS), "spans"
            ),
            "bytes",
        ).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, max_variants: int = 1000
) -> DataFrame:
    """Remove the spans found by `find_repeats` from ``text``, along with any multi-byte character they split.

    A row is dropped if only whitespace remains after removal. Rows without repeats, including those with null
    text, are returned unchanged.
    """
    remove_spans_udf = F.arrow_udf(_remove_spans_as_text, "string").asNondeterministic()
    cleaned = _with_repeat_spans(docs, length, max_variants).select(
        "row", remove_spans_udf(F.expr(_BYTES_IF_HAS_SPANS), "spans").alias("rest")
    )
    remaining = cleaned.where(r"rest IS NULL OR rest RLIKE '\\S'")
    return remaining.select(
        F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
    ).select("row.*")


def _with_repeat_spans(docs: DataFrame, length: int, max_variants: int) -> DataFrame:
    if length < 1:
        raise ValueError("length must be positive")
    keyed_rows = docs.selectExpr(f"{ROW_KEY} AS key", "struct(*) AS row")
    texts = docs.selectExpr(
        f"{ROW_KEY} AS key", f"binary({TEXT_OR_EMPTY}) AS bytes", "1L AS copies"
    )
    with runtime.scratch(docs.sparkSession) as scratch_dir:
        spans = materialize_table(
            _merge_spans(
                _find_repeat_spans(
                    texts, length, max(1, 2 * length // 5), max_variants, scratch_dir
                )
            )
        )
    return keyed_rows.join(spans.hint("shuffle_hash"), "key", "left").selectExpr(
        "row",
        "binary(coalesce(row.text, '')) AS bytes",
        "coalesce(spans, array()) AS spans",
    )


def _find_repeat_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    max_variants: int,
    scratch_dir: str,
) -> DataFrame:
    """Return possibly overlapping spans ``(key, begin, end)`` covering the repeats in ``texts`` (key, bytes, copies)."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, anchor long, digest long, "
        "start int, size int, indent int, stretch int, copies long"
    )
    with runtime.scratch(texts.sparkSession) as pieces_dir:
        pieces = materialize_table(
            texts.mapInArrow(
                partial(_split_into_pieces, length=length, anchor_length=anchor_length),
                schema,
            ),
            pieces_dir,
        )
        repeated_anchors = (
            aggregate(pieces.groupBy("anchor"), copies="sum(copies)")
            .where("copies > 1")
            .select("anchor")
        )
        candidates = materialize_table(
            join_skewed(
                pieces,
                materialize_table(repeated_anchors, pieces_dir).hint("shuffle_hash"),
                ["anchor"],
            ),
            scratch_dir,
        )

    # All occurrences of a piece have the same bytes, so any one of them can represent it.
    first_occurrence_aggs = {
        name: f"first({name})" for name in ("key", "start", "size", "indent")
    }
    variants = materialize_table(
        aggregate(
            candidates.groupBy(*_PIECE_KEY),
            copies="sum(copies)",
            **first_occurrence_aggs,
        ),
        scratch_dir,
    )
    skewed_anchors = aggregate(
        variants.groupBy("anchor"),
        crowded=f"count(*) > {max_variants} AND {anchor_length < length}",
    )
    skewed_anchors = materialize_table(skewed_anchors.where("crowded"), scratch_dir)
    pieces_by_key = aggregate(
        join_skewed(variants, skewed_anchors, ["anchor"], "left").groupBy("key"),
        pieces="collect_list(struct(anchor, digest, start, size, indent, copies, crowded IS NOT NULL AS crowded))",
    )
    texts_with_pieces = texts.join(
        pieces_by_key.hint("shuffle_hash"), "key"
    ).dropDuplicates(["key"])
    pieces_with_bytes = texts_with_pieces.selectExpr(
        "inline(transform(pieces, p -> struct(p.anchor, p.digest, p.indent, p.copies, p.crowded,"
        " substring(bytes, p.start + 1, p.size)))) AS (anchor, digest, indent, copies, crowded, bytes)"
    )
    # Pieces of skewed anchors only pass through this stage, so partition them by digest to spread them evenly.
    shards = pieces_with_bytes.repartition(
        F.expr("if(crowded, digest, anchor)")
    ).sortWithinPartitions("crowded", "anchor")
    match_results = materialize_table(
        shards.mapInArrow(
            partial(_match_or_defer_pieces, length=length),
            from_arrow_schema(_MATCH_SCHEMA),
        ),
        scratch_dir,
    )
    piece_spans = match_results.where("end IS NOT NULL").select(
        *_PIECE_KEY, "begin", "end"
    )
    if not skewed_anchors.isEmpty():
        deferred_pieces = match_results.where("end IS NULL").selectExpr(
            "struct(anchor, digest) AS key", "bytes", "copies"
        )
        window_spans = _find_repeat_spans(
            deferred_pieces, length, length, max_variants, scratch_dir
        )
        # All windows of a piece overlap or are adjacent, so their union is a single span.
        merged_spans = aggregate(
            window_spans.groupBy("key.anchor", "key.digest"),
            begin="min(begin)",
            end="max(end)",
        )
        piece_spans = piece_spans.unionByName(
            materialize_table(merged_spans, scratch_dir)
        )
    matched_pieces = join_skewed(
        candidates, piece_spans.hint("shuffle_hash"), _PIECE_KEY
    )
    return matched_pieces.selectExpr(
        "key", "start + begin AS begin", "start + stretch + end AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per key. Each group holds the spans of one text."""
    window_template = "OVER (PARTITION BY key ORDER BY begin, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    with_start_flag = spans.selectExpr(
        "*",
        f"begin > coalesce(max(end) {window_template.format('1 PRECEDING')}, -1) AS opens",
    )
    with_span_id = with_start_flag.selectExpr(
        "*", f"count_if(opens) {window_template.format('CURRENT ROW')} AS span"
    )
    merged_spans = aggregate(
        with_span_id.groupBy("key", "span"), begin="min(begin)", end="max(end)"
    )
    return aggregate(
        merged_spans.groupBy("key"),
        spans="sort_array(collect_list(struct(begin, end)))",
    )


def _split_into_pieces(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, hashing block by block so that a long text needs no more memory than a short one.

    ``indent`` is the column at which a piece must start for all anchors to align. Periodic text produces
    consecutive copies of the same piece; these are collapsed into one row, where ``stretch`` is the distance in
    bytes from the start of the first copy to the start of the last.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(_WINDOWS_PER_BLOCK + length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    powers *= np.uint64(_HASH_BASE)
    for batch in limit_batch_bytes(batches, "bytes"):
        data, offsets = flatten_strings(batch["bytes"])
        text_boundaries = np.concatenate([offsets, offsets - length + 1])
        block_pieces = []
        for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BLOCK):
            block = data[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1]
            prefix_sums = np.cumulative_sum(
                block * powers[: len(block)], include_initial=True
            )
            hashes = (
                prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
            ) * inverse_powers[: len(prefix_sums) - anchor_length]
            minimizers = _find_minimizers(hashes, length - anchor_length + 1)
            boundaries_in_block = (
                text_boundaries[
                    (text_boundaries > block_start)
                    & (text_boundaries < block_start + len(minimizers))
                ]
                - block_start
            )
            starts = np.union1d(find_run_starts(minimizers), boundaries_in_block)
            anchors = minimizers[starts]
            block_pieces.append(
                (
                    starts + block_start,
                    np.diff(starts, append=len(minimizers)),
                    anchors - starts,
                    hashes[anchors],
                )
            )
        if not block_pieces:
            continue

        starts, window_counts, anchor_offsets, anchors = map(
            np.concatenate, zip(*block_pieces)
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        within_text = starts + length <= offsets[rows + 1]
        starts, window_counts, anchor_offsets, anchors, rows = (
            x[within_text]
            for x in (starts, window_counts, anchor_offsets, anchors, rows)
        )
        sizes, data_view = window_counts + length - 1, memoryview(data)
        slices = map(slice, starts.tolist(), (starts + sizes).tolist())
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(data_view[piece]) for piece in slices),
            np.uint64,
            len(starts),
        )

        run_starts = find_run_starts(rows, digests)
        run_lengths = np.diff(run_starts, append=len(rows))
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[run_starts]),
                "anchor": anchors[run_starts].view(np.int64),
                "digest": digests[run_starts].view(np.int64),
                "start": (starts - offsets[rows])[run_starts].astype(np.int32),
                "size": sizes[run_starts].astype(np.int32),
                "indent": (length - anchor_length - anchor_offsets[run_starts]).astype(
                    np.int32
                ),
                "stretch": ((run_lengths - 1) * window_counts[run_starts]).astype(
                    np.int32
                ),
                "copies": run_lengths * batch["copies"].to_numpy()[rows[run_starts]],
            }
        )


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window, comparing the hashes' upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _match_or_defer_pieces(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans from `_match_pieces`, then the pieces of skewed anchors with their bytes and a null span."""
    parts = (
        batch.filter(mask)
        for batch in batches
        for mask in (pc.invert(batch["crowded"]), batch["crowded"])
    )
    for is_skewed, pieces in groupby(
        filter(len, parts), key=lambda part: part["crowded"][0].as_py()
    ):
        for batch in pieces if is_skewed else _match_pieces(pieces, length):
            yield pa.RecordBatch.from_struct_array(
                batch.to_struct_array().cast(pa.struct(_MATCH_SCHEMA))
            )


def _match_pieces(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Index each shard and yield, for each matching piece, the span from its first to its last repeated window."""
    for shard in rebatch_by_key(
        limit_batch_bytes(batches, "bytes", _SHARD_BYTES), "anchor"
    ):
        data, offsets = flatten_strings(shard["bytes"])
        indents = shard["indent"].to_numpy()
        piece_indices = np.concatenate(
            [np.arange(len(shard)), np.flatnonzero(shard["copies"].to_numpy() > 1)]
        )
        index = RunIndex(
            data,
            offsets[piece_indices],
            np.diff(offsets)[piece_indices],
            indents[piece_indices],
        )

        begin = np.zeros(len(shard), np.int32)
        end = np.zeros(len(shard), np.int32)
        for column, match_lengths in index.matching_statistics():
            is_repeat = match_lengths[: len(shard)] >= length
            begin[is_repeat] = column
            end[is_repeat & (end == 0)] = column + length
        spans = {
            "anchor": shard["anchor"],
            "digest": shard["digest"],
            "begin": begin - indents,
            "end": end - indents,
        }
        yield pa.record_batch(spans).filter(end > 0)


def _slices_outside_spans(text: bytes, spans: list[dict[str, int]]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield text[position : span["begin"]]
        position = span["end"]
    yield text[position:]


def _iter_retained_slices(
    texts: pa.Array, spans: pa.Array
) -> Iterator[Iterator[bytes] | None]:
    return (
        (
            _slices_outside_spans(text.as_py(), text_spans.as_py())
            if text.is_valid
            else None
        )
        for text, text_spans in zip(texts, spans)
    )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [parts and b"".join(parts) for parts in _iter_retained_slices(texts, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_slices(texts, spans)
    ]
    return pa.array(cleaned_texts, pa.string())

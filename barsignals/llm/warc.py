"""Read and write web archives in the WARC format (ISO 28500) on any storage that Spark supports.

A task that starts reading mid-file can't distinguish a real record from one embedded in a payload. The reader
therefore splits files into *fragments* at every ``WARC/1.``, treats each fragment with a header as a candidate
record, and keeps only the candidates reachable from the start of the file by following content lengths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.files import StorageDirectory
from barsignals.functions.expressions import aggregate, literal
from barsignals.llm.chains import filter_reachable
from barsignals.llm.tables import freeing_shuffles, materialize_table
from barsignals.operators.skew import join_lookup, join_skewed

RESPONSE, REVISIT = "response", "revisit"

_MAGIC = "WARC/1."
_BLANK_LINE = "\r\n\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptArchiveError(ValueError):
    """Raised when a file's chain of records breaks before the end of the file."""


def write_pages(
    pages: DataFrame, path: str, captured_at: dt.datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to the new directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id is written as a response, as are any duplicates of that row, and
    the other pages as revisits. A null URL is written as an empty string, and line breaks in URLs are
    percent-encoded. Other columns are ignored. Record ids are derived from the content, so a retried task writes
    identical bytes.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    with_digest = payloads.selectExpr("*", "sha1(payload) AS sha1")
    digest_groups = with_digest.where(
        f"length(payload) >= {min_revisit_bytes}"
    ).groupBy("sha1")
    warc_date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    with runtime.scratch(pages.sparkSession) as scratch_dir, freeing_shuffles(
        pages.sparkSession
    ):
        duplicate_digests = materialize_table(
            aggregate(digest_groups, first_id="min(page_id)", pages="count(*)").where(
                "pages > 1"
            ),
            scratch_dir,
        )
        with_first_id = join_lookup(with_digest, duplicate_digests, ["sha1"], "left")
        with_revisit_flag = with_first_id.selectExpr(
            "*", "first_id IS NOT NULL AND NOT page_id <=> first_id AS revisits"
        )
        blocks = with_revisit_flag.selectExpr(
            "*",
            f"{literal(_HTTP_HEADER)} || if(revisits, '', string(payload)) AS block",
        )
        header_fields = {
            "WARC-Type": f"if(revisits, '{REVISIT}', '{RESPONSE}')",
            "WARC-Record-ID": _record_id(warc_date, "page_id"),
            "WARC-Date": f"'{warc_date}'",
            "WARC-Target-URI": r"replace(replace(coalesce(url, ''), '\r', '%0D'), '\n', '%0A')",
            "WARC-Page-ID": "string(page_id)",
            "WARC-Payload-Digest": f"'sha1:' || {_hex_to_base32('sha1')}",
            "WARC-Profile": f"if(revisits, '{_IDENTICAL_PAYLOAD_PROFILE}', NULL)",
            "WARC-Refers-To": f"if(revisits, {_record_id(warc_date, 'first_id')}, NULL)",
            "Content-Type": "'application/http;msgtype=response'",
            "Content-Length": "string(octet_length(block))",
        }
        header_lines = ", ".join(
            f"'{name}: ' || {value}" for name, value in header_fields.items()
        )
        records = blocks.selectExpr(
            rf"concat_ws('\r\n', '{_MAGIC}1', {header_lines}, '', block)"
        )
        records.write.text(path, lineSep=_BLANK_LINE)
    output_dir = StorageDirectory(pages.sparkSession, path)
    for name in output_dir.names():
        output_dir.put_in_place(output_dir / name, f"{name.removesuffix('.txt')}.warc")


def read_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the WARC files under ``path``, returning one row per record.

    Uncompressed files are split across tasks, while each gzipped file is read by a single task.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id``,
    the full ``header``, and the ``payload`` with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``.
    For HTTP messages, the payload is the body. If a file's record chain breaks before its end,
    `CorruptArchiveError` is raised; with ``strict=False``, the records before the break are returned instead.
    An empty directory produces no rows.
    """
    raw_fragments = spark.read.text(path, lineSep=_MAGIC).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS fragment",
        f"binary('{_MAGIC}' || value) AS bytes",
    )
    fragments = raw_fragments.selectExpr(
        "*", f"{_extract_header('bytes')} AS header"
    ).selectExpr(
        *raw_fragments.columns,
        "length(bytes) AS size",
        r"header RLIKE '^WARC/1[.][01]\r\n' AS opens",
        "nullif(octet_length(header), length(bytes)) AS header_size",
        f"try_cast({_extract_header_field('Content-Length', '[0-9]{1,15}')} AS long) AS content_length",
    )
    fragments = materialize_table(fragments)

    with runtime.scratch(spark) as scratch_dir:
        fragment_offsets = materialize_table(
            _add_fragment_offsets(fragments.drop("bytes")), scratch_dir
        )
        candidates = fragment_offsets.where("successor IS NOT NULL").select(
            "file", "block", "offset", "successor"
        )
        assignments = materialize_table(
            _assign_fragments_to_records(
                fragment_offsets,
                materialize_table(
                    filter_reachable(candidates, scratch_dir), scratch_dir
                ),
            )
        )
    if strict and (
        orphan := assignments.where("record IS NULL AND offset + size > 0").first()
    ):
        raise CorruptArchiveError(
            f"no chain of records leads to byte {max(orphan.offset, 0)} of {orphan.file}"
        )

    # Nearly all records are a single fragment. Parse them before the join so that unused payloads aren't shuffled.
    single_fragment_records = _parse_records(
        fragments.select("fragment", "bytes")
    ).join(
        assignments.where("size = successor - record").select(
            "fragment", "file", "offset"
        ),
        "fragment",
    )
    record_parts = assignments.where("size < successor - record").select(
        "fragment", "record"
    )
    reassembled = aggregate(
        fragments.join(runtime.broadcast_if_small(record_parts), "fragment").groupBy(
            "file", "record"
        ),
        bytes="binary(array_join(sort_array(collect_list(struct(block, fragment, string(bytes) AS part))).part, ''))",
    )
    multi_fragment_records = _parse_records(
        reassembled.withColumnRenamed("record", "offset")
    )
    return multi_fragment_records.unionByName(single_fragment_records.drop("fragment"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisits to their original responses, returning one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. The size
    and digest describe the full payload, so a revisit inherits them from its response, and its ``refers_to`` is
    that response's ``page_id``. All three are null if the response is missing from ``records``.
    """
    responses = records.where(f"record_type = '{RESPONSE}'")
    targets = aggregate(
        responses.groupBy("record_id"),
        target="min(struct(page_id, payload_bytes, payload_digest))",
    )
    revisits = records.where(f"record_type = '{REVISIT}'")
    revisits = revisits.selectExpr("page_id", "record_type", "refers_to AS record_id")
    resolved = join_skewed(
        materialize_table(revisits), materialize_table(targets), ["record_id"], "left"
    ).selectExpr(
        "page_id",
        "target.payload_bytes",
        "target.payload_digest",
        "record_type",
        "target.page_id AS refers_to",
    )
    return resolved.union(responses.selectExpr(*resolved.columns[:-1], "bigint(NULL)"))


def _add_fragment_offsets(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's byte ``offset`` and, for candidate records, the next record's offset (``successor``).

    A fragment is a candidate if it could start a record that fits within the file. Data before the first magic
    string gets a negative offset. The magic string can also occur inside a header, e.g. in a URL, so the header end
    and content length are backfilled from their next occurrences in the file.
    """
    block_offsets = aggregate(
        fragments.groupBy("file", "block"), total="sum(size)"
    ).selectExpr(
        "file",
        "block",
        f"sum(total) OVER (PARTITION BY file ORDER BY block) - total - {len(_MAGIC)} AS base",
        f"sum(total) OVER (PARTITION BY file) - {len(_MAGIC)} AS file_size",
    )
    with_offsets = fragments.join(block_offsets, ["file", "block"]).selectExpr(
        "*",
        "base + sum(size) OVER (PARTITION BY file, block ORDER BY fragment) - size AS offset",
    )
    with_header_info = _fill_last_non_null(
        with_offsets,
        "DESC",
        header_end="offset + header_size",
        stated="if(content_length IS NULL, NULL, struct(offset, content_length))",
    )
    successor_expr = f"header_end + stated.content_length + {2 * len(_BLANK_LINE)}"
    is_candidate = f"opens AND offset >= 0 AND stated.offset < header_end AND {successor_expr} <= file_size"
    return with_header_info.selectExpr(
        "file",
        "block",
        "fragment",
        "offset",
        "size",
        f"if({is_candidate}, {successor_expr}, NULL) AS successor",
    )


def _assign_fragments_to_records(fragments: DataFrame, records: DataFrame) -> DataFrame:
    """Label each fragment with the offset of its enclosing ``record``, if any, and that record's ``successor``."""
    with_record_starts = fragments.drop("successor").join(
        records, ["file", "block", "offset"], "left"
    )
    with_spans = _fill_last_non_null(
        with_record_starts,
        "ASC",
        span="if(successor IS NULL, NULL, struct(offset, successor))",
    )
    record_expr = "if(offset < span.successor, span.offset, NULL) AS record"
    return with_spans.selectExpr(
        "file", "fragment", "offset", "size", record_expr, "span.successor"
    )


def _fill_last_non_null(
    fragments: DataFrame, direction: str, **exprs: str
) -> DataFrame:
    """Add ``exprs`` as columns, forward-filled (``ASC``) or backfilled (``DESC``) within each file, block by block."""
    within_block_window = f"OVER (PARTITION BY file, block ORDER BY offset {direction} ROWS UNBOUNDED PRECEDING)"
    across_blocks_window = f"OVER (PARTITION BY file ORDER BY block {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    agg_func = "max_by" if direction == "ASC" else "min_by"
    block_aggs = {
        name: f"{agg_func}({expr}, if({expr} IS NULL, NULL, offset))"
        for name, expr in exprs.items()
    }
    carry_over = aggregate(fragments.groupBy("file", "block"), **block_aggs).selectExpr(
        "file",
        "block",
        *(f"last({name}, true) {across_blocks_window} AS {name}" for name in exprs),
    )
    return fragments.join(carry_over, ["file", "block"]).selectExpr(
        *fragments.columns,
        *(
            f"coalesce(last({expr}, true) {within_block_window}, {name}) AS {name}"
            for name, expr in exprs.items()
        ),
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse complete records, replacing the ``bytes`` column with their header and payload fields."""
    passthrough_cols = [name for name in records.columns if name != "bytes"]
    separator_length = len(_BLANK_LINE)
    block_expr = f"substring(bytes, octet_length(header) + {separator_length + 1}, length(bytes) - octet_length(header) - {2 * separator_length})"
    body_expr = f"substring(block, octet_length({_extract_header('block')}) + {separator_length + 1})"
    return (
        records.selectExpr("*", f"{_extract_header('bytes')} AS header")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            f"if({_extract_header_field('Content-Type')} ILIKE 'application/http%', {body_expr}, block) AS payload",
        )
        .selectExpr("*", "sha1(payload) AS sha1")
        .selectExpr(
            *passthrough_cols,
            f"{_extract_header_field('WARC-Type')} AS record_type",
            f"{_extract_header_field('WARC-Record-ID')} AS record_id",
            f"{_extract_header_field('WARC-Refers-To')} AS refers_to",
            f"{_extract_header_field('WARC-Target-URI')} AS url",
            f"try_cast({_extract_header_field('WARC-Page-ID')} AS long) AS page_id",
            "header",
            "payload",
            "bigint(length(payload)) AS payload_bytes",
            f"{_hex_to_base32('sha1')} AS payload_digest",
        )
    )


def _extract_header(message: str) -> str:
    return f"substring_index(string({message}), {literal(_BLANK_LINE)}, 1)"


def _extract_header_field(name: str, value_pattern: str = "[^\r\n]*") -> str:
    """Return SQL that extracts a field's value from ``header``, or null if absent. Names are case-insensitive."""
    pattern = literal(f"(?i)\r\n{name}:[ \t]*({value_pattern})")
    return f"get(regexp_extract_all(header, {pattern}), 0)"


def _record_id(date: str, page_id_col: str) -> str:
    """Return SQL for a record's name-based UUID, derived from the date, payload digest ``sha1`` and page id."""
    digest = f"md5(concat_ws(' ', '{date}', sha1, {page_id_col}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _hex_to_base32(sha1_col: str) -> str:
    """Return SQL that converts a hexadecimal SHA-1 to RFC 4648 base32, five bytes at a time."""
    groups = " || ".join(
        f"lpad(conv(substring({sha1_col}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate({groups}, '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"

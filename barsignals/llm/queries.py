"""Queries that run each operator on a dataset with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.llm import urls, warc
from barsignals.llm.decontamination import Decontaminator
from barsignals.llm.encoding import Vocabulary
from barsignals.llm.importance import ImportanceSampler
from barsignals.llm.jaccard import JaccardJoin
from barsignals.llm.packing import SequencePacker
from barsignals.llm.quality_rules import QualityRules
from barsignals.llm.repeats import find_repeats
from barsignals.llm.token_counts import count_tokens
from barsignals.sources.dataset import Dataset

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labeled high quality, and flag those selected by resampling."""
    dataset = Dataset(spark, data_dir)
    return ImportanceSampler().classify(
        dataset.table("documents"), dataset.table("labels")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences that each match the source mixture of the corpus."""
    pieces_df = SequencePacker(Vocabulary.load(spark, PACKING_TOKENIZER)).pieces(
        Dataset(spark, data_dir).table("documents")
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names and units."""
    dataset = Dataset(spark, data_dir)
    return Decontaminator().report(
        dataset.table("documents"), dataset.table("benchmark")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a 0.85 Jaccard threshold on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        Dataset(spark, data_dir).table("documents")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back and resolve revisits."""
    archive_dir = output_dir or runtime.new_temp_path(spark, "warc")
    warc.write_pages(
        Dataset(spark, data_dir).table("pages"),
        archive_dir,
        captured_at=dt.datetime.now(dt.UTC),
    )
    return warc.resolve_revisits(warc.read_records(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by its base counts and its distance from its language's reference distributions."""
    return QualityRules().apply(Dataset(spark, data_dir).table("documents"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes from all documents, and summarize the removed and remaining text."""
    return find_repeats(Dataset(spark, data_dir).table("documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.begin) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents with more than 1,024."""
    counts_df = count_tokens(
        Dataset(spark, data_dir).table("documents"),
        Vocabulary.load(spark, COUNTING_TOKENIZER),
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules_df = runtime.create_local_df(spark, URL_RULES, urls.RULE_SCHEMA)
    return urls.apply_url_rules(Dataset(spark, data_dir).table("pages"), rules_df)

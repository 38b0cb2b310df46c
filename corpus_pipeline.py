"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the auxiliary tables. Every
stage except the last returns the retained documents with the same columns. Nulls, duplicate rows and empty tables
are handled as documented by each stage's operator, and extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.decontamination import Decontaminator
from barsignals.llm.encoding import Vocabulary
from barsignals.llm.importance import ImportanceSampler
from barsignals.llm.jaccard import JaccardJoin
from barsignals.llm.packing import SequencePacker
from barsignals.llm.queries import PACKING_TOKENIZER
from barsignals.llm.repeats import remove_repeats
from barsignals.llm.tables import materialize_table
from barsignals.sources.dataset import Dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic and blank documents by importance resampling towards those labelled high quality."""
    return ImportanceSampler().select(docs, Dataset(spark, sf_dir).table("labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeats(docs, length=200).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are contaminated with a benchmark item."""
    return Decontaminator().remove(docs, Dataset(spark, sf_dir).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into chunks and pack them into 4,096-token sequences with the corpus' source mixture."""
    return SequencePacker(Vocabulary.load(spark, PACKING_TOKENIZER)).pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs

"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime

COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
SYLLABLES = "ka lo mi ren tas vo bel nur sid fa gor ul pem ste wi dra".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row bytes spans words tokens size hash count root node ids queue host payload kept".split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate sentences of common English and synthetic words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(
                COMMON_WORDS, [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
            )[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, words - offset)))
        for offset in range(0, words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with tokens derived from each position and the sum of all positions."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{sum(positions)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, special characters, a very long text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (
            9005,
            "Größe\u00a0naïve 漢字テキスト 🙂🙂 e\u0301 İstanbul \x00 nul\u2028line",
        ),
        (9006, generate_prose(9006, 30_000)),
        (9007, generate_prose(9007)),
        (9007, generate_prose(9007)),
        (9008, generate_prose(9008)),
        (9008, generate_prose(9009)),
        (None, generate_prose(9010)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame, filling missing document columns with null and adding ``CONFLICTING_COLUMNS``."""
    docs_df = runtime.create_local_df(spark, rows, schema)
    missing_column_exprs = [
        f"string(NULL) AS {name}"
        for name in ("lang", "source")
        if name not in docs_df.columns
    ]
    extra_column_exprs = [
        f"'extra' AS {name}"
        for name in CONFLICTING_COLUMNS
        if name not in docs_df.columns
    ]
    return docs_df.selectExpr("*", *missing_column_exprs, *extra_column_exprs).coalesce(
        3
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order based only on their values."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )

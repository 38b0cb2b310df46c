"""Tests for the quality rules against a pure-Python reference, and for both quality filters against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from barsignals import Dataset, runtime
from barsignals.llm import queries
from barsignals.llm.importance import ImportanceSampler
from barsignals.llm.quality_rules import QualityRules, jensen_shannon_distance
from tests.llm.corpora import (
    COMMON_WORDS,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def compute_expected_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def generate_junk_text(seed):
    """Generate one of four kinds of low-quality text: all caps, symbol-heavy, a navigation menu or a keyword list."""
    words = generate_prose(seed, 150).split()
    keywords = [word for word in words if word.lower() not in COMMON_WORDS]
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(keywords),
        " ".join(keywords),
    ][seed % 4]


def get_retention_rate(verdicts, doc_ids):
    retained_ids = {row.doc_id for row in verdicts if row.kept}
    return sum(doc_id in retained_ids for doc_id in doc_ids) / len(doc_ids)


def test_base_counts_match_reference_at_boundary_values(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [" ".join(distinct_words[:n]) for n in (7, 8, 19, 20)]
    texts += ["a " * 8, "a " * 9, "a\nb\n\n \n \na\na\r\nb", "<#*$%&|>@"]
    # Repeated 8-grams cover 30 and 32 of the 100 words, respectively.
    texts += [
        " ".join(distinct_words[: 100 - n] + distinct_words[:n]) for n in (15, 16)
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    results = QualityRules().apply(make_documents_df(spark, rows)).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        compute_expected_counts(*row) for row in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_rejects_texts_far_from_language_reference_distribution(scaled_spark):
    rows = [(n, generate_prose(n, 60 + n), "en") for n in range(80)] + [
        (100 + n, generate_junk_text(n), "en") for n in range(8)
    ]
    rows += [(200 + n, generate_prose(n, 150)[::-1], None) for n in range(30)]
    # 300 uses another language's words, 301 is too short to score, and 302's language has no reference distribution.
    rows += [
        (300, generate_prose(300, 150)[::-1], "en"),
        (301, generate_prose(301, 30)[::-1], "en"),
        (302, generate_junk_text(1), "rare"),
    ]
    results = (
        QualityRules()
        .apply(
            make_documents_df(
                scaled_spark, rows, "doc_id long, text string, lang string"
            )
        )
        .collect()
    )
    assert sorted(row.doc_id for row in results if not row.kept) == [
        *range(100, 108),
        300,
    ]
    assert {row.doc_id for row in results if row.word_distance is None} == {301, 302}


def test_reference_distribution_includes_long_function_words(spark):
    def add_word_suffix(text, suffix):
        """Append a suffix to each word to simulate a language whose words all have more than five letters."""
        return re.sub(r"\w+", rf"\g<0>{suffix}", text)

    rows = [
        (n, add_word_suffix(generate_prose(n, 150), "ainen")) for n in range(40)
    ] + [(40, add_word_suffix(generate_prose(40, 150), "ossak"))]
    [rejected] = (
        QualityRules().apply(make_documents_df(spark, rows)).where("NOT kept").collect()
    )
    assert rejected.doc_id == 40 and rejected.word_distance > 0.4


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [("1D, 0D", "0D, 1D"), (".3D, .7D", ".3D, .7D"), ("1D, 0D", ".5D, .5D")]
    distances = (
        spark.range(1)
        .selectExpr(
            *(jensen_shannon_distance(f"array({p})", f"array({q})") for p, q in pairs)
        )
        .first()
    )
    assert list(distances) == pytest.approx(
        [1, 0, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_quality_rules_agree_with_sample_labels(spark, data_dir):
    results = queries.quality_verdicts(spark, data_dir).collect()
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert sort_rows(row[:7] for row in results) == sort_rows(
        compute_expected_counts(*row) for row in texts
    )
    base_passed_ids = {row.doc_id for row in results if not row.base_failed}
    assert (
        get_retention_rate(
            results,
            [n for n, quality in labels if quality == 1 and n in base_passed_ids],
        )
        >= 0.98
    )
    assert (
        get_retention_rate(results, [n for n, quality in labels if quality == 0]) <= 0.1
    )


def test_resampling_agrees_with_held_out_labels(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    train_labels_df = dataset.table("labels").where("doc_id % 3 > 0")
    results = (
        ImportanceSampler()
        .classify(dataset.table("documents"), train_labels_df)
        .collect()
    )
    held_out_labels = [
        row
        for row in read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
        if row[0] % 3 == 0
    ]
    assert (
        get_retention_rate(
            results,
            [n for n, quality, toxic in held_out_labels if quality and not toxic],
        )
        >= 0.95
    )
    assert (
        get_retention_rate(
            results, [n for n, quality, _ in held_out_labels if not quality]
        )
        <= 0.1
    )
    assert (
        get_retention_rate(results, [n for n, _, toxic in held_out_labels if toxic])
        <= 0.5
    )


def test_sample_is_top_k_by_log_weight_plus_gumbel_noise(spark):
    rows = [
        (n, generate_junk_text(n) if n % 5 == 0 else generate_prose(n))
        for n in range(1000)
    ]
    labels_df = runtime.create_local_df(
        spark, [(n, int(n % 5 > 0), 0) for n in range(400)], LABEL_SCHEMA
    )
    results = (
        ImportanceSampler()
        .classify(make_documents_df(spark, rows), labels_df, k=137)
        .collect()
    )
    ranked = sorted(results, key=lambda row: -row.gumbel_key)
    assert [row.kept for row in ranked] == [True] * 137 + [False] * 863
    assert all(row.doc_id % 5 for row in ranked[:780])
    noise = sorted(row.gumbel_key - row.log_weight for row in results)
    assert (
        max(abs(math.exp(-math.exp(-x)) - rank / 1000) for rank, x in enumerate(noise))
        < 0.06
    )
    assert sort_rows(results) == sort_rows(
        ImportanceSampler().classify(
            make_documents_df(spark, rows[::-1]).repartition(2), labels_df, k=137
        )
    )


def test_smoothing_shrinks_log_weights_more_for_short_texts(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_junk_text(n) if n % 5 == 0 else generate_prose(n))
            for n in range(100)
        ]
        + [(100, "KALO!!")],
    )
    labels_df = runtime.create_local_df(
        spark, [(n, int(n % 5 > 0), 0) for n in range(100)], LABEL_SCHEMA
    )
    raw_weights, smoothed_weights = (
        {
            row.doc_id: row.log_weight
            for row in ImportanceSampler(neutral_features=n)
            .classify(docs_df, labels_df)
            .collect()
        }
        for n in (0, 96)
    )
    # The short text has two unigrams and two bigrams.
    assert raw_weights[100] < 0 and smoothed_weights[100] == pytest.approx(
        raw_weights[100] * 4 / (4 + 96)
    )
    assert raw_weights[0] < smoothed_weights[0] < 0.8 * raw_weights[0]


def substitute_words(text, words):
    return " ".join(
        words.get(position, word) for position, word in enumerate(text.split())
    )


def generate_toxic_text(seed):
    """Generate prose containing a placeholder toxic word."""
    return substitute_words(
        generate_prose(seed), dict.fromkeys([17, 53, 89], "grobnak")
    )


def get_rejected_ids(spark, clean_texts, toxic_texts):
    rows = list(enumerate(clean_texts + toxic_texts))
    labels_df = runtime.create_local_df(
        spark, [(n, 1, int(n >= len(clean_texts))) for n, _ in rows], LABEL_SCHEMA
    )
    results = (
        ImportanceSampler()
        .classify(make_documents_df(spark, rows), labels_df)
        .collect()
    )
    assert all(row.kept == (row.log_weight is not None) for row in results)
    return sorted(row.doc_id for row in results if not row.kept)


@pytest.mark.parametrize("copies", [0, 2000])
def test_exact_and_near_duplicates_of_toxic_text_cause_no_false_positives(
    spark, copies
):
    toxic_texts = [generate_toxic_text(n) for n in range(100, 130)]
    toxic_texts += [toxic_texts[0]] * copies + [
        substitute_words(toxic_texts[0], {n % 120: f"edit{n}"}) for n in range(copies)
    ]
    assert get_rejected_ids(
        spark, [generate_prose(n) for n in range(100)], toxic_texts
    ) == list(range(100, 100 + len(toxic_texts)))


def test_duplicates_of_clean_text_quoting_toxic_word_cause_no_false_negatives(spark):
    quoting_text = substitute_words(generate_prose(99), {40: "grobnak"})
    clean_texts = [generate_prose(n) for n in range(100, 200)]
    clean_texts += [quoting_text] * 200 + [
        substitute_words(quoting_text, {38 + n % 2: f"edit{n}"}) for n in range(200)
    ]
    assert get_rejected_ids(
        spark, clean_texts, [generate_toxic_text(n) for n in range(30)]
    ) == list(range(500, 530))


def test_select_handles_edge_case_rows_and_labels(spark):
    rows = (
        [(n, generate_prose(n)) for n in range(20)]
        + make_edge_case_rows()
        + [(9020, "x" * 600_000)]
    )
    labels = [
        (1, 1, None),
        (1, 1, None),
        (2, None, None),
        (None, 1, 0),
        (9001, 1, 0),
        (777, 0, 1),
    ]
    docs_df = make_documents_df(spark, rows)
    selected_df = ImportanceSampler().select(
        docs_df, runtime.create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert selected_df.dtypes == docs_df.dtypes
    assert sort_rows(selected_df.select("doc_id", "text")) == sort_rows(
        row for row in rows if (row[1] or "").strip()
    )


def test_handles_empty_tables(spark):
    empty_labels_df = runtime.create_local_df(spark, [], LABEL_SCHEMA)
    assert QualityRules().apply(make_documents_df(spark, [])).collect() == []
    assert (
        ImportanceSampler()
        .classify(make_documents_df(spark, []), empty_labels_df)
        .collect()
        == []
    )
    assert (
        ImportanceSampler()
        .select(make_documents_df(spark, [(1, "some text")]), empty_labels_df)
        .count()
        == 1
    )

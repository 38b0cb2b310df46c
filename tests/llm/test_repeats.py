"""Tests for repeated-substring removal against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm import queries
from barsignals.llm.batches import lengths_to_offsets
from barsignals.llm.repeats import find_repeats, remove_repeats
from barsignals.llm.run_index import RunIndex
from tests.llm.corpora import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def build_run_index(strings):
    lengths = np.array([len(text) for _, text in strings])
    data = np.frombuffer(b"".join(text for _, text in strings), np.uint8)
    return RunIndex(
        data,
        lengths_to_offsets(lengths)[:-1],
        lengths,
        np.array([start_column for start_column, _ in strings]),
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.text("a\x00", min_size=1, max_size=24).map(str.encode)
        ),
        min_size=1,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_strings(strings):
    for column, match_lengths in build_run_index(strings).matching_statistics():
        suffixes = [
            text[column - start_column :] if column >= start_column else b""
            for start_column, text in strings
        ]
        other_suffixes = [
            suffixes[:row] + suffixes[row + 1 :] for row in range(len(suffixes))
        ]
        expected = [
            max((len(os.path.commonprefix([a, b])) for b in others), default=0)
            for a, others in zip(suffixes, other_suffixes)
        ]
        assert match_lengths.tolist() == expected


def test_duplicates_add_no_runs_to_index():
    strings = [(0, f"{generate_prose(seed)[:100]}{seed}".encode()) for seed in range(5)]
    assert (
        build_run_index(sorted(strings * 40)).runs
        == build_run_index(sorted(strings)).runs
    )


@pytest.mark.parametrize(("length", "max_variants"), [(200, 1000), (24, 2)])
def test_spans_match_brute_force(scaled_spark, length, max_variants):
    rng = random.Random(1)
    passage = generate_prose(0, 200)
    rows = [
        (
            seed,
            f"{generate_prose(seed, 30)} {passage[seed : 300 + seed]} {generate_prose(-seed, 9)}",
        )
        for seed in range(1, 30)
    ]
    rows += [
        (100, "<" + passage[500 : 500 + length] + ">"),
        (101, "[" + passage[500 : 500 + length] + "]"),
    ]
    rows += [
        (102, "<" + passage[800 : 799 + length] + ">"),
        (103, "[" + passage[800 : 799 + length] + "]"),
    ]
    rows += [
        (104, "a" * length),
        (105, "b" * (length + 1)),
        (106, "xyz " * 20_000),
        (107, generate_prose(107, 60) * 2),
    ]
    rows += [
        (108, generate_prose(108)[: length // 2]),
        (109, generate_prose(108)[length // 2 : length]),
        (110, generate_prose(108)[:length]),
    ]
    rows += [
        (200 + n, "".join(rng.choices(["ab", "é", "abab"], k=150))) for n in range(20)
    ] + make_edge_case_rows()
    results = find_repeats(
        make_documents_df(scaled_spark, rows), length, max_variants
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, length))


def test_remove_repeats_respects_character_boundaries_and_drops_emptied_documents(
    spark,
):
    passage = generate_prose(1, 60)
    # é and ê share their first UTF-8 byte, so the repeat ends inside a character.
    docs_df = make_documents_df(
        spark,
        [
            (1, f"A{passage}é end"),
            (2, f"B{passage}ê"),
            (3, f" {passage}"),
            (4, None),
            (5, " "),
        ],
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sort_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "A end"),
        (2, "B"),
        (4, None),
        (5, " "),
    ]


def test_empty_table_has_no_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


def test_repeated_spans_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(queries.repeated_spans(spark, small_dir)) == sort_rows(expected)

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barsignals.llm import queries
from barsignals.llm.count_tree import CountTree, build_count_vectors
from barsignals.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    sort_rows,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def meets_jaccard_threshold(left, right, percent):
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )


def brute_force_clusters(rows, width, percent):
    shingle_sets, labels = [get_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicates():
    """Build rows with edits of one text, a chain of overlapping texts, two clusters sharing a passage, and short texts."""
    rng = random.Random(2)
    base = generate_prose(1, 150)
    passage = generate_prose(3, 140)
    rows = [(n, replace_words(base, *rng.sample(range(150), n % 6))) for n in range(60)]
    rows += [
        (100 + n, " ".join(generate_prose(2, 400).split()[6 * n : 6 * n + 120]))
        for n in range(25)
    ]
    rows += [
        (
            200 + n,
            f"{passage} {generate_prose(40 + n % 2, 14)} {generate_prose(50 + n % 7, 6)} w{n}",
        )
        for n in range(28)
    ]
    return rows + [
        (300, "a b"),
        (301, "A\tB"),
        (302, "a b c"),
        (303, "É b"),
        (304, "é b"),
        (305, "x x x x x x x"),
    ]


def test_count_tree_finds_all_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(0)
    bases = [rng.integers(-(2**63), 2**63, size) for size in rng.integers(80, 120, 100)]
    token_sets = [
        np.unique(base[rng.random(len(base)) > 0.08])
        for base in bases
        for _ in range(3)
    ]
    vectors = build_count_vectors(
        token_sets, np.array([len(tokens) for tokens in token_sets])
    )
    candidate_pairs = set(
        zip(*CountTree(vectors).candidates(vectors, Fraction(85, 100)))
    )
    similar_pairs = {
        pair
        for pair in combinations(range(300), 2)
        if meets_jaccard_threshold(*(set(token_sets[row]) for row in pair), 85)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) <= 9 * len(bases)


@pytest.mark.parametrize(("width", "percent", "tile_sets"), [(4, 85, 128), (5, 80, 4)])
def test_components_match_brute_force(scaled_spark, width, percent, tile_sets):
    rows = make_near_duplicates() + make_edge_case_rows()
    join = JaccardJoin(width, percent / 100, tile_sets)
    assert sort_rows(
        join.components(make_documents_df(scaled_spark, rows))
    ) == sort_rows(brute_force_clusters(rows, width, percent))


def test_pairs_link_all_distinct_sets_at_or_above_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    # Document 400 shares 17 of 20 shingles with 401, exactly the threshold, and one fewer with 402.
    rows = make_near_duplicates() + [
        (400, " ".join(words)),
        (401, " ".join(words[:20])),
        (402, " ".join(words[4:])),
    ]
    set_ids = {get_shingles(text, 4): doc_id for doc_id, text in reversed(rows)}
    expected = [
        sorted((set_ids[a], set_ids[b]))
        for a, b in combinations(set_ids, 2)
        if meets_jaccard_threshold(a, b, 85)
    ]
    edges_df, members_df = JaccardJoin(4, 0.85, tile_sets=8).pairs(
        make_documents_df(spark, rows)
    )
    assert [400, 401] in expected and [400, 402] not in expected
    assert sort_rows(edges_df.select("left_id", "right_id")) == sort_rows(expected)
    assert sort_rows(members_df.select("doc_id", "set_id")) == sort_rows(
        (n, set_ids[get_shingles(text, 4)]) for n, text in rows
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = make_documents_df(
        spark,
        [
            (3, generate_prose(1)),
            (2, replace_words(generate_prose(1), 50)),
            (4, generate_prose(1)),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        (n,) for n in [2, *range(9001, 9009), 9008, None]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []


def test_jaccard_components_query_matches_brute_force(spark, small_dir):
    expected = list(
        brute_force_clusters(
            read_table_rows(small_dir, "documents", "doc_id", "text"), 4, 85
        )
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert sort_rows(queries.jaccard_components(spark, small_dir)) == sort_rows(
        expected
    )

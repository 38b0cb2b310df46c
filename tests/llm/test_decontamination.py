"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

from __future__ import annotations

import re

import pytest

from barsignals.llm import queries
from barsignals.llm.decontamination import Decontaminator
from tests.llm.corpora import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1}, then {0} walks {3} {4} with {1}. How far did {5} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", 3, 4, "miles", "Ada")
SHORT_QUESTION = "what do cows drink at dusk"
BENCHMARK_ROWS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, generate_prose(3, 40)),
    (4, None),
    (5, ""),
    (6, "yes or no"),
]
BENCHMARK_ROWS += [
    (7, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, f"die Größe der Straße {generate_prose(4, 10)}"),
]


@pytest.mark.parametrize("max_broadcast_windows", [10_000, 0])
def test_detects_copies_with_consistent_slot_substitutions(
    scaled_spark, max_broadcast_windows
):
    long_item_words = generate_prose(3, 40).split()
    contaminated_cases = [
        (ORIGINAL_QUESTION, [1], 0),
        (
            QUESTION_TEMPLATE.format("Cy", "Dee", "1,250.5", "twelve", "km", "Cy"),
            [1],
            9,
        ),
        (ORIGINAL_QUESTION.upper().replace(" ", " \n"), [1], 0),
        (SHORT_QUESTION.title(), [2], 0),
        (" ".join(long_item_words[5:18]), [3], 0),
        (f"{SHORT_QUESTION} and {generate_prose(3, 40)}", [2, 3], 0),
        (BENCHMARK_ROWS[-2][1], [7], 0),
        (BENCHMARK_ROWS[-1][1].upper(), [], 0),
    ]
    clean_passages = [
        "Cy walks 5 km to see Dee, then Eve walks 6 hours with Fay. How far did Gil walk in all?",
        "Cy walks 5 km to see Cy, then Cy walks 6 km with Cy. Cy far did Cy walk in all?",
        " ".join(long_item_words[5:17]),
        "what do cows drink at dawn",
        "yes or no",
        " ".join(map(str, range(50, 90))),
    ]
    passages = [case[0] for case in contaminated_cases] + clean_passages
    texts = [
        f"{generate_prose(100 + doc_id, 30)} {text} {generate_prose(200 + doc_id, 30)}"
        for doc_id, text in enumerate(passages)
    ]
    rows = [*enumerate(texts), (0, texts[0]), *make_edge_case_rows()]
    decontaminator = Decontaminator(max_broadcast_windows=max_broadcast_windows)
    report_rows = decontaminator.report(
        make_documents_df(scaled_spark, rows),
        make_documents_df(scaled_spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA),
    ).collect()
    assert len(report_rows) == len(rows)
    matches_by_doc_id = {
        row.doc_id: (row.item_ids, row.changed_slots)
        for row in report_rows
        if row.contaminated
    }
    assert matches_by_doc_id == {
        doc_id: case[1:] for doc_id, case in enumerate(contaminated_cases)
    }


def test_detects_mostly_numeric_questions_with_substituted_values(scaled_spark):
    mean_template = "What is the mean of {}, {}, {}, {}, {}, {} and {}?"
    heaviest_template = (
        "{0} {4}, {1} {4}, {2} {4}, {3} {4}: which of these is the heaviest?"
    )
    items = [
        mean_template.format(*range(12, 31, 3)),
        heaviest_template.format(1, 2, 3, 4, "kg"),
        f"{generate_prose(5, 16)} 1 2 3 4 1 2 3 4",
    ]
    passages = [
        mean_template.format(*range(41, 48)),
        mean_template.format(*range(41, 48)).upper(),
        heaviest_template.format(9, 8, 7, 6, "pounds"),
        # Only the first four numbers are replaced consistently.
        f"{generate_prose(5, 16)} 11 12 13 14 15 16 17 18",
        "41, 42, 43, 44, 45, 46, 47 and 48",
        "What is the mean of 41, 42, 43, 44, then the sum of 51, 52, 53, 54, 55, 56 and 57?",
        "9 miles, 8 hours, 7 pounds, 6 pounds: which of these is the heaviest?",
    ]
    rows = [
        (
            doc_id,
            f"{generate_prose(100 + doc_id, 30)} {text} {generate_prose(200 + doc_id, 30)}",
        )
        for doc_id, text in enumerate(passages)
    ]
    benchmark_df = make_documents_df(
        scaled_spark, list(enumerate(items)), BENCHMARK_SCHEMA
    )
    matches_df = Decontaminator().matches(
        make_documents_df(scaled_spark, rows), benchmark_df
    )
    assert sort_rows(matches_df) == [
        (0, 0, 13, 7),
        (1, 0, 13, 7),
        (2, 1, 14, 8),
        (3, 2, 20, 4),
    ]


def test_remove_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, "the same id with another text"),
            (None, SHORT_QUESTION),
            (2, None),
        ],
    )
    clean_df = Decontaminator().remove(
        docs_df, make_documents_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sort_rows(clean_df.select("doc_id", "text")) == [
        (1, "the same id with another text"),
        (2, None),
    ]


def test_empty_tables(spark):
    assert (
        Decontaminator()
        .report(
            make_documents_df(spark, []),
            make_documents_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA),
        )
        .collect()
        == []
    )
    assert (
        Decontaminator()
        .matches(
            make_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
            make_documents_df(spark, [], BENCHMARK_SCHEMA),
        )
        .collect()
        == []
    )


def test_query_flags_sample_documents_with_13_gram_overlap(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(data_dir, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert sort_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    ) == sort_rows(expected)

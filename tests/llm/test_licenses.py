"""Tests for license detection and inheritance in a synthetic file tree."""

from __future__ import annotations

import textwrap

import pytest

from barsignals.llm.license_texts import LICENSE_TEXTS, standard_templates
from barsignals.llm.licenses import UNRECOGNIZED, LicenseScanner
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose

FILE_SCHEMA = "doc_id long, path string, text string"


def scan_licenses(spark, files, **options):
    rows = [(n, path, text) for n, (path, text) in enumerate(files)]
    return sorted(
        LicenseScanner(**options)
        .scan(make_documents_df(spark, rows, FILE_SCHEMA))
        .collect()
    )


def wrap_in_c_comment(text):
    wrapped = textwrap.indent(textwrap.fill(text, 60), " * ")
    return f"/*\n * Copyright 2021 Quill Example. All rights reserved.\n *\n{wrapped}\n */\nint main() {{}}\n"


def test_detects_notices_anywhere_in_file(spark):
    cases = [
        (name, f"{generate_prose(1)}\n{text}\n{generate_prose(2)}")
        for name, text in standard_templates()
    ]
    cases += [(name, wrap_in_c_comment(text)) for name, text in LICENSE_TEXTS.items()]
    cases += [
        (
            "GPL-3.0",
            f"{generate_prose(3, 20_000)}\nThe code is licensed under the GNU General Public License version 3",
        ),
        (
            "CC-BY-NC-4.0",
            f"{generate_prose(4)} Photos licensed under CC BY-NC 4.0. {generate_prose(5)}",
        ),
        (None, "My driving licence ran out last week, so I took the train."),
        (None, generate_prose(6)),
    ]
    results = scan_licenses(
        spark, [(f"{n}.txt", text) for n, (_, text) in enumerate(cases)]
    )
    assert [(row.license, row.basis) for row in results] == [
        (name, "notice" if name else "none") for name, _ in cases
    ]


def test_similarity_is_tf_idf_cosine(spark):
    templates = [("A", "licence alpha"), ("B", "licence beta")]
    [result] = scan_licenses(spark, [("x", "licence alpha gamma")], templates=templates)
    # The IDF weight is ln 2 for 'licence' and ln 3 for every other unigram or bigram.
    common_sq, rare_sq = 0.693147**2, 1.098612**2
    assert (result.license, result.similarity) == (
        "A",
        pytest.approx(((common_sq + 2 * rare_sq) / (common_sq + 4 * rare_sq)) ** 0.5),
    )


def test_file_without_notice_inherits_nearest_license_file(scaled_spark):
    cases = {
        "a/LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "license_file", "a/LICENSE"),
        "a/b/c/COPYING.txt": (
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "a/b/c/COPYING.txt",
        ),
        "a/odd/licence.md": (
            "Do as you like.",
            UNRECOGNIZED,
            "license_file",
            "a/odd/licence.md",
        ),
        "a/x.c": (None, "MIT", "inherited", "a/LICENSE"),
        "a/b/license.py": ("", "MIT", "inherited", "a/LICENSE"),
        "/a//b/c/d/e/x.c": ("", "GPL-2.0", "inherited", "a/b/c/COPYING.txt"),
        "a/b/cc/x.c": ("", "MIT", "inherited", "a/LICENSE"),
        "a/b/c/own.c": (
            "# SPDX-License-Identifier: ISC",
            "ISC",
            "notice",
            "a/b/c/own.c",
        ),
        "a/odd/x.c": ("", UNRECOGNIZED, "inherited", "a/odd/licence.md"),
        "aa/x.c": ("", None, "none", None),
        None: ("", None, "none", None),
        **{
            f"a/crowded/{n}.c": ("", "MIT", "inherited", "a/LICENSE") for n in range(50)
        },
    }
    results = scan_licenses(
        scaled_spark, [(path, text) for path, (text, *_) in cases.items()]
    )
    actual = {row.path: (row.license, row.basis, row.license_path) for row in results}
    assert actual == {path: case[1:] for path, case in cases.items()}


def test_edge_case_rows_inherit_root_license_and_empty_table_returns_no_rows(spark):
    rows = [(doc_id, "x/y", text) for doc_id, text in make_edge_case_rows()] + [
        (1, "UNLICENSE", LICENSE_TEXTS["Unlicense"])
    ] * 2
    assert [
        row.license
        for row in LicenseScanner()
        .scan(make_documents_df(spark, rows, FILE_SCHEMA))
        .collect()
    ] == ["Unlicense"] * 13
    assert scan_licenses(spark, []) == []


def test_rejects_template_without_cue_words():
    with pytest.raises(ValueError, match="cues"):
        LicenseScanner([("X", "do as you like")])

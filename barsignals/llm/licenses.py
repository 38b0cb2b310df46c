"""License detection for each file in a tree, from its own notice or else the nearest ancestor license file.

Candidate passages are matched to templates by the cosine similarity of their sparse TF-IDF vectors, computed with
a join on terms. Terms are unigrams and bigrams. IDF is computed over the template licenses, so that a file's
result doesn't depend on what else is scanned. Everything runs in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate, is_in, literal
from barsignals.llm.license_texts import ALL_RIGHTS_RESERVED, standard_templates
from barsignals.llm.tables import TEXT_OR_EMPTY, materialize_table
from barsignals.operators.skew import join_lookup, join_skewed

UNRECOGNIZED = "NOASSERTION"

# Every template contains at least one of these keywords, so texts without any are filtered out early.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "released under",
    "distributed under",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[a-z0-9.]+)?(\.(txt|md|rst|lesser))?$"
)
_WORD_PATTERN = r"[^\W_]+"


@dataclass(frozen=True)
class LicenseScanner:
    """Matches passages to ``(license, text)`` templates with a cosine similarity of at least ``min_similarity``."""

    templates: Sequence[tuple[str, str]] = field(default_factory=standard_templates)
    min_similarity: float = 0.6

    def __post_init__(self) -> None:
        for name, text in self.templates:
            if not any(keyword in text.lower() for keyword in LICENSE_KEYWORDS):
                raise ValueError(
                    f"a template of {name} has none of the cues {LICENSE_KEYWORDS}"
                )

    def scan(self, files_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``basis`` and ``license_path`` for each file.

        ``basis`` is 'notice' for a match anywhere in the row's own ``text``, 'license_file' if the file is named
        like LICENSE or COPYING, 'inherited' if such a file is in its directory or an ancestor, and otherwise
        'none', with null license columns. The nearest license file applies even if it is unrecognized, which gives
        ``NOASSERTION``. If several passages or files match, a license takes precedence over "all rights reserved",
        and then the highest matched weight is chosen.

        Paths are split on '/'. Rows with a null path inherit no license, null text is treated as empty, duplicate
        rows are preserved, and other columns are ignored.
        """
        prepared_df = files_df.selectExpr(
            "doc_id",
            "path",
            f"xxhash64({TEXT_OR_EMPTY}) AS content",
            f"{TEXT_OR_EMPTY} AS text",
            f"coalesce(path RLIKE {literal(_LICENSE_FILE_PATTERN)}, false) AS governs",
            "array_remove(split(regexp_replace(path, '[^/]*\\\\z', ''), '/'), '') AS directory",
        )
        with runtime.scratch(files_df.sparkSession) as scratch_dir:
            notices_df = materialize_table(
                self._recognized(prepared_df, scratch_dir), scratch_dir
            )
            file_matches_df = materialize_table(
                join_skewed(
                    prepared_df.drop("text"), notices_df, ["content"], "left"
                ).drop("content")
            )
            nearest_license_df = materialize_table(
                _find_nearest_license_files(file_matches_df, scratch_dir)
            )
        resolved_df = join_lookup(
            file_matches_df, nearest_license_df, ["directory"], "left"
        ).selectExpr(
            "doc_id",
            "path",
            "if(governs OR found IS NOT NULL, struct(found, path), source) AS source",
            """CASE WHEN governs THEN 'license_file' WHEN found IS NOT NULL THEN 'notice'
                WHEN source IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis""",
        )
        return resolved_df.selectExpr(
            "doc_id",
            "path",
            f"if(source IS NULL, NULL, coalesce(source.found.license, '{UNRECOGNIZED}')) AS license",
            "source.found.similarity",
            "basis",
            "source.path AS license_path",
        )

    def _recognized(self, files_df: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the best match (``found``) per ``content`` hash. Passages are deduplicated before scoring."""
        passages_df = materialize_table(self._passages(files_df), scratch_dir)
        idf_df, template_vectors_df = self._model(files_df.sparkSession)
        distinct_passages_df = passages_df.selectExpr(
            "xxhash64(text) AS passage", "text"
        ).distinct()
        terms_df = _compute_term_frequencies(distinct_passages_df, "passage").join(
            F.broadcast(idf_df), "term", "left"
        )
        default_idf = f"ln(1 + {len({name for name, _ in self.templates})})"
        passage_vectors_df = _l2_normalize(
            terms_df.selectExpr("*", f"tf * coalesce(idf, {default_idf}) AS weight"),
            "passage",
        )

        grouped_terms = passage_vectors_df.join(
            F.broadcast(template_vectors_df), "term"
        ).groupBy("passage", "template", "license")
        similarities_df = aggregate(
            grouped_terms,
            similarity="round(sum(unit * template_unit), 9)",
            norm="round(max(norm), 9)",
        )
        best_matches_df = aggregate(
            similarities_df.where(
                f"similarity >= {literal(self.min_similarity)}"
            ).groupBy("passage"),
            found=f"""max_by(struct(license != '{ALL_RIGHTS_RESERVED}' AS grants, similarity * similarity * norm AS evidence,
                license, similarity), struct(similarity, license))""",
        )
        content_passages_df = passages_df.selectExpr(
            "content", "xxhash64(text) AS passage"
        )
        content_matches_df = join_skewed(
            content_passages_df,
            materialize_table(best_matches_df, scratch_dir),
            ["passage"],
        )
        return aggregate(content_matches_df.groupBy("content"), found="max(found)")

    def _passages(self, files_df: DataFrame) -> DataFrame:
        """Extract the lines, paragraphs, blocks and whole license files that contain a license keyword.

        Each passage is returned as ``text`` with its file's ``content`` hash. A block is a run of lines in which at
        least half of the words are in the template vocabulary. This separates a license header from the
        surrounding code or prose, regardless of comment syntax.
        """
        vocabulary = sorted(
            {
                word
                for _, text in self.templates
                for word in re.findall(_WORD_PATTERN, text.lower())
            }
        )
        is_license_line = f"2 * size(filter(words, word -> {is_in('word', vocabulary)})) >= size(words)"
        lines_expr = rf"transform(split(lower(text), '\n'), line -> {_words('line')})"
        masked_text_expr = rf"array_join(transform(lines, words -> if({is_license_line}, array_join(words, ' '), '|')), '\n')"
        candidates_expr = r"""concat(split(marked, '[|]'), split(marked, '[|]|\n\n'), split(lowered, '\n|[.] '),
            if(governs, array(lowered), array()))"""
        return (
            files_df.where(
                f"exists(array(lower(text)), lowered -> {_has_license_keyword('lowered')})"
            )
            .selectExpr(
                "content", "governs", "lower(text) AS lowered", f"{lines_expr} AS lines"
            )
            .selectExpr("*", f"{masked_text_expr} AS marked")
            .selectExpr(
                "content",
                f"explode(filter({candidates_expr}, part -> {_has_license_keyword('part')})) AS part",
            )
            .selectExpr("content", f"array_join({_words('part')}, ' ') AS text")
        )

    def _model(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return each term's ``idf`` and the templates' unit vectors. Both are bounded by the size of the templates."""
        template_rows = [
            (template_id, name, text.lower())
            for template_id, (name, text) in enumerate(self.templates)
        ]
        templates_df = runtime.create_local_df(
            spark, template_rows, "template int, license string, text string"
        ).coalesce(1)
        terms_df = _compute_term_frequencies(templates_df, "template", "license")
        num_licenses = len({name for name, _ in self.templates})
        idf_df = aggregate(
            terms_df.groupBy("term"),
            idf=f"ln(1 + {num_licenses} / size(collect_set(license)))",
        )
        vectors_df = _l2_normalize(
            terms_df.join(idf_df, "term").selectExpr("*", "tf * idf AS weight"),
            "template",
        )
        return idf_df, vectors_df.selectExpr(
            "template", "license", "term", "unit AS template_unit"
        )


def _find_nearest_license_files(files_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the match and path of the nearest license file at or above each ``directory``, as ``source``."""
    license_files_df = materialize_table(
        aggregate(
            files_df.where("governs").groupBy("directory"),
            source="max(struct(found, path))",
        ),
        scratch_dir,
    )
    directories_df = files_df.selectExpr("directory AS below").dropna().distinct()
    ancestors_df = directories_df.selectExpr(
        "below", "explode(sequence(0, size(below))) AS depth"
    )
    # The root is an ancestor of every directory, so it is a skewed join key. Spark can split it because both
    # sides come directly from a shuffle.
    ancestor_licenses_df = join_skewed(
        ancestors_df.selectExpr("*", "slice(below, 1, depth) AS directory"),
        license_files_df,
        ["directory"],
    )
    return aggregate(
        ancestor_licenses_df.groupBy(F.col("below").alias("directory")),
        source="max_by(source, depth)",
    )


def _words(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {literal(f'(?U){_WORD_PATTERN}')}, 0)"


def _has_license_keyword(text_expr: str) -> str:
    return " OR ".join(
        f"contains({text_expr}, '{keyword}')" for keyword in LICENSE_KEYWORDS
    )


def _compute_term_frequencies(texts_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return each unigram and bigram in ``text`` with its log-scaled term frequency ``tf``."""
    bigrams_expr = "filter(transform(words, (word, k) -> get(words, k - 1) || ' ' || word), pair -> pair IS NOT NULL)"
    words_df = texts_df.selectExpr(*key_cols, f"{_words('text')} AS words")
    terms_df = words_df.selectExpr(
        *key_cols, f"explode(words || {bigrams_expr}) AS term"
    )
    return aggregate(terms_df.groupBy(*key_cols, "term"), tf="1 + ln(count(*))")


def _l2_normalize(vectors_df: DataFrame, key_col: str) -> DataFrame:
    with_norm_df = vectors_df.selectExpr(
        "*", f"sqrt(sum(weight * weight) OVER (PARTITION BY {key_col})) AS norm"
    )
    return with_norm_df.selectExpr("*", "weight / norm AS unit")

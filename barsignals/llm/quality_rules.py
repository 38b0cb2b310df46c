"""Quality filtering based on simple counts and on distance from per-language reference distributions.

Prose in a given language has a stable distribution of character classes and common words. Menus, all-caps text,
symbol-heavy text and keyword lists deviate from it. Both distributions are compared with references by
Jensen-Shannon distance. The references are computed from the corpus itself, and everything runs in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate, comma_join, literal
from barsignals.llm.tables import TEXT_OR_EMPTY, materialize_table
from barsignals.operators.skew import join_lookup

# Lowercase and uncased letters. In these patterns, \s matches ASCII whitespace only.
_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"

# Character classes other than _LETTERS and whitespace. All remaining characters count as symbols.
_CHAR_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@_/\\]]",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of
    them are in repeated n-grams of ``repeat_window`` words. Each language uses ``common_words`` function words, of
    any length. Distances range from 0 to 1. Sampling noise inflates the distance of short texts, so each threshold
    is relaxed by ``chance_margin`` times the expected divergence. It is skipped for texts with fewer than
    ``min_sample`` characters or words, and for references with fewer than ``min_reference_words`` words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25
    chance_margin: float = 1.5
    min_sample: int = 50
    min_reference_words: int = 2000

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, the counts from `measure`, ``kept``, ``char_distance`` and ``word_distance`` per row.

        A language's reference is built in two passes: first from all its documents that pass the base rules, then
        from those of them within the distance thresholds. A null ``lang`` is treated as a separate language.
        Distances are null where they don't apply. Null text is treated as empty and fails, duplicate rows are all
        returned and counted, and other columns are ignored.
        """
        texts_df = docs_df.selectExpr(
            "doc_id", "coalesce(string(lang), '') AS lang", f"{TEXT_OR_EMPTY} AS text"
        )
        with runtime.scratch(docs_df.sparkSession) as scratch_dir:
            common_words_df = materialize_table(
                self._common_words(texts_df), scratch_dir
            )
            profiles_df = materialize_table(
                self._profiles(join_lookup(texts_df, common_words_df, ["lang"], "left"))
            )
            base_passed_df = profiles_df.where("NOT base_failed")
            inliers_df = self._compared(
                base_passed_df,
                materialize_table(self._references(base_passed_df), scratch_dir),
            ).where("conforms")
            scored_df = self._compared(
                profiles_df, materialize_table(self._references(inliers_df))
            )
        return scored_df.selectExpr(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
            ),
            "NOT base_failed AND conforms AS kept",
            "char_distance",
            "word_distance",
        )

    def measure(self, texts_df: DataFrame) -> DataFrame:
        """Add the base counts for the non-null ``text`` column, splitting words on ASCII whitespace.

        The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
        ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in
        repeated n-grams) and ``base_failed``. Each row is computed independently. Also adds ``words``, the 64-bit
        word hashes used to compare n-grams, and ``marks``, the text without ``_LETTERS`` and whitespace.
        """
        ngram_size = self.repeat_window
        tokenized_df = texts_df.selectExpr(
            "*",
            r"split(text, '\\s') AS parts",
            r"filter(split(text, '\n'), line -> line RLIKE '\\S') AS lines",
            # The cheap ASCII pattern removes most characters before the slow Unicode pattern runs.
            f"regexp_replace(regexp_replace(text, '[a-z ]+', ''), {literal(rf'[{_LETTERS}\s]+')}, '') AS marks",
        )
        hashed_df = tokenized_df.selectExpr(
            "*", "transform(array_remove(parts, ''), word -> xxhash64(word)) AS words"
        )
        hashed_df = hashed_df.selectExpr("*", "words AS windows")
        current_size = 1
        while current_size < ngram_size:
            step = min(current_size, ngram_size - current_size)
            slice_exprs = (
                f"slice(windows, {start}, greatest(size(windows) - {step}, 0))"
                for start in (1, 1 + step)
            )
            hashed_df = hashed_df.withColumn(
                "windows",
                F.expr(
                    f"zip_with({comma_join(slice_exprs)}, (a, b) -> xxhash64(a, b))"
                ),
            )
            current_size += step

        sorted_ngrams_expr = (
            "sort_array(transform(windows, (hash, start) -> struct(hash, start)))"
        )
        repeated_ngrams_expr = "filter(ordered, (one, k) -> one.hash IN (get(ordered, k - 1).hash, get(ordered, k + 1).hash))"
        covered_words_expr = f"transform(repeats, (start, k) -> least({ngram_size}, start - get(repeats, k - 1)))"
        return (
            hashed_df.selectExpr(
                "*",
                f"if(size(array_distinct(windows)) < size(windows), {sorted_ngrams_expr}, array()) AS ordered",
            )
            .selectExpr("*", f"sort_array({repeated_ngrams_expr}.start) AS repeats")
            .selectExpr(
                *texts_df.columns,
                "words",
                "marks",
                "bigint(size(words)) AS n_words",
                "bigint(length(text) - size(parts) + 1) AS word_chars",
                "bigint(regexp_count(marks, '[#*$%&|<>]')) AS n_symbols",
                "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
                f"aggregate({covered_words_expr}, 0L, (total, n) -> total + n) AS n_repeat_words",
            )
            .selectExpr(
                "*",
                f"n_words < {self.min_words}"
                f" OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words AS base_failed",
            )
        )

    def _common_words(self, texts_df: DataFrame) -> DataFrame:
        """Return each language's top lowercase words by document frequency, so no single document skews the ranking."""
        pattern = literal(rf"\s([{_LETTERS}]++)(?=\s)")
        distinct_words_expr = (
            f"array_distinct(regexp_extract_all(' ' || text || ' ', {pattern}))"
        )
        doc_counts_df = (
            texts_df.selectExpr("lang", f"explode({distinct_words_expr}) AS word")
            .groupBy("lang", "word")
            .count()
        )
        ranked_df = doc_counts_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS rank",
        )
        top_words_df = ranked_df.where(f"rank <= {self.common_words}")
        return aggregate(
            top_words_df.groupBy("lang"), common="sort_array(collect_list(word))"
        )

    def _profiles(self, texts_df: DataFrame) -> DataFrame:
        """Return the base counts and the ``chars`` and ``words`` histograms. The last bin of each is a catch-all."""
        # Unrolling these loops per word would generate a method too large for the JVM to compile.
        word_count_lambda = (
            "k -> n_words - size(array_remove(words, xxhash64(get(common, k))))"
        )
        metrics_df = self.measure(texts_df).selectExpr(
            "*",
            *(
                f"regexp_count(marks, {literal(pattern)}) AS {name}"
                for name, pattern in _CHAR_CLASSES.items()
            ),
            f"transform(sequence(0, {self.common_words - 1}), {word_count_lambda}) AS uses",
        )
        symbol_count_expr = " - ".join(["length(marks)", *_CHAR_CLASSES])
        return metrics_df.selectExpr(
            f"* EXCEPT (text, common, words, marks, uses, {comma_join(_CHAR_CLASSES)})",
            f"array(word_chars - length(marks), length(text) - word_chars, {comma_join(_CHAR_CLASSES)}, {symbol_count_expr}) AS chars",
            "array_append(uses, aggregate(uses, n_words, (rest, n) -> rest - n)) AS words",
        )

    def _references(self, profiles_df: DataFrame) -> DataFrame:
        def build_distribution_expr(histogram: str, num_bins: int) -> str:
            return f"array({comma_join(f'try_divide(sum({histogram}[{k}]), sum({histogram}_total))' for k in range(num_bins))})"

        references_df = aggregate(
            _with_totals(profiles_df).groupBy("lang"),
            usual_chars=build_distribution_expr("chars", len(_CHAR_CLASSES) + 3),
            usual_words=build_distribution_expr("words", self.common_words + 1),
            evidence="sum(n_words)",
        )
        return references_df.where(f"evidence >= {self.min_reference_words}").drop(
            "evidence"
        )

    def _compared(self, profiles_df: DataFrame, references_df: DataFrame) -> DataFrame:
        def build_distance_expr(histogram: str) -> str:
            distribution_expr = f"transform({histogram}, n -> n / {histogram}_total)"
            distance_expr = jensen_shannon_distance(
                distribution_expr, f"usual_{histogram}"
            )
            return f"if({histogram}_total >= {max(self.min_sample, 1)}, {distance_expr}, NULL)"

        def build_threshold_check(
            distance_col: str, histogram: str, threshold: float
        ) -> str:
            # Characters within a word are correlated, so the word count is the effective sample size.
            expected_divergence = (
                f"(size({histogram}) - 1) / (8 * ln(2) * greatest(n_words, 1))"
            )
            max_divergence = f"{literal(threshold**2)} + {literal(self.chance_margin)} * {expected_divergence}"
            return (
                f"coalesce({distance_col} * {distance_col} <= {max_divergence}, true)"
            )

        distances_df = join_lookup(
            _with_totals(profiles_df), references_df, ["lang"], "left"
        ).selectExpr(
            "* EXCEPT (usual_chars, usual_words)",
            f"{build_distance_expr('chars')} AS char_distance",
            f"{build_distance_expr('words')} AS word_distance",
        )
        char_check = build_threshold_check(
            "char_distance", "chars", self.max_char_distance
        )
        word_check = build_threshold_check(
            "word_distance", "words", self.max_word_distance
        )
        return distances_df.withColumn(
            "conforms", F.expr(f"{char_check} AND {word_check}")
        )


def jensen_shannon_distance(p_expr: str, q_expr: str) -> str:
    """Return SQL for the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""
    terms_expr = f"""zip_with({p_expr}, {q_expr}, (p, q) ->
        if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))"""
    return f"sqrt(abs(aggregate({terms_expr}, 0D, (total, term) -> total + term) / 2))"


def _with_totals(profiles_df: DataFrame) -> DataFrame:
    total_cols = {
        f"{name}_total": F.expr(f"aggregate({name}, 0L, (total, n) -> total + n)")
        for name in ("chars", "words")
    }
    return profiles_df.withColumns(total_cols)

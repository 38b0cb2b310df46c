"""Detection of benchmark items in documents, including copies with altered numbers, names and units.

Items and documents are tokenized, and their n-grams are joined by hash in up to three canonical forms. The
*template* form replaces numbers, names and units with typed placeholders, or *slots*. Names are detected only by
capitalization, so the *caseless* form keeps them as words to find copies with different casing. An n-gram of mostly
numbers and units would match any table, so it is matched *verbatim*. Hits with the same offset between document and
item form an *alignment*, which counts only if its slots were substituted consistently. Once other n-grams have
seeded an alignment, the n-grams of numbers and units extend it over the whole item, regardless of their values.
Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate, is_in, comma_join, literal
from barsignals.llm.tables import (
    ROW_KEY,
    TEXT_OR_EMPTY,
    materialize_table,
    exclude_rows_by_key,
)
from barsignals.operators.skew import join_lookup, join_skewed

# English number words, and the units and currencies that word problems use.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
COUNTABLE_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre gallon pint quart cup
    second minute hour day week month year degree watt volt joule calorie byte dollar cent euro rupee""".split()
OTHER_UNITS = (
    "mm cm km ft mg kg lb lbs oz ml mph kph inch inches foot feet yen percent".split()
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}"
_UNITS = [*COUNTABLE_UNITS, *(f"{unit}s" for unit in COUNTABLE_UNITS), *OTHER_UNITS]
_ALIGNMENT_KEY = ["key", "item", "item_id", "needed", "form", "extended", "shift"]
_VERBATIM, _CASELESS, _TEMPLATE = _FORMS = range(3)
_WINDOW_SHAPES_AGG = "collect_set(struct(form, size(theirs)))"


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents (doc_id, text) against benchmark items (item_id, text).

    Tokens are runs of letters or digits; punctuation and whitespace are ignored. A document contains an item if
    consistent alignments of at least ``window`` tokens cover ``min_tokens`` of it, or all of a shorter item.
    Items with fewer than ``min_item_tokens`` tokens never match, as they could occur by chance.
    Null texts are treated as empty, duplicate rows get the same result, and other columns are ignored.
    Benchmark n-gram hashes are broadcast if there are at most ``max_broadcast_windows``, and shuffled otherwise.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 6
    max_broadcast_windows: int = 5_000_000

    def matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``matched_tokens`` and ``changed_slots`` for each document-item match."""
        return self._matches(docs_df, benchmark_df).select(
            "key.doc_id", "item_id", "matched_tokens", "changed_slots"
        )

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, ``item_ids`` and maximum counts from `matches`."""
        summary_df = aggregate(
            self._matches(docs_df, benchmark_df).groupBy("key"),
            item_ids="sort_array(collect_set(item_id))",
            matched_tokens="max(matched_tokens)",
            changed_slots="max(changed_slots)",
        )
        return join_lookup(
            docs_df.selectExpr(f"{ROW_KEY} AS key"), summary_df, ["key"], "left"
        ).selectExpr(
            "key.doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(changed_slots, 0) AS changed_slots",
        )

    def remove(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Drop the rows of ``docs_df`` that contain a benchmark item, preserving all columns."""
        return exclude_rows_by_key(
            docs_df, self._matches(docs_df, benchmark_df).select("key").distinct()
        )

    def _matches(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        with runtime.scratch(docs_df.sparkSession) as scratch_dir:
            item_ngrams_df = materialize_table(
                self._item_windows(benchmark_df), scratch_dir
            )
            search_ngrams_df, extension_ngrams_df = (
                item_ngrams_df.where(condition).drop("sought")
                for condition in ("sought", "NOT sought")
            )
            ngram_stats = aggregate(
                search_ngrams_df, windows="count(*)", shapes=_WINDOW_SHAPES_AGG
            ).first()
            hashes_df = search_ngrams_df.select("hash").distinct()
            hashes_df = (
                F.broadcast(hashes_df)
                if ngram_stats.windows <= self.max_broadcast_windows
                else hashes_df.hint("merge")
            )

            texts_df = docs_df.selectExpr(
                f"{ROW_KEY} AS key", f"{TEXT_OR_EMPTY} AS text"
            )
            doc_ngrams_df = _explode_ngrams(
                texts_df, sorted(ngram_stats.shapes) or [(_TEMPLATE, self.window)]
            ).drop("n_tokens")
            hits_df = join_skewed(
                materialize_table(
                    doc_ngrams_df.join(hashes_df, "hash", "left_semi"), scratch_dir
                ),
                search_ngrams_df,
                ["hash", "form"],
            )
            hits_df = hits_df.selectExpr("*", "false AS extended")
            if (
                shapes := aggregate(extension_ngrams_df, shapes=_WINDOW_SHAPES_AGG)
                .first()
                .shapes
            ):
                # Keep the unextended hits so that an inconsistent extension can't mask a matching passage.
                hits_df = materialize_table(hits_df, scratch_dir)
                hits_df = hits_df.unionByName(
                    _extend_alignments(
                        hits_df,
                        extension_ngrams_df,
                        texts_df,
                        sorted(shapes),
                        scratch_dir,
                    )
                )
            return materialize_table(_compute_consistent_coverage(hits_df))

    def _item_windows(self, benchmark_df: DataFrame) -> DataFrame:
        """Return the items' n-grams. Those flagged ``sought`` are searched for; the rest only extend alignments."""
        items_df = benchmark_df.selectExpr(
            "item_id",
            f"xxhash64(item_id, {TEXT_OR_EMPTY}) AS item",
            f"{TEXT_OR_EMPTY} AS text",
        ).distinct()
        widths = range(min(self.min_item_tokens, self.window), self.window + 1)
        ngrams_df = _explode_ngrams(items_df, product(_FORMS, widths)).where(
            f"size(tokens) = least(n_tokens, {self.window})"
        )
        is_slot = f"startswith({_normalize_token('token', f'greatest(form, {_CASELESS})')}, '<')"
        is_mostly_slots = f"2 * size(filter(tokens, token -> {is_slot})) > size(tokens)"
        return ngrams_df.where(f"{is_mostly_slots} OR form != {_VERBATIM}").selectExpr(
            *(
                "hash",
                "item",
                "item_id",
                "form",
                "position AS item_position",
                "tokens AS theirs",
            ),
            f"least(n_tokens, {self.min_tokens}) AS needed",
            f"({is_mostly_slots}) = (form = {_VERBATIM}) AS sought",
        )


def _normalize_token(token: str, form: str | int) -> str:
    return f"""CASE
        WHEN {form} = {_VERBATIM} THEN lower({token})
        WHEN {token} < ':' OR {is_in(f'lower({token})', NUMBER_WORDS)} THEN '{NUMBER}'
        WHEN {is_in(f'lower({token})', _UNITS)} THEN '{UNIT}'
        WHEN {form} = {_TEMPLATE} AND {_is_capitalized(token)} THEN '{NAME}'
        ELSE lower({token}) END"""


def _is_capitalized(token: str) -> str:
    """Return a SQL capitalization check. Most tokens start with a lowercase ASCII letter and skip the regex."""
    return (
        rf"({token} NOT BETWEEN 'a' AND '{{' AND {token} RLIKE '^\\p{{Lu}}\\p{{Ll}}')"
    )


def _explode_ngrams(
    texts_df: DataFrame, shapes: Iterable[tuple[int, int]]
) -> DataFrame:
    """Explode ``text`` into one row per n-gram of each ``(form, width)``, with ``hash``, ``position`` and ``tokens``.

    ``n_tokens`` is the token count of the whole text.
    """
    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    # The German sharp s uppercases to SS, so normalize both to ss.
    tokens_expr = (
        f"regexp_extract_all(replace(text, 'ß', 'ss'), {literal(_TOKEN_PATTERN)}, 0)"
    )
    token_hash_exprs = (
        f"transform(tokens, token -> xxhash64({_normalize_token('token', form)})) AS codes{form}"
        for form in _FORMS[:2]
    )
    is_name = f"{_is_capitalized('token')} AND code NOT IN (xxhash64('{NUMBER}'), xxhash64('{UNIT}'))"
    template_expr = f"zip_with(tokens, codes{_CASELESS}, (token, code) -> if({is_name}, xxhash64('{NAME}'), code))"
    shape_structs = comma_join(
        f"struct({form}, {width}, codes{form} AS codes)" for form, width in shapes
    )
    return (
        texts_df.selectExpr(*passthrough_cols, f"{tokens_expr} AS tokens")
        .selectExpr("*", *token_hash_exprs)
        .selectExpr("*", f"{template_expr} AS codes{_TEMPLATE}")
        .selectExpr("*", f"inline(array({shape_structs})) AS (form, width, codes)")
        .selectExpr(
            "*",
            "explode(if(size(tokens) >= width, sequence(1, size(tokens) - width + 1), NULL)) AS position",
        )
        .selectExpr(
            *passthrough_cols,
            "size(tokens) AS n_tokens",
            "form",
            "position",
            "xxhash64(form, slice(codes, position, width)) AS hash",
            "slice(tokens, position, width) AS tokens",
        )
    )


def _extend_alignments(
    hits_df: DataFrame,
    extension_ngrams_df: DataFrame,
    texts_df: DataFrame,
    shapes: Iterable[tuple[int, int]],
    scratch_dir: str,
) -> DataFrame:
    """Return each non-verbatim alignment's hits, plus its item's extension n-grams that match at the same offset."""
    seeds_df = hits_df.where(f"form != {_VERBATIM}").drop("extended")
    alignments_df = materialize_table(
        seeds_df.selectExpr(
            "key", "item", "form", "position - item_position AS shift"
        ).distinct(),
        scratch_dir,
    )
    candidates_df = join_skewed(
        alignments_df, extension_ngrams_df, ["item", "form"]
    ).selectExpr("*", "item_position + shift AS position")
    candidate_texts_df = texts_df.join(
        runtime.broadcast_if_small(candidates_df.select("key").distinct()),
        "key",
        "left_semi",
    )
    extension_hits_df = candidates_df.join(
        _explode_ngrams(candidate_texts_df.distinct(), shapes),
        ["key", "form", "position", "hash"],
    )
    return seeds_df.unionByName(extension_hits_df.select(*seeds_df.columns)).selectExpr(
        "*", "true AS extended"
    )


def _compute_consistent_coverage(hits_df: DataFrame) -> DataFrame:
    """Count the tokens covered by consistent alignments per document and item, keeping pairs that meet the minimum.

    An alignment is consistent if each value in the item has a single replacement and distinct names stay distinct.
    """
    doc_tokens_expr, item_tokens_expr = (
        f"transform({column}, token -> {_normalize_token('token', 'form')})"
        for column in ("tokens", "theirs")
    )
    token_pairs_df = hits_df.where(
        f"{doc_tokens_expr} = {item_tokens_expr}"
    ).selectExpr(
        *_ALIGNMENT_KEY[:-1],
        "position - item_position AS shift",
        f"""explode(transform({item_tokens_expr}, (kind, k) -> struct(
            item_position + k AS place, kind, lower(theirs[k]) AS old, lower(tokens[k]) AS new))) AS pair""",
    )
    alignments_df = aggregate(
        token_pairs_df.groupBy(*_ALIGNMENT_KEY), pairs="collect_set(pair)"
    ).selectExpr(
        "*",
        "array_distinct(transform(pairs, p -> struct(p.kind, p.old, p.new))) AS swaps",
    )
    name_swaps_expr = f"filter(swaps, swap -> swap.kind = '{NAME}')"
    consistent_df = alignments_df.where(
        "size(swaps) = size(array_distinct(transform(swaps, swap -> struct(swap.kind, swap.old))))"
        f" AND size({name_swaps_expr}) = size(array_distinct({name_swaps_expr}.new))"
    )
    coverage_df = aggregate(
        consistent_df.selectExpr("*", "inline(pairs)").groupBy(
            "key", "item", "item_id", "needed"
        ),
        matched_tokens="size(collect_set(place))",
        changed_slots="size(collect_set(if(old != new, place, NULL)))",
    )
    return coverage_df.where("matched_tokens >= needed").drop("item", "needed")

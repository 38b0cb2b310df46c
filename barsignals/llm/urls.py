"""Match URLs against allowlist and blocklist rules on hosts and paths.

Each URL is expanded into *lookup keys*, each a host suffix followed by a path prefix. The keys are equi-joined to
the rules on the first four bytes of their SHA-256 digests, and matches are then verified against the full digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import (
    aggregate,
    filter_without_pushdown,
    comma_join,
    literal,
)
from barsignals.llm.tables import materialize_table
from barsignals.operators.skew import join_lookup, join_skewed

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_RULE_PRECEDENCE = f"length(suffix || start), length(suffix), verdict = '{BLOCK}'"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, and its ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest rule takes precedence, with ties broken by the longer host and then in favour of blocking.
    Unmatched URLs get the ``default`` verdict. Rules without a host or verdict are ignored, and a rule without a
    path matches all paths. Duplicate rows are preserved, and other columns are ignored. ``prefix_bytes`` only
    affects how many candidate matches need verifying.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    parsed_urls = pages.selectExpr(
        "page_id",
        _ascii_lower(f"coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, 1), '')")
        + " AS host",
        f"coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, 2), '') AS path",
    )
    rules = rules.where("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS suffix", "coalesce(path, '') AS start", "verdict"
    )
    ranked_rules = _hashed(rules, prefix_bytes).selectExpr(
        "prefix",
        "digest AS rule_digest",
        f"struct({_RULE_PRECEDENCE}, suffix || start AS rule, verdict) AS rank",
    )
    # These rows are small but expensive to process; a fixed partition count stops AQE coalescing them into few tasks.
    distinct_urls = (
        parsed_urls.select("host", "path")
        .distinct()
        .repartition(runtime.get_shuffle_partitions(pages.sparkSession))
    )
    lookup_keys = _hashed(_explode_lookup_keys(distinct_urls, rules), prefix_bytes)
    matches = join_lookup(lookup_keys, ranked_rules, ["prefix"])
    # A plain filter would be pushed into the join and become a second join key.
    matches = filter_without_pushdown(matches, "digest = rule_digest")
    best_matches = materialize_table(
        aggregate(matches.groupBy("host", "path"), rank="max(rank)")
    )
    return join_skewed(
        parsed_urls, best_matches, ["host", "path"], "left", large=True
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rank.rule",
        f"coalesce(rank.verdict, {literal(default)}) AS verdict",
    )


def _explode_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into its host suffixes and path prefixes, limited to the sizes that occur in ``rules``."""
    rule_sizes = aggregate(
        rules,
        labels="collect_set(size(split(suffix, '[.]')))",
        lengths="collect_set(length(start))",
    ).first()
    label_counts, path_lengths = (
        f"CAST(array({comma_join(map(str, sorted(values)))}) AS array<int>)"
        for values in rule_sizes
    )
    host_suffixes = f"transform(filter({label_counts}, n -> n <= size(split(host, '[.]'))), n -> substring_index(host, '.', -n))"
    path_prefixes = (
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    return urls.selectExpr("*", f"explode({host_suffixes}) AS suffix").selectExpr(
        "*", f"explode({path_prefixes}) AS start"
    )


def _hashed(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Add the SHA-256 ``digest`` of ``suffix`` and ``start``, and its leading bytes as the join key ``prefix``.

    The two columns are delimited by ``#``, which cannot occur in a host.
    """
    with_digest = df.selectExpr("*", "sha2(suffix || '#' || start, 256) AS digest")
    return with_digest.selectExpr(
        "*", f"bigint(conv(left(digest, {2 * prefix_bytes}), 16, 10)) AS prefix"
    )


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )

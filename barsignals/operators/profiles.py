"""Score labelled rows with user-defined rules that are supplied as a table rather than as code.

A profile has a ``profile_id``, a ``min_signals`` and ``rules``: a list of ``(side, signal_name,
signal_label, weight)`` in summation order, where ``signal_name`` is a lowercase label column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from barsignals.functions.expressions import (
    aggregate,
    finite_or_null,
    is_in,
    comma_join,
    literal,
    with_columns,
)
from barsignals.functions.scores import MIN_SIGNALS, verdict_expr
from barsignals.operators.skew import join_skewed
from barsignals.schema import LABELS, require_columns

# Up to these limits the rules are inlined into the query; above them they are joined as a table.
MAX_INLINED_PROFILES = 32
MAX_INLINED_RULES = 64

_SIGNAL_NAMES = tuple(label.lower() for label in LABELS)
_PATTERN_BUCKETS = 32


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Fill in the default ``min_signals`` threshold and drop invalid rules, which can't affect a score."""
    require_columns(
        profiles, "profiles", numbers=["profile_id", "min_signals"], lists=["rules"]
    )
    is_valid_rule = (
        f"rule.side IN ('buy', 'sell') AND {is_in('rule.signal_name', _SIGNAL_NAMES)}"
        f" AND rule.signal_label IS NOT NULL AND {finite_or_null('rule.weight')} IS NOT NULL"
    )
    return with_columns(
        profiles,
        {
            "min_signals": f"coalesce({finite_or_null('min_signals')}, {literal(MIN_SIGNALS)})",
            "rules": f"coalesce(filter(rules, rule -> {is_valid_rule}), array())",
        },
    )


def score_by_profiles(
    labelled_df: DataFrame, profiles: DataFrame, max_inlined: int = MAX_INLINED_PROFILES
) -> DataFrame:
    """Return each labelled row once per profile, with ``profile_id`` and that profile's scores and trade signal."""
    normalized_profiles = normalize_profiles(profiles)
    labelled_df = labelled_df.drop(
        "Buy_Signals", "Sell_Signals", "Trade_Signal", "Signal_Strength"
    )
    profile_rows = normalized_profiles.selectExpr(
        "profile_id",
        "min_signals",
        f"if(size(rules) <= {MAX_INLINED_RULES}, rules, null) AS rules",
    ).take(max_inlined + 1)
    if 0 < len(profile_rows) <= max_inlined and all(
        profile.rules is not None for profile in profile_rows
    ):
        scored_df = _score_inline(labelled_df, profile_rows)
    else:
        scored_df = _score_by_join(labelled_df, normalized_profiles)
    return with_columns(scored_df, {"Trade_Signal": verdict_expr("min_signals")}).drop(
        "min_signals"
    )


def _score_inline(labelled_df: DataFrame, profiles: list[Row]) -> DataFrame:
    """Evaluate each label once as a 0/1 flag, then score each profile as a weighted sum of the flags."""
    labels = dict.fromkeys(
        (rule.signal_name, rule.signal_label)
        for profile in profiles
        for rule in profile.rules
    )
    flag_columns = {label: f"_holds_{index}" for index, label in enumerate(labels)}

    def build_score_expr(profile: Row, side: str) -> str:
        rules = (rule for rule in profile.rules if rule.side == side)
        return " + ".join(
            [
                "0D",
                *(
                    f"{literal(r.weight)} * {flag_columns[r.signal_name, r.signal_label]}"
                    for r in rules
                ),
            ]
        )

    score_structs = comma_join(
        f"struct({profile.profile_id}L, {literal(profile.min_signals)}, {build_score_expr(profile, 'buy')}, {build_score_expr(profile, 'sell')})"
        for profile in profiles
    )
    flag_exprs = (
        f"if({name} <=> {literal(label)}, 1D, 0D) AS {flag}"
        for (name, label), flag in flag_columns.items()
    )
    return (
        labelled_df.selectExpr("*", *flag_exprs)
        .selectExpr(
            "*",
            f"inline(array({score_structs})) AS (profile_id, min_signals, Buy_Signals, Sell_Signals)",
        )
        .drop(*flag_columns.values())
    )


def _score_by_join(labelled_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each distinct label combination once by joining its labels to the matching rules."""
    with_pattern_df = with_columns(
        labelled_df, {"_pattern": f"array({comma_join(LABELS)})"}
    )
    # Every pattern includes an empty sentinel label, so each profile scores 0 even if none of its rules match.
    label_structs = comma_join(
        f"struct({literal(name)}, _pattern[{index}])"
        for index, name in enumerate(_SIGNAL_NAMES)
    )
    labels = (
        with_pattern_df.select("_pattern")
        .distinct()
        .selectExpr(
            "_pattern",
            f"int(pmod(xxhash64(_pattern), {_PATTERN_BUCKETS})) AS bucket",
            f"inline(array(struct('', ''), {label_structs})) AS (signal_name, signal_label)",
        )
    )
    sentinel_rule = "struct(-1 AS place, 'buy' AS side, '' AS signal_name, '' AS signal_label, 0D AS weight)"
    indexed_rules = (
        "transform(rules, (rule, place) -> struct(place AS place, rule.side AS side, rule.signal_name AS signal_name,"
        " rule.signal_label AS signal_label, double(rule.weight) AS weight))"
    )
    rules = profiles.selectExpr(
        "profile_id",
        "min_signals",
        f"inline(concat(array({sentinel_rule}), {indexed_rules}))",
    ).selectExpr("*", f"explode(sequence(0, {_PATTERN_BUCKETS - 1})) AS bucket")
    matched_rules = aggregate(
        labels.join(rules, ["bucket", "signal_name", "signal_label"]).groupBy(
            "_pattern", "profile_id", "min_signals"
        ),
        rules="sort_array(collect_list(struct(place, side, weight)))",
    )

    def build_score_expr(side: str) -> str:
        return f"aggregate(rules, 0D, (total, rule) -> total + if(rule.side = '{side}', rule.weight, 0D))"

    scores = with_columns(
        matched_rules,
        {
            "Buy_Signals": build_score_expr("buy"),
            "Sell_Signals": build_score_expr("sell"),
        },
    ).drop("rules")
    return join_skewed(with_pattern_df, scores, ["_pattern"]).drop("_pattern")

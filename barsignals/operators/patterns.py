"""Co-occurrence and frequent itemset mining over signal labels.

Rows are first aggregated into distinct label combinations (patterns), which stay few regardless of the
number of bars. A pattern has at most one label per signal, which bounds its number of pairs and subsets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, comma_join, literal
from barsignals.operators.skew import join_lookup
from barsignals.schema import LABELS

_NAMED_LABELS = comma_join(
    f"struct({literal(name.lower())} AS signal_name, {name} AS signal_label)"
    for name in LABELS
)

# A row's non-null, non-empty labels, as (signal_name, signal_label) structs and as sorted 'name=label' items.
FIRED_LABELS = f"filter(array({_NAMED_LABELS}), fired -> fired.signal_label != '')"
LABEL_ITEMS = f"sort_array(transform({FIRED_LABELS}, fired -> concat(fired.signal_name, '=', fired.signal_label)))"


def count_label_patterns(
    results: DataFrame, scratch_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Return a materialized table of label patterns (``items``, ``row_count``) and the total row count."""
    counts_df = aggregate(results.groupBy(*LABELS), row_count="count(*)")
    patterns = runtime.materialize(
        counts_df.selectExpr(f"{LABEL_ITEMS} AS items", "row_count"), scratch_dir
    )
    return (
        patterns,
        aggregate(patterns, total="coalesce(sum(row_count), 0)").first().total,
    )


def explode_item_pairs(patterns: DataFrame) -> DataFrame:
    """Explode the sorted ``items`` into one row per pair with ``item_a <= item_b``, including self-pairs."""
    return (
        patterns.selectExpr("*", "posexplode(items) AS (_place, item_a)")
        .selectExpr("*", "explode(slice(items, _place + 1, size(items))) AS item_b")
        .drop("items", "_place")
    )


def compute_cooccurrence(results: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of labels that appear on the same bar."""
    patterns, total_rows = count_label_patterns(results)
    pairs = aggregate(
        explode_item_pairs(patterns).groupBy("item_a", "item_b"),
        rows_both="sum(row_count)",
    )
    # An item's self-pair is its most frequent pair, so the window max gives the item's own count.
    return (
        pairs.selectExpr(
            "item_a",
            "item_b",
            "max(rows_both) OVER (PARTITION BY item_a) AS rows_a",
            "max(rows_both) OVER (PARTITION BY item_b) AS rows_b",
            "rows_both",
        )
        .where("item_a < item_b")
        .selectExpr(
            "*",
            f"rows_both * {literal(total_rows)} / (double(rows_a) * rows_b) AS lift",
        )
    )


def find_frequent_itemsets(
    results: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find label sets of any size with a support of at least ``min_support``.

    Each pass extends the frequent itemsets by one item that sorts later. Every candidate tracks the remaining
    ``items`` that can extend it, and its patterns with the same remaining items are merged.
    """
    with runtime.scratch(results.sparkSession) as scratch_dir:
        patterns, total_rows = count_label_patterns(results, scratch_dir)
        min_count = -(-total_rows * min_support.numerator // min_support.denominator)
        prefixes, levels = patterns.selectExpr("string(null) AS signal_set", "*"), []
        while not levels or not levels[-1].isEmpty():
            itemset_size = len(levels) + 1
            candidates = prefixes.selectExpr(
                "*", "posexplode(items) AS (place, item)"
            ).selectExpr(
                "concat_ws('|', signal_set, item) AS signal_set",
                "slice(items, place + 2, size(items)) AS items",
                "row_count",
            )
            merged_df = aggregate(
                candidates.groupBy("signal_set", "items"), row_count="sum(row_count)"
            )
            merged_df = runtime.materialize(merged_df, scratch_dir)
            support_counts = aggregate(
                merged_df.groupBy("signal_set"),
                set_size=str(itemset_size),
                row_count="sum(row_count)",
            )
            levels.append(
                runtime.materialize(
                    support_counts.where(f"row_count >= {min_count}"), scratch_dir
                )
            )
            prefixes = join_lookup(
                merged_df, levels[-1].select("signal_set"), ["signal_set"]
            )
        frequent_itemsets = reduce(DataFrame.union, levels)
        return runtime.materialize(
            frequent_itemsets.selectExpr(
                "*", f"row_count / {literal(total_rows)} AS support"
            )
        )

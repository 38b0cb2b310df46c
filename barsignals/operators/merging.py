"""Upsert results into a history table and merge a feed into a bar table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import (
    aggregate,
    case_when,
    comma_join,
    with_columns,
)
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import (
    HAS_KEY,
    STORAGE_REJECT_RULES,
    conform_to_result_schema,
    normalize_bars,
)
from barsignals.operators.folding import (
    PACKED_VALUE_COLUMNS,
    pack_text_columns,
    unpack_text_columns,
)
from barsignals.operators.sieve import KeyBloomFilter
from barsignals.operators.skew import join_skewed
from barsignals.operators.versions import latest_per_key
from barsignals.schema import (
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    RESULT_COLUMNS,
    RESULT_VALUE_COLUMNS,
    SERIES_KEYS,
    TIME_COLUMN,
    has_column,
    require_columns,
)

# Orders the versions of a bar: feed messages take precedence over loaded rows, then higher ids over lower ones.
DELIVERY_ORDER = "struct(feed_id, bar_id)"

# Most selective column first, since it resolves most comparisons in a sort-merge join.
_JOIN_KEY = list(reversed(KEY_COLUMNS))
_VALUES_STRUCT = f"struct({comma_join(RESULT_VALUE_COLUMNS)})"
_FOLDED_VALUES_STRUCT = f"struct({comma_join(PACKED_VALUE_COLUMNS)})"


def get_accepted_results(batch: DataFrame) -> DataFrame:
    """Return the valid rows of a batch, deduplicated and conformed to the result schema.

    Rows that share a key but have different values conflict, so all of them are rejected.
    """
    valid_df = conform_to_result_schema(batch).where(
        f"{case_when(*STORAGE_REJECT_RULES)} = ''"
    )
    min_max_df = aggregate(
        valid_df.groupBy(*_JOIN_KEY),
        least=f"min({_VALUES_STRUCT})",
        greatest=f"max({_VALUES_STRUCT})",
    )
    return min_max_df.where("least <=> greatest").selectExpr(
        "market", TIME_COLUMN, "symbol", "least.*"
    )


def get_rejected_results(batch: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the distinct rows of a batch that `get_accepted_results` excluded, each with a rejection ``reason``."""
    rejected_df = join_skewed(
        conform_to_result_schema(batch).distinct(),
        accepted_df.select(*KEY_COLUMNS),
        _JOIN_KEY,
        "left_anti",
    )
    reason_expr = case_when(*STORAGE_REJECT_RULES, otherwise="conflicting_key")
    return rejected_df.selectExpr(*RESULT_COLUMNS, f"{reason_expr} AS reason")


@dataclass(frozen=True)
class Upsert:
    """``results`` with whole and distinct keys, on their way into stored rows whose keys may be neither.

    If they are ``few`` enough to broadcast, no stored row is shuffled that they don't match.
    """

    results: DataFrame
    few: bool

    def inserts(self, target_df: DataFrame) -> DataFrame:
        """Return the results whose key is not yet in the target."""
        existing_keys = self._relevant(target_df.select(*KEY_COLUMNS)).distinct()
        new_df = pack_text_columns(self.results).join(
            existing_keys.hint("broadcast" if self.few else "merge"),
            _JOIN_KEY,
            "left_anti",
        )
        return unpack_text_columns(new_df, self.results.columns)

    def changes(self, target_df: DataFrame) -> DataFrame:
        """Return the results that insert or update a target row. See `get_changed_results`."""
        return get_changed_results(self.results, self._relevant(target_df))

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return all target rows, keeping their ids and taking values from the matching result if there is one."""
        target_df = pack_text_columns(target_df)
        updates_df = pack_text_columns(self.results).selectExpr(
            *KEY_COLUMNS, f"{_FOLDED_VALUES_STRUCT} AS _fresh"
        )
        if self.few:
            joined_df = target_df.join(updates_df.hint("broadcast"), _JOIN_KEY, "left")
        else:
            joined_df = join_skewed(
                target_df, updates_df, _JOIN_KEY, "left", large=True
            )
        merged_df = joined_df.selectExpr(
            "id", *KEY_COLUMNS, f"coalesce(_fresh, {_FOLDED_VALUES_STRUCT}) AS _values"
        )
        return unpack_text_columns(
            merged_df.selectExpr("id", *KEY_COLUMNS, "_values.*"),
            ("id", *RESULT_COLUMNS),
        )

    def _relevant(self, target_df: DataFrame) -> DataFrame:
        keyed_df = target_df.where(HAS_KEY)
        return (
            keyed_df.join(
                self.results.select(*KEY_COLUMNS).hint("broadcast"),
                _JOIN_KEY,
                "left_semi",
            )
            if self.few
            else keyed_df
        )


def get_changed_results(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each new or changed source row once, with an ``outcome`` of 'inserted' or 'updated'.

    A key that is duplicated in the target counts as updated if any of its rows differs.
    """
    existing_df = aggregate(
        pack_text_columns(target_df).groupBy(*_JOIN_KEY),
        _least=f"min({_FOLDED_VALUES_STRUCT})",
        _greatest=f"max({_FOLDED_VALUES_STRUCT})",
    )
    changed_df = (
        pack_text_columns(source_df)
        .join(existing_df, _JOIN_KEY, "left")
        .where(f"NOT (_least <=> {_FOLDED_VALUES_STRUCT} AND _least <=> _greatest)")
        .selectExpr(
            *KEY_COLUMNS,
            "if(_least IS NULL, 'inserted', 'updated') AS outcome",
            *PACKED_VALUE_COLUMNS,
        )
    )
    return unpack_text_columns(
        changed_df, (*KEY_COLUMNS, "outcome", *RESULT_VALUE_COLUMNS)
    )


def build_duplicate_key_filter(
    df: DataFrame, scratch_dir: str | None = None
) -> KeyBloomFilter:
    """Build a Bloom filter of the duplicate keys, which are materialized in ``scratch_dir``."""
    duplicate_keys = runtime.materialize(
        df.groupBy(*KEY_COLUMNS).count().where("count > 1"), scratch_dir
    )
    return KeyBloomFilter(duplicate_keys, duplicate_keys.count())


def id_bucket_expr(num_buckets: int) -> str:
    """Return the hash bucket expression for id assignment. Keys are unique, so the buckets are balanced."""
    return f"int(pmod(xxhash64({comma_join(KEY_COLUMNS)}), {num_buckets}))"


def assign_ids(
    df: DataFrame, last_id: int, num_buckets: int, bucket_sizes: Mapping[int, int]
) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to rows with unique keys.

    ``bucket_sizes`` holds the row count of each `id_bucket_expr` bucket. Ids depend only on the keys and not
    on partitioning or row order, so a retried task produces the same ids.
    """
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets - 1)),
        initial=last_id,
    )
    row_number_expr = SeriesWindow(("_bucket",), comma_join(KEY_COLUMNS)).over(
        "row_number()"
    )
    bucketed_df = with_columns(df, {"_bucket": id_bucket_expr(num_buckets)})
    offsets_expr = f"array({comma_join(f'{offset}L' for offset in offsets)})"
    return bucketed_df.selectExpr(
        f"{offsets_expr}[_bucket] + {row_number_expr} AS id", "*"
    ).drop("_bucket")


def normalize_bar_versions(df: DataFrame) -> DataFrame:
    """Normalize the keyed rows of a bar table or feed to a common schema for ranking by `DELIVERY_ORDER`."""
    id_column = "feed_id" if has_column(df, "feed_id") else "bar_id"
    require_columns(
        df,
        "bars",
        text=SERIES_KEYS,
        times=[TIME_COLUMN],
        numbers=[id_column, *NUMERIC_COLUMNS],
    )
    id_exprs = (
        f"bigint({name if has_column(df, name) else 'null'}) AS {name}"
        for name in ("feed_id", "bar_id")
    )
    return (
        normalize_bars(df)
        .where(HAS_KEY)
        .selectExpr(*KEY_COLUMNS, *id_exprs, *NUMERIC_COLUMNS)
    )


def apply_feed(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with an ``outcome`` of 'inserted', 'replaced' or 'kept'.

    Both ``feed_id`` and ``bar_id`` are retained, so further feeds can be applied even if replayed or out of order.
    For a large table, only the keys and the bars that may have multiple versions are shuffled.
    """
    versions = normalize_bar_versions(bars).unionByName(normalize_bar_versions(feed))
    if runtime.is_small(versions):
        latest_df = latest_per_key(
            versions, KEY_COLUMNS, DELIVERY_ORDER, loaded_id="max(bar_id)"
        )
    else:
        duplicate_filter = build_duplicate_key_filter(versions)
        deduplicated_df = latest_per_key(
            duplicate_filter.candidates(versions),
            KEY_COLUMNS,
            DELIVERY_ORDER,
            loaded_id="max(bar_id)",
        )
        latest_df = deduplicated_df.unionByName(
            duplicate_filter.others(versions).selectExpr("*", "bar_id AS loaded_id")
        )
    outcome_expr = case_when(
        ("feed_id IS NULL", "kept"),
        ("loaded_id IS NULL", "inserted"),
        otherwise="replaced",
    )
    return latest_df.selectExpr(
        *KEY_COLUMNS,
        f"{outcome_expr} AS outcome",
        *NUMERIC_COLUMNS,
        "feed_id",
        "loaded_id AS bar_id",
    )

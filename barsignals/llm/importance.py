"""Select documents that resemble a target distribution using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two generative models
over hashed unigrams and bigrams are fitted, one to the target and one to the raw corpus. A document's importance
weight is its likelihood ratio under these models. Taking the top documents by log weight plus Gumbel noise gives
a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal
from barsignals.llm.batches import (
    Batches,
    to_binary_array,
    limit_batch_bytes,
    flatten_strings,
    mix_hashes,
)
from barsignals.llm.tables import (
    ROW_KEY,
    TEXT_OR_EMPTY,
    materialize_table,
    exclude_rows_by_key,
)

_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _WORD if byte > 127 or chr(byte).isalnum() else _SPACE if byte <= 32 else _MARK
        for byte in range(256)
    ],
    np.uint8,
)
_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 18
_COUNT_SLICES = 1 << 10
_HOLDOUT_DIVISOR = 5
_HISTOGRAM_BINS = 1 << 12

# To be blocklisted, a word's ratio of toxic contexts to target contexts must exceed this value.
_AVOIDANCE = 10

# The log ratio of target to raw probability per hash bucket, and the hashes of the blocklisted words.
_Model = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ImportanceSampler:
    """Selects documents (doc_id, text) that resemble the target defined by labels (doc_id, quality, toxic).

    The target is the set of non-toxic documents with quality 1. At most ``max_labelled`` labels are used, sampled
    by hash; the raw model is fitted on all documents. Each n-gram order has ``2 ** hash_bits`` buckets, and
    ``smoothing`` pseudocounts shrink the target model towards the raw model. Weights are normalized to
    ``nominal_features`` n-grams to remove length bias. Each text is also padded with ``neutral_features`` n-grams
    of ratio 1, so a single rare word cannot dominate a short text. Words that appear in at least ``min_contexts``
    contexts in toxic documents but rarely in the target are blocklisted: a document with more than
    ``max_avoided`` occurrences of them has weight 0.

    Null or blank text also has weight 0. A null quality is treated as unlabelled, and a null ``toxic`` as
    non-toxic. Duplicate rows are all counted and get the same result. Other columns are ignored.
    """

    max_labelled: int = 100_000
    hash_bits: int = 18
    smoothing: float = 5.0
    nominal_features: int = 512
    neutral_features: int = 128
    min_contexts: int = 4
    max_avoided: int = 1
    seed: int = 0

    def classify(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept`` (in the top ``k``) for each row.

        Rows with weight 0 have null scores and are never kept. By default, ``k`` is the number of documents above
        the weight threshold that best separates positive from negative held-out labels, or all documents if
        either class is missing. Rows tied with the ``k``-th row are also kept.
        """
        return self._sampled(docs, labels, k).select(
            "key.doc_id", "log_weight", "gumbel_key", "kept"
        )

    def select(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Return the rows of ``docs`` that `classify` keeps, with all their columns."""
        return exclude_rows_by_key(
            docs, self._sampled(docs, labels, k).where("NOT kept")
        )

    def _sampled(self, docs: DataFrame, labels: DataFrame, k: int | None) -> DataFrame:
        texts = docs.selectExpr(
            f"{ROW_KEY} AS key", "doc_id", f"{TEXT_OR_EMPTY} AS text"
        )
        texts = texts.join(self._label_sample(labels), "doc_id", "left").drop("doc_id")
        model = docs.sparkSession.sparkContext.broadcast(self._fit(texts))

        schema = f"key {texts.schema['key'].dataType.simpleString()}, held_out int, log_weight double"
        weighted = texts.select("key", "held_out", "text").mapInArrow(
            partial(self._weigh, model=model), schema
        )
        # Use a hash instead of a random number so that task retries are deterministic.
        uniform_expr = (
            f"(shiftrightunsigned(xxhash64({self.seed}L, key), 12) + 0.5D) / pow(2, 52)"
        )
        scored = materialize_table(
            weighted.selectExpr(
                "*", f"log_weight - ln(-ln({uniform_expr})) AS gumbel_key"
            )
        )

        if k is None:
            k = scored.where(
                f"log_weight > {literal(_find_decision_threshold(scored))}"
            ).count()
        cutoff = _kth_largest(scored.selectExpr("gumbel_key AS value").dropna(), k)
        return scored.selectExpr(
            "*", f"coalesce(gumbel_key >= {literal(cutoff)}, false) AS kept"
        )

    def _label_sample(self, labels: DataFrame) -> DataFrame:
        """Sample labels, with ``target`` and ``toxic`` flags and, for holdout rows, the quality as ``held_out``."""
        doc_labels = aggregate(
            labels.where("quality IS NOT NULL OR toxic = 1").groupBy("doc_id"),
            quality="int(min(quality))",
            toxic="max(toxic) <=> 1",
        )
        hash_expr = f"xxhash64({self.seed}L, doc_id)"
        is_target = (
            f"quality <=> 1 AND NOT toxic AND pmod({hash_expr}, {_HOLDOUT_DIVISOR}) > 0"
        )
        # Downsample before the sort and limit so that tasks emit little more than the final sample.
        candidates = doc_labels.where(
            f"pmod(xxhash64({hash_expr}), {doc_labels.count() + 1}) <= {2 * self.max_labelled}"
        )
        sample = candidates.orderBy(F.expr(hash_expr)).limit(self.max_labelled)
        splits = sample.selectExpr(
            "doc_id",
            "toxic",
            f"{is_target} AS target",
            f"if(toxic OR {is_target}, NULL, quality) AS held_out",
        )
        return runtime.broadcast_collected(splits.toArrow(), splits)

    def _fit(self, texts: DataFrame) -> _Model:
        blocklist = self._avoided_words(texts)
        schema = "slice int, counts binary"
        n_buckets = 2 << self.hash_bits
        flagged = texts.selectExpr("target <=> true AS target", "text")
        partial_counts = flagged.mapInArrow(self._count, schema)
        totals = (
            partial_counts.repartition("slice")
            .mapInArrow(_sum_count_slices, schema)
            .toArrow()
            .sort_by("slice")
        )
        counts = np.frombuffer(
            b"".join(totals["counts"].to_pylist()) or bytes(16 * n_buckets), np.int64
        )

        raw_counts, target_counts = np.split(counts, 2)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratio = np.log(
            (target_counts + self.smoothing) / (expected_counts + self.smoothing)
        )
        return log_ratio.astype(np.float32), blocklist

    def _avoided_words(self, texts: DataFrame) -> np.ndarray:
        """Return the blocklist: hashes of words with many contexts in toxic documents and few in the target."""
        with runtime.scratch(texts.sparkSession) as folder:
            candidates = _count_word_contexts(texts.where("toxic")).where(
                f"settings >= {self.min_contexts}"
            )
            toxic = materialize_table(candidates, folder).toArrow()
            target = materialize_table(
                _count_word_contexts(texts.where("target"), toxic["word"].to_numpy()),
                folder,
            ).toArrow()
        words = toxic.join(target.rename_columns(["word", "in_target"]), "word")
        is_blocklisted = (
            _AVOIDANCE * words["in_target"].fill_null(0).to_numpy()
            < words["settings"].to_numpy()
        )
        return words["word"].to_numpy().view(np.uint64)[is_blocklisted]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)

    def _features(
        self, tokens: np.ndarray, previous: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each token's unigram and of its bigram with the ``previous`` token."""
        return self._buckets(tokens), self._buckets(
            previous * np.uint64(_HASH_BASE) + tokens
        ) + (1 << self.hash_bits)

    def _count(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a partition's raw and target counts per bucket, split into slices for aggregation."""
        counts = np.zeros(4 << self.hash_bits, np.int64)
        raw_counts, target_counts = np.split(counts, 2)
        for batch in limit_batch_bytes(batches, "text"):
            is_target = batch["target"].to_numpy(zero_copy_only=False)
            for rows, tokens, previous in _hash_tokens(batch["text"]):
                target_mask = is_target[rows]
                for features in self._features(tokens, previous):
                    np.add.at(raw_counts, features, 1)
                    np.add.at(target_counts, features[target_mask], 1)
        if raw_counts.any():
            slices = to_binary_array(
                counts, np.linspace(0, len(counts), _COUNT_SLICES + 1)
            )
            yield pa.record_batch(
                {"slice": np.arange(_COUNT_SLICES, dtype=np.int32), "counts": slices}
            )

    def _weigh(
        self, batches: Batches, model: Broadcast[_Model]
    ) -> Iterator[pa.RecordBatch]:
        log_ratio, blocklist = model.value
        blocklist_mask = np.zeros(len(log_ratio), bool)
        blocklist_mask[self._buckets(blocklist)] = True
        for batch in limit_batch_bytes(batches, "text"):
            log_ratio_sum, n_features, n_blocklisted = np.zeros((3, len(batch)))
            for rows, tokens, previous in _hash_tokens(batch["text"]):
                unigrams, bigrams = self._features(tokens, previous)
                log_ratio_sum += np.bincount(
                    rows, log_ratio[unigrams] + log_ratio[bigrams], len(batch)
                )
                n_features += 2 * np.bincount(rows, minlength=len(batch))
                hits = np.flatnonzero(blocklist_mask[unigrams])
                n_blocklisted += np.bincount(
                    rows[hits[np.isin(tokens[hits], blocklist)]], minlength=len(batch)
                )
            weights = (
                self.nominal_features
                * log_ratio_sum
                / np.maximum(n_features + self.neutral_features, 1)
            )
            is_excluded = (n_features == 0) | (n_blocklisted > self.max_avoided)
            yield batch.drop_columns("text").append_column(
                "log_weight", pa.array(weights.round(6), mask=is_excluded)
            )


def _hash_tokens(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's row index, its hash and the previous token's hash (0 if none), one block at a time.

    Tokens are runs of word characters or runs of punctuation. Case is preserved because it helps distinguish
    low-quality text from prose. Each token's hash is a polynomial hash of its bytes, followed by bit mixing.
    """
    data, offsets = flatten_strings(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True

    block_start = 0
    last_row = -1
    last_token = np.uint64(0)
    powers = inverses = np.empty(0, np.uint64)
    while block_start < len(data):
        block_end = min(block_start + _BLOCK_BYTES, len(data))
        block_end += int(is_boundary[block_end:].argmax())
        if block_end - block_start > len(powers):
            bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
            powers, inverses = np.cumprod(
                np.broadcast_to(bases, (2, block_end - block_start + 256)), axis=1
            )
        boundaries = np.flatnonzero(is_boundary[block_start : block_end + 1])
        is_token = byte_classes[block_start:block_end].take(boundaries[:-1]) != _SPACE
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        sums = np.cumulative_sum(
            data[block_start:block_end] * powers[: block_end - block_start],
            include_initial=True,
        )
        tokens = mix_hashes(
            (sums.take(ends) - sums.take(starts)) * inverses.take(starts)
        )
        rows = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(starts, offsets - block_start)),
        )
        block_start = block_end
        if len(tokens):
            previous = np.insert(tokens[:-1], 0, last_token)
            previous[np.diff(rows, prepend=last_row) != 0] = 0
            last_row, last_token = rows[-1], tokens[-1]
            yield rows, tokens, previous


def _sum_count_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    if sums:
        totals = [total.tobytes() for total in sums.values()]
        yield pa.record_batch(
            {"slice": pa.array(list(sums), pa.int32()), "counts": totals}
        )


def _count_word_contexts(
    texts: DataFrame, words: np.ndarray | None = None
) -> DataFrame:
    """Count the independent contexts (``settings``) of each ``word``, optionally restricted to ``words``.

    A context is the two tokens preceding the word. An exact duplicate repeats a context, and an edit in a
    near-duplicate changes one of its tokens, so contexts are deduplicated by their first token, then their second.
    """
    contexts = texts.select("text").mapInArrow(
        partial(_settings, words=words), "word long, earlier long, before long"
    )
    # XOR gives each group its own token ordering; otherwise large groups would all pick the same minimum and collapse.
    deduplicated = aggregate(
        contexts.groupBy("word", "earlier"), before="min(before ^ earlier) ^ earlier"
    )
    return aggregate(deduplicated.groupBy("word"), settings="count(DISTINCT before)")


def _settings(batches: Batches, words: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Yield each occurrence of ``words`` (all words if None) with its two preceding tokens (0 if absent)."""
    for batch in limit_batch_bytes(batches, "text"):
        carry = np.uint64(0)
        for _, tokens, previous in _hash_tokens(batch["text"]):
            second_previous = np.insert(previous[:-1], 0, carry)
            carry = previous[-1]
            second_previous[previous == 0] = 0
            contexts = np.stack([tokens, second_previous, previous]).view(np.int64)
            selected = (
                contexts if words is None else contexts[:, np.isin(contexts[0], words)]
            )
            yield pa.record_batch(list(selected), ["word", "earlier", "before"])


def _find_decision_threshold(scored: DataFrame) -> float:
    """Return the log weight threshold that minimizes holdout errors, at the midpoint of the widest optimal gap."""
    holdout = (
        scored.select("log_weight", "held_out").dropna().toArrow().sort_by("log_weight")
    )
    weights = holdout["log_weight"].to_numpy()
    is_positive = holdout["held_out"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return -np.inf
    gaps = np.diff(weights)
    error_reduction = np.where(
        gaps > 0, np.cumsum(np.where(is_positive, -1, 1))[:-1], 0
    )
    best = np.lexsort([gaps, error_reduction])[-1]
    return (
        float(weights[best] + gaps[best] / 2) if error_reduction[best] > 0 else -np.inf
    )


def _kth_largest(values: DataFrame, k: int) -> float:
    """Return the ``k``-th largest ``value`` (the minimum if there are fewer), refining histograms to avoid a sort."""
    bounds = aggregate(
        values, low="min(value)", high="max(value)", size="count(*)"
    ).first()
    if k <= 0 or not bounds.size:
        return np.inf
    while bounds.low < bounds.high and k < bounds.size:
        low = literal(bounds.low)
        high = literal(bounds.high)
        in_range = values.where(f"value BETWEEN {low} AND {high}")
        bins = in_range.groupBy(
            F.expr(f"width_bucket(value, {low}, {high}, {_HISTOGRAM_BINS})")
        )
        histogram = aggregate(
            bins, low="min(value)", high="max(value)", size="count(*)"
        ).collect()
        for bounds in sorted(histogram, key=lambda row: -row.low):
            if k <= bounds.size:
                break
            k -= bounds.size
    return bounds.low

"""Signal weight optimization by hill climbing or ridge regression."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.scores import MIN_SIGNALS, SCORED_LABELS, STANDARD_WEIGHTS
from barsignals.operators.outcomes import (
    FORWARD_RETURN,
    PRICE_MOVE_SIGN,
    get_rows_with_known_outcome,
)
from barsignals.operators.patterns import LABEL_ITEMS, explode_item_pairs
from barsignals.operators.series import SeriesFrame
from barsignals.operators.skew import join_lookup
from barsignals.schema import LABELS

MAX_WEIGHT_TENTHS = 30
RIDGE_PENALTY = 0.001

_INTERCEPT = "intercept="
_RESIDUAL_TOLERANCE = 1e-13


def tune_weights(results: SeriesFrame) -> DataFrame:
    """Tune the standard weights by hill climbing, applying the best single 0.1 step until merit stops improving.

    Merit is the number of verdicts confirmed by the subsequent price move minus the number contradicted. In each
    row a weight applies to the buy side, the sell side or neither, so the rows aggregate to at most 3^13 patterns.
    """

    def side_expr(weight_name: str) -> str:
        branches = (
            f"WHEN {column} = {literal(label)} THEN {1 if side == 'buy' else -1}Y"
            for side, rules in SCORED_LABELS.items()
            for column, label, name in rules
            if name == weight_name
        )
        return f"CASE {' '.join(branches)} ELSE 0Y END"

    weight_names = list(STANDARD_WEIGHTS)
    sides_df = get_rows_with_known_outcome(results).selectExpr(
        *(f"{side_expr(name)} AS {name}" for name in weight_names),
        f"{PRICE_MOVE_SIGN} AS move",
    )
    patterns = (
        aggregate(sides_df.groupBy(*weight_names), net_move="sum(move)")
        .where("net_move != 0")
        .toArrow()
    )
    sides = np.stack([patterns[name].to_numpy() for name in weight_names])
    start_tenths = np.array(
        [round(10 * STANDARD_WEIGHTS[name]) for name in weight_names]
    )
    tuned_tenths, start_merit, tuned_merit = _hill_climb(
        sides, patterns["net_move"].to_numpy(), start_tenths
    )
    return runtime.create_local_df(
        sides_df.sparkSession,
        (
            (name, start, tuned, start_merit, tuned_merit)
            for name, start, tuned in zip(weight_names, start_tenths, tuned_tenths)
        ),
        "weight_name string, start_tenths int, tuned_tenths int, start_merit bigint, tuned_merit bigint",
    )


def learn_weights(results: SeriesFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge regression of the forward return in percent, with one weight per label plus an intercept.

    The weights minimize the mean squared error plus ``penalty`` times their sum of squares. Spark aggregates the
    normal equations, with one entry per pair of co-occurring labels, and the conjugate gradient method solves them.
    Only vectors with one element per label need to fit in driver memory.
    """
    patterns_df = aggregate(
        get_rows_with_known_outcome(results).groupBy(*LABELS),
        cases="count(*)",
        target=f"sum(100 * {FORWARD_RETURN})",
    )
    features_df = patterns_df.selectExpr(
        f"array_prepend({LABEL_ITEMS}, {literal(_INTERCEPT)}) AS items",
        "cases",
        "target",
    )
    with runtime.scratch(patterns_df.sparkSession) as scratch_dir:
        pairs_df = runtime.materialize(build_normal_equations(features_df), scratch_dir)
        diagonal = pairs_df.where("item_a = item_b").toArrow().sort_by("item_a")
        features = pd.Index(diagonal["item_a"].to_pylist(), dtype=object)
        counts = diagonal["cases"].to_numpy()
        l2_penalty = penalty * counts.max(initial=0) * (features != _INTERCEPT)
        gram_matvec = _make_gram_operator(pairs_df, features)
        weights = _solve_linear_system(
            lambda v: gram_matvec(v) + l2_penalty * v,
            counts + l2_penalty,
            diagonal["target"].to_numpy(),
        )
    return runtime.create_local_df(
        patterns_df.sparkSession,
        (
            (*feature.split("=", 1), count, weight)
            for feature, count, weight in zip(features, counts, weights)
        ),
        "signal_name string, signal_label string, cases bigint, weight double",
    )


def build_normal_equations(patterns_df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``cases`` and ``target`` by ``keys`` and pair of co-occurring ``items``."""
    return aggregate(
        explode_item_pairs(patterns_df).groupBy(*keys, "item_a", "item_b"),
        cases="sum(cases)",
        target="sum(target)",
    )


def to_normal_matrices(
    pairs_pdf: pd.DataFrame, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Build X^T X and X^T y for binary features from one key group of `build_normal_equations` output."""
    rows = features.get_indexer(pairs_pdf["item_a"])
    columns = features.get_indexer(pairs_pdf["item_b"])
    gram = np.zeros((len(features), len(features)))
    moments = np.zeros(len(features))
    gram[rows, columns] = gram[columns, rows] = pairs_pdf["cases"].to_numpy()
    moments[rows[rows == columns]] = pairs_pdf["target"].to_numpy()[rows == columns]
    return gram, moments


def _make_gram_operator(
    pairs_df: DataFrame, features: pd.Index
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies a vector by the sparse X^T X: on the driver if small, otherwise via a join."""
    symmetric_pairs_expr = "inline(array_distinct(array(struct(item_a AS a, item_b AS b), struct(item_b AS a, item_a AS b))))"
    entries_df = pairs_df.selectExpr(symmetric_pairs_expr, "cases")
    if (local_entries := runtime.collect_if_small(entries_df)) is not None:
        rows, columns = (
            features.get_indexer(local_entries[name].to_pylist()) for name in "ab"
        )
        return lambda vector: np.bincount(
            rows, local_entries["cases"].to_numpy() * vector[columns], len(features)
        )

    def multiply(vector: np.ndarray) -> np.ndarray:
        vector_df = runtime.create_local_df(
            pairs_df.sparkSession, zip(features, vector), "b string, value double"
        )
        product_df = aggregate(
            join_lookup(entries_df, vector_df, ["b"]).groupBy("a"),
            total="sum(cases * value)",
        )
        return product_df.toArrow().sort_by("a")["total"].to_numpy()

    return multiply


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``A x = rhs`` for positive definite A by conjugate gradients, preconditioned with its ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _RESIDUAL_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _hill_climb(
    sides: np.ndarray, net_moves: np.ndarray, start_tenths: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Run steepest-ascent hill climbing from ``start_tenths``. ``sides`` has a row per weight and a column per pattern."""
    threshold = round(10 * MIN_SIGNALS)
    buy_mask, sell_mask = sides > 0, sides < 0

    def compute_merit(buy_scores: np.ndarray, sell_scores: np.ndarray) -> int:
        return int(
            np.where(sell_scores >= threshold, -1, buy_scores >= threshold) @ net_moves
        )

    tenths = start_tenths.copy()
    start_merit = best_merit = compute_merit(tenths @ buy_mask, tenths @ sell_mask)
    while True:
        buy_scores, sell_scores = tenths @ buy_mask, tenths @ sell_mask
        candidate_merit, weight_idx, step = max(
            (
                compute_merit(
                    buy_scores + step * buy_mask[weight_idx],
                    sell_scores + step * sell_mask[weight_idx],
                ),
                weight_idx,
                step,
            )
            for weight_idx in range(len(tenths))
            for step in (-1, 1)
            if 0 <= tenths[weight_idx] + step <= MAX_WEIGHT_TENTHS
        )
        if candidate_merit <= best_merit:
            return tenths, start_merit, best_merit
        best_merit = candidate_merit
        tenths[weight_idx] += step

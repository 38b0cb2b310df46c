"""Monthly walk-forward selection of each market's scoring weights, without look-ahead.

At the start of each month, the candidates are the standard weights, all user profiles, and ridge models that
predict the next price move. They are validated on outcomes that became known in the last few months, which are
held out from ridge training. The best candidate replaces the active model if its merit (correct minus incorrect
verdicts) is higher. Learned models use the same rule format as profiles, so they can be used as profiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import (
    aggregate,
    comma_join,
    literal,
    with_columns,
)
from barsignals.functions.scores import HAS_VERDICT, MIN_SIGNALS, verdict_expr
from barsignals.functions.signals import STANDARD_SIGNALS
from barsignals.learning.weights import to_normal_matrices, build_normal_equations
from barsignals.operators.analysis import STANDARD_RULES, add_scores, label_bars
from barsignals.operators.cleaning import HAS_KEY, stored_results
from barsignals.operators.outcomes import (
    SIGNAL_DIRECTION,
    PRICE_MOVE_SIGN,
    get_rows_with_known_outcome,
)
from barsignals.operators.patterns import LABEL_ITEMS
from barsignals.operators.profiles import score_by_profiles, normalize_profiles
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, LABELS, TIME_COLUMN

STANDARD_MODEL = "standard"

_PROFILE_MODEL_NAME = "concat('profile ', profile_id)"
_RULES_TYPE = "array<struct<side: string, signal_name: string, signal_label: string, weight: double>>"
_MODEL_SCHEMA = f"model string, min_signals double, rules {_RULES_TYPE}"
_DECISION_SCHEMA = (
    "market string, month int, model string, promoted boolean, merit bigint, calls bigint,"
    " previous_model string, previous_merit bigint"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for model training and promotion. A learned model expires after ``shelf_months``."""

    validation_months: int = 3
    shelf_months: int = 6
    penalties: tuple[float, ...] = (0.01, 0.3)
    min_training_cases: int = 100


class RetrainingResult(NamedTuple):
    """The ``decisions`` per market and month with the selected rules, and all bars ``rescored`` with those rules."""

    decisions: DataFrame
    rescored: DataFrame


def retrain(
    bars_df: DataFrame,
    stored_df: DataFrame,
    profiles_df: DataFrame,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> RetrainingResult:
    """Backtest monthly model selection over the full history, for all markets and months at once.

    Labels are recomputed from ``bars_df``. Results in ``stored_df`` backfill history whose bars are no longer available.
    """
    labelled_df = runtime.materialize(
        label_bars(bars_df, STANDARD_SIGNALS).rows.selectExpr(
            *KEY_COLUMNS, "close_price", *LABELS
        )
    )
    with_month_df = labelled_df.selectExpr("*", f"{_month_index(TIME_COLUMN)} AS month")
    # The standard model is a candidate in every month that has bars, even without validation data.
    baseline_df = with_month_df.selectExpr(
        "market",
        "month",
        f"{literal(STANDARD_MODEL)} AS model",
        "0L AS merit",
        "0L AS calls",
    )

    with runtime.scratch(bars_df.sparkSession) as scratch_dir:
        outcomes_df = runtime.materialize(
            _aggregate_outcomes(labelled_df, stored_df), scratch_dir
        )
        ridge_models_df = runtime.materialize(
            _train_ridge_models(outcomes_df, policy), scratch_dir
        )
        validation_df = _compute_validation_scores(
            outcomes_df, ridge_models_df, profiles_df, policy
        ).unionByName(baseline_df)
        merits_df = aggregate(
            validation_df.groupBy("market", "month", "model"),
            merit="sum(merit)",
            calls="sum(calls)",
        )
        selected_df = merits_df.groupBy("market").applyInPandas(
            _decide_promotions, _DECISION_SCHEMA
        )
        decisions_df = runtime.materialize(
            selected_df.join(
                _union_candidate_models(ridge_models_df, profiles_df), "model"
            )
        )

    active_models_df = runtime.broadcast_if_small(
        decisions_df.select(
            "market", "month", "model", "promoted", "min_signals", "rules"
        )
    )
    month_start_expr = "make_date(month div 12, month % 12 + 1, 1) AS month_start"
    return RetrainingResult(
        decisions_df.selectExpr(
            "market", month_start_expr, *selected_df.columns[2:], "min_signals", "rules"
        ),
        _score_by_model(
            with_month_df, active_models_df, ["market", "month"]
        ).selectExpr(
            *KEY_COLUMNS,
            month_start_expr,
            "model",
            "promoted",
            "Buy_Signals",
            "Sell_Signals",
            "Trade_Signal",
        ),
    )


def _month_index(time_col: str) -> str:
    """Return a SQL expression for months since year 0, so that months can be added and compared as integers."""
    return f"year({time_col}) * 12 + month({time_col}) - 1"


def _aggregate_outcomes(labelled_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Aggregate outcomes by market, label combination and the month in which they became ``known``."""
    history_df = stored_results(stored_df, ("close_price", *LABELS)).where(HAS_KEY)
    combined_df = labelled_df.unionByName(history_df, allowMissingColumns=True)
    with_outcome_df = get_rows_with_known_outcome(
        SeriesFrame.of(combined_df).latest("struct(id IS NULL, id)")
    )
    return aggregate(
        with_outcome_df.selectExpr(
            "*", f"{_month_index('later_time')} AS known"
        ).groupBy("market", "known", *LABELS),
        cases="count(*)",
        target=f"sum({PRICE_MOVE_SIGN})",
    )


def _train_ridge_models(outcomes_df: DataFrame, policy: RetrainingPolicy) -> DataFrame:
    """Train one ridge model per market, penalty and ``first_month`` of use, from cumulative normal equations."""

    def train_market_models(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        market = pairs_pdf["market"].iloc[0]
        features = pd.Index(sorted(set(pairs_pdf["item_a"])))
        gram, moments, models = 0, 0, []
        for known_month, month_pdf in pairs_pdf.groupby("known"):
            month_gram, month_moments = to_normal_matrices(month_pdf, features)
            gram = gram + month_gram
            moments = moments + month_moments
            if gram[0, 0] < policy.min_training_cases:
                continue
            first_month = known_month + policy.validation_months + 1
            for penalty in policy.penalties:
                model_name = f"ridge {penalty} {market} {first_month // 12}-{first_month % 12 + 1:02d}"
                models.append(
                    (
                        market,
                        first_month,
                        model_name,
                        MIN_SIGNALS,
                        _fit_ridge_rules(gram, moments, features, penalty),
                    )
                )
        return pd.DataFrame(models)

    # The empty-string item is in every row and sorts first, so gram[0, 0] is the sample count.
    features_df = outcomes_df.selectExpr(
        "market",
        "known",
        f"array_prepend({LABEL_ITEMS}, '') AS items",
        "cases",
        "target",
    )
    equations_df = build_normal_equations(features_df, "market", "known")
    return equations_df.groupBy("market").applyInPandas(
        train_market_models, f"market string, first_month int, {_MODEL_SCHEMA}"
    )


def _fit_ridge_rules(
    gram: np.ndarray, moments: np.ndarray, features: pd.Index, penalty: float
) -> list[dict]:
    """Fit ridge weights and return them as rules, scaled so that the RMS prediction scores ``MIN_SIGNALS``."""
    num_samples, label_gram = gram[0, 0], gram[1:, 1:]
    weights = np.linalg.solve(
        label_gram + penalty * num_samples * np.eye(len(label_gram)), moments[1:]
    )
    rms_prediction = np.sqrt(weights @ label_gram @ weights / num_samples)
    scaled_weights = (
        np.round(weights * MIN_SIGNALS / rms_prediction, 4)
        if rms_prediction > 0
        else np.zeros(len(weights))
    )
    return [
        dict(
            zip(
                ("side", "signal_name", "signal_label", "weight"),
                (side, *feature.split("=", 1), sign * weight),
            )
        )
        for side, sign in (("buy", 1), ("sell", -1))
        for feature, weight in zip(features[1:], scaled_weights.tolist())
        if weight
    ]


def _compute_validation_scores(
    outcomes_df: DataFrame,
    ridge_models_df: DataFrame,
    profiles_df: DataFrame,
    policy: RetrainingPolicy,
) -> DataFrame:
    """Compute each candidate's monthly merit, repeated for every ``month`` whose validation window includes it."""
    last_month_expr = f"first_month + {policy.shelf_months - 1}"
    validation_months_expr = f"explode(sequence(first_month - {policy.validation_months}, {last_month_expr} - 1)) AS known"
    repartitioned_df = outcomes_df.repartition(
        runtime.get_shuffle_partitions(outcomes_df.sparkSession)
    )
    scored_dfs = (
        add_scores(outcomes_df).selectExpr(
            "*", f"{literal(STANDARD_MODEL)} AS model", "int(null) AS first_month"
        ),
        score_by_profiles(outcomes_df, profiles_df).selectExpr(
            "*", f"{_PROFILE_MODEL_NAME} AS model", "int(null) AS first_month"
        ),
        _score_by_model(
            repartitioned_df,
            ridge_models_df.selectExpr("*", validation_months_expr),
            ["market", "known"],
        ),
    )
    merit_dfs = (
        aggregate(
            scored_df.groupBy("market", "known", "model", "first_month"),
            merit=f"sum({SIGNAL_DIRECTION} * target)",
            calls=f"sum(if({HAS_VERDICT}, cases, 0))",
        )
        for scored_df in scored_dfs
    )
    return (
        reduce(DataFrame.unionByName, merit_dfs)
        .selectExpr(
            "*",
            f"explode(sequence(known + 1, known + {policy.validation_months})) AS month",
        )
        .where(
            f"first_month IS NULL OR month BETWEEN first_month AND {last_month_expr}"
        )
        .select("market", "month", "model", "merit", "calls")
    )


def _decide_promotions(merits: pd.DataFrame) -> pd.DataFrame:
    """Select one market's model for each month in order, falling back to the standard model when one expires."""
    active_model, decisions = STANDARD_MODEL, []
    for month, candidates in merits.groupby("month"):
        results = candidates.set_index("model").sort_index()
        if active_model not in results.index:
            active_model = STANDARD_MODEL
        previous_model = active_model
        previous_merit = results.at[active_model, "merit"]
        if results["merit"].max() > previous_merit:
            active_model = results["merit"].idxmax()
        market, merit, calls = results.loc[active_model, ["market", "merit", "calls"]]
        decisions.append(
            (
                market,
                month,
                active_model,
                active_model != previous_model,
                merit,
                calls,
                previous_model,
                previous_merit,
            )
        )
    return pd.DataFrame(decisions)


def _union_candidate_models(
    ridge_models_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    rules = [
        (rule.side, rule.column.lower(), rule.label, rule.weight)
        for rule in STANDARD_RULES
    ]
    standard_df = runtime.create_local_df(
        ridge_models_df.sparkSession,
        [(STANDARD_MODEL, MIN_SIGNALS, rules)],
        _MODEL_SCHEMA,
    )
    profile_models_df = normalize_profiles(profiles_df).selectExpr(
        f"{_PROFILE_MODEL_NAME} AS model", "min_signals", "rules"
    )
    return standard_df.unionByName(profile_models_df).unionByName(
        ridge_models_df.select(*standard_df.columns)
    )


def _score_by_model(
    labelled_df: DataFrame, models_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join rows to models on ``join_keys`` and score them with each model's ``rules`` and ``min_signals``."""

    def side_rules_expr(side: str) -> str:
        label_index_expr = f"int(array_position(array({comma_join(literal(name.lower()) for name in LABELS)}), rule.signal_name)) - 1"
        rule_struct = f"struct({label_index_expr} AS place, rule.signal_label AS label, rule.weight AS weight)"
        return f"transform(filter(rules, rule -> rule.side = '{side}'), rule -> {rule_struct})"

    def score_expr(rules_col: str) -> str:
        merge_expr = "if(labels[rule.place] = rule.label, total + rule.weight, total)"
        return f"aggregate({rules_col}, 0D, (total, rule) -> {merge_expr})"

    side_rules_df = with_columns(
        models_df,
        {"buy_rules": side_rules_expr("buy"), "sell_rules": side_rules_expr("sell")},
    )
    joined_df = labelled_df.selectExpr(
        "*", f"array({comma_join(LABELS)}) AS labels"
    ).join(side_rules_df, join_keys)
    scored_df = with_columns(
        joined_df,
        {
            "Buy_Signals": score_expr("buy_rules"),
            "Sell_Signals": score_expr("sell_rules"),
        },
    )
    return with_columns(scored_df, {"Trade_Signal": verdict_expr("min_signals")})

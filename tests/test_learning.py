"""Tests for the models, using brute-force reference implementations and holdout data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from barsignals import Dataset
from barsignals.learning import regimes, retraining
from barsignals.operators.neighbours import STATE_COLUMNS
from barsignals.operators.profiles import score_by_profiles
from barsignals.plans import common_sql, models
from barsignals.plans.scoring import score_bars
from barsignals.runtime import create_local_df
from barsignals.schema import KEY_COLUMNS, LABELS
from tests.comparing import assert_same_rows, run_sql
from tests.frames import day, collect_sorted_tuples

SCORE_COLUMNS = ("Buy_Signals", "Sell_Signals", "Trade_Signal")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_scored_history(input_dir) -> pd.DataFrame:
    return (
        run_sql(input_dir, f"SELECT * FROM {common_sql.HISTORY_WITH_OUTCOMES}")
        .to_pandas()
        .rename(columns=str.lower)
    )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_tuned_weights_are_local_optimum(spark, folder):
    history_pdf = load_scored_history(folder)
    price_directions = np.sign(history_pdf.later_close - history_pdf.close_price)
    rule_masks = {
        side: [
            ("rsi_near" if "接近" in label else column, history_pdf[column] == label)
            for column, label, _ in rules
        ]
        for side, rules in (
            (side, common_sql.parse_rules(side)) for side in ("buy", "sell")
        )
    }

    def compute_objective(weights_in_tenths):
        buy_score, sell_score = (
            sum(weights_in_tenths[name] * mask for name, mask in rule_masks[side])
            for side in ("buy", "sell")
        )
        return (
            np.select([sell_score >= 30, buy_score >= 30], [-1, 1]) * price_directions
        ).sum()

    result_rows = models.tune_weights(spark, folder).collect()
    initial, tuned = (
        {row.weight_name: row[column] for row in result_rows}
        for column in ("start_tenths", "tuned_tenths")
    )
    assert {(row.start_merit, row.tuned_merit) for row in result_rows} == {
        (compute_objective(initial), compute_objective(tuned))
    }
    assert sum(initial.values()) == 133 and compute_objective(
        tuned
    ) >= compute_objective(initial)
    neighbours = [
        tuned | {name: tuned[name] + step}
        for name in tuned
        for step in (-1, 1)
        if 0 <= tuned[name] + step <= 30
    ]
    assert max(map(compute_objective, neighbours)) <= compute_objective(tuned)


def test_learned_weights_match_ridge_regression(spark, folder, workspace):
    history_pdf = load_scored_history(folder)
    features = pd.get_dummies(
        history_pdf[[name.lower() for name in LABELS]].replace("", None),
        prefix_sep="=",
        dtype=float,
    )
    design_matrix = features.assign(**{"intercept=": 1.0})
    penalty = np.sqrt(0.001 * len(history_pdf)) * np.eye(
        len(features.columns), len(design_matrix.columns)
    )
    targets = np.concatenate(
        [
            100 * (history_pdf.later_close / history_pdf.close_price - 1),
            np.zeros(len(penalty)),
        ]
    )
    expected = np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0]

    models.learn_signal_weights(spark, folder, workspace.root)
    saved_weights = {
        f"{row[0]}={row[1]}": row
        for row in workspace.model("signal_weights").read().collect()
    }
    assert {
        feature: row.cases for feature, row in saved_weights.items()
    } == design_matrix.sum().to_dict()
    assert [
        saved_weights[feature].weight for feature in design_matrix.columns
    ] == pytest.approx(expected, rel=1e-7, abs=1e-9)


def test_predictions_are_competitive_with_baselines_on_holdout_bars(
    spark, data_dir, workspace
):
    bars_pdf = run_sql(
        data_dir,
        f"""SELECT *, lead(close_price, 5) OVER w > close_price AS went_up, lead(datetime, 5) OVER w AS known
            FROM {common_sql.DAILY_BARS} WHERE close_price > 0 WINDOW w AS ({common_sql.SERIES_WINDOW})""",
    ).to_pandas()
    predictions_pdf = (
        models.predict_direction(spark, data_dir, workspace.root).toArrow().to_pandas()
    )
    holdout_pdf = predictions_pdf.merge(
        bars_pdf[bars_pdf.datetime >= "2024-10-01"],
        "outer",
        on=[*KEY_COLUMNS, "went_up"],
    )
    assert (
        len(holdout_pdf) == len(predictions_pdf)
        and holdout_pdf.p_up.between(0, 1).all()
    )

    labelled_pdf = holdout_pdf.dropna(subset="went_up").astype({"went_up": bool})
    auc = roc_area(labelled_pdf.p_up, labelled_pdf.went_up)
    mse = ((labelled_pdf.p_up - labelled_pdf.went_up) ** 2).mean()
    assert auc >= roc_area(labelled_pdf.rsi_14.fillna(50), labelled_pdf.went_up) - 0.03
    assert (
        mse
        <= 1.02
        * (
            (
                bars_pdf.went_up[bars_pdf.known < "2024-10-01"].mean()
                - labelled_pdf.went_up
            )
            ** 2
        ).mean()
    )
    reported_metrics = (
        workspace.report("direction_quality").read().where("market = 'all'").first()
    )
    assert (
        reported_metrics.roc_area,
        reported_metrics.mean_squared_error,
    ) == pytest.approx((auc, mse), abs=1e-3)


def test_regime_clusters_converge_and_beat_k_value_quantile_baseline(
    spark, folder, workspace
):
    bars_pdf = (
        run_sql(folder, f"SELECT * FROM {common_sql.DAILY_BARS}")
        .to_pandas()
        .dropna(subset=STATE_COLUMNS)
    )
    clustered_pdf = (
        models.cluster_regimes(spark, folder, workspace.root)
        .toArrow()
        .to_pandas()
        .merge(bars_pdf, "outer", on=KEY_COLUMNS)
    )
    vectors = clustered_pdf[STATE_COLUMNS] / [100, 100, 100, 100, 400]
    centroids = vectors.groupby(clustered_pdf.regime).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)

    assert len(clustered_pdf) == len(bars_pdf) and set(clustered_pdf.regime) == set(
        range(6)
    )
    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(clustered_pdf)), clustered_pdf.regime]
    )
    assert (distances.argmin(axis=1) == clustered_pdf.regime).mean() >= 0.95
    baseline_centroids = vectors.groupby(
        (clustered_pdf.k_value.rank(method="first") - 1) * 6 // len(clustered_pdf)
    ).transform("mean")
    assert (clustered_pdf.distance**2).sum() <= (
        (vectors - baseline_centroids) ** 2
    ).to_numpy().sum()
    saved_regimes = sorted(workspace.model("regimes").read().collect())
    assert np.array([regime.mean for regime in saved_regimes]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_each_distinct_state_gets_its_own_regime_up_to_cluster_count(spark, distinct):
    rows = [
        ("m", "A", day(n), 0.1 * min(n, distinct - 1), 0.3, 0.3, -0.7, 0.1)
        for n in range(50)
    ]
    state_schema = ", ".join(f"{name} double" for name in STATE_COLUMNS)
    states_df = create_local_df(
        spark,
        rows,
        f"market string, symbol string, datetime timestamp_ntz, {state_schema}",
    )
    assignments = regimes.assign_regimes(
        states_df, regimes.fit_regimes(states_df)
    ).collect()
    assert {row.regime for row in assignments} == set(range(distinct))
    assert max(row.distance for row in assignments) < 1e-9


@pytest.fixture(scope="module")
def retrained(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    return retraining.retrain(
        dataset.bars(), dataset.stored_results(), dataset.table("score_profiles")
    )


def test_model_is_promoted_only_if_it_outperforms_active_model(retrained):
    decisions = retrained.decisions.orderBy("market", "month_start").collect()
    for previous, decision in zip([None, *decisions], decisions):
        assert decision.promoted == (decision.merit > decision.previous_merit)
        assert decision.promoted == (decision.model != decision.previous_model)
        active_model = (
            previous.model
            if previous and previous.market == decision.market
            else "standard"
        )
        is_retired = (
            active_model.startswith("ridge") and decision.previous_model == "standard"
        )
        assert decision.previous_model == active_model or is_retired
    assert {decision.model.split()[0] for decision in decisions} == {
        "standard",
        "profile",
        "ridge",
    }


def test_retraining_has_no_lookahead_bias(spark, data_dir, retrained):
    dataset = Dataset(spark, data_dir)
    cutoff_filter = "datetime < '2024-09-04'"
    retrained_at_cutoff = retraining.retrain(
        dataset.bars().where(cutoff_filter),
        dataset.stored_results().where(cutoff_filter),
        dataset.table("score_profiles"),
    )
    assert_same_rows(
        retrained_at_cutoff.rescored, retrained.rescored.where(cutoff_filter)
    )
    assert date(2024, 9, 1) in {
        month
        for month, in collect_sorted_tuples(
            retrained_at_cutoff.rescored.select("month_start").distinct()
        )
    }


def test_bars_are_rescored_with_rules_active_in_their_month(spark, data_dir, retrained):
    last_month_filter = "month_start = '2024-12-01'"
    active_profiles_df = retrained.decisions.where(last_month_filter).selectExpr(
        "xxhash64(market) AS profile_id", "min_signals", "rules"
    )
    labelled_df = score_bars(spark, data_dir)
    all_scores_df = score_by_profiles(
        labelled_df.where("datetime >= '2024-12-01'"), active_profiles_df
    )
    expected_df = all_scores_df.where("profile_id = xxhash64(market)")
    assert_same_rows(
        retrained.rescored.where(last_month_filter).select(
            *KEY_COLUMNS, *SCORE_COLUMNS
        ),
        expected_df.select(*KEY_COLUMNS, *SCORE_COLUMNS),
    )
    assert retrained.rescored.count() == labelled_df.count()

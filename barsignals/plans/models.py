"""Model training and inference on the stored history and the daily bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import runtime
from barsignals.jobs.workspace import Workspace
from barsignals.learning import calibration, direction, regimes, retraining, weights
from barsignals.operators.cleaning import deduplicate_bars, deduplicate_history
from barsignals.operators.neighbours import STATE_COLUMNS, get_oscillator_states
from barsignals.schema import INDICATORS
from barsignals.sources.dataset import Dataset


def tune_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the standard weights on the stored history until no small change improves the trade signals."""
    return weights.tune_weights(
        deduplicate_history(Dataset(spark, data_dir).stored_results())
    )


def learn_signal_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn a weight for each label from its forward returns, and save the weights as a table."""
    weights_df = weights.learn_weights(
        deduplicate_history(Dataset(spark, data_dir).stored_results())
    )
    return Workspace.at(spark, output_dir).model("signal_weights").overwrite(weights_df)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stored buy and sell scores to hit probabilities that are non-decreasing in the score."""
    return calibration.calibrate_scores(
        deduplicate_history(Dataset(spark, data_dir).stored_results())
    )


def predict_direction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Predict the probability of a higher close five bars later for each daily bar from ``cutoff`` onwards.

    The model is trained only on data available before the cutoff. It is saved along with an evaluation report.
    """
    workspace = Workspace.at(spark, output_dir)
    model = direction.DirectionModel(spark, workspace.path("models/direction"))
    predictions_df = direction.train_and_predict(
        deduplicate_bars(Dataset(spark, data_dir).bars(), INDICATORS), cutoff, model
    )
    saved_df = workspace.report("direction_predictions").overwrite(predictions_df)
    workspace.report("direction_quality").overwrite(
        direction.evaluate_predictions(saved_df)
    )
    return saved_df


def cluster_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the oscillator states into six regimes, save them, and assign each daily bar to one."""
    states_df = runtime.materialize(
        get_oscillator_states(
            deduplicate_bars(Dataset(spark, data_dir).bars(), STATE_COLUMNS).rows
        )
    )
    regimes_df = (
        Workspace.at(spark, output_dir)
        .model("regimes")
        .overwrite(regimes.fit_regimes(states_df))
    )
    return regimes.assign_regimes(states_df, regimes_df)


def retrain_scoring_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each daily bar with the model promoted for its market as of the start of that month.

    The monthly promotion decisions are saved with their evaluation metrics and the selected rules.
    """
    dataset = Dataset(spark, data_dir)
    result = retraining.retrain(
        dataset.bars(), dataset.stored_results(), dataset.table("score_profiles")
    )
    Workspace.at(spark, output_dir).model("scoring_decisions").overwrite(
        result.decisions
    )
    return result.rescored

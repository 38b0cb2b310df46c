"""Predict the probability that the close is higher a few bars later, using the current bar's indicators."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, comma_join, literal
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.outcomes import with_outcome
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, TIME_COLUMN
from barsignals.sinks.table import Published, Snapshot

# Features are independent of price level and 0 when neutral, so all instruments can share one model.
FEATURES = (
    "(rsi_14 - 50) / 25",
    "(k_value - 50) / 25",
    "(k_value - d_value) / 10",
    "(willr + 50) / 25",
    "cci / 100",
    "try_divide(2 * close_price - bb_upper - bb_lower, bb_upper - bb_lower)",
    "try_divide(4 * (ma5 - ma20), bb_upper - bb_lower)",
    "try_divide(8 * dif, bb_upper - bb_lower)",
    "try_divide(16 * (dif - macd), bb_upper - bb_lower)",
    "try_divide(2 * mom, bb_upper - bb_lower)",
)
# Bad indicator values can be arbitrarily large; clipping keeps a few outliers from dominating the fit.
_FEATURE_CLIP_LIMIT = 3
_ROC_BINS = 10_000


class DirectionModel(Published):
    """A persisted logistic regression model. Training publishes a new version; prediction loads the current one."""

    def train(
        self, examples_df: DataFrame, cutoff: datetime, reg_param: float = 0.01
    ) -> None:
        """Fit the model on examples whose outcome was known before ``cutoff``."""
        labeled_df = examples_df.where(f"later_time < {literal(cutoff)}").selectExpr(
            "features", "double(went_up) AS label"
        )
        # Add one all-zero example per class as a prior, so training succeeds even with no history.
        prior_rows = [([0.0] * len(FEATURES), label) for label in (0.0, 1.0)]
        train_df = labeled_df.unionByName(
            runtime.create_local_df(
                self.spark, prior_rows, "features array<double>, label double"
            )
        )
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5).fit(
            _vectorize_features(train_df)
        )
        model_dir = self._new_write()
        model.write().save(self.folder / model_dir)
        self.publish(
            Snapshot(
                self.current.version + 1,
                [model_dir],
                notes={"trained_until": cutoff.isoformat()},
            )
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Return each example's key columns, its ``went_up`` label if known, and the predicted probability ``p_up``."""
        model = LogisticRegressionModel.load(self.folder / self._existing().folders[0])
        scored_df = model.transform(_vectorize_features(examples_df))
        return scored_df.select(
            *KEY_COLUMNS, "went_up", vector_to_array("probability")[1].alias("p_up")
        )


def build_direction_examples(bars: SeriesFrame) -> DataFrame:
    """Build ``features``, the ``went_up`` label and the time it became known for each bar with a positive close."""
    clipped_features = (
        f"greatest(-{_FEATURE_CLIP_LIMIT}, least({_FEATURE_CLIP_LIMIT}, coalesce({feature}, 0)))"
        for feature in FEATURES
    )
    return with_outcome(bars).selectExpr(
        *KEY_COLUMNS,
        f"array({comma_join(clipped_features)}) AS features",
        "later_close > close_price AS went_up",
        "later_time",
    )


def train_and_predict(
    bars: SeriesFrame, cutoff: datetime, model: DirectionModel
) -> DataFrame:
    """Train on outcomes known before ``cutoff``, then score the bars at or after it with the saved model."""
    with runtime.scratch(bars.rows.sparkSession) as scratch_dir:
        examples_df = runtime.materialize(build_direction_examples(bars), scratch_dir)
        model.train(examples_df, cutoff)
        return runtime.materialize(
            model.predict(examples_df.where(f"{TIME_COLUMN} >= {literal(cutoff)}"))
        )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for labeled predictions, per market and overall ('all')."""
    labeled_df = predictions_df.where("went_up IS NOT NULL").selectExpr(
        "explode(array(market, 'all')) AS market",
        f"int(p_up * {_ROC_BINS}) AS bin",
        "went_up",
        "p_up",
    )
    bin_stats_df = aggregate(
        labeled_df.groupBy("market", "bin"),
        rises="count_if(went_up)",
        falls="count_if(NOT went_up)",
        error="sum(pow(p_up - int(went_up), 2))",
    )
    negatives_below_expr = f"{SeriesWindow(('market',), 'bin').running('sum(falls)')} - falls / 2 AS outranked"
    return aggregate(
        bin_stats_df.selectExpr("*", negatives_below_expr).groupBy("market"),
        cases="sum(rises + falls)",
        up_share="sum(rises) / sum(rises + falls)",
        roc_area="try_divide(sum(rises * outranked), double(sum(rises)) * sum(falls))",
        mean_squared_error="sum(error) / sum(rises + falls)",
    )


def _vectorize_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector("features"))

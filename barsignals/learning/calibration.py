"""Probability calibration for buy and sell scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsignals.functions.expressions import aggregate
from barsignals.operators.outcomes import get_rows_with_known_outcome
from barsignals.operators.series import SeriesFrame

MAX_SCORE = 100


def calibrate_scores(results: SeriesFrame) -> DataFrame:
    """Estimate, per side and 0.1-wide score bin, the probability that the price moves in that side's direction.

    Uses isotonic regression, so the probability is non-decreasing in the score. The fit runs on per-bin
    counts, with at most 1,001 bins per side.
    """
    samples_df = get_rows_with_known_outcome(results).selectExpr(
        "stack(2, 'buy', Buy_Signals, later_close > close_price, 'sell', Sell_Signals, later_close < close_price)"
        " AS (side, score, hit)"
    )
    binned_df = samples_df.where(f"score BETWEEN 0 AND {MAX_SCORE}").selectExpr(
        "*", "int(score * 10 + 0.5D) AS score_tenths"
    )
    counts_df = aggregate(
        binned_df.groupBy("side", "score_tenths"),
        cases="count(*)",
        hits="count_if(hit)",
    )
    schema = (
        "side string, score_tenths int, cases bigint, hits bigint, probability double"
    )
    return counts_df.groupBy("side").applyInPandas(_pool_adjacent_violators, schema)


def _pool_adjacent_violators(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("score_tenths")
    pools: list[tuple[int, int, int]] = []
    for hits, cases in zip(counts["hits"].tolist(), counts["cases"].tolist()):
        num_bins = 1
        while pools and pools[-1][0] * cases > hits * pools[-1][1]:
            prev_hits, prev_cases, prev_num_bins = pools.pop()
            hits = hits + prev_hits
            cases = cases + prev_cases
            num_bins = num_bins + prev_num_bins
        pools.append((hits, cases, num_bins))
    hits, cases, num_bins = np.array(pools).T
    return counts.assign(probability=np.repeat(hits / cases, num_bins))

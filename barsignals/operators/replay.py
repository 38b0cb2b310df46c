"""Point-in-time replay of trade signals as of each bar's first arrival, before late data and corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from barsignals.functions.signals import BAR_RETURN
from barsignals.operators.analysis import STANDARD, Analysis, add_labels, add_scores
from barsignals.operators.arrivals import build_point_in_time_lookbacks
from barsignals.operators.cleaning import HAS_KEY, normalize_bars
from barsignals.operators.series import SeriesFrame, join_as_of
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN, require_columns


def replay_arrivals(df: DataFrame, analysis: Analysis = STANDARD) -> DataFrame:
    """Score each bar from the rows loaded up to its ``first_bar_id`` and compare the result with its ``final_signal``.

    The unique ``bar_id`` defines arrival order. Each bar is scored on its first version, with a lookback over the
    earlier bars as they were known at that point. It is ``overturned`` if the full table gives it a different trade
    signal, or none. Rows without a key are dropped. Rules that depend on returns raise ``ValueError``, because a
    return forward-fills the close and so has an unbounded lookback.
    """
    scored_columns = {rule.column.lower() for rule in analysis.rules}
    signals = tuple(
        signal for signal in analysis.signals if signal.column.lower() in scored_columns
    )
    if any(BAR_RETURN in signal.inputs for signal in signals):
        raise ValueError("signals that read returns can't be replayed")
    analysis = replace(analysis, signals=signals)
    input_columns = tuple(dict.fromkeys(("close_price", *analysis.inputs)))
    require_columns(df, "bars", numbers=["bar_id", *input_columns])

    bars = normalize_bars(df, input_columns, analysis.lenient_times).where(HAS_KEY)
    versions = bars.selectExpr(*KEY_COLUMNS, "bigint(bar_id) AS moment", *input_columns)
    as_of_df = join_as_of(
        build_point_in_time_lookbacks(versions, max(analysis.lookback, 1)),
        versions,
        KEY_COLUMNS,
        "moment",
    )
    # A run is at most one slice plus its lookback, so it never needs to be split.
    runs = SeriesFrame(
        short=as_of_df,
        long=None,
        keys=(*SERIES_KEYS, "run"),
        order=TIME_COLUMN,
        cuts=None,
    )
    initial_df = add_scores(
        add_labels(runs, signals).rows.where("arrival"),
        analysis.rules,
        analysis.min_signals,
    )
    final_df = analysis.apply(df).rows.selectExpr(
        *KEY_COLUMNS, "Trade_Signal AS final_signal"
    )
    return initial_df.join(final_df.hint("merge"), list(KEY_COLUMNS)).selectExpr(
        *KEY_COLUMNS,
        "moment AS first_bar_id",
        *("close_price", "Buy_Signals", "Sell_Signals", "Trade_Signal", "final_signal"),
        "Trade_Signal != final_signal AS overturned",
    )

"""Streaming jobs that label and score bars.

A late or corrected bar changes the lookback window of subsequent bars. Each micro-batch therefore
rescores the neighbouring bars as well, using the same code as the batch jobs.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barsignals.functions.expressions import filter_without_pushdown, case_when
from barsignals.functions.scores import HAS_VERDICT
from barsignals.jobs.workspace import Workspace
from barsignals.operators import merging
from barsignals.operators.analysis import STANDARD, Analysis
from barsignals.operators.cleaning import HAS_KEY, normalize_bars
from barsignals.operators.incremental import (
    Reader,
    IncrementalUpdate,
    make_table_reader,
    revise,
)
from barsignals.operators.versions import latest_per_key
from barsignals.schema import (
    BAR_SCHEMA,
    FEED_SCHEMA,
    KEY_COLUMNS,
    RESULT_VALUE_COLUMNS,
    SERIES_KEYS,
)
from barsignals.sinks.history import SignalHistory
from barsignals.streaming.job import StreamJob
from barsignals.streaming.log import BATCH_ID_COLUMN, ChangeLog

# Batch ID of the initial state that a job writes before its stream starts.
INITIAL_BATCH_ID = -1


class LiveSignals(StreamJob):
    """Upserts results for a stream of bars into the result ``table``, which batch jobs may already have populated.

    ``loaded`` optionally holds the historical bars that precede the stream. Only new or changed results are written.
    """

    schema = BAR_SCHEMA

    def __init__(
        self,
        workspace: Workspace,
        table: str = "trade_signals_1h",
        analysis: Analysis = STANDARD,
        loaded: DataFrame | None = None,
    ) -> None:
        super().__init__(workspace)
        self.analysis = analysis
        self.loaded = None if loaded is None else self.prepare(loaded)
        self.bars = self.state("bars", KEY_COLUMNS, "bar_id")
        self.history = workspace.history(table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        numeric_columns = list(dict.fromkeys(("close_price", *self.analysis.inputs)))
        bars_df = normalize_bars(stream, numeric_columns, self.analysis.lenient_times)
        return bars_df.where(HAS_KEY).selectExpr(
            *KEY_COLUMNS, "bar_id", *numeric_columns
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        stored_batch = self.bars.record(batch, batch_id)
        with revise(
            _make_overlay_reader(self.loaded, self.bars),
            stored_batch.rows,
            "bar_id",
            self.analysis,
        ) as update:
            self.history.stage_and_merge(update.results)

    def result(self) -> DataFrame:
        return self.history.read().selectExpr(*KEY_COLUMNS, *RESULT_VALUE_COLUMNS)


class _IncrementalFeedJob(StreamJob):
    """Base class for jobs that apply a change feed on top of the static bar table ``loaded``."""

    schema = FEED_SCHEMA

    def __init__(
        self, workspace: Workspace, loaded: DataFrame, analysis: Analysis = STANDARD
    ) -> None:
        super().__init__(workspace)
        self.analysis = analysis
        self.loaded = merging.normalize_bar_versions(loaded)
        self.feed = self.state("feed", KEY_COLUMNS, "feed_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return merging.normalize_bar_versions(stream)

    def _revise(
        self, changes_df: DataFrame
    ) -> AbstractContextManager[IncrementalUpdate]:
        return revise(
            _make_overlay_reader(self.loaded, self.feed),
            changes_df,
            merging.DELIVERY_ORDER,
            self.analysis,
        )


class FeedToHistory(_IncrementalFeedJob):
    """Upserts results for the series affected by a feed into a stored history.

    The first message for a series triggers a full recompute of that series, because its stored results may
    have been produced with different settings. Later messages only recompute from their timestamp onward.
    """

    def __init__(
        self,
        workspace: Workspace,
        loaded: DataFrame,
        history: SignalHistory,
        analysis: Analysis = STANDARD,
    ):
        super().__init__(workspace, loaded, analysis)
        self.history = history
        self.touched = self.state("touched", SERIES_KEYS, time=None)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys_df = self.feed.record(batch, batch_id).rows.select(*KEY_COLUMNS)
        batch_series_df = self.touched.record(
            batch_keys_df.select(*SERIES_KEYS).distinct(), batch_id
        ).rows
        new_series_df = batch_series_df.join(
            self.touched.versions().where(f"{BATCH_ID_COLUMN} < {batch_id}"),
            list(SERIES_KEYS),
            "left_anti",
        )
        with self._revise(
            batch_keys_df.unionByName(
                new_series_df.drop(BATCH_ID_COLUMN), allowMissingColumns=True
            )
        ) as update:
            self.history.stage_and_merge(update.results)

    def result(self) -> DataFrame:
        return self.history.read_with_origin()


class VerdictRetractions(_IncrementalFeedJob):
    """An outbox that publishes each trade signal when its bar arrives and retracts it if later rows invalidate it.

    It is seeded with the signals of the loaded bars. A message's ``action`` is 'issue', 'amend' (the signal or
    strength changed) or 'withdraw', and ``revision`` numbers a bar's messages from 1. After every batch, a consumer
    that applies them in that order has exactly the signals of a full recompute over the bars received so far.
    """

    def __init__(
        self, workspace: Workspace, loaded: DataFrame, analysis: Analysis = STANDARD
    ) -> None:
        super().__init__(workspace, loaded, analysis)
        self.outbox = self.log("verdict_messages")

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        if not self.outbox.table.exists:
            signals_df = filter_without_pushdown(
                self.analysis.apply(self.loaded).rows, HAS_VERDICT
            )
            unsent_df = signals_df.selectExpr(
                "*", "0 AS sent", "'' AS previous_signal", "'' AS previous_strength"
            )
            self.outbox.record(_build_outbox_messages(unsent_df), INITIAL_BATCH_ID)
        return super().start(stream, **trigger)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        with self._revise(self.feed.record(batch, batch_id).rows) as update:
            last_sent_df = latest_per_key(
                update.counterparts(self.outbox.versions), KEY_COLUMNS, "revision"
            ).selectExpr(
                *KEY_COLUMNS,
                "revision AS sent",
                "Trade_Signal AS previous_signal",
                "Signal_Strength AS previous_strength",
            )
            joined_df = update.results.join(last_sent_df, list(KEY_COLUMNS), "left")
            filled_df = joined_df.fillna(
                {"sent": 0, "previous_signal": "", "previous_strength": ""}
            )
            changed_df = filled_df.where(
                "Trade_Signal != previous_signal OR Signal_Strength != previous_strength"
            )
            self.outbox.record(_build_outbox_messages(changed_df), batch_id)

    def result(self) -> DataFrame:
        return self.outbox.versions()


def _make_overlay_reader(loaded: DataFrame | None, change_log: ChangeLog) -> Reader:
    def read(scope_df: DataFrame) -> DataFrame:
        streamed_df = change_log.versions(scope_df).drop(BATCH_ID_COLUMN)
        return (
            streamed_df
            if loaded is None
            else make_table_reader(loaded)(scope_df).unionByName(streamed_df)
        )

    return read


def _build_outbox_messages(changes_df: DataFrame) -> DataFrame:
    action_expr = case_when(
        ("previous_signal = ''", "issue"),
        ("Trade_Signal = ''", "withdraw"),
        otherwise="amend",
    )
    return changes_df.selectExpr(
        *KEY_COLUMNS,
        "sent + 1 AS revision",
        f"{action_expr} AS action",
        "Trade_Signal",
        "Signal_Strength",
        "previous_signal",
        "previous_strength",
    )

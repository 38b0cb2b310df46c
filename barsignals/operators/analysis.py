"""Core labelling and scoring logic shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barsignals.functions.expressions import (
    Expression,
    finite_or_null,
    literal,
    quoted,
    with_columns,
)
from barsignals.functions.scores import (
    MIN_SIGNALS,
    SIDE_SCORE,
    Rule,
    score_expr,
    standard_rules,
    signal_strength_expr,
    verdict_expr,
)
from barsignals.functions.signals import BAR_RETURN, STANDARD_SIGNALS, Signal
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.cleaning import deduplicate_bars, deduplicate_bars_unordered
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, forbid_columns, require_columns

STANDARD_RULES = standard_rules()


def get_required_columns(signals: Iterable[Signal]) -> tuple[str, ...]:
    """Return the numeric columns that a bar table must have to compute ``signals``."""
    names = (name for signal in signals for name in signal.inputs)
    return tuple(
        dict.fromkeys("close_price" if name == BAR_RETURN else name for name in names)
    )


def get_required_lookback(signals: Iterable[Signal]) -> int:
    """Return the number of preceding bars that ``signals`` read. Signals that use bar returns need one extra bar."""
    return max(
        (signal.lookback + (BAR_RETURN in signal.inputs) for signal in signals),
        default=0,
    )


def add_labels(bars: SeriesFrame, signals: Sequence[Signal]) -> SeriesFrame:
    """Add one label column per signal to cleaned bars. All signals share one shuffle and one sort.

    Expressions that need at most the previous bar are computed first, followed by the longer windows. In a single
    step, the generated code for all fourteen signals and their scores would be too large for the JVM to compile.
    """
    needs_returns = any(BAR_RETURN in signal.inputs for signal in signals)
    short_window_signals = [
        signal
        for signal in signals
        if signal.lookback <= 1 and BAR_RETURN not in signal.inputs
    ]

    def build_short_window_exprs(window: SeriesWindow) -> dict[str, Expression]:
        prev_close = window.earlier("last(_close, true)")
        bar_return = finite_or_null(
            f"try_divide(coalesce(_close, {prev_close}), {prev_close}) - 1"
        )
        labels = {
            signal.column: signal.label(window) for signal in short_window_signals
        }
        return labels | {BAR_RETURN: bar_return} if needs_returns else labels

    def build_long_window_exprs(window: SeriesWindow) -> dict[str, Expression]:
        return {
            signal.column: signal.label(window)
            for signal in signals
            if signal not in short_window_signals
        }

    def select_output_columns(df: DataFrame) -> DataFrame:
        label_columns = [signal.column for signal in signals]
        other_columns = (
            name
            for name in df.columns
            if name not in (*label_columns, *carry_columns, BAR_RETURN)
        )
        return df.selectExpr(*map(quoted, (*other_columns, *label_columns)))

    carry_columns = {"_close": "close_price"} if needs_returns else {}
    labelled = bars.with_columns(carry_columns).windowed(
        build_short_window_exprs,
        build_long_window_exprs,
        before=get_required_lookback(signals),
        carry=list(carry_columns),
    )
    return labelled.map(select_output_columns)


def label_bars(
    df: DataFrame,
    signals: Sequence[Signal],
    version: str | None = None,
    lenient_times: bool = False,
) -> SeriesFrame:
    """Validate and deduplicate a bar table, then add a label column for each of ``signals``."""
    forbid_columns(df, "bars", (signal.column for signal in signals))
    return add_labels(
        deduplicate_bars(df, get_required_columns(signals), version, lenient_times),
        signals,
    )


def compute_single_signal(df: DataFrame, signal: Signal) -> DataFrame:
    """Return each bar's key and its label for ``signal``. Bars are not ordered if the signal has no lookback."""
    if get_required_lookback([signal]):
        return label_bars(df, [signal]).rows.selectExpr(*KEY_COLUMNS, signal.column)
    labelled = with_columns(
        deduplicate_bars_unordered(df, signal.inputs),
        {signal.column: signal.label(SeriesWindow())},
    )
    return labelled.selectExpr(*KEY_COLUMNS, signal.column)


def add_scores(
    labelled: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    min_signals: float = MIN_SIGNALS,
) -> DataFrame:
    """Add or replace the ``Buy_Signals``, ``Sell_Signals``, ``Trade_Signal`` and ``Signal_Strength`` columns."""
    require_columns(labelled, "labelled rows", text=(rule.column for rule in rules))
    scored = with_columns(
        labelled,
        {
            "Buy_Signals": score_expr(rules, "buy"),
            "Sell_Signals": score_expr(rules, "sell"),
        },
    )
    with_verdict = with_columns(
        scored, {"Trade_Signal": verdict_expr(literal(min_signals))}
    )
    with_winning_score = with_verdict.selectExpr("*", f"{SIDE_SCORE} AS _winning_score")
    return with_columns(
        with_winning_score, {"Signal_Strength": signal_strength_expr("_winning_score")}
    ).drop("_winning_score")


@dataclass(frozen=True)
class Analysis:
    """Configuration for a run: the signals, their scoring rules and the minimum score for a verdict.

    With ``lenient_times``, string timestamps may also be plain dates, ISO timestamps or slash-separated.
    """

    signals: tuple[Signal, ...] = STANDARD_SIGNALS
    rules: tuple[Rule, ...] = STANDARD_RULES
    min_signals: float = MIN_SIGNALS
    lenient_times: bool = False

    def __post_init__(self) -> None:
        columns = [signal.column.lower() for signal in self.signals]
        if len(set(columns)) < len(columns):
            raise ValueError("two signals write the same column")
        if invalid_rules := [
            rule for rule in self.rules if rule.side not in ("buy", "sell")
        ]:
            raise ValueError(f"a rule's side is 'buy' or 'sell': {invalid_rules}")

    @property
    def inputs(self) -> tuple[str, ...]:
        return get_required_columns(self.signals)

    @property
    def lookback(self) -> int:
        return get_required_lookback(self.signals)

    def extended(self, signal: Signal, *rules: Rule) -> Analysis:
        """Return a copy with ``signal`` and its ``rules`` appended to the existing ones."""
        return replace(
            self, signals=(*self.signals, signal), rules=(*self.rules, *rules)
        )

    def tuned(self, *signals: Signal) -> Analysis:
        """Return a copy in which ``signals`` override the existing signals with the same output columns."""
        signals_by_column = {
            signal.column: signal for signal in (*self.signals, *signals)
        }
        return replace(self, signals=tuple(signals_by_column.values()))

    def apply(self, df: DataFrame, version: str | None = None) -> SeriesFrame:
        """Validate and deduplicate a bar table, then add labels, scores, verdict and signal strength to each bar."""
        labelled = label_bars(df, self.signals, version, self.lenient_times)
        return labelled.map(lambda bars: add_scores(bars, self.rules, self.min_signals))


STANDARD = Analysis()

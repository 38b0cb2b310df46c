"""Throttle repeated verdicts into alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from barsignals import runtime
from barsignals.functions.expressions import aggregate, literal
from barsignals.functions.scores import IS_BUY, IS_SELL, SIDE
from barsignals.functions.windows import SeriesWindow
from barsignals.operators.series import SeriesFrame
from barsignals.schema import KEY_COLUMNS, SERIES_KEYS, TIME_COLUMN

ALERT_COOLDOWN = timedelta(hours=168)

_RUN_KEY = (*SERIES_KEYS, "run_start")


def throttle(results: SeriesFrame, cooldown: timedelta = ALERT_COOLDOWN) -> DataFrame:
    """Return the verdicts that trigger an alert, each with its count of ``suppressed`` repeats.

    A verdict triggers an alert if its side differs from the previous alert's or at least ``cooldown`` has
    elapsed since that alert. A side change, or a gap of at least ``cooldown``, starts a run that is independent
    of earlier rows. Each run is scanned sequentially unless it is too large for a single task.
    """
    cooldown_expr = literal(cooldown)

    def mark_run_starts(window: SeriesWindow) -> dict[str, str]:
        continues_run = f"side = {window.lag('side')} AND {TIME_COLUMN} < {window.lag(TIME_COLUMN)} + {cooldown_expr}"
        return {"run_start": f"if({continues_run}, null, {TIME_COLUMN})"}

    def forward_fill_run_start(window: SeriesWindow) -> dict[str, str]:
        return {"run_start": window.running("last(run_start, true)")}

    verdicts = results.where(f"{IS_BUY} OR {IS_SELL}").with_columns({"side": SIDE})
    sessionized = verdicts.windowed(mark_run_starts, before=1).windowed(
        forward_fill_run_start, carry=["run_start"]
    )
    runs = sessionized.rows.selectExpr(*_RUN_KEY, TIME_COLUMN, "Trade_Signal")
    if sessionized.long is None:
        alerts = _find_alerts_sequentially(runs, cooldown_expr)
    else:
        with runtime.scratch(runs.sparkSession) as scratch_dir:
            runs = runtime.materialize(runs, scratch_dir)
            row_threshold = runtime.setting(
                runs.sparkSession, runtime.MIN_TASK_ROWS_CONF
            )
            large_runs = runtime.broadcast_if_small(
                runs.groupBy(*_RUN_KEY).count().where(f"count > {row_threshold}")
            )
            alerts = _find_alerts_sequentially(
                runs.join(large_runs, list(_RUN_KEY), "left_anti"), cooldown_expr
            )
            if not large_runs.isEmpty():
                alerts = alerts.unionByName(
                    _find_alerts_by_pointer_doubling(
                        runs.join(large_runs, list(_RUN_KEY), "left_semi"),
                        cooldown_expr,
                        scratch_dir,
                    )
                )
            alerts = runtime.materialize(alerts)
    return alerts.selectExpr(
        *KEY_COLUMNS, f"{SIDE} AS side", "Trade_Signal", "suppressed"
    )


def _find_alerts_sequentially(runs: DataFrame, cooldown_expr: str) -> DataFrame:
    """Find alerts by scanning each run's verdicts in time order and recording the indices that trigger one."""
    collected_runs = aggregate(
        runs.groupBy(*_RUN_KEY),
        run=f"sort_array(collect_list(struct({TIME_COLUMN}, Trade_Signal)))",
    )
    cooldown_elapsed = f"run[place].{TIME_COLUMN} >= run[element_at(places, -1)].{TIME_COLUMN} + {cooldown_expr}"
    alert_indices_expr = f"""aggregate(slice(sequence(0, size(run)), 2, size(run) - 1), array(0),
        (places, place) -> if({cooldown_elapsed}, array_append(places, place), places))"""
    alerts_expr = f"""transform({alert_indices_expr}, place -> struct(run[place] AS verdict, place AS place))"""
    return (
        collected_runs.selectExpr(
            *SERIES_KEYS, "size(run) AS verdicts", f"{alerts_expr} AS alerts"
        )
        .selectExpr(
            *SERIES_KEYS,
            "verdicts",
            "alerts.place AS places",
            "posexplode(alerts) AS (alert_no, alert)",
        )
        .selectExpr(
            *SERIES_KEYS,
            "alert.verdict.*",
            "bigint(coalesce(get(places, alert_no + 1), verdicts) - alert.place - 1) AS suppressed",
        )
    )


def _find_alerts_by_pointer_doubling(
    runs: DataFrame, cooldown_expr: str, scratch_dir: str
) -> DataFrame:
    """Find the alerts of very large runs by pointer doubling, in a logarithmic number of iterations.

    Each verdict points to the first verdict at or after the end of its cooldown. The alerts are the verdicts
    reachable from the start of the run, and each iteration doubles the distance that a pointer covers.
    """
    # Sort in reverse time order, so a forward fill finds the first verdict at or after each cooldown's end.
    events = runs.selectExpr(
        *_RUN_KEY,
        f"{TIME_COLUMN} AS source",
        f"stack(2, struct(run_start - {TIME_COLUMN}, 0), {TIME_COLUMN}, struct(run_start - ({TIME_COLUMN} + {cooldown_expr}), 1), null)"
        " AS (position, target)",
    )
    filled_events = SeriesFrame.of(events, _RUN_KEY, "position").windowed(
        lambda window: {"target": window.running("last(target, true)")},
        carry=["target"],
    )
    pointers = runtime.materialize(
        filled_events.rows.where("position.col2 = 1 AND target IS NOT NULL").select(
            *_RUN_KEY, "source", "target"
        ),
        scratch_dir,
    )
    reached = runs.where(f"{TIME_COLUMN} = run_start").selectExpr(
        *_RUN_KEY, f"{TIME_COLUMN} AS source"
    )
    while not pointers.isEmpty():
        newly_reached = reached.join(pointers, [*_RUN_KEY, "source"]).selectExpr(
            *_RUN_KEY, "target AS source"
        )
        reached = runtime.materialize(reached.unionByName(newly_reached), scratch_dir)
        first_hop = pointers.withColumnRenamed("target", "stop")
        second_hop = pointers.withColumnRenamed("source", "stop")
        pointers = runtime.materialize(
            first_hop.join(second_hop, [*_RUN_KEY, "stop"]).drop("stop"), scratch_dir
        )

    alert_times = reached.selectExpr(
        *_RUN_KEY, f"source AS {TIME_COLUMN}", "source AS alert_time"
    )
    with_alert_time = (
        SeriesFrame.of(runs, _RUN_KEY)
        .like(runs.join(alert_times, [*_RUN_KEY, TIME_COLUMN], "left"))
        .windowed(
            lambda window: {"alert_time": window.running("last(alert_time, true)")},
            carry=["alert_time"],
        )
    )
    return aggregate(
        with_alert_time.rows.groupBy(*SERIES_KEYS, "alert_time"),
        Trade_Signal=f"min_by(Trade_Signal, {TIME_COLUMN})",
        suppressed="count(*) - 1",
    ).withColumnRenamed("alert_time", TIME_COLUMN)

"""Window expressions partitioned by series and ordered by time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec

from barsignals.functions.expressions import comma_join
from barsignals.schema import SERIES_KEYS, TIME_COLUMN


@dataclass(frozen=True)
class SeriesWindow:
    """Builds SQL window expressions over a series. Frames and offsets are row-based, so calendar gaps are ignored."""

    partition: tuple[str, ...] = SERIES_KEYS
    order: str = TIME_COLUMN

    @property
    def spec(self) -> WindowSpec:
        """The equivalent WindowSpec for the Column API."""
        return Window.partitionBy(*self.partition).orderBy(self.order)

    def over(self, function: str, frame: str = "") -> str:
        return f"({function} OVER (PARTITION BY {comma_join(self.partition)} ORDER BY {self.order} {frame}))"

    def lag(self, expression: str, offset: int = 1) -> str:
        return self.over(f"lag({expression}, {offset})")

    def lead(self, expression: str, offset: int = 1) -> str:
        return self.over(f"lead({expression}, {offset})")

    def trailing(self, agg_expr: str, num_rows: int) -> str:
        """Evaluate ``agg_expr`` over up to ``num_rows`` rows ending with the current row."""
        return self.over(
            agg_expr, f"ROWS BETWEEN {num_rows - 1} PRECEDING AND CURRENT ROW"
        )

    def preceding(self, agg_expr: str, num_rows: int) -> str:
        """Evaluate ``agg_expr`` over up to ``num_rows`` rows before the current row."""
        return self.over(agg_expr, f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING")

    def following(self, agg_expr: str, num_rows: int) -> str:
        """Evaluate ``agg_expr`` over up to ``num_rows`` rows after the current row."""
        return self.over(agg_expr, f"ROWS BETWEEN 1 FOLLOWING AND {num_rows} FOLLOWING")

    def running(self, agg_expr: str) -> str:
        """Evaluate ``agg_expr`` over all rows up to and including the current row."""
        return self.over(agg_expr, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    def earlier(self, agg_expr: str) -> str:
        """Evaluate ``agg_expr`` over all rows before the current row."""
        return self.over(agg_expr, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def whole(self, agg_expr: str) -> str:
        """Evaluate ``agg_expr`` over the entire partition."""
        return self.over(
            agg_expr, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )

    def crosses_above(self, line: str, level: str) -> str:
        """Check that ``line`` is above ``level`` and was at or below it on the previous bar (a prior tie counts)."""
        return f"({line} > {level} AND {self.lag(line)} <= {self.lag(level)})"

    def crosses_below(self, line: str, level: str) -> str:
        return self.crosses_above(level, line)

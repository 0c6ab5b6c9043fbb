"""Exact order statistics of columns of any size, found without sorting them.

Each wanted rank has an open interval of values that holds it. A pass over the rows
sketches two values just below and above the rank, the next counts how many rows lie
below, on and between them, which narrows the interval about a thousandfold. The sketch
only proposes; the counts decide, so the result is exact. Once few rows are left they are
read and ranked. No task ever holds the values of a column.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 10_000
"""Rows within an interval that are read at once."""
ACCURACY = 10_000
MARGIN = 3 / ACCURACY
"""How far from the wanted rank the proposed values lie, as a share of the interval's rows."""


@dataclass
class Interval:
    """Values between ``low`` and ``high``, both excluded, null for no limit."""
    rank: int
    """The wanted rank among all rows, from 0."""
    before: int
    """Rows with lower values than the interval's."""
    rows: int
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def holds(self, x: Column) -> Column:
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (x > self.low)
        if self.high is not None:
            inside = inside & (x < self.high)
        return inside

    def proposal(self, x: Column) -> Column:
        share = (self.rank - self.before) / self.rows
        around = [F.lit(min(max(share + d, 0.0), 1.0)) for d in (-MARGIN, MARGIN)]
        return F.percentile_approx(F.when(self.holds(x), x), F.array(*around), ACCURACY)

    def counts(self, x: Column, low: float, high: float) -> Column:
        inside = self.holds(x)
        return F.array(F.count_if(inside & (x < low)), F.count_if(inside & (x == low)),
                       F.count_if(inside & (x > low) & (x < high)), F.count_if(inside & (x == high) & (x > low)))

    def narrow(self, low: float, high: float, counts: list[int]) -> None:
        """Keep the part that holds the rank: below ``low``, ``low`` itself, between, ``high`` itself or above it."""
        above = self.rows - sum(counts)
        parts = [(self.low, low, None), (None, None, low), (low, high, None), (None, None, high), (high, self.high, None)]
        for (a, b, value), n in zip(parts, [*counts, above]):
            if self.rank < self.before + n:
                self.low, self.high, self.found, self.rows = a, b, value, n
                return
            self.before += n


def order_statistics(df: DataFrame, col: str, ranks: list[int], rows: int, most_rows: int = MOST_ROWS) -> dict[int, float]:
    """The values of ``col`` at ``ranks`` (from 0, in ascending order) among its ``rows`` values, null and NaN left out.

    Takes two passes per thousandfold of rows, whatever the number of ranks.
    """
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull() & ~F.isnan(x))
    wanted = [Interval(r, 0, rows) for r in sorted(set(ranks))]
    while wide := [i for i in wanted if i.found is None and i.rows > most_rows]:
        proposed = values.agg(*[i.proposal(x).alias(str(n)) for n, i in enumerate(wide)]).first()
        counted = values.agg(*[i.counts(x, *p).alias(str(n)) for n, (i, p) in enumerate(zip(wide, proposed))]).first()
        for interval, (low, high), counts in zip(wide, proposed, counted):
            interval.narrow(low, high, counts)
    rest = [i for i in wanted if i.found is None]
    if rest:
        held = sorted(r[0] for r in values.where(reduce(or_, [i.holds(x) for i in rest])).select(x).collect())
        for i in rest:
            first = 0 if i.low is None else bisect_right(held, i.low)
            i.found = held[first + i.rank - i.before]
    return {i.rank: i.found for i in wanted}

"""Exact quantiles of tables of any size.

``percentile`` keeps every distinct value in one task.  Here each wanted rank
is closed in by ranges instead: approximate quantiles name a range around it,
a count shows how many values lie below, at the ends and inside, and the next
look takes only the values inside.  A range holds about 1/2,500 of the one
before, so even a trillion values take three looks before the rest is small
enough to sort.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


@dataclass(frozen=True)
class _Range:
    """The values of a column strictly between two bounds (None: no bound)."""
    column: str
    low: float | None
    high: float | None
    below: int  # values that come before the range
    inside: int

    def value(self) -> Column:
        """The column's value where it lies inside, else null."""
        value = F.col(self.column)
        within = F.lit(True)
        if self.low is not None:
            within &= value > F.lit(self.low)
        if self.high is not None:
            within &= value < F.lit(self.high)
        return F.when(within, value)


def _narrow(values: DataFrame, ranks: dict[tuple[str, int], _Range]) -> dict[tuple[str, int], float | _Range]:
    """Find each rank's value, or a much smaller range that holds it."""
    margin = 2 / ACCURACY
    guesses = []
    for i, ((_, rank), r) in enumerate(ranks.items()):
        share = (rank - r.below + 0.5) / r.inside
        ends = [max(0.0, share - margin), min(1.0, share + margin)]
        guesses.append(F.percentile_approx(r.value(), ends, ACCURACY).alias(f"r{i}"))
    ends = values.agg(*guesses).first()
    counts = []
    for i, r in enumerate(ranks.values()):
        (a, b), v = ends[i], r.value()
        counts.append(F.struct(F.count_if(v < F.lit(a)), F.count_if(v == F.lit(a)), F.count_if((v > F.lit(a)) & (v < F.lit(b))),
                               F.count_if((v == F.lit(b)) & (v > F.lit(a)))).alias(f"r{i}"))
    counts = values.agg(*counts).first()
    found = {}
    for i, (key, r) in enumerate(ranks.items()):
        (a, b), (before, at_a, between, at_b) = ends[i], counts[i]
        place = key[1] - r.below
        if place < before:
            found[key] = _Range(r.column, r.low, a, r.below, before)
        elif place < before + at_a:
            found[key] = a
        elif place < before + at_a + between:
            found[key] = _Range(r.column, a, b, r.below + before + at_a, between)
        elif place < before + at_a + between + at_b:
            found[key] = b
        else:
            known = before + at_a + between + at_b
            found[key] = _Range(r.column, b, r.high, r.below + known, r.inside - known)
    return found


def exact_percentiles(df: DataFrame, columns: list[str], shares: list[float], sortable: int = 50_000) -> dict[str, list[float | None]]:
    """The values at ``shares`` (0 to 1) of each column, equal to those of ``percentile``.

    Between two values the result is interpolated at ``share * (n - 1)``.
    Nulls are left out; NaN comes after all numbers; a column without values
    gives None.  ``sortable`` is the number of values that one task may sort.
    The table is read several times, so pass one that is stored.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    sizes = values.agg(*[F.count(c) for c in values.columns]).first()
    wanted: dict[tuple[str, int], float | _Range] = {}
    for name, n in zip(values.columns, sizes):
        for position in (share * (n - 1) for share in shares if n):
            for rank in (math.floor(position), math.ceil(position)):
                wanted[name, rank] = _Range(name, None, None, 0, n)
    while large := {k: r for k, r in wanted.items() if isinstance(r, _Range) and r.inside > sortable}:
        wanted |= _narrow(values, large)
    small = {k: r for k, r in wanted.items() if isinstance(r, _Range)}
    if small:
        lists = {r: f"r{i}" for i, r in enumerate(dict.fromkeys(small.values()))}
        picked = [F.element_at(F.col(lists[r]), rank - r.below + 1) for (_, rank), r in small.items()]
        row = values.agg(*[F.sort_array(F.collect_list(r.value())).alias(name) for r, name in lists.items()]).select(*picked).first()
        wanted |= dict(zip(small, row))
    out: dict[str, list[float | None]] = {}
    for column, name, n in zip(columns, values.columns, sizes):
        out[column] = []
        for share in shares:
            position = share * (n - 1)
            low, high = math.floor(position), math.ceil(position)
            if not n:
                out[column].append(None)
            elif wanted[name, low] == wanted[name, high] or low == high:
                out[column].append(wanted[name, low])
            else:
                out[column].append((high - position) * wanted[name, low] + (position - low) * wanted[name, high])
    return out

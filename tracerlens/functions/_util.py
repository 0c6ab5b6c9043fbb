from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def any_contains(text: Column, words) -> Column:
    """True when ``text`` contains any of ``words`` (null when text is null)."""
    cond = None
    for w in words:
        hit = text.contains(w)
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)


def first_match(pairs, otherwise) -> Column:
    """A ``CASE WHEN`` chain from ``(condition, value)`` pairs; the first true one wins."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(otherwise) if not isinstance(otherwise, Column) else otherwise
    return expr.otherwise(otherwise)

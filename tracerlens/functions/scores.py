"""Scoring of Likert-style answers and naming of score categories.

Two scoring modes exist. ``"listed"`` tries labels in the declared order,
so a short label that is a substring of a longer one wins (``menguasai``
inside ``tidak menguasai`` scores 3); ``"reference"`` is another name for it.
``"corrected"`` takes, per text, the longest label it contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import codebook as cb
from ._util import as_col, first_match
from .text import parse_number, strip

SCORING_MODES = ("listed", "reference", "corrected")


def _ordered(labels, scoring: str):
    if scoring not in SCORING_MODES:
        raise ValueError(f"scoring must be one of {SCORING_MODES}, not {scoring!r}")
    if scoring == "corrected":
        return sorted(labels, key=lambda kv: len(kv[0]), reverse=True)
    return list(labels)


def _leading_digit(s: Column) -> Column:
    first = F.substring(s, 1, 1)
    return F.when(first.isin(list("0123456789")), first.cast("double"))


def competency_text_score(c, labels=cb.COMPETENCY_LABEL_SCORES, scoring: str = "listed") -> Column:
    """Leading digit of the stripped text, else the score of the first label contained."""
    s = strip(c)
    low = F.lower(s)
    by_label = first_match([(low.contains(lab.lower()), F.lit(float(v))) for lab, v in _ordered(labels, scoring)],
                           F.lit(None).cast("double"))
    return F.coalesce(_leading_digit(s), by_label)


def emphasis_score(c, labels=cb.EMPHASIS_LABEL_SCORES, scoring: str = "listed") -> Column:
    """Emphasis score: exact label, else first label contained ignoring case, else leading digit."""
    s = strip(c)
    low = F.lower(s)
    exact = first_match([(s == lab, F.lit(float(v))) for lab, v in labels], F.lit(None).cast("double"))
    contained = first_match([(low.contains(lab.lower()), F.lit(float(v))) for lab, v in _ordered(labels, scoring)],
                            F.lit(None).cast("double"))
    return F.coalesce(exact, contained, _leading_digit(s))


def _category(score, bounds, floor) -> Column:
    x = as_col(score)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for lower, name in bounds:
        expr = expr.when(x >= lower, name)
    return expr.otherwise(floor)


def score_category(score) -> Column:
    """Method emphasis category, lower bounds inclusive; null score gives null."""
    return _category(score, cb.METHOD_CATEGORIES, cb.METHOD_CATEGORY_FLOOR)


def dimension_category(score) -> Column:
    """Dimension category, lower bounds inclusive; null score gives null."""
    return _category(score, cb.DIMENSION_CATEGORIES, cb.DIMENSION_CATEGORY_FLOOR)

"""The response rows every report starts from.

``survey_rows`` is the cleaning front half as one lazy plan: drop nameless
rows, parse the submission time, keep each student's latest submission (one
shuffle, on the student number), split the program answer and repair the
department. Columns a report does not use are pruned by Catalyst below the
window, so each report reads only the Parquet columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import four_digit_year
from .dedup import kept_submissions
from .rows import repair_by_rule, with_program_split


NARROW = 8
"""Rows with up to so many columns are shuffled as they are."""
SLOTS = 1 << 26
"""Hash slots of response ids, one bit each: at most 2^20 words of 64 bits are broadcast."""


def survey_rows(responses: DataFrame, exempt=cb.EXEMPT_STUDENT_IDS) -> DataFrame:
    """Kept submissions with ``diploma``, ``program``, repaired ``department`` and ``repaired``."""
    kept = kept_submissions(responses, exempt=exempt)
    return repair_by_rule(with_program_split(kept))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response: repeated export rows are exact copies, also of any columns selected before.

    The same as ``distinct()``, but of wide rows only those whose ``response_id`` falls in the
    slot of a repeated one are shuffled and compared; all others stay where they are read.
    """
    if len(responses.columns) <= NARROW:
        return responses.distinct()
    slot = f"pmod(xxhash64(response_id), {SLOTS})"
    word, bit = F.expr(f"{slot} div 64"), f"cast({slot} % 64 as int)"
    repeated = (responses.groupBy("response_id").count().where("count > 1")
                .groupBy(word.alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")))
    marked = responses.join(F.broadcast(repeated), word == F.col("_word"), "left")
    may_repeat = F.expr(f"coalesce(getbit(_bits, {bit}), 0) = 1")
    alone, others = (marked.where(which).drop("_word", "_bits") for which in (~may_repeat, may_repeat))
    return alone.union(others.distinct())


def grad_year_col(c: str = "grad_year"):
    """Graduation year stripped of padding, kept only when it is four digits."""
    return four_digit_year(F.col(c))

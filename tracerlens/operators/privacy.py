"""Keeping graduates from being recognised in the cleaned table.

A combination of year, program and place that few rows share points to a person even
without a name. All decisions are made on the combinations and their counts, which are far fewer than the
rows; rows are only joined to the verdict on theirs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import strip
from ..sources.storage import stored

log = logging.getLogger(__name__)

IDENTIFYING = ("grad_year", "department", "diploma", "program", "province", "city")
"""Columns that together may identify a graduate, the most general first."""
SMALLEST_GROUP = 5


def combinations(cleaned: DataFrame, columns=IDENTIFYING) -> DataFrame:
    """The stripped values of ``columns`` and ``n``, the rows that share them; null equals null."""
    return cleaned.groupBy(*[strip(c).alias(c) for c in columns]).agg(F.count("*").alias("n"))


def small_groups(cleaned: DataFrame, k: int = SMALLEST_GROUP, columns=IDENTIFYING) -> DataFrame:
    """Combinations that fewer than ``k`` rows share, with their number of rows."""
    return combinations(cleaned, columns).where(F.col("n") < k)


def withheld_details(groups: DataFrame, k: int, columns=IDENTIFYING) -> DataFrame:
    """How many of ``columns``, from the last on, each combination must do without to be one of ``k`` rows or more.

    Combinations that are large enough leave first and don't help the others. Those left at the
    end, always fewer than ``k`` rows, are not returned.
    """
    left, released = groups, None
    for r in range(len(columns) + 1):
        key = F.struct(F.lit(0), *columns[:len(columns) - r])   # nulls inside a struct are equal
        sizes = left.groupBy(key.alias("_key")).agg(F.sum("n").alias("_size"))
        left = stored(left.withColumn("_own", key).join(F.broadcast(sizes) if r == len(columns) else sizes, F.col("_own") == F.col("_key"))
                      .select(*groups.columns, (F.col("_size") >= k).alias("_large")), "combinations")
        large = left.where("_large").select(*groups.columns, F.lit(r).alias("withheld"))
        released = large if released is None else released.union(large)
        left = left.where("not _large").drop("_large")
    log.info("withheld_details: %d rows are not released", left.agg(F.sum("n")).first()[0] or 0)
    return released


def shareable(cleaned: DataFrame, k: int = SMALLEST_GROUP, columns=IDENTIFYING) -> DataFrame:
    """The rows of ``cleaned`` with as few of ``columns`` nulled as needed for each to look like ``k - 1`` others at least.

    City goes first, then province and so on up to the year; ``withheld`` says how many. Released
    values are stripped. Fewer than ``k`` rows in all may stay back; their number is logged.
    """
    verdicts = stored(withheld_details(stored(combinations(cleaned, columns), "combinations"), k, columns)
                      .select(F.struct(F.lit(0), *columns).alias("_key"), "withheld"), "withheld-details")
    own = F.struct(F.lit(0), *[strip(c).alias(c) for c in columns])
    shown = {c: F.when(F.col("withheld") < len(columns) - i, strip(c)) for i, c in enumerate(columns)}
    return (cleaned.withColumn("_own", own).join(verdicts, F.col("_own") == F.col("_key"))
            .select(*[shown[c].alias(c) if c in shown else F.col(c) for c in cleaned.columns], "withheld"))

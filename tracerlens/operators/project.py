"""Projections: personal-data removal, the response contract, column aliases and header patterns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import strip

log = logging.getLogger(__name__)


def drop_pii(df: DataFrame, cols=cb.DROPPED_EARLY) -> DataFrame:
    """All columns except the listed personal ones; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_contract(df: DataFrame, cols=cb.CONTRACT_COLUMNS) -> tuple[DataFrame, list[str]]:
    """Exactly the listed columns present, in the listed order, and the list of absent ones.

    Absent columns are reported (and logged), never invented.
    """
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        log.warning("select_contract: absent contract columns %s", missing)
    return df.select(*[c for c in cols if c in present]), missing


def resolve_alias(df: DataFrame, candidates: dict) -> DataFrame:
    """For each logical name, the first candidate column present, used for every row.

    The choice is per table, never per row: values of different candidates are
    never mixed, even where the chosen one is null.
    """
    out = df
    for name, options in candidates.items():
        chosen = next((c for c in options if c in df.columns), None)
        if chosen is None:
            raise ValueError(f"none of {options} is a column of the table")
        out = out.withColumn(name, F.col(chosen))
    return out


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Stripped header names per file, keeping the leftmost of names that collide.

    ``headers`` has ``file_name``, ``col_pos`` and ``header``; empty headers are
    skipped. Files are independent, so the window partitions by file.
    """
    named = headers.where(F.col("header").isNotNull() & (F.col("header") != "")).select(
        "file_name", "col_pos", "header", strip(F.col("header")).alias("name"))
    first = F.row_number().over(Window.partitionBy("file_name", "name").orderBy("col_pos"))
    return named.select("file_name", "col_pos", "header", "name", (first == 1).alias("kept"))


SUFFIX_SET_1 = r"(?U) {1,2}1$"
SUFFIX_SET_2 = r"(?U)( {1,2}2|\.1)$"


def select_by_pattern(headers: DataFrame, keywords=None) -> DataFrame:
    """Header cells whose lower-cased text contains a keyword, with the first matching keyword
    (in list order) and the question set read from the header's ending.

    Set 1: one or two spaces then ``1``; set 2: one or two spaces then ``2``,
    or ``.1``. Trailing white space is ignored before testing.
    """
    kws = list(keywords or [k for _, _, ks in cb.COMPETENCIES for k in ks])
    low = F.lower(F.col("header"))
    first_kw = None
    for k in reversed(kws):
        first_kw = F.when(low.contains(k), F.lit(k)) if first_kw is None else \
            F.when(low.contains(k), F.lit(k)).otherwise(first_kw)
    trimmed = F.regexp_replace(F.col("header"), r"(?U)\s+$", "")
    set_no = F.when(trimmed.rlike(SUFFIX_SET_1), 1).when(trimmed.rlike(SUFFIX_SET_2), 2)
    return headers.where(F.col("header").isNotNull()).select(
        "file_name", "col_pos", "header", first_kw.alias("keyword"), set_no.cast("int").alias("set")
    ).where(F.col("keyword").isNotNull())

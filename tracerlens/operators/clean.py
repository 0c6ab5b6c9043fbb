"""The cleaned, de-identified response table that every report reads.

One lazy plan: kept submissions (one shuffle on the student number), program
split, department repair, answer recodes as column expressions, and the
projection onto the fixed contract columns, which removes every personal
column. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import codebook as cb
from .. import functions as fx
from .prepare import survey_rows
from .project import select_contract

METHOD_COLUMNS = tuple("m_" + stem for stem, _ in cb.METHODS)
COMPETENCY_COLUMNS = tuple(p + stem for p in ("acq_", "req_") for _, stem, _ in cb.COMPETENCIES)
RECODED = {"program_raw": ("diploma", "program"), "active_search_raw": ("active_search",), "funding_raw": ("funding",),
           "employer_raw": ("employer_class",), "workplace_level_raw": ("workplace_level",)}
"""Raw answers and the columns that take their place in the cleaned table."""


def recode(df: DataFrame) -> DataFrame:
    """Add the recoded answers; method answers lose their codes and competency codes become labels."""
    out = df.select(
        "*",
        fx.allowlist_recode("active_search_raw", cb.ACTIVE_SEARCH_ANSWERS).alias("active_search"),
        fx.allowlist_recode("funding_raw", cb.FUNDING_ANSWERS).alias("funding"),
        fx.classify_employer("employer_raw").alias("employer_class"),
        fx.strip_code_prefix("workplace_level_raw").alias("workplace_level"),
    )
    return out.withColumns({**{c: fx.strip_digits(c) for c in METHOD_COLUMNS},
                            **{c: fx.code_to_label(c) for c in COMPETENCY_COLUMNS}})


def clean_responses(responses: DataFrame, exempt=cb.EXEMPT_STUDENT_IDS) -> tuple[DataFrame, list[str]]:
    """(cleaned table, absent contract columns): the contract columns in order, raw answers replaced by their recodes."""
    rows = recode(survey_rows(responses, exempt=exempt))
    contract, missing = select_contract(rows)
    return rows.select(*[out for c in contract.columns for out in RECODED.get(c, (c,))]), missing


def grad_year_key(c: str = "grad_year"):
    """Partition value of a graduation year: the stripped four digits, else null."""
    return fx.four_digit_year(F.col(c))

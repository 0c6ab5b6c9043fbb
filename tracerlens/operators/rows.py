"""Row predicates and per-row repairs: cohorts, rule-based repair, consistency flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import parse_number, split_program


def cohort_condition(statuses=cb.WORKING, equals: dict | None = None, status_col: str = "status") -> Column:
    """Status equal to one of ``statuses`` and each ``equals`` column equal to its value, exactly.

    Null never qualifies; padding and case count.
    """
    cond = F.coalesce(F.col(status_col).isin(list(statuses)), F.lit(False))
    for c, v in (equals or {}).items():
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return cond


def cohort_filter(df: DataFrame, statuses=cb.WORKING, equals: dict | None = None) -> DataFrame:
    """The working (default) or any other status cohort, optionally narrowed by equalities."""
    return df.where(cohort_condition(statuses, equals))


def repair_condition(
    department: str = "department",
    program: str = "program",
    match_department: str = cb.REPAIR_DEPARTMENT_FROM,
    match_program: str = cb.REPAIR_PROGRAM,
) -> Column:
    return F.coalesce((F.col(department) == match_department) & (F.col(program) == match_program), F.lit(False))


def repair_by_rule(
    df: DataFrame,
    condition: Column | None = None,
    target: str = "department",
    value: str = cb.REPAIR_DEPARTMENT_TO,
    flag: str | None = "repaired",
) -> DataFrame:
    """Set ``target`` to ``value`` where ``condition`` holds (default: fisheries rows with the
    civil engineering program move to civil engineering). No row is removed."""
    cond = repair_condition() if condition is None else condition
    out = df.withColumn(flag or "_repair", cond)
    out = out.withColumn(target, F.when(F.col(flag or "_repair"), F.lit(value)).otherwise(F.col(target)))
    return out if flag else out.drop("_repair")


def with_program_split(df: DataFrame, source: str = "program_raw") -> DataFrame:
    """Add ``diploma`` and ``program`` from the program answer."""
    diploma, program = split_program(F.col(source))
    return df.withColumn("diploma", diploma).withColumn("program", program)


def consistency_flag(claim="claim_6m", months="wait_months", threshold: float = 6) -> Column:
    """1 when the six-month job claim agrees with the reported months, else 0; never null.

    ``Ya`` agrees with months <= 6; ``Tidak`` with months above 6 or missing.
    The claim is compared exactly, unstripped.
    """
    claim = F.col(claim) if isinstance(claim, str) else claim
    m = parse_number(months)
    ok = ((claim == "Ya") & (m <= threshold)) | ((claim == "Tidak") & (m.isNull() | (m > threshold)))
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0)

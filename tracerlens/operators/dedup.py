"""Row-level cleaning operators: repeated rows, missing answers, resubmissions.

Scale notes. The export may repeat a row exactly; rows with one id are equal,
so deduplicating on the id after projecting the needed columns shuffles only
narrow rows. Resubmissions are resolved with a ranked window whose only
filter is ``rank = 1``: Catalyst then inserts a partial ``WindowGroupLimit``
before the shuffle, so a hot key (every student without a number falls into
one group) sends at most one row per map partition across the network.
Exempt numbers (one of them may hold a tenth of all rows) are partitioned by
their response id, so they spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import parse_timestamp


def drop_null_required(df: DataFrame, cols=("name",)) -> DataFrame:
    """Rows where every listed column is non-null; empty or blank text counts as present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_per_key(
    df: DataFrame,
    key: str = "student_id",
    ts: str = "ts",
    row_id: str = "response_id",
    exempt=cb.EXEMPT_STUDENT_IDS,
) -> DataFrame:
    """Keep each key's newest row (null times last, ties by smallest id) and every exempt row.

    Keys compare as exact text, and all null keys form one group. Adds
    ``is_exempt``. Exact copies of a row collapse to one, exempt or not.
    Idempotent: applying it to its own output changes nothing.
    """
    is_exempt = F.coalesce(F.col(key).isin(list(exempt)), F.lit(False)) if exempt else F.lit(False)
    w = Window.partitionBy(F.col(key), F.when(is_exempt, F.col(row_id))).orderBy(
        F.col(ts).desc_nulls_last(), F.col(row_id).asc()
    )
    return (
        df.withColumn("is_exempt", is_exempt)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_submission_time(df: DataFrame, source: str = "submitted_at", out: str = "ts") -> DataFrame:
    """Add the parsed submission time; rows whose time cannot be read stay, with null."""
    return df.withColumn(out, parse_timestamp(F.col(source)))


def kept_submissions(responses: DataFrame, exempt=cb.EXEMPT_STUDENT_IDS) -> DataFrame:
    """The cleaning front half: drop nameless rows, parse times, keep the latest per student.

    Returns every responses column plus ``ts`` and ``is_exempt``.
    """
    named = drop_null_required(responses, ["name"])
    return latest_per_key(with_submission_time(named), exempt=exempt)

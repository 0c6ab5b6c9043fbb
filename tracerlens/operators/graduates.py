"""Who answered the survey: submissions of one graduate, response rates, and how jobs fit the studies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import four_digit_year, parse_number, strip
from ..sources.storage import stored
from .components import components
from .rows import cohort_condition, cohort_filter

IDENTIFIERS = ("student_id", "national_id", "phone")


def link_graduates(submissions: DataFrame, identifiers=IDENTIFIERS, shared=cb.EXEMPT_STUDENT_IDS) -> DataFrame:
    """The graduate behind each submission: all that share an identifier, directly or through others, are one person's.

    ``submissions`` has unique ``response_id``, the time ``ts`` and the ``identifiers``, each
    compared only with itself and without outer white space. Null, empty values and ``shared`` student numbers link nothing.
    ``graduate_id`` is the smallest ``response_id`` of the graduate and ``submissions`` their number; ``newest`` marks
    the latest (null times last, ties by smallest id). Every value links its rows to the first of them, so a
    value with many rows gives no pairs; joins read stored tables, so that adaptive execution can split such values.
    """
    rows = stored(submissions.select("response_id", "ts", *[strip(c).alias(c) for c in identifiers]), "submissions")
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in identifiers])
    known = (rows.select("response_id", F.inline(values))
             .where((F.col("value") != "") & ~((F.col("kind") == "student_id") & F.col("value").isin(list(shared)))))
    first = stored(known.groupBy("kind", "value").agg(F.min("response_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-submissions")
    groups = components(known.join(first, ["kind", "value"]).select(F.col("response_id").alias("a"), F.col("first").alias("b")))
    linked = stored(rows.join(groups, F.col("response_id") == F.col("node"), "left")
                    .select("response_id", "ts", F.coalesce("root", "response_id").alias("graduate_id")), "linked-submissions")
    latest = F.max_by("response_id", F.struct("ts", -F.col("response_id")))
    graduates = stored(linked.groupBy("graduate_id").agg(F.count("*").alias("submissions"), latest.alias("latest")), "graduates")
    return linked.join(graduates, "graduate_id").select(
        "response_id", "graduate_id", "submissions", (F.col("response_id") == F.col("latest")).alias("newest"))


def survey_vs_register(answers: DataFrame, placements: DataFrame, within: int = 6) -> DataFrame:
    """Per graduation year, how many graduates answered and whether their placement rate agrees with the register's.

    ``answers`` has one row per respondent. Both rates count those with a job who found it ``within`` months:
    typed months in the survey, calendar months in the register. Rows without a year are left out; a year
    found on one side only stays, and what cannot be divided is null.
    """
    months = F.when(cohort_condition(), parse_number("wait_months"))
    percent = lambda part, whole: F.try_divide(part * 100.0, whole)
    survey = (answers.groupBy(four_digit_year("grad_year").cast("int").alias("grad_year"))
              .agg(F.count("*").alias("respondents"), percent(F.count_if(months <= within), F.count(months)).alias("survey_rate")))
    in_time = F.col("started_at") <= F.col("graduated_at") + F.make_ym_interval(F.lit(0), F.lit(within))
    register = (placements.groupBy(F.year("graduated_at").alias("grad_year"))
                .agg(F.count("*").alias("graduates"), percent(F.count_if(in_time), F.count("started_at")).alias("register_rate")))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (survey.dropna(subset=["grad_year"]).join(register.dropna(subset=["grad_year"]), "grad_year", "full")
            .select("grad_year", none("graduates"), none("respondents"), "survey_rate", "register_rate")
            .select("grad_year", "graduates", "respondents", percent(F.col("respondents"), F.col("graduates")).alias("response_rate"),
                    "survey_rate", "register_rate", (F.col("survey_rate") - F.col("register_rate")).alias("difference")))


def job_match(cleaned: DataFrame) -> DataFrame:
    """Per department and program, how well jobs fit the field and level of study, and the main reason for unrelated ones.

    Working graduates with a department and program count. Shares are of those who answered. A reason counts
    once per graduate; of equally common ones the first by text is named. The rows are read
    once, into counts per combination of answers.
    """
    key = ["department", "program"]
    answers = stored(cohort_filter(cleaned).dropna(subset=key)
                     .groupBy(*key, "field_relevance", "level_fit", "mismatch_reasons").agg(F.count("*").alias("n")), "job-match")
    n = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    field, level = F.col("field_relevance"), F.col("level_fit")
    unrelated = field.isin(list(cb.UNRELATED_FIELD))
    programs = answers.groupBy(*key).agg(
        F.sum("n").alias("working"),
        F.try_divide(n(field.isin(list(cb.RELATED_FIELD))) * 100.0, n(field.isNotNull())).alias("related_share"),
        F.try_divide(n(level == cb.SAME_LEVEL) * 100.0, n(level.isNotNull())).alias("level_share"),
        n(unrelated).alias("unrelated"))
    reasons = (answers.where(unrelated).select(*key, "n", F.explode(F.array_distinct(F.split("mismatch_reasons", ", "))).alias("reason"))
               .where(~F.col("reason").isin("", cb.NO_MISMATCH)).groupBy(*key, "reason").agg(F.sum("n").alias("n"))
               .groupBy(*key).agg(F.min_by("reason", F.struct(-F.col("n"), "reason")).alias("main_reason")))
    return programs.join(reasons, key, "left")

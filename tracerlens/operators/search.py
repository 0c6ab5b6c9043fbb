"""How graduates look for work: their channels, applications, changes of status and time to the first job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import parse_number, strip
from ..sources.storage import stored
from .rows import cohort_condition


def channel_outcomes(cleaned: DataFrame, channels=cb.SEARCH_CHANNELS) -> DataFrame:
    """Per search channel its users (``n``), their share of all who answered, how many of them work and their mean wait.

    Answers join the chosen channels by ``', '``, which channels contain themselves, so an
    answer counts for every channel whose text it contains. All channels are counted in one
    pass; unused ones stay, with null where nothing can be divided.
    """
    answer = F.col("search_channels")
    works = cohort_condition()
    counts = cleaned.where(answer.isNotNull()).agg(F.count("*").alias("answers"), F.array(*[
        F.struct(F.lit(c).alias("channel"), F.count_if(answer.contains(c)).alias("n"), F.count_if(answer.contains(c) & works).alias("working"),
                 F.avg(F.when(answer.contains(c) & works, parse_number("wait_months"))).alias("mean_wait")) for c in channels]).alias("c"))
    return counts.select("answers", F.inline("c")).select(
        "channel", "n", F.try_divide(F.col("n") * 100.0, F.col("answers")).alias("share"),
        F.try_divide(F.col("working") * 100.0, F.col("n")).alias("working_share"), "mean_wait")


def application_funnel(cleaned: DataFrame) -> DataFrame:
    """Applications, replies and interviews per department, and a total row that also has those without a department.

    Only rows with all three counts readable as numbers take part. The total is the sum of the
    departments' sums, so rows are read once; it is there, with zeros, even for an empty table.
    """
    counts = {name: parse_number(f"n_{name}") for name in ("applied", "replied", "interviews")}
    read = cleaned.select("department", *[c.alias(name) for name, c in counts.items()]).dropna(subset=[*counts])
    sums = read.groupBy("department").agg(F.count("*").alias("respondents"), *[F.sum(c).alias(c) for c in counts])
    total = sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("respondents", *counts)])
    rate = lambda c: F.try_divide(F.col(c) * 100.0, F.col("applied"))
    rows = (sums.where("department is not null").withColumn("is_total", F.lit(False))
            .unionByName(total.withColumns({"department": F.lit(None).cast("string"), "is_total": F.lit(True)})))
    return rows.select("department", "is_total", F.col("respondents").cast("bigint").alias("respondents"), *[F.col(c).cast("double").alias(c) for c in counts],
                       rate("replied").alias("reply_rate"), rate("interviews").alias("interview_rate"))


def status_transitions(submissions: DataFrame, shared=cb.EXEMPT_STUDENT_IDS) -> DataFrame:
    """How often a status follows another in the submissions of one student, and after how many days.

    ``submissions`` has ``response_id``, ``student_id``, ``status`` and the time ``ts``; rows
    with a null in any, and those under a number that several students share, are left out. Rows of equal time
    follow each other by falling id, as the smallest counts as newest elsewhere. The window is per student and so stays small.
    """
    known = submissions.dropna(subset=["student_id", "status", "ts"]).where(~F.col("student_id").isin(list(shared)))
    history = Window.partitionBy("student_id").orderBy("ts", F.desc("response_id"))
    after = lambda c: F.lead(c).over(history)
    days = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("next_ts")) / F.lit(86_400e6)
    pairs = (known.select("student_id", strip("status").alias("status"), "ts", "response_id")
             .select("student_id", F.col("status").alias("from_status"), after("status").alias("to_status"), "ts", after("ts").alias("next_ts"))
             .where("next_ts is not null"))
    per_student = (pairs.groupBy("student_id", "from_status", "to_status")   # already dealt out by student
                   .agg(F.count("*").alias("n"), F.sum(days).alias("days")))
    return (per_student.groupBy("from_status", "to_status")
            .agg(F.sum("n").alias("n"), F.count("*").alias("students"), F.sum("days").alias("days"))
            .select("from_status", "to_status", "n", "students",
                    (F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy("from_status"))).alias("share"),
                    (F.col("days") / F.col("n")).alias("mean_days")))


def time_to_first_job(placements: DataFrame) -> DataFrame:
    """The share of graduates still searching after each waiting time (``wait``, in seconds), per graduation year and overall.

    ``placements`` has ``graduated_at`` and ``started_at``. Graduates without a job count as
    searching until the latest time in the table (the product-limit estimate), instead of being left out. Nearly
    every wait may be distinct, so running products are taken in two steps: over the days of a cohort, and
    over the seconds of a day, of which there are at most 86,400.
    """
    latest = placements.agg(F.greatest(F.max("graduated_at"), F.max("started_at")).cast("string")).first()[0]
    until = F.coalesce("started_at", F.lit(latest).cast("timestamp_ntz"))
    wait = F.greatest(F.timestamp_diff("SECOND", F.col("graduated_at"), until), F.lit(0))
    cohorts = F.array(F.year("graduated_at"), F.lit(None).cast("int"))
    times = stored(placements.where("graduated_at is not null")
                   .select(wait.alias("wait"), F.col("started_at").isNotNull().cast("long").alias("started"), F.explode(cohorts).alias("cohort"))
                   .groupBy("cohort", "wait").agg(F.sum("started").alias("started"), F.count("*").alias("ended"))
                   .withColumn("day", F.floor(F.col("wait") / 86_400)), "waiting-times")
    same_cohort = Window.partitionBy("cohort").orderBy("day")
    earlier = same_cohort.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("cohort", "day").orderBy("wait")
    days = (times.groupBy("cohort", "day").agg(F.sum("ended").alias("ended"))
            .select("cohort", "day", (F.sum("ended").over(Window.partitionBy("cohort"))
                                      - F.coalesce(F.sum("ended").over(earlier), F.lit(0))).alias("at_start")))
    same_day = F.col("cohort").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on"))
    risk = (times.join(days.withColumnsRenamed({"cohort": "of", "day": "on"}), same_day)
            .withColumn("at_risk", F.col("at_start") - F.coalesce(F.sum("ended").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .where("started > 0").select("cohort", "day", "wait", "started", "at_risk", (1 - F.col("started") / F.col("at_risk")).alias("kept"))
            .withColumn("today", F.product(F.col("kept")).over(within.rowsBetween(Window.unboundedPreceding, 0))))
    risk = stored(risk, "waiting-risks")
    before = (risk.groupBy("cohort", "day").agg(F.min("today").alias("today"))
              .select(F.col("cohort").alias("of"), F.col("day").alias("on"),
                      F.coalesce(F.product(F.col("today")).over(earlier), F.lit(1.0)).alias("before")))
    return (risk.join(before, same_day)
            .select("cohort", "wait", "started", "at_risk", (F.col("before") * F.col("today")).alias("searching")))

"""Jobs on how graduates look for work, and on what of their answers can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_number, typed_months
from ..operators import dedup, privacy, quality, search
from ..operators.prepare import distinct_responses
from ..sources.tables import read_responses, read_table
from . import cleaning, sql


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How graduates' status changes from one submission to the next."""
    rows = dedup.drop_null_required(read_responses(spark, data_dir), ["name"]).select("response_id", "student_id", "status", "submitted_at")
    return search.status_transitions(dedup.with_submission_time(distinct_responses(rows)))


def revise_wait_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months to the first job read from the typed answer, beside the value revised by hand."""
    rows = distinct_responses(read_responses(spark, data_dir).select("response_id", "wait_text", "wait_months"))
    return rows.select("response_id", typed_months("wait_text").alias("months"), parse_number("wait_months").alias("revised"))


def search_channel_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each job-search channel was used, and how its users fared."""
    return search.channel_outcomes(cleaning.clean_responses(spark, data_dir))


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applications led to replies and interviews, per department and overall."""
    return search.application_funnel(cleaning.clean_responses(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of graduates small enough to be recognised in the cleaned table."""
    return privacy.small_groups(cleaning.clean_responses(spark, data_dir))


def shareable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with details withheld until no graduate stands out."""
    return privacy.shareable(cleaning.clean_responses(spark, data_dir))


def time_to_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of graduates still searching after each waiting time, per graduation year and overall."""
    return search.time_to_first_job(read_table(spark, data_dir, "placements"))


def placement_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from graduation to the first job in the careers office's register: count, mean, deviation and exact quartiles."""
    days = F.timestamp_diff("SECOND", F.col("graduated_at"), F.col("started_at")) / 86_400
    return quality.numeric_summary(read_table(spark, data_dir, "placements").select(days.alias("days")), "days")


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

STATUS_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM responses),
t AS (SELECT response_id, student_id, {sql.strip('status')} AS status, {sql.timestamp('submitted_at')} AS ts FROM d
      WHERE name IS NOT NULL AND student_id IS NOT NULL AND status IS NOT NULL AND student_id <> '3200000000'),
p AS (SELECT student_id, status AS from_status, lead(status) OVER w AS to_status, ts, lead(ts) OVER w AS next_ts
      FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY student_id ORDER BY ts, response_id DESC))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(epoch(next_ts) - epoch(ts)) / 86400 AS mean_days
FROM p WHERE next_ts IS NOT NULL GROUP BY from_status, to_status
"""

_AMOUNT = "([0-9]+/[0-9]+|[0-9]+(?:[.,][0-9]+)?)"


def _amount_sql(x: str) -> str:
    top, below = f"split_part({x}, '/', 1)", f"split_part({x}, '/', 2)"
    number = lambda t: f"TRY_CAST(replace({t}, ',', '.') AS DOUBLE)"
    return f"({number(top)} / nullif(CASE WHEN {below} = '' THEN 1 ELSE {number(below)} END, 0))"


REVISE_WAIT_TEXT_SQL = f"""
WITH d AS (SELECT DISTINCT response_id, wait_text, wait_months FROM responses),
r AS (SELECT *, regexp_extract(wait_text, '(?i){_AMOUNT}{sql.WS}*(?:bulan|tahun)', 1) AS amount,
             lower(regexp_extract(wait_text, '(?i){_AMOUNT}{sql.WS}*(bulan|tahun)', 2)) AS unit,
             regexp_extract(wait_text, '(?i){_AMOUNT}{sql.WS}*(?:bulan|tahun{sql.WS}*{_AMOUNT}{sql.WS}*bulan)', 2) AS more,
             {sql.strip('wait_text')} AS whole FROM d)
SELECT response_id, CASE WHEN unit = 'tahun' AND more <> '' THEN {_amount_sql('amount')} * 12 + {_amount_sql('more')}
                         WHEN unit = 'tahun' THEN {_amount_sql('amount')} * 12
                         WHEN unit = 'bulan' THEN {_amount_sql('amount')}
                         WHEN regexp_matches(whole, '^{_AMOUNT}$') THEN {_amount_sql('whole')} END AS months,
       {sql.number('wait_months')} AS revised
FROM r
"""

SEARCH_CHANNEL_OUTCOMES_SQL = f"""
WITH {sql.KEPT},
o AS (SELECT unnest(['Melalui iklan di koran/majalah, brosur', 'Melamar ke perusahaan tanpa mengetahui lowongan',
                     'Pergi ke bursa/pameran kerja', 'Mencari lewat internet/iklan online/milis', 'Dihubungi oleh perusahaan',
                     'Melalui relasi (dosen, orang tua, saudara, teman)', 'Membangun bisnis sendiri',
                     'Melalui penempatan kerja atau magang', 'Lainnya']) AS channel),
a AS (SELECT search_channels, {sql.WORKING} AS works, {sql.number('wait_months')} AS months FROM kept WHERE search_channels IS NOT NULL)
SELECT channel, CAST(count(a.search_channels) AS BIGINT) AS n,
       count(a.search_channels) * 100.0 / nullif((SELECT count(*) FROM a), 0) AS share,
       count(*) FILTER (WHERE works) * 100.0 / nullif(count(a.search_channels), 0) AS working_share,
       avg(months) FILTER (WHERE works) AS mean_wait
FROM o LEFT JOIN a ON strpos(a.search_channels, o.channel) > 0 GROUP BY channel
"""

APPLICATION_FUNNEL_SQL = f"""
WITH {sql.KEPT},
a AS (SELECT department, {sql.number('n_applied')} AS applied, {sql.number('n_replied')} AS replied,
             {sql.number('n_interviews')} AS interviews FROM kept),
u AS (SELECT * FROM a WHERE applied IS NOT NULL AND replied IS NOT NULL AND interviews IS NOT NULL),
g AS (SELECT department, false AS is_total, count(*) AS respondents, sum(applied) AS applied, sum(replied) AS replied,
             sum(interviews) AS interviews FROM u WHERE department IS NOT NULL GROUP BY department
      UNION ALL SELECT NULL, true, count(*), coalesce(sum(applied), 0), coalesce(sum(replied), 0), coalesce(sum(interviews), 0) FROM u)
SELECT department, is_total, CAST(respondents AS BIGINT) AS respondents, applied, replied, interviews,
       replied * 100 / nullif(applied, 0) AS reply_rate, interviews * 100 / nullif(applied, 0) AS interview_rate FROM g
"""

_IDENTIFYING = [f"{sql.strip(c)} AS {c}" for c in ("grad_year", "department", "diploma", "program", "province", "city")]

REIDENTIFICATION_RISK_SQL = f"""
WITH {sql.KEPT},
s AS (SELECT {', '.join(_IDENTIFYING)} FROM kept)
SELECT *, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY ALL HAVING count(*) < 5
"""

TIME_TO_FIRST_JOB_SQL = """
WITH last AS (SELECT greatest(max(graduated_at), max(started_at)) AS t FROM placements),
w AS (SELECT year(graduated_at) AS y, started_at IS NOT NULL AS started,
             greatest(date_sub('second', graduated_at, coalesce(started_at, t)), 0) AS wait FROM placements, last WHERE graduated_at IS NOT NULL),
c AS (SELECT CAST(y AS INTEGER) AS cohort, * FROM w UNION ALL SELECT NULL, * FROM w),
g AS (SELECT cohort, wait, count(*) FILTER (WHERE started) AS started, count(*) AS ended FROM c GROUP BY cohort, wait),
r AS (SELECT *, sum(ended) OVER (PARTITION BY cohort ORDER BY wait DESC) AS at_risk FROM g)
SELECT cohort, CAST(wait AS BIGINT) AS wait, CAST(started AS BIGINT) AS started, CAST(at_risk AS BIGINT) AS at_risk,
       product(1 - started / at_risk) OVER (PARTITION BY cohort ORDER BY wait) AS searching
FROM r WHERE started > 0
"""

PLACEMENT_WAITS_SQL = """
WITH w AS (SELECT date_sub('second', graduated_at, started_at) / 86400 AS days FROM placements)
SELECT CAST(count(days) AS BIGINT) AS n, avg(days) AS mean, stddev_samp(days) AS sd, min(days) AS min,
       quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3, max(days) AS max
FROM w
"""

"""Jobs on who answered the survey, on completing typed answers and on how jobs fit the studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import known_place, normalize_regency, strip, typed_count, typed_months
from ..operators import dedup, graduates
from ..operators.prepare import distinct_responses
from ..sources.tables import read_responses, read_table
from . import cleaning, sql
from .search import REVISE_WAIT_TEXT_SQL


def link_graduates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which submissions come from the same graduate, so that nobody is counted twice."""
    rows = dedup.drop_null_required(read_responses(spark, data_dir), ["name"])
    rows = distinct_responses(rows.select("response_id", "submitted_at", *graduates.IDENTIFIERS))
    return graduates.link_graduates(dedup.with_submission_time(rows))


def survey_vs_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per graduation year, and the survey's six-month placement rate beside the register's."""
    newest = link_graduates(spark, data_dir).where("newest").select("response_id")
    answers = distinct_responses(read_responses(spark, data_dir).select("response_id", "grad_year", "status", "wait_months"))
    return graduates.survey_vs_register(answers.join(newest, "response_id"), read_table(spark, data_dir, "placements"))


def revise_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revised columns of an export, filled from the typed answers instead of by hand."""
    names = lambda gazetteer: [r.name for r in read_table(spark, data_dir, gazetteer).orderBy("ordinal").select("name").collect()]
    typed = ("wait_text", "province_raw", "city_raw", "n_applied_raw", "n_replied_raw", "n_interviews_raw")
    rows = distinct_responses(read_responses(spark, data_dir).select("response_id", *typed))
    city = strip("city_raw")
    at_home = F.coalesce(F.col("province") == cb.HOME_PROVINCE, F.lit(False))
    return (rows.withColumn("province", known_place("province_raw", names("province_gazetteer"), cb.PROVINCE_SHORT_FORMS))
            .select("response_id", typed_months("wait_text").alias("months"), "province",
                    F.when(at_home, known_place(normalize_regency(city), names("regency_gazetteer"))).otherwise(city).alias("city"),
                    *[typed_count(f"n_{c}_raw").alias(c) for c in ("applied", "replied", "interviews")]))


def job_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well graduates' jobs fit their field and level of study, per program."""
    return graduates.job_match(cleaning.clean_responses(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

LINK_GRADUATES_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT response_id, {sql.strip('student_id')} AS s, {sql.strip('national_id')} AS n,
                            {sql.strip('phone')} AS p, {sql.timestamp('submitted_at')} AS ts FROM responses WHERE name IS NOT NULL),
k AS (SELECT response_id, 's' || s AS key FROM d WHERE s NOT IN ('', '3200000000')
      UNION ALL SELECT response_id, 'n' || n FROM d WHERE n <> '' UNION ALL SELECT response_id, 'p' || p FROM d WHERE p <> ''),
e AS (SELECT DISTINCT a.response_id AS a, b.response_id AS b FROM k a JOIN k b USING (key)),
r(id, root) AS (SELECT response_id, response_id FROM d UNION SELECT e.a, r.root FROM r JOIN e ON e.b = r.id),
g AS (SELECT id AS response_id, min(root) AS graduate_id FROM r GROUP BY id)
SELECT response_id, graduate_id, CAST(count(*) OVER (PARTITION BY graduate_id) AS BIGINT) AS submissions,
       row_number() OVER (PARTITION BY graduate_id ORDER BY ts DESC NULLS LAST, response_id) = 1 AS newest
FROM g JOIN d USING (response_id)
"""

SURVEY_VS_REGISTER_SQL = f"""
WITH s AS (SELECT DISTINCT response_id, CAST({sql.year('grad_year')} AS INTEGER) AS grad_year,
                  CASE WHEN {sql.WORKING} THEN {sql.number('wait_months')} END AS months
           FROM responses WHERE response_id IN (SELECT response_id FROM ({LINK_GRADUATES_SQL}) WHERE newest)),
a AS (SELECT grad_year, count(*) AS respondents, count(*) FILTER (WHERE months <= 6) * 100.0 / nullif(count(months), 0) AS survey_rate
      FROM s WHERE grad_year IS NOT NULL GROUP BY grad_year),
b AS (SELECT CAST(year(graduated_at) AS INTEGER) AS grad_year, count(*) AS graduates,
             count(*) FILTER (WHERE started_at <= graduated_at + INTERVAL 6 MONTH) * 100.0 / nullif(count(started_at), 0) AS register_rate
      FROM placements WHERE graduated_at IS NOT NULL GROUP BY 1)
SELECT grad_year, CAST(coalesce(graduates, 0) AS BIGINT) AS graduates, CAST(coalesce(respondents, 0) AS BIGINT) AS respondents,
       coalesce(respondents, 0) * 100.0 / graduates AS response_rate, survey_rate, register_rate, survey_rate - register_rate AS difference
FROM a FULL JOIN b USING (grad_year)
"""


def _fold_sql(x: str) -> str:
    return f"lower(regexp_replace({sql.strip(x)}, '{sql.WS}+', ' ', 'g'))"


def _matches_sql(answer: str, gazetteer: str) -> str:
    return f"""(SELECT answer, name FROM (
      SELECT answer, name, length(name) AS size, levenshtein(answer, lower(name)) AS edits,
             rank() OVER (PARTITION BY answer ORDER BY levenshtein(answer, lower(name))) AS place,
             count(*) OVER (PARTITION BY answer, levenshtein(answer, lower(name))) AS as_near
      FROM (SELECT DISTINCT {answer} AS answer FROM d), {gazetteer})
    WHERE place = 1 AND (edits = 0 OR (as_near = 1 AND edits * 5 <= size)))"""


def _count_sql(c: str) -> str:
    digits = f"regexp_extract(n_{c}_raw, '[0-9]+')"
    return (f"CAST(CASE WHEN length({digits}) > 18 THEN NULL WHEN {digits} <> '' THEN TRY_CAST({digits} AS BIGINT) "
            f"WHEN lower({sql.strip(f'n_{c}_raw')}) IN ('tidak ada', 'belum') THEN 0 END AS BIGINT) AS {c}")


REVISE_EXPORT_SQL = f"""
WITH d AS (SELECT DISTINCT response_id, city_raw, n_applied_raw, n_replied_raw, n_interviews_raw,
                  CASE {_fold_sql('province_raw')} WHEN 'kalbar' THEN 'kalimantan barat' WHEN 'di yogyakarta' THEN 'daerah istimewa yogyakarta'
                       ELSE {_fold_sql('province_raw')} END AS p,
                  {_fold_sql(f"regexp_replace({sql.strip('city_raw')}, '^(kabupaten|kab[.]|kab|kota)', '', 'i')")} AS c FROM responses)
SELECT d.response_id, w.months, p.name AS province,
       CASE WHEN p.name = 'Kalimantan Barat' THEN c.name ELSE {sql.strip('city_raw')} END AS city,
       {_count_sql('applied')}, {_count_sql('replied')}, {_count_sql('interviews')}
FROM d JOIN ({REVISE_WAIT_TEXT_SQL}) w USING (response_id)
LEFT JOIN {_matches_sql('p', 'province_gazetteer')} p ON p.answer = d.p LEFT JOIN {_matches_sql('c', 'regency_gazetteer')} c ON c.answer = d.c
"""

JOB_MATCH_SQL = f"""
WITH {sql.KEPT},
w AS (SELECT * FROM kept WHERE {sql.WORKING} AND department IS NOT NULL AND program IS NOT NULL),
u AS (SELECT * FROM w WHERE field_relevance IN ('Kurang Erat', 'Tidak Sama Sekali')),
m AS (SELECT department, program, reason, count(*) AS n
      FROM (SELECT DISTINCT response_id, department, program, unnest(string_split(mismatch_reasons, ', ')) AS reason FROM u)
      WHERE reason NOT IN ('', 'Pertanyaan tidak sesuai; pekerjaan saya sudah sesuai') GROUP BY ALL),
t AS (SELECT department, program, reason FROM m QUALIFY row_number() OVER (PARTITION BY department, program ORDER BY n DESC, reason) = 1)
SELECT w.department, w.program, CAST(count(*) AS BIGINT) AS working,
       count(*) FILTER (WHERE field_relevance IN ('Sangat Erat', 'Erat', 'Cukup Erat')) * 100.0 / nullif(count(field_relevance), 0) AS related_share,
       count(*) FILTER (WHERE level_fit = 'Tingkat yang Sama') * 100.0 / nullif(count(level_fit), 0) AS level_share,
       CAST(count(*) FILTER (WHERE field_relevance IN ('Kurang Erat', 'Tidak Sama Sekali')) AS BIGINT) AS unrelated, any_value(t.reason) AS main_reason
FROM w LEFT JOIN t USING (department, program) GROUP BY w.department, w.program
"""

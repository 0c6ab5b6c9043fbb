"""Data-quality and profiling jobs, plus the cleaning stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import classify_employer, parse_number
from ..operators import dedup, project, quality, tabulate
from ..operators.prepare import distinct_responses, survey_rows
from ..operators.rows import cohort_condition
from ..sources.tables import read_responses, read_table
from . import columns, sql

KEYWORDS = ("bumn", "bank", "pt", "usaha", "negeri", "mandiri")


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey_rows(read_responses(spark, data_dir))
    return quality.domain_check(df, classify_employer(F.col("employer_raw")), cb.EMPLOYER_CLASSES)


def allowlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_responses(read_responses(spark, data_dir).select("response_id", "active_search_raw"))
    return quality.allowlist_coverage(df, "active_search_raw", cb.ACTIVE_SEARCH_ANSWERS)


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_responses(read_responses(spark, data_dir).select("response_id", "employer_raw"))
    return quality.keyword_hits(df, "employer_raw", KEYWORDS)


def outlier_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_responses(read_responses(spark, data_dir).select("response_id", "wait_months"))
    return quality.outlier_scan(df)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_summary(read_table(spark, data_dir, "durations"), "months")


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_responses(read_responses(spark, data_dir).select("response_id", "claim_6m", "wait_months"))
    return quality.flag_audit(df)


def contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = distinct_responses(project.select_contract(read_responses(spark, data_dir))[0])
    return quality.contract_audit(projected)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey_rows(read_responses(spark, data_dir)).where(cohort_condition(cb.WORKING))
    return quality.approx_quantiles(df, parse_number(F.col("wait_months")))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct(read_responses(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_responses(spark, data_dir)
    return tabulate.distinct_values(df)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_responses(spark, data_dir)
    return quality.cleaning_audit(responses, survey_rows(responses))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.kept_submissions(read_responses(spark, data_dir)).select("response_id", "student_id", "ts",
                                                                         "is_exempt")


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_rows(read_responses(spark, data_dir)).where(cohort_condition(cb.WORKING)).select("response_id")


def drop_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_responses(project.drop_pii(read_responses(spark, data_dir)))


def select_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    projected = distinct_responses(project.select_contract(read_responses(spark, data_dir))[0])
    return projected


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

LATEST_PER_KEY_SQL = f"WITH {sql.KEPT} SELECT response_id, student_id, ts, is_exempt FROM kept"

COHORT_FILTER_SQL = f"WITH {sql.KEPT} SELECT response_id FROM kept WHERE {sql.WORKING}"

CLEANING_AUDIT_SQL = f"""
WITH {sql.KEPT},
f AS (SELECT count(*) AS initial, count(*) FILTER (WHERE name IS NOT NULL) AS named,
             count(*) FILTER (WHERE name IS NOT NULL AND {sql.timestamp('submitted_at')} IS NULL) AS bad,
             count(*) FILTER (WHERE name IS NOT NULL AND student_id = '3200000000') AS ex FROM d),
k AS (SELECT count(*) AS kept_n,
             count(*) FILTER (WHERE department = 'Teknik Sipil dan Perencanaan'
                              AND program = 'Teknik Sipil') AS rep_candidates FROM kept),
r AS (SELECT count(*) AS rep FROM split
      WHERE department = 'Ilmu Kelautan dan Perikanan' AND program = 'Teknik Sipil')
SELECT stage, CAST(n AS BIGINT) AS n FROM (
  SELECT 'initial' AS stage, initial AS n FROM f UNION ALL SELECT 'after_name_filter', named FROM f
  UNION ALL SELECT 'bad_timestamp', bad FROM f UNION ALL SELECT 'exempt', ex FROM f
  UNION ALL SELECT 'after_dedup', kept_n FROM k UNION ALL SELECT 'repaired', rep FROM r
  UNION ALL SELECT 'final', kept_n FROM k UNION ALL SELECT 'removed', initial - kept_n FROM f, k)
"""

FLAG_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM responses),
m AS (SELECT claim_6m AS c, {sql.strip('claim_6m')} AS cs, {sql.number('wait_months')} AS x FROM d),
f AS (SELECT CASE WHEN (c = 'Ya' AND x <= 6) OR (c = 'Tidak' AND (x IS NULL OR x > 6)) THEN 1 ELSE 0 END AS flag,
             CASE WHEN (cs = 'Ya' AND x <= 6) OR (cs = 'Tidak' AND (x IS NULL OR x > 6)) THEN 1 ELSE 0 END AS relaxed
      FROM m)
SELECT CAST(count(*) FILTER (WHERE flag = 1) AS BIGINT) AS flag_1,
       CAST(count(*) FILTER (WHERE flag = 0) AS BIGINT) AS flag_0,
       CAST(count(*) FILTER (WHERE flag = 1 AND relaxed = 0) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE relaxed = 1) AS BIGINT) AS relaxed_1
FROM f
"""

ALLOWLIST_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
l AS (SELECT unnest(['Tidak', 'Tidak, tapi saya sedang menunggu hasil lamaran kerja',
                     'Ya, saya akan mulai bekerja dalam 2 minggu kedepan',
                     'Ya, tapi saya belum pasti akan bekerja dalam 2minggu kedepan']) AS v)
SELECT 'active_search_raw' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT active_search_raw) AS BIGINT) AS distinct_values,
       count(*) FILTER (WHERE active_search_raw IN (SELECT v FROM l)) * 100.0 / count(*) AS exact_share,
       count(*) FILTER (WHERE lower(active_search_raw) IN (SELECT lower(v) FROM l)) * 100.0 / count(*) AS ci_share
FROM d
"""

KEYWORD_HITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
k AS (SELECT unnest(['bumn', 'bank', 'pt', 'usaha', 'negeri', 'mandiri']) AS keyword)
SELECT keyword, CAST(count(d.response_id) AS BIGINT) AS rows,
       CAST(count(DISTINCT d.employer_raw) AS BIGINT) AS distinct_values
FROM k LEFT JOIN d ON strpos(lower(d.employer_raw), k.keyword) > 0
GROUP BY keyword
"""

OUTLIER_SCAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM responses),
m AS (SELECT response_id, wait_months, {sql.number('wait_months')} AS months FROM d)
SELECT response_id, wait_months, months, 'above_limit' AS reason FROM m WHERE months > 100
UNION ALL SELECT response_id, wait_months, months, 'sentinel' FROM m WHERE months = 24228
UNION ALL SELECT response_id, wait_months, months, 'sentinel_text' FROM m WHERE strpos(wait_months, '24228') > 0
"""

NUMERIC_SUMMARY_SQL = """
SELECT CAST(count(months) AS BIGINT) AS n, avg(months) AS mean, stddev_samp(months) AS sd, min(months) AS min,
       quantile_cont(months, 0.25) AS q1, quantile_cont(months, 0.5) AS median,
       quantile_cont(months, 0.75) AS q3, max(months) AS max
FROM durations
"""

DOMAIN_CHECK_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT {columns.CLASS_SQL} AS value FROM kept)
SELECT value, CAST(count(*) AS BIGINT) AS n,
       coalesce(value IN ('Perusahaan Swasta', 'lainnya', 'Wiraswasta/perusahaan sendiri', 'Instansi Pemerintah',
                          'BUMN/BUMD', 'Organisasi non-profit/Lembaga Swadaya Masyarakat',
                          'Institusi/Organisasi Multilateral'), false) AS ok
FROM c GROUP BY value
"""

CONTRACT_COLUMNS_SQL = (
    "response_id", "grad_year", "department", "program_raw", "status", "claim_6m", "wait_months", "income_band",
    "province", "city", "employer_raw", "owner_role", "workplace_level_raw", "further_funding", "funding_raw",
    "field_relevance", "level_fit", "acq_ethics", "acq_expertise", "acq_english", "acq_it", "acq_communication",
    "acq_teamwork", "acq_development", "req_ethics", "req_expertise", "req_english", "req_it",
    "req_communication", "req_teamwork", "req_development", "m_lecture", "m_demo", "m_research", "m_internship",
    "m_lab", "m_fieldwork", "m_discussion", "search_start", "search_channels", "n_applied", "n_replied",
    "n_interviews", "active_search_raw", "mismatch_reasons")
FORBIDDEN_COLUMNS_SQL = ("submitted_at", "email", "name", "student_id", "phone", "national_id", "tax_id",
                         "supervisor_name", "supervisor_contact")

CONTRACT_AUDIT_SQL = "WITH d AS (SELECT DISTINCT * FROM responses) " + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'required' AS role, true AS present, CAST(count({c}) AS BIGINT) AS non_null "
     f"FROM d" for c in CONTRACT_COLUMNS_SQL]
    + [f"SELECT '{c}', 'forbidden', false, CAST(NULL AS BIGINT)" for c in FORBIDDEN_COLUMNS_SQL])

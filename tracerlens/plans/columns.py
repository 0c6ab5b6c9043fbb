"""Per-response recodes as jobs: one row per distinct response with the derived columns.

Each job projects the few columns it needs (the Parquet scan reads only
those), collapses exact repeated export rows on ``response_id`` and applies
built-in column expressions, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import codebook as cb
from .. import functions as fx
from ..operators import dedup, project, rows
from ..operators import outcomes as outcome_ops
from ..operators.prepare import distinct_responses, survey_rows
from ..operators.scales import method_scores
from ..sources.tables import read_responses
from . import sql

METHOD_COLUMNS = tuple("m_" + stem for stem, _ in cb.METHODS)
COMPETENCY_COLUMNS = tuple(p + stem for p in ("acq_", "req_") for _, stem, _ in cb.COMPETENCIES)


def _distinct(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return distinct_responses(read_responses(spark, data_dir).select("response_id", *cols))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "submitted_at").select("response_id", fx.parse_timestamp("submitted_at").alias("ts"))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "wait_months").select("response_id", fx.parse_number("wait_months").alias("months"))


def split_program(spark: SparkSession, data_dir: str) -> DataFrame:
    diploma, program = fx.split_program("program_raw")
    return _distinct(spark, data_dir, "program_raw").select("response_id", diploma.alias("diploma"),
                                                            program.alias("program"))


def allowlist_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "active_search_raw", "funding_raw").select(
        "response_id",
        fx.allowlist_recode("active_search_raw", cb.ACTIVE_SEARCH_ANSWERS).alias("active_search"),
        fx.allowlist_recode("funding_raw", cb.FUNDING_ANSWERS).alias("funding"))


def classify_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "employer_raw").select(
        "response_id", fx.classify_employer("employer_raw").alias("employer_class"))


def strip_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "workplace_level_raw").select(
        "response_id", fx.strip_code_prefix("workplace_level_raw").alias("workplace_level"))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, *METHOD_COLUMNS).select(
        "response_id", *[fx.strip_digits(c).alias(c) for c in METHOD_COLUMNS])


def code_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct(spark, data_dir, *COMPETENCY_COLUMNS)
    return df.select("response_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), fx.code_to_label(c).alias("label")) for c in COMPETENCY_COLUMNS])))


def campus_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "program_raw").select("response_id", fx.campus_of("program_raw").alias("campus"))


def wait_band(spark: SparkSession, data_dir: str) -> DataFrame:
    months = fx.parse_number("wait_months")
    return _distinct(spark, data_dir, "wait_months").select(
        "response_id", months.alias("months"), fx.wait_band(months).alias("band"))


def relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "status").select(
        "response_id", fx.relabel("status", cb.STATUS_SHORT).alias("status_short"))


def band_to_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "income_band").select(
        "response_id", fx.band_to_amount("income_band").alias("amount"))


def normalize_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "province", "city").select(
        "response_id", fx.normalize_province("province").alias("province_norm"),
        fx.normalize_regency("city").alias("city_norm"))


def emphasis_score(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct(spark, data_dir, *METHOD_COLUMNS)
    scores = method_scores(df, keep=("response_id",))
    return scores.select("response_id", F.inline(F.array(*[
        F.struct(F.lit(stem).alias("method"), F.col("s_" + stem).alias("score")) for stem, _ in cb.METHODS])))


def score_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return emphasis_score(spark, data_dir).select(
        "response_id", "method", "score", fx.score_category("score").alias("category"),
        fx.dimension_category("score").alias("dimension_category"))


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels of the department wait table: share, mean wait and mean income."""
    df = survey_rows(read_responses(spark, data_dir))
    waits = outcome_ops.wait_by_department(df)
    income = outcome_ops.income_by_department(df).select("department", "mean_amount")
    joined = waits.join(income, "department", "left")
    return joined.select(
        "department", "is_total",
        F.when(F.col("rate").isNotNull(), fx.percent_label("rate", 2)).alias("rate_label"),
        F.when(F.col("mean").isNotNull(), fx.decimal_label("mean", 1)).alias("mean_label"),
        F.when(F.col("mean_amount").isNotNull(), fx.rupiah_millions_label("mean_amount")).alias("income_label"),
        "row_order")


def repair_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    df = rows.with_program_split(_distinct(spark, data_dir, "department", "program_raw"))
    return rows.repair_by_rule(df).select("response_id", "department", "repaired")


def consistency_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir, "claim_6m", "wait_months").select(
        "response_id", rows.consistency_flag().alias("flag"))


def drop_null_required(spark: SparkSession, data_dir: str, cols=("name",)) -> DataFrame:
    return dedup.drop_null_required(_distinct(spark, data_dir, *cols), cols).select("response_id")


def resolve_alias(spark: SparkSession, data_dir: str, candidates=None) -> DataFrame:
    cands = candidates or {"province": ["province", "province_raw"], "program": ["program", "program_raw"]}
    df = project.resolve_alias(read_responses(spark, data_dir), cands)
    return distinct_responses(df.select("response_id", *cands.keys()))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

DISTINCT = "d AS (SELECT DISTINCT * FROM responses)"

PARSE_NUMBER_SQL = f"WITH {DISTINCT} SELECT response_id, {sql.number('wait_months')} AS months FROM d"

PARSE_TIMESTAMP_SQL = f"WITH {DISTINCT} SELECT response_id, {sql.timestamp('submitted_at')} AS ts FROM d"

SPLIT_PROGRAM_SQL = f"""
WITH {DISTINCT}
SELECT response_id,
       CASE WHEN strpos(program_raw, ' - ') > 0 THEN substr(program_raw, 1, strpos(program_raw, ' - ') - 1)
            ELSE program_raw END AS diploma,
       CASE WHEN strpos(program_raw, ' - ') > 0 THEN substr(program_raw, strpos(program_raw, ' - ') + 3) END
            AS program
FROM d
"""

ALLOWLIST_RECODE_SQL = f"""
WITH {DISTINCT},
s AS (SELECT response_id, {sql.strip('active_search_raw')} AS a, {sql.strip('funding_raw')} AS f FROM d)
SELECT response_id,
       CASE WHEN a IN ('Tidak', 'Tidak, tapi saya sedang menunggu hasil lamaran kerja',
                       'Ya, saya akan mulai bekerja dalam 2 minggu kedepan',
                       'Ya, tapi saya belum pasti akan bekerja dalam 2minggu kedepan') THEN a ELSE 'Lainnya' END
            AS active_search,
       CASE WHEN f IN ('Biaya Sendiri/Keluarga', 'Beasiswa ADIK', 'Beasiswa BIDIKMISI', 'Beasiswa PPA',
                       'Beasiswa AFIRMASI', 'Beasiswa Perusahaan/Swasta') THEN f ELSE 'Lainnya' END AS funding
FROM s
"""

CLASS_SQL = "(" + f"""CASE
  WHEN regexp_matches(lower({sql.strip('employer_raw')}), 'pemerintah|badan gizi|dinas|kementerian') THEN 'Instansi Pemerintah'
  WHEN regexp_matches(lower({sql.strip('employer_raw')}), 'non-profit|lsm|yayasan') THEN 'Organisasi non-profit/Lembaga Swadaya Masyarakat'
  WHEN NOT regexp_matches(lower({sql.strip('employer_raw')}), 'wiraswasta|usaha')
       AND (regexp_matches(lower({sql.strip('employer_raw')}), 'bumn|bumd|pertamina|pln|bni|mandiri')
            OR (strpos(lower({sql.strip('employer_raw')}), 'bank') > 0 AND regexp_matches(lower({sql.strip('employer_raw')}), 'bri|btn'))) THEN 'BUMN/BUMD'
  WHEN strpos(lower({sql.strip('employer_raw')}), 'multilateral') > 0 THEN 'Institusi/Organisasi Multilateral'
  WHEN regexp_matches(lower({sql.strip('employer_raw')}), 'wiraswasta|wirausaha|usaha sendiri|jualan|warung|founder|kerja sendiri|mandiri|freelance|creator|online')
       THEN 'Wiraswasta/perusahaan sendiri'
  WHEN regexp_matches(lower({sql.strip('employer_raw')}), 'apotek|bank|bengkel|cv|ekspedisi|f&b|fnb|hiburan|hospitality|kilang|klinik|konsultan|kontraktor|lawyer|marketing|notaris|perusahaan|pramuniaga|pt|ritel|salon|skincare|smelter|swasta|tambang|tatto|teknisi|telekomunikasi|toko')
       THEN 'Perusahaan Swasta'
  WHEN strpos(lower({sql.strip('employer_raw')}), 'negeri') > 0 AND regexp_matches(lower({sql.strip('employer_raw')}), 'sekolah|universitas|guru|dosen|pendidikan')
       THEN 'Instansi Pemerintah'
  ELSE 'lainnya' END""" + ")"

CLASSIFY_EMPLOYER_SQL = f"WITH {DISTINCT} SELECT response_id, {CLASS_SQL} AS employer_class FROM d"

STRIP_CODE_PREFIX_SQL = f"""
WITH {DISTINCT}
SELECT response_id, regexp_replace(workplace_level_raw, '^\\d+{sql.WS}+', '') AS workplace_level FROM d
"""

CAMPUS_OF_SQL = f"""
WITH {DISTINCT}
SELECT response_id,
       CASE WHEN strpos(program_raw, 'Kapuas Hulu') > 0 THEN 'PDD Kapuas Hulu'
            WHEN strpos(program_raw, 'Sanggau') > 0 THEN 'PSDKU Sanggau'
            WHEN strpos(program_raw, 'Sukamara') > 0 THEN 'PSDKU Sukamara' ELSE 'Kampus Utama' END AS campus
FROM d
"""

WAIT_BAND_SQL = f"""
WITH {DISTINCT}, m AS (SELECT response_id, {sql.number('wait_months')} AS months FROM d)
SELECT response_id, months,
       CASE WHEN months IS NULL THEN 'Unknown' WHEN months < 3 THEN 'Kurang dari 3 Bulan'
            WHEN months <= 6 THEN '3 - 6 Bulan' WHEN months <= 12 THEN '6 - 12 Bulan'
            ELSE 'Lebih dari 12 Bulan' END AS band
FROM m
"""

RELABEL_SQL = f"""
WITH {DISTINCT}
SELECT response_id, CASE status
  WHEN 'Bekerja (Full time/Part time)' THEN 'Bekerja' WHEN 'Wiraswasta' THEN 'Wiraswasta'
  WHEN 'Tidak kerja tetapi sedang mencari kerja' THEN 'Sedang Mencari Kerja'
  WHEN 'Melanjutkan Pendidikan' THEN 'Studi Lanjut'
  WHEN 'Belum memungkinkan bekerja' THEN 'Belum Memungkinkan Bekerja'
  WHEN 'Tidak kerja tetapi tidak mencari kerja' THEN 'Tidak Mencari Kerja' ELSE status END AS status_short
FROM d
"""

BAND_TO_AMOUNT_SQL = f"""
WITH {DISTINCT}
SELECT response_id, CAST(CASE income_band WHEN '< Rp. 1.000.000' THEN 1000000
  WHEN 'Rp. 1.000.001 - Rp. 2.000.000' THEN 1500000 WHEN 'Rp. 2.000.001 - Rp. 3.000.000' THEN 2500000
  WHEN 'Rp. 3.000.001 - Rp. 4.000.000' THEN 3500000 WHEN 'Rp. 4.000.001 - Rp. 5.000.000' THEN 4500000
  WHEN 'Rp. 5.000.001 - Rp. 6.000.000' THEN 5500000 WHEN 'Rp. 6.000.001 - Rp. 7.000.000' THEN 6500000
  WHEN 'Rp. 7.000.001 - Rp. 8.000.000' THEN 7500000 WHEN '> Rp. 8.000.001' THEN 8000000 END AS BIGINT) AS amount
FROM d
"""

NORMALIZE_PLACE_SQL = f"""
WITH {DISTINCT}
SELECT response_id,
       CASE WHEN upper(province) = 'DI YOGYAKARTA' THEN 'DAERAH ISTIMEWA YOGYAKARTA' ELSE upper(province) END
            AS province_norm,
       {sql.strip("regexp_replace(city, '^(kabupaten|kab\\.|kab|kota)', '', 'i')")} AS city_norm
FROM d
"""

REPAIR_BY_RULE_SQL = f"""
WITH {DISTINCT},
s AS (SELECT response_id, department,
             CASE WHEN strpos(program_raw, ' - ') > 0 THEN substr(program_raw, strpos(program_raw, ' - ') + 3) END
             AS program FROM d)
SELECT response_id,
       CASE WHEN department = 'Ilmu Kelautan dan Perikanan' AND program = 'Teknik Sipil'
            THEN 'Teknik Sipil dan Perencanaan' ELSE department END AS department,
       coalesce(department = 'Ilmu Kelautan dan Perikanan' AND program = 'Teknik Sipil', false) AS repaired
FROM s
"""

CONSISTENCY_FLAG_SQL = f"""
WITH {DISTINCT}, m AS (SELECT response_id, claim_6m, {sql.number('wait_months')} AS months FROM d)
SELECT response_id,
       CASE WHEN (claim_6m = 'Ya' AND months <= 6) OR (claim_6m = 'Tidak' AND (months IS NULL OR months > 6))
            THEN 1 ELSE 0 END AS flag
FROM m
"""

DROP_NULL_REQUIRED_SQL = f"WITH {DISTINCT} SELECT response_id FROM d WHERE name IS NOT NULL"

RESOLVE_ALIAS_SQL = f"WITH {DISTINCT} SELECT response_id, province, program_raw AS program FROM d"

METHOD_STEMS_SQL = ("lecture", "demo", "research", "internship", "lab", "fieldwork", "discussion")
COMPETENCY_COLUMNS_SQL = ", ".join(f"{p}{s}" for p in ("acq_", "req_") for s in
                                   ("ethics", "expertise", "english", "it", "communication", "teamwork",
                                    "development"))

STRIP_DIGITS_SQL = f"WITH {DISTINCT} SELECT response_id, " + ", ".join(
    "nullif(" + sql.strip(f"regexp_replace(m_{s}, '\\d', '', 'g')") + f", '') AS m_{s}"
    for s in METHOD_STEMS_SQL) + " FROM d"

CODE_TO_LABEL_SQL = f"WITH {DISTINCT} " + " UNION ALL ".join(
    f"SELECT response_id, '{c}' AS \"column\", CASE TRY_CAST(trunc({sql.number(c)}) AS BIGINT) "
    "WHEN 1 THEN 'Tidak Menguasai' WHEN 2 THEN 'Kurang Menguasai' WHEN 3 THEN 'Menguasai' "
    f"WHEN 4 THEN 'Cukup Menguasai' WHEN 5 THEN 'Sangat Menguasai' ELSE {c} END AS label FROM d"
    for c in COMPETENCY_COLUMNS_SQL.split(", "))

DROP_PII_SQL = "SELECT DISTINCT * EXCLUDE (submitted_at, email, name, phone, national_id) FROM responses"

SELECT_CONTRACT_SQL = """
SELECT DISTINCT response_id, grad_year, department, program_raw, status, claim_6m, wait_months, income_band,
       province, city, employer_raw, owner_role, workplace_level_raw, further_funding, funding_raw,
       field_relevance, level_fit, acq_ethics, acq_expertise, acq_english, acq_it, acq_communication,
       acq_teamwork, acq_development, req_ethics, req_expertise, req_english, req_it, req_communication,
       req_teamwork, req_development, m_lecture, m_demo, m_research, m_internship, m_lab, m_fieldwork,
       m_discussion, search_start, search_channels, n_applied, n_replied, n_interviews, active_search_raw,
       mismatch_reasons
FROM responses
"""

# Text columns of the responses export.
RESPONSE_TEXT_COLUMNS = (
    "submitted_at", "email", "name", "student_id", "phone", "national_id", "grad_year", "department",
    "program_raw", "tax_id", "company_name", "supervisor_name", "supervisor_contact", "status", "claim_6m",
    "wait_text", "wait_months", "income_band", "province_raw", "province", "city_raw", "city", "employer_raw",
    "office_name", "owner_role", "workplace_level_raw", "further_funding", "further_institution",
    "further_program", "further_start", "funding_raw", "field_relevance", "level_fit", "acq_ethics",
    "acq_expertise", "acq_english", "acq_it", "acq_communication", "acq_teamwork", "acq_development",
    "req_ethics", "req_expertise", "req_english", "req_it", "req_communication", "req_teamwork",
    "req_development", "m_lecture", "m_demo", "m_research", "m_internship", "m_lab", "m_fieldwork",
    "m_discussion", "search_start", "search_channels", "n_applied_raw", "n_replied_raw", "n_interviews_raw",
    "n_applied", "n_replied", "n_interviews", "active_search_raw", "mismatch_reasons",
)

DISTINCT_VALUES_SQL = f"""
WITH {DISTINCT},
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM d" for c in RESPONSE_TEXT_COLUMNS)})
SELECT column_name, CAST(count(DISTINCT v) AS BIGINT) AS n_distinct, bool_or(v IS NULL) AS has_null
FROM u GROUP BY column_name
"""


def active_search_sql(x: str) -> str:
    s = sql.strip(x)
    return (f"CASE WHEN {s} IN ('Tidak', 'Tidak, tapi saya sedang menunggu hasil lamaran kerja', "
            "'Ya, saya akan mulai bekerja dalam 2 minggu kedepan', "
            f"'Ya, tapi saya belum pasti akan bekerja dalam 2minggu kedepan') THEN {s} ELSE 'Lainnya' END")


def funding_sql(x: str) -> str:
    s = sql.strip(x)
    return (f"CASE WHEN {s} IN ('Biaya Sendiri/Keluarga', 'Beasiswa ADIK', 'Beasiswa BIDIKMISI', 'Beasiswa PPA', "
            f"'Beasiswa AFIRMASI', 'Beasiswa Perusahaan/Swasta') THEN {s} ELSE 'Lainnya' END")

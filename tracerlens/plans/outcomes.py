"""Jobs over the prepared response rows: counts, crosstabs, waits, uptake, income and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import campus_of, classify_employer, allowlist_recode, band_position, strip
from ..operators import geo, outcomes, tabulate
from ..operators.prepare import grad_year_col, survey_rows
from ..sources.tables import read_responses, read_table
from . import columns as columns_sql
from . import sql


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept submissions of the folder's responses, with program split and department repaired."""
    return survey_rows(read_responses(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.group_count(prepared(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir)
    return tabulate.value_counts(df, {
        "status": F.col("status"),
        "active_search": allowlist_recode(F.col("active_search_raw"), cb.ACTIVE_SEARCH_ANSWERS),
        "funding": allowlist_recode(F.col("funding_raw"), cb.FUNDING_ANSWERS),
        "employer_class": classify_employer(F.col("employer_raw")),
    })


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.crosstab_margins(prepared(spark, data_dir), "department", strip(F.col("grad_year")))


def campus_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.crosstab_margins(prepared(spark, data_dir), campus_of(F.col("program_raw")), grad_year_col())


def department_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.crosstab_margins(prepared(spark, data_dir), "department", grad_year_col())


def program_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.crosstab_margins(prepared(spark, data_dir), "program", grad_year_col())


def status_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.crosstab_margins(prepared(spark, data_dir), "department", "status")


def status_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.status_by_wait(prepared(spark, data_dir))


def wait_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.wait_by_department(prepared(spark, data_dir))


def wait_by_department_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).withColumn("grad_year", grad_year_col()).where(F.col("grad_year").isNotNull())
    return outcomes.wait_by_department(df, by=["grad_year"])


def status_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.status_by_program(prepared(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).where(F.col("department").isNotNull() & F.col("status").isNotNull())
    counts = df.groupBy("department", "status").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return tabulate.share_of_total(counts, within=["department"])


def income_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.income_distribution(prepared(spark, data_dir))


def income_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.income_by_department(prepared(spark, data_dir))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.department_scorecard(prepared(spark, data_dir))


def sort_pinned_last(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).where(F.col("department").isNotNull())
    counts = df.groupBy("department").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    with_total = counts.select("department", F.lit(False).alias("is_total"), "n").unionByName(
        counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
            F.lit(tabulate.TOTAL_LABEL).alias("department"), F.lit(True).alias("is_total"), "n"))
    return tabulate.sort_pinned_last(with_total, "department")


def sort_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    df = prepared(spark, data_dir).where(F.col("income_band").isNotNull())
    bands = df.select("income_band").distinct()
    pos = band_position(F.col("income_band"))
    return bands.select("income_band", pos.alias("position"),
                        F.row_number().over(Window.orderBy(pos.asc_nulls_last(), F.asc("income_band")))
                        .cast("int").alias("row_order"))


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.top_k_values(prepared(spark, data_dir), "employer_raw", k=10)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabulate.sample_rows(prepared(spark, data_dir), n=5, seed=0)


def province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.province_distribution(prepared(spark, data_dir))


def regency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.regency_distribution(prepared(spark, data_dir))


def ranked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = geo.province_distribution(prepared(spark, data_dir)).where(~F.col("is_total"))
    return rows.select("province", "n", geo.density("n").alias("intensity"),
                       F.row_number().over(Window.orderBy(F.desc("n"), F.asc("province"))).cast("int")
                       .alias("row_order"))


def province_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = geo.province_counts(prepared(spark, data_dir))
    return geo.province_coverage(counts, read_table(spark, data_dir, "boundaries"))


def complete_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.complete_dimension(read_table(spark, data_dir, "boundaries"))


def regency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = geo.regency_counts(prepared(spark, data_dir))
    regions = geo.complete_dimension(read_table(spark, data_dir, "boundaries"))
    return geo.regency_coverage(counts, regions)


def geocode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    prov, reg = (t.where(~F.col("is_total")) for t in geo.distributions(prepared(spark, data_dir)))
    return geo.geocode_exact(prov, read_table(spark, data_dir, "province_gazetteer"), "province", "province").unionByName(
        geo.geocode_exact(reg, read_table(spark, data_dir, "regency_gazetteer"), "city", "regency"))


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = geo.regency_counts(prepared(spark, data_dir))
    return geo.geocode_fuzzy(counts, read_table(spark, data_dir, "regency_gazetteer"))


def marker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker tables of the counted places that the gazetteers list.

    The exact name match of ``geocode_exact`` is an inner join with the
    gazetteer coordinates, so the coordinates are joined to the marker rows
    directly; the counts are computed once for both levels.
    """
    prov, reg = (t.where(~F.col("is_total")) for t in geo.distributions(prepared(spark, data_dir)))
    coords = read_table(spark, data_dir, "province_gazetteer").select(
        F.lit("province").alias("level"), "name", "lat", "lon").unionByName(
        read_table(spark, data_dir, "regency_gazetteer").select(F.lit("regency").alias("level"), "name", "lat", "lon"))
    return geo.marker_metrics(prov, reg, coords)


def bubble_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.bubble_scale(geocode_fuzzy(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

WAIT_BY_DEPARTMENT_SQL = f"""
WITH {sql.KEPT},
r AS (SELECT department, {sql.number('wait_months')} AS m FROM kept
      WHERE status = 'Bekerja (Full time/Part time)' AND wait_months IS NOT NULL),
per AS (SELECT department, count(m) AS resp, count(*) FILTER (WHERE m <= 6) AS w6, sum(m) AS s
        FROM r GROUP BY department)
SELECT department, false AS is_total, CAST(resp AS BIGINT) AS respondents, CAST(w6 AS BIGINT) AS within_6,
       CASE WHEN resp > 0 THEN w6 / resp * 100.0 END AS rate,
       round_even(s / resp * 10, 0) / 10 AS mean,
       CAST(row_number() OVER (ORDER BY CASE WHEN resp > 0 THEN w6 / resp * 100.0 END DESC NULLS LAST,
                                        department) AS INTEGER) AS row_order
FROM per WHERE department IS NOT NULL
UNION ALL
SELECT NULL, true,
       CAST(coalesce(sum(resp) FILTER (WHERE department IS NOT NULL), 0) AS BIGINT),
       CAST(coalesce(sum(w6) FILTER (WHERE department IS NOT NULL), 0) AS BIGINT),
       CASE WHEN sum(resp) FILTER (WHERE department IS NOT NULL) > 0
            THEN sum(w6) FILTER (WHERE department IS NOT NULL)
                 / sum(resp) FILTER (WHERE department IS NOT NULL) * 100.0 END,
       round_even(sum(s) / sum(resp) * 10, 0) / 10,
       CAST(count(*) FILTER (WHERE department IS NOT NULL) + 1 AS INTEGER)
FROM per
"""

GROUP_COUNT_SQL = f"""
WITH {sql.KEPT}
SELECT department, diploma, program, CAST(count(*) AS BIGINT) AS n FROM kept
WHERE department IS NOT NULL AND diploma IS NOT NULL AND program IS NOT NULL
GROUP BY department, diploma, program
"""


def _crosstab_sql(row: str, col: str) -> str:
    return f"""
WITH {sql.KEPT},
b AS (SELECT {row} AS r, {col} AS c FROM kept),
cells AS (SELECT r, c, count(*) AS n FROM b WHERE r IS NOT NULL AND c IS NOT NULL GROUP BY r, c),
rws AS (SELECT r, sum(n) AS t FROM cells GROUP BY r),
cols AS (SELECT c, sum(n) AS t FROM cells GROUP BY c),
ord AS (SELECT r, t, row_number() OVER (ORDER BY t DESC, r) AS o FROM rws),
g AS (SELECT sum(t) AS gt, count(*) AS k FROM rws)
SELECT ord.r AS row_value, cols.c AS col_value, CAST(coalesce(cells.n, 0) AS BIGINT) AS n,
       false AS is_row_total, false AS is_col_total, CAST(NULL AS DOUBLE) AS share, CAST(o AS INTEGER) AS row_order
FROM ord CROSS JOIN cols LEFT JOIN cells ON cells.r = ord.r AND cells.c = cols.c
UNION ALL SELECT r, NULL, CAST(t AS BIGINT), false, true, t / gt * 100, CAST(o AS INTEGER) FROM ord, g
UNION ALL SELECT 'Total', c, CAST(t AS BIGINT), true, false, NULL, CAST(k + 1 AS INTEGER) FROM cols, g
UNION ALL SELECT 'Total', NULL, CAST(gt AS BIGINT), true, true, 100.0, CAST(k + 1 AS INTEGER) FROM g WHERE k > 0
"""


CAMPUS_SQL = ("CASE WHEN strpos(program_raw, 'Kapuas Hulu') > 0 THEN 'PDD Kapuas Hulu' "
              "WHEN strpos(program_raw, 'Sanggau') > 0 THEN 'PSDKU Sanggau' "
              "WHEN strpos(program_raw, 'Sukamara') > 0 THEN 'PSDKU Sukamara' ELSE 'Kampus Utama' END")
DEPARTMENT_BY_YEAR_SQL = _crosstab_sql("department", sql.year("grad_year"))
CROSSTAB_MARGINS_SQL = _crosstab_sql("department", sql.strip("grad_year"))
CAMPUS_BY_YEAR_SQL = _crosstab_sql(CAMPUS_SQL, sql.year("grad_year"))
PROGRAM_BY_YEAR_SQL = _crosstab_sql("program", sql.year("grad_year"))
STATUS_BY_DEPARTMENT_SQL = _crosstab_sql("department", "status")

STATUS_BY_WAIT_SQL = f"""
WITH {sql.KEPT},
r AS (SELECT status, {sql.number('wait_months')} AS m FROM kept WHERE wait_months IS NOT NULL AND status IS NOT NULL),
c AS (SELECT status,
             count(*) FILTER (WHERE m < 3) AS lt3, count(*) FILTER (WHERE m >= 3 AND m <= 6) AS b3_6,
             count(*) FILTER (WHERE m > 6 AND m <= 12) AS b6_12, count(*) FILTER (WHERE m > 12) AS gt12,
             count(*) FILTER (WHERE m IS NULL) AS unknown, count(*) AS total
      FROM r GROUP BY status)
SELECT status, false AS is_total, CAST(lt3 AS BIGINT) AS lt3, CAST(b3_6 AS BIGINT) AS b3_6,
       CAST(b6_12 AS BIGINT) AS b6_12, CAST(gt12 AS BIGINT) AS gt12, CAST(unknown AS BIGINT) AS unknown,
       CAST(total AS BIGINT) AS total, total / sum(total) OVER () * 100 AS share,
       CAST(row_number() OVER (ORDER BY total DESC, status) AS INTEGER) AS row_order
FROM c
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(lt3), 0) AS BIGINT), CAST(coalesce(sum(b3_6), 0) AS BIGINT),
       CAST(coalesce(sum(b6_12), 0) AS BIGINT), CAST(coalesce(sum(gt12), 0) AS BIGINT),
       CAST(coalesce(sum(unknown), 0) AS BIGINT), CAST(coalesce(sum(total), 0) AS BIGINT),
       CASE WHEN sum(total) > 0 THEN 100.0 ELSE 0.0 END, CAST(count(*) + 1 AS INTEGER)
FROM c
"""


def _distribution_sql(label: str, where: str, total_label: str) -> str:
    return f"""
WITH {sql.KEPT},
c AS (SELECT {label} AS v, count(*) AS n FROM kept WHERE {sql.WORKING} AND {where} GROUP BY {label})
SELECT v AS {label}, false AS is_total, CAST(n AS BIGINT) AS n, n / sum(n) OVER () * 100 AS share,
       CAST(row_number() OVER (ORDER BY n DESC, v) AS INTEGER) AS row_order
FROM c
UNION ALL
SELECT '{total_label}', true, CAST(coalesce(sum(n), 0) AS BIGINT),
       CASE WHEN coalesce(sum(n), 0) > 0 THEN 100.0 ELSE 0.0 END, CAST(count(*) + 1 AS INTEGER)
FROM c
"""


PROVINCE_DISTRIBUTION_SQL = _distribution_sql("province", "province IS NOT NULL", "TOTAL")
REGENCY_DISTRIBUTION_SQL = _distribution_sql(
    "city", "province = 'Kalimantan Barat' AND city IS NOT NULL", "Total Kalbar")

BANDS_SQL = ("['< Rp. 1.000.000', 'Rp. 1.000.001 - Rp. 2.000.000', 'Rp. 2.000.001 - Rp. 3.000.000', "
             "'Rp. 3.000.001 - Rp. 4.000.000', 'Rp. 4.000.001 - Rp. 5.000.000', 'Rp. 5.000.001 - Rp. 6.000.000', "
             "'Rp. 6.000.001 - Rp. 7.000.000', 'Rp. 7.000.001 - Rp. 8.000.000', '> Rp. 8.000.001']")

INCOME_DISTRIBUTION_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT income_band, count(*) AS n FROM kept WHERE {sql.WORKING} AND income_band IS NOT NULL
      GROUP BY income_band),
p AS (SELECT *, nullif(list_position({BANDS_SQL}, income_band), 0) AS pos FROM c)
SELECT income_band, false AS is_total, pos IS NOT NULL AS listed, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER () * 100 AS share,
       CAST(row_number() OVER (ORDER BY pos NULLS LAST, income_band) AS INTEGER) AS row_order
FROM p
UNION ALL
SELECT 'Total', true, false, CAST(coalesce(sum(n), 0) AS BIGINT),
       CASE WHEN coalesce(sum(n), 0) > 0 THEN 100.0 ELSE 0.0 END, CAST(count(*) + 1 AS INTEGER)
FROM c
"""

AMOUNT_SQL = """CASE income_band WHEN '< Rp. 1.000.000' THEN 1000000
  WHEN 'Rp. 1.000.001 - Rp. 2.000.000' THEN 1500000 WHEN 'Rp. 2.000.001 - Rp. 3.000.000' THEN 2500000
  WHEN 'Rp. 3.000.001 - Rp. 4.000.000' THEN 3500000 WHEN 'Rp. 4.000.001 - Rp. 5.000.000' THEN 4500000
  WHEN 'Rp. 5.000.001 - Rp. 6.000.000' THEN 5500000 WHEN 'Rp. 6.000.001 - Rp. 7.000.000' THEN 6500000
  WHEN 'Rp. 7.000.001 - Rp. 8.000.000' THEN 7500000 WHEN '> Rp. 8.000.001' THEN 8000000 END"""

INCOME_BY_DEPARTMENT_SQL = f"""
WITH {sql.KEPT},
a AS (SELECT department, {AMOUNT_SQL} AS amount FROM kept WHERE {sql.WORKING} AND department IS NOT NULL),
per AS (SELECT department, count(*) AS respondents, avg(amount) AS mean_amount FROM a
        WHERE amount IS NOT NULL GROUP BY department)
SELECT department, CAST(respondents AS BIGINT) AS respondents, mean_amount,
       'Rp' || printf('%.1f', mean_amount / 1000000) || ' juta' AS label,
       CAST(row_number() OVER (ORDER BY mean_amount DESC, department) AS INTEGER) AS row_order
FROM per
"""

SHARE_OF_TOTAL_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT department, status, count(*) AS n FROM kept
      WHERE department IS NOT NULL AND status IS NOT NULL GROUP BY department, status)
SELECT department, status, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY department) * 100 AS share FROM c
"""

SORT_PINNED_LAST_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT department, count(*) AS n FROM kept WHERE department IS NOT NULL GROUP BY department)
SELECT department, false AS is_total, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, department) AS INTEGER) AS row_order FROM c
UNION ALL SELECT 'Total', true, CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) + 1 AS INTEGER) FROM c
"""

TOP_K_VALUES_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT employer_raw AS value, count(*) AS n FROM kept WHERE employer_raw IS NOT NULL GROUP BY employer_raw)
SELECT value, CAST(n AS BIGINT) AS n, CAST(rk AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, value) AS rk FROM c) WHERE rk <= 10
"""

PROVINCE_COVERAGE_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT CASE WHEN upper(province) = 'DI YOGYAKARTA' THEN 'DAERAH ISTIMEWA YOGYAKARTA'
                  ELSE upper(province) END AS name, count(*) AS n
      FROM kept WHERE {sql.WORKING} AND province IS NOT NULL GROUP BY 1)
SELECT CAST(b.ordinal AS INTEGER) AS ordinal, b.name, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM boundaries b LEFT JOIN c ON c.name = b.name WHERE b.level = 'province'
"""

VALUE_COUNTS_SQL = f"""
WITH {sql.KEPT},
v AS (SELECT 'status' AS column_name, status AS value FROM kept
      UNION ALL SELECT 'active_search', {columns_sql.active_search_sql('active_search_raw')} FROM kept
      UNION ALL SELECT 'funding', {columns_sql.funding_sql('funding_raw')} FROM kept
      UNION ALL SELECT 'employer_class', {columns_sql.CLASS_SQL} FROM kept),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS row_order
FROM c
"""

SHORT_STATUS_SQL = """CASE status
  WHEN 'Bekerja (Full time/Part time)' THEN 'Bekerja' WHEN 'Wiraswasta' THEN 'Wiraswasta'
  WHEN 'Tidak kerja tetapi sedang mencari kerja' THEN 'Sedang Mencari Kerja'
  WHEN 'Melanjutkan Pendidikan' THEN 'Studi Lanjut'
  WHEN 'Belum memungkinkan bekerja' THEN 'Belum Memungkinkan Bekerja'
  WHEN 'Tidak kerja tetapi tidak mencari kerja' THEN 'Tidak Mencari Kerja' ELSE status END"""

STATUS_BY_PROGRAM_SQL = f"""
WITH {sql.KEPT},
r AS (SELECT department, program, {SHORT_STATUS_SQL} AS s FROM kept
      WHERE department IS NOT NULL AND program IS NOT NULL),
g AS (SELECT department, program,
             count(*) FILTER (WHERE s = 'Bekerja') AS bekerja, count(*) FILTER (WHERE s = 'Wiraswasta') AS wiraswasta,
             count(*) FILTER (WHERE s = 'Sedang Mencari Kerja') AS sedang_mencari_kerja,
             count(*) FILTER (WHERE s = 'Studi Lanjut') AS studi_lanjut,
             count(*) FILTER (WHERE s = 'Belum Memungkinkan Bekerja') AS belum_memungkinkan_bekerja,
             count(*) FILTER (WHERE s = 'Tidak Mencari Kerja') AS tidak_mencari_kerja,
             count(*) FILTER (WHERE s NOT IN ('Bekerja', 'Wiraswasta', 'Sedang Mencari Kerja', 'Studi Lanjut',
                                              'Belum Memungkinkan Bekerja', 'Tidak Mencari Kerja')) AS other,
             count(s) AS total
      FROM r GROUP BY GROUPING SETS ((department, program), (department)))
SELECT department, program, program IS NULL AS is_total,
       CAST(bekerja AS BIGINT) AS bekerja, CAST(wiraswasta AS BIGINT) AS wiraswasta,
       CAST(sedang_mencari_kerja AS BIGINT) AS sedang_mencari_kerja, CAST(studi_lanjut AS BIGINT) AS studi_lanjut,
       CAST(belum_memungkinkan_bekerja AS BIGINT) AS belum_memungkinkan_bekerja,
       CAST(tidak_mencari_kerja AS BIGINT) AS tidak_mencari_kerja, CAST(other AS BIGINT) AS other,
       CAST(total AS BIGINT) AS total,
       coalesce(total / max(CASE WHEN program IS NULL THEN total END) OVER (PARTITION BY department) * 100, 0.0)
           AS share,
       CAST(row_number() OVER (PARTITION BY department ORDER BY program IS NULL, program) AS INTEGER) AS row_order
FROM g
"""

WAIT_BY_DEPARTMENT_AND_YEAR_SQL = f"""
WITH {sql.KEPT},
y AS (SELECT DISTINCT {sql.year('grad_year')} AS grad_year FROM kept),
r AS (SELECT {sql.year('grad_year')} AS grad_year, department, {sql.number('wait_months')} AS m FROM kept
      WHERE status = 'Bekerja (Full time/Part time)' AND wait_months IS NOT NULL),
per AS (SELECT grad_year, department, count(m) AS resp, count(*) FILTER (WHERE m <= 6) AS w6, sum(m) AS s
        FROM r WHERE grad_year IS NOT NULL GROUP BY grad_year, department)
SELECT grad_year, department, false AS is_total, CAST(resp AS BIGINT) AS respondents,
       CAST(w6 AS BIGINT) AS within_6, CASE WHEN resp > 0 THEN w6 / resp * 100.0 END AS rate,
       round_even(s / resp * 10, 0) / 10 AS mean,
       CAST(row_number() OVER (PARTITION BY grad_year
                               ORDER BY CASE WHEN resp > 0 THEN w6 / resp * 100.0 END DESC NULLS LAST, department)
            AS INTEGER) AS row_order
FROM per WHERE department IS NOT NULL
UNION ALL
SELECT grad_year, NULL, true,
       CAST(coalesce(sum(resp) FILTER (WHERE department IS NOT NULL), 0) AS BIGINT),
       CAST(coalesce(sum(w6) FILTER (WHERE department IS NOT NULL), 0) AS BIGINT),
       CASE WHEN sum(resp) FILTER (WHERE department IS NOT NULL) > 0
            THEN sum(w6) FILTER (WHERE department IS NOT NULL)
                 / sum(resp) FILTER (WHERE department IS NOT NULL) * 100.0 END,
       round_even(sum(s) / sum(resp) * 10, 0) / 10,
       CAST(count(*) FILTER (WHERE department IS NOT NULL) + 1 AS INTEGER)
FROM y LEFT JOIN per USING (grad_year) WHERE grad_year IS NOT NULL GROUP BY grad_year
"""

SORT_ORDINAL_SQL = f"""
WITH {sql.KEPT},
b AS (SELECT DISTINCT income_band FROM kept WHERE income_band IS NOT NULL),
p AS (SELECT income_band, nullif(list_position({BANDS_SQL}, income_band), 0) AS pos FROM b)
SELECT income_band, CAST(pos AS INTEGER) AS position,
       CAST(row_number() OVER (ORDER BY pos NULLS LAST, income_band) AS INTEGER) AS row_order
FROM p
"""

REGIONS_SQL = """
r AS (SELECT * FROM boundaries WHERE level = 'regency'),
f AS (SELECT name, arg_min(ordinal, ordinal) AS o, arg_min(geometry, ordinal) AS g FROM r GROUP BY name),
regions AS (SELECT CAST(o AS INTEGER) AS ordinal, name, g AS geometry, false AS added FROM f
            UNION ALL SELECT NULL, 'Pontianak', NULL, true WHERE NOT EXISTS (SELECT 1 FROM f WHERE name = 'Pontianak'))
"""

COMPLETE_DIMENSION_SQL = f"WITH {REGIONS_SQL} SELECT * FROM regions"

CITY_NORM_SQL = sql.strip("regexp_replace(city, '^(kabupaten|kab\\.|kab|kota)', '', 'i')")

REGENCY_COVERAGE_SQL = f"""
WITH {sql.KEPT}, {REGIONS_SQL},
c AS (SELECT {CITY_NORM_SQL} AS name, count(*) AS n FROM kept
      WHERE {sql.WORKING} AND province = 'Kalimantan Barat' AND city IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce(sum(n), 0) AS t FROM c),
j AS (SELECT regions.name, coalesce(c.n, 0) AS n, t.t FROM regions LEFT JOIN c ON c.name = regions.name, t),
s AS (SELECT name, n, CASE WHEN t <> 0 THEN n / t * 100 ELSE 0.0 END AS share FROM j)
SELECT name, CAST(n AS BIGINT) AS n, share, printf('%.1f', share) || '%' AS label, name = 'Pontianak' AS is_capital,
       CAST(row_number() OVER (ORDER BY name = 'Pontianak', n DESC, name) AS INTEGER) AS row_order
FROM s
"""

GEOCODE_EXACT_SQL = f"""
WITH {sql.KEPT},
p AS (SELECT province AS name, count(*) AS n FROM kept WHERE {sql.WORKING} AND province IS NOT NULL GROUP BY 1),
c AS (SELECT city AS name, count(*) AS n FROM kept
      WHERE {sql.WORKING} AND province = 'Kalimantan Barat' AND city IS NOT NULL GROUP BY 1)
SELECT 'province' AS level, p.name, CAST(p.n AS BIGINT) AS n, g.lat, g.lon
FROM p JOIN province_gazetteer g ON g.name = p.name
UNION ALL
SELECT 'regency', c.name, CAST(c.n AS BIGINT), g.lat, g.lon FROM c JOIN regency_gazetteer g ON g.name = c.name
"""

GEOCODE_FUZZY_SQL = f"""
WITH {sql.KEPT},
c AS (SELECT {CITY_NORM_SQL} AS name, count(*) AS n FROM kept
      WHERE {sql.WORKING} AND province = 'Kalimantan Barat' AND city IS NOT NULL GROUP BY 1),
m AS (SELECT c.name, c.n, g.name AS place, g.lat, g.lon, c.name = g.name AS exact, g.ordinal
      FROM c JOIN regency_gazetteer g
        ON c.name = g.name OR strpos(lower(c.name), lower(g.name)) > 0 OR strpos(lower(g.name), lower(c.name)) > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY NOT exact, ordinal) AS rk FROM m)
SELECT name, CAST(n AS BIGINT) AS n, place, lat, lon, exact FROM b WHERE rk = 1
"""

DEPARTMENT_SCORECARD_SQL = f"""
WITH {sql.KEPT},
b AS (SELECT department, status,
             CASE WHEN status = 'Bekerja (Full time/Part time)' AND wait_months IS NOT NULL
                  THEN {sql.number('wait_months')} END AS m,
             CASE WHEN {sql.WORKING} THEN {AMOUNT_SQL} END AS amt
      FROM kept WHERE department IS NOT NULL),
g AS (SELECT department, count(*) AS volume, count(*) FILTER (WHERE status = 'Wiraswasta') AS se,
             count(m) AS resp, count(*) FILTER (WHERE m <= 6) AS w6, sum(m) AS ms, avg(amt) AS mean_income
      FROM b GROUP BY department),
s AS (SELECT department, CAST(volume AS BIGINT) AS volume, CASE WHEN resp > 0 THEN w6 / resp * 100.0 END AS rate6,
             round_even(ms / resp * 10, 0) / 10 AS mean_wait, mean_income, se / volume * 100.0 AS self_employed_share
      FROM g)
SELECT *, CAST(rank() OVER (ORDER BY volume DESC NULLS LAST) AS INTEGER) AS rank_volume,
       CAST(rank() OVER (ORDER BY rate6 DESC NULLS LAST) AS INTEGER) AS rank_rate6,
       CAST(rank() OVER (ORDER BY mean_wait ASC NULLS LAST) AS INTEGER) AS rank_wait,
       CAST(rank() OVER (ORDER BY mean_income DESC NULLS LAST) AS INTEGER) AS rank_income,
       CAST(rank() OVER (ORDER BY self_employed_share DESC NULLS LAST) AS INTEGER) AS rank_self_employed
FROM s
"""

RANKED_SERIES_SQL = f"""
WITH p AS (SELECT * FROM ({PROVINCE_DISTRIBUTION_SQL}) x WHERE NOT is_total)
SELECT province, n,
       CASE WHEN max(n) OVER () = min(n) OVER () THEN 1.0
            ELSE (n - min(n) OVER ()) / (max(n) OVER () - min(n) OVER ()) END AS intensity,
       CAST(row_number() OVER (ORDER BY n DESC, province) AS INTEGER) AS row_order
FROM p
"""

BUBBLE_SCALE_SQL = f"""
WITH f AS ({GEOCODE_FUZZY_SQL})
SELECT name, n,
       CASE WHEN max(n) OVER () = min(n) OVER () THEN 300.0
            ELSE 50 + (n - min(n) OVER ()) / (max(n) OVER () - min(n) OVER ()) * 950 END AS size
FROM f
"""


def _colour_sql(t: str) -> str:
    """'#rrggbb' on the ramp from (135, 206, 235) to (0, 0, 139) at position ``t`` in [0, 1]."""
    chans = [f"lpad(lower(hex(CAST(round_even({a} + ({b} - {a}) * {t}, 0) AS INTEGER))), 2, '0')"
             for a, b in ((135, 0), (206, 0), (235, 139))]
    return "'#' || " + " || ".join(chans)


MARKER_METRICS_SQL = f"""
WITH p AS (SELECT 'province' AS level, province AS name, n FROM ({PROVINCE_DISTRIBUTION_SQL}) x WHERE NOT is_total),
r AS (SELECT 'regency' AS level, city AS name, n FROM ({REGENCY_DISTRIBUTION_SQL}) x WHERE NOT is_total),
a AS (SELECT * FROM p UNION ALL SELECT * FROM r),
d AS (SELECT *, CASE WHEN max(n) OVER w = min(n) OVER w THEN 1.0
                     ELSE (n - min(n) OVER w) / (max(n) OVER w - min(n) OVER w) END AS density
      FROM a WINDOW w AS (PARTITION BY level)),
m AS (SELECT *, least(floor(density * 256), 255) / 255 AS t FROM d),
g AS ({GEOCODE_EXACT_SQL})
SELECT m.level, m.name, m.n, m.density,
       CASE WHEN m.level = 'province' THEN 5 + m.n / 5 ELSE 5 + m.n / 3 END AS radius,
       CASE WHEN m.level = 'province' THEN m.n > 10 ELSE m.n > 5 END AS labelled,
       {_colour_sql('m.t')} AS colour, g.lat, g.lon
FROM m JOIN g ON g.level = m.level AND g.name = m.name
"""

"""Jobs for the competency-gap and teaching-method reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scales
from ..operators.prepare import survey_rows
from ..sources.tables import read_responses
from . import sql


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_rows(read_responses(spark, data_dir))


def pair_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.pair_battery(_prepared(spark, data_dir))


def competency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = scales.pair_battery(_prepared(spark, data_dir))
    return scales.competency_scores(pairs).drop("item_no")


def gap_by_department(spark: SparkSession, data_dir: str, scoring: str = "listed") -> DataFrame:
    return scales.gap_by(_prepared(spark, data_dir), "department", scoring=scoring)


def gap_by_department_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_by_department(spark, data_dir, scoring="corrected")


def gap_by_program(spark: SparkSession, data_dir: str, scoring: str = "listed") -> DataFrame:
    return scales.gap_by(_prepared(spark, data_dir), "program", scoring=scoring)


def ipa_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.ipa_quadrants(gap_by_department(spark, data_dir))


def gap_drilldown(spark: SparkSession, data_dir: str, departments=None) -> DataFrame:
    """Each chosen department that has gap rows, its programs (any status) and their gap rows."""
    return scales.gap_drilldown(_prepared(spark, data_dir), departments)


def method_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.method_means(_prepared(spark, data_dir))


def method_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.method_by_department(_prepared(spark, data_dir))


def dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.dimension_scores(method_means(spark, data_dir))


def heatmap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return scales.heatmap_order(method_by_department(spark, data_dir))


def radar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _prepared(spark, data_dir)
    return scales.radar_series(scales.gap_by(df, "program"), scales.method_means(df))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

def _text_score(x: str) -> str:
    s = sql.strip(x)
    labels = [("sangat menguasai", 5), ("cukup menguasai", 4), ("menguasai", 3), ("kurang menguasai", 2),
              ("tidak menguasai", 1), ("sangat tinggi", 5), ("tinggi", 4), ("cukup", 3), ("rendah", 2),
              ("sangat rendah", 1), ("sangat besar", 5), ("besar", 4), ("sedang", 3), ("kecil", 2),
              ("sangat kecil", 1), ("sangat baik", 5), ("baik", 4)]
    whens = " ".join(f"WHEN strpos(lower({s}), '{lab}') > 0 THEN {v}.0" for lab, v in labels)
    return f"(CASE WHEN regexp_matches({s}, '^\\d') THEN CAST(substr({s}, 1, 1) AS DOUBLE) {whens} END)"


def _gap_sql(key: str) -> str:
    items = [("Etika Profesional", "ethics"), ("Keahlian Bidang Ilmu", "expertise"), ("Bahasa Inggris", "english"),
             ("Teknologi Informasi", "it"), ("Komunikasi Efektif", "communication"), ("Kerja Sama Tim", "teamwork"),
             ("Pengembangan Diri", "development")]
    long = " UNION ALL ".join(
        f"SELECT {key} AS k, {i} AS item_no, '{lab}' AS item, acq_{stem} AS a, req_{stem} AS r FROM w"
        for i, (lab, stem) in enumerate(items, 1))
    return f"""
WITH {sql.KEPT},
w AS (SELECT * FROM kept WHERE {sql.WORKING} AND {key} IS NOT NULL),
l AS ({long}),
s AS (SELECT k, item_no, item, {sql.number('a')} AS a_num, {_text_score('a')} AS a_txt,
             {sql.number('r')} AS r_num, {_text_score('r')} AS r_txt FROM l),
g AS (SELECT k, item_no, item,
             CASE WHEN count(a_num) > 0 THEN avg(a_num) ELSE avg(a_txt) END AS ma,
             CASE WHEN count(r_num) > 0 THEN avg(r_num) ELSE avg(r_txt) END AS mr
      FROM s GROUP BY k, item_no, item)
SELECT k AS {key}, CAST(item_no AS INTEGER) AS item_no, item,
       round_even(ma * 100, 0) / 100 AS acquired, round_even(mr * 100, 0) / 100 AS required,
       round_even((mr - ma) * 100, 0) / 100 AS gap
FROM g WHERE ma IS NOT NULL AND mr IS NOT NULL
"""


GAP_BY_DEPARTMENT_SQL = _gap_sql("department")
GAP_BY_PROGRAM_SQL = _gap_sql("program")

METHODS_SQL = [("lecture", "Perkuliahan"), ("demo", "Demonstrasi"), ("research", "Riset / Proyek"),
               ("internship", "Magang"), ("lab", "Praktikum"), ("fieldwork", "Kerja Lapangan"),
               ("discussion", "Diskusi")]


def _emphasis(x: str) -> str:
    t = sql.strip(f"regexp_replace({x}, '\\d', '', 'g')")
    labels = [("Sangat Besar", 5), ("Besar", 4), ("Cukup Besar", 3), ("Kurang Besar", 2), ("Tidak Sama Sekali", 1)]
    exact = " ".join(f"WHEN {t} = '{lab}' THEN {v}.0" for lab, v in labels)
    contained = " ".join(f"WHEN strpos(lower({t}), '{lab.lower()}') > 0 THEN {v}.0" for lab, v in labels)
    return f"(CASE {exact} {contained} WHEN regexp_matches({t}, '^\\d') THEN CAST(substr({t}, 1, 1) AS DOUBLE) END)"


_METHOD_LONG = " UNION ALL ".join(
    f"SELECT department, '{label}' AS method, {_emphasis('m_' + stem)} AS score FROM kept"
    for stem, label in METHODS_SQL)

METHOD_MEANS_SQL = f"""
WITH {sql.KEPT},
l AS ({_METHOD_LONG}),
m AS (SELECT method, avg(score) AS mean FROM l GROUP BY method),
n AS (SELECT count(*) AS respondents FROM kept)
SELECT method, mean,
       CASE WHEN mean IS NULL THEN NULL WHEN mean >= 4.5 THEN 'Sangat Besar' WHEN mean >= 3.5 THEN 'Besar'
            WHEN mean >= 2.5 THEN 'Cukup' WHEN mean >= 1.5 THEN 'Kurang' ELSE 'Sangat Kurang' END AS category,
       CAST(respondents AS BIGINT) AS respondents,
       CAST(row_number() OVER (ORDER BY mean NULLS LAST, method) AS INTEGER) AS row_order
FROM m, n
"""

METHOD_BY_DEPARTMENT_SQL = f"""
WITH {sql.KEPT},
l AS ({_METHOD_LONG})
SELECT department, method, avg(score) AS mean FROM l WHERE department IS NOT NULL GROUP BY department, method
"""

IPA_QUADRANTS_SQL = f"""
WITH g AS (SELECT *, CAST(round(acquired * 100) AS BIGINT) AS a100, CAST(round(required * 100) AS BIGINT) AS r100
           FROM ({GAP_BY_DEPARTMENT_SQL}) x),
h AS (SELECT *, a100 * count(*) OVER w >= sum(a100) OVER w AS ha, r100 * count(*) OVER w >= sum(r100) OVER w AS hr
      FROM g WINDOW w AS (PARTITION BY department))
SELECT department, item_no, item, acquired, required,
       CASE WHEN hr AND NOT ha THEN 'A' WHEN hr AND ha THEN 'B' WHEN NOT hr AND NOT ha THEN 'C' ELSE 'D' END
           AS quadrant
FROM h
"""

DIMENSION_SCORES_SQL = f"""
WITH m AS (SELECT method, mean FROM ({METHOD_MEANS_SQL}) x),
map AS (SELECT * FROM (VALUES ('Dimensi Praktik (Vocational Core)', 'Kerja Lapangan'),
                              ('Dimensi Praktik (Vocational Core)', 'Magang'),
                              ('Dimensi Praktik (Vocational Core)', 'Praktikum'),
                              ('Dimensi Teori & Akademik', 'Perkuliahan'),
                              ('Dimensi Teori & Akademik', 'Diskusi'),
                              ('Dimensi Riset', 'Riset / Proyek')) t(dimension, method)),
j AS (SELECT map.dimension, map.method, m.mean FROM map LEFT JOIN m ON m.method = map.method)
SELECT dimension, avg(mean) AS score,
       string_agg(method, ', ' ORDER BY mean IS NULL, mean, method) AS components,
       CASE WHEN avg(mean) IS NULL THEN NULL WHEN avg(mean) >= 4.0 THEN 'Dominan Utama'
            WHEN avg(mean) >= 3.7 THEN 'Pendukung Kuat' ELSE 'Area Pengembangan' END AS category
FROM j GROUP BY dimension
"""

EMPHASIS_SCORE_SQL = "WITH d AS (SELECT DISTINCT * FROM responses) " + " UNION ALL ".join(
    f"SELECT response_id, '{stem}' AS method, {_emphasis('m_' + stem)} AS score FROM d"
    for stem, _ in METHODS_SQL)

ITEMS_SQL = [("Etika Profesional", "ethics"), ("Keahlian Bidang Ilmu", "expertise"), ("Bahasa Inggris", "english"),
             ("Teknologi Informasi", "it"), ("Komunikasi Efektif", "communication"), ("Kerja Sama Tim", "teamwork"),
             ("Pengembangan Diri", "development")]

PAIR_BATTERY_SQL = f"WITH {sql.KEPT} " + " UNION ALL ".join(
    f"SELECT response_id, CAST({i} AS INTEGER) AS item_no, '{lab}' AS item, acq_{stem} AS acquired, "
    f"req_{stem} AS required FROM kept"
    for i, (lab, stem) in enumerate(ITEMS_SQL, 1))

COMPETENCY_SCORE_SQL = f"""
WITH p AS ({PAIR_BATTERY_SQL}),
l AS (SELECT response_id, item, 'acquired' AS side, acquired AS t FROM p
      UNION ALL SELECT response_id, item, 'required', required FROM p)
SELECT response_id, item, side, {sql.number('t')} AS num, {_text_score('t')} AS text_score FROM l
"""

SCORE_CATEGORY_SQL = f"""
SELECT response_id, method, score,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 4.5 THEN 'Sangat Besar' WHEN score >= 3.5 THEN 'Besar'
            WHEN score >= 2.5 THEN 'Cukup' WHEN score >= 1.5 THEN 'Kurang' ELSE 'Sangat Kurang' END AS category,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 4.0 THEN 'Dominan Utama' WHEN score >= 3.7 THEN 'Pendukung Kuat'
            ELSE 'Area Pengembangan' END AS dimension_category
FROM ({EMPHASIS_SCORE_SQL}) e
"""

HEATMAP_ORDER_SQL = f"""
WITH c AS ({METHOD_BY_DEPARTMENT_SQL}),
d AS (SELECT department, row_number() OVER (ORDER BY round(avg(mean), 9) DESC NULLS LAST, department) AS r
      FROM c GROUP BY department),
m AS (SELECT method, row_number() OVER (ORDER BY round(avg(mean), 9) DESC NULLS LAST, method) AS r
      FROM c GROUP BY method)
SELECT c.department, c.method, c.mean, CAST(d.r AS INTEGER) AS dept_rank, CAST(m.r AS INTEGER) AS method_rank,
       coalesce(c.mean > 3.5, false) AS high, min(c.mean) OVER () AS min_all, max(c.mean) OVER () AS max_all
FROM c JOIN d ON d.department = c.department JOIN m ON m.method = c.method
"""

GAP_DRILLDOWN_SQL = f"""
WITH {sql.KEPT},
dg AS (SELECT DISTINCT department FROM ({GAP_BY_DEPARTMENT_SQL}) x),
pg AS ({GAP_BY_PROGRAM_SQL}),
dp AS (SELECT DISTINCT department, program FROM kept WHERE department IS NOT NULL AND program IS NOT NULL)
SELECT dp.department, dp.program, pg.item_no, pg.item, pg.acquired, pg.required, pg.gap
FROM dp JOIN dg ON dg.department = dp.department JOIN pg ON pg.program = dp.program
"""

RADAR_SERIES_SQL = f"""
WITH g AS ({GAP_BY_PROGRAM_SQL}),
mm AS ({METHOD_MEANS_SQL}),
pts AS (SELECT program AS series, 'acquired' AS measure, item_no AS o, item, acquired AS value FROM g
        UNION ALL SELECT program, 'required', item_no, item, required FROM g
        UNION ALL SELECT 'methods', 'mean', row_order, method, mean FROM mm),
n AS (SELECT *, row_number() OVER (PARTITION BY series, measure ORDER BY o) - 1 AS i,
             count(*) OVER (PARTITION BY series, measure) AS k FROM pts)
SELECT series, measure, CAST(i AS INTEGER) AS point_no, item, value, 2 * pi() * i / k AS angle FROM n
UNION ALL
SELECT series, measure, CAST(k AS INTEGER), item, value, 0.0 FROM n WHERE i = 0
"""

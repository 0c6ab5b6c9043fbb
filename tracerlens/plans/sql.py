"""Shared pieces of the reference SQL used to test the jobs against DuckDB.

Each job's reference SQL states its result independently of the Spark code,
over views named after the tables (``responses``, ``durations``, ...). These
helpers spell out the common steps (white-space stripping, number and time
parsing, and the kept rows every report starts from) once.
"""

from __future__ import annotations

# White space that stripping removes: ASCII white space and the Unicode space characters.
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"
US_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d:[0-5]\d$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '{PLAIN_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def timestamp(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '{US_TIME}') THEN try_strptime({s}, '%m/%d/%Y %H:%M:%S') "
            f"WHEN regexp_matches({s}, '{ISO_TIME}') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END)")


def year(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^\\d{{4}}$') THEN {s} END)"


# Distinct responses, then the kept rows: named rows, latest per student number
# (exempt numbers keep every row), program split and department repaired.
KEPT = f"""
d AS (SELECT DISTINCT * FROM responses),
named AS (SELECT *, {timestamp('submitted_at')} AS ts,
                 coalesce(student_id IN ('3200000000'), false) AS is_exempt
          FROM d WHERE name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (
             PARTITION BY student_id, CASE WHEN is_exempt THEN response_id END
             ORDER BY ts DESC NULLS LAST, response_id) AS rn
           FROM named),
split AS (SELECT * EXCLUDE (rn),
                 CASE WHEN strpos(program_raw, ' - ') > 0
                      THEN substr(program_raw, 1, strpos(program_raw, ' - ') - 1) ELSE program_raw END AS diploma,
                 CASE WHEN strpos(program_raw, ' - ') > 0
                      THEN substr(program_raw, strpos(program_raw, ' - ') + 3) END AS program
          FROM ranked WHERE rn = 1),
kept AS (SELECT * REPLACE (CASE WHEN department = 'Ilmu Kelautan dan Perikanan' AND program = 'Teknik Sipil'
                                THEN 'Teknik Sipil dan Perencanaan' ELSE department END AS department)
         FROM split)
"""

WORKING = "status IN ('Bekerja (Full time/Part time)', 'Wiraswasta')"

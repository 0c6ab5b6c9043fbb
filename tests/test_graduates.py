"""Linked submissions, response rates, job match and place names on small made-up answers."""

from datetime import datetime as dt

import pytest

from helpers import rows_of
from tracerlens import codebook as cb
from tracerlens.functions import known_place, typed_count
from tracerlens.operators import graduates

SUBMISSIONS = "response_id long, ts timestamp_ntz, student_id string, national_id string, phone string"


def linked(spark, rows):
    return rows_of(graduates.link_graduates(spark.createDataFrame(rows, SUBMISSIONS)))


def test_a_chain_of_shared_identifiers_is_one_graduate(spark):
    day = lambda d: dt(2024, 1, d)
    rows = [(5, day(3), "s1", None, None), (2, day(3), "s1 ", "n1", ""), (9, None, "3200000000", "n1\t", "p1"),
            (7, day(1), "3200000000", "", "p1"), (1, None, "3200000000", None, ""), (3, None, None, "s1", "3200000000"),
            (4, None, None, None, "3200000000")]
    expected = [(1, 1, 1, True), (2, 2, 4, True), (3, 3, 2, True), (4, 3, 2, False), (5, 2, 4, False), (7, 2, 4, False), (9, 2, 4, False)]
    assert linked(spark, rows) == expected
    assert linked(spark, rows[::-1]) == expected


def test_a_phone_shared_by_very_many_rows_is_one_graduate(spark):
    rows = [(i, None, str(i), None, "p") for i in range(500)]
    assert linked(spark, rows) == sorted(((i, 0, 500, i == 0) for i in range(500)), key=lambda r: str(r[0]))


def test_no_submissions(spark):
    assert linked(spark, []) == []


def test_six_calendar_months_end_on_the_last_day_of_a_short_month(spark):
    placed = [(dt(2023, 8, 31, 9), dt(2024, 2, 29, 9)), (dt(2023, 8, 31, 9), dt(2024, 2, 29, 9, 0, 1)), (dt(2023, 1, 1), None), (None, dt(2023, 1, 1))]
    answers = [(" 2023 ", cb.EMPLOYED, "6"), ("2023", cb.EMPLOYED, "nan"), ("2022", "x", "1"), ("22", cb.EMPLOYED, "1")]
    got = graduates.survey_vs_register(spark.createDataFrame(answers, "grad_year string, status string, wait_months string"),
                                       spark.createDataFrame(placed, "graduated_at timestamp_ntz, started_at timestamp_ntz"))
    assert rows_of(got) == [(2022, 0, 1, None, None, None, None), (2023, 3, 2, pytest.approx(200 / 3), 100.0, 50.0, 50.0)]


def test_main_reason_counts_once_per_graduate(spark):
    row = lambda field, reasons, program="P": ("D", program, cb.EMPLOYED, field, None, reasons)
    rows = [row("Erat", "c"), row("Kurang Erat", "b, b, b"), row("Kurang Erat", f"a, {cb.NO_MISMATCH}"), row("Tidak Sama Sekali", cb.NO_MISMATCH),
            row(None, "c", "Q"), row("Erat", "c", None)]
    got = graduates.job_match(spark.createDataFrame(rows, "department string, program string, status string, field_relevance string, "
                                                          "level_fit string, mismatch_reasons string"))
    assert rows_of(got) == [("D", "P", 4, 25.0, None, 3, "a"), ("D", "Q", 1, None, None, 0, None)]


def test_typed_places_and_counts(spark):
    names = ["Kalimantan Barat", "Jambi", "Riau", "Sulawesi Utara", "Sulawesi Utaro"]
    cases = {"kalimantan bart": "Kalimantan Barat", " KALIMANTAN   barat\t": "Kalimantan Barat", "Kalbar": "Kalimantan Barat", "Kalimantan": None,
             "jambu": "Jambi", "riao": None, "sulawesi utar": None, "sulawesi utara": "Sulawesi Utara", "": None, None: None, "x" * 5000: None}
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.place for r in df.select("c", known_place("c", names, cb.PROVINCE_SHORT_FORMS).alias("place")).collect()} == cases
    assert df.select(known_place("c", []).alias("place")).distinct().collect() == [(None,)]
    counts = {"lebih dari 10": 10, " Belum\t": 0, "tidak ada 3": 3, "?": None, None: None, "9" * 18: 10**18 - 1, "9" * 19: None}
    df = spark.createDataFrame([(c,) for c in counts], "c string")
    assert {r.c: r.n for r in df.select("c", typed_count("c").alias("n")).collect()} == counts

"""Column expressions on hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from tracerlens import functions as fx
from tracerlens.operators.rows import consistency_flag


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_removes_unicode_and_tab_padding(spark):
    out = one_col(spark, ["\tYa ", " Tidak ", "  a  b ", None], fx.strip)
    assert out == ["Ya", "Tidak", "a  b", None]


def test_parse_number_accepts_only_plain_decimals(spark):
    vals = ["3", " 2.5 ", ".5", "-1", "1e2", "6 bulan", "2,5", "nan", "inf", "-", "", None, "24228", "3d"]
    out = one_col(spark, vals, fx.parse_number)
    assert out == [3.0, 2.5, 0.5, -1.0, 100.0, None, None, None, None, None, None, None, 24228.0, None]


def test_parse_timestamp_reads_both_layouts_and_rejects_impossible_dates(spark):
    vals = ["3/1/2022 14:43:55", " 2022-03-01 04:05:06\t", "2/31/2022 10:00:00", "13/1/2022 1:00:00",
            "yesterday", "", None, "3/1/2022 24:00:00", "12/31/2021 0:00:00"]
    out = one_col(spark, vals, fx.parse_timestamp)
    assert out == [dt.datetime(2022, 3, 1, 14, 43, 55), dt.datetime(2022, 3, 1, 4, 5, 6), None, None, None,
                   None, None, None, dt.datetime(2021, 12, 31, 0, 0, 0)]


def test_parse_timestamp_edges(spark):
    vals = ["2/29/2023 10:00:00", "2/29/2024 10:00:00", "0/1/2020 1:00:00", "1/0/2020 1:00:00",
            "2020-02-30 10:00:00", "2020-1-05 10:00:00", "1/1/2020 23:59:60", "12/31/9999 23:59:59",
            "1/2/2020 3:04:05 extra", "01/02/2020 03:04:05"]
    out = one_col(spark, vals, fx.parse_timestamp)
    assert out == [None, dt.datetime(2024, 2, 29, 10, 0, 0), None, None, None, None, None,
                   dt.datetime(9999, 12, 31, 23, 59, 59), None, dt.datetime(2020, 1, 2, 3, 4, 5)]


def test_split_program_at_first_separator(spark):
    df = spark.createDataFrame([("D3 - Akuntansi",), ("D3 - A - B",), ("D4Akuntansi",), (None,)], "x string")
    d, p = fx.split_program(F.col("x"))
    assert [tuple(r) for r in df.select(d, p).collect()] == [
        ("D3", "Akuntansi"), ("D3", "A - B"), ("D4Akuntansi", None), (None, None)]


def test_classify_employer_rules_in_order(spark):
    vals = ["Dinas Pendidikan", "Yayasan Bank", "PT Bank BRI", "Bank Mandiri", "Perusahaan BUMN",
            "usaha sendiri", "Multilateral", "CV Maju", "Sekolah Negeri", "freelance", None, "  ",
            "Badan Usaha Milik Negara"]
    out = one_col(spark, vals, fx.classify_employer)
    assert out == ["Instansi Pemerintah", "Organisasi non-profit/Lembaga Swadaya Masyarakat", "BUMN/BUMD",
                   "BUMN/BUMD", "Perusahaan Swasta", "Wiraswasta/perusahaan sendiri",
                   "Institusi/Organisasi Multilateral", "Perusahaan Swasta", "Instansi Pemerintah",
                   "Wiraswasta/perusahaan sendiri", "lainnya", "lainnya", "lainnya"]


def test_code_to_label_truncates_and_passes_others_through(spark):
    out = one_col(spark, ["1", "3.7", "5", "6", "Baik", None, "0"], fx.code_to_label)
    assert out == ["Tidak Menguasai", "Menguasai", "Sangat Menguasai", "6", "Baik", None, "0"]


def test_strip_code_prefix_needs_white_space(spark):
    out = one_col(spark, ["1 Lokal", "1. Lokal", "1Lokal", "2\tNasional", None], fx.strip_code_prefix)
    assert out == ["Lokal", "1. Lokal", "1Lokal", "Nasional", None]


def test_strip_digits_keeps_punctuation(spark):
    out = one_col(spark, ["3. Cukup Besar", "4", "1 Sangat Besar", None], fx.strip_digits)
    assert out == [". Cukup Besar", None, "Sangat Besar", None]


def test_emphasis_score_listed_order_quirks(spark):
    vals = ["Sangat Besar", "cukup besar", "Kurang Besar", ". Cukup Besar", "Tidak Sama Sekali", "", None, "x"]
    out = one_col(spark, vals, fx.emphasis_score)
    assert out == [5.0, 4.0, 2.0, 4.0, 1.0, None, None, None]


def test_emphasis_score_corrected_mode_prefers_longest_label(spark):
    out = one_col(spark, ["cukup besar", "kurang besar"], lambda c: fx.emphasis_score(c, scoring="corrected"))
    assert out == [3.0, 2.0]


def test_competency_text_score_listed_and_corrected(spark):
    vals = ["Tidak Menguasai", "Sangat Menguasai", "Cukup Menguasai", "4 Baik", "sangat rendah", None]
    assert one_col(spark, vals, fx.competency_text_score) == [3.0, 5.0, 4.0, 4.0, 2.0, None]
    corrected = one_col(spark, vals, lambda c: fx.competency_text_score(c, scoring="corrected"))
    assert corrected == [1.0, 5.0, 4.0, 4.0, 1.0, None]


def test_wait_band_edges(spark):
    out = one_col(spark, [-1.0, 2.9, 3.0, 6.0, 6.5, 12.0, 12.5, None], fx.wait_band, "double")
    assert out == ["Kurang dari 3 Bulan", "Kurang dari 3 Bulan", "3 - 6 Bulan", "3 - 6 Bulan", "6 - 12 Bulan",
                   "6 - 12 Bulan", "Lebih dari 12 Bulan", "Unknown"]


def test_normalize_places(spark):
    assert one_col(spark, ["DI Yogyakarta", "kepulauan riau", None], fx.normalize_province) == [
        "DAERAH ISTIMEWA YOGYAKARTA", "KEPULAUAN RIAU", None]
    assert one_col(spark, ["Kota Pontianak", "Kab. Sambas", "KABUPATEN Sanggau ", "Kotabaru", "Kab Landak", None],
                   fx.normalize_regency) == ["Pontianak", "Sambas", "Sanggau", "baru", "Landak", None]


def test_band_to_amount_exact_only(spark):
    out = one_col(spark, ["< Rp. 1.000.000", "Rp. 3.000.001 - Rp. 4.000.000", "> Rp. 8.000.001",
                          " < Rp. 1.000.000", "lainnya", None], fx.band_to_amount)
    assert out == [1000000, 3500000, 8000000, None, None, None]


def test_percent_and_money_labels_round_like_python(spark):
    values = [1 / 3 * 100, 12.345, 0.125, 2 / 3]
    out = one_col(spark, values, lambda c: fx.percent_label(c, 2), "double")
    assert out == [f"{v:.2f}%" for v in values]
    assert one_col(spark, [3_750_000.0, 3_850_000.0], fx.rupiah_millions_label, "double") == [
        f"Rp{3.75:.1f} juta", f"Rp{3.85:.1f} juta"]


def test_consistency_flag_compares_claim_unstripped(spark):
    df = spark.createDataFrame([("Ya", "3"), ("Ya ", "3"), ("Tidak", None), ("Tidak", "7"), ("Tidak", "6"),
                                (None, "1"), ("Ya", "6 bulan")], "claim_6m string, wait_months string")
    assert [r[0] for r in df.select(consistency_flag()).collect()] == [1, 0, 1, 1, 0, 0, 0]

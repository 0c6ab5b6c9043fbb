"""Small-table operators on hand-built counts: margins, ordering, quadrants, geography."""

import math

from pyspark.sql import functions as F

from tracerlens.operators import geo, outcomes, scales, tabulate
from tracerlens.operators.prepare import survey_rows

from helpers import rows_of


def test_crosstab_margins_zero_fill_and_laws(spark):
    df = spark.createDataFrame([("a", "2020"), ("a", "2021"), ("b", "2020"), ("b", "2020"), (None, "2020"),
                                ("c", None)], "r string, c string")
    out = tabulate.crosstab_margins(df, "r", "c")
    rows = {(r.row_value, r.col_value, r.is_row_total, r.is_col_total): r for r in out.collect()}
    assert rows[("a", "2021", False, False)].n == 1
    assert rows[("b", "2021", False, False)].n == 0          # zero-filled
    assert rows[("Total", None, True, True)].n == 4          # null keys dropped from totals too
    assert rows[("Total", "2020", True, False)].n == 3
    assert rows[("b", None, False, True)].share == 50.0
    assert rows[("Total", None, True, True)].row_order == 3
    cells = sum(r.n for r in out.collect() if not r.is_row_total and not r.is_col_total)
    assert cells == 4


def test_wait_by_department_empty_input_gives_zero_total(spark):
    df = spark.createDataFrame([], "department string, status string, wait_months string")
    assert [tuple(r) for r in outcomes.wait_by_department(df).collect()] == [(None, True, 0, 0, None, None, 1)]


def test_wait_by_department_total_mean_pools_null_departments(spark):
    emp = "Bekerja (Full time/Part time)"
    df = spark.createDataFrame([("X", emp, "2"), ("X", emp, "8"), (None, emp, "11"), ("Y", emp, "x"),
                                ("Y", "Wiraswasta", "1")], "department string, status string, wait_months string")
    got = {r.department: r for r in outcomes.wait_by_department(df).collect()}
    assert (got["X"].respondents, got["X"].within_6, got["X"].rate, got["X"].mean) == (2, 1, 50.0, 5.0)
    assert (got["Y"].respondents, got["Y"].rate, got["Y"].mean) == (0, None, None)
    assert (got[None].respondents, got[None].within_6, got[None].mean) == (2, 1, 7.0)
    assert [got["X"].row_order, got["Y"].row_order, got[None].row_order] == [1, 2, 3]


def test_gap_example_and_quadrants(spark):
    # The worked example: acquired 5, 3 (listed-order scoring), null; required 5, 4, 4.
    rows = [("D", "Wiraswasta", "Sangat Menguasai", "Sangat Menguasai"),
            ("D", "Wiraswasta", "Tidak Menguasai", "Cukup Menguasai"),
            ("D", "Wiraswasta", None, "Cukup Menguasai")]
    cols = ["department", "status"] + [f"{p}{s}" for p in ("acq_", "req_") for s in
                                       ("ethics", "expertise", "english", "it", "communication", "teamwork",
                                        "development")]
    data = [(d, s) + (a,) * 7 + (r,) * 7 for d, s, a, r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    gaps = scales.gap_by(df, "department")
    first = gaps.where(F.col("item_no") == 1).first()
    assert (first.acquired, first.required, first.gap) == (4.0, 4.33, 0.33)
    quads = scales.ipa_quadrants(spark.createDataFrame(
        [("D", 1, "i1", 3.0, 4.0), ("D", 2, "i2", 4.0, 4.0), ("D", 3, "i3", 3.0, 3.0), ("D", 4, "i4", 4.0, 3.0)],
        "department string, item_no int, item string, acquired double, required double"))
    assert [r.quadrant for r in quads.orderBy("item_no").collect()] == ["A", "B", "C", "D"]


def test_marker_colour_and_bubble_examples(spark):
    counts = spark.createDataFrame([("P", 506), ("Q", 13), ("R", 1)], "province string, n bigint")
    empty = spark.createDataFrame([], "city string, n bigint")
    matched = spark.createDataFrame([("province", "P", 0.0, 0.0), ("province", "Q", 0.0, 0.0)],
                                    "level string, name string, lat double, lon double")
    got = {r.name: r.colour for r in geo.marker_metrics(counts, empty, matched).collect()}
    assert got == {"P": "#00008b", "Q": "#84c9e9"}
    pts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "name string, n bigint")
    assert [r.size for r in geo.bubble_scale(pts).orderBy("name").collect()] == [50.0, 525.0, 1000.0]
    same = spark.createDataFrame([("a", 4), ("b", 4)], "name string, n bigint")
    assert [r.size for r in geo.bubble_scale(same).collect()] == [300.0, 300.0]


def test_fuzzy_geocode_prefers_exact_then_first_listed(spark):
    gaz = spark.createDataFrame([(1, "Kubu Raya", 1.0, 1.0), (2, "Sambas", 2.0, 2.0), (3, "Raya", 3.0, 3.0)],
                                "ordinal int, name string, lat double, lon double")
    counts = spark.createDataFrame([("Raya", 5), ("sambas utara", 2), ("Nowhere", 1)], "name string, n bigint")
    out = {r.name: (r.place, r.exact) for r in geo.geocode_fuzzy(counts, gaz).collect()}
    assert out == {"Raya": ("Raya", True), "sambas utara": ("Sambas", False)}


def test_complete_dimension_and_regency_coverage(spark):
    b = spark.createDataFrame([(1, "regency", "Sambas", "g1"), (2, "regency", "Sambas", "g2"),
                               (3, "regency", "Landak", "g3"), (4, "province", "X", "g4")],
                              "ordinal int, level string, name string, geometry string")
    regions = geo.complete_dimension(b)
    assert rows_of(regions) == [(1, "Sambas", "g1", False), (3, "Landak", "g3", False),
                                (None, "Pontianak", None, True)]
    counts = spark.createDataFrame([("Sambas", 3), ("Pontianak", 5), ("Elsewhere", 2)], "name string, n bigint")
    cov = {r.name: r for r in geo.regency_coverage(counts, regions).collect()}
    assert cov["Sambas"].share == 30.0 and cov["Landak"].n == 0 and cov["Pontianak"].row_order == 3
    assert cov["Pontianak"].is_capital and cov["Sambas"].label == "30.0%"


def test_value_counts_and_top_k(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,), ("z",)], "v string")
    vc = rows_of(tabulate.value_counts(df, {"v": F.col("v")}))
    assert vc == [("v", "x", 1, 2), ("v", "y", 2, 1), ("v", "z", 1, 3)]
    assert rows_of(tabulate.top_k_values(df, "v", 2)) == [("x", 1, 2), ("y", 2, 1)]


def test_dimension_scores_and_heatmap(spark):
    means = spark.createDataFrame(
        [("Perkuliahan", 4.0), ("Demonstrasi", 1.0), ("Riset / Proyek", None), ("Magang", 3.0),
         ("Praktikum", 5.0), ("Kerja Lapangan", 4.0), ("Diskusi", 3.5)], "method string, mean double")
    got = {r.dimension: r for r in scales.dimension_scores(means).collect()}
    prak = got["Dimensi Praktik (Vocational Core)"]
    assert prak.score == 4.0 and prak.components == "Magang, Kerja Lapangan, Praktikum"
    assert prak.category == "Dominan Utama"
    assert got["Dimensi Riset"].score is None and got["Dimensi Riset"].category is None
    assert math.isclose(got["Dimensi Teori & Akademik"].score, 3.75)
    cells = spark.createDataFrame([("A", "m1", 4.0), ("A", "m2", None), ("B", "m1", 3.0), ("B", "m2", 2.0)],
                                  "department string, method string, mean double")
    h = {(r.department, r.method): r for r in scales.heatmap_order(cells).collect()}
    assert h[("A", "m1")].dept_rank == 1 and h[("B", "m2")].method_rank == 2
    assert h[("A", "m1")].high and not h[("A", "m2")].high and h[("A", "m1")].max_all == 4.0


def fuzzy(counts, places):
    """For each name the place of that name, else the first listed one where either name contains the other."""
    out = []
    for c in counts:
        found = [(g.name != c[0], g.ordinal, g.name) for g in places
                 if g.name.lower() in c[0].lower() or c[0].lower() in g.name.lower()]
        if found:
            out.append((c[0], c[1], min(found)[2]))
    return sorted(out)


def test_fuzzy_geocode_equals_comparing_every_pair(spark, sf001, odd):
    # Made-up place names for the test: empty, case-only, both-way containment and no match.
    counts = spark.createDataFrame(
        [("Sanggau", 3), ("kab sanggau utara", 2), ("", 1), ("KAPUAS", 4), ("Sungai", 5), ("Zzz", 1)],
        "name string, n bigint")
    places = spark.createDataFrame(
        [(1, "Kapuas Hulu", 0.1, 1.0), (2, "Sanggau", 0.2, 2.0), (3, "Sungai Raya", 0.3, 3.0), (4, "Kapuas", 0.4, 4.0)],
        "ordinal int, name string, lat double, lon double")
    cases = [(counts, places)] + [
        (geo.regency_counts(survey_rows(spark.read.parquet(f"{folder}/responses.parquet"))),
         spark.read.parquet(f"{folder}/regency_gazetteer.parquet")) for folder in (sf001, odd)]
    for c, g in cases:
        got = sorted((r.name, r.n, r.place) for r in geo.geocode_fuzzy(c, g).collect())
        assert got == fuzzy([(r.name, r.n) for r in c.collect()], g.collect())
    assert geo.geocode_fuzzy(counts, places.limit(0)).count() == 0


def test_crosstab_of_very_many_columns(spark):
    df = spark.range(12_000).selectExpr("cast(id % 2 as string) AS r", "cast(id as string) AS c")
    out = tabulate.crosstab_margins(df, "r", "c")
    assert out.where("not is_row_total and not is_col_total").count() == 24_000
    assert out.where("is_row_total and is_col_total").first().n == 12_000
    assert tabulate.crosstab_margins(df.limit(0), "r", "c").count() == 0


def test_both_distributions_from_one_count_equal_each_alone(spark, sf001, odd):
    for folder in (sf001, odd):
        kept = survey_rows(spark.read.parquet(f"{folder}/responses.parquet"))
        prov, reg = geo.distributions(kept)
        assert rows_of(prov) == rows_of(geo.province_distribution(kept))
        assert rows_of(reg) == rows_of(geo.regency_distribution(kept))


def test_every_year_has_a_total_row(spark):
    job = "Bekerja (Full time/Part time)"
    df = spark.createDataFrame([("2020", "A", job, "3"), ("2020", "A", job, "9"), ("2021", "A", "Wiraswasta", "1")],
                               "grad_year string, department string, status string, wait_months string")
    got = {(r.grad_year, r.department): (r.respondents, r.within_6, r.rate, r.mean, r.row_order)
           for r in outcomes.wait_by_department(df, by=["grad_year"]).collect()}
    assert got == {("2020", "A"): (2, 1, 50.0, 6.0, 1), ("2020", None): (2, 1, 50.0, 6.0, 2),
                   ("2021", None): (0, 0, None, None, 1)}

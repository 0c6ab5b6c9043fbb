"""Jobs whose output is not fixed by SQL: checked against brute force, laws and round trips."""

import json
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tracerlens import codebook as cb
from tracerlens.functions import parse_number
from tracerlens.operators import quality, tabulate
from tracerlens.operators.prepare import survey_rows
from tracerlens.operators.rows import cohort_condition
from tracerlens.plans import cleaning, ingest, outcomes, reports, scales
from tracerlens.sources import workbooks as wb


@pytest.fixture(scope="module")
def responses(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "responses.parquet"))


@pytest.fixture(scope="module")
def kept(responses):
    return survey_rows(responses)


def test_sample_rows_is_repeatable_uniform_in_size_and_partition_free(spark, kept):
    ids = {r.response_id for r in kept.select("response_id").collect()}
    a = [r.response_id for r in tabulate.sample_rows(kept, n=7, seed=3).collect()]
    b = [r.response_id for r in tabulate.sample_rows(kept.repartition(13), n=7, seed=3).collect()]
    c = [r.response_id for r in tabulate.sample_rows(kept, n=7, seed=4).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 7 and set(a) <= ids
    assert set(a) != set(c)
    small = spark.createDataFrame([(1,), (2,), (2,)], "response_id bigint")
    assert sorted(r.response_id for r in tabulate.sample_rows(small, n=5).collect()) == [1, 2]


def test_sample_rows_spread_over_all_rows(spark):
    # Over many seeds every id of a small table is drawn about equally often.
    df = spark.range(20).select(F.col("id").alias("response_id"), F.explode(F.sequence(F.lit(0), F.lit(399)))
                                .alias("seed"))
    w = Window.partitionBy("seed").orderBy(F.xxhash64(F.col("seed"), F.col("response_id")), "response_id")
    picks = df.select("seed", "response_id", F.row_number().over(w).alias("k")).where("k <= 5")
    counts = [r.n for r in picks.groupBy("response_id").agg(F.count("*").alias("n")).collect()]
    assert len(counts) == 20 and min(counts) > 50 and max(counts) < 150   # expected 100 each


def test_approx_wait_quantiles_rank_within_one_percent(kept):
    working = kept.where(cohort_condition(cb.WORKING))
    values = sorted(r.m for r in working.select(parse_number(F.col("wait_months")).alias("m")).collect()
                    if r.m is not None)
    n = len(values)
    out = {r.p: r for r in quality.approx_quantiles(working, parse_number(F.col("wait_months"))).collect()}
    assert set(out) == {0.1, 0.25, 0.5, 0.75, 0.9}
    for p, row in out.items():
        assert row.n == n
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (p, row.value)


def test_approx_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "m double")
    rows = quality.approx_quantiles(df, F.col("m")).collect()
    assert len(rows) == 5 and all(r.value is None and r.n == 0 for r in rows)


def test_approx_distinct_close_and_exact_for_small_columns(responses):
    got = {r.column_name: r.n_distinct_approx for r in quality.approx_distinct(responses).collect()}
    strings = [f.name for f in responses.schema.fields if f.dataType.simpleString() == "string"]
    exact = responses.agg(*[F.count_distinct(c).alias(c) for c in strings]).first().asDict()
    assert set(got) == set(strings)
    for c in strings:
        if exact[c] < 100:
            assert got[c] == exact[c], c
        else:
            assert abs(got[c] - exact[c]) <= 0.05 * exact[c], c


def test_source_fallback_chooses_once(spark, sf001, tmp_path, responses):
    raw = ingest.source_fallback(spark, sf001, cleaned=str(tmp_path / "absent"))
    assert {r.source for r in raw.collect()} == {"raw"}
    assert raw.count() == responses.select("response_id").distinct().count()
    no_key = str(tmp_path / "no_key")
    spark.range(3).withColumnRenamed("id", "other").write.parquet(no_key)
    assert {r.source for r in ingest.source_fallback(spark, sf001, cleaned=no_key).collect()} == {"raw"}
    good = str(tmp_path / "good")
    spark.range(4).withColumnRenamed("id", "response_id").write.parquet(good)
    out = ingest.source_fallback(spark, sf001, cleaned=good).collect()
    assert sorted((r.response_id, r.source) for r in out) == [(i, "cleaned") for i in range(4)]


def test_append_rows_keeps_every_row(spark, sf001, responses):
    out = ingest.append_rows(spark, sf001)
    cells, _ = wb.ingest_workbooks(spark.read.parquet(os.path.join(sf001, "workbooks.parquet")))
    data_rows = cells.select("file_name", "sheet_row").distinct().count()
    by_source = {r.source: r.n for r in out.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert by_source == {"export": responses.count(), "workbook": data_rows}
    assert out.where((F.col("source") == "export") & F.col("file_name").isNotNull()).count() == 0


def test_clean_responses_projects_contract_columns_without_personal_data(spark, sf001, kept):
    cleaned = cleaning.clean_responses(spark, sf001)
    assert len(cleaned.columns) == 46 and {"diploma", "program", "employer_class"} < set(cleaned.columns)
    assert not {"program_raw", "employer_raw", "funding_raw"} & set(cleaned.columns)
    assert not set(cb.PERSONAL_COLUMNS) & set(cleaned.columns)
    assert cleaned.count() == kept.count()
    assert cleaned.select("response_id").distinct().count() == cleaned.count()


def _section(report, name):
    return sorted(json.dumps(json.loads(r.row), sort_keys=True) for r in report.where(F.col("section") == name)
                  .select("row").collect())


def _as_rows(df):
    return sorted(json.dumps(json.loads(r.j), sort_keys=True) for r in df.select(
        F.to_json(F.struct(*df.columns)).alias("j")).collect())


OUTCOME_SECTIONS = [
    ("campus_by_year", outcomes.campus_by_year), ("department_by_year", outcomes.department_by_year),
    ("program_by_year", outcomes.program_by_year), ("status_by_wait", outcomes.status_by_wait),
    ("wait_by_department", outcomes.wait_by_department), ("status_by_department", outcomes.status_by_department),
    ("status_by_program", outcomes.status_by_program), ("province_distribution", outcomes.province_distribution),
    ("regency_distribution", outcomes.regency_distribution), ("province_coverage", outcomes.province_coverage),
    ("regency_coverage", outcomes.regency_coverage), ("markers", outcomes.marker_metrics),
    ("income_distribution", outcomes.income_distribution), ("income_by_department", outcomes.income_by_department),
    ("department_scorecard", outcomes.department_scorecard),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_outcome_report_sections_equal_the_single_jobs(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    out = reports.outcome_report(spark, folder).cache()
    assert {r.section for r in out.select("section").distinct().collect()} == {n for n, _ in OUTCOME_SECTIONS}
    for name, job in OUTCOME_SECTIONS:
        assert _section(out, name) == _as_rows(job(spark, folder)), name


def test_other_report_sections_equal_the_single_jobs(spark, sf001):
    gaps = reports.gap_report(spark, sf001)
    assert _section(gaps, "gap_by_program") == _as_rows(scales.gap_drilldown(spark, sf001))
    methods = reports.teaching_methods_report(spark, sf001)
    assert _section(methods, "method_means") == _as_rows(scales.method_means(spark, sf001))
    assert _section(methods, "method_matrix") == _as_rows(scales.heatmap_order(spark, sf001))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("scoring", ["listed", "corrected"])
def test_gaps_for_several_keys_in_one_pass_equal_each_key(spark, data_root, folder_name, scoring):
    from helpers import rows_of
    from tracerlens.operators import scales as scale_ops
    rows = survey_rows(spark.read.parquet(os.path.join(data_root, folder_name, "responses.parquet")))
    both = scale_ops.gap_by_keys(rows, ["department", "program"], scoring=scoring)
    for key in ("department", "program"):
        assert rows_of(both[key]) == rows_of(scale_ops.gap_by(rows, key, scoring=scoring)), key


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_method_tables_in_one_pass_equal_the_single_operators(spark, data_root, folder_name):
    from helpers import rows_of
    from tracerlens.operators import scales as scale_ops
    rows = survey_rows(spark.read.parquet(os.path.join(data_root, folder_name, "responses.parquet")))
    means, by_department = scale_ops.method_tables(rows)
    assert rows_of(means) == rows_of(scale_ops.method_means(rows))
    assert rows_of(by_department) == rows_of(scale_ops.method_by_department(rows))


def test_gap_drilldown_for_chosen_departments_keeps_pooled_program_gaps(spark, sf001):
    everything = scales.gap_drilldown(spark, sf001)
    chosen = everything.select("department").distinct().orderBy("department").first()["department"]
    some = scales.gap_drilldown(spark, sf001, departments=[chosen])
    assert _as_rows(some) == _as_rows(everything.where(F.col("department") == chosen))

"""Physical plans: what would make the jobs slow or fragile on a large cluster is checked here.

- The newest-submission window limits rows per key before its shuffle (a partial
  ``WindowGroupLimit``), so hot or null student numbers cost one row per task.
- No job evaluates Python per row or per batch, except workbook parsing.
- Joins to the fixed gazetteer tables are broadcast.
- Scans read only the columns a job uses and receive its filters.
"""

import contextlib
import io

import pytest

from tracerlens.plans import columns, ingest, outcomes, quality, reports, scales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "AggregateInPandas", "WindowInPandas", "PythonMapInArrow")

# Jobs that write or parse files while their plan is built are left out here; their
# Spark parts are the same operators.
ROW_JOBS = [
    outcomes.group_count, outcomes.value_counts, outcomes.crosstab_margins, outcomes.campus_by_year,
    outcomes.department_by_year, outcomes.program_by_year, outcomes.status_by_wait, outcomes.wait_by_department,
    outcomes.wait_by_department_and_year, outcomes.status_by_department, outcomes.status_by_program,
    outcomes.province_distribution, outcomes.regency_distribution, outcomes.income_distribution,
    outcomes.income_by_department, outcomes.department_scorecard, outcomes.province_coverage,
    outcomes.regency_coverage, outcomes.geocode_exact, outcomes.geocode_fuzzy, outcomes.marker_metrics,
    outcomes.bubble_scale, outcomes.sample_rows, outcomes.top_k_values,
    scales.gap_by_department, scales.gap_by_program, scales.gap_drilldown, scales.method_means,
    scales.method_by_department, scales.dimension_scores, scales.heatmap_order, scales.radar_series,
    scales.competency_score, columns.parse_timestamp, columns.classify_employer, columns.emphasis_score,
    columns.format_measures, quality.cleaning_audit, quality.latest_per_key, quality.distinct_values,
    quality.approx_wait_quantiles, quality.flag_audit, quality.keyword_hits, quality.domain_check,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_dedup_window_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(quality.latest_per_key(spark, sf001), "simple")
    lines = plan.splitlines()
    partial = [i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l]
    exchange = [i for i, l in enumerate(lines) if "Exchange hashpartitioning(student_id" in l]
    assert partial and exchange and partial[0] > exchange[0], plan   # below the exchange in the tree


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001), "simple")
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_only_workbook_parsing_runs_python(spark, sf001):
    plan = plan_text(ingest.select_by_pattern(spark, sf001), "simple")
    assert "MapInPandas" in plan


@pytest.mark.parametrize("job", [outcomes.geocode_exact, outcomes.geocode_fuzzy])
def test_gazetteer_joins_are_broadcast(spark, sf001, job):
    plan = plan_text(job(spark, sf001), "simple")
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan, plan
    assert "CartesianProduct" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_text(outcomes.wait_by_department(spark, sf001))
    schema = [l for l in plan.splitlines() if "ReadSchema" in l]
    read = " ".join(schema)
    assert "student_id" in read and "wait_months" in read, plan
    for personal in ("email", "phone", "national_id", "tax_id", "company_name", "acq_ethics"):
        assert personal not in read, read
    assert "PushedFilters: [IsNotNull(name)" in plan


def test_report_sections_read_the_snapshot_not_the_export(spark, sf001):
    plan = plan_text(reports.teaching_methods_report(spark, sf001), "simple")
    assert "responses.parquet" not in plan and "report-rows" in plan


def test_fuzzy_geocoding_takes_equality_joins(spark, sf001):
    from tracerlens.operators import geo
    from tracerlens.operators.prepare import survey_rows
    counts = geo.regency_counts(survey_rows(spark.read.parquet(f"{sf001}/responses.parquet")))
    places = spark.read.parquet(f"{sf001}/regency_gazetteer.parquet")
    plan = plan_text(geo.geocode_fuzzy(counts, places), "simple")
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


def test_gap_report_aggregates_both_keys_in_one_pass(spark, sf001):
    plan = plan_text(reports.gap_report(spark, sf001), "simple")
    item_shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "item_no" in line]
    # one grouping-sets aggregate serves department and program: no per-key item shuffle
    assert item_shuffles and all("spark_grouping_id" in line for line in item_shuffles), plan


@pytest.mark.parametrize("job", [outcomes.department_by_year, outcomes.status_by_program, outcomes.geocode_exact,
                                 outcomes.marker_metrics,
                                 outcomes.wait_by_department, scales.gap_drilldown])
def test_branches_share_one_scan_and_dedup_shuffle(spark, sf001, job):
    # Union branches and self-joins of one aggregate reuse its exchange once the job has run,
    # or read a checkpoint of it; either way the responses are scanned at most once.
    df = job(spark, sf001)
    df.collect()
    plan = plan_text(df, "simple")
    final = plan[plan.find("Final Plan"):plan.find("Initial Plan")]
    scans = [line for line in final.splitlines() if "Scan parquet" in line and "responses.parquet" in line]
    assert len(scans) <= 1, final

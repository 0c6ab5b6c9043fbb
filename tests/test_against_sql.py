"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from tracerlens.plans import columns, graduates, outcomes, quality, scales, search

CASES = {
    "wait_by_department": (outcomes.wait_by_department, outcomes.WAIT_BY_DEPARTMENT_SQL),
    "group_count": (outcomes.group_count, outcomes.GROUP_COUNT_SQL),
    "crosstab_margins": (outcomes.crosstab_margins, outcomes.CROSSTAB_MARGINS_SQL),
    "campus_by_year": (outcomes.campus_by_year, outcomes.CAMPUS_BY_YEAR_SQL),
    "program_by_year": (outcomes.program_by_year, outcomes.PROGRAM_BY_YEAR_SQL),
    "status_by_department": (outcomes.status_by_department, outcomes.STATUS_BY_DEPARTMENT_SQL),
    "status_by_wait": (outcomes.status_by_wait, outcomes.STATUS_BY_WAIT_SQL),
    "province_distribution": (outcomes.province_distribution, outcomes.PROVINCE_DISTRIBUTION_SQL),
    "regency_distribution": (outcomes.regency_distribution, outcomes.REGENCY_DISTRIBUTION_SQL),
    "income_distribution": (outcomes.income_distribution, outcomes.INCOME_DISTRIBUTION_SQL),
    "income_by_department": (outcomes.income_by_department, outcomes.INCOME_BY_DEPARTMENT_SQL),
    "share_of_total": (outcomes.share_of_total, outcomes.SHARE_OF_TOTAL_SQL),
    "sort_pinned_last": (outcomes.sort_pinned_last, outcomes.SORT_PINNED_LAST_SQL),
    "top_k_values": (outcomes.top_k_values, outcomes.TOP_K_VALUES_SQL),
    "province_coverage": (outcomes.province_coverage, outcomes.PROVINCE_COVERAGE_SQL),
    "parse_number": (columns.parse_number, columns.PARSE_NUMBER_SQL),
    "parse_timestamp": (columns.parse_timestamp, columns.PARSE_TIMESTAMP_SQL),
    "split_program": (columns.split_program, columns.SPLIT_PROGRAM_SQL),
    "allowlist_recode": (columns.allowlist_recode, columns.ALLOWLIST_RECODE_SQL),
    "classify_employer": (columns.classify_employer, columns.CLASSIFY_EMPLOYER_SQL),
    "strip_code_prefix": (columns.strip_code_prefix, columns.STRIP_CODE_PREFIX_SQL),
    "campus_of": (columns.campus_of, columns.CAMPUS_OF_SQL),
    "wait_band": (columns.wait_band, columns.WAIT_BAND_SQL),
    "relabel": (columns.relabel, columns.RELABEL_SQL),
    "band_to_amount": (columns.band_to_amount, columns.BAND_TO_AMOUNT_SQL),
    "normalize_place": (columns.normalize_place, columns.NORMALIZE_PLACE_SQL),
    "repair_by_rule": (columns.repair_by_rule, columns.REPAIR_BY_RULE_SQL),
    "consistency_flag": (columns.consistency_flag, columns.CONSISTENCY_FLAG_SQL),
    "drop_null_required": (columns.drop_null_required, columns.DROP_NULL_REQUIRED_SQL),
    "resolve_alias": (columns.resolve_alias, columns.RESOLVE_ALIAS_SQL),
    "latest_per_key": (quality.latest_per_key, quality.LATEST_PER_KEY_SQL),
    "cohort_filter": (quality.cohort_filter, quality.COHORT_FILTER_SQL),
    "cleaning_audit": (quality.cleaning_audit, quality.CLEANING_AUDIT_SQL),
    "flag_audit": (quality.flag_audit, quality.FLAG_AUDIT_SQL),
    "allowlist_coverage": (quality.allowlist_coverage, quality.ALLOWLIST_COVERAGE_SQL),
    "keyword_hits": (quality.keyword_hits, quality.KEYWORD_HITS_SQL),
    "outlier_scan": (quality.outlier_scan, quality.OUTLIER_SCAN_SQL),
    "numeric_summary": (quality.numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    "domain_check": (quality.domain_check, quality.DOMAIN_CHECK_SQL),
    "gap_by_department": (scales.gap_by_department, scales.GAP_BY_DEPARTMENT_SQL),
    "gap_by_program": (scales.gap_by_program, scales.GAP_BY_PROGRAM_SQL),
    "method_means": (scales.method_means, scales.METHOD_MEANS_SQL),
    "method_by_department": (scales.method_by_department, scales.METHOD_BY_DEPARTMENT_SQL),
    "value_counts": (outcomes.value_counts, outcomes.VALUE_COUNTS_SQL),
    "status_by_program": (outcomes.status_by_program, outcomes.STATUS_BY_PROGRAM_SQL),
    "wait_by_department_and_year": (outcomes.wait_by_department_and_year, outcomes.WAIT_BY_DEPARTMENT_AND_YEAR_SQL),
    "sort_ordinal": (outcomes.sort_ordinal, outcomes.SORT_ORDINAL_SQL),
    "complete_dimension": (outcomes.complete_dimension, outcomes.COMPLETE_DIMENSION_SQL),
    "regency_coverage": (outcomes.regency_coverage, outcomes.REGENCY_COVERAGE_SQL),
    "geocode_exact": (outcomes.geocode_exact, outcomes.GEOCODE_EXACT_SQL),
    "geocode_fuzzy": (outcomes.geocode_fuzzy, outcomes.GEOCODE_FUZZY_SQL),
    "department_scorecard": (outcomes.department_scorecard, outcomes.DEPARTMENT_SCORECARD_SQL),
    "strip_digits": (columns.strip_digits, columns.STRIP_DIGITS_SQL),
    "code_to_label": (columns.code_to_label, columns.CODE_TO_LABEL_SQL),
    "drop_pii": (quality.drop_pii, columns.DROP_PII_SQL),
    "select_contract": (quality.select_contract, columns.SELECT_CONTRACT_SQL),
    "distinct_values": (quality.distinct_values, columns.DISTINCT_VALUES_SQL),
    "ipa_quadrants": (scales.ipa_quadrants, scales.IPA_QUADRANTS_SQL),
    "dimension_scores": (scales.dimension_scores, scales.DIMENSION_SCORES_SQL),
    "emphasis_score": (columns.emphasis_score, scales.EMPHASIS_SCORE_SQL),
    "department_by_year": (outcomes.department_by_year, outcomes.DEPARTMENT_BY_YEAR_SQL),
    "pair_battery": (scales.pair_battery, scales.PAIR_BATTERY_SQL),
    "competency_score": (scales.competency_score, scales.COMPETENCY_SCORE_SQL),
    "score_category": (columns.score_category, scales.SCORE_CATEGORY_SQL),
    "heatmap_order": (scales.heatmap_order, scales.HEATMAP_ORDER_SQL),
    "gap_drilldown": (scales.gap_drilldown, scales.GAP_DRILLDOWN_SQL),
    "radar_series": (scales.radar_series, scales.RADAR_SERIES_SQL),
    "ranked_series": (outcomes.ranked_series, outcomes.RANKED_SERIES_SQL),
    "bubble_scale": (outcomes.bubble_scale, outcomes.BUBBLE_SCALE_SQL),
    "marker_metrics": (outcomes.marker_metrics, outcomes.MARKER_METRICS_SQL),
    "status_transitions": (search.status_transitions, search.STATUS_TRANSITIONS_SQL),
    "revise_wait_text": (search.revise_wait_text, search.REVISE_WAIT_TEXT_SQL),
    "search_channel_outcomes": (search.search_channel_outcomes, search.SEARCH_CHANNEL_OUTCOMES_SQL),
    "application_funnel": (search.application_funnel, search.APPLICATION_FUNNEL_SQL),
    "reidentification_risk": (search.reidentification_risk, search.REIDENTIFICATION_RISK_SQL),
    "time_to_first_job": (search.time_to_first_job, search.TIME_TO_FIRST_JOB_SQL),
    "placement_waits": (search.placement_waits, search.PLACEMENT_WAITS_SQL),
    "link_graduates": (graduates.link_graduates, graduates.LINK_GRADUATES_SQL),
    "survey_vs_register": (graduates.survey_vs_register, graduates.SURVEY_VS_REGISTER_SQL),
    "revise_export": (graduates.revise_export, graduates.REVISE_EXPORT_SQL),
    "job_match": (graduates.job_match, graduates.JOB_MATCH_SQL),
    "contract_audit": (quality.contract_audit, quality.CONTRACT_AUDIT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ")
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    rel = _duck(folder).sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert _sorted(df.collect()) == _sorted(rel.fetchall())

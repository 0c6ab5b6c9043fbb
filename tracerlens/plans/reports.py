"""Full reports: many tables from one cleaned-row snapshot.

A report computes a dozen small aggregates from the same kept rows. The rows
are prepared once (dedup window, program split, repair), projected to the
columns the report needs and written as Parquet to the shared folder, which
cuts the lineage: every section then scans that snapshot instead of repeating
the window shuffle, and a lost executor costs a re-read, not a recompute.

The result stacks the sections as ``(section, row_no, row)`` where ``row`` is
the section row as JSON, so one DataFrame carries tables of different shapes
in their display order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import campus_of
from ..operators import geo, outcomes, scales, tabulate
from ..operators.prepare import grad_year_col, survey_rows
from ..sources.storage import run_dir
from ..sources.tables import read_responses, read_table

OUTCOME_COLUMNS = ("response_id", "grad_year", "department", "program", "program_raw", "status", "wait_months",
                   "income_band", "province", "city")


def snapshot(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Kept rows (optionally only ``columns``) written as Parquet under the shared folder and
    read back: the lineage is cut, and each section's scan reads only its own columns."""
    rows = survey_rows(read_responses(spark, data_dir))
    path = run_dir(spark, "report-rows")
    (rows.select(*columns) if columns else rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stack_sections(sections: list[tuple[str, DataFrame, list]]) -> DataFrame:
    """Stack differently shaped tables as ``(section, row_no, row)`` in the given row order."""
    out = None
    for name, df, order in sections:
        part = df.select(
            F.lit(name).alias("section"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus, department and program by year; waits; uptake; geography; income; scorecard."""
    rows = snapshot(spark, data_dir, OUTCOME_COLUMNS)
    year = grad_year_col()
    ct = ["row_order", "is_row_total", "is_col_total", "col_value"]
    prov = geo.province_distribution(rows)
    reg = geo.regency_distribution(rows)
    prov_rows, reg_rows = prov.where(~F.col("is_total")), reg.where(~F.col("is_total"))
    matched = geo.geocode_exact(prov_rows, read_table(spark, data_dir, "province_gazetteer"), "province",
                                "province").unionByName(
        geo.geocode_exact(reg_rows, read_table(spark, data_dir, "regency_gazetteer"), "city", "regency"))
    regions = geo.complete_dimension(read_table(spark, data_dir, "boundaries"))
    return stack_sections([
        ("campus_by_year", tabulate.crosstab_margins(rows, campus_of(F.col("program_raw")), year), ct),
        ("department_by_year", tabulate.crosstab_margins(rows, "department", year), ct),
        ("program_by_year", tabulate.crosstab_margins(rows, "program", year), ct),
        ("status_by_wait", outcomes.status_by_wait(rows), ["row_order"]),
        ("wait_by_department", outcomes.wait_by_department(rows), ["row_order"]),
        ("status_by_department", tabulate.crosstab_margins(rows, "department", "status"), ct),
        ("status_by_program", outcomes.status_by_program(rows), ["department", "row_order"]),
        ("province_distribution", prov, ["row_order"]),
        ("regency_distribution", reg, ["row_order"]),
        ("province_coverage", geo.province_coverage(geo.province_counts(rows),
                                                    read_table(spark, data_dir, "boundaries")), ["ordinal"]),
        ("regency_coverage", geo.regency_coverage(geo.regency_counts(rows), regions), ["row_order"]),
        ("markers", geo.marker_metrics(prov_rows, reg_rows, matched), ["level", F.desc("n"), "name"]),
        ("income_distribution", outcomes.income_distribution(rows), ["row_order"]),
        ("income_by_department", outcomes.income_by_department(rows), ["row_order"]),
        ("department_scorecard", outcomes.department_scorecard(rows), ["rank_volume", "department"]),
    ])


def gap_report(spark: SparkSession, data_dir: str, scoring: str = "listed") -> DataFrame:
    """Per department gaps with quadrants, then each department's programs with their gaps."""
    battery = [f"{p}{stem}" for p in ("acq_", "req_") for _, stem, _ in cb.COMPETENCIES]
    rows = snapshot(spark, data_dir, ["response_id", "department", "program", "status", *battery])
    gaps = scales.gap_by_keys(rows, ["department", "program"], scoring=scoring)
    dept, prog = gaps["department"], gaps["program"]
    programs = rows.where(F.col("department").isNotNull() & F.col("program").isNotNull()).select(
        "department", "program").distinct().join(dept.select("department").distinct(), "department", "left_semi")
    drill = programs.join(prog, "program", "inner")
    return stack_sections([
        ("gap_by_department", scales.ipa_quadrants(dept).join(dept.select("department", "item_no", "gap"),
                                                              ["department", "item_no"]),
         ["department", "item_no"]),
        ("gap_by_program", drill, ["department", "program", "item_no"]),
    ])


def teaching_methods_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall method means, the ordered department x method matrix and the dimension scores."""
    methods = ["m_" + stem for stem, _ in cb.METHODS]
    rows = snapshot(spark, data_dir, ["response_id", "department", *methods])
    means, by_department = scales.method_tables(rows)
    matrix = scales.heatmap_order(by_department)
    return stack_sections([
        ("method_means", means, ["row_order"]),
        ("method_matrix", matrix, ["dept_rank", "method_rank"]),
        ("dimension_scores", scales.dimension_scores(means), ["dimension"]),
    ])

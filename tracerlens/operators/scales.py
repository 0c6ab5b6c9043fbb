"""Likert scales: competency gaps, importance-performance quadrants and teaching-method scores.

Question batteries are wide (one column per item); they are turned into long
form with ``inline(array(struct(...)))`` inside the same stage, so one
``groupBy(key, item)`` aggregates every item at once instead of one pass per
item or per group. Results of these operators are one row per group and item,
so the ordering windows that follow see only a handful of rows per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import (
    competency_text_score, dimension_category, emphasis_score, parse_number, round_half_even, score_category,
    strip_digits,
)
from ..sources.storage import reliable_checkpoint
from .rows import cohort_condition

METHODS_SERIES = "methods"


def pair_battery(df: DataFrame, keep=("response_id",), items=cb.COMPETENCIES,
                 acquired_prefix: str = "acq_", required_prefix: str = "req_") -> DataFrame:
    """One row per input row and competency: ``item_no``, ``item``, ``acquired``, ``required``
    (answer texts unchanged, nulls kept), plus the ``keep`` columns."""
    structs = [
        F.struct(F.lit(i).alias("item_no"), F.lit(label).alias("item"),
                 F.col(acquired_prefix + stem).alias("acquired"), F.col(required_prefix + stem).alias("required"))
        for i, (label, stem, _) in enumerate(items, 1)
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def competency_scores(pairs: DataFrame, keep=("response_id",), scoring: str = "listed") -> DataFrame:
    """Long form by side: ``num`` (the text as a number, else null) and ``text_score``
    (leading digit, else the first contained label's score)."""
    sides = F.array(
        F.struct(F.lit("acquired").alias("side"), F.col("acquired").alias("answer")),
        F.struct(F.lit("required").alias("side"), F.col("required").alias("answer")),
    )
    long = pairs.select(*keep, "item_no", "item", F.inline(sides))
    return long.select(
        *keep, "item_no", "item", "side",
        parse_number(F.col("answer")).alias("num"),
        competency_text_score(F.col("answer"), scoring=scoring).alias("text_score"),
    )


def _side_mean(num, text):
    """Mean of the numbers when any answer in the group is a number, else mean of label scores."""
    return F.when(F.count(num) > 0, F.avg(num)).otherwise(F.avg(text))


def _competency_means(pairs: DataFrame, scoring: str, only=None):
    """Side means of the battery; with ``only`` (a condition) just the rows where it holds count."""
    def keep(c):
        return c if only is None else F.when(only, c)
    acq_num, req_num = keep(parse_number(F.col("acquired"))), keep(parse_number(F.col("required")))
    acq_txt = keep(competency_text_score(F.col("acquired"), scoring=scoring))
    req_txt = keep(competency_text_score(F.col("required"), scoring=scoring))
    return [_side_mean(acq_num, acq_txt).alias("_a"), _side_mean(req_num, req_txt).alias("_r")]


def _gap_rows(means: DataFrame, key: str) -> DataFrame:
    return means.where(F.col("_a").isNotNull() & F.col("_r").isNotNull()).select(
        key, F.col("item_no").cast("int").alias("item_no"), "item",
        round_half_even(F.col("_a"), 2).alias("acquired"),
        round_half_even(F.col("_r"), 2).alias("required"),
        round_half_even(F.col("_r") - F.col("_a"), 2).alias("gap"),
    )


def gap_by(df: DataFrame, key: str, working_only: bool = True, scoring: str = "listed") -> DataFrame:
    """Mean acquired and required competence and their gap per ``key`` value and item.

    Null keys are dropped. Each side's mean skips its nulls; gap = required -
    acquired, then all three are rounded to 2 decimals, half to even. Groups
    where either mean is null give no row.
    """
    rows = df.where(F.col(key).isNotNull())
    if working_only:
        rows = rows.where(cohort_condition(cb.WORKING))
    pairs = pair_battery(rows, keep=(F.col(key).alias(key),))
    return _gap_rows(pairs.groupBy(key, "item_no", "item").agg(*_competency_means(pairs, scoring)), key)


def gap_by_keys(df: DataFrame, keys, working_only: bool = True, scoring: str = "listed") -> dict:
    """``gap_by`` for several keys from one scan and one shuffle.

    The battery is turned to long form once and aggregated over the grouping
    sets ``(key, item)`` of every key; each key's rows are then split off by
    its grouping flag. Returns ``{key: gap rows}``, each equal to ``gap_by``.
    """
    keys = list(keys)
    any_key = F.lit(False)
    for k in keys:
        any_key = any_key | F.col(k).isNotNull()
    rows = df.where(any_key)
    if working_only:
        rows = rows.where(cohort_condition(cb.WORKING))
    pairs = pair_battery(rows, keep=tuple(F.col(k).alias(k) for k in keys))
    means = pairs.groupingSets([[k, "item_no", "item"] for k in keys], *keys, "item_no", "item").agg(
        *_competency_means(pairs, scoring), *[F.grouping(k).alias("_g_" + k) for k in keys])
    return {k: _gap_rows(means.where((F.col("_g_" + k) == 0) & F.col(k).isNotNull()), k) for k in keys}


def gap_drilldown(df: DataFrame, departments=None, scoring: str = "listed") -> DataFrame:
    """Each department with gap rows, its programs (kept rows of any status) and each
    program's gap rows (working graduates, pooled by program name).

    One pass: the battery in long form is aggregated over the grouping sets
    ``(department, item)``, ``(program, item)`` and ``(department, program)``;
    the gap means count working rows only, while the department-program pairs
    count every row. The aggregated rows (a few per department, program and
    item) are checkpointed to the shared folder, so the three tables split
    from them share one scan and one deduplication of the rows, and the joins
    that follow are between aggregated tables.
    """
    rows = df.where(F.col("department").isNotNull() | F.col("program").isNotNull())
    pairs = pair_battery(rows.withColumn("_working", cohort_condition(cb.WORKING)),
                         keep=("department", "program", "_working"))
    grouped = pairs.groupingSets(
        [["department", "item_no", "item"], ["program", "item_no", "item"], ["department", "program"]],
        "department", "program", "item_no", "item",
    ).agg(*_competency_means(pairs, scoring, only=F.col("_working")),
          F.grouping("department").alias("_gd"), F.grouping("program").alias("_gp"),
          F.grouping("item_no").alias("_gi"))
    grouped = reliable_checkpoint(grouped)
    dept = grouped.where((F.col("_gd") == 0) & (F.col("_gi") == 0) & F.col("department").isNotNull())
    prog = _gap_rows(grouped.where((F.col("_gp") == 0) & (F.col("_gi") == 0) & F.col("program").isNotNull()),
                     "program")
    programs = grouped.where((F.col("_gi") == 1) & F.col("department").isNotNull() & F.col("program").isNotNull())
    if departments is not None:
        programs = programs.where(F.col("department").isin(list(departments)))
    with_gaps = programs.select("department", "program").join(
        _gap_rows(dept, "department").select("department").distinct(), "department", "left_semi")
    return with_gaps.join(prog, "program", "inner").select(
        "department", "program", "item_no", "item", "acquired", "required", "gap")


def ipa_quadrants(gaps: DataFrame, key: str = "department") -> DataFrame:
    """Importance-performance quadrant of each item, split at its group's mean scores.

    High means at least the group mean (ties are high). Scores are compared as
    integer hundredths (``x * count >= sum(x)``), so no float error moves an
    item across a line. A: improve (high required, low acquired); B: maintain
    (both high); C: low priority (both low); D: excessive (low required, high
    acquired).
    """
    w = Window.partitionBy(key)
    a = F.rint(F.col("acquired") * 100).cast("bigint")
    r = F.rint(F.col("required") * 100).cast("bigint")
    cnt = F.count(F.lit(1)).over(w)
    high_a = a * cnt >= F.sum(a).over(w)
    high_r = r * cnt >= F.sum(r).over(w)
    quadrant = (F.when(high_r & ~high_a, "A").when(high_r & high_a, "B")
                .when(~high_r & ~high_a, "C").otherwise("D"))
    return gaps.select(key, "item_no", "item", "acquired", "required", quadrant.alias("quadrant"))


def method_scores(df: DataFrame, keep=(), methods=cb.METHODS, prefix: str = "m_",
                  scoring: str = "listed") -> DataFrame:
    """Wide emphasis scores ``s_<method>`` of the seven method answers, codes stripped first."""
    return df.select(*keep, *[
        emphasis_score(strip_digits(F.col(prefix + stem)), scoring=scoring).alias("s_" + stem)
        for stem, _ in methods])


def _means_long(agg: DataFrame, methods) -> DataFrame:
    long = agg.select("respondents", F.inline(F.array(*[
        F.struct(F.lit(label).alias("method"), F.col("s_" + stem).alias("mean")) for stem, label in methods])))
    return long.select(
        "method", "mean", score_category(F.col("mean")).alias("category"), "respondents",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("mean"), F.asc("method"))).cast("int").alias("row_order"),
    )


def _by_department_long(agg: DataFrame, methods) -> DataFrame:
    return agg.select("department", F.inline(F.array(*[
        F.struct(F.lit(label).alias("method"), F.col("s_" + stem).alias("mean")) for stem, label in methods])))


def method_means(df: DataFrame, methods=cb.METHODS, scoring: str = "listed") -> DataFrame:
    """Mean emphasis score of each method over all rows, lowest first, with its category.

    One aggregation computes all seven means and the row count; the seven
    results are then unpivoted.
    """
    scores = method_scores(df, methods=methods, scoring=scoring)
    agg = scores.agg(F.count(F.lit(1)).cast("bigint").alias("respondents"),
                     *[F.avg("s_" + stem).alias("s_" + stem) for stem, _ in methods])
    return _means_long(agg, methods)


def method_by_department(df: DataFrame, department: str = "department", methods=cb.METHODS,
                         scoring: str = "listed") -> DataFrame:
    """Department x method mean scores in long form, unrounded; null where a department
    has no score for a method."""
    scores = method_scores(df.where(F.col(department).isNotNull()),
                           keep=(F.col(department).alias("department"),), methods=methods, scoring=scoring)
    agg = scores.groupBy("department").agg(*[F.avg("s_" + stem).alias("s_" + stem) for stem, _ in methods])
    return _by_department_long(agg, methods)


def method_tables(df: DataFrame, department: str = "department", methods=cb.METHODS,
                  scoring: str = "listed") -> tuple[DataFrame, DataFrame]:
    """(``method_means``, ``method_by_department``) from one scan and one shuffle.

    The seven scores are computed once per row and averaged over the grouping
    sets ``()`` and ``(department)``; the overall row and the department rows
    (null department dropped) are then split off by the grouping flag.
    """
    scores = method_scores(df, keep=(F.col(department).alias("department"),), methods=methods, scoring=scoring)
    agg = scores.groupingSets([[], ["department"]], "department").agg(
        F.count(F.lit(1)).cast("bigint").alias("respondents"),
        *[F.avg("s_" + stem).alias("s_" + stem) for stem, _ in methods], F.grouping("department").alias("_g"))
    overall = agg.where(F.col("_g") == 1)
    per_department = agg.where((F.col("_g") == 0) & F.col("department").isNotNull())
    return _means_long(overall, methods), _by_department_long(per_department, methods)


def dimension_scores(means: DataFrame, dimensions=cb.DIMENSIONS, methods=cb.METHODS) -> DataFrame:
    """Unweighted mean of each dimension's method means, components listed by ascending mean.

    ``means`` is ``method_means`` output. The dimension mapping is a literal of
    a few rows, joined by broadcast.
    """
    label_of = dict(methods)
    mapping = means.sparkSession.createDataFrame(
        [(d, label_of[stem]) for d, stems in dimensions for stem in stems], "dimension string, method string")
    joined = F.broadcast(mapping).join(means.select("method", "mean"), "method", "left")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("mean").isNull().alias("_null"),
                                                   F.col("mean").alias("_m"), F.col("method").alias("_l"))))
    agg = joined.groupBy("dimension").agg(F.avg("mean").alias("score"), ordered.alias("_c"))
    return agg.select(
        "dimension", "score", F.array_join(F.transform("_c", lambda s: s["_l"]), ", ").alias("components"),
        dimension_category(F.col("score")).alias("category"),
    )


def heatmap_order(cells: DataFrame, department: str = "department", method: str = "method",
                  value: str = "mean", threshold: float = 3.5) -> DataFrame:
    """Rank both axes of a score matrix by the mean of their non-null cells (descending, ties
    by name), with the overall min and max and a flag for cells above ``threshold``.

    Axis means are compared at 9 decimals, so means that are equal as fractions
    but differ in the last bits of their floating-point sums tie and fall back
    to the name.
    """
    by_dept = Window.partitionBy(department)
    by_method = Window.partitionBy(method)
    everything = Window.partitionBy()
    with_means = cells.select(
        "*", F.round(F.avg(value).over(by_dept), 9).alias("_dm"), F.round(F.avg(value).over(by_method), 9).alias("_mm"),
        F.min(value).over(everything).alias("min_all"), F.max(value).over(everything).alias("max_all"),
    )
    return with_means.select(
        department, method, value,
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_dm"), F.asc(department))).cast("int").alias("dept_rank"),
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_mm"), F.asc(method))).cast("int").alias("method_rank"),
        F.coalesce(F.col(value) > threshold, F.lit(False)).alias("high"),
        "min_all", "max_all",
    )


def closed_series(points: DataFrame, series: str, measure: str, order, item: str, value: str) -> DataFrame:
    """Number the points of each (series, measure) profile, give point i of N the angle
    ``2*pi*i/N`` and repeat point 0 as point N (angle 0) to close the shape."""
    w = Window.partitionBy(series, measure)
    numbered = points.select(
        F.col(series).alias("series"), F.col(measure).alias("measure"), F.col(item).alias("item"),
        F.col(value).alias("value"),
        (F.row_number().over(w.orderBy(*order)) - 1).cast("int").alias("point_no"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    opened = numbered.withColumn("angle", F.lit(2 * math.pi) * F.col("point_no") / F.col("_n"))
    closing = opened.where(F.col("point_no") == 0).withColumn("point_no", F.col("_n").cast("int")).withColumn(
        "angle", F.lit(0.0))
    return opened.unionByName(closing).select("series", "measure", "point_no", "item", "value", "angle")


def radar_series(program_gaps: DataFrame, means: DataFrame, program: str = "program") -> DataFrame:
    """Closed profiles: per program ``acquired`` and ``required`` in item order, and the
    ``methods`` profile of method means in ascending order."""
    gaps_long = program_gaps.select(program, "item_no", "item", F.inline(F.array(
        F.struct(F.lit("acquired").alias("measure"), F.col("acquired").alias("value")),
        F.struct(F.lit("required").alias("measure"), F.col("required").alias("value")))))
    programs = closed_series(gaps_long, program, "measure", [F.col("item_no")], "item", "value")
    methods = closed_series(
        means.select(F.lit(METHODS_SERIES).alias("series"), F.lit("mean").alias("measure"), "method", "mean",
                     "row_order"),
        "series", "measure", [F.col("row_order")], "method", "mean")
    return programs.unionByName(methods)

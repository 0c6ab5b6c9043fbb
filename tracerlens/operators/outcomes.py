"""Graduate-outcome tables: waiting time, uptake by program, income and the department scorecard.

Each operator aggregates response rows once per group (partial aggregation
map-side, so a skewed department costs one row per task in the shuffle) and
derives totals, shares and order from the aggregated rows. Optional ``by``
keys (a survey wave, a graduation year) are carried through every step, so
one job serves many cohorts and order windows stay partitioned by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import (
    band_position, band_to_amount, parse_number, relabel, round_half_even, rupiah_millions_label, share,
)
from ..functions import wait_band as wait_band_expr
from .rows import cohort_condition

INSTITUTION_TOTAL = "TOTAL / RATA-RATA INSTITUSI"


def wait_by_department(df: DataFrame, by=(), department: str = "department",
                       status: str = "status", months_text: str = "wait_months",
                       within: float = 6) -> DataFrame:
    """Employed graduates with a known wait per department: count, share placed within
    ``within`` months and the mean wait, with a pooled total row per ``by`` group.

    Only status exactly ``Bekerja (Full time/Part time)`` counts (self-employed
    excluded), and only rows whose months text is present. ``respondents``
    counts numeric months; ``rate`` is null when it is 0; ``mean`` is rounded to
    one decimal, half to even. The total row sums the department rows, but its
    mean pools every numeric month, rows without a department included. Every
    ``by`` group of ``df`` has its total row, also one without such graduates
    (zeros, null rate); so has empty input where there are no ``by`` keys.
    """
    by = list(by)
    m = parse_number(F.col(months_text))
    counts = cohort_condition([cb.EMPLOYED], status_col=status) & F.col(months_text).isNotNull()
    per = df.groupBy(*by, F.col(department).alias("department")).agg(
        F.count(F.when(counts, m)).alias("respondents"),
        F.count_if(counts & (m <= within)).alias("within_6"),
        F.sum(F.when(counts, m)).alias("_sum"),
        (F.count_if(counts) > 0).alias("_any"),
    )
    # Both branches read ``per`` unfiltered, so the aggregation (and the dedup shuffle below it)
    # runs once and its exchange is reused; departments without a row are dropped after the window.
    listed = F.col("department").isNotNull() & F.col("_any")
    order = Window.partitionBy(*by).orderBy(~listed, F.desc_nulls_last("rate"),
                                            F.asc("department"))
    dept_rows = per.select(
        *by, "department", F.lit(False).alias("is_total"),
        F.col("respondents").cast("bigint").alias("respondents"),
        F.col("within_6").cast("bigint").alias("within_6"),
        F.when(F.col("respondents") > 0, F.col("within_6") / F.col("respondents") * 100.0).alias("rate"),
        round_half_even(F.try_divide(F.col("_sum"), F.col("respondents")), 1).alias("mean"), "_any",
    ).withColumn("row_order", F.row_number().over(order).cast("int")).where(listed).drop("_any")
    total = per.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(listed, F.col("respondents"))), F.lit(0)).cast("bigint").alias("respondents"),
        F.coalesce(F.sum(F.when(listed, F.col("within_6"))), F.lit(0)).cast("bigint").alias("within_6"),
        F.sum("_sum").alias("_sum"), F.sum("respondents").alias("_all"),
        F.count_if(listed).alias("_k"),
    ).select(
        *by, F.lit(None).cast("string").alias("department"), F.lit(True).alias("is_total"),
        "respondents", "within_6",
        F.when(F.col("respondents") > 0, F.col("within_6") / F.col("respondents") * 100.0).alias("rate"),
        round_half_even(F.try_divide(F.col("_sum"), F.col("_all")), 1).alias("mean"),
        (F.col("_k") + 1).cast("int").alias("row_order"),
    )
    return dept_rows.unionByName(total)


def status_by_wait(df: DataFrame, status: str = "status", months_text: str = "wait_months",
                   total_label: str = "Total") -> DataFrame:
    """Statuses by wait band for rows with months text given; non-numbers count as ``unknown``.

    One row per observed status plus a ``Total`` row; ``share`` is the status
    total's share of all counted rows.
    """
    band = wait_band_expr(parse_number(F.col(months_text)))
    lt3, b3_6, b6_12, gt12 = cb.WAIT_BANDS
    rows = df.where(F.col(months_text).isNotNull() & F.col(status).isNotNull())
    counts = rows.groupBy(F.col(status).alias("status")).agg(
        F.count_if(band == lt3).alias("lt3"), F.count_if(band == b3_6).alias("b3_6"),
        F.count_if(band == b6_12).alias("b6_12"), F.count_if(band == gt12).alias("gt12"),
        F.count_if(band == cb.WAIT_UNKNOWN).alias("unknown"), F.count(F.lit(1)).alias("total"),
    )
    measures = ["lt3", "b3_6", "b6_12", "gt12", "unknown", "total"]
    everything = Window.partitionBy()
    body = counts.select(
        "status", F.lit(False).alias("is_total"), *[F.col(c).cast("bigint").alias(c) for c in measures],
        share(F.col("total"), F.sum("total").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("status"))).cast("int").alias("row_order"),
    )
    last = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in measures],
                      F.count(F.lit(1)).alias("_k")).select(
        F.lit(total_label).alias("status"), F.lit(True).alias("is_total"), *measures,
        F.when(F.col("total") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("share"),
        (F.col("_k") + 1).cast("int").alias("row_order"),
    )
    return body.unionByName(last)


STATUS_COUNT_COLUMNS = (
    ("bekerja", "Bekerja"), ("wiraswasta", "Wiraswasta"),
    ("sedang_mencari_kerja", "Sedang Mencari Kerja"), ("studi_lanjut", "Studi Lanjut"),
    ("belum_memungkinkan_bekerja", "Belum Memungkinkan Bekerja"),
    ("tidak_mencari_kerja", "Tidak Mencari Kerja"),
)


def status_by_program(df: DataFrame, department: str = "department", program: str = "program",
                      status: str = "status") -> DataFrame:
    """Per department: programs by short status, row totals, share of the department and a
    department subtotal (program null, ``is_total``). No grand total.

    One aggregation over grouping sets ``(department, program)`` and
    ``(department)`` computes rows and subtotals in a single shuffle.
    """
    short = relabel(F.col(status), cb.STATUS_SHORT)
    rows = df.where(F.col(department).isNotNull() & F.col(program).isNotNull()).select(
        F.col(department).alias("department"), F.col(program).alias("program"), short.alias("short"))
    aggs = [F.count_if(F.col("short") == lab).cast("bigint").alias(name) for name, lab in STATUS_COUNT_COLUMNS]
    listed = [lab for _, lab in STATUS_COUNT_COLUMNS]
    aggs += [F.count_if(F.col("short").isNotNull() & ~F.col("short").isin(listed)).cast("bigint").alias("other"),
             F.count("short").cast("bigint").alias("total")]
    grouped = rows.groupingSets([["department", "program"], ["department"]], "department", "program").agg(
        *aggs, F.grouping("program").alias("_g"))
    per_dept = Window.partitionBy("department")
    dept_total = F.max(F.when(F.col("_g") == 1, F.col("total"))).over(per_dept)
    return grouped.select(
        "department", "program", (F.col("_g") == 1).alias("is_total"),
        *[name for name, _ in STATUS_COUNT_COLUMNS], "other", "total",
        share(F.col("total"), dept_total).alias("share"),
        F.row_number().over(per_dept.orderBy(F.col("_g"), F.asc("program"))).cast("int").alias("row_order"),
    )


def income_distribution(df: DataFrame, band: str = "income_band", bands=cb.INCOME_BANDS,
                        total_label: str = "Total") -> DataFrame:
    """Working graduates per observed income band text: listed bands in form order, then
    unlisted texts ascending, then a ``Total`` row."""
    rows = df.where(cohort_condition(cb.WORKING) & F.col(band).isNotNull())
    counts = rows.groupBy(F.col(band).alias("income_band")).agg(F.count(F.lit(1)).alias("n"))
    pos = band_position(F.col("income_band"), bands)
    everything = Window.partitionBy()
    body = counts.select(
        "income_band", F.lit(False).alias("is_total"), pos.isNotNull().alias("listed"),
        F.col("n").cast("bigint").alias("n"), share(F.col("n"), F.sum("n").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(pos.asc_nulls_last(), F.asc("income_band"))).cast("int").alias("row_order"),
    )
    last = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"), F.count(F.lit(1)).alias("_k")).select(
        F.lit(total_label).alias("income_band"), F.lit(True).alias("is_total"), F.lit(False).alias("listed"), "n",
        F.when(F.col("n") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("share"),
        (F.col("_k") + 1).cast("int").alias("row_order"),
    )
    return body.unionByName(last)


def income_by_department(df: DataFrame, department: str = "department", band: str = "income_band") -> DataFrame:
    """Mean representative income of working graduates per department, highest first,
    with a ``Rp3.8 juta`` label. Unlisted bands are ignored."""
    amount = band_to_amount(F.col(band))
    rows = df.where(cohort_condition(cb.WORKING) & F.col(department).isNotNull() & amount.isNotNull())
    per = rows.groupBy(F.col(department).alias("department")).agg(
        F.count(F.lit(1)).cast("bigint").alias("respondents"), F.avg(amount).alias("mean_amount"))
    return per.select(
        "department", "respondents", "mean_amount",
        rupiah_millions_label(F.col("mean_amount")).alias("label"),
        F.row_number().over(Window.orderBy(F.desc("mean_amount"), F.asc("department"))).cast("int").alias("row_order"),
    )


def department_scorecard(df: DataFrame, department: str = "department", status: str = "status",
                         months_text: str = "wait_months", band: str = "income_band",
                         within: float = 6) -> DataFrame:
    """Five outcome measures per department and a competition rank for each.

    Volume (rows), six-month rate and mean wait (as in ``wait_by_department``),
    mean income (as in ``income_by_department``) and the self-employed share,
    all from one aggregation over the rows. Higher ranks first except the mean
    wait, where lower is better; nulls rank last.
    """
    st = F.col(status)
    employed = F.coalesce(st == cb.EMPLOYED, F.lit(False)) & F.col(months_text).isNotNull()
    m = F.when(employed, parse_number(F.col(months_text)))
    amount = F.when(cohort_condition(cb.WORKING, status_col=status), band_to_amount(F.col(band)))
    per = df.where(F.col(department).isNotNull()).groupBy(F.col(department).alias("department")).agg(
        F.count(F.lit(1)).cast("bigint").alias("volume"),
        F.count_if(st == cb.SELF_EMPLOYED).alias("_self"),
        F.count(m).alias("_resp"), F.count_if(m <= within).alias("_w6"), F.sum(m).alias("_msum"),
        F.avg(amount).alias("mean_income"),
    )
    scored = per.select(
        "department", "volume",
        F.when(F.col("_resp") > 0, F.col("_w6") / F.col("_resp") * 100.0).alias("rate6"),
        round_half_even(F.try_divide(F.col("_msum"), F.col("_resp")), 1).alias("mean_wait"),
        "mean_income",
        (F.col("_self") / F.col("volume") * 100.0).alias("self_employed_share"),
    )

    def rank(c, ascending=False):
        o = F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last()
        return F.rank().over(Window.orderBy(o)).cast("int")

    return scored.select(
        "*",
        rank("volume").alias("rank_volume"), rank("rate6").alias("rank_rate6"),
        rank("mean_wait", ascending=True).alias("rank_wait"), rank("mean_income").alias("rank_income"),
        rank("self_employed_share").alias("rank_self_employed"),
    )

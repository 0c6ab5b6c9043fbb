"""Profiling and data-quality checks, each returned as a small table.

Every check is one aggregation over the rows (or over per-value counts), so
it runs as a distributed partial/final aggregate whatever the input size.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import parse_number, parse_timestamp, strip
from .rows import consistency_flag
from .selection import MOST_ROWS, order_statistics

SKETCH_SIZE = 12
"""Binary logarithm of the registers of a distinct-value sketch; 12 gives a standard error of 1.6%."""


def domain_check(df: DataFrame, col, allowed) -> DataFrame:
    """Each distinct value (null included) with its count and whether it is allowed."""
    value = (F.col(col) if isinstance(col, str) else col).cast("string")
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.select("value", "n", F.coalesce(F.col("value").isin(list(allowed)), F.lit(False)).alias("ok"))


def allowlist_coverage(df: DataFrame, col: str, allowed) -> DataFrame:
    """Share of all rows whose unstripped value is listed exactly, and ignoring case."""
    c = F.col(col)
    lowered = [a.lower() for a in allowed]
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(c).cast("bigint").alias("distinct_values"),
        F.count_if(c.isin(list(allowed))).alias("_exact"),
        F.count_if(F.lower(c).isin(lowered)).alias("_ci"),
    )
    return agg.select(
        F.lit(col).alias("column_name"), "rows", "distinct_values",
        F.try_divide(F.col("_exact") * 100.0, F.col("rows")).alias("exact_share"),
        F.try_divide(F.col("_ci") * 100.0, F.col("rows")).alias("ci_share"),
    )


def keyword_hits(df: DataFrame, col: str, keywords) -> DataFrame:
    """Per keyword: rows whose lower-cased text contains it and their distinct texts.

    Texts are counted once per value first; keywords (a short list) then
    expand each distinct value, so the work grows with distinct texts.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    kw = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("keyword")) for i, k in enumerate(keywords)])
    hits = values.select("value", "n", F.inline(kw)).where(F.lower(F.col("value")).contains(F.col("keyword")))
    per = hits.groupBy("keyword").agg(F.sum("n").cast("bigint").alias("rows"),
                                      F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    listed = df.sparkSession.createDataFrame([(k,) for k in keywords], "keyword string")
    return listed.join(per, "keyword", "left").select(
        "keyword", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def outlier_scan(df: DataFrame, col: str = "wait_months", limit: float = 100, sentinel: int = 24228,
                 key: str = "response_id") -> DataFrame:
    """Rows with implausible months, one per applying reason."""
    m = parse_number(F.col(col))
    reasons = F.array(
        F.when(m > limit, F.lit("above_limit")),
        F.when(m == sentinel, F.lit("sentinel")),
        F.when(F.col(col).contains(str(sentinel)), F.lit("sentinel_text")),
    )
    return df.select(key, F.col(col).alias("wait_months"), m.alias("months"),
                     F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def numeric_summary(df: DataFrame, col: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a numeric column, null and NaN left out.

    Quartiles are exact, linear between the order statistics around ``(n - 1) * p``, which
    are selected by counting (``order_statistics``), so the column may have any number of distinct values.
    """
    x = F.nanvl(F.col(col).cast("double"), F.lit(None))
    measures = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
                      F.min(x).alias("min"), F.max(x).alias("max")).first()
    places = [(measures["n"] - 1) * p for p in (0.25, 0.5, 0.75)] if measures["n"] else []
    at = order_statistics(df, col, [r for p in places for r in (floor(p), ceil(p))], measures["n"], most_rows)
    quartiles = [at[floor(p)] + (at[ceil(p)] - at[floor(p)]) * (p - floor(p)) for p in places] or [None] * 3
    return df.sparkSession.createDataFrame(
        [(measures["n"], measures["mean"], measures["sd"], measures["min"], *quartiles, measures["max"])],
        "n bigint, mean double, sd double, min double, q1 double, median double, q3 double, max double")


def flag_audit(df: DataFrame, claim: str = "claim_6m", months: str = "wait_months") -> DataFrame:
    """Counts of consistency flags 1 and 0, flagged rows that fail with the claim stripped,
    and rows that would be flagged with the stripped claim."""
    flag = consistency_flag(claim, months)
    relaxed = consistency_flag(strip(F.col(claim)), months)
    return df.agg(
        F.count_if(flag == 1).cast("bigint").alias("flag_1"),
        F.count_if(flag == 0).cast("bigint").alias("flag_0"),
        F.count_if((flag == 1) & (relaxed == 0)).cast("bigint").alias("mismatches"),
        F.count_if(relaxed == 1).cast("bigint").alias("relaxed_1"),
    )


def contract_audit(df: DataFrame, required=cb.CONTRACT_COLUMNS, forbidden=cb.PERSONAL_COLUMNS) -> DataFrame:
    """Per listed column: its role, whether it is present, and its non-null count (null when absent)."""
    present = set(df.columns)
    counts = df.agg(*[F.count(F.col(c)).cast("bigint").alias(c) for c in list(required) + list(forbidden)
                      if c in present])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(role).alias("role"), F.lit(c in present).alias("present"),
                        (F.col(c) if c in present else F.lit(None).cast("bigint")).alias("non_null"))
               for role, cols in (("required", required), ("forbidden", forbidden)) for c in cols]
    return counts.select(F.inline(F.array(*entries)))


def approx_quantiles(df: DataFrame, col, probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n) and the exact count.

    ``percentile_approx`` keeps a fixed-size sketch per task and merges
    sketches, so memory does not grow with the data.
    """
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    ps = [float(p) for p in probabilities]
    agg = df.agg(F.percentile_approx(x, F.array(*[F.lit(p) for p in ps]), accuracy).alias("_v"),
                 F.count(x).cast("bigint").alias("n"))
    return agg.select(F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.get("_v", F.lit(i)).alias("value"))
                                         for i, p in enumerate(ps)])), "n")


def distinct_sketches(df: DataFrame, columns=None) -> DataFrame:
    """``column_name`` and a ``sketch`` of its distinct non-null values, for each string column, in one pass.

    A sketch has up to 4 kB. Stored ones stand for their rows: union those of later batches and
    pass all to ``distinct_estimates``.
    """
    names = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    some = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c))   # sketches take no empty text, and numbers faster
    per_task = (df.select(F.spark_partition_id().alias("_task"), *names).groupBy("_task")
                .agg(*[F.hll_sketch_agg(some(c), SKETCH_SIZE).alias(c) for c in names]))
    sketches = (per_task.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("sketch")) for c in names])))
                .groupBy("column_name").agg(F.hll_union_agg("sketch").alias("sketch")))
    return df.sparkSession.createDataFrame([(c,) for c in names], "column_name string").join(sketches, "column_name", "left")


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Distinct values per column over all batches whose sketches are given: about 2% off for many values, right for few.

    Up to 100 values are told apart by 26-bit hashes, so one of them goes missing less than once in 10,000 columns.
    """
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("column_name").agg(F.coalesce(merged, F.lit(0)).alias("n_distinct_approx"))


def approx_distinct(df: DataFrame, columns=None) -> DataFrame:
    """Estimated distinct non-null values per string column."""
    return distinct_estimates(distinct_sketches(df, columns))


def cleaning_audit(responses: DataFrame, kept: DataFrame, exempt=cb.EXEMPT_STUDENT_IDS,
                   key: str = "response_id") -> DataFrame:
    """Rows at each cleaning stage. ``kept`` is the prepared rows with a ``repaired`` flag."""
    distinct = responses.dropDuplicates([key])
    named = F.col("name").isNotNull()
    front = distinct.agg(
        F.count(F.lit(1)).cast("bigint").alias("initial"),
        F.count_if(named).cast("bigint").alias("after_name_filter"),
        F.count_if(named & parse_timestamp(F.col("submitted_at")).isNull()).cast("bigint").alias("bad_timestamp"),
        F.count_if(named & F.coalesce(F.col("student_id").isin(list(exempt)), F.lit(False))).cast("bigint")
        .alias("exempt"),
    )
    back = kept.agg(F.count(F.lit(1)).cast("bigint").alias("after_dedup"),
                    F.count_if("repaired").cast("bigint").alias("repaired"))
    def stack(frame, names):
        return frame.select(F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(c).cast("bigint").alias("n")) for s, c in names])))

    counted = stack(front, [(c, c) for c in front.columns]).unionByName(
        stack(back, [("after_dedup", "after_dedup"), ("repaired", "repaired"), ("final", "after_dedup")]))
    removed = counted.agg(
        (F.sum(F.when(F.col("stage") == "initial", F.col("n")))
         - F.sum(F.when(F.col("stage") == "final", F.col("n")))).cast("bigint").alias("n")
    ).select(F.lit("removed").alias("stage"), "n")
    return counted.unionByName(removed)

"""Counting, cross-tabulation, shares and ordering of small result tables.

Every operator aggregates first (partial aggregation runs map-side, so only
one row per group and task is shuffled) and only then orders or shares over
the aggregated rows. Ordering windows without a partition key therefore see
one row per group (departments, years, statuses), never response rows.

Ordered results carry an explicit ``row_order`` column and totals carry an
``is_total`` flag, so the order survives any later shuffle or write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import share
from ..functions._util import as_col

TOTAL_LABEL = "Total"


def group_count(df: DataFrame, keys=("department", "diploma", "program")) -> DataFrame:
    """Rows per observed key combination; rows with any null key are not counted."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, columns: dict) -> DataFrame:
    """Long-form frequencies of several answer columns at once.

    ``columns`` maps an output name to a column name or expression. Null values
    are not counted. ``row_order`` is 1 for the most frequent value of each
    column, ties by value.
    """
    pairs = [F.struct(F.lit(name).alias("column_name"), as_col(c).cast("string").alias("value"))
             for name, c in columns.items()]
    counts = (
        df.select(F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("row_order", F.row_number().over(w).cast("int"))


def top_k_values(df: DataFrame, col, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts, ties by value.

    Counting aggregates map-side; the top ``k`` is a distributed take-ordered
    (each task keeps ``k`` rows), and only those ``k`` rows are ranked.
    """
    counts = df.where(as_col(col).isNotNull()).groupBy(as_col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("value")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("value"))).cast("int"))


def ordered_with_total(counts: DataFrame, label: str, total_label: str, n: str = "n") -> DataFrame:
    """Counts with their share of the sum, largest first, then a pinned total row.

    The total row has ``is_total`` true, the sum of ``n`` (0 when empty) and a
    share of 100 (0 when the sum is 0). Shares and order come from windows over
    the already aggregated rows (one per label), so nothing is collected.
    """
    everything = Window.partitionBy()
    body = counts.select(
        F.col(label), F.lit(False).alias("is_total"), F.col(n).cast("bigint").alias("n"),
        share(F.col(n), F.sum(n).over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc(n), F.asc(label))).cast("int").alias("row_order"),
    )
    last = counts.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n"),
                      F.count(F.lit(1)).alias("_k")).select(
        F.lit(total_label).alias(label), F.lit(True).alias("is_total"), "n",
        F.when(F.col("n") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("share"),
        (F.col("_k") + 1).cast("int").alias("row_order"),
    )
    return body.unionByName(last)


def sort_pinned_last(counts: DataFrame, label: str, n: str = "n", pinned: Column | None = None) -> DataFrame:
    """``row_order`` by ``n`` descending, ties by label, with pinned rows (default the
    ``is_total`` rows) after all others."""
    pin = F.col("is_total") if pinned is None else pinned
    w = Window.orderBy(F.when(pin, 1).otherwise(0), F.desc(n), F.asc(label))
    return counts.withColumn("row_order", F.row_number().over(w).cast("int"))


def crosstab_margins(df: DataFrame, row, col) -> DataFrame:
    """Zero-filled long-form crosstab of two answers with row, column and grand totals.

    Rows with a null row or column value are dropped, from totals too. Cells
    exist for every observed row value times every observed column value.
    Row totals have ``is_col_total``; the ``Total`` row has ``is_row_total``;
    ``share`` is the row total's share of the grand total. ``row_order`` ranks
    row values by total (descending, ties by value), the Total row last.

    Responses are aggregated to one row per observed cell first (partial
    aggregation map-side); everything after works on those cells. Column values
    are numbered, every row value is expanded to all numbers, and the counts are
    joined back on both values, so any number of columns works.
    """
    base = df.select(as_col(row).cast("string").alias("row_value"), as_col(col).cast("string").alias("col_value"))
    cells = (base.where(F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
             .groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("n")))
    rows = cells.groupBy("row_value").agg(F.sum("n").alias("row_total"))
    ranked = rows.withColumn("row_order", F.row_number().over(
        Window.orderBy(F.desc("row_total"), F.asc("row_value"))).cast("int"))
    columns = cells.groupBy("col_value").agg(F.sum("n").alias("col_total")).withColumn(
        "col_no", F.row_number().over(Window.orderBy("col_value")))
    width = columns.agg(F.count(F.lit(1)).cast("int").alias("width")).scalar()
    grand = rows.agg(F.sum("row_total").alias("grand")).scalar()
    last = (rows.agg(F.count(F.lit(1)).alias("k")).scalar() + 1).cast("int")

    def entries(frame, row_value, col_value, n, share_, order, of_row=False, of_col=False):
        return frame.select(
            row_value.alias("row_value"), col_value.alias("col_value"), n.cast("bigint").alias("n"),
            F.lit(of_row).alias("is_row_total"), F.lit(of_col).alias("is_col_total"), share_.alias("share"),
            order.alias("row_order"))

    no_text, no_share = F.lit(None).cast("string"), F.lit(None).cast("double")
    grid = (ranked.select("row_value", "row_order", F.explode(F.sequence(F.lit(1), width)).alias("col_no"))
            .join(columns.select("col_no", "col_value"), "col_no").join(cells, ["row_value", "col_value"], "left"))
    total = F.lit(TOTAL_LABEL)
    return (entries(grid, F.col("row_value"), F.col("col_value"), F.coalesce("n", F.lit(0)), no_share, F.col("row_order"))
            .unionByName(entries(ranked, F.col("row_value"), no_text, F.col("row_total"),
                                 share(F.col("row_total"), grand), F.col("row_order"), of_col=True))
            .unionByName(entries(columns, total, F.col("col_value"), F.col("col_total"), no_share, last, of_row=True))
            .unionByName(entries(rows.agg(F.sum("row_total").alias("n")).where("n is not null"), total, no_text,
                                 F.col("n"), F.lit(100.0), last, of_row=True, of_col=True)))


def share_of_total(counts: DataFrame, n: str = "n", within=()) -> DataFrame:
    """Add ``share`` = ``(n / parent total) * 100``; 0 when the parent total is 0."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn("share", share(F.col(n), F.sum(n).over(w)))


def distinct_values(df: DataFrame, columns=None) -> DataFrame:
    """Per string column: the number of distinct non-null values and whether any value is null."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs)))
    per_value = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    return per_value.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )


def sample_rows(df: DataFrame, n: int = 5, seed: int = 0, key: str = "response_id") -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct keys: the smallest hashes of (seed, key).

    The hash depends only on the seed and the key, so the sample is the same
    for any partitioning, and a different seed gives an independent sample.
    The selection is a distributed take-ordered of ``n`` rows per task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.select(key).distinct().orderBy(h, F.col(key)).limit(n)

"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times.
The running sum of these expectations, shifted by one random offset per source,
crosses an integer once per copy to emit. The running sum needs each document's
place in its source; places come from counts of about ``sqrt(rows)`` cells per
size class plus a rank within the cell, so a source with a third of all rows is
ranked by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored
from .rows import WORD, text_key, with_decisions

SIZE_CLASSES_PER_DOUBLING = 4


def source_targets(sizes: DataFrame, weights=(1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size per source from ``source`` and ``source_size`` (one row per source).

    Sources take ``weights`` in turn, in code-point order with null last, and
    share the total size by weight. No target exceeds ``most`` times its source;
    the excess goes to the others by weight. That is one water level: with sources
    ordered by how soon they fill up, the level is what is left after the full
    ones, divided by the remaining weights.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    weighed = sizes.withColumn("weight", turn).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    by_full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    after = by_full.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = weighed.withColumn("level", level)
    water = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return (levels.withColumn("water", water["level"])
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.col("water") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``source``,
    ``size`` (words, 0 for null), ``source_size``, ``target`` (of the source) and
    ``copies``. Equal input and seed give equal copies. No document is taken more
    than ``ceil(most)`` times. Only ``doc_id``, ``source`` and ``text`` are read;
    null sources form one source, and sources without any word have target 0.
    """
    rows = stored(docs.select("doc_id", "source", text_key().alias("text_hash"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                  "sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "sources")
    slots = math.isqrt(sources.agg(F.sum("n")).first()[0] or 0) + 1
    cell = ["source", "size_class", "slot"]
    placed = (rows.withColumn("size_class",
                              F.floor(SIZE_CLASSES_PER_DOUBLING * F.log2(F.col("size") + F.lit(1.0))))
              .withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(slots))))
    earlier = (Window.partitionBy("source").orderBy("size_class", "slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    cells = (placed.groupBy(*cell).count()
             .withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    within = Window.partitionBy(*cell).orderBy("size", "doc_id", "text_hash")
    ranked = placed.withColumn("rank", F.row_number().over(within)).alias("r")
    same_cell = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in cell]
    offset = F.pmod(F.xxhash64(F.col("r.source"), F.lit(seed)), F.lit(2**32)) / F.lit(2.0**32)
    rate = F.when(F.col("t.source_size") > 0, F.col("target") / F.col("t.source_size")).otherwise(F.lit(0.0))
    place = F.col("earlier") + F.col("rank")
    crossed = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    return (ranked.join(cells.alias("c"), same_cell[0] & same_cell[1] & same_cell[2])
            .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select("r.doc_id", "r.text_hash", "r.source", "r.size", "t.source_size", "t.target",
                    crossed.cast("long").alias("copies")))


def mixed_documents(docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    taken = stored(mix(docs, weights, most, seed).groupBy("doc_id", "text_hash")
                   .agg(F.sum("copies").alias("copies"), F.count("*").alias("repeats")).where(F.col("copies") > 0),
                   "copies")
    return (with_decisions(docs, taken, "copies")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .select("row.*"))

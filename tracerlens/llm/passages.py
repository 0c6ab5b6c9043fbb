"""Removal of passages that an earlier document already has.

Every run of ``length`` words is a window; a word goes if a window over it also
occurs in a document with a smaller id. Comparing all windows of a corpus would
move several times its size, so they are narrowed down first. Each window is
filed under its anchor, the word group in it with the smallest hash: equal windows
have equal anchors, and neighbouring windows mostly share theirs, which makes
runs of about twenty windows. Only runs whose anchor occurs in several documents are
looked at, runs that are equal as a whole are settled at once, and window by window
remains only where different runs share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .rows import text_key

ANCHOR_WORDS = 8
FILTER_BITS = 1 << 26
"""Size of the filter of shared anchors (8 MB). A full one lets more runs through and loses none."""

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))[:n]


def runs(text: str, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window, anchor and whole-run hash of each run of a text, and all window hashes.

    Word sequences are hashed as polynomials of word hashes modulo 2^64, from running sums.
    """
    words = text.encode("utf-8", "replace").split()   # bytes: only ASCII space splits
    n = len(words) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(words)))])
    back = powers(INVERSE, len(words) + 1)
    mix = lambda h: (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    span = lambda a, b: mix((sums[b] - sums[a]) * back[a])
    at = np.arange(len(words) + 1)
    low = mix(span(at[:-ANCHOR_WORDS], at[ANCHOR_WORDS:]))
    groups, width = length - ANCHOR_WORDS + 1, 1
    while 2 * width <= groups:   # smallest of ``width`` neighbours, doubled each time
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    anchors = np.minimum(low[:n], low[groups - width:][:n])
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    last = np.append(first[1:] - 1, n - 1)
    whole = span(first, last + length) + (last - first).astype(np.uint64)
    return first, last, anchors[first].view(np.int64), whole.view(np.int64), span(at[:n], at[length:]).view(np.int64)


def shared_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A bit filter of fixed size with the anchors that occur in several documents."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(runs(t, length)[2]) for t in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate(found), "place": np.repeat(batch["place"].to_numpy(), [len(f) for f in found])})

    bit = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    held = (docs.select("place", "text").mapInPandas(anchors, "anchor long, place long")
            .groupBy("anchor").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high")
            .groupBy(F.shiftright(bit, 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
            .toPandas())
    out = np.zeros(FILTER_BITS >> 6, np.int64)
    out[held["word"].to_numpy(np.int64)] = held["bits"]
    return out.view(np.uint64)


def shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs whose anchor may occur in several documents, with their window hashes."""
    held = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, length))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, key, text in batch.itertuples(index=False):
                first, last, anchor, whole, windows = runs(text, length)
                bit = anchor & (FILTER_BITS - 1)
                for i in np.flatnonzero(held.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)):
                    rows.append((place, key, anchor[i], whole[i], first[i], windows[first[i]:last[i] + 1]))
            yield pd.DataFrame(rows, columns=["place", "text_hash", "anchor", "whole", "first", "windows"])

    return stored(docs.select("place", "text_hash", "text").mapInPandas(
        find, "place long, text_hash long, anchor long, whole long, first int, windows array<long>"), "shared-runs")


def repeated_windows(found: DataFrame) -> DataFrame:
    """``place``, ``text_hash`` and ranges (``first``, ``n``) of windows that a document with a smaller place has."""
    same = stored(found.groupBy("anchor", "whole").agg(F.min("place").alias("low"), F.max("place").alias("high")), "equal-runs")
    mixed = stored(same.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("low").alias("a"), F.max("high").alias("b"))
                   .where("kinds > 1 and a < b").select("anchor"), "mixed-anchors")
    firsts = stored(same.join(mixed.withColumn("mixed", F.lit(True)), "anchor", "left")
                    .select(F.col("anchor").alias("_anchor"), F.col("whole").alias("_whole"), "low", "mixed")
                    .where("mixed or low < high"), "first-runs")
    known = found.join(firsts, (F.col("anchor") == F.col("_anchor")) & (F.col("whole") == F.col("_whole")))
    copied = known.where("place > low").select("place", "text_hash", "first", F.size("windows").alias("n"))
    single = stored(known.where("place = low and mixed")
                    .select("place", "text_hash", "anchor", "first", F.posexplode("windows").alias("i", "window")), "windows")
    lowest = stored(single.groupBy(F.col("anchor").alias("_anchor"), F.col("window").alias("_window"))
                    .agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high"), "repeated-windows")
    again = (single.join(lowest, (F.col("anchor") == F.col("_anchor")) & (F.col("window") == F.col("_window")))
             .where("place > low").select("place", "text_hash", (F.col("first") + F.col("i")).alias("first"), F.lit(1).alias("n")))
    return copied.union(again)


def removal(text: Column, ranges: Column, length: int) -> Column:
    """Struct of ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space."""
    @F.pandas_udf("struct<n_words: long, n_removed: long, kept: string>")
    def of(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = []
        for t, some in zip(texts, removed):
            words = t.encode("utf-8", "replace").split()
            gone = np.zeros(len(words) + 1, np.int64)
            for r in some if some is not None else ():
                gone[r["first"]] += 1
                gone[r["first"] + r["n"] + length - 1] -= 1
            kept = [w for w, g in zip(words, np.cumsum(gone)) if not g]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return of(text, ranges)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` text for every row of ``docs``.

    Windows are judged on the input, not on what is left. Null texts have no
    words. Rows with a null id come after all others, and rows with equal ids do not
    remove each other's words. Only ``doc_id`` and ``text`` are read.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), text_key().alias("text_hash"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ranges = stored(repeated_windows(shared_runs(keyed, length)).distinct().groupBy(F.col("place").alias("_place"), F.col("text_hash").alias("_hash"))
                    .agg(F.collect_list(F.struct("first", "n")).alias("ranges")), "repeated-ranges")
    return (keyed.join(ranges, (F.col("place") == F.col("_place")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", removal(F.col("text"), F.col("ranges"), length).alias("r")).select("doc_id", "r.*"))

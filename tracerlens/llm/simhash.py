"""Near-duplicate detection: SimHash fingerprints linked through vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
one. By the triangle inequality two fingerprints ``reach`` bits apart differ by
at most ``reach`` in that distance, so only those within ``reach`` of the border
can have partners across it, and only these go to both sides. The top of the tree is built from
a sample and deals distinct fingerprints to shards; each shard continues the tree
in memory and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.storage import stored
from .rows import join_groups, text_key, with_decisions

SEED = 42
SAMPLE = 20_000
"""Distinct fingerprints, on average, from which the top of the tree is built."""
SHARD_ROWS = 4_000
LEAF_ROWS = 256
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()   # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[shingle - 1:] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[i:i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def split(points: np.ndarray, reach: int) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """The best of a few vantage points with its radius and masks of both sides, or None if no split helps."""
    best = None
    for vantage in points[:: max(1, len(points) // 5)][:5]:
        far = np.bitwise_count(points ^ vantage).astype(np.int64)
        radius = int(np.median(far))
        inside, outside = far <= radius, far > radius - reach
        size = max(inside.sum(), outside.sum())
        if best is None or size < best[0]:
            best = size, vantage, radius, inside, outside
    return best[1:] if best and best[0] < 0.95 * len(points) else None


def grow(points: np.ndarray, leaf: float, reach: int, shards: Iterator[int]):
    """A tree of (vantage point, radius, inside, outside) whose leaves are shard numbers."""
    found = split(points, reach) if len(points) > leaf else None
    if found is None:
        return next(shards)
    vantage, radius, inside, outside = found
    return vantage, radius, grow(points[inside], leaf, reach, shards), grow(points[outside], leaf, reach, shards)


def deal(tree, points: np.ndarray, reach: int) -> list[list[int]]:
    """The shards of each point: one, and those beyond the borders that it is near to."""
    out: list[list[int]] = [[] for _ in points]
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if not isinstance(node, tuple):
            for i in rows:
                out[i].append(node)
            continue
        vantage, radius, inside, outside = node
        far = np.bitwise_count(points[rows] ^ vantage).astype(np.int64)
        todo += [(inside, rows[far <= radius]), (outside, rows[far > radius - reach])]
    return out


def linked(points: np.ndarray, reach: int) -> np.ndarray:
    """For each point the place of a point of its group, equal within groups linked through these points."""
    label = np.arange(len(points))
    while True:
        low = label.copy()
        for i in range(0, len(points), LEAF_ROWS):
            near = np.bitwise_count(points[i:i + LEAF_ROWS, None] ^ points[None, :]) <= reach
            low[i:i + LEAF_ROWS] = np.where(near, label, len(points)).min(axis=1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def shard_links(points: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Links that join what is within ``reach``, as (n, 2) arrays: fewer than points per leaf, never all pairs."""
    todo = [points]
    while todo:
        some = todo.pop()
        found = split(some, reach) if len(some) > LEAF_ROWS else None
        if found:
            todo += [some[found[2]], some[found[3]]]
        else:
            label = linked(some, reach)
            moved = label != np.arange(len(some))
            yield np.stack([some[moved], some[label[moved]]], axis=1)


def near_links(distinct: DataFrame, reach: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints up to ``reach`` bits apart (column ``fingerprint``, no repeats)."""
    total = distinct.count()
    sample = distinct.sample(min(1.0, SAMPLE / max(total, 1)), seed=1).toPandas()["fingerprint"]
    leaf = max(SHARD_ROWS * len(sample) / max(total, 1), 8)
    tree = grow(sample.to_numpy(np.int64).view(np.uint64), leaf, reach, iter(range(1 << 31)))

    @F.pandas_udf("array<int>")
    def shards(points: pd.Series) -> pd.Series:
        return pd.Series(deal(tree, points.to_numpy(np.int64).view(np.uint64), reach))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        pairs = [*shard_links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), reach)]
        return pd.DataFrame(np.concatenate(pairs).view(np.int64), columns=["a", "b"])

    return (distinct.select("fingerprint", F.explode(shards("fingerprint")).alias("shard"))
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest ``doc_id`` that links of up to ``reach`` differing
    bits lead to) and ``kept`` (true for one row per group, that of the smallest
    id). Texts without words, null ones too, have fingerprint zero. Rows with a
    null id take part; a group of only such rows has a null ``component_id``.
    """
    rows = stored(docs.select("doc_id", text_key().alias("text_hash"), fingerprints(F.col("text"), shingle).alias("point"),
                              F.monotonically_increasing_id().alias("row_no"))
                  .withColumn("fingerprint", F.lower(F.lpad(F.hex("point"), 16, "0"))), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_no"))
    groups = stored(rows.groupBy("fingerprint", "point").agg(F.count("*").alias("size"), first.alias("first")),
                    "fingerprint-groups")
    roots = stored(components(near_links(groups.select(F.col("point").alias("fingerprint")), reach)), "fingerprint-roots")
    members = stored(groups.join(roots, F.col("point") == F.col("node"), "left")
                     .select("fingerprint", "size", "first", F.coalesce("root", "point").alias("root")), "members")
    best = stored(members.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("best")), "group-firsts")
    known = stored(members.join(best, F.col("root") == F.col("of")).select("fingerprint", "size", "best"), "groups")
    return join_groups(rows, known, "fingerprint", "size", spread_by="row_no").select(
        "doc_id", "text_hash", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (F.col("best.row_no") == F.col("row_no")).alias("kept"))


def one_per_group(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays."""
    kept = stored(near_duplicates(docs, shingle, reach).where("kept").select("doc_id", "text_hash", F.lit(2).alias("repeats")),
                  "near-duplicates-kept")
    return with_decisions(docs, kept).select("row.*")

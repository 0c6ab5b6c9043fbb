import numpy as np
import xxhash
from pyspark.sql import functions as F

from tracerlens.llm import simhash
from tracerlens.operators.components import components


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def check(docs, found):
    want = [(r.doc_id, slow_fingerprint(r.text)) for r in docs.collect()]
    assert sorted((r.doc_id or -1, int(r.fingerprint, 16)) for r in found) == sorted((i or -1, f) for i, f in want)
    points = np.array(sorted({f for _, f in want}), np.uint64)
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    group = groups(near.tolist(), range(len(points)))
    place = {int(p): i for i, p in enumerate(points)}
    low = {}
    for i, f in want:
        g = group[place[f]]
        low[g] = min((x for x in (low.get(g), i) if x is not None), default=None)
    for r in found:
        assert r.component_id == low[group[place[int(r.fingerprint, 16)]]]
    assert sum(r.kept for r in found) == len(low)


def test_equals_brute_force(spark, odd_docs, no_docs, sf001):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        check(docs, simhash.near_duplicates(docs).collect())
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.one_per_group(odd_docs).columns == odd_docs.columns


def test_trees_miss_no_link(spark, monkeypatch):
    """Random points with planted neighbours, in many small shards and leaves."""
    monkeypatch.setattr(simhash, "SHARD_ROWS", 300)
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    random = np.random.default_rng(5)
    base = random.integers(0, 2**63, 1500, np.uint64)
    flip = lambda p: p ^ (np.uint64(1) << random.integers(0, 64, len(p), np.uint64))
    one = flip(base[:700])
    points = np.unique(np.concatenate([base, one, flip(flip(one[:300])), np.arange(200, dtype=np.uint64)]))
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    want = groups(near.tolist(), range(len(points)))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.near_links(table.repartition(4), 2).collect()
    place = {int(p): i for i, p in enumerate(points.view(np.int64))}
    assert groups([(place[r.a], place[r.b]) for r in links], range(len(points))) == want
    assert len(links) < 20 * len(points)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 150)]
    star = [(1, i) for i in range(2, 60)]
    links = spark.createDataFrame(chain + star + [(7, 7), (60, 59)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 151)}, **{i: 1 for i in range(1, 61)}}
    assert components(links.where(F.lit(False))).count() == 0

import re
from collections import Counter, defaultdict

import pytest

from tracerlens.llm.mixing import mix, mixed_documents


def targets(sizes, weights=(1, 2, 3), most=3.0):
    """Reshare the excess by weight until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return out | share
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def check(docs, found, near):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for r in docs:
        sizes[r.source] += size(r.text)
    want, taken = targets(sizes), Counter()
    assert Counter((r.doc_id, r.source, size(r.text)) for r in docs) == Counter((r.doc_id, r.source, r.size) for r in found)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    longest = {s: max(size(r.text) for r in docs if r.source == s) for s in sizes}
    for s in sizes:
        assert abs(taken[s] - want[s]) <= near * want[s] + longest[s]


def test_targets_and_copies(odd_docs, no_docs):
    check(odd_docs.collect(), mix(odd_docs).collect(), near=1)
    assert mix(no_docs).count() == 0


def test_whole_table_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = mix(docs).collect()
    check(docs.collect(), found, near=0.1)
    assert sorted(found, key=str) == sorted(mix(docs.repartition(5)).collect(), key=str)


def test_documents_repeat_as_often_as_taken(odd_docs):
    taken = Counter()
    for r in mix(odd_docs).collect():
        taken[r.doc_id] += r.copies
    got = mixed_documents(odd_docs)
    assert got.columns == odd_docs.columns
    assert Counter(r.doc_id for r in got.collect()) == +taken

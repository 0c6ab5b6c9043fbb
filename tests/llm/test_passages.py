import random
import re

import pytest

from tracerlens.llm.passages import remove_repeats


def brute(rows, length):
    texts = [(i if i is not None else 2**63 - 1, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    low = {}
    for i, words in texts:
        for k in range(len(words) - length + 1):
            w = tuple(words[k:k + length])
            low[w] = min(low.get(w, i), i)
    out = []
    for (i, words), (doc_id, _) in zip(texts, rows):
        gone = {k + j for k in range(len(words) - length + 1) if low[tuple(words[k:k + length])] < i for j in range(length)}
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def check(docs, length=50):
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, length).collect()), key=str)
    want = brute([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], length)
    assert got == want
    return sum(r[2] for r in got)


@pytest.mark.parametrize("length", [12, 50])
def test_cut_and_joined_passages(spark, length):
    """Made-up documents pasted together from shared pieces, so that runs differ while windows repeat."""
    rng = random.Random(length)
    pool = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))] for _ in range(25)]
    rows = []
    for i in range(80):
        words = [w for p in rng.choices(pool, k=4) for w in p[rng.randrange(4):]]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "edited"
        rows.append((rng.choice([i, i, i, 7, None]), rng.choice([" ", "\n", "\t "]).join(words)))
    assert check(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length) > 1000


def test_tables(spark, odd_docs, no_docs, sf001):
    assert check(odd_docs) > 0
    assert check(spark.read.parquet(f"{sf001}/documents.parquet")) > 0
    assert remove_repeats(no_docs).count() == 0

import random

import pytest
from pyspark.sql import functions as F

from tracerlens.llm import toxicity


def slow_segments(scores):
    """Take the best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0,))
    if best[0] <= 0:
        return []
    s, _, a, b = best
    return slow_segments(scores[:a]) + [(a, b - 1, s)] + [(x + b, y + b, z) for x, y, z in slow_segments(scores[b:])]


@pytest.mark.parametrize("seed", range(40))
def test_segments_equal_repeated_best_segment(seed):
    rng = random.Random(seed)
    hits = {i: rng.uniform(0.5, 4) for i in range(40) if rng.random() < 0.3}
    want = slow_segments([hits.get(i, -1.0) for i in range(40)])
    got = toxicity.segments([*hits], [*hits.values()], 1.0)
    assert [(a, b, pytest.approx(s)) for a, b, s in want] == got


def test_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 1
    found = toxicity.score(docs, labels.where(~held)).join(labels.where(held), "doc_id").toPandas()
    flagged = found["score"] >= 0.7
    assert found.loc[flagged, "toxic"].mean() > 0.9
    assert flagged[found["toxic"] == 1].mean() > 0.6


def test_odd_rows(spark, odd_docs, no_docs):
    """Made-up labels: documents with one word are toxic."""
    docs = odd_docs.withColumn("text", F.when(F.col("doc_id") < 9, F.concat("text", F.lit(" vile vile vile"))).otherwise(F.col("text")))
    labels = docs.select("doc_id", F.coalesce(F.col("text").contains("vile"), F.lit(False)).cast("int").alias("toxic"))
    found = toxicity.score(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    none = toxicity.score(docs, labels.where("doc_id is null")).collect()
    assert len({r.score for r in none}) == 1
    assert toxicity.score(no_docs, labels).count() == 0

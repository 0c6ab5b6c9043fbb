import hashlib
from collections import defaultdict

import pytest

from tracerlens.llm import exact_dedup
from tracerlens.llm.exact_dedup import DigestIndex
from tracerlens.sources.storage import run_dir


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(rows, found):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normal(text)].append(doc_id)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows)
    for r in found:
        ids = by_digest[r.digest]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(r.digest for r in found if r.kept) == sorted(by_digest)


def test_equals_grouping_by_normalised_text(spark, odd_docs):
    index = DigestIndex(spark, run_dir(spark, "index"), buckets=4)
    check([(r.doc_id, r.text) for r in odd_docs.collect()], index.deduplicate(odd_docs, "a").collect())


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    index = DigestIndex(spark, run_dir(spark, "index"))
    check([(r.doc_id, r.text) for r in docs.collect()], index.deduplicate(docs, "a").collect())


def test_later_batches_lose_to_the_index(spark, odd_docs, no_docs):
    path = run_dir(spark, "index")
    assert DigestIndex(spark, path, buckets=4).deduplicate(no_docs, "none").count() == 0
    first = DigestIndex(spark, path, buckets=4).deduplicate(odd_docs.where("doc_id = 1"), "first")
    assert [r.kept for r in first.collect()] == [True]
    second = DigestIndex(spark, path, buckets=4).deduplicate(odd_docs.where("doc_id in (1, 2, 8)"), "second")
    assert {r.doc_id: (r.keep_id, r.kept) for r in second.collect()} == {1: (1, False), 2: (1, False), 8: (8, True)}
    assert DigestIndex(spark, path, buckets=4).read().count() == 2
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]


def test_a_failed_batch_can_run_again(spark, odd_docs, monkeypatch):
    """The run fails after the index took its texts and before anyone has the result."""
    path = run_dir(spark, "index")
    DigestIndex(spark, path, buckets=4).deduplicate(odd_docs.where("doc_id = 8"), "first")

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(exact_dedup, "join_groups", fail)
        DigestIndex(spark, path).deduplicate(odd_docs, "second")
    order = lambda df: sorted(map(tuple, df.collect()), key=str)
    again = order(DigestIndex(spark, path).deduplicate(odd_docs.repartition(3), "second"))
    fresh = DigestIndex(spark, run_dir(spark, "index"), buckets=4)
    fresh.deduplicate(odd_docs.where("doc_id = 8"), "first")
    assert again == order(fresh.deduplicate(odd_docs, "second"))
    assert fresh.read().count() == DigestIndex(spark, path).read().count()


def test_reopening_keeps_the_buckets(spark):
    texts = spark.range(200).selectExpr("id as doc_id", "cast(id as string) as text")
    path = run_dir(spark, "index")
    DigestIndex(spark, path, buckets=4).deduplicate(texts, "first")
    reopened = DigestIndex(spark, path, buckets=16)
    assert reopened.buckets == 4 and reopened.deduplicate(texts, "second").where("kept").count() == 0


def test_copies_of_a_common_text_are_counted_before_they_are_moved(spark):
    """A text in a third of all rows leaves each task as one row, so no shuffle carries its copies."""
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', cast(id as string)) as text").repartition(5)
    found = DigestIndex(spark, run_dir(spark, "index"), buckets=4).deduplicate(docs, "a")
    assert found.where("group_size = 1000 and keep_id = 2997").count() == 1000 and found.where("kept").count() == 2001
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "Aggregate" not in plan

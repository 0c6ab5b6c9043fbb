import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracerlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def key(rows):
    return sorted(rows, key=str)


def test_counts_equal_brute_force(spark, odd_docs, sf001):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        got = [(r.doc_id, *[r[n] for n in names]) for r in quality.features(docs).collect()]
        assert key(got) == key((r.doc_id, *counts(r.text)) for r in docs.collect())


@pytest.mark.parametrize("k,n,p", [(0, 10, 0.1), (3, 100, 0.05), (7, 5000, 0.002), (90, 10000, 0.01)])
def test_binomial_tail_is_exact(spark, k, n, p):
    want = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(want, rel=1e-9)


def test_cutoffs_spare_good_documents(spark):
    """Made-up texts: junk full of symbols is rejected, good texts stay, a stratum with few labels keeps all."""
    good = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i}###" for i in range(60))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, junk).otherwise(good).alias("text"),
                                    F.when(F.col("id") < 40, "rare").otherwise("common").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = {(r.lang, r.junk): r.kept for r in quality.judge(docs, labels).join(docs.drop("text"), "doc_id")
            .groupBy("lang", (F.col("doc_id") % 4 == 0).alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept == {("common", True): 0, ("common", False): 1, ("rare", True): 1, ("rare", False): 1}


def test_every_language_gets_a_cutoff(spark):
    """Made-up texts: 300 good labels in each of four languages are enough to reject their junk."""
    good = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"word{i}###" for i in range(60))
    docs = spark.range(1600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, junk).otherwise(good).alias("text"),
                                    F.concat(F.lit("lang"), F.floor(F.col("id") / 400)).alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = quality.judge(docs, labels).where("kept").groupBy("stratum").agg(F.count("*").alias("n"), F.count_if(F.col("n_symbols") > 0).alias("junk"))
    assert sorted(map(tuple, kept.collect())) == [(f"lang{i}", 300, 0) for i in range(4)]


def test_rules_share_the_risk(spark):
    """Made-up texts: symbols and exclamation marks each mark junk and 3.75% of the good texts, so only one rule fits in 5%."""
    marked = lambda mark: " ".join(f"word{i}{mark}" for i in range(60))
    part = F.col("id") % 100   # below 20 junk
    text = (F.when((part < 10) | part.between(20, 22), marked("###")).when((part < 20) | part.between(23, 25), marked("!!!"))
            .otherwise(marked("")))
    docs = spark.range(10000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 100 >= 20).cast("int").alias("quality"))
    good = F.col("doc_id") % 100 >= 20
    rejected = quality.judge(docs, labels).where("not kept").agg(F.count_if(good), F.count_if(~good)).first()
    assert tuple(rejected) == (300, 1000)


def test_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    found = quality.judge(odd_docs, labels)
    assert found.count() == odd_docs.count()
    assert {r.doc_id for r in found.where("kept").collect()} == {1, 2, None, 6, 7, 11}   # 8 repeats itself
    assert quality.good_documents(odd_docs, labels).columns == odd_docs.columns
    assert quality.good_documents(odd_docs, labels).count() == 7
    assert quality.judge(no_docs, labels).count() == 0

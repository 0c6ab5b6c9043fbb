import numpy as np
from pyspark.sql import functions as F

from tracerlens.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 2
    found = language.identify(docs.where(held), docs.where(~held)).join(
        docs.select("doc_id", F.col("lang").alias("truth"), "text"), "doc_id").toPandas()
    right = found["lang"] == found["truth"]
    assert right.mean() > 0.97 and found["score"].between(0, 1).all()
    assert right[found["accepted"]].mean() >= right.mean() and found["accepted"].mean() > 0.8


def test_odd_rows(spark, odd_docs, no_docs):
    found = language.identify(odd_docs, odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id for r in found if r.lang == "und"} == {3, 4, 9}
    assert {r.lang for r in language.identify(odd_docs, no_docs).collect()} == {"und"}
    assert language.identify(no_docs, odd_docs).count() == 0


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Straße über 7 Brücken, " * 50
    whole = language.histogram(text)
    monkeypatch.setattr(language, "PIECE", 97)
    pieces = language.histogram(text)
    assert np.abs(whole - pieces).sum() < 0.1 * whole.sum()

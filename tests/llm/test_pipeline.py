from pyspark.sql import functions as F

import corpus_pipeline


def run(spark, docs, sf_dir):
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf_dir)
        sizes.append(docs.count())
        assert stage is corpus_pipeline.STAGES[-1][1] or docs.columns == columns
    return docs, sizes


def test_all_stages_on_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, sizes = run(spark, table, sf001)
    assert table.count() > sizes[0] > sizes[1] >= sizes[2] and sizes[3] == sizes[4] > 0
    assert docs.where(F.size("ids") == 0).count() == 0
    assert corpus_pipeline.run(spark, sf001).count() == sizes[-1]


def test_odd_rows(spark, odd_docs, no_docs, sf001):
    """Only the base rules decide here, as the labels of the table are for other documents."""
    docs, sizes = run(spark, odd_docs.withColumn("doc_id", -F.col("doc_id")), sf001)
    assert sizes[:3] == [7, 5, 4]   # a row is repeated, and two texts differ in one accent
    assert run(spark, no_docs, sf001)[1] == [0] * 5

"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes the documents its predecessor
kept and the folder of the source tables; ``run`` writes every step's result as
Parquet in the shared folder before the next one reads it, so a lost executor
costs at most the step it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracerlens.llm import exact_dedup, mixing, quality, sentencepiece, simhash
from tracerlens.sources.storage import run_dir, stored
from tracerlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a risk-controlled cutoff."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per text, compared without the case of A-Z."""
    return exact_dedup.DigestIndex(spark, run_dir(spark, "digest-index")).new_documents(docs, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of SimHash fingerprints linked by up to two bits."""
    return simhash.one_per_group(docs, shingle=3, reach=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return sentencepiece.encode(docs, sentencepiece.read_model(), "doc_id", "source", "lang").drop("starts", "ends")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs

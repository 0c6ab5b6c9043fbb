"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_dir
from ..sources.tables import read_table
from . import alignment, exact_dedup, infill, language, mixing, passages, quality, secrets, sentencepiece, simhash, toxicity, warc


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, comparing whole texts without the case of A-Z."""
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "digest-index"))
    found = index.deduplicate(read_table(spark, data_dir, "documents"), "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 in turn takes from each document."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the base and the risk-controlled rules."""
    return quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("stratum").alias("lang"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the group that links of up to two bits form."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC with revisit records, then read every record back."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("source_id"), F.col("url").alias("uri"), F.col("html").alias("body"))
    return warc.read_archives(warc.archive_without_repeats(pages)).select(
        F.col("source_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"),
                        "score", "accepted")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = toxicity.score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                        F.size("passages").alias("n_passages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and the digest of the text they decode to."""
    model = sentencepiece.read_model()
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", sentencepiece.round_trip(F.col("text"), model).alias("t")).select("doc_id", "t.*"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds what looks like a password, key or token."""
    base = F.array(*[F.lit(r.kind) for r in secrets.BASE])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[of_kind(r.kind) for r in secrets.BASE],
        F.sha2(listed(F.filter("spans", lambda s: F.array_contains(base, s["kind"]))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, and digests of the result and the text rebuilt from it."""
    found = infill.fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
                        F.char_length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer's tokens meet in each document, and how common their pairs are."""
    found = alignment.align(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))

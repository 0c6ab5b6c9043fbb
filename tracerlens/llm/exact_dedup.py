"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new
documents is first reduced to one row per digest and stored (partial aggregation, so a text
copied into a third of all rows costs each task one row). Only then do the digests meet
the index, by a sort-merge join that leaves the index in place, and those it lacks are appended.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import versioned
from ..sources.storage import stored
from .rows import join_groups, text_key, with_decisions


def normalised(text: str = "text") -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``path`` is a shared folder; opening it again, also in another session,
    continues the same index. ``buckets`` counts when the index is first made and is kept with it:
    choose it so that a bucket of the final index fits a task. One batch may be added at a time.
    """

    SCHEMA = "digest STRING, keep_id BIGINT, batch STRING"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        version, made_with = versioned.current_version(spark, path)
        if version is None:
            made_with = {"buckets": buckets}
            versioned.write_text(spark, f"{path}/{versioned.COMMITS}/000001.json", made_with)
        self.buckets = made_with["buckets"]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    @contextmanager
    def table(self) -> Iterator[str]:
        """The index under a name in the catalog, which alone lets Spark use its buckets. The name goes afterwards, the files stay."""
        name = "digest_index_" + hashlib.md5(self.path.encode()).hexdigest()[:16]
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({self.SCHEMA}) USING parquet
                           CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'""")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def deduplicate(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the new texts of ``docs`` to the index and tell for each row whether it stays.

        ``batch`` names this set of documents. After a failure, run it again under the same name:
        texts that it had already added still count as new, so the result is the same.

        Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``digest``
        (SHA-256 of the normalised text), ``group_size`` (rows of this batch with an
        equal text), ``keep_id`` and ``kept``. Of equal texts the largest ``doc_id``
        stays, null ids last; of rows repeated exactly, one. A text that an earlier
        batch brought stays with that batch's document. Null texts count as empty. Only ``doc_id`` and
        ``text`` are read, so other columns may have any name.
        """
        rows = stored(docs.select("doc_id", text_key().alias("text_hash"), F.sha2(normalised(), 256).alias("digest"),
                                  F.monotonically_increasing_id().alias("row_no")), "digests")
        groups = stored(rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row_no")).alias("best"), F.count("*").alias("group_size")),
                        "digest-groups")
        with self.table() as name:
            index = self.spark.read.table(name).withColumnRenamed("keep_id", "old_id").hint("merge")
            known = stored(groups.join(index, "digest", "left"), "known-digests")
            (known.where("batch is null").select("digest", F.col("best.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))
             .repartition(self.buckets, "digest")
             .write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest")
             .option("path", self.path).saveAsTable(name))
        is_new = F.coalesce(F.col("batch") == batch, F.lit(True))
        decided = known.select("digest", "group_size", F.when(is_new, F.col("best.doc_id")).otherwise(F.col("old_id")).alias("keep_id"),
                               F.when(is_new, F.col("best.row_no")).alias("keep_row"))
        return (join_groups(rows, decided, "digest", "group_size", spread_by="row_no")
                .select("doc_id", "text_hash", "digest", "keep_id", "group_size",
                        F.coalesce(F.col("keep_row") == F.col("row_no"), F.lit(False)).alias("kept")))

    def new_documents(self, docs: DataFrame, batch: str) -> DataFrame:
        """The rows of ``docs`` that stay, added to the index."""
        kept = stored(self.deduplicate(docs, batch).where("kept").select(
            "doc_id", "text_hash", (F.col("group_size")).alias("repeats")), "distinct-documents")
        return with_decisions(docs, kept).select("row.*")

"""Cleaning jobs: the cleaned response table and its partitioned, atomically replaced output."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, tabulate
from ..sources import versioned, workbooks
from ..sources.storage import shared_dir, stored
from ..sources.tables import read_responses, read_table

log = logging.getLogger(__name__)


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, missing = clean.clean_responses(read_responses(spark, data_dir))
    if missing:
        log.warning("clean_responses: contract columns absent from the export: %s", missing)
    return cleaned


def clean_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned response table made from uploaded workbooks instead of the export."""
    files = read_table(spark, data_dir, "workbooks")
    cells, _ = workbooks.ingest_workbooks(files)
    answers = stored(workbooks.workbook_responses(cells, workbooks.header_cells(files)), "workbook-responses")
    return clean.clean_responses(answers)[0]


def write_tables(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Write the cleaned table (partitioned by graduation year), the group counts and the status
    counts as new committed versions under ``root``; returns rows written per table.

    Each table is replaced atomically: a version becomes current only when its
    commit record is written after all of its files, so a failed write leaves
    the earlier version readable. The counts are made from the cleaned table just
    written, so the export is read and deduplicated once.
    """
    cleaned, _ = clean.clean_responses(responses)
    path = f"{root}/cleaned"
    v = versioned.write_version(cleaned.withColumn("grad_year_key", clean.grad_year_key())
                                .sortWithinPartitions("grad_year_key"), path, {"table": "cleaned"}, ["grad_year_key"])
    kept = spark.read.parquet(versioned.version_path(path, v))
    counts = [("cleaned", kept.count())]
    for name, df in (("group_counts", tabulate.group_count(kept)),
                     ("status_counts", tabulate.value_counts(kept, {"status": F.col("status")}).drop("column_name"))):
        v = versioned.write_version(df, f"{root}/{name}", {"table": name})
        counts.append((name, spark.read.parquet(versioned.version_path(f"{root}/{name}", v)).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the tables of this data folder, which keep their place in the shared folder from run to run."""
    of = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return write_tables(spark, read_responses(spark, data_dir), f"{shared_dir(spark)}/tables-{of}")

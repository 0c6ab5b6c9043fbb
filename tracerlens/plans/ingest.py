"""Ingest jobs: workbook cells, header binding, stacking workbook and export rows, source choice."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import project
from ..sources import workbooks as wb
from ..sources.storage import run_dir, stored
from ..sources.tables import read_responses, read_table, source_fallback as choose_source

log = logging.getLogger(__name__)


def load_workbooks(spark: SparkSession, workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Parse every workbook in parallel, write the cell table and the unreadable-file list as
    Parquet under ``out_dir``, and return the written cell table.

    Files are parsed once into a staging table; cells and problems are then
    split from it, so no workbook is opened twice.
    """
    staged = os.path.join(out_dir, "parsed")
    wb.parse_workbooks(workbooks).write.mode("errorifexists").parquet(staged)
    parsed = spark.read.parquet(staged)
    bad_dir, cells_dir = os.path.join(out_dir, "bad_files"), os.path.join(out_dir, "cells")
    parsed.where(F.col("problem").isNotNull()).select("file_name", F.col("problem").alias("reason")).write.mode(
        "errorifexists").parquet(bad_dir)
    bad_n = spark.read.parquet(bad_dir).count()
    if bad_n:
        log.warning("ingest_workbooks: %d unreadable files, listed in %s", bad_n, bad_dir)
    parsed.where(F.col("problem").isNull()).drop("problem").write.mode("errorifexists").parquet(cells_dir)
    return spark.read.parquet(cells_dir)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_workbooks(spark, read_table(spark, data_dir, "workbooks"), run_dir(spark, "workbook-cells"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = wb.header_cells(read_table(spark, data_dir, "workbooks"))
    bound = stored(project.normalize_headers(headers), "workbook-headers")
    dropped = dropped_headers(bound).agg(F.count("*").alias("n"), F.count_distinct("file_name").alias("files")).first()
    if dropped.n:
        log.warning("normalize_headers: dropped %d repeated headers in %d files", dropped.n, dropped.files)
    return bound


def dropped_headers(bound: DataFrame) -> DataFrame:
    """Headers dropped because an earlier column of the same file has the same stripped name."""
    return bound.where(~F.col("kept"))


def select_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return project.select_by_pattern(wb.header_cells(read_table(spark, data_dir, "workbooks")))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row (repeats kept) stacked with every workbook submission, with the source."""
    export = read_responses(spark, data_dir).select(
        F.lit("export").alias("source"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("sheet_row"), "response_id", "student_id")
    cells, _ = wb.ingest_workbooks(read_table(spark, data_dir, "workbooks"))
    books = wb.submissions(cells).select(F.lit("workbook").alias("source"), "file_name", "sheet_row",
                                         "response_id", "student_id")
    return export.unionByName(books)


def source_fallback(spark: SparkSession, data_dir: str, cleaned: str | None = None) -> DataFrame:
    """Response ids from the cleaned table at ``cleaned`` if readable, else from the raw export."""
    target = cleaned if cleaned is not None else os.path.join(data_dir, "cleaned.parquet")
    return choose_source(spark, target, read_responses(spark, data_dir)).select("response_id", "source")

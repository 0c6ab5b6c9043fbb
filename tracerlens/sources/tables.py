"""Reading the survey tables and choosing between a cleaned and a raw source."""

from __future__ import annotations

import logging
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def source_fallback(spark: SparkSession, cleaned: str | None, raw: DataFrame,
                    key: str = "response_id") -> DataFrame:
    """The cleaned table at ``cleaned`` if it can be read and has ``key``; else the raw rows.

    The choice is made once, when the plan is built, for the whole table; the
    output carries a ``source`` column naming it. Raw rows repeated exactly are
    counted once. Only the schema of the cleaned table is read to decide.
    """
    reason = "no cleaned location given"
    if cleaned:
        try:
            df = spark.read.parquet(cleaned)
            if key in df.columns:
                log.info("source_fallback: using cleaned table at %s", cleaned)
                return df.withColumn("source", F.lit("cleaned"))
            reason = f"cleaned table at {cleaned} has no {key} column"
        except (PySparkException, Py4JJavaError) as exc:
            reason = f"cleaned table at {cleaned} unreadable: {str(exc).splitlines()[0]}"
    log.warning("source_fallback: using raw responses (%s)", reason)
    return raw.dropDuplicates([key]).withColumn("source", F.lit("raw"))

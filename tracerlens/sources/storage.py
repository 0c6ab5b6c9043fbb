"""Where jobs keep intermediate tables, checkpoints and their own outputs.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it after a task or an
executor is lost. Only a local session with no such setting (a test or a
laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets a temporary folder."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tracerlens-"))
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, the work behind
    ``df`` runs once, and the planner sees plain scans whose joins it can split
    when a key is skewed.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives executor loss)."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)

"""Keeping the latest submission per student as exports arrive in batches or as a stream.

The stored table is the union of small parts, one per batch, each reduced to
the batch's own latest submissions. "Latest per key" of a union equals "latest
per key" of the parts' winners, so a merge writes only its batch and reading
the table picks the winners. Late rows need no watermark: a row keyed in long
after its submission time simply competes when the table is read. Once more than
``MAX_PARTS`` parts are listed, the next merge folds them into one.

Each merge commits one record (``sources.versioned``) with the parts in use and the
batches merged since parts were last folded, so records stay small; a part counts only once it
is listed. A batch still listed is skipped. An older one may be merged again without effect, as
its rows are in the table or have lost to newer ones. So replaying a batch neither loses
nor doubles it, and a part left by a failed attempt is never read.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import codebook as cb
from ..operators.dedup import drop_null_required, latest_per_key, with_submission_time
from ..sources import versioned

log = logging.getLogger(__name__)

STATE_COLUMNS = ("response_id", "student_id", "ts")
STATE_SCHEMA = "response_id bigint, student_id string, ts timestamp_ntz"
MAX_PARTS = 64


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
                exempt=cb.EXEMPT_STUDENT_IDS, max_parts: int = MAX_PARTS) -> DataFrame:
    """Merge raw export rows ``batch`` into the stored table at ``root``; returns the new table.

    Rows without a name are ignored and times are parsed; the others compete
    under the ``latest_per_key`` rules. Idempotent per ``batch_id``. A table read
    with other ``exempt`` numbers than it was merged with lacks rows.
    """
    version, record = versioned.current_version(spark, root)
    merged, parts = record.get("batches", []), record.get("parts", [])
    if batch_id in merged:
        log.info("merge_batch: batch %s already merged in version %s", batch_id, version)
        return current(spark, root, exempt)
    incoming = with_submission_time(drop_null_required(batch, ["name"])).select(*STATE_COLUMNS)
    listed = [*parts, *([version] if version else [])]
    if len(listed) >= max_parts:
        incoming, listed = incoming.unionByName(current(spark, root, exempt).select(*STATE_COLUMNS)), []
        merged = []
    latest = latest_per_key(incoming, exempt=exempt).select(*STATE_COLUMNS)
    v = versioned.write_version(latest, root, {"batches": [*merged, batch_id], "parts": listed})
    log.info("merge_batch: batch %s merged into version %d", batch_id, v)
    return current(spark, root, exempt)


def current(spark: SparkSession, root: str, exempt=cb.EXEMPT_STUDENT_IDS) -> DataFrame:
    """The stored latest-submission table (empty before the first merge)."""
    version, record = versioned.current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA + ", is_exempt boolean")
    parts = [versioned.version_path(root, v) for v in (*record["parts"], version)]
    return latest_per_key(spark.read.schema(STATE_SCHEMA).parquet(*parts), exempt=exempt)


def stream_latest(spark: SparkSession, source: str, schema, root: str, checkpoint: str,
                  files_per_trigger: int = 1, exempt=cb.EXEMPT_STUDENT_IDS):
    """Start a stream over the Parquet export folder ``source`` that merges each micro-batch
    into the table at ``root``; progress and offsets are kept in ``checkpoint``.

    Runs until the files present are processed (``availableNow``); a restart
    with the same checkpoint resumes after the last committed micro-batch, and
    a micro-batch replayed after a crash is recognised by the id that the stream keeps
    in its checkpoint and by its number. Another stream into the same table adds its rows.
    Returns the started query.
    """
    stream_id: Future[str] = Future()

    def merge(df: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, root, df, f"{stream_id.result()}-{epoch_id}", exempt=exempt)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    stream_id.set_result(query.id)
    return query


"""Latest submission per student: hand-worked rows, laws, and split independence."""

import datetime as dt

from pyspark.sql import functions as F

from tracerlens.operators.dedup import kept_submissions, latest_per_key
from tracerlens.operators.prepare import distinct_responses
from tracerlens.sources import versioned
from tracerlens.streaming.latest import STATE_SCHEMA, current, merge_batch, stream_latest

from helpers import rows_of

# Made-up submissions for the test: names, ids and times are invented.
SCHEMA = "response_id bigint, name string, student_id string, submitted_at string"
ROWS = [
    (1, "A", "61", "3/1/2022 10:00:00"),
    (2, "A", "61", "3/2/2022 09:00:00"),       # newer: kept for 61
    (3, "A", "61.0", "3/1/2022 10:00:00"),     # a different key as text
    (4, "B", "3200000000", "3/1/2022 10:00:00"),
    (5, "C", "3200000000", None),               # exempt: every row kept
    (6, None, "62", "3/9/2022 10:00:00"),       # nameless: dropped
    (7, "D", "62", "bad time"),                 # null time sorts last
    (8, "D", "62", "2022-03-01 08:00:00"),      # kept for 62
    (9, "E", None, "3/1/2022 10:00:00"),
    (10, "F", None, "3/3/2022 10:00:00"),       # all null ids are one group
    (11, "G", "63", "3/1/2022 10:00:00"),
    (12, "G", "63", "3/1/2022 10:00:00"),       # same second: smallest id wins
    (2, "A", "61", "3/2/2022 09:00:00"),        # exact copy of row 2
    (4, "B", "3200000000", "3/1/2022 10:00:00"),  # exact copy of an exempt row
]


def test_latest_per_key_hand_worked(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = kept_submissions(df).select("response_id", "student_id", "is_exempt")
    assert rows_of(out) == [(10, None, False), (11, "63", False), (2, "61", False), (3, "61.0", False),
                            (4, "3200000000", True), (5, "3200000000", True), (8, "62", False)]


def test_latest_per_key_is_idempotent_and_split_independent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = kept_submissions(df)
    twice = latest_per_key(once.drop("is_exempt"))
    assert rows_of(once.select("response_id")) == rows_of(twice.select("response_id"))
    spread = kept_submissions(df.repartition(7, F.col("response_id")))
    assert rows_of(once.select("response_id", "ts")) == rows_of(spread.select("response_id", "ts"))


def test_merging_batches_equals_a_full_rerun(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    root = str(tmp_path / "state")
    batches = [df.where(F.col("response_id") % 3 == k) for k in (2, 0, 1)]
    for i, b in enumerate(batches):
        merge_batch(spark, root, b, f"b{i}")
    merge_batch(spark, root, batches[1], "b1")      # a repeated delivery is skipped
    merge_batch(spark, root, batches[1], "again")   # the same rows under a new id change nothing
    expected = kept_submissions(df).select("response_id", "student_id", "ts", "is_exempt")
    assert rows_of(current(spark, root)) == rows_of(expected)
    assert dt.datetime(2022, 3, 2, 9, 0, 0) in [r.ts for r in current(spark, root).collect()]


def test_batches_are_appended_and_unlisted_parts_ignored(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    root = str(tmp_path / "state")
    merge_batch(spark, root, df.where(F.col("response_id") <= 4), "first")
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "state").rglob("*.parquet")}
    merge_batch(spark, root, df, "second")          # rows 2 and 4 arrive again
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    # a part written by an attempt that never committed is not part of the table
    spark.createDataFrame([(99, "3200000000", None)], STATE_SCHEMA).write.parquet(versioned.version_path(root, 99))
    expected = kept_submissions(df).select("response_id", "student_id", "ts", "is_exempt")
    assert rows_of(current(spark, root)) == rows_of(expected)


def test_parts_are_folded_past_the_limit(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    root = str(tmp_path / "state")
    for k in range(5):
        merge_batch(spark, root, df.where(F.col("response_id") % 5 == k), f"b{k}", max_parts=2)
    _, record = versioned.current_version(spark, root)
    assert record["parts"] == [] and record["batches"] == ["b4"]
    expected = kept_submissions(df).select("response_id", "student_id", "ts", "is_exempt")
    assert rows_of(current(spark, root)) == rows_of(expected)
    for k in range(5):                              # batches no longer listed arrive again
        merge_batch(spark, root, df.where(F.col("response_id") % 5 == k), f"b{k}", max_parts=2)
        assert rows_of(current(spark, root)) == rows_of(expected)


def test_streams_resume_and_add_up(spark, tmp_path):
    """A stopped stream goes on with new files, and a second stream with its own checkpoint adds its rows."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    root, source, other = (str(tmp_path / x) for x in ("state", "incoming", "other"))
    part = lambda k: df.where(F.col("response_id") % 3 == k)
    part(0).write.parquet(source)
    stream_latest(spark, source, df.schema, root, str(tmp_path / "c1")).awaitTermination()
    part(1).write.mode("append").parquet(source)
    stream_latest(spark, source, df.schema, root, str(tmp_path / "c1")).awaitTermination()
    part(2).write.parquet(other)
    stream_latest(spark, other, df.schema, root, str(tmp_path / "c2")).awaitTermination()
    expected = kept_submissions(df).select("response_id", "student_id", "ts", "is_exempt")
    assert rows_of(current(spark, root)) == rows_of(expected)


def wide(df):
    return df.select("*", *[F.concat(F.lit(f"{i} "), F.col("answer")).alias(f"answer_{i}") for i in range(10)])


def test_rows_that_occur_once_are_not_moved(spark):
    df = wide(spark.range(0, 1000, 1, 4).select(F.col("id").alias("response_id"), F.col("id").cast("string").alias("answer")))
    out = distinct_responses(df).select(F.expr("response_id div 250"), F.spark_partition_id())
    assert {tuple(r) for r in out.collect()} == {(i, i) for i in range(4)}


def test_distinct_responses_equals_distinct(spark):
    rows = [(i % 700, "same") for i in range(1000)] + [(5, "other"), (5, None), (None, "x"), (None, "x"), (None, None), (-1, "x"), (-1, "x"), (2**62, "y")]
    df = wide(spark.createDataFrame(rows, "response_id long, answer string").repartition(5))
    found = distinct_responses(df)
    assert found.columns == df.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, df.distinct().collect()))
    assert found.count() == 700 + 2 + 2 + 1 + 1

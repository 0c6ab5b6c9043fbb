import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracerlens.llm import warc


def check(rows, found):
    want, groups = Counter(), defaultdict(list)
    for r in rows:
        groups[(r.body or "").encode()].append(r.source_id)
    for payload, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i or 0), reverse=True)
        for place, i in enumerate(ids):
            again = place > 0 and len(payload) >= 1000
            want[i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", ids[0] if again else None] += 1
    assert Counter((r.source_id, r.payload_bytes, r.digest, r.record_type, r.refers_to) for r in found) == want
    bodies = {hashlib.sha1(p).hexdigest(): p for p in groups}
    assert all(r.payload is None if r.record_type == "revisit" else bytes(r.payload) == bodies[r.digest] for r in found)


def captures(spark):
    long = "é<p>\r\n\r\n" * 300
    return spark.createDataFrame(
        [(1, "http://a.example/x", long), (5, "http://b.example/ y\n", long), (3, None, long), (None, "http://c.example", long),
         (3, None, long), (6, "http://d.example", "short"), (7, "http://d.example", "short"), (8, "u", None), (9, "u", ""),
         (10, "u", "x" * 3_000_000),
         (2**60 + 1, "u", long + "!"), (2**60 + 3, "u", long + "!"), (-2**63, "u", long + "!")], "source_id long, uri string, body string")


def test_round_trip_with_odd_rows(spark):
    table = captures(spark)
    check(table.collect(), warc.read_archives(warc.archive_without_repeats(table.repartition(3))).collect())
    assert warc.read_archives(warc.archive_without_repeats(table.where("source_id = 0"))).count() == 0


def test_all_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(
        F.col("page_id").alias("source_id"), F.col("url").alias("uri"), F.col("html").alias("body"))
    check(pages.collect(), warc.read_archives(warc.archive_without_repeats(pages)).collect())


def test_damaged_payload_is_noticed(spark, tmp_path):
    files = warc.archive_without_repeats(captures(spark).where("source_id = 6"))
    from gzip import compress, decompress
    data = decompress(open(files.first().file.removeprefix("file:"), "rb").read())
    (tmp_path / "bad.warc.gz").write_bytes(compress(data.replace(b"short", b"shirt")))   # corrupted on purpose
    bad = spark.createDataFrame([(str(tmp_path / "bad.warc.gz"),)], "file string")
    with pytest.raises(Exception, match="damaged"):
        warc.read_archives(bad).collect()

import re
import time

import pytest

from tracerlens.llm import secrets

KEY = "AKIA" + "B2C3" * 4   # made up for the tests, as all credentials here
TEXTS = [None, "", f"é {KEY} and {KEY[:10]} token: 'abc' TOKEN = \"abcdefghijkl\" apikey=x api_key=0123456789abcdef01",
         f"😀{KEY}{KEY}", "deadbeefdeadbeef" * 3 + " g " + "0" * 16, "token:secret: abcdefghijklmnop", "password password=" + "x" * 12,
         "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "passwd" * 50, "PASSWORD\":\x20\x20\"longenoughvalue",
         "toKen=short toKen=longenoughvalue" * 40, "xoxb-1234567890-abc", "secr et=abcdefghijklmnop"]


def brute(text):
    spans = []
    for place, rule in enumerate(secrets.BASE + secrets.TOKENS):
        pattern = rule.pattern.replace("{16,}", "+") if rule.kind == "hex" else rule.pattern
        least = 16 if rule.kind == "hex" else rule.least
        spans += [(m.start(), place, m.end(), rule.kind) for m in re.finditer(pattern, text or "", re.ASCII) if len(m[rule.group]) >= least]
    return [(kind, a, b) for a, _, b, kind in sorted(spans)]


def test_equals_scanning_everything(spark, odd_docs, no_docs, sf001):
    planted = spark.createDataFrame([(i % 9 or None, t) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string")
    for docs in (planted, odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in secrets.find_secrets(docs).collect())
        assert got == sorted((str(r.doc_id), brute(r.text)) for r in docs.collect())
    assert secrets.find_secrets(no_docs).count() == 0


def test_many_matches_in_one_text(spark):
    """Made-up keys; ten times the matches may take about ten times as long, not a hundred times."""
    def seconds(n):
        text = f"é {KEY} token=abcdefghijkl{KEY} " * (n // 3)
        table = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        spans = secrets.find_secrets(table).first().spans
        took = time.monotonic() - start
        assert [tuple(s) for s in spans] == brute(text)
        return took

    seconds(30)
    few, many = seconds(10_000), seconds(100_000)
    assert many < 30 * few


@pytest.mark.parametrize("pattern,query", [
    ("abcd", [[{"abc", "bcd"}]]), ("(?:abc|xyz)+", [[{"abc"}, {"xyz"}]]), ("ab[0-9]cd", []), ("ab?cde", [[{"abc", "bcd", "cde"}, {"acd", "cde"}]]),
    ("abc.*def", [[{"abc"}], [{"def"}]]), ("(abc)*", []), ("abc|de", []), ("ABC[xy]", [[{"abc", "bcx"}, {"abc", "bcy"}]])])
def test_trigram_queries(pattern, query):
    assert [[set(o) for o in options] for options in secrets.trigram_query(pattern)] == query

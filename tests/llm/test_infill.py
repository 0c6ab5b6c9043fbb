import hashlib
import re

from pyspark.sql import functions as F

from tracerlens.llm import infill, queries

ODD = [None, "", "a", "é", "ab cd", "😀ab😀😀c", "<P>x", "x<M", "12345678", "abcdefgh", "abcdefgh" * 9 + "ü", "\x00z\x7f@[`{AZaz",
       "ab", "cd", "  \n", "<", "P><S", "x" * 100_000, "é1 " * 50_000, "ñ\u0080߿ࠀ￿\U0010ffff"]


def brute(doc_id, text):
    """The same rearrangement, walked unit by unit."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", prefix, middle
    return doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", prefix, middle


def same(docs):
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(infill.fill_in_middle(docs).collect()) == order(brute(r.doc_id, r.text) for r in docs.collect())


def test_equals_walking_the_units(spark, odd_docs, no_docs):
    same(odd_docs)
    same(no_docs)
    same(spark.createDataFrame([(i % 57 or None, t) for i, t in enumerate(ODD * 20)], "doc_id long, text string").coalesce(1))


def test_query_on_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(i, n, form, None if p is None else len(p), None if m is None else len(m), sha(out), sha(text or ""))
            for (i, n, form, out, p, m), text in ((brute(r.doc_id, r.text), r.text) for r in docs.collect())]
    found = queries.infill_digests(spark, sf001)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_restoring(spark):
    rows = spark.createDataFrame([("<P>a<S>c<M>b", "psm"), ("<S><<P><M>", "spm"), ("<P>a", "plain")], "output string, form string")
    assert [r[0] for r in rows.select(infill.restored(F.col("output"), F.col("form"))).collect()] == ["abc", "<", "<P>a"]

import re
from collections import defaultdict

import pytest

from tracerlens.llm import addresses
from tracerlens.llm.addresses import Rule

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def split(url):
    if url is None or "://" not in url:
        return "", "", ""
    host, path, query = re.match(r"([^/?#]*)([^?#]*)(\??[^#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path, query


def own_rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def brute(pages, links):
    """Walk from every address to all that links join it to."""
    name = lambda url: None if not split(url)[0] else (split(url)[0], split(url)[1] or "/", split(url)[2])
    near, rule_of = defaultdict(set), {}
    for a, b in links:
        if name(a) and name(b):
            near[name(a)].add(name(b)), near[name(b)].add(name(a))
            rule_of |= {n: own_rule(*n[:2]) for n in (name(a), name(b))}
    out = []
    for page_id, url in pages:
        host, path, _ = split(url)
        rule, verdict = own_rule(host, path), "allow"
        seen, todo = {name(url)}, [name(url)]
        while todo:
            new = near[todo.pop()] - seen
            seen, todo = seen | new, todo + list(new)
        verdicts = {rule_of[n].verdict for n in seen if rule_of.get(n)}
        if decides := rule or own_rule(host, path or "/"):
            verdict = decides.verdict
        elif verdicts == {"block"}:
            verdict = "block"
        out.append((page_id, host, path, rule and rule.host + rule.path, verdict))
    return sorted(out, key=str)


PAGES = [(1, "http://a.NET/x"), (2, "https://www.example.net/en/1"), (3, "http://x.com/1"), (4, "http://x.com/2?q=1#top"), (5, "http://x.com/3"),
         (6, None), (7, "x.net/y"), (8, "http://example.com/de/"), (9, "http://example.com"), (9, "http://example.com"), (None, "http://y.org/fr/a"),
         (11, "http://y.org/2"), (12, "http://notexample.net?a/en/"), (13, "ftp://É.Example.com/de/://"), (14, ""), (15, "http://x.com/2#other"),
         (16, "HTTP://x.com/lone\n"), (17, "://"), (18, "http://net"), (19, "http://x.com/" + "long/" * 20_000), (20, "http://x.com/20")]
LINKS = [("http://x.com/1", "http://gone.com/"), ("http://gone.com", "https://a.net/x"), ("http://x.com/2?q=1", "http://x.com/1"),
         ("http://y.org/2", "http://y.org/fr/a"), ("http://x.com/3", "http://x.com/3"), ("http://y.org/2", "http://b.net/"), (None, "http://x.com/3"),
         ("http://x.com/3", "no address"), ("http://x.com/20", "http://never-crawled.net/"), ("http://example.com/", "http://example.com/de/"),
         ("http://x.com/20", "http://never-crawled.net/")]


def judged(spark, pages, links):
    table = spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "1 as node", "2 as host", "3 as verdict")
    return sorted(map(tuple, addresses.judge(table, spark.createDataFrame(links, "from_url string, to_url string"), RULES).collect()), key=str)


def test_equals_walking_all_links(spark):
    found = judged(spark, PAGES, LINKS)
    assert found == brute(PAGES, LINKS)
    assert {r[0] for r in found if r[4] == "block"} == {1, 3, 4, 8, 9, 12, 13, 18, 20}
    assert judged(spark, PAGES, []) == brute(PAGES, [])
    assert judged(spark, [], LINKS) == []


def test_long_chains_and_hot_targets(spark):
    """Half of the pages form one chain that ends at a blocked page; the others redirect to one allowed page."""
    pages = [(i, f"http://x.com/{i}") for i in range(400)] + [(400, "http://c.net/"), (401, "http://example.net/en/")]
    links = [(f"http://x.com/{i}", f"http://x.com/{i + 1}" if i < 199 else "http://c.net") for i in range(200)]
    links += [(f"http://x.com/{i}", "http://example.net/en/") for i in range(200, 400)]
    found = judged(spark, pages, links)
    assert found == brute(pages, links) and sum(r[4] == "block" for r in found) == 201


@pytest.mark.parametrize("html,target", [
    ('<link href="https://b.example/1" rel="canonical">', "https://b.example/1"), ("<LINK REL=canonical HREF=/p>", "http://a.example/p"),
    ('<meta http-equiv="refresh" content="0; url=//c.example/">', "http://c.example/"), ("<meta name=x content='0;url=/no'>", None),
    ("<link rel='stylesheet' href='/no'>", None), ("<link rel=canonical href='page.html'>", None), (None, None), ("", None)])
def test_links_declared_in_pages(spark, html, target):
    pages = spark.createDataFrame([("http://A.example/x", html)], "url string, html string")
    assert [r.to_url for r in addresses.declared_links(pages).collect()] == ([target] if target else [])

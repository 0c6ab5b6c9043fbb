"""Filtering web pages by address, aliases included.

Rules allow or block hosts and parts of them. A page can escape a rule by having
another address: one that redirects to a blocked page, or whose
document names one as its canonical address. Such links join addresses to
groups, found as connected components by joins. A blocked address blocks
all of its group, except what a rule allows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.storage import stored
from .rows import join_groups, let


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def parts(url: Column) -> Column:
    """Struct of ``host`` (A-Z lower-cased), ``path`` and ``query``; all empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    piece = lambda r, i: F.regexp_extract(r, r"^([^/?#]*)([^?#]*)(\??[^#]*)", i)
    return let(F.coalesce(rest, F.lit("")), lambda r: F.struct(
        F.translate(piece(r, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        piece(r, 2).alias("path"), piece(r, 3).alias("query")))


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null; of equally long ones, one that allows."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(str(r)), r.verdict == "allow", str(r))):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def page_path(of: Column) -> Column:
    """The path that is asked for: an empty one means ``/``."""
    return F.when(of["path"] == "", "/").otherwise(of["path"])


def node(of: Column) -> Column:
    """What aliases are compared by: a digest of host, path and query, as scheme and fragment lead to the same page."""
    return F.when(of["host"] != "", F.md5(F.concat(of["host"], page_path(of), of["query"])))


def declared_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` of the canonical links and refresh redirects in ``html`` of ``pages``.

    Addresses may be absolute or start with ``/`` or ``//``; others are left out.
    """
    tags = lambda name, what: F.filter(F.regexp_extract_all("html", F.lit(f"(?i)(<{name}\\s[^>]*>)")), lambda t: F.regexp_like(t, F.lit(what)))
    value = lambda pattern: lambda t: F.regexp_extract(t, pattern, 1)
    found = F.concat(F.transform(tags("link", r"(?i)\srel\s*=\s*[\"']?canonical\b"), value(r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)")),
                     F.transform(tags("meta", r"(?i)\shttp-equiv\s*=\s*[\"']?refresh\b"), value(r"(?i)[;,\s]\s*url\s*=\s*['\"]?([^\"'\s>]+)")))
    target = (F.when(F.contains("to", F.lit("://")), F.col("to")).when(F.startswith("to", F.lit("//")), F.concat(F.lit("http:"), "to"))
              .when(F.startswith("to", F.lit("/")), F.concat(F.lit("http://"), parts(F.col("from_url"))["host"], F.col("to"))))
    return (pages.where("url is not null and html is not null").select(F.col("url").alias("from_url"), F.explode(found).alias("to"))
            .select("from_url", target.alias("to_url")).where("to_url is not null"))


def alias_verdicts(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``node`` and ``verdict`` of every linked address in a group that a rule decides; an allowed address outweighs blocked ones."""
    end = lambda url: let(parts(F.col(url)), lambda p: F.struct(
        node(p).alias("node"), first_rule(p["host"], page_path(p), rules)["verdict"].alias("verdict")))
    ends = stored(links.select(end("from_url").alias("a"), end("to_url").alias("b")).where("a.node <> b.node").distinct(), "address-links")
    groups = stored(components(ends.select("a.node", "b.node").toDF("a", "b")), "address-groups")
    ruled = ends.select(F.explode(F.array("a", "b")).alias("e")).where("e.verdict is not null").groupBy("e.node").agg(F.max("e.verdict").alias("own"))
    decided = (groups.join(ruled, "node").groupBy("root")
               .agg(F.when(F.bool_or(F.col("own") == "allow"), "allow").otherwise("block").alias("verdict")))
    return groups.join(stored(decided, "group-verdicts"), "root").select("node", "verdict")


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for every row of ``pages``.

    The longest rule that fits an address decides. Without one, an address gets the
    verdict of its aliases: joined to it by ``links`` (``from_url``, ``to_url``)
    in any number of steps, over pages or addresses that are none. If rules allow some aliases and
    block others, it is allowed, as it is if no rule fits any. An address without a path is an alias
    of the one with ``/``. ``rules`` is a short
    list; each costs every address a comparison. Null addresses, and those without
    ``://``, have no aliases and are allowed; so are links with such an end left out.
    Repeated rows are judged one by one. Only ``page_id`` and ``url`` are read.
    """
    rows = stored(pages.select("page_id", F.monotonically_increasing_id().alias("row_no"), parts(F.col("url")).alias("p"))
                  .select("page_id", "row_no", "p.host", "p.path", node(F.col("p")).alias("node"),
                          first_rule(F.col("p.host"), F.col("p.path"), rules).alias("own"),
                          first_rule(F.col("p.host"), page_path(F.col("p")), rules)["verdict"].alias("of_page")), "addresses")
    open_ = F.when(F.col("of_page").isNull(), F.col("node"))
    aliases = stored(alias_verdicts(links, rules).join(
        rows.where("of_page is null and node is not null").groupBy("node").agg(F.count("*").alias("pages")), "node"), "alias-verdicts")
    return (join_groups(rows.withColumn("node", open_), aliases.withColumnRenamed("verdict", "of_alias"), "node", "pages", spread_by="row_no")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "of_page", "of_alias", F.lit("allow")).alias("verdict")))

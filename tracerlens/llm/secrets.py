"""Secrets in texts, found through an inverted index of trigrams.

A regular expression that must match certain literal text can only match where
the trigrams of that text occur. Each rule's pattern is turned into a Boolean query over
trigrams; the query is answered from postings (trigram, document), and the
pattern itself runs only on the documents that are left. A rule without any
such trigram runs on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored
from .rows import let


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    """Matches whose ``group`` has fewer characters do not count."""


BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
TOKENS = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
"""Token formats whose prefixes their issuers publish."""

MOST_STRINGS = 64
"""A pattern part that stands for more strings than this puts no condition on trigrams."""


def literal_runs(parsed) -> list[set[str]]:
    """For each stretch of a parsed pattern that stands for a few strings only, those strings in lower case."""
    runs, run = [], {""}
    for op, arg in parsed:
        some = strings(op, arg)
        joined = {a + b for a in run for b in some} if some else set()
        if joined and len(joined) <= MOST_STRINGS:
            run = joined
            continue
        runs += [run, *inner_runs(op, arg)]
        run = some or {""}
    return [*runs, run]


def strings(op, arg) -> set[str]:
    """All strings a part of a pattern stands for, in lower case, or none if they are too many to list."""
    name = str(op)
    if name == "LITERAL":
        return {chr(arg).lower()}
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if name == "SUBPATTERN":
        return whole(arg[3])
    if name == "BRANCH":
        options = [whole(p) for p in arg[1]]
        return set().union(*options) if all(options) else set()
    if name == "MAX_REPEAT" and arg[1] == 1:
        return whole(arg[2]) | ({""} if arg[0] == 0 else set())
    return set()


def whole(parsed) -> set[str]:
    runs = literal_runs(parsed)
    return runs[0] if len(runs) == 1 else set()


def inner_runs(op, arg) -> list[set[str]]:
    """Runs inside a part that must occur but stands for too many strings."""
    if str(op) == "SUBPATTERN":
        return literal_runs(arg[3])
    return literal_runs(arg[2]) if str(op) == "MAX_REPEAT" and arg[0] > 0 else []


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold for ``pattern`` to match: all of the conditions, each any of its options, each all its trigrams."""
    query = []
    for run in literal_runs(re._parser.parse(pattern)):
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in options:   # a string under three characters asks for nothing
            query.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))
    return query


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row per ``trigram`` and text that holds it in any case (``key``); only ``trigrams`` are indexed."""
    held = let(F.lower("text"), lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(low, t)))
    return stored(docs.select("key", F.explode(held).alias("trigram")), "trigram-postings")


def candidates(docs: DataFrame, rules) -> DataFrame:
    """``key`` of the texts that some rule may match, with the kinds of those rules."""
    terms = [(r.kind, part, option, len(held), t) for r in rules for part, options in enumerate(trigram_query(r.pattern))
             for option, held in enumerate(options) for t in sorted(held)]
    if not terms:
        return docs.select("key", F.array().cast("array<string>").alias("kinds")).limit(0)
    parts = {r.kind: len(trigram_query(r.pattern)) for r in rules}
    names = ("kind", "part", "option", "terms", "trigram")
    table = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, term)]) for term in terms])))
    needed = F.create_map(*[F.lit(x) for kind, n in parts.items() for x in (kind, n)])
    return stored(postings(docs, sorted({t[4] for t in terms})).join(F.broadcast(table), "trigram")
                  .groupBy("key", "kind", "part", "option", "terms").count().where("count >= terms")
                  .groupBy("key", "kind").agg(F.count_distinct("part").alias("parts"))
                  .where(F.col("parts") == needed[F.col("kind")])
                  .groupBy("key").agg(F.collect_set("kind").alias("kinds")), "secret-candidates")


def running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it, by adding what is 1, 2, 4, ... places before, so that long arrays take little longer."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + F.lit(1.0))).cast("int"))
    add = lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0)))
    return F.aggregate(steps, numbers, add)


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's leftmost matches: each ends after the texts between matches and the matches up to it."""
    pattern = F.lit(rule.pattern)
    found = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    spans = let(F.struct(gaps.alias("gaps"), found(0).alias("all"), (found(rule.group) if rule.group else F.lit(None)).alias("values")), lambda m: let(
        running_sums(F.transform(m["all"], lambda n, i: n + F.get(m["gaps"], i))), lambda ends: F.filter(
            F.transform(ends, lambda end, i: F.when(
                F.get(m["values"] if rule.group else m["all"], i) >= rule.least,
                F.struct((end - F.get(m["all"], i)).alias("start"), F.lit(place).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind")))),
            F.isnotnull)))
    return F.when(F.regexp_like(text, pattern), spans)


def find_secrets(docs: DataFrame, rules=BASE + TOKENS) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``: kind, start and end (code points, end exclusive) by start.

    Matches of one rule do not overlap; those of different rules may. Null texts
    have no spans. Texts are told apart by a hash of id and text, so null and
    repeated ids are fine; rows with equal hashes share candidates, which are verified anyway.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(keyed, [r for r in rules if trigram_query(r.pattern)]).withColumnRenamed("key", "of")
    spans = [matches(F.col("text"), r, i) for i, r in enumerate(rules)]
    possible = [s if not trigram_query(r.pattern) else F.when(F.array_contains("kinds", r.kind), s) for r, s in zip(rules, spans)]
    everything = F.sort_array(F.flatten(F.array_compact(F.array(*possible))))
    return (keyed.join(found, F.col("key") == F.col("of"), "left")
            .select("doc_id", everything.alias("found"))
            .select("doc_id", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                      s["end"].alias("end"))).alias("spans")))

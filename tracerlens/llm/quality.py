"""Quality rules whose cutoffs come with a guarantee.

Fixed base rules reject texts that are too short or mostly repeat themselves.
Further rules reject a text when a share (symbols, exclamation marks,
repeated lines or words) exceeds a cutoff. Cutoffs are chosen on one half of the labelled
documents and used only if the other half shows, by an exact binomial test, that
together they reject no more than the allowed part of good documents of that
stratum; all strata of a run share one error budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored
from .rows import WORD, let, text_key, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7)

SHARES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
"""What each cutoff rule compares with its cutoff, in SQL."""


def repeated_window_words(words: Column) -> Column:
    """Words inside a window of three that occurs twice or more in ``words``, first ones included.

    Windows are compared by a 64-bit hash. Most texts repeat none, which their
    distinct hashes show. In the others, sorting (hash, place) pairs brings equal
    windows together, so the cost stays near linear however repetitive a text is.
    """
    hashes = lambda ws: F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
                                    lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    pairs = lambda hs: F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda pairs_, w, k: F.coalesce(F.get(pairs_, k)["h"] == w["h"], F.lit(False))
    repeated = lambda ps: F.filter(ps, lambda w, k: same(ps, w, k - 1) | same(ps, w, k + 1))
    places = lambda found: F.sort_array(F.transform(found, lambda w: w["i"]))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.coalesce(F.least(F.get(at, k + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, step: total + step)
    return let(let(words, hashes), lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0))
               .otherwise(let(pairs(hs), lambda ps: let(places(repeated(ps)), covered))))


def features(docs: DataFrame) -> DataFrame:
    """Counts the rules use, one row per row of ``docs``: ``doc_id``, ``text_hash``, ``stratum`` (``lang``) and counts.

    A null text has no words. Symbols are ``#*$%&|<>``. A line with a word that
    equals an earlier line of its text is a duplicate line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    worded = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    lines = let(worded, lambda ls: F.struct(F.size(ls).alias("n"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("dup")))
    of_words = let(words_of("text"), lambda ws: F.struct(
        F.size(ws).alias("n"), F.length(F.array_join(ws, "")).alias("chars"), repeated_window_words(ws).alias("repeat")))
    return (docs.select("doc_id", F.col("lang").alias("stratum"), text_key().alias("text_hash"), text.alias("text"))
            .select("doc_id", "stratum", "text_hash", of_words.alias("w"), lines.alias("l"),
                    count(r"[#*$%&|<>]").alias("n_symbols"), count("!").alias("n_exclamations"))
            .select("doc_id", "stratum", "text_hash", F.col("w.n").cast("long").alias("n_words"),
                    F.col("w.chars").cast("long").alias("word_chars"), "n_symbols",
                    F.col("l.dup").cast("long").alias("n_dup_lines"), F.col("w.repeat").cast("long").alias("n_repeat_words"),
                    F.col("l.n").cast("long").alias("n_lines"), "n_exclamations"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n``) at rate ``p``, exactly; 1 where ``k`` is above the mean, which no test accepts."""
    first = F.struct((n * F.log1p(F.lit(-p))).alias("log_term"), F.exp(n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["log_term"] + F.log((n - j + 1) / j) + F.log(F.lit(p / (1 - p)))
        return F.struct(term.alias("log_term"), (acc["total"] + F.exp(term)).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(steps, first, add, lambda acc: acc["total"]))


def cutoffs(counts: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The best safe cutoffs per stratum, from labelled documents (``quality`` 1 good, 0 bad).

    With confidence ``1 - error`` over all strata together (Bonferroni), the rules
    jointly reject at most ``risk`` of the good documents of a stratum, beyond those
    that the base rules reject. One half of the labels puts the useful cutoffs of all
    rules in order, those that cost the fewest good documents first. The other half
    tests how many of them can be used together: each step rejects all that the one
    before it did, so the tests of a stratum need no correction among themselves. Of
    the safe steps the one with the largest surplus of bad over good documents caught
    wins. A stratum with too few labels gets no cutoff. Documents labelled both ways
    count as bad, null labels are left out. Returns ``stratum`` and a map ``cutoff``
    by rule, null for a rule that is not used.
    """
    labelled = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality is not null")
    broken = F.array_compact(F.array(*[
        F.when(F.expr(share) > cutoff, F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")))
        for rule, share in SHARES.items() for cutoff in CUTOFFS]))
    seen = stored(counts.where(~base_failed()).join(labelled, "doc_id")
                  .groupBy("stratum", (F.xxhash64("doc_id", F.lit("half")) % 2 == 0).alias("tests"), broken.alias("broken"))
                  .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")),
                  "quality-labels")
    milder = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, -1)
    steps = stored(seen.where("not tests").select("stratum", "good", "bad", F.explode("broken").alias("b"))
                   .groupBy("stratum", "b.rule", "b.cutoff").agg(F.sum("good").alias("rejected"), F.sum("bad").alias("caught"))
                   .withColumn("surplus", F.col("caught") - F.col("rejected"))
                   .withColumn("before", F.max("surplus").over(milder)).where("surplus >= greatest(before, 1)")
                   .groupBy(F.col("stratum").alias("of"))
                   .agg(F.sort_array(F.collect_list(F.struct("rejected", (-F.col("caught")).alias("gain"), "rule",
                                                             (-F.col("cutoff")).alias("strictness"), "cutoff"))).alias("steps")),
                   "quality-steps")
    strata = max(steps.count(), 1)
    hit = F.transform("steps", lambda s: F.exists("broken", lambda b: (b["rule"] == s["rule"]) & (b["cutoff"] == s["cutoff"])))
    so_far = Window.partitionBy("stratum").orderBy("step")
    among = lambda n: F.sum(F.when(F.col("step") > 0, F.col(n)).otherwise(0)).over(so_far)
    used = lambda rule: F.filter(F.slice("steps", 1, F.col("step")), lambda s: s["rule"] == rule)
    lowest = [c for rule in SHARES for c in (F.lit(rule), F.array_min(F.transform(used(rule), lambda s: s["cutoff"])))]
    return (seen.join(steps, F.col("stratum").eqNullSafe(F.col("of")))
            .withColumn("step", F.array_position(hit, True).cast("int"))   # the first that rejects them, 0 for none
            .groupBy("stratum", "steps", "step")
            .agg(F.sum(F.when(F.col("tests"), F.col("good")).otherwise(0)).alias("good"), F.sum(F.expr("bad - good")).alias("surplus"))
            .select("stratum", "steps", "step", among("good").alias("rejected"), among("surplus").alias("surplus"),
                    F.sum("good").over(Window.partitionBy("stratum")).alias("n"))
            .where("step > 0 and surplus > 0")
            .where(binomial_tail(F.col("rejected"), F.col("n"), risk) <= error / strata)
            .groupBy("stratum").agg(F.max_by(F.struct("steps", "step"), F.struct("surplus", -F.col("step"))).alias("best"))
            .select("stratum", "best.*").select("stratum", F.create_map(*lowest).alias("cutoff")))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The counts of ``features`` with ``base_failed`` and ``kept`` for every row of ``docs``.

    Reads ``doc_id``, ``lang`` and ``text`` of ``docs`` and ``doc_id`` and
    ``quality`` of ``labels``; either may be empty. Null languages form one stratum.
    """
    counts = stored(features(docs), "quality-features")
    safe = stored(cutoffs(counts, labels, risk, error), "quality-cutoffs").withColumnRenamed("stratum", "of")
    broken = F.lit(False)
    for rule, share in SHARES.items():
        broken = broken | F.coalesce(F.expr(share) > F.col("cutoff")[rule], F.lit(False))
    return (counts.join(safe, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop("of", "cutoff"))


def good_documents(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that pass every rule, repeated ones as often as they occur."""
    passed = stored(judge(docs, labels, risk, error).where("kept").select("doc_id", "text_hash", "stratum").distinct(), "quality-kept")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), text_key().alias("_hash"), F.col("lang").alias("_lang"))
    same = (F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")) & F.col("_lang").eqNullSafe(F.col("stratum")))
    return keyed.join(passed, same, "left_semi").select("row.*")

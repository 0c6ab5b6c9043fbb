"""Helpers the text operators share: word patterns, row keys and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than space, tab, line feed, vertical tab, form feed and return."""

SPACE = " \t\n\x0b\x0c\r"

MOST_HOT_KEYS = 1000


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: str) -> Column:
    """The words of a non-null text, in order."""
    inner = F.btrim(F.col(text), F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def text_key(text: str = "text") -> Column:
    """A 64-bit hash that, with ``doc_id``, tells the rows of a table of documents apart."""
    return F.xxhash64(F.col(text))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Left-join every row to the one ``groups`` row of its non-null text ``key``.

    ``groups`` must be a stored table with one row per key and the number of its
    rows in ``size``. Keys that hold over 1/1000 of all rows are joined by
    broadcast, of which there can be no more than a thousand; their rows then go
    through the ordinary join under keys of their own, made from ``spread_by``,
    and so spread over all tasks.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * MOST_HOT_KEYS > total
    values = F.struct(*[c for c in groups.columns if c != key])
    hot = groups.where(is_hot).select(F.col(key).alias("_hot_key"), values.alias("_hot"))
    rest = groups.where(~is_hot).select(F.col(key).alias("_rest_key"), values.alias("_rest"))
    spread = F.concat(F.lit("~"), F.coalesce(F.col(spread_by).cast("string"), F.lit("")))
    found = (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
             .withColumn("_join_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(spread))
             .join(rest, F.col("_join_key") == F.col("_rest_key"), "left")
             .withColumn("_group", F.coalesce("_hot", "_rest")))
    return found.select(*[F.col(c) for c in rows.columns], "_group.*")


def with_decisions(docs: DataFrame, decisions: DataFrame, *use: str) -> DataFrame:
    """The full rows of ``docs`` that ``decisions`` lists, in a struct ``row``, with its columns ``use``.

    ``decisions`` is a stored table of unique ``doc_id`` and ``text_hash`` (see
    ``text_key``) with the number of such rows in ``repeats``. Rows repeated
    exactly come back once. Packing the row keeps any column of ``docs``, clashing
    names included. Only this join moves texts between executors.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), text_key().alias("_hash"))
    found = keyed.join(decisions, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))
    if decisions.where(F.col("repeats") > 1).head(1):
        found = found.dropDuplicates(["_id", "_hash"])
    return found.select("row", *use)

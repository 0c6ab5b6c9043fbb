"""Matching typed place names to the names of a gazetteer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITE_SPACE, strip


def known_place(c, names: Sequence[str], short_forms: Mapping[str, str] | None = None) -> Column:
    """The one of ``names`` that a typed answer means, else null.

    Case and repeated or outer white space do not matter. An answer equal to a name or to a key of
    ``short_forms`` gives that name. Otherwise the nearest name counts, by single-character insertions, deletions and
    replacements, if they are at most a fifth of its length and no other name is as near.
    ``names`` is a list of places, such as a country's provinces, that does not grow with the answers.
    """
    folded = {" ".join(n.lower().split()): n for n in reversed(names)}
    if not folded:
        return F.lit(None).cast("string")
    equal = F.create_map(*[F.lit(x) for pair in {**folded, **(short_forms or {})}.items() for x in pair])
    widest = max(map(len, folded)) // 5

    def nearest(text: Column) -> Column:
        near = F.array(*[F.struct(F.levenshtein(text, F.lit(f), widest).alias("edits"), F.lit(len(f) // 5).alias("most"), F.lit(n).alias("name"))
                         for f, n in folded.items()])
        ranked = F.array_sort(F.filter(near, lambda p: p["edits"] >= 0))
        first, second = F.get(ranked, F.lit(0)), F.get(ranked, F.lit(1))
        alone = second.isNull() | (second["edits"] > first["edits"])
        return F.when((first["edits"] <= first["most"]) & alone, first["name"])

    text = F.lower(F.regexp_replace(strip(c), f"[{WHITE_SPACE}]+", " "))
    match = F.transform(F.array(text), lambda t: F.coalesce(F.element_at(equal, t), nearest(t)))   # folds the text once
    return F.when(text.isNotNull(), F.get(match, F.lit(0)))

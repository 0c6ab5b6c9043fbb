"""Fill-in-the-middle rearrangement of texts for training code and prose models.

A text is cut at two of its units into prefix, middle and suffix, which are put
in an order that shows a model both ends before the middle. A unit is a
run of the letters A-Z and a-z or any other single character, so no word is torn.

The cuts are found without walking the text: its UTF-8 bytes are read as 64-bit words, some
arithmetic marks each byte that ends a unit, the marks are counted per word, and
a cut is a binary search for its word and a small select inside it. A whole
batch of texts is one array, so no step runs per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

EACH = 0x0101010101010101
"""A word with 1 in each of its bytes."""
TOP = np.uint64(0x80 * EACH)
LOW = np.uint64(0x7F * EACH)


def each(byte: int) -> np.uint64:
    return np.uint64(byte * EACH)


def followed_by(marks: np.ndarray) -> np.ndarray:
    """Marks (in the top bit of each byte) moved to the byte before."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


def unit_ends(data: np.ndarray) -> np.ndarray:
    """The top bit of each byte that ends a unit, for UTF-8 read as words and zero after its end."""
    lower = (data & LOW) | each(0x20)
    letter = (lower + each(0x80 - ord("a"))) & ~(lower + each(0x80 - ord("z") - 1)) & ~data & TOP
    inside = data & ~(data << np.uint64(1)) & TOP   # 10xxxxxx continues a character
    return TOP & ~followed_by(inside) & ~(letter & followed_by(letter))


class Units:
    """Counts and finds unit ends in a batch of texts, given as UTF-8 bytes and the places where texts end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.zeros(len(data) // 8 + 1, np.uint64)
        padded.view(np.uint8)[:len(data)] = data
        self.ends = unit_ends(padded)
        last = offsets[1:][np.diff(offsets) > 0] - 1   # a text ends its last unit, whatever the next one begins with
        np.bitwise_or.at(self.ends, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many units end before a byte."""
        below = (np.uint64(1) << (8 * (place & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[place >> 3] + np.bitwise_count(self.ends[place >> 3] & below)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte after the ``n``-th unit, 0 for none."""
        word = np.maximum(np.searchsorted(self.before, n) - 1, 0)
        rest = (n - self.before[word]).astype(np.uint64)
        counts = (self.ends[word] >> np.uint64(7)) * np.uint64(EACH)   # each byte: units ended up to it in its word
        short = ~((counts | TOP) - rest * np.uint64(EACH)) & TOP
        return np.where(n > 0, 8 * word + np.bitwise_count(short) + 1, 0)


def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text and the bytes before the smaller and the larger cut.

    ``first`` and ``second`` are any non-negative numbers; modulo ``n + 1`` they
    are the units before a cut.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    units = Units(data, offsets - offsets[0])
    before = units.rank(starts)
    n = units.rank(offsets[1:] - offsets[0]) - before
    cuts = np.sort([first.to_numpy() % (n + 1), second.to_numpy() % (n + 1)], axis=0)
    places = [np.where(c > 0, units.select(before + c) - starts, 0) for c in cuts]
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (n, *places)], ["n", "from", "to"])


def rearranged(form: Column, prefix: Column, middle: Column, suffix: Column, text: Column) -> Column:
    return (F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(text))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange about ``percent`` of the texts, ``suffix_first`` percent of them with the suffix in front.

    Returns per row of ``docs``: ``doc_id``, ``n`` (units), ``form`` (``psm``, ``spm``
    or ``plain``), ``output``, and ``prefix`` and ``middle``, null for plain. A text
    stays plain if it is empty or null or holds one of the markers, and by chance otherwise.
    All chances come from a hash of seed and ``doc_id``, so reruns agree and rows with
    equal ids share them; null ids count as an empty one. Only ``doc_id`` and ``text`` are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    find = F.arrow_udf(cut, "struct<n: bigint, `from`: bigint, `to`: bigint>")
    piece = lambda start, end: F.substring(F.col("text").cast("binary"), start + 1, end - start).cast("string")
    start, end = F.col("cut.from").cast("int"), F.col("cut.to").cast("int")
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (chance(2) % 100 >= percent), "plain")
            .when(chance(3) % 100 < suffix_first, "spm").otherwise("psm"))
    moved = F.col("form") != "plain"
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
            .select("doc_id", "text", form.alias("form"), find("text", chance(0), chance(1)).alias("cut"))
            .select("doc_id", F.col("cut.n").alias("n"), "form", "text", piece(F.lit(0), start).alias("prefix"),
                    piece(start, end).alias("middle"), piece(end, F.octet_length("text")).alias("suffix"))
            .select("doc_id", "n", "form", rearranged(*map(F.col, ("form", "prefix", "middle", "suffix", "text"))).alias("output"),
                    F.when(moved, F.col("prefix")).alias("prefix"), F.when(moved, F.col("middle")).alias("middle")))

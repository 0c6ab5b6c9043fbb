"""Which tokens of one tokenizer stand for which of another, and how common each pair is.

Tokenizer A is a byte-level BPE, B a SentencePiece model; both cover the bytes of a space and the text.
Tokens that share a byte are linked. Where tokens of both end, a text falls
into groups that translate into each other.

A first pass encodes the texts and counts, for every pair of ids, the documents that
link it. The distinct pairs get a minimal perfect hash; tasks turn counts into
dense vectors in hash order, which are summed as a tree. A second pass aligns the
stored ids again and looks the counts up. Counts for ``PAIRS_AT_ONCE`` pairs are sent to
the tasks at a time; a corpus with more takes several such passes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..sources.storage import stored
from .pair_index import SCHEMA, PairIndex, build_block
from .piece_merges import PieceMerges, merges
from .sentencepiece import SPACE, read_model

PAIRS_AT_ONCE = 1 << 22
"""Most pairs whose counts the tasks hold, 20 bytes each."""
PAIRS_PER_BLOCK = 1 << 17
PAIRS_PER_TASK = 1 << 20
"""Pairs that a task counts before it passes some on."""
TOKENS_AT_ONCE = 100_000
PIECE = 1 << 16
"""Counts of a vector that travel as one row."""
FAN_IN = 16
"""Vectors that one step of the tree adds."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where the byte-level model splits texts before it merges bytes."""
LONG_GAP = 100_000
"""White space of this length makes the fast encoder fail."""

TOKENS = "doc_id long, a binary, b binary, n_best long, count_sum long"
"""Ids are packed into bytes (see ``id_type``): as arrays they take several times the memory on their way between files and tasks."""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.b = byte_level, SentencePieceProcessor(model_proto=pieces)
        spec, value = json.loads(byte_level), byte_of_character()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.a, self.merged_b = merges(ranks, SPLIT), PieceMerges.of(pieces, self.b)
        of_id = {i: token for token, i in ranks.items()}
        self.bytes_a = pa.array([of_id.get(i, b"") for i in range(max(of_id) + 1)], pa.binary())
        self.bytes_b = pa.array([bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                                 else self.b.id_to_piece(i).encode().replace(SPACE, b" ") for i in range(len(self.b))], pa.binary())
        self.sizes = [np.diff(np.frombuffer(x.buffers()[1], np.int32)) for x in (self.bytes_a, self.bytes_b)]

    @cached_property
    def thorough(self) -> Tokenizer:
        """Gives the same ids as ``a`` at a fifth of its speed, but for any text."""
        out = Tokenizer.from_str(self.byte_level)
        out.encode_special_tokens = True
        return out

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none if the text is empty or either does not cover exactly a space and the text."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        spaced = " " + text
        long_gap = len(text) >= LONG_GAP and re.search(r"\s{%d}" % LONG_GAP, spaced)
        a = self.thorough.encode(spaced, add_special_tokens=False).ids if long_gap else self.a.encode_to_numpy(spaced, disallowed_special=())
        want = spaced.encode()
        b = self.merged_b.encode(spaced) if self.merged_b and SPACE not in want else self.b.encode(text)
        a, b = np.asarray(a).astype(np.int32), np.asarray(b, np.int32)
        covers = all(joined(names, ids) == want for names, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if covers else (none, none)


def joined(names: pa.Array, ids: np.ndarray) -> bytes:
    """The names of all ids, one after another."""
    return bytes(names.take(pa.array(ids)).buffers()[2] or b"")


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


@dataclass
class Alignment:
    """Links and groups of the tokens of several texts, whose ids are given one text after another."""
    link_a: np.ndarray
    link_b: np.ndarray
    """The token of each link, by place. Links are in text order."""
    closes: np.ndarray
    """Whether a link is the last of its group."""
    end: np.ndarray
    """The byte after each link."""

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, sizes: list[np.ndarray]) -> Alignment:
        """Each byte where a token ends closes one link, that of the two tokens before it."""
        ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
        marks = np.zeros(ends[0][-1] + 1 if len(a) else 1, np.uint8)
        marks[ends[0]] |= 1
        marks[ends[1]] |= 2
        end = np.flatnonzero(marks)
        held = marks[end]
        before = lambda bit: np.cumsum(held & bit > 0) - (held & bit > 0)
        return cls(before(1), before(2), held == 3, end)


def id_type(sizes: list[np.ndarray]) -> np.dtype:
    """The smallest type that holds every id of both vocabularies."""
    return np.min_scalar_type(max(map(len, sizes)) - 1)


def slices(batches: Iterator[pa.RecordBatch], packed: np.dtype) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Parts of about ``TOKENS_AT_ONCE`` tokens of token tables, with the ids of all their texts and how many each text has."""
    for batch in batches:
        lengths = [pc.binary_length(batch[c]).to_numpy() // packed.itemsize for c in ("a", "b")]
        part = (np.cumsum(lengths[0]) - lengths[0]) // TOKENS_AT_ONCE
        for first, last in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
            some = batch.slice(first, last - first)
            ids = [np.frombuffer(b"".join(some[c].to_pylist()), packed).astype(np.int32) for c in ("a", "b")]
            yield some, ids, [n[first:last] for n in lengths]


def texts_of_links(aligned: Alignment, a: np.ndarray, n_a: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the links of each text end."""
    ends = np.concatenate([[0], np.cumsum(sizes[a])])[np.cumsum(n_a)]
    return np.searchsorted(aligned.end, ends, "right")


def count_pairs(tokens: DataFrame, sizes: list[np.ndarray]) -> DataFrame:
    """``key`` (id of A times the size of B's vocabulary plus id of B) of linked ids and ``n``, the documents with it; several rows per key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        ids, width = map(len, sizes)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

        for _, (a, b), (n_a, _) in slices(batches, id_type(sizes)):
            aligned = Alignment.of(a, b, sizes)
            text = np.repeat(np.arange(len(n_a)), np.diff(texts_of_links(aligned, a, n_a, sizes[0]), prepend=0))
            keys = a[aligned.link_a].astype(np.int64) * width + b[aligned.link_b]
            once = np.unique(text * (ids * width) + keys) % (ids * width)
            held.append(np.unique(once, return_counts=True))
            if sum(len(k) for k, _ in held) > PAIRS_PER_TASK:
                held = [merged()]
                if len(held[0][0]) > PAIRS_PER_TASK // 2:
                    yield pa.record_batch([*map(pa.array, held.pop())], ["key", "n"])
        if held:
            yield pa.record_batch([*map(pa.array, merged())], ["key", "n"])

    return stored(tokens.select("a", "b").mapInArrow(run, "key long, n long"), "pair-counts")


@dataclass
class Counts:
    """In how many documents each pair of a range of A's ids is linked."""
    index: PairIndex
    block: np.ndarray
    """Block of the index per id of A, -1 outside the range."""
    width: int
    counts: np.ndarray | None = None
    best: np.ndarray | None = None
    """The highest count per id of A."""

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.index.find(a.astype(np.int64) * self.width + b, self.block[a])


def ranges(keys: DataFrame, width: int, ids: int) -> list[np.ndarray]:
    """Blocks of A's ids by number of distinct pairs, for one range of up to ``PAIRS_AT_ONCE`` pairs after another.

    Reads one number per id of A. All pairs of an id are in one block.
    """
    per_id = keys.groupBy((F.col("key") / width).cast("long").alias("a")).count().toPandas()
    n = np.zeros(ids, np.int64)
    n[per_id["a"]] = per_id["count"]
    before = np.cumsum(n) - n
    turn = before // PAIRS_AT_ONCE
    block = before % PAIRS_AT_ONCE // PAIRS_PER_BLOCK
    blocks = [np.where((turn == t) & (n > 0), block, -1) for t in np.unique(turn[n > 0])]
    return [np.where(b >= 0, np.searchsorted(np.unique(b[b >= 0]), b), -1) for b in blocks]


def summed(vectors: DataFrame, branches: int) -> DataFrame:
    """Add the vectors (``piece``, ``branch`` and ``counts``) of all branches, at most ``FAN_IN`` per task and step."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(counts=[np.sum([*rows["counts"]], axis=0)])

    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = (vectors.withColumn("branch", F.col("branch") % branches).groupBy("piece", "branch")
                   .applyInPandas(add, "piece long, branch long, counts array<long>"))
    return vectors


def count_table(pairs: DataFrame, keys: DataFrame, block: np.ndarray, width: int) -> Counts:
    """Hash the pairs of one range of ids and bring their counts into hash order."""
    spark = pairs.sparkSession
    ids = np.flatnonzero(block >= 0)
    low, high = int(ids[0]) * width, int(ids[-1] + 1) * width
    of_id = spark.createDataFrame(pd.DataFrame({"a": ids, "block": block[ids]}), "a long, block long")
    in_range = lambda df: df.where(F.col("key").between(low, high - 1))
    built = (in_range(keys).withColumn("a", (F.col("key") / width).cast("long")).join(F.broadcast(of_id), "a")
             .select("block", "key").groupBy("block").applyInPandas(build_block, SCHEMA).toPandas())
    table = Counts(PairIndex.of(built), block, width)
    sent, size = spark.sparkContext.broadcast(table), len(table.index.keys)
    tasks = spark.sparkContext.defaultParallelism

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, branch = np.zeros(size, np.int64), 0
        for batch in batches:
            key = batch["key"].to_numpy()
            np.add.at(counts, sent.value.find(key // width, key % width), batch["n"].to_numpy())
            branch = batch["task"][0].as_py()
        for i in range(0, size, PIECE):
            if (part := counts[i:i + PIECE]).any():
                yield pa.record_batch([pa.array([i // PIECE]), pa.array([branch]), pa.array([part], pa.list_(pa.int64()))], ["piece", "branch", "counts"])

    vectors = (in_range(pairs).coalesce(tasks).withColumn("task", F.spark_partition_id().cast("long"))
               .mapInArrow(fill, "piece long, branch long, counts array<long>"))
    found = summed(vectors, tasks).toPandas().sort_values("piece")
    sent.destroy()
    table.counts = np.concatenate([*found["counts"]])
    table.best = np.zeros(len(block), np.int64)
    np.maximum.at(table.best, table.index.keys // width, table.counts)
    return table


def group_texts(a: np.ndarray, b: np.ndarray, aligned: Alignment, names: pa.Array) -> tuple[bytes, np.ndarray]:
    """The groups of all texts as ``a1,a2|b1;`` and so on, and where each token's name ends in it.

    ``names`` holds every id three times: before a comma, a bar and a semicolon.
    """
    last = np.flatnonzero(aligned.closes)
    ends = [x[last] + 1 for x in (aligned.link_a, aligned.link_b)]   # tokens of each up to the end of each group
    out = np.zeros(len(a) + len(b), np.int64)
    for ids, mine, others, mark in ((a, ends[0], np.concatenate([[0], ends[1]])[:-1], 1), (b, ends[1], ends[0], 2)):
        size = np.diff(mine, prepend=0)
        name = ids.astype(np.int64) * 3
        name[mine - 1] += mark
        out[np.arange(len(ids)) + np.repeat(others, size)] = name
    text = names.take(pa.array(out))
    return bytes(text.buffers()[2] or b""), np.frombuffer(text.buffers()[1], np.int32)[:len(out) + 1]


def look_up(tokens: DataFrame, table: Counts, sizes: list[np.ndarray], last: bool) -> DataFrame:
    """Align again and add what the counts in ``table`` say; the last time, all results instead of ids."""
    sent = tokens.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([f"{i}{mark}" for i in range(max(map(len, sizes))) for mark in ",|;"]) if last else None
        for some, (a, b), (n_a, n_b) in slices(batches, id_type(sizes)):
            aligned = Alignment.of(a, b, sizes)
            until = texts_of_links(aligned, a, n_a, sizes[0])
            id_a, id_b = a[aligned.link_a], b[aligned.link_b]
            here = np.flatnonzero(sent.value.block[id_a] >= 0)
            count = np.zeros(len(id_a), np.int64)
            if len(here):
                count[here] = sent.value.counts[sent.value.find(id_a[here], id_b[here])]
            per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[until], prepend=0)
            best = some["n_best"].to_numpy() + per_text((count > 0) & (count == sent.value.best[id_a]))
            total = some["count_sum"].to_numpy() + per_text(count)
            if not last:
                yield pa.record_batch([some["doc_id"], some["a"], some["b"], pa.array(best), pa.array(total)], ["doc_id", "a", "b", "n_best", "count_sum"])
                continue
            text, ends = group_texts(a, b, aligned, names)
            ends = ends[np.cumsum(n_a.astype(np.int64) + n_b)]
            groups = [text[i:max(i, j - 1)].decode() for i, j in zip(np.concatenate([[0], ends[:-1]]), ends)]
            yield pa.record_batch([some["doc_id"], *map(pa.array, (n_a.astype(np.int64), n_b.astype(np.int64), per_text(aligned.closes),
                                                                   np.diff(until, prepend=0), best, total, groups))], RESULT.replace(",", "").split()[::2])

    return tokens.mapInArrow(run, RESULT if last else TOKENS)


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of both tokenizers meet in every row of ``docs`` (``doc_id`` and ``text`` are read).

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (ids as ``a1,a2|b1;a3|b2``), ``count_sum``, the sum over links of how many rows of ``docs`` link
    the same two ids, and ``n_best``, the links whose count is the highest of their A id, ties included.
    A text has no tokens, and all is zero and empty, if it is null or empty or if
    the tokens of A or B do not spell a space and the text. Repeated rows count as documents of their own.
    ``byte_level`` and ``pieces`` are paths, by default of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        models = file.read(), read_model(pieces)
    use = lambda: tokenizers(*models)
    sizes = use().sizes
    packed = id_type(sizes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, found, tokens = 0, [], 0
            for i, text in enumerate(batch["text"]):
                found.append(use().encode(text.as_py()))
                tokens += len(found[-1][0])
                if tokens >= TOKENS_AT_ONCE or i + 1 == len(batch):
                    lists = [pa.array([ids.astype(packed).tobytes() for ids in column], pa.binary()) for column in zip(*found)]
                    zeros = pa.array(np.zeros(len(found), np.int64))
                    yield pa.record_batch([batch["doc_id"].slice(first, len(found)), *lists, zeros, zeros], ["doc_id", "a", "b", "n_best", "count_sum"])
                    first, found, tokens = i + 1, [], 0

    tokens = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, TOKENS), "aligned-tokens")
    pairs = count_pairs(tokens, sizes)
    keys = stored(pairs.select("key").distinct(), "distinct-pairs")
    ids, width = map(len, sizes)
    turns = ranges(keys, width, ids)
    for block in turns[:-1]:
        tokens = stored(look_up(tokens, count_table(pairs, keys, block, width), sizes, last=False), "counted-tokens")
    table = count_table(pairs, keys, turns[-1], width) if turns else Counts(None, np.full(ids, -1), width, np.zeros(0, np.int64), np.zeros(ids, np.int64))
    return look_up(tokens, table, sizes, last=True)

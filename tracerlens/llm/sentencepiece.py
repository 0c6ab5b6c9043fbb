"""SentencePiece encoding with the original byte span of every piece.

A model first normalises text: at each place the longest entry of its compiled
character map is replaced, and everything else stays. Doing that here, rather
than leaving it to the library alone, records which source bytes each normalised byte comes
from. Pieces cover the normalised text one after another, so their running
length, looked up in that record, gives the span of the source each stands for.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁".encode()
"""The character that stands for a space inside pieces."""


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: a double-array trie of the sources, then the targets.

    Each unit of the trie holds an offset to its children, the byte that leads to
    it and whether a source ends there; the value of such a source is the place
    of its target, which ends with a zero byte.
    """
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units, targets = np.frombuffer(compiled, "<u4", size // 4, 4).tolist(), compiled[4 + size:]
    below = lambda unit: (unit >> 10) << ((unit & 1 << 9) >> 6)
    found, todo = {}, [(b"", below(units[0]))]
    while todo:
        source, place = todo.pop()
        for byte in range(1, 256):
            at = place ^ byte
            if at < len(units) and units[at] & 0x800000FF == byte:
                child = at ^ below(units[at])
                if units[at] >> 8 & 1:
                    start = units[child] & 0x7FFFFFFF
                    found[source + bytes([byte])] = targets[start:targets.index(b"\0", start)]
                todo.append((source + bytes([byte]), child))
    return found


TOKENS_AT_ONCE = 500_000


class Encoder:
    """Encodes and decodes as the library does, and aligns pieces with the source."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.map = character_map(spec.normalizer_spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        firsts = {source.decode()[0] for source in self.map}
        self.mapped = re.compile("[" + "".join(map(re.escape, sorted(firsts))) + "]") if firsts else None
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.squeeze = spec.normalizer_spec.remove_extra_whitespaces
        self.escape = SPACE if spec.normalizer_spec.escape_whitespaces else b" "
        is_byte = [self.library.is_byte(i) for i in range(len(self.library))]
        self.lengths = np.array([1 if b else len(self.library.id_to_piece(i).encode()) for i, b in enumerate(is_byte)])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it comes from."""
        source = text.encode()
        chunks, starts, at = [], [], 0
        if self.mapped:
            place = last = 0
            for found in self.mapped.finditer(text):
                place, last = place + len(text[last:found.start()].encode()), found.start()
                if place < at:
                    continue
                size = next((n for n in range(min(self.longest, len(source) - place), 0, -1) if source[place:place + n] in self.map), 0)
                if size:
                    target = self.map[source[place:place + size]]
                    chunks += [source[at:place], target]
                    starts += [np.arange(at, place), np.full(len(target), place)]
                    at = place + size
        out = b"".join([*chunks, source[at:]])
        origin = np.concatenate([*starts, np.arange(at, len(source) + 1)])
        return self.spaced(out, origin)

    def spaced(self, text: bytes, origin: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Drop outer and repeated spaces if the model does, add its first space, and write spaces as it does."""
        data = np.frombuffer(text, np.uint8)
        if self.squeeze and len(data):
            space = data == 32
            keep = ~space | ~np.concatenate([[True], space[:-1]])
            words = np.flatnonzero(~space)
            keep[words[-1] + 1 if len(words) else 0:] = False
            end = origin[len(data)] if not len(words) or words[-1] + 1 == len(data) else origin[words[-1] + 1]
            data, origin = data[keep], np.append(origin[:-1][keep], end)
        if self.prefix and len(data):
            data, origin = np.concatenate([[32], data]), np.concatenate([origin[:1], origin])
        times = np.where(data == 32, len(self.escape), 1)
        return (data.astype(np.uint8).tobytes().replace(b" ", self.escape),
                np.concatenate([np.repeat(origin[:-1], times), origin[-1:]]))

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """The ids of a text, without begin or end marks, and their source spans."""
        ids = self.library.encode(text)
        return ids, self.spans(text, ids)

    def spans(self, text: str, ids: list[int]) -> np.ndarray:
        """Start and end byte in ``text`` of each piece; a piece that stands for no source byte is empty."""
        if not ids:
            return np.zeros((0, 2), int)
        normal, origin = self.normalise(text)
        unknown = self.library.unk_id()
        lengths = self.lengths[ids]
        if unknown in ids:   # an unknown piece covers what its text in the library's own output covers
            pieces = self.library.encode(text, out_type=str)
            lengths = np.where(np.array(ids) == unknown, [len(p.encode()) for p in pieces], lengths)
        ends = np.cumsum(lengths)
        if ends[-1] != len(normal):
            raise ValueError("pieces do not cover the normalised text")
        return np.stack([origin[np.concatenate([[0], ends[:-1]])], origin[ends]], axis=1)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the ``ids`` of ``text`` and, as ``starts`` and ``ends``, each piece's source bytes.

    Null texts count as empty. A task passes its rows on after every
    ``TOKENS_AT_ONCE`` tokens, so its memory does not grow with the length of many texts.
    """
    parts = ("ids", "starts", "ends")
    rest = docs.select(*keep)
    schema = StructType([*rest.schema.fields, *[StructField(c, ArrayType(IntegerType())) for c in parts]])

    def frame(batch: pa.RecordBatch, first: int, found: list[tuple]) -> pa.RecordBatch:
        lists = [pa.array(column, pa.list_(pa.int32())) for column in zip(*found)]
        some = batch.slice(first, len(found))
        return pa.RecordBatch.from_arrays([*some.columns[:-1], *lists], [*keep, *parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, found, tokens = 0, [], 0
            for i, text in enumerate(batch.column(batch.num_columns - 1)):
                ids, spans = encoder(model).encode(text.as_py() or "")
                found.append((np.array(ids, np.int32), *spans.T.astype(np.int32)))
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield frame(batch, first, found)
                    first, found, tokens = i + 1, [], 0
            if found:
                yield frame(batch, first, found)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def decode(ids: Column, model: bytes) -> Column:
    """The text that a list of ids stands for."""
    @F.pandas_udf("string")
    def of(lists: pd.Series) -> pd.Series:
        return pd.Series([encoder(model).library.decode(x.tolist()) for x in lists], dtype=object)

    return of(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Encode and decode a text in one step and return only what tells results apart; null counts as empty.

    Struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text) and ``covered``, the source bytes
    that the pieces' spans cover.
    """
    digest = lambda some: hashlib.sha256(some.encode()).hexdigest()

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, covered: long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        use, out = encoder(model), []
        for t in texts:
            ids, spans = use.encode(t or "")
            out.append((len(ids), digest(",".join(map(str, ids))), digest(use.library.decode(ids)),
                        int((spans[:, 1] - spans[:, 0]).sum())))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered"])

    return of(text)

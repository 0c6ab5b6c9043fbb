"""WARC archives without repeated payloads.

Captures are first archived as they come, one gzip member per record. Then only
their headers (digest, place in the archive) are shuffled by payload digest to
find the record that stands for each payload, and deduplicated archives are
written from the first ones: a response keeps its payload, a repeated one
becomes a revisit record whose fresh headers name the original.

Tasks write files of their own and report them in their rows, so a file that a
lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections import namedtuple
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import run_dir, stored
from .rows import join_groups

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 64 << 20
"""Size of source archives, in compressed bytes, that one task rewrites into one file."""

HEADERS = "source_id long, record_id string, uri string, digest string, payload_bytes long"
Header = namedtuple("Header", [c.split()[0] for c in HEADERS.split(", ")])
PLACES = f"{HEADERS}, file string, offset long, length long"


def pack(fields: dict[str, object], block: bytes, level: int) -> bytes:
    """One record as a gzip member; fields that are None are left out."""
    lines = [f"{k}: {v}" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", level, mtime=0)


def unpack(record: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of an unzipped record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def fields_of(row: Header, kind: str, date: str) -> dict[str, object]:
    """Fresh WARC fields; the payload's length and the source's own id are extension fields."""
    return {"WARC-Type": kind, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date, "WARC-Target-URI": row.uri,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
            "WARC-Payload-Length": row.payload_bytes,
            "WARC-Source-ID": row.source_id}


def whole(ids: Iterable[str | None]) -> pd.array:
    """Ids as exact numbers. They come as text, since pandas turns a column with nulls into floating-point numbers."""
    return pd.array([None if i is None else int(i) for i in ids], "Int64")


class Archive:
    """An archive that one task writes, opened at its first record."""

    def __init__(self, folder: str):
        self.uri, self.out, self.offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        if self.out is None:
            store, path = fs.FileSystem.from_uri(self.uri)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            self.out = store.open_output_stream(path, compression=None)
        self.out.write(record)
        self.offset += len(record)
        return self.uri, self.offset - len(record), len(record)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def archive(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``source_id``, ``uri`` and ``body`` (text) as response records; returns their headers and places."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = Archive(folder)
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                payload = (r.body or "").encode("utf-8", "replace")
                uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", r.uri or "about:blank")
                head = Header(r.source_id, uuid.uuid4().urn, uri, hashlib.sha1(payload).hexdigest(), len(payload))
                rows.append((*head, *out.add(pack(fields_of(head, "response", date), HTTP_HEAD + payload, 1))))
            yield pd.DataFrame(rows, columns=[*Header._fields, "file", "offset", "length"]).assign(
                source_id=whole(r[0] for r in rows))
        out.close()

    return stored(captures.select(F.col("source_id").cast("string"), "uri", "body").mapInPandas(write, PLACES), "warc-headers")


def resolve_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original`` (``source_id``, ``record_id`` and ``uri``) to records that repeat another's payload.

    Of equal payloads of at least ``min_bytes`` the record with the largest
    ``source_id`` (null last, ties by record id) is the original. Only headers are
    shuffled, reduced to one row per digest first.
    """
    originals = stored(headers.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
                       .agg(F.count("*").alias("captures"), F.max(F.struct("source_id", "record_id", "uri")).alias("original")),
                       "warc-originals")
    is_other = F.col("original.record_id") != F.col("record_id")
    return join_groups(headers, originals, "digest", "captures", spread_by="record_id").select(
        *headers.columns, F.when(is_other, F.col("original")).alias("original"))


def deduplicated(resolved: DataFrame, folder: str) -> DataFrame:
    """Rewrite archived records into new archives with fresh headers; returns the new files (``file``).

    Ranges of records go to tasks in archive order, so each task reads its
    archives front to back, one record in memory at a time.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    total = resolved.agg(F.sum("length")).first()[0] or 0
    tasks = max(total // ARCHIVE_BYTES + 1, resolved.sparkSession.sparkContext.defaultParallelism)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, source = Archive(folder), None, None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.original_record:
                    fields = fields_of(r, "revisit", date) | {
                        "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{r.original_record}>",
                        "WARC-Refers-To-Target-URI": r.original_uri,
                        "WARC-Refers-To-Source-ID": r.original_id}
                    out.add(pack(fields | {"Content-Type": "application/http; msgtype=response"}, HTTP_HEAD, 6))
                    continue
                if r.file != name:
                    store, path = fs.FileSystem.from_uri(r.file)
                    name, source = r.file, store.open_input_file(path)
                _, block = unpack(gzip.decompress(source.read_at(r.length, r.offset)))
                fields = fields_of(r, "response", date) | {"Content-Type": "application/http; msgtype=response"}
                out.add(pack(fields, block, 6))
        out.close()
        if out.out is not None:
            yield pd.DataFrame({"file": [out.uri]})

    flat = resolved.withColumn("source_id", F.col("source_id").cast("string")).select(
        "*", F.col("original.source_id").cast("string").alias("original_id"), F.col("original.record_id").alias("original_record"),
                           F.col("original.uri").alias("original_uri")).drop("original")
    return stored(flat.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
                  .mapInPandas(write, "file string"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the archives in ``file``: type, ids, digest (hex SHA-1), and the payload (null for revisits).

    Archives are streamed; a payload that does not match its digest raises ValueError.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                rows, size = [], 0
                for fields, block in records(file):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
                    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} in {file} is damaged")
                    rows.append((fields.get("WARC-Source-ID"), fields["WARC-Type"], fields["WARC-Target-URI"], digest,
                                 int(fields["WARC-Payload-Length"]), fields.get("WARC-Refers-To-Source-ID"), payload))
                    size += len(block)
                    if size > 8 << 20:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["source_id", "record_type", "uri", "digest", "payload_bytes", "refers_to", "payload"])
        return out.assign(**{c: whole(r[i] for r in rows) for c, i in (("source_id", 0), ("refers_to", 5))})

    return files.repartition(max(files.count(), 1)).mapInPandas(
        read, "source_id long, record_type string, uri string, digest string, payload_bytes long, refers_to long, payload binary")


def records(file: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and blocks of one archive, read as a stream."""
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as data:
        while line := data.readline():
            head = line
            while (line := data.readline()) != b"\r\n":
                head += line
            length = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", head)[1])
            yield unpack(head + b"\r\n" + data.read(length + 4))


def archive_without_repeats(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Archive ``captures`` (``source_id``, ``uri``, ``body``) with revisit records for repeated payloads.

    Returns the files written, under the shared folder. Null bodies count as
    empty, null addresses become ``about:blank``; rows repeated exactly are separate captures.
    """
    folder = run_dir(captures.sparkSession, "warc")
    headers = archive(captures, f"{folder}/captured")
    return deduplicated(resolve_revisits(headers, min_bytes), f"{folder}/deduplicated")

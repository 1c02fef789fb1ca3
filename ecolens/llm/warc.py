"""Web archives: WARC files with one gzip member for each record.

The writer stores each payload once. Pages with the same payload become revisit records
that name the record which holds it. The reader takes an archive from start to end with
bounded memory: it decompresses piece by piece, cuts records by their content length, and
verifies the digests of what it has read.

Archives may lie in any file system that pyarrow reaches, such as local disks, HDFS or S3.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecolens.llm.text import small_batches, utf8

CHUNK = 1 << 20         # bytes read and decompressed at once
LONGEST_HEADER = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("file string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
          "payload_bytes bigint, payload_digest string, payload binary, problem string")


def sha1(content: bytes) -> str:
    """A SHA-1 digest as archives write it: upper-case base 32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(kind: str, record_id: str, date: str, block: bytes, **fields: str | None) -> bytes:
    """One compressed record. ``fields`` are further header fields, with ``_`` for ``-``."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
            "WARC-Block-Digest": f"sha1:{sha1(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in head.items())
    pack = zlib.compressobj(wbits=31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def page_record(name: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """The record of a page: its payload, or where that is found (``first``)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = {"WARC_Target_URI": url, "Content_Type": "application/http; msgtype=response",
              "WARC_Payload_Digest": f"sha1:{sha1(payload)}"}
    if first is None:
        return record("response", name, date, http + payload, **common)
    return record("revisit", name, date, http, **common, WARC_Profile=PROFILE, WARC_Refers_To=f"<{first}>")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
               least_revisit: int = 0, id_prefix: str = "urn:page:", date: str | None = None) -> None:
    """Write a record for each page to gzip archives in the new folder ``path``.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the smallest id is a
    ``response`` and the others are ``revisit`` records of it. Record ids are ``id_prefix`` and
    the page's id. A null text is an empty payload, and a null url is left out. Pages without
    an id are responses under the bare prefix. Rows that repeat an id with the same text are
    written each, in the same way. Extra columns are ignored; without pages there is no record.
    ``date`` is the time of capture (``2025-01-31T00:00:00Z``), by default now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, folder = pyarrow.fs.FileSystem.from_uri(path)
    store.create_dir(folder)

    def run(batches):
        store, folder = pyarrow.fs.FileSystem.from_uri(path)
        task = TaskContext.get()
        name = f"{folder}/pages-{task.partitionId():05d}.warc.gz"
        part, n = f"{name}.{task.taskAttemptId()}.part", 0
        named = lambda page: f"{id_prefix}{'' if page is None else page}"
        with store.open_output_stream(part, compression=None) as out:
            out.write(record("warcinfo", f"{id_prefix}file-{task.partitionId()}", date, b"format: WARC File Format 1.1\r\n",
                             Content_Type="application/warc-fields"))
            for batch in batches:
                for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(page_record(named(page), url, payload, None if first is None else named(first), date))
                    n += 1
        store.move(part, name)  # a repeated task replaces the file as a whole
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], ["file", "n"])

    rows = small_batches(pages).select(F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                                       utf8(text_col).alias("payload"))
    same = rows.where(F.length("payload") >= least_revisit).select("page", F.sha2("payload", 256).alias("content"))
    first = same.groupBy("content").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (same.join(first, "content").where("page > first").select("page", "content", "first").distinct()
                .withColumnsRenamed({"page": "again", "content": "again_content"}))
    found = rows.join(revisits, (F.col("page") == F.col("again"))
                      & (F.sha2("payload", 256) == F.col("again_content")), "left")
    (found.select("page", "url", "payload", "first").mapInArrow(run, "file string, n bigint")
     .write.format("noop").mode("overwrite").save())


class _Stream:
    """The decompressed bytes of an archive, and where in the file they come from."""

    def __init__(self, source):
        self.source, self.raw, self.text = source, b"", b""
        self.at = self.member = 0       # places in the file: of ``raw``, and of the current member
        self.unpack = None

    def more(self) -> bool:
        """Decompress another piece; False at the end of the file or of its gzip members."""
        if not self.raw:
            self.raw = self.source.read(CHUNK)
            if not self.raw:
                if self.unpack:
                    raise EOFError("the file ends within a record")
                return False
        if self.unpack is None:
            self.unpack, self.member = zlib.decompressobj(wbits=31), self.at
        before = len(self.raw)
        self.text += self.unpack.decompress(self.raw, CHUNK)
        self.raw = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        self.at += before - len(self.raw)
        if self.unpack.eof:
            self.unpack = None
        return True

    def skip_member(self) -> bool:
        """Go to the next gzip member after a broken one; False if there is none."""
        self.text, self.unpack = b"", None
        self.raw, self.at = self.raw[1:], self.at + min(1, len(self.raw))
        while True:
            found = self.raw.find(b"\x1f\x8b\x08")
            if found >= 0:
                self.raw, self.at = self.raw[found:], self.at + found
                return True
            rest = self.source.read(CHUNK)
            self.at += max(0, len(self.raw) - 2)
            self.raw = self.raw[-2:] + rest
            if not rest:
                return False

    def take(self, size: int) -> bytes:
        pieces, held = [], 0
        while held + len(self.text) < size:
            pieces.append(self.text)
            held += len(self.text)
            self.text = b""
            if not self.more():
                raise EOFError("the file ends within a record")
        pieces.append(self.text[:size - held])
        self.text = self.text[size - held:]
        return b"".join(pieces)

    def header(self) -> dict[str, str] | None:
        """The next record's header fields in lower case, or None at the end."""
        while True:
            self.text = self.text.lstrip(b"\r\n")
            if self.text or not self.more():
                break
        if not self.text:
            return None
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            if len(self.text) > LONGEST_HEADER or not self.more():
                raise ValueError("no record header")
        lines = self.text[:end].decode("utf-8", "replace").split("\r\n")
        self.text = self.text[end + 4:]
        if not lines[0].startswith("WARC/"):
            raise ValueError("no record header")
        pairs = (line.partition(":") for line in lines[1:])
        return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parsed(head: dict[str, str], block: bytes) -> tuple:
    """Type, ids and payload of a record, and what is wrong with it."""
    kind, payload, size = head.get("warc-type"), block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            told = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"]
            size, payload = int(told[0]) if told else None, None
    digest, problem = head.get("warc-payload-digest"), None
    for name, told, content in (("block", head.get("warc-block-digest"), block), ("payload", digest, payload)):
        if told and content is not None and told.startswith("sha1:") and told[5:] != sha1(content):
            problem = f"the {name} digest differs"
    if digest is None and payload is not None:
        digest = sha1(payload)
    bare = lambda name: head[name].strip("<>") if name in head else None
    return (kind, bare("warc-record-id"), head.get("warc-target-uri"), bare("warc-refers-to"), size,
            digest and digest.removeprefix("sha1:"), payload, problem)


def records(source) -> Iterator[tuple]:
    """The records of an open archive, in order: ``offset`` and the columns after it.

    A record that cannot be read gives a row with a ``problem``; reading goes on with the next
    gzip member.
    """
    stream, more = _Stream(source), True
    while more:
        try:
            head = stream.header()
            if head is None:
                return
            offset = stream.member
            block = stream.take(int(head["content-length"]))
            yield offset, *_parsed(head, block)
        except (zlib.error, EOFError, ValueError, KeyError) as fault:
            yield stream.member, *[None] * 7, f"unreadable: {fault}"
            more = stream.skip_member()


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ``.warc.gz`` files below ``path``.

    Columns: ``file``, ``offset`` (of the record's gzip member), ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32),
    ``payload`` and ``problem``. Size and digest of a revisit are those of the payload that it
    refers to; its own payload is null. ``problem`` is null for a sound record. With ``payloads``
    off, payloads are verified but not returned. One task reads a file.
    """
    def run(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(file)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for row in records(source):
                        row = (file, *row) if payloads else (file, *row[:-2], None, row[-1])
                        rows.append(row)
                        size += 500 + len(row[-2] or b"")
                        if size > 4 * CHUNK:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
             .option("recursiveFileLookup", "true").load(path).select("path"))
    return small_batches(files).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in SCHEMA.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))

"""WARC archives as a Spark data source, and the archiving of web pages.

``spark.read.format("warc")`` plans one partition per archive file. Files may be plain or
gzip, with one record or many in a gzip member. Filters on the record type and other headers
are handled while reading: a record's headers are parsed first, and the payload of a record
that a filter drops is skipped. So are all payloads if the requested schema has no ``payload``
column. Skipped payloads of plain files are never read; those of gzip files must be unpacked to
find the next record, unless the member's header tells its length.

``write.format("warc")`` adds records to a new folder, each as a gzip member that tells its
length. It names the files of a successful write in a manifest. In a folder with a manifest only
those are read, else all files named .warc or .warc.gz.

Paths may lie in any file system that pyarrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from hammerprice.session import materialize, scratch_path

SCHEMA = ("record_id string, record_type string, date string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
_MANIFEST = "manifest.json"
# Rows of a batch that the reader passes on, and about the bytes of their payloads.
_BATCH_ROWS, _BATCH_BYTES = 1000, 8 << 20
# A member's header: gzip with an extra field, then that field's size, name and content, the member's length.
_MEMBER = struct.Struct("<10sH2sHQ")
_GZIP = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
# Compressed bytes that are unpacked at a time.
_PIECE = 1 << 11
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


class WarcSource(DataSource):
    """Options: ``path``, an archive or a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; write to a new folder")
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    file: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keeps equality and membership filters on headers; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, inside = _open(self.path)
        if store.get_file_info(inside).type == fs.FileType.File:
            return [ArchiveFile(self.path)]
        if store.get_file_info(f"{inside}/{_MANIFEST}").type == fs.FileType.File:
            with store.open_input_stream(f"{inside}/{_MANIFEST}") as file:
                names = json.loads(file.read())
        else:
            found = store.get_file_info(fs.FileSelector(inside, recursive=True))
            names = sorted(f.path[len(inside):].lstrip("/") for f in found if f.path.endswith((".warc", ".warc.gz")))
        return [ArchiveFile(f"{self.path}/{name}") for name in names]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, inside = _open(partition.path)
        rows: list[dict] = []
        size = 0
        with store.open_input_file(inside) as file:
            for row in self._records(file):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], types.get(n, pa.string())) for n in self.names], self.names)

    def _records(self, file: pa.NativeFile) -> Iterator[dict]:
        """Headers of each record that passes the filters, and its payload if asked for."""
        data = _Unpacked(file)
        while data.next_record():
            headers = _header_lines(data.block())
            row = {n: headers.get(h.lower()) for n, h in _HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            left = int(headers.get("content-length", 0))
            if all(row[n] in values for n, values in self.wanted.items()):
                if "payload_bytes" in self.names or "payload" in self.names:
                    http = {}
                    if headers.get("content-type", "").startswith("application/http"):
                        block = data.block(left)
                        http, left = _header_lines(block), left - len(block)
                    # A revisit has no payload of its own, but may tell the length of the one that it refers to.
                    revisit, told = row["record_type"] == "revisit", http.get("content-length", "")
                    row["payload_bytes"] = (int(told) if told.isdecimal() else None) if revisit else left
                    if "payload" in self.names and not revisit:
                        row["payload"], left = data.take(left), 0
                        if data.member_end and payload_digest(row["payload"]) != row["payload_digest"]:
                            raise ValueError(f"payload of {row['record_id']} doesn't match its digest")
                yield row
            data.skip(left)


class _Unpacked:
    """The content of an archive file, read from front to back."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.at = 0  # the file's first byte that isn't unpacked yet
        self.ready = b""  # unpacked, but not taken yet
        self.decoder = None
        self.member_end: int | None = None  # where the next record begins, if this one's gzip header tells
        self._window, self._start = b"", 0
        self.packed = self._bytes(0, 2) == _GZIP[:2]

    def _bytes(self, a: int, b: int) -> bytes:
        """Bytes a to b of the file, from the last read if that has them."""
        b = min(b, self.size)
        if a < self._start or b > self._start + len(self._window):
            self.file.seek(a)
            self._window, self._start = self.file.read(max(b - a, 1 << 16)), a
        return self._window[a - self._start:b - self._start]

    def _more(self) -> bool:
        """Unpacks another piece; false at the end of the file."""
        if self.at >= self.size:
            return False
        if self.packed and self.decoder is None:
            self.decoder = zlib.decompressobj(zlib.MAX_WBITS | 16)
            start = self._bytes(self.at, self.at + _MEMBER.size)
            if start.startswith(_GZIP[:4]) and start[12:14] == b"ML":
                self.member_end = self.at + _MEMBER.unpack(start)[-1]
        piece = self._bytes(self.at, self.at + _PIECE)
        self.at += len(piece)
        if self.packed:
            piece = self.decoder.decompress(piece)
            if self.decoder.eof:
                self.at -= len(self.decoder.unused_data)
                self.decoder = None
        self.ready += piece
        return True

    def next_record(self) -> bool:
        """Goes to the next record, over the empty lines before it; false if there is none."""
        if self.member_end:
            self.at, self.ready, self.decoder, self.member_end = self.member_end, b"", None, None
        while not (ready := self.ready.lstrip(b"\r\n\0")):
            self.ready = b""
            if not self._more():
                return False
        self.ready = ready
        return True

    def block(self, most: int | None = None) -> bytes:
        """Header lines up to an empty one, that included; all of the ``most`` bytes if they have no empty line."""
        searched = 0
        while not (close := _BLANK_LINE.search(self.ready, searched, *([] if most is None else [most]))):
            if most is not None and len(self.ready) >= most:
                return self.take(most)
            searched = max(0, len(self.ready) - 3)
            if not self._more():
                raise ValueError("a record's headers have no end")
        return self.take(close.end())

    def take(self, n: int) -> bytes:
        parts = []
        while n > 0:
            if not self.ready and not self._more():
                raise ValueError("the archive ends within a record")
            parts.append(self.ready[:n])
            self.ready = self.ready[n:]
            n -= len(parts[-1])
        return b"".join(parts)

    def skip(self, n: int) -> None:
        """Leaves out the rest of a record: unread in plain files, and in members that tell their length."""
        if self.member_end:
            return
        if not self.packed and n > len(self.ready):
            self.at, self.ready, n = self.at + n - len(self.ready), b"", 0
        while n > 0:
            n -= len(self.take(min(n, _BATCH_BYTES)))


def _header_lines(block: bytes) -> dict[str, str]:
    """Header values by lower-case name. Of repeated headers the first counts; an indented line continues the one before."""
    lines = re.split(r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")))[1:]
    found: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """One new file for each attempt of a task; those of failed attempts are in no manifest."""
        store, inside = _open(self.path)
        store.create_dir(inside)
        name = f"{uuid.uuid4().hex}.warc.gz"
        # Without the setting, pyarrow would compress the whole file again because of its name.
        with store.open_output_stream(f"{inside}/{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(_packed(_record(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, inside = _open(self.path)
        store.create_dir(inside)
        with store.open_output_stream(f"{inside}/{_MANIFEST}") as file:
            file.write(json.dumps([m.file for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Leaves the files: without a manifest nobody reads them."""


def _record(row: dict) -> bytes:
    """A response record with its payload, or a revisit record that has only the response's headers.

    Without a ``date``, the time of writing is the record's date.
    """
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    date = row.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": date, "WARC-Target-URI": row["target_uri"],
               "WARC-Refers-To": row["refers_to"], "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    # Control characters would break the header lines.
    lines = [f"{k}: " + re.sub(r"[\x00-\x1F\x7F]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in headers.items() if v is not None]
    return b"".join([b"WARC/1.1\r\n", "\r\n".join(lines).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def _packed(record: bytes) -> bytes:
    """The record as a gzip member that tells its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _MEMBER.pack(_GZIP, 12, b"ML", 8, _MEMBER.size + len(body) + len(end)) + body + end


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def register(spark: SparkSession) -> None:
    """Makes the format known to a session, with the filter pushdown that it needs."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is the response;
    the others are revisits of it, without a payload. NULL html is an empty payload. Rows with equal page_id and html
    are alike. Rows with a NULL page_id, which can't be referred to, are left out.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("payload")).select(
        "*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    # Only ids and digests move to find the copies; a payload that many pages share is no heavier than others.
    digests = materialize(rows.select("page_id", "sha1", "payload_bytes"), "page-digests")
    first = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("sha1", "first")
    copies = digests.join(first, "sha1").where("page_id > first").select("page_id", "sha1", "first").distinct()
    named = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    again = F.col("first").isNotNull()
    return rows.join(copies, ["page_id", "sha1"], "left").select(
        named("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, named("first")).alias("refers_to"),
        _base32(F.col("sha1")).alias("payload_digest"), "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))


def _base32(digest: Column) -> Column:
    """Base32 of a SHA-1 in hexadecimal digits: four letters for each five digits."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    number = lambda i: F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
    return F.concat(*[F.substring(F.lit(alphabet), F.shiftright(number(i), 15 - 5 * j).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for i in range(8) for j in range(4)])


def archive(records: DataFrame) -> str:
    """Writes records to archives in a new folder of the shared one; returns its path."""
    register(records.sparkSession)
    path = scratch_path(records.sparkSession, "archive")
    records.write.format("warc").mode("append").save(path)
    return path


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records of a folder of archives, with some of the columns of ``SCHEMA``."""
    register(spark)
    return spark.read.format("warc").schema(columns).load(path)

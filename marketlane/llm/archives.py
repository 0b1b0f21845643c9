"""Web archives packed in ZIP files, read in place.

A package holds WARC files and their indexes as stored members. The reader takes
the members' places from the package's directory, cuts them into ranges of whole
records with the help of the indexes, and reads the ranges in parallel; nothing
is unpacked. The writer turns a table of pages into such packages.

Files are opened with ``pyarrow.fs``, so packages can lie on any storage it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import stored
from marketlane.llm.text import small_batches
from marketlane.session import fresh_dir
from marketlane.sources.tables import read_table

#: Bytes of archive that one range covers, unless a single record is longer.
RANGE_BYTES = 8 << 20
#: Records are handed on once so many bytes of payload have been read.
BATCH_BYTES = 4 << 20
#: Reading tasks for every core, if there are as many ranges.
WAVES = 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    name: str
    stored: bool
    start: int  # of the local header, then of the data
    size: int


def storage_uri(path: str) -> str:
    """A path as Spark names it, in the words of the library that opens it: it knows ``s3a`` and ``s3n`` as ``s3``."""
    return re.sub("^s3[an]://", "s3://", path)


def _open(path: str):
    files, inner = FileSystem.from_uri(storage_uri(path))
    return files.open_input_file(inner)


def _at(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def list_members(file) -> list[Member]:
    """The members of an open ZIP file, from its central directory and the ZIP64 records if there are any."""
    size = file.size()
    tail = _at(file, max(0, size - 65557), min(size, 65557))  # the end record and its longest comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    locator = tail[end - 20:end]
    if locator[:4] == b"PK\x06\x07":
        record = _at(file, struct.unpack("<8xQ4x", locator)[0], 56)
        count, length, start = struct.unpack("<32xQQQ", record)
    directory, at, found = _at(file, start, length), 0, []
    for _ in range(count):
        (method, packed, full, name_size, extra_size, comment_size, header
         ) = struct.unpack("<4x6xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: the 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n:]
        found.append(Member(name, method == 0, header, packed))
        at += 46 + name_size + extra_size + comment_size
    return found


def _data_start(file, member: Member) -> int:
    name_size, extra_size = struct.unpack("<26xHH", _at(file, member.start, 30))
    return member.start + 30 + name_size + extra_size


def record_ranges(path: str) -> list[tuple[str, bool, int, int]]:
    """``(path, gzipped, start, size)`` of ranges that hold whole records of a package's archives.

    An archive without an index is one range. Archives must be stored, not compressed by the ZIP file.
    """
    out = []
    with _open(path) as file:
        members = {m.name: m for m in list_members(file)}
        for name, member in members.items():
            archive = re.fullmatch(r"(?:.*/)?([^/]+)\.warc(\.gz)?", name)
            if not archive:
                continue
            if not member.stored:
                raise ValueError(f"{path}: {name} is compressed and can't be read in ranges")
            start, cuts = _data_start(file, member), [0]
            if index := members.get(f"indexes/{archive[1]}.idx"):
                for line in _at(file, _data_start(file, index), index.size).splitlines():
                    if (offset := int(line)) - cuts[-1] >= RANGE_BYTES:
                        cuts.append(offset)
            out += [(path, bool(archive[2]), start + a, b - a) for a, b in zip(cuts, [*cuts[1:], member.size]) if b > a]
    return out


class Record(NamedTuple):
    headers: dict[str, str]
    content: bytes


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream) -> Iterator[Record]:
    """The WARC records of a stream, one at a time."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = _headers(stream)
            yield Record(headers, stream.read(int(headers.get("content-length", 0))))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload binary, payload_bytes long, payload_digest string")


def _row(record: Record) -> tuple:
    headers, body = record.headers, io.BytesIO(record.content)
    http = {}
    if headers.get("content-type", "").startswith("application/http"):
        body.readline()
        http = _headers(body)
    kind, payload = headers.get("warc-type"), body.read()
    names = [headers.get(n, "").strip("<>") or None for n in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
    if kind == "revisit":  # its payload lies elsewhere
        size = int(http["content-length"]) if "content-length" in http else None
        return names[0], kind, *names[1:], None, size, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return names[0], kind, *names[1:], payload, len(payload), digest(payload)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in column ``path``, with their payloads.

    Size and digest are those of the full payload: measured on it, or for a
    ``revisit``, which has none, as its headers state them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                if rows := record_ranges(path):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["path", "gzipped", "start", "size"])

    fields = ["record_id", "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest"]
    types = [*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

        for batch in batches:
            for place in batch.to_pylist():
                with _open(place["path"]) as file:
                    part = file.get_stream(place["start"], place["size"])
                    stream = gzip.GzipFile(fileobj=part) if place["gzipped"] else io.BufferedReader(part, 1 << 16)
                    rows, held = [], 0
                    for record in read_records(stream):
                        rows.append(_row(record))
                        held += len(record.content)
                        if held >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    ranges = stored(packages.select("path").mapInArrow(cut, "path string, gzipped boolean, start long, size long"), "ranges")
    # The table of ranges is small and what it stands for is not, so the number of tasks is set here.
    tasks = min(ranges.count(), WAVES * ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORDS)


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"].encode()
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(page['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {_REVISIT}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archive packages in ``folder``; returns their paths.

    Each task writes one package under a name of its own, and only packages of
    tasks that succeeded are returned. A null html is an empty payload. Of pages
    with equal payloads of at least ``least_bytes``, the one with the largest id is
    written in full and the others as revisits to it; a repeated row of that page,
    too, is written in full.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = small_batches(pages).select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # Few payloads repeat. Their written size tells Spark whether it can send them to every task.
    repeats = stored(pages.where(F.octet_length("payload") >= least_bytes)
                     .groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("sha1", "first"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(repeats, "sha1", "left").select("page_id", "url", "payload", "sha1", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        files, inner = FileSystem.from_uri(storage_uri(path))
        files.create_dir(inner.rpartition("/")[0])
        date, offsets, at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), [], 0
        with files.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open("archive/pages.warc", "w", force_zip64=True) as archive:
                while batch is not None:
                    for start in range(0, batch.num_rows, 64):  # few texts at a time become Python strings
                        for page in batch.slice(start, 64).to_pylist():
                            offsets.append(at)
                            at += archive.write(_record(page, date))
                    batch = next(batches, None)
            package.writestr("indexes/pages.idx", "\n".join(map(str, offsets)))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(rows.mapInArrow(write, "path string"), "packages")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds."""
    packages = write_packages(read_table(spark, root, "pages"), fresh_dir(spark, "archives"))

    def page(column: str):
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")

    return read_packages(packages).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))

"""Archive packages: round trips, ZIP64 directories and packages of other tools."""

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlane.llm.archives import archived_pages, list_members, read_packages, record_ranges, storage_uri, write_packages

SCHEMA = "page_id long, url string, html string, path string"


def test_round_trip(spark, tmp_path):
    long = "ü<p>text</p>\r\n\r\nWARC/1.1\r\n" * 50_000
    rows = [(1, "http://a.b/c d\r\n", "same"), (7, "http://a.b", "same"), (3, None, "same"), (4, "x", None), (5, "x", ""),
            (6, "x", long), (8, "x", "other"), (8, "x", "other"), (None, "x", "none")]
    pages = spark.createDataFrame([(*r, "p") for r in rows], SCHEMA).repartition(3)
    found = read_packages(write_packages(pages, f"file://{tmp_path}/made")).collect()
    assert len(found) == len(rows)
    by_id = {r.record_id: r for r in found}
    for page_id, _, html in rows:
        record = by_id[f"urn:page:{'' if page_id is None else page_id}"]
        payload = (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (1, 3, 4):
            assert (record.record_type, record.refers_to) == ("revisit", f"urn:page:{5 if page_id == 4 else 7}")
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)


def test_least_bytes_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")], SCHEMA)
    found = read_packages(write_packages(pages, f"{tmp_path}/a", least_bytes=3)).collect()
    assert sorted(r.record_type for r in found) == ["response"] * 3 + ["revisit"]
    assert read_packages(write_packages(pages.limit(0), f"{tmp_path}/b")).count() == 0


def test_zip64_directory():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as package:
        for i in range(66_000):  # more than the plain end record can count
            package.writestr(f"{i}", b"")
        with package.open("last", "w", force_zip64=True) as member:
            member.write(b"abc")
        package.comment = b"a comment"
    members = list_members(pa.BufferReader(held.getvalue()))
    assert len(members) == 66_001
    assert (members[-1].name, members[-1].size) == ("last", 3)


def test_gzipped_archive_without_index(spark, tmp_path):
    def record(i):
        return gzip.compress(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{i}>\r\n"
                             f"Content-Length: {i}\r\n\r\n{'a' * i}\r\n\r\n".encode())
    path = f"{tmp_path}/other.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/data.warc.gz", b"".join(map(record, range(5))))
    found = read_packages(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in found) == [(f"urn:x:{i}", i) for i in range(5)]
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/data.warc", b"WARC/1.0\r\n" * 100)
    with pytest.raises(ValueError, match="compressed"):
        record_ranges(path)


def test_small_packages_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.range(160).selectExpr("id as page_id", "'u' as url", "string(id) as html").repartition(16)
    found = read_packages(write_packages(pages, f"{tmp_path}/many")).select("record_id", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 160 and len({r.task for r in found}) > 8


def test_names_of_storage():
    assert [storage_uri(p) for p in ("s3a://b/s3a://x", "s3n://b", "hdfs://n/a", "/a")] == ["s3://b/s3a://x", "s3://b", "hdfs://n/a", "/a"]


def test_job(spark, sf0001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    found = archived_pages(spark, sf0001).collect()
    assert {r.page_id: r.payload_bytes for r in found} == {i: len((h or "").encode()) for i, h in pages.items()}

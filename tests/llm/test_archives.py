"""Pages come back from their archives byte for byte, also one by one."""

from __future__ import annotations

import glob
import gzip

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.archives import base32_sha1, read_records, write_archives
from tests.llm.rows import prose

SCHEMA = "page_id long, url string, html string, digest string"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    page = f"<html>{prose(51, 300)}</html>"
    content = [page, None, "", "small", page, page, "small", "Été\r\n\r\nWARC/1.1\r\n", "x" * 300_000]
    rows = [(i, f"http://a.example/{i} ü\n" if i % 2 else None, html, "theirs") for i, html in enumerate(content)]
    return rows + [rows[0], (None, None, "nowhere else", None), (None, "http://b.example/", page, None)]


def test_round_trip(spark, pages, tmp_path):
    index = write_archives(spark.createDataFrame(pages, SCHEMA), "page_id", "url", "html", str(tmp_path))
    found = read_records(index, str(tmp_path)).collect()
    assert sorted((str(r.id), r.payload_digest) for r in found) == sorted((str(p[0]), base32_sha1((p[2] or "").encode())) for p in pages)
    for row in found:
        same = [p for p in pages if (p[2] or "") == next(q[2] or "" for q in pages if base32_sha1((q[2] or "").encode()) == row.payload_digest)]
        first = min((p[0] for p in same if p[0] is not None), default=None)
        assert row.refers_to == (None if row.id == first else first)
        assert row.record_type == ("response" if row.id == first else "revisit")
        assert row.payload_bytes == len((same[0][2] or "").encode())
        assert row.payload == (None if row.id != first else (same[0][2] or "").encode())


def test_single_records_and_whole_files(spark, pages, tmp_path):
    index = write_archives(spark.createDataFrame(pages, SCHEMA), "page_id", "url", "html", str(tmp_path), min_revisit_bytes=6)
    assert {(r.id, r.record_type) for r in read_records(index.filter("id IN (6, 7, 8)"), str(tmp_path)).collect()} == {
        (6, "response"), (7, "response"), (8, "response")}
    records = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/*.warc.gz"))
    assert records.count(b"WARC-Record-ID: ") == len(pages)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    index = write_archives(spark.createDataFrame([(1, "u", "one", None)], SCHEMA), "page_id", "url", "html", str(tmp_path))
    [file] = glob.glob(f"{tmp_path}/*.warc.gz")
    data = gzip.open(file).read().replace(b"one", b"two")
    packed = gzip.compress(data)
    with open(file, "wb") as out:
        out.write(packed)
    with pytest.raises(Exception, match="digest"):
        read_records(index.withColumn("length", F.lit(len(packed)).cast("long")), str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], SCHEMA), "page_id", "url", "html", str(tmp_path))
    assert read_records(index, str(tmp_path)).collect() == []

"""Web pages in WARC files, with an index that finds single records by byte range.

Each task writes its pages to an archive file of its own under a name no other
attempt uses, one gzip member per record, and returns an index row for each.
Spark commits only the index rows of attempts that succeeded, so a file left
behind by a lost executor is never read.  Reading starts from the index:
selected records are sorted by file and offset, neighbouring ones are fetched
with one read, and each is unpacked by itself.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import new_folder, stored

GZIP = 31  # zlib's setting for gzip members
READ_GAP = 64_000  # unwanted bytes worth reading to save a request
READ_MOST = 8_000_000
INDEX_SCHEMA = "id long, url string, digest string, file string, offset long, length long"
RECORD_SCHEMA = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def open_storage(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path behind a folder's URI or plain path."""
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)) if "://" in uri or uri.startswith("file:") else (
        pafs.LocalFileSystem(), uri)


def record(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: the payload in an HTTP response, or only its HTTP header if it refers to an earlier record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{id}>", f"WARC-Target-URI: {quote(url or 'urn:unknown', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    return first, dict(line.split(": ", 1) for line in lines), body


def parse(data: bytes) -> dict:
    """Fields of one record; a revisit has no payload but knows its size and digest."""
    _, warc, rest = _headers(data)
    _, http, payload = _headers(rest[: int(warc["Content-Length"])])
    revisit = warc["WARC-Type"] == "revisit"
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {"record_type": warc["WARC-Type"], "refers_to": warc["WARC-Refers-To"][len("<urn:page:") : -1] if revisit else None,
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(
    pages: DataFrame, id: str, url: str, html: str, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per page to archives in `folder` and return the stored index.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with
    the smallest id is a response and the others are revisits that refer to
    it.  Null payloads count as empty.  Pages that repeat the smallest id and
    its payload, and pages without an id whose payload no other page has, are
    responses too.  `id` is a long; `folder` must be one every executor can
    write to.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digest = F.sha1(payload)
    firsts = pages.filter(F.octet_length(payload) >= min_revisit_bytes).groupBy(digest.alias("_sha")).agg(
        F.min(id).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).filter("_n > 1")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"), digest.alias("_digest"))
    first = F.when(F.col("id").eqNullSafe(F.col("_first")), None).otherwise(F.col("_first"))
    planned = rows.join(firsts, F.col("_digest") == F.col("_sha"), "left").select("id", "url", "payload", first.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        storage.create_dir(root, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                out = out or storage.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for page, address, content, refers_to in batch.itertuples(index=False):
                    digest = base32_sha1(content)
                    data = record(page, address, content, digest, refers_to, date)
                    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = packer.compress(data) + packer.flush()
                    out.write(member)
                    index.append((page, address, digest, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(index, columns=["id", "url", "digest", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    ids_as_text = planned.withColumns({"id": F.col("id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    index = ids_as_text.mapInPandas(write, INDEX_SCHEMA.replace("id long", "id string"))
    return stored(index.withColumn("id", F.col("id").cast("long")), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records of the selected index rows, in any order, with payload bytes for responses.

    Payloads are checked against their digests; a damaged one raises ValueError.
    """

    def fetch(storage: pafs.FileSystem, root: str, run: list) -> pd.DataFrame:
        start = run[0].offset
        with storage.open_input_file(f"{root}/{run[0].file}") as file:
            file.seek(start)
            data = file.read(run[-1].offset + run[-1].length - start)
        found = [parse(zlib.decompress(data[r.offset - start : r.offset - start + r.length], GZIP)) for r in run]
        return pd.DataFrame(found, dtype=object).assign(id=[r.id for r in run], url=[r.url for r in run])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        run: list = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                end = run[-1].offset + run[-1].length if run else 0
                if run and (row.file != run[0].file or row.offset - end > READ_GAP or end - run[0].offset > READ_MOST):
                    yield fetch(storage, root, run)
                    run = []
                run.append(row)
        if run:
            yield fetch(storage, root, run)

    wanted = index.select(F.col("id").cast("string").alias("id"), "url", "file", "offset", "length")
    sorted_rows = wanted.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    text_ids = RECORD_SCHEMA.replace("id long", "id string").replace("refers_to long", "refers_to string")
    found = sorted_rows.mapInPandas(read, text_ids)
    return found.withColumns({"id": F.col("id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the session's shared storage."""
    return new_folder(pages.sparkSession, "archives")

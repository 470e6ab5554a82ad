"""WARC archives of web pages, and a reader that salvages damaged ones.

Every record is a gzip member of its own.  A page whose payload equals that of
an earlier page becomes a revisit record without payload.  The reader checks
each record's length and block digest.  Where a check fails it searches for the
next gzip member or version line that starts a valid record, goes on from
there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A task starts another archive once one has so many bytes, and the reader
#: holds one archive in memory.
ARCHIVE_BYTES = 32 << 20
#: Payloads from this size on are replaced by revisit records when they repeat.
REVISIT_FROM_BYTES = 0
DATE = "2024-01-01T00:00:00Z"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, start long, end long, record_type string, record_id string, refers_to string, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)
RECORD_COLUMNS = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record; with ``refers_to`` a revisit, which leaves the payload out but
    keeps its length and digest."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    headers["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    else:
        block += payload
    headers |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record at ``start`` and where it ends, or None if a check fails."""
    if data[start : start + len(VERSION)] != VERSION:
        return None
    head = data.find(b"\r\n\r\n", start)
    headers = parse_headers(data[start:head]) if head >= 0 else {}
    if not headers.get("content-length", "").isdecimal():
        return None
    end = head + 4 + int(headers["content-length"])
    block = data[head + 4 : end]
    if data[end : end + 4] != b"\r\n\r\n" or headers.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        return None
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = parse_headers(http).get("content-length", "")
        size = int(stated) if stated.isdecimal() else len(payload)
    trim = lambda name: headers[name].strip("<>") if name in headers else None
    return {
        "record_type": headers.get("warc-type"), "record_id": trim("warc-record-id"), "refers_to": trim("warc-refers-to"),
        "url": headers.get("warc-target-uri"), "payload_digest": headers.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
        "payload_bytes": size, "payload": payload,
    }, end + 4


def read_member(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    try:
        while not inflate.eof:
            if at >= len(data):
                return None
            parts.append(inflate.decompress(data[at : at + 65536]))
            at += 65536
    except zlib.error:
        return None
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and between them a row of type
    ``gap`` for each stretch of bytes that belongs to none."""
    at, gap = 0, None
    while at < len(data):
        found: list[dict] = []
        end = at
        if data.startswith(MEMBER, at) and (member := read_member(data, at)):
            content, inner = member[0], 0
            while inner < len(content) and (record := parse_record(content, inner)):
                found.append(record[0])
                inner = record[1]
            end = member[1]
            if inner < len(content):  # the rest of this member is damaged
                found.append({"record_type": "gap"})
        elif record := parse_record(data, at):
            found, end = [record[0]], record[1]
        if found:
            if gap is not None:
                yield {"start": gap, "end": at, "record_type": "gap"}
                gap = None
            yield from ({"start": at, "end": end} | r for r in found)
            at = end
        else:
            gap = at if gap is None else gap
            later = [i for mark in (MEMBER, VERSION) if (i := data.find(mark, at + 1)) >= 0]
            at = min(later, default=len(data))
    if gap is not None:
        yield {"start": gap, "end": len(data), "record_type": "gap"}


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of every page that repeats the payload of a
    page with a smaller id."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", F.sha1(html).alias("sha"), F.octet_length(html).alias("size")).where(F.col("size") >= REVISIT_FROM_BYTES)
    first = keyed.groupBy("sha", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(first, ["sha", "size"]).where("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into
    archives in the new ``folder``.

    A null html is an empty payload, a null url is left out, and a null page id
    is written as ``null``.  A manifest table names the archives of finished
    tasks; what a lost task leaves behind is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path, recursive=True)
        out, file, size = None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    file, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{path}/{file}", compression=None)
                name = lambda x: f"urn:page:{'null' if x.as_py() is None else x.as_py()}"
                record = make_record(name(page_id), url.as_py(), (html.as_py() or "").encode(), name(refers_to) if refers_to.is_valid else None)
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = pack.compress(record) + pack.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [file]})
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [file]})

    revisits = find_revisits(pages).withColumnRenamed("page_id", "revisit_id")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").select("page_id", "url", "html", "refers_to")
    rows.mapInArrow(write, "file string").write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that the folder's manifest names, and the gaps
    between them (``record_type`` is ``gap``); without ``payloads`` that column
    is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c in ("start", "end", "payload_bytes") else pa.string()) for c in RECORD_COLUMNS])
        filesystem, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with filesystem.open_input_stream(f"{path}/{file}", compression=None) as source:
                    data = source.read()
                rows, size = [], 0
                for row in salvage(data):
                    size += len(row.get("payload", b""))
                    rows.append({**row, "file": file, "payload": row.get("payload") if payloads else None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    files = spark.read.schema("file string").parquet(f"{folder}/manifest")
    return files.repartition(spark.sparkContext.defaultParallelism * 2, "file").mapInArrow(read, RECORD_SCHEMA)

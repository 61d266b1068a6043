"""Write web pages as WARC archives and read them back.

A record holds an HTTP response in chunked transfer encoding. Long records are
split into segments, which may lie in different files: the first has the type
of the record, the others are continuations that name it as their origin, and
the last gives the total length. Pages with the same payload are stored once;
the others become revisit records.

Archives are gzip files below one folder, written and read by Spark alone. A
task holds one file at most; ``records_per_file`` bounds its size.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from io import BytesIO
from time import gmtime, strftime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.session import work_path

REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 4_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def http_response(payload: bytes) -> bytes:
    """An HTTP response with the payload in chunks."""
    parts = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"]
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response; None if its framing is broken."""
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        start = end + 2
        if size < 0 or body[start + size:start + size + 2] != b"\r\n":
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[start:start + size])
        at = start + size + 2


def _head(fields: dict) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def records_of(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines that end each."""
    origin = f"<urn:uuid:{uuid4()}>"
    block = http_response(payload) if refers_to is None else b"HTTP/1.1 200 OK\r\n\r\n"
    target = "".join(c for c in url or "" if c.isprintable()) or None
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    written = strftime("%Y-%m-%dT%H:%M:%SZ", gmtime())
    for number, part in enumerate(parts, 1):
        more = {"WARC-Date": written, "WARC-Segment-Number": number if len(parts) > 1 else None,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) > 1 else None, "Content-Length": len(part)}
        if number > 1:
            yield _head({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Segment-Origin-ID": origin} | more) + part
            continue
        yield _head({"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": origin, "WARC-Target-URI": target,
                     "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Profile": None if refers_to is None else PROFILE,
                     "Content-Type": "application/http;msgtype=response", "Page-ID": page, "Refers-To-Page": refers_to} | more) + part


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``.

    Among pages with the same payload of at least REVISIT_BYTES, that with the
    smallest id is the response. A null html is an empty payload. A page
    without id may revisit another, but none revisits it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy(F.col("digest").alias("same"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("same", "first"))
    linked = rows.join(firsts, F.col("digest") == F.col("same"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def framed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                yield pa.record_batch({"record": pa.array([r for row in rows for r in records_of(*row)], pa.binary())})

    (linked.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(framed, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parsed(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record."""
    with gzip.open(BytesIO(archive)) as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            fields = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, lines.read(int(fields["content-length"]))


SEGMENT = "origin string, number int, total long, page_id long, url string, type string, digest string, refers_to long, block binary"
_FIELDS = [("warc-segment-total-length", int), ("page-id", int), ("warc-target-uri", str), ("warc-type", str),
           ("warc-payload-digest", lambda x: x.removeprefix("sha256:")), ("refers-to-page", int)]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, type, digest, refers_to, payload) of every archived page.

    Only split records are shuffled, by origin. The payload is null for
    revisits, and where segments are missing or the framing is broken.
    """
    names = [x.split()[0] for x in SEGMENT.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for fields, block in parsed(archive.as_py()):
                    values = [None if fields.get(n) is None else kind(fields[n]) for n, kind in _FIELDS]
                    rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields.get("warc-segment-number", 0)), *values, block))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, total, parts in zip(*(batch.column(i).to_pylist() for i in (2, 5, 6))):
                block = b"".join(p["block"] for p in parts)
                numbers = [p["number"] for p in parts]
                whole = numbers == [0] or numbers == list(range(1, len(parts) + 1)) and total == len(block)
                payloads.append(http_payload(block) if whole and kind == "response" else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(payloads, pa.binary())], ["page_id", "url", "type", "digest", "refers_to", "payload"])

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(segments, SEGMENT)
    facts = ["page_id", "url", "type", "digest", "refers_to"]
    part = F.struct("number", "block")
    single = found.filter("number = 0").select(*facts, "total", F.array(part).alias("parts"))
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    split = (found.filter("number > 0").groupBy("origin")
             .agg(*map(first, facts), F.max("total").alias("total"), F.sort_array(F.collect_list(part)).alias("parts"))
             .filter("type IS NOT NULL").select(*facts, "total", "parts"))
    return single.union(split).mapInArrow(decoded, "page_id long, url string, type string, digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives, and report each page's payload:
    (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    path = work_path(spark, "llm/warc")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    pages = read_archives(spark, path).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "type", "refers_to",
                                              F.coalesce(F.sha2("payload", 256), F.col("digest")).alias("payload_digest"))
    # A revisit has the size of the response with its digest.
    sizes = pages.filter("type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = pages.filter("type = 'revisit'").join(sizes, "payload_digest", "left").withColumn("payload_bytes", F.col("size"))
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"]
    return pages.filter("type = 'response'").select(*columns).union(revisits.select(*columns))

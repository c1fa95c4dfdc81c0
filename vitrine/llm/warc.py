"""Web archives: writing pages as WARC records, and reading archives back whole.

A payload is stored as an HTTP response in chunked transfer encoding. One
longer than a segment is spread over a first record and continuation records,
which need not lie in the same file. A payload that another page has too is
stored once; the other pages get a revisit record that refers to it.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import sized, store

VERSION = "WARC/1.1"
SEGMENT_CHARS = 32_000
CHUNK_CHARS = 8_000
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5_000

_ID = re.compile(r"^<urn:page:(-?\d*)(?::\w+)?(?:/\d+)?>$")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORDS = ("record string, page_id bigint, record_type string, refers_to bigint, digest string, payload_bytes bigint, "
            "segment int, total_bytes bigint, block binary")


def _header_value(text: str | None) -> str:
    """Text that fits on a header line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def _record(fields: dict[str, object], block: str) -> str:
    """One record without its last line feed, which the text writer adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{VERSION}\r\n{head}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r"


def _chunked(payload: str) -> str:
    parts = (payload[i:i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def _page_records(page: dict, date: str) -> Iterator[str]:
    """The records of a page; one that others refer to is named by its digest, which no other record has."""
    own = f"{'' if page['id'] is None else page['id']}:{page['digest'] if page['stored'] else uuid.uuid4().hex}"
    common = {"WARC-Date": date, "WARC-Payload-Digest": f"sha1:{page['digest']}"}
    uri = {"WARC-Target-URI": _header_value(page["url"]) or None}
    if page["refers_to"] is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{own}>", **uri, **common,
                       "WARC-Refers-To": f"<urn:page:{page['refers_to']}:{page['digest']}>",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "Payload-Length": page["size"], "Content-Type": "application/http; msgtype=response"},
                      _HTTP + "\r\n")
        return
    block = f"{_HTTP}Transfer-Encoding: chunked\r\n\r\n{_chunked(page['payload'])}"
    parts = [block[i:i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    split = len(parts) > 1
    yield _record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{own}>", **uri, **common,
                   "WARC-Segment-Number": 1 if split else None,
                   "Content-Type": "application/http; msgtype=response"}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{own}/{number}>", **uri,
                       "WARC-Date": date, "WARC-Segment-Origin-ID": f"<urn:page:{own}>",
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block.encode()) if number == len(parts) else None}, part)


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record for each page, and continuations, to gzip files in a new ``folder``.

    The payload is the HTML in UTF-8, empty for null. Of the pages with an equal
    payload of at least ``MIN_REVISIT_BYTES``, the one with the largest id is
    stored; the others, and further rows with that same id, revisit it. Rows
    without an id are all stored. Every row has a record id of its own. Ids are whole numbers.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    known = rows.filter((F.col("size") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull())
    alike = store(known.groupBy("digest", "id", "url", "size").agg(F.count("*").alias("n")))
    largest = (alike.groupBy("digest").agg(F.max(F.struct("id", "url")).alias("top"), F.sum("n").alias("all"))
               .filter("all > 1").drop("all"))
    copies = store(alike.join(largest, "digest").select(
        "digest", "id", "url", "size", "n", F.col("top.id").alias("refers_to"),
        ((F.col("id") == F.col("top.id")) & F.col("url").eqNullSafe(F.col("top.url"))).alias("stored")))
    # Equal rows are interchangeable, so revisits are made from their number and need no payload.
    revisits = copies.select("id", "url", F.lit(None).cast("string").alias("payload"), "digest", "size", "refers_to",
                             F.lit(False).alias("stored"),
                             F.explode(F.expr("array_repeat(0, cast(n - int(stored) as int))"))).drop("col")
    marks = copies.select(*(F.col(c).alias(f"copy_{c}") for c in ("digest", "id", "url", "n")), "stored")
    marked = rows.join(sized(marks), (F.col("digest") == F.col("copy_digest")) & (F.col("id") == F.col("copy_id"))
                       & F.col("url").eqNullSafe(F.col("copy_url")), "left")
    responses = marked.filter("stored is null or (stored and copy_n = 1)")
    if not copies.filter("stored and n > 1").isEmpty():
        responses = responses.unionByName(marked.filter("stored and copy_n > 1").dropDuplicates(["digest"]))
    full = (responses.select("id", "url", "payload", "digest", "size", F.lit(None).cast("long").alias("refers_to"),
                             F.coalesce("stored", F.lit(False)).alias("stored")).unionByName(revisits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                records = [r for page in batch.slice(first, 500).to_pylist() for r in _page_records(page, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["value"])

    (full.mapInArrow(run, "value string").write.mode("error").option("lineSep", "\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _parse(content: bytes) -> Iterator[dict]:
    """The records of one archive file; raises on a malformed or cut one."""
    raw = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := file.readline():
        if line in (b"\r\n", b"\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        number = lambda name: int(fields[name]) if name in fields else None
        page = lambda name: int(m[1]) if (m := _ID.match(fields.get(name, ""))) and m[1] else None
        own = "warc-segment-origin-id" if "warc-segment-origin-id" in fields else "warc-record-id"
        yield {"record": fields.get(own), "page_id": page(own),
               "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
               "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload_bytes": number("payload-length"), "segment": number("warc-segment-number"),
               "total_bytes": number("warc-segment-total-length"), "block": block}


def _unchunk(block: bytes) -> bytes:
    """The body of an HTTP message, taken out of its chunked transfer encoding if it has one."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _payload(record: dict) -> bytes | None:
    """Put the segments of a record together, check them against the total length, and decode them."""
    if record["record_type"] != "response":
        return None
    parts = record["parts"]
    block = b"".join(p["block"] for p in parts)
    if len(parts) > 1 or parts[0]["segment"] is not None:
        total = parts[-1]["total_bytes"]
        if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or total != len(block):
            raise ValueError(f"record of page {record['page_id']} lacks a segment: {len(block)} of {total} bytes")
    return _unchunk(block)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, record_type, refers_to, digest, payload_bytes, payload)`` for every response and revisit.

    Segments are put together by the id of the first one and ordered by number;
    a record that lacks one, or whose length is not the declared total, fails
    the read. ``payload`` is null for a revisit, whose length and digest are
    those of the payload that it refers to.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in _parse(content.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("record", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("digest", pa.string()), ("payload_bytes", pa.int64()), ("segment", pa.int32()),
                        ("total_bytes", pa.int64()), ("block", pa.binary())])
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORDS)
    part = F.struct("segment", "total_bytes", "block")
    names = ["page_id", "record_type", "refers_to", "digest", "payload_bytes"]
    whole = records.filter("segment is null").select(*names, F.array(part).alias("parts"))
    split = (records.filter("segment is not null").groupBy("record")
             .agg(F.max("page_id").alias("page_id"), F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
                  F.max("digest").alias("digest"), F.max("payload_bytes").alias("payload_bytes"),
                  F.sort_array(F.collect_list(part)).alias("parts")).drop("record"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([*(f for f in schema if f.name in names), ("payload", pa.binary())])
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500).to_pylist()
                for row in rows:
                    row["payload"] = _payload(row)
                    if row["payload"] is not None:
                        row["payload_bytes"] = len(row["payload"])
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in out.names} for r in rows], out)

    return whole.unionByName(split).mapInArrow(
        decode, "page_id bigint, record_type string, refers_to bigint, digest string, payload_bytes bigint, payload binary")


def new_folder(base: str) -> str:
    """A path under ``base`` that no other run uses."""
    return f"{base.rstrip('/')}/warc-{uuid.uuid4().hex}"

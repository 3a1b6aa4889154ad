"""Web archives (WARC): write pages as records, and read archives back with segmented records put together.

A long record is written in segments: a first record, then continuation records that name it as their
origin and count on.  The reader groups segments by origin, orders them by number, checks the total length
and takes the payload out of its HTTP framing, chunked or not.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm.files import read_parts, write_parts
from learnlake.llm.text import batch_column

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
#: Payloads from this size on are stored once; further records refer to the stored one.
REVISIT_BYTES = 1000
READ_BYTES = 64 * 1024
BATCH_BYTES = 16_000_000
RECORD_TYPE = "id string, origin string, segment int, total long, type string, refers_to string, digest string, block binary"


def http_response(payload: bytes) -> bytes:
    """An HTTP response with the payload, in chunks if it is longer than one."""
    if len(payload) <= CHUNK_BYTES:
        return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%b" % (len(payload), payload)
    chunks = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
            + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n")


def header_fields(head: bytes) -> dict[str, str]:
    """Names in lower case to values, from the lines after the first."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def http_payload(block: bytes) -> bytes | None:
    """The payload of an HTTP response, without chunked framing; None if that is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    if "chunked" not in header_fields(head).get("transfer-encoding", "").lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return None
        if end < 0 or size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A compressed archive record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": len(block)}).items() if value is not None]
    return zlib.compress(("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n", 1, 31)


def page_records(name: str, uri: str, page: str, refers_to: str | None, payload: bytes, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a response, in segments if long, or a revisit of an equal payload."""
    fields = {"WARC-Record-ID": f"<urn:page:{page}:{name}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest()}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{refers_to}>",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                     b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = http_response(payload)
    if len(block) <= segment_bytes:
        yield record({"WARC-Type": "response", **fields}, block)
        return
    yield record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{name}:{number}>",
                      "WARC-Date": date, "WARC-Segment-Number": number,
                      "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                      "WARC-Segment-Total-Length": len(block) if last else None}, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url",
                   html_column: str = "html", segment_bytes: int = SEGMENT_BYTES) -> list[str]:
    """Write one archive per partition and return the paths.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, those with the largest id are stored; the
    others become revisits of it.  Null html counts as empty, and a page without an id is stored in full.
    """
    page = pages.select(F.col(id_column).cast("long").alias("page"), F.col(uri_column).cast("string").alias("uri"),
                        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("sha", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    # Only digests that recur are joined back, and only they carry a name.
    repeated = (page.where("sha is not null and page is not null").groupBy("sha")
                .agg(F.max("page").alias("stored"), F.min("page").alias("least")).where("stored > least"))
    marked = page.join(repeated, "sha", "left").select(
        "page", "uri", "payload", F.when(F.col("page") < F.col("stored"), F.col("stored")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch], out) -> dict[str, int]:
        count = 0
        for batch in batches:
            for number, uri, payload, stored in zip(*batch.columns):
                name = "" if number.as_py() is None else str(number.as_py())
                refers_to = None if stored.as_py() is None else str(stored.as_py())
                address = " ".join((uri.as_py() or "").split())
                for part in page_records(f"{out_name}-{count}", address, name, refers_to, payload.as_py(), date,
                                         segment_bytes):
                    out.write(part)
                count += 1
        return {"records": count}

    out_name = hashlib.sha1(folder.encode()).hexdigest()[:8]
    return [f"{folder}/{part['name']}" for part in write_parts(marked, folder, ".warc.gz", write, ["records"])]


def members(source) -> Iterator[bytes]:
    """The records of a compressed archive, one at a time."""
    data = source.read(READ_BYTES)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise EOFError("the archive breaks off inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data or source.read(READ_BYTES)
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    name = fields.get("warc-record-id")
    return {"id": name, "origin": fields.get("warc-segment-origin-id", name), "segment": segment and int(segment),
            "total": total and int(total), "type": fields.get("warc-type"), "refers_to": fields.get("warc-refers-to"),
            "digest": fields.get("warc-payload-digest"), "block": rest[:int(fields["content-length"])]}


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every record of the archives as it stands there, segments apart."""
    schema = pa.schema([("id", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                        ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                        ("block", pa.binary())])

    def read(_: int, source) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for data in members(source):
            rows.append(parse_record(data))
            size += len(data)
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_parts(spark, paths, read, RECORD_TYPE)


def payload_column():
    """Column function: the payload of an HTTP response block; null for null or damaged ones."""
    return batch_column(lambda: lambda blocks: pa.array([b if b is None else http_payload(b) for b in blocks],
                                                        pa.binary()), "binary")


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per response or revisit: id, type, refers_to, digest, block and payload.

    Segments are grouped by their origin, wherever they lie; only they are shuffled.  ``payload`` is null if
    segments are missing, the total length is wrong or the chunked framing is damaged.  A revisit has an
    empty payload of its own; its block tells the length of the one it refers to.
    """
    records = read_records(spark, paths)
    whole = records.where("segment is null").select("id", "type", "refers_to", "digest", "block")
    segments = records.where("segment is not null").groupBy("origin").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "refers_to", "digest")],
        F.max("total").alias("total"), F.count(F.lit(1)).alias("found"), F.max("segment").alias("last"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = F.aggregate("parts", F.to_binary(F.lit(""), F.lit("utf-8")), lambda whole, p: F.concat(whole, p["block"]))
    complete = (F.col("found") == F.col("last")) & (F.length("block") == F.col("total"))
    rebuilt = segments.withColumn("block", joined).select(
        F.col("origin").alias("id"), "type", "refers_to", "digest", F.when(complete, F.col("block")).alias("block"))
    return whole.union(rebuilt).withColumn("payload", payload_column()(F.col("block")))

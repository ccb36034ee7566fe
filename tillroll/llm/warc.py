"""WARC archives written and read as a chunked record table.

A record is handled as rows of (record id, segment number, bytes), never as one
value after its payload has been cut: the WARC format itself knows such parts as
`continuation` records. Spark's text source writes the records, one per row, and
splits archives at record borders when it reads them, so archives live on any
file system Spark knows, are written by its commit protocol and are read in
parallel, one task per gzipped file. No segment contains the byte sequence that ends a record and begins
the next, because payloads are also cut inside every such sequence.

Payload digests of the archives' own bytes are carried from segment to segment.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
BORDER = RECORD_END + VERSION.decode()
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Bytes of a segment unless the caller says otherwise.
SEGMENT_BYTES = 1 << 20
#: Bytes that tasks hand over together.
BATCH_BYTES = 1 << 22


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: four groups of 40 bits, each eight base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _segments(block: bytes, size: int) -> Iterator[bytes]:
    """The block in parts of at most `size` bytes that never hold a record border or begin like a record."""
    border, start = BORDER.encode(), 0
    while True:
        end = min(start + size, len(block))
        found = block.find(border, start, end)
        if found >= 0:
            end = found + len(RECORD_END) + 1
        elif end < len(block) and block.startswith(VERSION, end):
            end -= 1
        yield block[start:end]
        if end == len(block):
            return
        start = end


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows, whose last value is bytes, in batches of about BATCH_BYTES bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types, strict=True)], names)


def _records(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                record = f"<urn:page:{row['id']}>"
                head = [f"WARC-Date: {row['date']}", f"WARC-Target-URI: {row['url']}"]
                payload = [f"WARC-Payload-Digest: sha1:{row['digest']}", f"X-Payload-Length: {row['bytes']}"]
                if row["refers_to"] is not None:
                    head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
                    head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
                    parts, kind = [HTTP_HEAD], "revisit"
                else:
                    parts, kind = _segments(HTTP_HEAD + (row["payload"] or b""), size), "response"
                parts = iter(parts)
                part, number = next(parts), 1
                while part is not None:
                    after = next(parts, None)
                    if number == 1:
                        own = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record}", *head, *payload]
                        own += ["WARC-Segment-Number: 1"] * (after is not None)
                    else:
                        own = ["WARC-Type: continuation", f"WARC-Record-ID: <urn:page:{row['id']}:{number}>", head[0]]
                        own += [f"WARC-Segment-Origin-ID: {record}", f"WARC-Segment-Number: {number}"]
                        if after is None:
                            own += [f"WARC-Segment-Total-Length: {len(HTTP_HEAD) + row['bytes']}"]
                    own += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(part)}"]
                    yield (VERSION + "\r\n".join(own).encode() + b"\r\n\r\n" + part,)
                    part, number = after, number + 1

    return lambda batches: _batched(rows(batches), ["value"], [pa.binary()])


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row into gzipped WARC files under `path`, which must not exist.

    Ids are unique integers. A null payload counts as empty. Of rows with equal
    payloads of at least `least_bytes` bytes, the one with the smallest id is
    written in full and the others as `revisit` records that refer to it; smaller
    payloads are always written in full. `date` is the records' WARC-Date. Line
    breaks and other control characters in addresses are written as spaces.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), payload.alias("payload"), F.col(url_column).alias("url"))
    slim = rows.select("id", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    first = slim.groupBy("digest", "bytes").agg(F.min("id").alias("first"))
    placed = slim.join(first, ["digest", "bytes"]).select(
        "id", "digest", "bytes", F.when((F.col("first") != F.col("id")) & (F.col("bytes") >= least_bytes), F.col("first")).alias("refers_to")
    )
    records = rows.join(placed, "id").select(
        "id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", " ").alias("url"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "digest",
        "bytes",
        "refers_to",
        F.lit(date).alias("date"),
    )
    lines = records.mapInArrow(_records(max(segment_bytes, 1024)), "value binary")
    lines.select(F.col("value").cast("string").alias("value")).write.option("lineSep", RECORD_END).text(
        path, compression="gzip"
    )


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for raw in batch.column(0).to_pylist():
            head, _, block = raw.removeprefix(VERSION).partition(b"\r\n\r\n")
            field = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            number = lambda name: int(field[name].strip("<>").split(":")[2]) if name in field else None
            kind = field["WARC-Type"]
            later = kind == "continuation"
            yield (
                number("WARC-Segment-Origin-ID" if later else "WARC-Record-ID"),
                int(field.get("WARC-Segment-Number", 0)),
                None if later else kind,
                number("WARC-Refers-To"),
                None if later else int(field["X-Payload-Length"]),
                None if later else field["WARC-Payload-Digest"].removeprefix("sha1:"),
                block[: int(field["Content-Length"])],
            )


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record", "segment", "kind", "refers_to", "bytes", "digest", "part"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return _batched(_segment_rows(batches), names, types)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives under `path` as the chunked record table.

    One row per record segment: record, segment (from 1; 0 for a record in one piece), kind, refers_to, bytes
    and digest of the whole payload (all four null on later segments), part.
    """
    raw = spark.read.option("lineSep", BORDER).text(path)
    return raw.select(F.col("value").cast("binary").alias("value")).mapInArrow(
        _parsed, "record long, segment int, kind string, refers_to long, bytes long, digest string, part binary"
    )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record", "kind", "refers_to", "bytes", "digest", "read_bytes", "read_digest"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    current, running, length = None, None, 0

    def ended() -> list:
        own = current["kind"] == "response"
        digest = base64.b32encode(running.digest()).decode()
        return [current[k] for k in names[:5]] + ([length, digest] if own else [current["bytes"], current["digest"]])

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            part = row["part"]
            if row["segment"] <= 1:
                if current:
                    done.append(ended())
                current, running, length = row, hashlib.sha1(), 0
                part = part[part.index(b"\r\n\r\n") + 4 :]
            running.update(part)
            length += len(part)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(ended(), types, strict=True)], names)


def read_payloads(chunks: DataFrame) -> DataFrame:
    """Per record its kind, reference, payload size and payload digest, recomputed from the segments' bytes.

    The digest runs over a record's segments in order, one in memory at a time.
    Fails if a payload read differs from what its record says about it.
    """
    schema = "record long, kind string, refers_to long, bytes long, digest string, read_bytes long, read_digest string"
    parts = chunks.where("segment > 0").repartition("record").sortWithinPartitions("record", "segment")
    read = chunks.where("segment = 0").mapInArrow(_digested, schema).union(parts.mapInArrow(_digested, schema))
    intact = (F.col("bytes") == F.col("read_bytes")) & (F.col("digest") == F.col("read_digest"))
    broken = F.raise_error(F.concat(F.lit("archive damaged: record "), F.col("record"))).cast("string")
    return read.select(
        "record", "kind", "refers_to", "bytes", F.when(intact, F.col("read_digest")).otherwise(broken).alias("digest")
    )

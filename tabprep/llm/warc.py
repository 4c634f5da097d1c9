"""Web archives in WARC format: writing pages, and reading them back from any archive.

Long records are split into segments: a first record and continuation records that name it
as their origin.  Reading groups the segments by origin, orders them by segment number,
checks the total length and takes off the chunked transfer framing of HTTP.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import WorkTables
from tabprep.session import scratch_path

VERSION = b"WARC/1.1"
CHUNK_BYTES = 4096
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, page_id bigint, payload_digest string, "
    "origin_id string, segment int, total_length bigint, block binary"
)


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload without its chunked framing; None if the framing is broken or cut off."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        part = body[end + 2 : end + 2 + size]
        if len(part) < size:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(part)
        at = end + 4 + size
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return VERSION + b"\r\n" + "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block


def _records_of(row: int, page_id: int | None, url: str | None, payload: bytes, revisit: bool, original: str | None, archive: str, date: str, segment_bytes: int) -> Iterator[bytes]:
    name = lambda segment: f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{archive}/{row}/{segment}')}>"
    address = lambda value: "".join(value.split()) if value else None
    common = {"WARC-Date": date, "WARC-Target-URI": address(url)}
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(1), **common}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest_of(payload)}", "Content-Type": "application/http; msgtype=response"}
    fields["X-Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": address(original), "WARC-Refers-To-Date": date}
    block = HTTP_HEAD + (b"" if revisit else chunked(payload))
    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    yield _record(fields | {"WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for segment, part in enumerate(parts[1:], 2):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": name(segment), **common, "WARC-Segment-Origin-ID": name(1)}
        fields |= {"WARC-Segment-Number": segment, "WARC-Segment-Total-Length": len(block) if segment == len(parts) else None}
        yield _record(fields, part)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16 << 10, records_per_file: int = 8192) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files into a new folder.

    Of pages with equal html the one with the largest ``page_id`` is stored as a response,
    the others as revisits of it; rows that repeat that ``page_id`` are all responses.  A null
    html is an empty payload.  Records hold at most ``segment_bytes`` of content, which bounds a
    file's size as well.  Record names are unique to each call, so archives can be read together.
    """
    archive = uuid4().hex
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = named.groupBy("digest").agg(F.max("page_id").alias("stored_as"), F.max_by("url", "page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = named.join(repeated, "digest", "left").select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url", "payload", F.expr("stored_as is not null and not (page_id <=> stored_as)").alias("revisit"), "original"
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                table = zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))
                made = chain.from_iterable(_records_of(*values, archive, date, segment_bytes) for values in table)
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    written = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and content of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def _row(fields: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(fields[name]) if name in fields else None
    own = fields.get("warc-record-id")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    origin = fields.get("warc-segment-origin-id", own)
    return own, fields.get("warc-type"), fields.get("warc-target-uri"), number("x-page-id"), digest, origin, number("warc-segment-number"), number("warc-segment-total-length"), block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files (plain or gzipped) in a folder, segments apart."""
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(batch.column(0) for batch in batches):
            stream = io.BytesIO(content.as_buffer())
            if stream.read(2) == b"\x1f\x8b":
                stream.seek(0)
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
            else:
                stream.seek(0)
            rows = []
            for fields, block in parse_records(stream):
                rows.append(_row(fields, block))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def _payload_of(segments: list[dict]) -> tuple[bool, bytes | None]:
    block = b"".join(segment["block"] for segment in segments)
    total = segments[-1]["total_length"]
    if [segment["segment"] or 1 for segment in segments] != list(range(1, len(segments) + 1)):
        return False, None
    if (len(segments) > 1 or segments[0]["segment"]) and total != len(block):
        return False, None
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    return payload is not None, payload


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in a folder, put together from their segments.

    Returns ``page_id``, ``target_uri``, ``record_type``, ``payload_digest`` (SHA-1 in base 32),
    ``complete`` and ``payload``.  A record that lacks a segment, has another total length than
    stated or broken chunks is not ``complete`` and has a null payload, as has a revisit.
    """
    records = read_records(spark, path)
    segment = F.struct("segment", "block", "total_length").alias("part")
    named = ["page_id", "target_uri", "warc_type", "payload_digest"]
    whole = records.filter("segment is null").select(*named, F.array(segment).alias("parts"))
    first = lambda name: F.max(F.when(F.col("warc_type") != "continuation", F.col(name))).alias(name)
    joined = records.filter("segment is not null").groupBy("origin_id").agg(*map(first, named), F.sort_array(F.collect_list(segment)).alias("parts"))
    rows = whole.union(joined.drop("origin_id")).filter("warc_type in ('response', 'revisit')")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                revisits = [kind == "revisit" for kind in part.column(2).to_pylist()]
                found = [(True, None) if revisit else _payload_of(x.as_py()) for revisit, x in zip(revisits, part.column(4))]
                digests = [d if p is None else digest_of(p) for (_, p), d in zip(found, part.column(3).to_pylist())]
                columns = [*part.columns[:3], pa.array(digests, pa.string()), pa.array([x for x, _ in found], pa.bool_()), pa.array([x for _, x in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "target_uri", "record_type", "payload_digest", "complete", "payload"])

    schema = "page_id bigint, target_uri string, record_type string, payload_digest string, complete boolean, payload binary"
    return rows.mapInArrow(decode, schema)


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Payload size and digest of each page, revisits taking them from the response they refer to.

    The sizes are stored first, so that the archives behind ``pages`` are read only once.
    """
    sized = pages.select("page_id", "record_type", "payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    sized = WorkTables(pages.sparkSession, "payload-sizes").keep(sized, "sizes")
    revisits, responses = sized.filter("record_type = 'revisit'"), sized.filter("record_type = 'response'")
    stored = responses.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("payload_bytes"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).select(columns).union(
        revisits.drop("payload_bytes").join(stored, "payload_digest", "left").select(columns)
    )


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the checkpoint folder and report what is read back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return resolve_revisits(read_pages(spark, path))

"""Write web captures as WARC archives, read archives, and assemble captures.

A capture is three records: the request, the response (or a revisit, when a
later capture has the same payload) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``. Reading back joins them on that
identifier into one nested row per capture.

Spark writes the archives itself: a record is a line of text and the blank
lines that end a record are the line separator. Archives therefore appear only
when their task has committed, in any file system that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator, Sequence
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import materialize, run_folder

RECORDS_PER_FILE = 15_000
CAPTURED_AT = "2026-01-01T00:00:00Z"

_RECORD = (
    "record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, http_line string"
)
_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def _base32(digest: Column) -> Column:
    """Hexadecimal SHA-1 digits in base 32: every 5 digits give 4."""
    parts = [F.lpad(F.conv(F.substring(digest, 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(kind + ":"), key.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column, record_id: Column, url: Column, headers: Sequence[Column], content_type: str, block: Column) -> Column:
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: "), record_id,
        F.lit(f"\r\nWARC-Date: {CAPTURED_AT}\r\nWARC-Target-URI: "), url,
        *headers,
        F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"), block,
    )


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write request, response or revisit, and metadata records of every page.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest page_id has the response and the others revisit it. A
    NULL html is an empty payload, a NULL url an empty one; line breaks in a
    url become spaces. A page without a page_id is identified by its url
    instead, and its metadata is empty. Rows that repeat a page_id are pages of
    their own. Columns other than page_id, url
    and html are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), "[\r\n]", " ").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    latest = (
        rows.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "latest_id")
    )
    known = rows.join(latest, "digest", "left")
    page, url, digest = F.col("page_id"), F.col("url"), F.concat(F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("digest")))
    revisits = F.col("latest_id").isNotNull() & ~F.col("latest_id").eqNullSafe(page)
    # The payload is part of the identity, as a page_id may come again with another one.
    key = F.concat_ws(" ", F.coalesce(page.cast("string"), url), "digest")
    response_id = _record_id("response", key)
    together = F.concat(F.lit("\r\nWARC-Concurrent-To: "), response_id)
    refers = F.when(revisits, F.concat(F.lit("\r\nWARC-Refers-To: "), _record_id("response", F.concat_ws(" ", F.col("latest_id").cast("string"), "digest")))).otherwise("")
    request = _record(
        F.lit("request"), _record_id("request", key), url, [together], "application/http; msgtype=request", F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n"))
    )
    response = _record(
        F.when(revisits, "revisit").otherwise("response"),
        response_id,
        url,
        [digest, refers],
        "application/http; msgtype=response",
        F.concat(F.lit(_HTTP), F.when(revisits, "").otherwise(F.col("html"))),
    )
    fields = F.coalesce(F.concat(F.lit("page-id: "), page.cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = _record(F.lit("metadata"), _record_id("metadata", key), url, [together], "application/warc-fields", fields)
    records = known.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip")


def parse_records(stream: BytesIO | gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of each record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_archives(spark: SparkSession, folder: str, types: Sequence[str], payloads: bool = True) -> DataFrame:
    """One row per record of the given types in a folder of archives, gzip-compressed or not.

    HTTP headers are taken off the payload; their first line is in ``http_line``. Digest and size are computed from
    the payload itself; a revisit has none, so its digest is the stated one
    and its size is NULL. ``payloads=False`` leaves response bodies out. An
    archive is unpacked record by record in one task.
    """
    wanted = set(types)

    def row(headers: dict[str, str], block: bytes) -> dict[str, object]:
        kind = headers.get("warc-type")
        http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        revisit = kind == "revisit"
        return {
            "record_id": headers.get("warc-record-id"),
            "record_type": kind,
            "target_uri": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] if revisit else b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload_bytes": None if revisit else len(payload),
            "payload": payload if payloads or kind == "metadata" else None,
            "http_line": block.partition(b"\r\n")[0].decode("utf-8", "replace") if http else None,
        }

    schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in (c.split()[0] for c in _RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream = BytesIO(content.as_buffer())
                if stream.getbuffer()[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                rows: list[dict[str, object]] = []
                for headers, block in parse_records(stream):
                    if headers.get("warc-type") in wanted:
                        rows.append(row(headers, block))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, _RECORD)


def assemble_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """(response, request, metadata) structs, one row for each response or revisit record.

    Requests and metadata are found by the identifier they are concurrent to;
    a missing one is NULL, and of several one is taken.
    """
    responses = read_archives(spark, folder, ["response", "revisit"], payloads)

    def beside(kind: str) -> DataFrame:
        records = read_archives(spark, folder, [kind])
        return records.groupBy("concurrent_to").agg(F.any_value(F.struct(*records.columns)).alias(kind)).where("concurrent_to IS NOT NULL")

    captures = responses.select(F.struct(*responses.columns).alias("response"))
    for kind in ("request", "metadata"):
        found = beside(kind)
        captures = captures.join(found, captures["response.record_id"] == found["concurrent_to"], "left").drop("concurrent_to")
    return captures


def archive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell what each page's capture holds.

    ``capture`` nests what the request, response and metadata records say beside the payload.
    """
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    captures = materialize(
        assemble_captures(spark, folder, payloads=False).select(
            F.nullif(page_id, F.lit("")).cast("long").alias("page_id"),
            "response.record_id",
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            "response.refers_to",
            F.struct(
                "response.target_uri",
                F.col("request.http_line").alias("request"),
                F.col("metadata.payload").cast("string").alias("metadata"),
            ).alias("capture"),
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.groupBy("record_id").agg(F.max("page_id").alias("original_id"), F.max("payload_bytes").alias("original_bytes"))
    revisits = captures.where("record_type = 'revisit'").drop("record_id").join(originals, F.col("refers_to") == F.col("record_id"))
    shown = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.select(*shown, F.lit(None).cast("long").alias("refers_to"), "capture").unionByName(
        revisits.select("page_id", F.col("original_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("original_id").alias("refers_to"), "capture")
    )

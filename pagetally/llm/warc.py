"""Writes web pages as WARC archives and assembles archived records into captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.common import stored

RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, " \
         "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"

#: Digits of base 32 as Spark's conv() writes them, and as SHA-1 digests are written in archives.
_CONV_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The payload's SHA-1 in base 32. Five hex digits make four digits of base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, archive_bytes: int = 64 << 20,
                   date: str = "2026-03-01T00:00:00Z") -> None:
    """Writes each row of ``pages(page_id, url, html)`` as a capture: a response record with the
    html, a request record, and a metadata record with the page's id.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest id is
    the response and the others become revisit records that refer to it. A null html is an
    empty payload; a null url leaves the target out, and control characters in one are
    escaped. Pages that repeat an id or have none are captures of their own; without id they
    are always responses. Archives are gzipped text parts of about ``archive_bytes`` before
    compression.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = stored(pages.select(F.col("page_id").cast("long"), F.sha1(payload.cast("binary")).alias("digest"),
                                  F.octet_length(payload).alias("size")), "payloads")
    latest = (digests.where((F.col("size") >= revisit_bytes) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = digests.join(latest, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()
    size = digests.agg(F.avg("size")).first()[0]

    end = "\r\n"
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    # An id may repeat with other payloads, which aren't revisits.
    page = page.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).join(revisits, ["page_id", "digest"], "left").withColumn("capture", F.expr("uuid()"))
    name = lambda kind: F.concat(F.lit(f"<urn:{kind}:"), F.coalesce(F.col("page_id").cast("string"), "capture"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit(end)), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(end * 2))
    body = F.when(F.col("original").isNull(), F.concat(http, "payload")).otherwise(http)

    def record(kind: Column, own: Column, more: list[Column], content: str, block: Column) -> list[Column]:
        head = [F.lit("WARC/1.0\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), own,
                F.lit(f"\r\nWARC-Date: {date}\r\n"), target, *more, F.lit(f"Content-Type: {content}\r\nContent-Length: "),
                F.octet_length(block), F.lit(end * 2)]
        return [*head, block]

    concurrent = [F.concat(F.lit("WARC-Concurrent-To: "), name("response"), F.lit(end))]
    refers = F.coalesce(F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\nWARC-Refers-To: "
              "<urn:response:"), F.col("original"), F.lit(">\r\n")), F.lit(""))
    gap = [F.lit(end * 2)]
    records = [
        *record(F.when(F.col("original").isNull(), "response").otherwise("revisit"), name("response"),
                [F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload")), F.lit(end), refers],
                "application/http; msgtype=response", body), *gap,
        *record(F.lit("request"), name("request"), concurrent, "application/http; msgtype=request",
                F.lit("GET / HTTP/1.1\r\n\r\n")), *gap,
        *record(F.lit("metadata"), name("metadata"), concurrent, "application/warc-fields",
                F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(end)))]
    # The writer ends each row with the last of the record's line ends.
    (page.select(F.concat(*records, F.lit("\r\n\r")).alias("value")).write
     .option("compression", "gzip").option("maxRecordsPerFile", max(1, int(archive_bytes / ((size or 0) + 1000))))
     .text(path))


_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive, each as long as its Content-Length says.

    For HTTP blocks the payload is what follows the HTTP head. A revisit has the length that
    the original HTTP head gives. An archive that breaks off ends with its last whole record.
    """
    at = data.find(b"WARC/1.")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        head = {k.strip().lower().decode(): v.decode("utf-8", "replace")
                for k, v in _HEADER.findall(data, data.find(b"\n", at) + 1, end + 2)}
        size = int(head.get("content-length", 0))
        block = data[end + 4:end + 4 + size]
        if len(block) < size:
            return
        payload, length, fields = block, size, {}
        if head.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            length = len(payload)
            if head.get("warc-type") == "revisit":
                own = dict((k.strip().lower(), v) for k, v in _HEADER.findall(top + b"\r\n"))
                length = int(own.get(b"content-length", 0))
        elif head.get("content-type", "").startswith("application/warc-fields"):
            fields = {k.decode("utf-8", "replace"): v.decode("utf-8", "replace") for k, v in _HEADER.findall(block)}
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if head.get("warc-type") != "revisit":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": length,
               "fields": list(fields.items()), "payload": payload}
        at = data.find(b"WARC/1.", end + 4 + size)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, gzipped or not; columns ``RECORD``.

    ``payload_digest`` is worked out from the payload, except for revisits, which have none
    of their own. A task holds one archive at a time.
    """
    names = ["record_id", "type", "concurrent_to", "refers_to", "target_uri", "payload_digest", "payload_bytes",
             "fields", "payload"]
    kinds = [*[pa.string()] * 6, pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data, rows = content.as_py(), []
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                for row in parse_archive(data):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, response, request, metadata``.

    A capture is a response or revisit record; requests and metadata join it through the
    record that they name as concurrent. Of several requests the one with the smallest
    record id counts; metadata records come as a list. Records that name no response in the
    archives, or none at all, make a capture without response, under the id they name or
    their own. A repeated response record gives a row each.
    """
    parts = F.struct("record_id", "target_uri", "payload_digest", "payload_bytes", "refers_to", "type", "fields",
                     "payload")
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    of = lambda *kinds: F.col("type").isin(*kinds)
    main = records.where(of("response", "revisit")).select(F.col("record_id").alias("capture_id"), parts.alias("response"))
    small = F.struct("record_id", "target_uri", "fields")
    others = (records.where(of("request", "metadata")).select(
        capture, F.when(of("request"), F.struct("record_id", "target_uri", "payload")).alias("request"),
        F.when(of("metadata"), small).alias("metadata"))
        .groupBy("capture_id").agg(F.min("request").alias("request"), F.collect_list("metadata").alias("metadata")))
    return main.join(others, "capture_id", "full").select("capture_id", "response", "request", "metadata")

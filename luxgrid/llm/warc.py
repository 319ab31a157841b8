"""Web archives: writing pages as WARC records and assembling captures from them.

A capture is written as three records: the request, the response (or a revisit,
where an equal payload is stored elsewhere) and metadata.  Request and metadata
name the response's record in WARC-Concurrent-To.  Every record is a gzip member
of its own, so a reader can start at any of them.  Reading goes the other way:
records are parsed by their lengths, then joined through those identifiers into
one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.session import materialize

VERSION = "WARC/1.1"
END = "\r\n"
#: An archive file, which is read back whole, ends with the page that takes it to this many bytes.
FILE_BYTES = 16 << 20
#: How hard records are compressed, as the gzip program does by default.
LEVEL = 6
#: Last byte of a gzip member that holds less than 16 MB.
LAST_BYTE = "\0"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a text: five bytes at a time are eight digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record; fields whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in [*fields, ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.concat_ws(END, F.lit(VERSION), *lines), F.lit(END + END), block)


def _stored_payloads(rows: DataFrame) -> DataFrame:
    """Per digest the largest key that has it, with that page's url and, if only one row has both, a record id for it."""
    each = rows.groupBy("_digest", "_key").agg(F.max("_url").alias("_url"), F.count(F.lit(1)).alias("_rows"))
    first = each.groupBy(F.col("_digest").alias("_equal")).agg(F.max(F.struct("_key", "_url", "_rows")).alias("_first"))
    own = F.when(F.col("_first._rows") == 1, F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    return first.select("_equal", F.col("_first._key").alias("_first"), F.col("_first._url").alias("_first_url"), own.alias("_first_record"))


def _archive_files(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pages' records as the contents of whole files, each without its last byte."""
    members, size = [], 0

    def file() -> pa.RecordBatch:
        content = b"".join(members)
        assert content.endswith(LAST_BYTE.encode())
        return pa.record_batch([pa.array([content[:-1]], pa.binary())], names=["content"])

    for batch in batches:
        for page in zip(*batch.columns, strict=True):
            for record in page:
                members.append(gzip.compress(record.as_py() + 2 * END.encode(), LEVEL, mtime=0))
                size += len(members[-1])
            if size >= file_bytes:
                yield file()
                members, size = [], 0
    if members:
        yield file()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", payload: str = "html", file_bytes: int = FILE_BYTES) -> None:
    """Write every page's records to gzipped WARC files in the new folder ``path``.

    A file ends with the page that takes it to ``file_bytes``.
    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the largest key is stored as response and the others as revisits that refer
    to it.  Rows that repeat both that key and payload are all responses, and
    revisits of them name their url only.  A null payload is empty; a null url or
    key is left out of the records; control characters in a url become spaces.
    Other columns are ignored; an empty table gives an empty folder.
    """
    rows = pages.select(F.col(key).cast("string").alias("_id"), F.col(key).alias("_key"), F.col(url).alias("_url"), F.coalesce(payload, F.lit("")).alias("_body"))
    rows = rows.withColumn("_digest", base32_sha1(F.col("_body"))).withColumn("_bytes", F.octet_length("_body"))
    rows = rows.withColumn("_url", F.regexp_replace("_url", r"[\x00-\x1F\x7F]+", " "))
    stored = materialize(_stored_payloads(rows.where(F.col("_bytes") >= least_bytes)), "stored-payloads")
    rows = rows.join(stored, F.col("_digest") == F.col("_equal"), "left")
    is_first = F.col("_key").eqNullSafe(F.col("_first"))
    rows = rows.withColumn("_revisit", F.coalesce(~is_first & F.col("_first").isNotNull(), F.lit(False)))
    new_id = lambda: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    rows = rows.withColumn("_record", F.coalesce(F.when(is_first, F.col("_first_record")), new_id()))

    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = [("WARC-Target-URI", F.col("_url")), ("WARC-Date", date)]
    of_revisit = lambda value: F.when(F.col("_revisit"), value)
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("_bytes").cast("string"), F.lit(END + END))
    response = _record(
        [
            ("WARC-Type", of_revisit(F.lit("revisit")).otherwise("response")),
            ("WARC-Record-ID", F.col("_record")),
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
            ("WARC-Profile", of_revisit(F.lit(IDENTICAL))),
            ("WARC-Refers-To", of_revisit(F.col("_first_record"))),
            ("WARC-Refers-To-Target-URI", of_revisit(F.col("_first_url"))),
            ("WARC-Refers-To-Date", of_revisit(date)),
            ("Content-Type", F.lit("application/http;msgtype=response")),
        ],
        F.when(F.col("_revisit"), answer).otherwise(F.concat(answer, "_body")),
    )
    joined = [("WARC-Record-ID", new_id()), ("WARC-Concurrent-To", F.col("_record")), *shared]
    request = _record(
        [("WARC-Type", F.lit("request")), *joined, ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("_url", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
    )
    joined = [("WARC-Record-ID", new_id()), *joined[1:]]
    notes = F.concat_ws(END, F.concat(F.lit("page: "), "_id"), F.concat(F.lit("revisits: "), of_revisit(F.col("_first").cast("string"))))
    metadata = _record([("WARC-Type", F.lit("metadata")), *joined, ("Content-Type", F.lit("application/warc-fields"))], notes)
    records = rows.select(request.cast("binary").alias("request"), response.cast("binary").alias("response"), metadata.cast("binary").alias("metadata"))
    files = records.mapInArrow(lambda batches: _archive_files(batches, file_bytes), "content binary").select(F.col("content").cast("string").alias("value"))
    # One row is one file.  The writer ends a row with a separator, which here is the file's last byte: metadata, the last
    # record of a page, is short, so the length that ends its gzip member has a zero there.
    files.write.option("lineSep", LAST_BYTE).option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in a plain or gzipped archive."""
    f = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    f = io.BufferedReader(f, 1 << 20)
    while line := f.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := f.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, f.read(int(fields["content-length"]))


def _describe(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    kind = fields["warc-type"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = payload = notes = None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
        size = len(payload) if kind == "response" else int(http.get(b"content-length", 0))
        if kind == "response":
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if digest not in (None, found):
                raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
            digest = found
        payload = payload if payloads and kind == "response" else None
    elif kind == "metadata":
        notes = dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split(END) if ": " in line)
    return kind, fields["warc-record-id"], fields.get("warc-concurrent-to"), fields.get("warc-target-uri"), fields.get("warc-date"), digest, size, payload, notes


RECORD = "type string, record_id string, concurrent_to string, uri string, date string, digest string, bytes long, payload binary, notes map<string,string>"


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    The payload of every response is checked against its digest; it is returned
    only if ``payloads`` is set.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for fields, block in parse_records(content):
                    rows.append(_describe(fields, block, payloads))
                    if len(rows) == 3000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    return files.select("content").mapInPandas(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` with its ``request`` and ``metadata``, null where there is none."""
    records = materialize(records, "archive-records")
    part = lambda kind: records.where(F.col("type") == kind).select(
        F.col("concurrent_to").alias(f"_{kind}"), F.struct("record_id", "uri", "date", "notes").alias(kind)
    )
    answers = records.where(F.col("type").isin("response", "revisit"))
    answers = answers.select("record_id", F.struct("type", "record_id", "uri", "date", "digest", "bytes", "payload").alias("response"))
    for kind in ("request", "metadata"):
        answers = answers.join(part(kind), F.col("record_id") == F.col(f"_{kind}"), "left").drop(f"_{kind}")
    return answers.select("request", "response", "metadata")

"""Write web captures as WARC archives, read archives back, and join each capture's records.

A capture is a request, a response (or a revisit of an equal earlier payload) and a metadata
record. The request and the metadata name the response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Captures in one archive file, at most.
CAPTURES_PER_FILE = 5_000

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CRLF = "\r\n"

RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "date string, http_headers string, payload_bytes bigint, payload_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, from the hexadecimal digest taken five digits at a time."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(kind: str, fields: dict[str, Column | str], block: Column) -> Column:
    """A record up to the blank lines that end it; fields without a value are left out."""
    lines = [F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}{_CRLF}")]
    for name, value in fields.items():
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit("")))
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_CRLF + _CRLF)))
    return F.concat(*lines, block)


def _name(page: Column, role: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(F.url_encode(page.cast("string")), F.lit("")), F.lit(f":{role}>"))


def page_of(record_id: Column) -> Column:
    """The page id in a record's name; null if the page had none."""
    return F.url_decode(F.nullif(F.regexp_extract(record_id, "^<urn:capture:([^:]*):", 1), F.lit("")))


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", captures_per_file: int = CAPTURES_PER_FILE) -> None:
    """Write three records for each page under ``path``, as gzip-compressed WARC files.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads the page with the
    largest id is written as a response and the others as revisits of it. Repeated pages with
    that id are all responses, and pages without an id rank below all others. Line breaks in a
    url are percent-encoded, and a page without a url has no target.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(
        F.regexp_replace(F.col(url), "\r", "%0D"), "\n", "%0A").alias("url"), body.alias("body"))
    firsts = (rows.select("id", base32_sha1(F.col("body")).alias("digest"))
              .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body"))).join(firsts, "digest", "left")

    page = F.col("id")
    capture = _name(page, "response")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(_CRLF + _CRLF))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    answer = common | {"WARC-Record-ID": capture, "Content-Type": "application/http; msgtype=response",
                       "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    original = answer | {"WARC-Refers-To": _name(F.col("first"), "response"),
                         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    path_of = F.coalesce(F.regexp_extract("url", "^[a-z]+://[^/]*(/.*)$", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(path_of == "", "/").otherwise(path_of), F.lit(f" HTTP/1.1{_CRLF}{_CRLF}"))
    records = F.array(
        _record("request", common | {"WARC-Record-ID": _name(page, "request"), "WARC-Concurrent-To": capture,
                                     "Content-Type": "application/http; msgtype=request"}, request),
        F.when(revisit, _record("revisit", original, http)).otherwise(_record("response", answer, F.concat(http, "body"))),
        _record("metadata", common | {"WARC-Record-ID": _name(page, "metadata"), "WARC-Concurrent-To": capture,
                                      "Content-Type": "application/warc-fields"},
                F.lit(f"via: page table{_CRLF}")))
    (rows.select(F.explode(records)).write.option("lineSep", _CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * captures_per_file).text(path))


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, each found by the length that the one before it states."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        headers, payload, size, digest = None, block, len(block), None
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            headers, size = head.decode("latin-1"), len(payload)
        if fields["warc-type"] == "revisit":
            named = dict(h.lower().split(": ", 1) for h in headers.split("\r\n")[1:])
            size, digest = int(named["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        yield (fields["warc-type"], fields["warc-record-id"], fields.get("warc-concurrent-to"),
               fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields["warc-date"], headers, size,
               digest or b32encode(hashlib.sha1(payload).digest()).decode(), payload)


def read_archives(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; ``payload=False`` leaves payloads out.

    Size and digest are those of the whole payload, for a revisit as its headers state them.
    """
    schema = RECORD if payload else RECORD.removesuffix(", payload binary")
    names = [field.split()[0] for field in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = pa.py_buffer(content.as_buffer())
                file, rows, held = pa.BufferReader(raw), [], 0
                archive = gzip.open(file) if bytes(raw[:2]) == b"\x1f\x8b" else io.BufferedReader(file)
                for row in _parse(archive):
                    rows.append(row[:len(names)])
                    held += len(row[-1]) if payload else 0
                    if len(rows) == 2_000 or held > 16_000_000:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    columns = [pa.array(column, kinds.get(name, pa.string())) for name, column in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its id and the structs ``request``, ``response`` and ``metadata``.

    ``response`` also holds revisits. Records join through ``concurrent_to``; a missing one is
    null. Captures that share an id are told apart by pairing their records in order of content.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    role = F.when(F.col("record_type") == "revisit", "response").otherwise(F.col("record_type"))
    whole = F.struct(*(F.col(f"`{c}`") for c in records.columns))
    turn = F.row_number().over(Window.partitionBy("capture", "role").orderBy("record.payload_digest", "record.target_uri"))
    return (records.select(capture.alias("capture"), role.alias("role"), whole.alias("record")).withColumn("turn", turn)
            .groupBy("capture", "turn")
            .agg(*(F.max(F.when(F.col("role") == r, F.col("record"))).alias(r) for r in ("request", "response", "metadata")))
            .drop("turn"))

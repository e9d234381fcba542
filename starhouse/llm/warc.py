"""WARC archives: captures written as records, and read back as transactions.

A capture is three records: the request, the response (or a revisit, if an
earlier page had the same payload) and metadata; the first and the last name
the second in WARC-Concurrent-To. Spark's text writer stores the records, so
the archives can lie in any store Spark writes to and are committed as a
whole. Reading follows each record's Content-Length, so payloads may hold any
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_RECORD = "record_id string, record_type string, concurrent_to string, refers_to string, headers map<string,string>, payload_length long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC-Payload-Digest has it.

    Five hex digits are four base32 digits, so the digest is turned over in
    eight groups.
    """
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(record_type: str | Column, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """One record without its closing blank lines; null fields are left out."""
    kind = F.lit(record_type) if isinstance(record_type, str) else record_type
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(2 * _END), block)


def write_archives(pages: DataFrame, path: str, captured: str, min_revisit_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page to gzipped archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id is the response and the others revisit it. A
    null html is an empty payload; a null url leaves WARC-Target-URI out, and
    blanks in a url are percent-encoded. ``captured`` is the records' WARC-Date.
    """
    page = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", payload_digest(F.col("html")))
    first = (
        page.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("shared_digest"), "first_id")
    )
    later = page.select("page_id", "digest").join(
        first, (F.col("digest") == F.col("shared_digest")) & (F.col("page_id") > F.col("first_id"))
    ).groupBy(F.col("page_id").alias("later_id")).agg(F.min("first_id").alias("first_id"))
    placed = page.join(later, F.col("page_id") == F.col("later_id"), "left")
    name = lambda page_id, kind: F.concat(F.lit("<urn:capture:"), page_id.cast("string"), F.lit(f":{kind}>"))
    response_id = name(F.col("page_id"), "response")
    revisit = F.col("first_id").isNotNull()
    common = {"WARC-Date": F.lit(captured), "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(2 * _END),
    )
    target = F.coalesce(F.regexp_extract("url", r"^[a-z]+://[^/]+(/[^#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{2 * _END}"))
    records = F.array(
        _record("request", name(F.col("page_id"), "request"),
                common | {"WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/http; msgtype=request")}, request),
        _record(
            F.when(revisit, "revisit").otherwise("response"), response_id,
            common | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                "WARC-Refers-To": F.when(revisit, name(F.col("first_id"), "response")),
                "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                "Content-Type": F.lit("application/http; msgtype=response"),
            },
            F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
        ),
        _record("metadata", name(F.col("page_id"), "metadata"),
                common | {"WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit(_END))),
    )
    placed.select(F.explode(records).alias("value")).write.option("lineSep", 2 * _END).option(
        "compression", "gzip"
    ).mode("errorifexists").text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().decode().lower(): value.strip().decode(errors="replace") for name, _, value in lines if name}


def _parse(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Records of a byte stream that arrives line by line, line feeds removed."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = [line]
        while line not in (b"\r", b""):
            line = next(lines)
            head.append(line)
        fields = _fields(b"\n".join(head))
        length, block, held = int(fields.get("content-length", 0)), [], 0
        while held < length + 1:  # the line feed after the block is part of the record's end
            block.append(next(lines))
            held += len(block[-1]) + 1
        content = b"\n".join(block)[:length]
        payload_length = None
        if fields.get("content-type", "").startswith("application/http"):
            http, _, content = content.partition(b"\r\n\r\n")
            declared = _fields(http).get("content-length")
            payload_length = int(declared) if declared else len(content)
        yield (
            fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), list(fields.items()),
            len(content) if payload_length is None else payload_length, content,
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of gzipped archives, HTTP headers split from the payload.

    ``payload_length`` is what the HTTP headers declare, so a revisit has the
    length of the payload it stands for. A gzipped file is read by one task,
    record after record.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
            ("refers_to", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
            ("payload_length", pa.int64()), ("payload", pa.binary()),
        ])
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        held, size = [], 0
        for record in _parse(lines):
            held.append(record)
            size += len(record[-1])
            if size > 1 << 22 or len(held) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(records, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture with its records nested: ``response`` (a response or
    revisit), ``request`` and ``metadata``.

    Requests and metadata are joined to the record they are concurrent to;
    either may be missing. All columns of ``records`` are kept in the structs,
    so drop payloads first where only their digests are wanted.
    """
    whole = F.struct(*records.columns)
    side = lambda kind: records.where(F.col("record_type") == kind).groupBy("concurrent_to").agg(F.first(whole).alias(kind))
    return (
        records.where(F.col("record_type").isin("response", "revisit"))
        .select("record_id", whole.alias("response"))
        .join(side("request").withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
        .join(side("metadata").withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
    )

"""WARC archives of web pages, with each payload stored once.

Pages with the same payload share one ``response`` record; the others become
``revisit`` records that refer to it and carry no payload. Only short headers
(id, digest, length) are shuffled to find out which is which.

Records are written by Spark's text writer, since a WARC record always ends in two
line breaks: archives can go to any store, and a lost task leaves no half file.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.sources.sinks import stored

LINE = "\r\n"
END = LINE * 2
#: Payload in one archive file before compression, about; readers hold one file at a time.
FILE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Which rows of ``pages(page_id, html)`` are responses and which revisit one.

    Of the pages that share a payload of at least ``min_bytes``, that with the smallest
    ``page_id`` is the response; the others revisit it. Smaller payloads are all
    responses. A null page is empty. Rows that repeat a page are responses if it is.
    Pages without a ``page_id`` are responses, since nothing can refer to them.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base-32 SHA-1),
    ``record_type`` and ``refers_to``.
    """
    html = _text("html")
    headers = stored(
        pages.select(F.col("page_id").cast("long").alias("page_id"), F.octet_length(html).cast("long").alias("payload_bytes"), _digest(html).alias("payload_digest")),
        "payload-headers",
    )
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    first = large.groupBy(F.col("payload_digest").alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    # One row for each payload that occurs again; adaptive execution splits the headers of a frequent one.
    shared = first.where("n > 1").drop("n")
    revisits = (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") > F.col("first_id"))
    kind = F.when(F.col("first_id").isNull(), "response").otherwise("revisit")
    return headers.join(shared, revisits, "left").select(*headers.columns, kind.alias("record_type"), F.col("first_id").alias("refers_to"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html)`` as gzip files in a new folder.

    Repeated rows are written each. Null addresses count as empty, other columns are
    ignored, and no rows give archives without records.
    """
    headers = stored(resolve_revisits(pages, min_bytes).distinct(), "revisits")
    files = max(1, -(-(headers.agg(F.sum("payload_bytes")).first()[0] or 0) // FILE_BYTES))
    texts = pages.select(_text("url").alias("url"), _text("html").alias("html"), _key(F.col("page_id").cast("long"), _digest(_text("html"))).alias("key"))
    # Both sides are dealt out by the key into as many parts as there shall be files.
    rows = texts.repartition(files, "key").join(headers.withColumn("key", _key("page_id", "payload_digest")).repartition(files, "key"), "key")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.select(_record(now).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzip archives in a folder; ``RECORD`` has the columns.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of revisits.
    Those of responses are taken from the payload itself.
    """

    def parsed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        for batch in it:
            for content in batch["content"]:
                for row in map(_parsed, records(content.as_buffer())):
                    held += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if held > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parsed, RECORD)


def records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a gzip file, unpacked piece by piece."""
    unzip, source, held = zlib.decompressobj(31), memoryview(archive), b""

    def more() -> bytes:
        nonlocal unzip, source
        if unzip.eof:
            source, unzip = memoryview(unzip.unused_data), zlib.decompressobj(31)
        out = b""
        while not out and (unzip.unconsumed_tail or source) and not unzip.eof:
            some, source = unzip.unconsumed_tail or source[: 1 << 16], source if unzip.unconsumed_tail else source[1 << 16 :]
            out = unzip.decompress(some, 1 << 20)
        return out

    def take(n: int) -> bytes:
        nonlocal held
        parts, size = [held], len(held)
        while size < n and (part := more()):
            parts.append(part)
            size += len(part)
        held = b"".join(parts)
        out, held = held[:n], held[n:]
        return out

    while True:
        while (at := held.find(END.encode())) < 0 and (part := more()):
            held += part
        if at < 0:
            return
        head = take(at + 4).decode().split(LINE)
        fields = dict(line.split(": ", 1) for line in head[1:] if line)
        yield fields, take(int(fields["Content-Length"]))
        take(4)


def _parsed(record: tuple[dict[str, str], bytes]) -> dict:
    fields, block = record
    http, _, payload = block.partition(END.encode())
    number = lambda name: int(fields[name]) if name in fields else None
    row = {"page_id": number("X-Page-ID"), "record_type": fields["WARC-Type"], "refers_to": number("X-Refers-To-Page-ID")}
    if fields["WARC-Type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return row | {"payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size, "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _digest(text: Column) -> Column:
    """Base-32 SHA-1: each ten hexadecimal digits are eight of base 32, whose own digits run from A to Z and 2 to 7."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(text), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _key(page_id: Column | str, digest: Column | str) -> Column:
    return F.concat_ws(" ", page_id, digest)


def _record_id(page_id: str, digest: str) -> Column:
    """The same name for a page's record wherever it is written or referred to."""
    h = F.md5(_key(page_id, digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _record(date: str) -> Column:
    """A whole record but for the line breaks that end it."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", _record_id("page_id", "payload_digest")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.coalesce(line("X-Page-ID", F.col("page_id").cast("string")), F.lit("")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", _record_id("refers_to", "payload_digest")), line("X-Refers-To-Page-ID", F.col("refers_to").cast("string")), line("WARC-Profile", F.lit(PROFILE)),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    return F.concat(head, line("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)

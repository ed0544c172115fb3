from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from pagetally.llm.warc import read_archives, write_archives
from pagetally.sources.sinks import fresh_folder

#: Made-up pages: payloads that look like record ends and headers, null, empty, long and repeated ones.
HTML = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "é" * 2_000_000, "<p>a</p>", "\r\n\r\n", "\n", "last"]


def round_trip(spark, pages, min_bytes=0):
    path = fresh_folder(spark, "archives")
    write_archives(pages, path, min_bytes)
    return path, read_archives(spark, path).collect()


def test_pages_come_back_with_their_type(spark):
    rows = [(i * 10 % 97, f"http://made.up/{i}\r\nX: y", h, "clash") for i, h in enumerate(HTML)]
    for least in (0, 3):
        path, found = round_trip(spark, spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string"), least)
        assert len(found) == len(rows)
        by_id = {r["page_id"]: r for r in found}
        for page_id, _, html, _ in rows:
            data = (html or "").encode()
            same = min(i for i, _, h, _ in rows if (h or "") == (html or ""))
            r = by_id[page_id]
            response = same == page_id or len(data) < least
            assert (r["record_type"], r["refers_to"]) == (("response", None) if response else ("revisit", same))
            assert r["payload"] == (data if response else None)
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*.gz"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")


def test_repeated_pages_pages_without_id_and_no_pages(spark):
    schema = "page_id long, url string, html string"
    _, found = round_trip(spark, spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "u", "a"), (2, "v", "a")], schema))
    assert sorted((str(r["page_id"]), r["record_type"]) for r in found) == [("1", "response"), ("1", "response"), ("2", "revisit"), ("None", "response")]
    assert round_trip(spark, spark.createDataFrame([], schema))[1] == []

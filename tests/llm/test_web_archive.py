"""WARC archives: an exact round trip of odd payloads, revisits and nested captures."""

from __future__ import annotations

import hashlib

from teebox.llm import web_archive as warc
from teebox.sources.stages import run_folder

BIG = "payload é " * 200
# Made-up pages, with payloads that hold pieces of the archive format itself.
PAGES = [
    (1, "http://a/", BIG), (5, "http://b/", BIG), (3, None, BIG), (3, None, BIG), (4, "http://d/", "small"), (6, "http://e/", "small"),
    (7, "http://f/\r\nX: 1", None), (8, "http://g/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (9, "http://h/", "ends\r\n\r\n"),
    (10, "http://i/", "WARC/1.1\r\nWARC-Type: x"), (11, "http://j/", "\r\n\r\n starts"), (None, "http://k/", "no id"), (12, "http://l/", "x" * 400_000 + "\n\r\n"),
    (13, "http://m/", "ends in the boundary\r\n\r\nWARC/1.1"), (14, "http://n/", "WARC/1.1 " * 300),
]
COLUMNS = "page_id bigint, url string, html string"


def test_round_trip(spark):
    path = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, COLUMNS), path, compression="none")
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(PAGES)
    captures = warc.assemble(records).collect()
    assert sum(c.copies for c in captures) == len(PAGES)
    assert all(c.request.content.startswith("GET ") and c.metadata.concurrent_to == c.response.record_id for c in captures)
    stored = sorted(bytes(c.response.payload).decode() for c in captures if c.response.type == "response")
    assert stored == sorted([BIG, *((html or "") for _, _, html in PAGES if html != BIG)])


def test_every_page_gets_its_record(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(PAGES, COLUMNS).write.parquet(f"{root}/pages.parquet")
    got = sorted((tuple(r)[:5] for r in warc.archived_pages(spark, root).collect()), key=str)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        again = html == BIG and page_id != 5
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 5 if again else None))
    assert got == sorted(expected, key=str)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0

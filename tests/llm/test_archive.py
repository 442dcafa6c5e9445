"""WARC archives: exact round trips and broken input."""

from base64 import b32encode
from hashlib import sha1

import pytest

from loadwright.llm.archive import chunked, joined, page_records, parsed, read_archives, unchunked, write_archives
from loadwright.session import new_run_folder


def test_pages_survive_the_round_trip(spark):
    rows = [(1, "http://a/é?x=1", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, "x" * 30_000), (3, "u", "x" * 30_000), (4, "u", None), (5, "u", "")]
    rows += [(6, "u", "0123456789" * 900), (6, "u", "0123456789" * 900), (None, "u", "no id")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, first string")
    path = new_run_folder(spark, "test-archives")
    write_archives(pages, path, segment_bytes=1000)
    got = read_archives(spark, path).collect()
    assert len(got) == len(rows)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", i)
    texts = {r[0]: (r[1], r[2] or "") for r in rows}
    for r in got:
        url, html = texts[r.page_id]
        revisit = first[html] != r.page_id
        assert (r.url, r.record_type, r.refers_to) == (url, "revisit" if revisit else "response", first[html] if revisit else None)
        assert r.payload_digest == b32encode(sha1(html.encode()).digest()).decode()
        assert r.payload_bytes == len(html.encode()) and (revisit or bytes(r.payload) == html.encode())


def test_empty_table(spark):
    path = new_run_folder(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_broken_input_raises():
    assert unchunked(chunked(b"a" * 20_000)) == b"a" * 20_000 and unchunked(b"0\r\n\r\n") == b""
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    records = [next(parsed(r)) for r in page_records(7, "u", b"abc" * 999, None, 500)]
    assert next(joined(records[::-1]))["block"].endswith(b"0\r\n\r\n")
    with pytest.raises(ValueError):
        next(joined(records[:-1]))

"""Archives give back what was written."""

import hashlib
from base64 import b32encode

from starforge.llm.warc import archive_query, assemble_captures, write_archives

ROWS = [
    (1, "http://a/", "<p>same</p>\r\n\r\nWARC/1.1\r\n"),
    (2, "http://b/\r\nX: y", "<p>same</p>\r\n\r\nWARC/1.1\r\n"),
    (3, None, None),
    (4, "http://c/", ""),
    (5, "http://d/", "é\n" * 50000),
    (6, "http://e/", "\r\n\r\n\r\n"),
]


def test_query_returns_digests_and_revisits(spark, scratch):
    spark.createDataFrame(ROWS, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_query(spark, scratch).collect()}
    want = {}
    for page, _, html in ROWS:
        body = (html or "").encode()
        latest = max(p for p, _, h in ROWS if (h or "") == (html or ""))
        want[page] = (len(body), b32encode(hashlib.sha1(body).digest()).decode(), "response" if page == latest else "revisit", None if page == latest else latest)
    assert found == want


def test_captures_hold_all_three_records(spark, scratch):
    write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string"), scratch)
    found = assemble_captures(spark, scratch).collect()
    assert len(found) == len(ROWS)
    assert all(r.request.concurrent_to == r.response.record_id == r.metadata.concurrent_to for r in found)
    bodies = {r.response.payload.decode() for r in found if r.response.record_type == "response"}
    assert bodies == {html or "" for _, _, html in ROWS}


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archive_query(spark, scratch).count() == 0


def test_pages_without_an_id_are_kept(spark, scratch):
    rows = [(None, "http://a/", "one"), (None, "http://b/", "two"), (None, "http://c/", "same"), (7, "http://d/", "same")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in archive_query(spark, scratch).collect()}
    one, two, same = (b32encode(hashlib.sha1(t).digest()).decode() for t in (b"one", b"two", b"same"))
    assert found == {(None, one, "response", None), (None, two, "response", None), (None, same, "revisit", 7), (7, same, "response", None)}


def test_a_repeated_page_id_is_a_page_of_its_own(spark, scratch):
    rows = [(5, "http://a/", "four"), (5, "http://a/", "1"), (3, "http://b/", "1"), (5, "http://a/", "1")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = archive_query(spark, scratch).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [(3, 1, "revisit", 5), (5, 1, "response", 0), (5, 1, "response", 0), (5, 4, "response", 0)]
    assert {(r.capture.target_uri, r.capture.request.split("\r\n")[0], r.capture.metadata.strip()) for r in found if r.page_id == 3} == {("http://b/", "GET http://b/ HTTP/1.1", "page-id: 3")}

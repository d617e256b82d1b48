import gzip
import hashlib

from vitrine.llm import warc

LONG = "<p>" + "x" * 1200 + "</p>"
PAGES = [
    (1, "http://a.org/x", LONG),
    (2, "http://a.org/y?q=1#top", LONG),
    (9, None, LONG),
    (3, "http://a.org/", "short"),
    (4, "http://a.org/", "short"),
    (5, "bad\r\nurl: x", None),
    (6, "", ""),
    (7, "http://a.org/é", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40),
    (8, "http://b.org", "\r\n\r\n" * 300 + "end"),
    (10, "http://b.org", "z" * 3_000_000),
]


def test_archive_gives_back_every_page(spark, tmp_path):
    folder = str(tmp_path / "in")
    spark.createDataFrame([(*p, "mine") for p in PAGES], "page_id long, url string, html string, stored string").repartition(
        3
    ).write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: r for r in warc.archive_pages(spark, folder, str(tmp_path / "out")).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if page_id in (1, 2) else ("response", None))
    captures = {r.metadata.page_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path / "out"))).collect()}
    for page_id, url, html in PAGES:
        c = captures[page_id]
        assert c.request.uri == c.response.uri == c.metadata.uri
        assert c.request.headers.startswith("GET /")
        if c.response.type == "response":
            assert bytes(c.response.payload).decode() == (html or "")
    assert captures[2].request.headers == "GET /y?q=1 HTTP/1.1\r\nHost: a.org\r\n\r\n"


def test_reads_archives_of_other_writers(spark, tmp_path):
    """Records made up for the test: one gzip member each, a record type of no interest, and a lone request."""

    def record(kind, own, block, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{own}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    data = record("warcinfo", "i", b"software: x") + record("response", "r", b"HTTP/1.0 200\r\n\r\nbody")
    data += record("request", "q", b"GET / HTTP/1.0\r\n\r\n", "WARC-Concurrent-To: <r>\r\n")
    data += record("request", "alone", b"GET /b HTTP/1.0\r\n\r\n", "WARC-Concurrent-To: <gone>\r\n")
    (tmp_path / "a.warc.gz").write_bytes(data)
    got = {r.capture_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(got) == {"<r>", "<gone>"}
    assert bytes(got["<r>"].response.payload) == b"body" and got["<r>"].request.record_id == "<q>"
    assert got["<gone>"].response is None and got["<r>"].metadata is None


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0

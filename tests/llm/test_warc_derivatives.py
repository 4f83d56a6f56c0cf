"""Derived WARC records; the page is made up for the test."""

import gzip
import time
import zlib

from changeflow.llm.warc_derivatives import derive, derive_records, digest, visible_text

PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><h1>Héad</h1><p>One <b>t</b>wo<br>three"
        "<script>if (a < b) x('</p>')</script></p>a &lt; b</body></html>")
SCHEMA = "record_id string, target_uri string, date string, payload_digest string, response binary, block string, refers_to string"


def test_visible_text():
    assert visible_text(PAGE) == "Héad\nOne two\nthree\na < b"
    assert visible_text("") == "" and visible_text("1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"


def test_records_link_to_their_source(spark):
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b\r\n\r\n" + PAGE.encode("latin-1")
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", "sha1:GIVEN", response, "", ""),
            (None, None, None, None, None, None, None), ("<urn:uuid:2>", "http://b/", None, None, b"HTTP/1.1 404\r\n\r\n" + b"x " * 90_000, "", "")]
    got = derive_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 6
    meta, text = sorted((r for r in got if r.refers_to == "<urn:uuid:1>"), key=lambda r: r.record_type, reverse=True)
    assert text.block.decode() == "Héad\nOne two\nthree\na < b" and text.block_digest == digest(bytes(text.block))
    assert meta.block.decode() == ("source-status: HTTP/1.1 200 OK\r\nsource-header: Content-Type: text/html; charset=latin-1\r\n"
                                   "source-header: X-A: b\r\nsource-payload-digest: sha1:GIVEN\r\ntitle: A & B\r\n")
    assert (meta.concurrent_to, text.concurrent_to) == (text.record_id, meta.record_id)
    header, _, rest = bytes(text.record).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in header and f"Content-Length: {len(text.block)}".encode() in header
    assert rest == bytes(text.block) + b"\r\n\r\n"
    assert derive_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unclosed_markup_takes_one_pass():
    for piece in ("<script>", "<!-- ", "<a ", "<title>", "<br <p "):
        page, start = piece * (1_000_000 // len(piece)), time.perf_counter()
        derive("<id>", None, None, None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page.encode())
        assert time.perf_counter() - start < 5  # seconds; looking ahead from every tag would take minutes


def test_packed_bodies_are_decoded_and_images_have_no_text():
    # Made-up responses.
    text = "<title>T</title><p>some text</p>".encode()
    packed = gzip.compress(text)
    chunked = b"5\r\n" + packed[:5] + b"\r\n" + f"{len(packed) - 5:x};x=1".encode() + b"\r\n" + packed[5:] + b"\r\n0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    for extra, body in ((b"", text), (b"Content-Encoding: gzip\r\n", packed), (b"Content-Encoding: deflate\r\n", zlib.compress(text)),
                        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", chunked)):
        metadata, conversion = derive("<id>", None, None, None, head + extra + b"\r\n" + body)
        assert conversion["block"] == b"T\nsome text" and b"title: T" in metadata["block"]
    records = derive("<id>", None, None, None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")
    assert [r["record_type"] for r in records] == ["metadata"] and records[0]["concurrent_to"] is None

"""WARC derivatives: a metadata and a plain-text conversion record for each response record.

Both records refer to the response by its id, address and date, and to each
other.  The metadata record keeps the source's HTTP status and headers, its
payload digest, and the page's title; the conversion record holds the visible
text.  Chunked and compressed bodies are decoded first, and a payload that is no
text, such as an image, has a metadata record only.  Ids follow from the response's id, so a repeated run names the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import text_steps

RECORDS = ("record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, "
           "date string, content_type string, block_digest string, source_digest string, block binary, record binary")

_HIDDEN = re.compile(r"<(!--|(?:script|style|template|noscript|head)\b)", re.I)
_ENDS = {"!--": re.compile("-->")} | {x: re.compile(rf"</{x}\s*>", re.I) for x in ("script", "style", "template", "noscript", "head")}
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|"
                    r"li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I), re.compile("</title", re.I)
_TEXTUAL = re.compile(r"text/|[\w./+-]*(?:html|xml|json|javascript)", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def _without_hidden(page: str) -> str:
    """Put a space for comments, scripts and the like; what is never closed stays.

    One pass over the page: an end that is missing once is not looked for again.
    """
    kept, at, missing = [], 0, set()
    for start in _HIDDEN.finditer(page):
        kind = start[1].lower()
        if start.start() < at or kind in missing:
            continue
        end = _ENDS[kind].search(page, start.end())
        if end is None:
            missing.add(kind)
        else:
            kept.append(page[at:start.start()])
            at = end.end()
    return " ".join([*kept, page[at:]])


def visible_text(page: str) -> str:
    """The text of an HTML page, a line for each block, without markup, scripts and comments."""
    page = _without_hidden(page)
    closed = page.rfind(">") + 1  # no tag ends after this place, so none is looked for there
    plain = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:closed])) + page[closed:])
    return "\n".join(line for line in (" ".join(x.split()) for x in plain.split("\n")) if line)


def _title(page: str) -> str:
    ends = [m.end() for m in _TITLE_END.finditer(page)]
    found = _TITLE.search(page, 0, ends[-1]) if ends else None
    return " ".join(html.unescape(found[1]).split()) if found else ""


def _unpacked(body: bytes, headers: dict[str, str]) -> bytes:
    """The body without its transfer and content encodings; a damaged one as far as it can be read."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (line := body.find(b"\r\n", at)) >= 0 and re.fullmatch(rb"[0-9a-fA-F]{1,8}", size := body[at:line].partition(b";")[0].strip()):
            parts.append(body[line + 2:line + 2 + int(size, 16)])
            at = line + 4 + int(size, 16)
            if not parts[-1]:
                break
        body = b"".join(parts) or body
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        for window in (47, -15):  # with a gzip or zlib header, and without any
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                continue
    return body


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:  # a charset that does not exist
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, uri: str | None, date: str | None, source_digest: str | None, response: bytes | None) -> list[dict]:
    """The metadata record of one HTTP response (status line, headers, blank line, body), and the conversion record of its text."""
    head, _, body = (response or b"").partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [line for line in lines if ":" in line]
    sent = {x.partition(":")[0].strip().lower(): x.partition(":")[2].strip() for x in reversed(headers)}
    content_type = sent.get("content-type", "")
    textual = not content_type or _TEXTUAL.match(content_type)
    page = _decoded(_unpacked(body, sent), content_type) if textual else ""
    source_digest = source_digest or digest(body)
    fields = [("source-status", status), *(("source-header", x) for x in headers), ("source-payload-digest", source_digest),
              ("title", _title(page))]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v)),
              "conversion": ("text/plain; charset=utf-8", visible_text(page) if "html" in content_type.lower() or not content_type else page)}
    if not textual:
        del blocks["conversion"]
    source = record_id or f"{uri} {date} {source_digest}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in blocks}
    records = []
    for kind in blocks:
        other = ids.get("conversion" if kind == "metadata" else "metadata")
        block = blocks[kind][1].encode()
        row = {"record_id": ids[kind], "record_type": kind, "refers_to": record_id, "concurrent_to": other, "target_uri": uri,
               "date": date, "content_type": blocks[kind][0], "block_digest": digest(block), "source_digest": source_digest, "block": block}
        named = [("WARC-Type", kind), ("WARC-Record-ID", row["record_id"]), ("WARC-Date", date), ("WARC-Target-URI", uri),
                 ("WARC-Refers-To", record_id), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
                 ("WARC-Concurrent-To", other), ("WARC-Block-Digest", row["block_digest"]),
                 ("Content-Type", row["content_type"]), ("Content-Length", str(len(block)))]
        header = "".join(f"{k}: {v}\r\n" for k, v in named if v is not None)
        records.append(row | {"record": b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"})
    return records


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.string()) for x in RECORDS.split(", ")])
    for part in text_steps(batches, "response"):
        yield pa.RecordBatch.from_pylist([row for source in zip(*part.to_pydict().values()) for row in derive(*source)], schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows for every row of ``responses`` (``record_id, target_uri, date, payload_digest, response``); one if it holds no text.

    ``response`` is the record's block in bytes.  A null response counts as
    empty; without a digest, the payload's SHA-1 takes its place.  Repeated
    responses give repeated records.  ``record`` is the whole record as it
    stands in a WARC file.
    """
    columns = ("record_id", "target_uri", "date", "payload_digest")
    return responses.select(*(F.col(c).cast("string").alias(c) for c in columns), "response").mapInArrow(_derived, RECORDS)

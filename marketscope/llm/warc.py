"""Metadata and plain-text records derived from web archive responses (WARC/1.1).

Each response record gives two new ones that refer to it: a ``metadata`` record with its status, media
type, title, links and lengths, and, for text and HTML, a ``conversion`` record with the visible text.
Both keep the response's URI, date and payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import bounded
from marketscope.llm.html_text import read_blocks

_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, source_headers map<string,string>, "
    "source_digest string, digest_valid boolean, block_digest string, content string, record string")


def digest(data: bytes) -> str:
    """A block or payload digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and headers of a block; repeated headers are joined, continued lines unfolded."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return first, found


def _cut(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[: found.start()], data[found.end():]) if found else (data, b"")


def _unchunked(body: bytes) -> bytes:
    """The body of a chunked transfer; unchanged if it isn't well formed."""
    parts, at = [], 0
    while line := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        size = int(line[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line.end(): line.end() + size])
        at = line.end() + size + 2
    return body


def _decoded(body: bytes, headers: dict[str, str]) -> str:
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    packing = headers.get("content-encoding", "").lower()
    with suppress(OSError, EOFError, zlib.error):
        body = gzip.decompress(body) if "gzip" in packing else zlib.decompress(body) if "deflate" in packing else body
    charset = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:2048].decode("ascii", "ignore"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _write(kind: str, source: dict[str, str], media: str, content: str) -> dict:
    block = content.encode("utf-8", "replace")
    refers = source.get("warc-record-id", "")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers} {source.get('warc-target-uri', '')} {source.get('warc-payload-digest', '')}')}>"
    lines = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers, "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest(block), "Content-Type": media, "Content-Length": str(len(block)),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in lines.items() if v)])
    return {"record_id": name, "record_type": kind, "refers_to": refers or None, "target_uri": source.get("warc-target-uri"), "date": source.get("warc-date"),
            "block_digest": lines["WARC-Block-Digest"], "content": content, "record": f"{head}\r\n\r\n{block.decode()}"}


def derive(record: bytes) -> list[dict]:
    """The derived records of one response record; none for records of other types."""
    head, block = _cut(record)
    _, source = _headers(head)
    if source.get("warc-type", "").lower() != "response":
        return []
    if source.get("content-length", "").isdigit():
        block = block[: int(source["content-length"])]
    reply, body = _cut(block)
    status, headers = _headers(reply)
    found = digest(body)
    claimed = source.get("warc-payload-digest")
    media = headers.get("content-type", "").partition(";")[0].strip().lower()
    is_html, is_text = "html" in media, media.startswith("text/") or "html" in media
    page = _decoded(body, headers) if is_text else ""
    title = _TITLE.search(page) if is_html else None
    one_line = lambda text: " ".join(html.unescape(text).split())
    fields = [("http-status", (status.split() + ["", ""])[1]), ("http-content-type", media), ("payload-length", str(len(body))), ("source-payload-digest", claimed or found)]
    fields += [("title", one_line(title[1]))] if title else []
    fields += [("outlink", one_line(next(filter(None, x), ""))) for x in (_LINK.findall(page) if is_html else [])]
    records = [_write("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if is_text:
        text = "\n\n".join(t for t, _ in read_blocks(page)[1]) if is_html else page
        records.append(_write("conversion", source, "text/plain; charset=UTF-8", text))
    shared = {"source_headers": list({**source, **{f"http:{k}": v for k, v in headers.items()}}.items()), "source_digest": claimed or found, "digest_valid": claimed == found if claimed else None}
    return [r | shared for r in records]


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records of WARC response records, one raw record (binary) a row.

    Returns record_id, record_type, refers_to, target_uri, date, source_headers, source_digest,
    digest_valid (NULL if the response states none), block_digest, content and the whole new record.
    NULL rows and records of other types give nothing; a repeated response gives the same records
    again. Record ids follow from the response, so a rerun makes the same ones.
    """
    kinds = pa.schema([(n, pa.map_(pa.string(), pa.string()) if n == "source_headers" else pa.bool_() if n == "digest_valid" else pa.string())
                       for n in (f.split()[0] for f in _SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "record"):
            yield pa.RecordBatch.from_pylist([x for row in batch.column("record").to_pylist() for x in derive(row)], schema=kinds)

    return responses.where(F.col(record).isNotNull()).select(F.col(record).cast("binary").alias("record")).mapInArrow(run, _SCHEMA)


def write_records(records: DataFrame, folder: str) -> None:
    """Write derived records as gzipped WARC files, one a partition; each record ends in two line ends."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)

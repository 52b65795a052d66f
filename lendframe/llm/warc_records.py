"""Serialize and parse individual WARC records and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
from collections.abc import Mapping
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DEFAULT_TARGET_URI = "about:blank"


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as one gzip member: a response with its ``payload``, or a revisit if ``refers_to_id`` is set."""
    is_revisit = page["refers_to_id"] is not None
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_encode_base32(page['sha1'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    return gzip.compress(
        _LINE_END.join([_VERSION, *lines]) + _BLANK_LINE + block + _BLANK_LINE,
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped record, computing the digest from its payload if it has one."""
    raw_headers, _, rest = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not raw_headers.startswith(b"WARC/") or not 0 <= int(
        headers.get("content-length", -1)
    ) <= len(rest):
        raise ValueError("The range holds no whole WARC record.")
    page_id = headers.get("warc-page-id", "")
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": (
            int(page_id)
            if re.fullmatch("-?[0-9]+", page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        "refers_to_id": headers.get("warc-refers-to"),
    }
    if record["record_type"] == "revisit":
        return record
    block = rest[: int(headers["content-length"])]
    payload = (
        _extract_http_body(block)
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
    digest = _encode_base32(hashlib.sha1(payload).digest())
    return {
        **record,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def format_index_line(
    page: Mapping, date: str, archive: str, offset: int, length: int
) -> bytes:
    """Format a record's CDXJ line: a SURT-style (reversed host) sort key, the timestamp and the record's location."""
    url = _encode_target_uri(page["url"])
    host, path = re.fullmatch(r"(?:[^:/]*://)?([^/?#]*)/?(.*)", url.lower()).groups()
    entry = {
        "url": url,
        "mime": "text/html" if page["refers_to_id"] is None else "warc/revisit",
        "status": "200",
        "digest": f"sha1:{_encode_base32(page['sha1'])}",
        "offset": offset,
        "length": length,
        "filename": archive,
    }
    surt_key = ",".join(reversed(host.split("."))) + ")/" + path
    timestamp = re.sub("[^0-9]", "", date)
    return f"{surt_key} {timestamp} {json.dumps(entry)}\n".encode()


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON block of a CDXJ line."""
    return json.loads(line.split(b" ", 2)[2])


def _encode_target_uri(url: bytes | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else _DEFAULT_TARGET_URI


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).decode(errors="replace")
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _extract_http_body(message: bytes) -> bytes:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    if (
        "chunked"
        not in _parse_headers(raw_headers).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, offset = [], 0
    while size := int(
        body[offset : (line_end := body.index(_LINE_END, offset))].partition(b";")[0],
        16,
    ):
        if size < 0:
            raise ValueError("A chunk of the HTTP body has a negative size.")
        start = line_end + len(_LINE_END)
        chunks.append(body[start : start + size])
        offset = start + size + len(_LINE_END)
    return b"".join(chunks)

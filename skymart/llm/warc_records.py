"""Serialise and parse individual WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote

from skymart.llm.zip_directory import CorruptArchiveError

BLANK_LINE = b"\r\n\r\n"
GZIP_SIGNATURE = b"\x1f\x8b"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension header that stores the page's id from the source table.
PAGE_ID_HEADER = "WARC-Page-ID"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_page_record(
    page: Mapping, captured_at: datetime
) -> tuple[dict[str, str], bytes]:
    """Return a page's WARC headers and gzipped record: a revisit if ``original`` is set, otherwise a response.

    ``page`` must also have ``page_id``, ``url``, ``payload``, ``payload_bytes`` and the binary ``sha1`` of the payload.
    """
    digest = base32(page["sha1"])
    original = page["original"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_HEADER] = str(page["page_id"])
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _build_record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _build_target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return fields, gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, compresslevel=3, mtime=0
    )


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped record into its metadata and payload, verifying the payload's SHA-1 if one is declared.

    The payload is the content block without any HTTP header. A revisit has no payload and keeps its declared digest.
    """
    header, _, body = (
        gzip.decompress(data) if data.startswith(GZIP_SIGNATURE) else data
    ).partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError(
            "The index points at something that is no complete WARC record."
        )
    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    digest_match = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = digest_match and digest_match[1]
    else:
        digest = base32(hashlib.sha1(payload).digest())
        if digest_match and digest_match[1] != digest:
            raise CorruptArchiveError(
                f"The payload of {fields.get('warc-record-id')} doesn't match its digest."
            )
    page_id = fields.get(PAGE_ID_HEADER.lower(), "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def format_index_line(
    fields: Mapping[str, str], filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line with its sort key, timestamp and byte range in the archive."""
    url = fields["WARC-Target-URI"]
    entry = {
        "url": url,
        "mime": "warc/revisit" if fields["WARC-Type"] == "revisit" else "text/html",
        "status": 200,
        "digest": fields["WARC-Payload-Digest"],
        "length": length,
        "offset": offset,
        "filename": filename,
    }
    return f"{_build_sort_key(url)} {re.sub('[^0-9]', '', fields['WARC-Date'])} {json.dumps(entry)}\n"


def _build_target_uri(page: Mapping) -> str:
    """Return the page's URL, or a URN if it has none, escaping characters that would break a header or index line."""
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or f"urn:page:{page['page_id']}",
    )


def _build_record_id(page: Mapping, digest: str) -> str:
    name = f"{page['page_id']} {_build_target_uri(page)} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_sort_key(url: str) -> str:
    """Build a SURT-style key by reversing the URL's host labels, so that a site's pages sort together."""
    match = re.fullmatch(r"https?://(?:www\.)?([^/?#]+)/?([^#]*).*", url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
        if match
        else url.lower()
    )

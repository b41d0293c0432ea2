"""Encoding, decoding and index keys for WARC 1.1 records, each stored as a separate gzip member."""

import base64
import hashlib
import re
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# The profile that the WARC standard defines for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


class Capture(NamedTuple):
    """The id and URL of a captured page. Either field may be null."""

    page_id: int | None
    url: str | None

    @property
    def key(self) -> str:
        """The index key: a string that sorts by URL key, then by page id."""
        return f"{url_key(self.url)} {'null' if self.page_id is None else format(self.page_id + 2**63, '016x')}"


class Record(NamedTuple):
    """A decoded WARC record. A revisit has an empty payload and references the response that stores it."""

    record_type: str
    capture: Capture
    payload_digest: str
    payload: bytes
    original: Capture | None


def target_uri(url: str | None) -> str:
    """Return a header-safe URL, with whitespace, control and non-ASCII characters percent-encoded."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def url_key(url: str | None) -> str:
    """Return a SURT-style key, such as ``com,example,m)/path?a=1``, so that a domain's pages sort together.

    Ignores case, scheme, user info, default port, a leading ``www``, query parameter order and the fragment.
    """
    uri = target_uri(url).lower()
    if not (url_match := _URL_PATTERN.fullmatch(uri)):
        return uri
    scheme, host, port, path, query = url_match.groups("")
    labels = host.strip(".").removeprefix("www.").split(".")
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query and '?'}{'&'.join(sorted(query.split('&')))}"


def compress(data: bytes) -> bytes:
    """Compress data into one gzip member. Concatenated members form a gzip file but can be read independently."""
    return zlib.compress(data, _GZIP_LEVEL, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member. Raises ``zlib.error`` if it is corrupt."""
    return zlib.decompress(member, _GZIP_WBITS)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a page as a compressed response record, or as a revisit of an ``original`` with the same payload."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": target_uri(original.url),
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return compress(_encode_headers("WARC/1.1", fields) + block + b"\r\n\r\n")


def decode_record(member: bytes) -> Record:
    """Decode a gzip member produced by ``encode_record``."""
    header, _, body = decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])

    def parse_capture(prefix: str) -> Capture:
        page_id = fields.get(f"{prefix}-Page-ID")
        return Capture(page_id and int(page_id), fields[f"{prefix}-Target-URI"])

    return Record(
        fields["WARC-Type"],
        parse_capture("WARC"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2],
        parse_capture("WARC-Refers-To") if fields["WARC-Type"] == REVISIT else None,
    )


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _record_id(capture: Capture, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri(capture.url)} {capture.page_id} {digest}').urn}>"

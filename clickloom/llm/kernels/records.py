"""Read and write WARC 1.1 records (ISO 28500) and files of independently readable gzip members."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa

from clickloom.kernels.files import resolve_filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file and yield its name, unique across tasks and attempts, and its output stream."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    ) as stream:
        yield name, stream


def append_member(stream: pa.NativeFile, content: bytes, level: int) -> tuple[int, int]:
    """Write one gzip member, and return its offset and length."""
    return stream.tell(), stream.write(zlib.compress(content, level, _GZIP_WBITS))


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        fields, b"software: clickloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record if ``is_revisit`` is set.

    A revisit holds only the HTTP header and a reference to the original record.
    """
    payload = page["payload"]
    digest = payload_digest(page["payload"])
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    if not page["is_revisit"]:
        return _format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            page["original_id"], page["original_url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": page["original_url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["original_id"],
    }
    return _format_record(fields | revisit_fields, http_header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def parse_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed WARC stream.

    Payload size and digest are computed for responses and read from the headers for revisits.
    Malformed records raise ``ValueError``.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record can't start with {version[:40]!r}.")
        fields = _parse_header_fields(
            b"\r\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(_parse_int(fields.get("content-length")) or 0)
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"The record {fields.get('warc-record-id')} has the wrong length."
            )
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response":
            size = len(payload)
            digest = payload_digest(payload)
        else:
            payload = None
            size = _parse_int(_parse_header_fields(http_header).get("content-length"))
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "page_id": _parse_int(fields.get("page-id")),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": _parse_int(fields.get("refers-to-page-id")),
            "url": fields.get("warc-target-uri"),
            "payload": payload,
        }

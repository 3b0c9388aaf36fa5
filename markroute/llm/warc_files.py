"""Read and write WARC 1.1 records in per-task rolling files. Each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Selects the gzip format in zlib, which writes a header with no timestamp or file name.
_GZIP_WBITS = 31
_READ_BYTES = 2**14


class WarcError(ValueError):
    """Raised when an archive is corrupt or in the wrong state for the operation."""


def resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop directory URI."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", directory), safe=":/@[]")
    )


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a ``response`` record with its ``payload``, or a ``revisit`` if it has an ``original``."""
    original = page["original"]
    payload_digest = _format_digest(page["sha1"])
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = http_head.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _compress_record(
        headers | {"Content-Type": "application/http; msgtype=response"}, block
    )


def write_rolling_files(
    records: Iterable[bytes], directory: str, prefix: str, max_bytes: int, date: str
) -> Iterator[dict]:
    """Write records in order, rolling over before a file exceeds ``max_bytes``. Yield a manifest entry per file.

    Each file is written to a temporary path and renamed when complete. The final name ends in a content digest,
    so a task retry can only overwrite a file with identical bytes.
    """
    file_system, root = resolve_filesystem(directory)
    records, file_index = iter(records), 0
    record = next(records, None)
    while record is not None:
        stem = f"{prefix}-{file_index:05d}"
        temp_path = f"{root}/.{stem}.{uuid.uuid4().hex}.open"
        warcinfo = _format_warcinfo(stem, date)
        digest = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            file.write(warcinfo)
            while record is not None and (
                not n_records or n_bytes + len(record) <= max_bytes
            ):
                file.write(record)
                digest.update(record)
                n_bytes, n_records, record = (
                    n_bytes + len(record),
                    n_records + 1,
                    next(records, None),
                )
        file_name = f"{stem}-{digest.hexdigest()[:12]}.warc.gz"
        file_system.move(temp_path, f"{root}/{file_name}")
        yield {
            "file": file_name,
            "n_bytes": n_bytes,
            "n_records": n_records,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


def read_file(directory: str, entry: dict) -> Iterator[dict]:
    """Yield the pages of the file named by a manifest entry, verifying the block, payload and file digests."""
    file_system, root = resolve_filesystem(directory)
    digest = hashlib.sha256()
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=2**20
    ) as file:

        def read_chunks() -> Iterator[bytes]:
            while chunk := file.read(_READ_BYTES):
                digest.update(chunk)
                yield chunk

        try:
            for offset, record in _iter_gzip_members(read_chunks()):
                if page := _parse_record(record):
                    yield page | {"file": entry["file"], "offset": offset}
        except (zlib.error, KeyError, ValueError) as error:
            raise WarcError(f"{entry['file']} is damaged: {error}") from error
    if digest.hexdigest() != entry["sha256"]:
        raise WarcError(f"{entry['file']} is damaged: it differs from the manifest.")


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _target_uri(page: dict) -> str:
    """Return the page URL, percent-encoded to prevent header injection."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, payload_digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warcinfo(stem: str, date: str) -> bytes:
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{stem} {date}').urn}>"
    headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = b"software: markroute\r\nformat: WARC File Format 1.1\r\n"
    return _compress_record(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def _compress_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), wbits=_GZIP_WBITS
    )


def _iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the file offset and decompressed content of each gzip member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    offset = 0
    bytes_read = 0
    for chunk in chunks:
        bytes_read += len(chunk)
        while chunk:
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield offset, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                offset = bytes_read - len(chunk)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict | None:
    headers, body = _split_message(record)
    block = body[: int(headers["Content-Length"])]
    if _format_digest(hashlib.sha1(block).digest()) != headers["WARC-Block-Digest"]:
        raise ValueError("a block does not match its digest.")
    if headers["WARC-Type"] == "warcinfo":
        return None
    http_headers, payload = _split_message(block)
    is_response = headers["WARC-Type"] == "response"
    if (
        is_response
        and _format_digest(hashlib.sha1(payload).digest())
        != headers["WARC-Payload-Digest"]
    ):
        raise ValueError("a payload does not match its digest.")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }

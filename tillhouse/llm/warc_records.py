"""Serialize and parse individual WARC 1.1 records."""

import io
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO, NamedTuple

import pyarrow as pa

UNREADABLE = "unreadable"
RECORD_SCHEMA = (
    "record_id string, record_type string, path string, concurrent_to array<string>, "
    "refers_to string, url string, date string, start_line string, fields map<string,string>, "
    "payload_bytes long, payload_digest string, payload binary"
)

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_MAX_LINE_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A row of ``RECORD_SCHEMA``. ``fields`` holds the HTTP headers or metadata block fields."""

    record_id: str
    record_type: str | None
    path: str
    concurrent_to: tuple[str, ...] = ()
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    start_line: str | None = None
    fields: dict[str, str] | None = None
    payload_bytes: int = 0
    payload_digest: str | None = None
    payload: bytes | None = None


def gzip_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that other tools can seek to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        header_bytes + block + b"\r\n\r\n", compression_level, _GZIP_FORMAT
    )


def read_records(
    file: pa.NativeFile, path: str, payloads: bool
) -> Iterator[WarcRecord]:
    """Stream a plain or gzipped archive. On corruption, yield an ``unreadable`` record and stop."""
    is_gzipped = file.read_at(2, 0) == _GZIP_MAGIC
    file.seek(0)
    stream = io.BufferedReader(_GzipReader(file) if is_gzipped else file, 2**16)
    record_num = 0
    try:
        for record_num, (headers, block) in enumerate(
            _iter_raw_records(stream), start=1
        ):
            yield _parse_record(headers, block, path, f"{path}#{record_num}", payloads)
    except (ValueError, EOFError, zlib.error) as exc:
        yield WarcRecord(
            f"{path}#{record_num + 1}", UNREADABLE, path, fields={"problem": str(exc)}
        )


class _GzipReader(io.RawIOBase):
    """Multi-member gzip reader. Unlike Arrow, it does not report corrupt data as an I/O error."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data:
            self._pending = self._pending or self._file.read(2**14)
            if not self._pending and self._member is None:
                return 0
            decompressor = self._member or zlib.decompressobj(_GZIP_FORMAT)
            data = decompressor.decompress(self._pending, len(buffer))
            if not (data or self._pending):
                raise EOFError("the archive ends inside a gzip member")
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
        buffer[: len(data)] = data
        return len(data)


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        headers = _parse_header_fields(b"".join(header_lines))
        length = headers.get("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record does not state its length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise EOFError("the archive ends inside a record")
        yield headers, block


def _parse_record(
    headers: dict, block: bytes, path: str, fallback_id: str, payloads: bool
) -> WarcRecord:
    content_type = headers.get("content-type", "")
    start_line = None
    fields = None
    payload = block
    if content_type.startswith("application/http"):
        first_line, _, _ = block[:_MAX_LINE_BYTES].partition(b"\n")
        http_head, _, payload = block.partition(
            b"\r\n\r\n" if first_line.endswith(b"\r") else b"\n\n"
        )
        start_line = first_line.decode(errors="replace").strip()
        fields = _parse_header_fields(http_head[len(first_line) :])
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_header_fields(block)
    return WarcRecord(
        headers.get("warc-record-id", fallback_id),
        headers.get("warc-type"),
        path,
        tuple(filter(None, headers.get("warc-concurrent-to", "").split(", "))),
        headers.get("warc-refers-to"),
        headers.get("warc-target-uri", "").strip("<>") or None,
        headers.get("warc-date"),
        start_line,
        fields,
        len(payload),
        sha256(payload).hexdigest(),
        payload if payloads else None,
    )


def _parse_header_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse headers, lowercasing names, unfolding lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in header_bytes.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields

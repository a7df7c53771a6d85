"""WARC record framing (ISO 28500) and file I/O helpers for Spark tasks."""

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1024**2
_MAX_HEADER_BYTES = 16 * 1024**2

# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid WARC record."""


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and fields keyed by lowercase name, or None at EOF."""
    line = stream.readline(_MAX_HEADER_BYTES)
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line:
            raise CorruptArchiveError("a record's header does not end")
        header += line
    fields = parse_header_fields(header)
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no length")
    return bytes(header), fields


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a separate gzip member for each record in a decompressed stream."""
    while parsed_header := read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=GZIP_FRAMING)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            block = stream.read(min(remaining_bytes, _BUFFER_BYTES))
            if not block:
                raise CorruptArchiveError("a record is cut short")
            parts.append(compressor.compress(block))
            remaining_bytes -= len(block)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def open_file(path: str) -> BinaryIO:
    """Open a Hadoop-style path for buffered, seekable reading within a task."""
    filesystem, file_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(file_path), _BUFFER_BYTES)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to `name` once the write completes.

    A failed attempt leaves a hidden file behind, which Spark's readers ignore.
    """
    filesystem, parent = _resolve_filesystem(folder)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, f"{parent}/{name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{host}{quote(uri_path)}"
    )

"""Encode and parse WARC 1.1 records (ISO 28500), one gzip member per record, and read them by byte range."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date")
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**26
# Deflate writes incompressible data verbatim in stored blocks of at most this size, each with its own header.
_STORED_BLOCK_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Empty `headers` mark the range as corrupt."""

    offset: int
    end: int
    headers: Mapping[str, str]
    block: bytes


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return zlib.compress(
        b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_number(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is invalid or out of range."""
    return (
        int(value)
        if value
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range [start, end), reading each one in full.

    Reading runs from this range's first verified record boundary to the next range's, so each record is yielded
    once for any split size. Records just before corrupt data cannot be verified; the range that reaches them yields them.
    """
    position = _find_record_boundary(file, file_size, start, end) if start else 0
    if position >= end:
        return
    while position < end or (
        position < file_size and not _is_record_boundary(file, file_size, position)
    ):
        record = _read_record_at(file, position) or Record(
            position,
            _find_record_boundary(file, file_size, position + 1, file_size),
            {},
            b"",
        )
        yield record
        position = record.end


def _find_record_boundary(file: BinaryIO, file_size: int, start: int, end: int) -> int:
    """Return the first verified record boundary in [start, end), or `end` if there is none."""
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_record_boundary(file, file_size, chunk_start + match.start()):
                return chunk_start + match.start()
    return end


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Check that consecutive valid records run from `offset` to EOF, or span more than a stored block.

    One valid record is not enough: a payload that is itself an archive appears verbatim in stored blocks.
    """
    position = offset
    while position < min(file_size, offset + _STORED_BLOCK_BYTES):
        record = _read_record_at(file, position)
        if not record:
            return False
        position = record.end
    return True


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Read the record in the gzip member at `offset`. Return None if its header, length or checksum is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()

    def decompress_chunk() -> bool:
        compressed = b"" if decompressor.eof else file.read(_READ_BYTES)
        try:
            content.extend(decompressor.decompress(compressed))
        except zlib.error:
            return False
        return bool(compressed)

    while (header_end := content.find(BLANK_LINE)) < 0:
        if (
            len(content) > _MAX_HEADER_BYTES
            or not decompress_chunk()
            or not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)])
        ):
            return None
    headers = parse_headers(content[:header_end])
    length = parse_number(headers.get("content-length"))
    if (
        length is None
        or length < 0
        or not all(name in headers for name in _REQUIRED_HEADERS)
    ):
        return None

    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + length
    while not decompressor.eof:
        if len(content) > block_end + len(BLANK_LINE) or not decompress_chunk():
            return None
    if content[block_end:] != BLANK_LINE:
        return None
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        bytes(content[block_start:block_end]),
    )

"""Low-level I/O for individual WARC records, uncompressed or stored as one gzip member each."""

import io
import os
import re
import zlib
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Matches the start of a record: a WARC version line or a gzip member header.
MAGIC = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
MAX_MAGIC_BYTES = 10

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

_HEADER_FIELD_PATTERN = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and exclusive end offset."""

    fields: dict[str, str]
    block: bytes
    end: int


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:/{quote(rest, safe='/:@')}"
    )


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_record(
    file: BinaryIO, offset: int, file_size: int, with_block: bool
) -> Record | None:
    """Read the record at ``offset``, or return None if no complete record starts there."""
    file.seek(offset)
    is_uncompressed = file.read(1) == b"W"
    file.seek(offset)
    if is_uncompressed:
        return _read_plain(file, file_size, with_block)
    member = _inflate(file)
    record = _read_plain(io.BytesIO(member), len(member), with_block)
    return (
        record._replace(end=file.tell())
        if record and record.end == len(member)
        else None
    )


def _inflate(file: BinaryIO) -> bytes:
    """Decompress the next gzip member and seek to its end. Return empty bytes if it is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (chunk := file.read(_GZIP_CHUNK_BYTES)):
            chunks.append(decompressor.decompress(chunk))
    except zlib.error:
        return b""
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else b""


def _read_plain(file: BinaryIO, file_size: int, with_block: bool) -> Record | None:
    fields = (
        _read_fields(file) if MAGIC.fullmatch(file.readline(MAX_MAGIC_BYTES)) else {}
    )
    length = fields.get("content-length", "")
    if (
        not re.fullmatch(r"[0-9]{1,18}", length)
        or file.tell() + int(length) > file_size
    ):
        return None
    block_end = file.tell() + int(length)
    block = file.read(int(length)) if with_block else b""
    file.seek(block_end)
    return (
        Record(fields, block, file.tell())
        if file.read(len(RECORD_END)) == RECORD_END
        else None
    )


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse header fields and continuation lines up to the blank line. Return {} if malformed."""
    fields, name = {}, None
    while (line := file.readline()) != LINE_END:
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return {}
    return fields

"""List the members of a ZIP file from its central directory, using a few range reads and no extraction."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise InvalidZipError(
                f"A record with the signature {self.signature!r} is missing or cut short."
            )
        return struct.unpack_from(self.layout, data, offset + len(self.signature))


# ZIP record layouts. Unused fields are skipped as padding.
_EOCD_RECORD = _RecordLayout(b"PK\x05\x06", "<8xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD_RECORD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
_EXTRA_FIELD_HEADER = _RecordLayout(b"", "<HH")

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 256 * 1024


class InvalidZipError(ValueError):
    """The file is not a ZIP file, is truncated, or uses a feature that is incompatible with range reads."""


class ZipMember(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size."""

    name: str
    method: int
    size: int
    header_offset: int


def read_directory(source: pa.NativeFile) -> dict[str, ZipMember]:
    """Parse the central directory and return its members keyed by name."""
    size, offset = _locate_central_directory(source)
    directory = source.read_at(size, offset)
    pos = 0
    members = {}
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        )
        name_start = pos + _CENTRAL_DIRECTORY_HEADER.size
        extra_start = pos + _CENTRAL_DIRECTORY_HEADER.size + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise InvalidZipError(f"The member {name} is encrypted.")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members[name] = ZipMember(name, method, compressed_size, header_offset)
        pos = name_start + sum(lengths)
    return members


def read_data_offset(source: pa.NativeFile, member: ZipMember) -> int:
    """Read the member's data offset from its local header, whose field lengths may differ from the directory's."""
    lengths = _LOCAL_FILE_HEADER.unpack(
        source.read_at(_LOCAL_FILE_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_FILE_HEADER.size + sum(lengths)


def stream_member(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise InvalidZipError(
            f"The member {member.name} uses compression method {member.method}."
        )
    start = read_data_offset(source, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.size, _READ_BYTES):
        chunk = source.read_at(
            min(_READ_BYTES, member.size - bytes_read), start + bytes_read
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 EOCD record if present."""
    tail_bytes = min(
        source.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = source.read_at(tail_bytes, source.size() - tail_bytes)
    pos = max(len(tail) - _EOCD_RECORD.size + len(_EOCD_RECORD.signature), 0)
    while (pos := tail.rfind(_EOCD_RECORD.signature, 0, pos)) >= 0:
        size, offset, comment_bytes = _EOCD_RECORD.unpack(tail, pos)
        # The signature can also appear inside a comment, so only accept a record whose comment ends at EOF.
        if pos + _EOCD_RECORD.size + comment_bytes != len(tail):
            continue
        if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
        ):
            (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
                tail, pos - _ZIP64_EOCD_LOCATOR.size
            )
            size, offset = _ZIP64_EOCD_RECORD.unpack(
                source.read_at(_ZIP64_EOCD_RECORD.size, zip64_eocd_offset)
            )
        if offset + size <= source.size():
            return size, offset
    raise InvalidZipError("There is no end of a central directory.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    pos, count = 0, values.count(_ZIP64_SENTINEL)
    while count and pos + _EXTRA_FIELD_HEADER.size <= len(extra):
        tag, size = _EXTRA_FIELD_HEADER.unpack(extra, pos)
        pos += _EXTRA_FIELD_HEADER.size
        if tag == _ZIP64_EXTRA_ID and 8 * count <= min(size, len(extra) - pos):
            zip64_values = iter(struct.unpack_from(f"<{count}Q", extra, pos))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += size
    return values

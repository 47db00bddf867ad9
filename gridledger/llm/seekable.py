"""Reader and writer for token files in the Zstandard seekable format.

Each document is stored in its own frame as little-endian token ids. Two skippable frames follow: the directory, with
the bytes per token id and the document ids, and the seek table, with each frame's sizes and checksum.
Any Zstandard decoder can therefore read the whole file as one flat array of token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from gridledger.llm.arrays import lengths_to_bounds

# Magic numbers and struct layouts. The footer holds the frame count, flags and magic number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_SKIPPABLE_HEADER, _ENTRY, _FOOTER)
)


class DamagedFileError(OSError):
    """Raised when a token file is corrupt or truncated."""


class TokenFileWriter:
    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level)
        self._directory = bytearray([id_bytes])
        self._entries = bytearray()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        content = ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self._directory += doc_id.to_bytes(8, "little", signed=True)

    def finish(self) -> None:
        self._write_frame(
            _build_skippable_frame(_DIRECTORY_MAGIC, self._directory), b""
        )
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Random-access reader that loads ``doc_ids`` and their token offsets without decompressing any frames."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise DamagedFileError("the file does not end in a seek table")
        table_offset = footer_offset - num_frames * _ENTRY_BYTES
        seek_table = np.frombuffer(
            self._read(table_offset, num_frames * _ENTRY_BYTES), "<u4"
        ).astype(np.int64)
        self._frame_sizes, content_sizes, self._checksums = seek_table.reshape(-1, 3).T
        self._frame_starts = lengths_to_bounds(self._frame_sizes)
        if self._frame_starts[-1] + _HEADER_BYTES != table_offset:
            raise DamagedFileError("the seek table does not fit the file's length")
        directory = self._frame(num_frames - 1)[_HEADER_BYTES:]
        self._id_type = np.dtype(f"<u{directory[0]}")
        self.doc_ids = np.frombuffer(directory[1:], "<i8")
        self.token_bounds = (
            lengths_to_bounds(content_sizes[:-1]) // self._id_type.itemsize
        )

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``, decompressing and verifying only its frame."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise DamagedFileError(
                f"document {self.doc_ids[index]} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[index]:
            raise DamagedFileError(f"document {self.doc_ids[index]} fails its checksum")
        return np.frombuffer(content, self._id_type)

    def _frame(self, index: int) -> bytes:
        return self._read(int(self._frame_starts[index]), int(self._frame_sizes[index]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise DamagedFileError("the file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

"""Multi-member gzip files that tasks write and read by byte range, on any filesystem supported by PyArrow."""

from __future__ import annotations

import uuid
import zlib
from collections import OrderedDict

import pyarrow as pa
from pyarrow.fs import FileSystem

COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 16


class MemberWriter:
    """Writes a new file of gzip members that can be decompressed independently.

    Each task attempt uses a unique filename, which has an ``.open`` suffix until the file is complete.
    """

    def __init__(self, directory: str, suffix: str) -> None:
        self._files, path = FileSystem.from_uri(directory)
        self._files.create_dir(path)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._path = f"{path}/{self.name}"
        self._stream = self._files.open_output_stream(
            f"{self._path}.open", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its byte offset and compressed length."""
        offset = self.size
        self.size += self._stream.write(
            zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        return offset, self.size - offset

    def finish(self) -> None:
        """Close the file and move it to its final path."""
        self._stream.close()
        self._files.move(f"{self._path}.open", self._path)


class MemberReader:
    """Reads individual gzip members from files in a directory, with an LRU cache of open file handles."""

    def __init__(self, directory: str) -> None:
        self._files, self._path = FileSystem.from_uri(directory)
        self._open: OrderedDict[str, pa.NativeFile] = OrderedDict()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range of a file."""
        if name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.popitem(last=False)[1].close()
            self._open[name] = self._files.open_input_file(f"{self._path}/{name}")
        self._open.move_to_end(name)
        return zlib.decompress(self._open[name].read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        """Close all files."""
        while self._open:
            self._open.popitem()[1].close()

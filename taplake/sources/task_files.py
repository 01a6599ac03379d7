"""Task-side file writes and byte-range reads on storage shared by all executors."""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs

MAX_OPEN_FILES = 8
WRITE_BUFFER_BYTES = 1 << 20

_GZIP_WBITS = 31


class SharedFolder:
    """A directory on a mounted disk, HDFS or an object store, addressed by a Spark-style path or URI."""

    def __init__(self, location: str):
        if location.startswith("file:") or "://" not in location:
            self._files = fs.LocalFileSystem()
            self._root = re.sub("^file:(//)?", "", location)
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", location)
            )
        self._open = lru_cache(MAX_OPEN_FILES)(self._files.open_input_file)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is renamed on success. Safe for concurrent task attempts."""
        path = f"{self._root}/{name}"
        temp_path = f"{path}.{unique_file_name('.open')}"
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(
            temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        self._files.move(temp_path, path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads. Recently used handles are cached."""
        return self._open(f"{self._root}/{name}")

    def read(self, name: str) -> bytes:
        """Read an entire file into memory. Intended for small files."""
        file = self.open(name)
        return file.read_at(file.size(), 0)

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the gzip member in the given byte range."""
        return zlib.decompress(self.open(name).read_at(length, offset), _GZIP_WBITS)


def write_gzip_member(
    stream: pa.NativeFile, content: bytes, level: int = 6
) -> tuple[int, int]:
    """Append an independently readable gzip member and return its offset and length."""
    return stream.tell(), stream.write(zlib.compress(content, level, _GZIP_WBITS))


def unique_file_name(suffix: str) -> str:
    """Return a unique file name so that a stale task attempt cannot corrupt a later attempt's output."""
    return f"{uuid.uuid4().hex}{suffix}"

"""Writing and range-reading files on shared storage from inside tasks."""

from __future__ import annotations

import gzip
import uuid
from types import TracebackType

from pyarrow import fs

_COMPRESSION_LEVEL = 3


def _resolve_path(folder_uri: str, name: str) -> tuple[fs.FileSystem, str]:
    files, folder = fs.FileSystem.from_uri(folder_uri)
    return files, f"{folder}/{name}"


class GzipMemberWriter:
    """A file of separately gzipped members, so that each can be read by its byte range.

    The file has a name of its own and stays hidden until it is complete. So a task that fails or
    runs twice never changes a file that an earlier attempt has reported.
    """

    def __init__(self, folder_uri: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._files, self._path = _resolve_path(folder_uri, self.name)
        self._hidden = _resolve_path(folder_uri, f"_{self.name}")[1]

    def __enter__(self) -> GzipMemberWriter:
        self._files.create_dir(self._path.rpartition("/")[0])
        self._stream = self._files.open_output_stream(
            self._hidden, None, buffer_size=2**20
        )
        return self

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and return its offset and length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __exit__(
        self, kind: type | None, error: BaseException | None, _: TracebackType | None
    ) -> None:
        self._stream.close()
        if kind is None:
            self._files.move(self._hidden, self._path)
        else:
            self._files.delete_file(self._hidden)


class GzipMemberReader:
    """Reads members by byte range, keeping the file that was read last open."""

    def __init__(self, folder_uri: str):
        self._folder_uri = folder_uri
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """One member, decompressed and checked against its checksum."""
        if name != self._name:
            self.close()
            files, path = _resolve_path(self._folder_uri, name)
            self._name, self._file = name, files.open_input_file(path)
        return gzip.decompress(self._file.read_at(length, offset))

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None

"""File access on shared storage: a mounted path, HDFS or an object store. Also usable on executors."""

from __future__ import annotations

import errno
import io
import os
import posixpath
import re
import stat
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from pathlib import Path
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

READ_BUFFER_BYTES = 256 * 1024
WRITE_BUFFER_BYTES = 64 * 1024

# Matches the names of files and folders that are still being written.
STAGED_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.tmp")


class StorageError(Exception):
    """A file could not be read. Not an ``OSError``, because decoders raise and catch that for corrupt content."""


class FileStat(NamedTuple):
    """A file's size, modification time and change time (last write or move, if the storage tracks moves)."""

    size: int
    modified_ms: int
    changed_ms: int


def literally(location: str) -> str:
    """Escape glob characters so that Spark readers treat the location as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def _new_staged_file_name() -> str:
    return f".{uuid.uuid4().hex}.tmp"


def _with_scheme(location: str) -> str:
    """Resolve a location without a scheme against the cluster's default file system, as Spark does."""
    if re.match(r"[a-z][a-z0-9+.-]*:/", location):
        return location
    spark = SparkSession.active()
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    return default_fs.rstrip("/") + posixpath.join(
        "/user", spark.sparkContext.sparkUser(), location
    )


class Folder:
    """A folder identified by a Spark-style path or URI."""

    def __init__(self, location: str):
        self.location = _with_scheme(location).rstrip("/")

    def __getstate__(self) -> dict:
        """Exclude the cached file system from pickling so that each executor opens its own connection."""
        return {name: value for name, value in vars(self).items() if name != "_mount"}

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        if self.location.startswith("file:"):
            return fs.LocalFileSystem(), "/" + self.location.removeprefix(
                "file:"
            ).lstrip("/")
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", self.location), safe=":/@")
        )

    @property
    def path(self) -> str:
        """The folder's path within its file system, without a trailing slash."""
        return posixpath.normpath(
            "/" + re.sub(r"\A[^:]+:(//[^/]*)?/*", "", self.location)
        ).rstrip("/")

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        filesystem, root = self._mount
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} is not inside {self.location}")
        return filesystem, posixpath.join(root, name) if name else root

    def exists(self, name: str = "") -> bool:
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def is_folder(self) -> bool:
        filesystem, path = self._locate("")
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def stamp(self, name: str) -> FileStat | None:
        """Return the file's size and timestamps, or None if it is missing or not a regular file."""
        filesystem, path = self._locate(name)
        if not isinstance(filesystem, fs.LocalFileSystem):
            return _to_file_stat(filesystem.get_file_info(path))
        with suppress(FileNotFoundError):
            stat_result = os.stat(path)
            if stat.S_ISREG(stat_result.st_mode):
                mtime_ms = stat_result.st_mtime_ns // 10**6
                ctime_ms = stat_result.st_ctime_ns // 10**6
                return FileStat(stat_result.st_size, mtime_ms, max(mtime_ms, ctime_ms))
        return None

    def has_changed(self, name: str, since: float) -> bool | None:
        """Return whether a subfolder was moved, or had an entry added or removed, at or after ``since``.

        Returns None if the subfolder is missing or not on a mounted path.
        """
        filesystem, path = self._locate(name)
        if isinstance(filesystem, fs.LocalFileSystem):
            with suppress(FileNotFoundError):
                return os.stat(path).st_ctime >= since
        return None

    def leads_back(self, name: str) -> bool:
        """Return whether a subfolder is a symlink to an ancestor, which would make a recursive listing loop forever."""
        filesystem, path = self._locate(name)
        if not (isinstance(filesystem, fs.LocalFileSystem) and os.path.islink(path)):
            return False
        target = Path(path).resolve()
        return any(
            parent.resolve().is_relative_to(target) for parent in Path(path).parents
        )

    def size(self, name: str) -> int:
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(path).size

    def entries(self, name: str = "") -> list[fs.FileInfo]:
        """List the files and folders in a subfolder. Returns an empty list if it does not exist."""
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def scan(self, name: str = "") -> Iterator[tuple[str, bool, FileStat | None]]:
        """Yield each entry's name, whether it is a folder, and its ``FileStat`` if that needs no extra call."""
        filesystem, path = self._locate(name)
        if isinstance(filesystem, fs.LocalFileSystem):
            with suppress(FileNotFoundError), os.scandir(path) as entries:
                yield from ((entry.name, entry.is_dir(), None) for entry in entries)
        else:
            yield from (
                (info.base_name, not info.is_file, _to_file_stat(info))
                for info in self.entries(name)
            )

    def open(self, name: str, buffer_bytes: int = READ_BUFFER_BYTES) -> BinaryIO:
        """Open a file for random-access reads. Only the byte ranges that are read are fetched."""
        filesystem, path = self._locate(name)
        return io.BufferedReader(
            _SeekableReader(filesystem.open_input_file(path)), buffer_bytes
        )

    def read(self, name: str) -> bytes:
        filesystem, path = self._locate(name)
        with filesystem.open_input_file(path) as stream:
            return stream.read()

    @contextmanager
    def create(self, name: str, replace: bool = True) -> Iterator[BinaryIO]:
        """Open a file for writing. It becomes visible under its final name only once it is complete.

        If ``replace`` is False, an existing file raises ``FileExistsError``. On a mounted path, the check and the
        commit are atomic. Other storage has no atomic equivalent here, so the check runs just before the move.
        """
        filesystem, path = self._locate(name)
        staged_path = posixpath.join(posixpath.dirname(path), _new_staged_file_name())
        stream = _open_output_stream(filesystem, staged_path)
        try:
            with stream:
                yield stream
            if not replace and isinstance(filesystem, fs.LocalFileSystem):
                os.link(staged_path, path)
                filesystem.delete_file(staged_path)
            elif not replace and self.exists(name):
                raise FileExistsError(path)
            else:
                filesystem.move(staged_path, path)
        except BaseException:
            filesystem.delete_file(staged_path)
            raise

    def write(self, name: str, content: bytes, replace: bool = True) -> None:
        with self.create(name, replace) as stream:
            stream.write(content)


class RunOwnedFolder(Folder):
    """A new, uniquely named folder. Deletion is only allowed here, because this run created all of its contents."""

    def __init__(self, parent: str):
        self.parent = Folder(parent)
        self.name = _new_staged_file_name()
        super().__init__(f"{self.parent.location}/{self.name}")

    def remove_folder(self, name: str = "") -> None:
        if self.exists(name):
            filesystem, path = self._locate(name)
            filesystem.delete_dir(path)


class StagedFiles(RunOwnedFolder):
    """A staging area for output files written before it is known which to publish, and under what names.

    Use it as a context manager; unpublished files are deleted on exit.
    """

    def __enter__(self) -> StagedFiles:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove_folder()

    def new(self) -> tuple[str, BinaryIO]:
        """Create a staged file and return its name and output stream. Names are unique across task attempts."""
        name = uuid.uuid4().hex
        return name, _open_output_stream(*self._locate(name))

    def publish(self, staged_name: str, name: str) -> None:
        """Move a staged file to ``name`` in the output folder, overwriting it. Idempotent across task retries."""
        if self.exists(staged_name) or not self.parent.exists(name):
            filesystem, path = self.parent._locate(name)
            filesystem.create_dir(posixpath.dirname(path))
            filesystem.move(self._locate(staged_name)[1], path)


class _SeekableReader(io.RawIOBase):
    """A reader that gives a stored file local seek semantics, including seeking past EOF."""

    def __init__(self, file: NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(errno.EINVAL, "a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _to_file_stat(info: fs.FileInfo) -> FileStat | None:
    return (
        FileStat(info.size, info.mtime_ns // 10**6, info.mtime_ns // 10**6)
        if info.is_file
        else None
    )


def _open_output_stream(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    )


def require_new_folder(location: str) -> str:
    """Return an output folder's full location. Raises if it already exists, so that runs never mix their output."""
    folder = Folder(location)
    if folder.exists():
        raise FileExistsError(f"the output folder exists already: {location}")
    return folder.location

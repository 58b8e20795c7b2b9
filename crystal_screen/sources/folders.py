"""Executor-side access to a directory on a mounted file system or in a remote store."""

import errno
import os
import posixpath
import re
import stat
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cached_property
from itertools import accumulate
from typing import BinaryIO

from pyarrow import fs

from crystal_screen.sources.name_ranges import PAGER_FACTORIES, Pager
from crystal_screen.sources.name_streams import STREAM_FACTORIES, NameStream

REMOTE_REQUESTS_PER_TASK = 16

_PATH_ERRNOS = {
    errno.ENOENT,
    errno.EACCES,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ENAMETOOLONG,
    errno.ELOOP,
}
_INVALID_PATH_SEGMENTS = {"", ".", ".."}
# Non-UTF-8 bytes in a name are percent-encoded in listings, e.g. %E9.
_SURROGATE_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_ESCAPED_BYTE_PATTERN = re.compile(rb"%([89A-F][0-9A-F])")


def split_uri(uri: str) -> tuple[str, str, str]:
    """Split an unescaped URI into its scheme, authority and absolute path."""
    return re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL).groups("")


def escape_undecodable_bytes(path: str) -> str:
    return _SURROGATE_BYTE_PATTERN.sub(lambda match: f"%{ord(match[0]) & 255:X}", path)


class Folder:
    """A local or remote directory. Paths are relative to it and use forward slashes."""

    def __init__(self, uri: str):
        scheme, authority, path = split_uri(uri)
        self._is_local = scheme == "file"
        self._scheme = "s3" if scheme == "s3a" else scheme
        self._authority = authority
        self._fs, fs_root = fs.FileSystem.from_uri(f"{self._scheme}://{authority}/")
        self._prefix = f"{fs_root.rstrip('/')}{path.rstrip('/')}/"

    @cached_property
    def _pager(self) -> Pager | None:
        return (
            PAGER_FACTORIES[self._scheme]() if self._scheme in PAGER_FACTORIES else None
        )

    @cached_property
    def _stream(self) -> NameStream | None:
        return (
            STREAM_FACTORIES[self._scheme](self._authority)
            if self._scheme in STREAM_FACTORIES
            else None
        )

    @property
    def is_paged(self) -> bool:
        """Whether paginated listing with :meth:`names_after` is supported."""
        return self._pager is not None

    def names_after(self, path: str, after: str) -> Iterator[str]:
        """Page through a directory's names that sort after ``after``, in order. Directory names end in a slash."""
        return self._pager(posixpath.join(self._prefix + path, ""), after)

    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_folder)`` for each file and subdirectory in a directory."""
        if self._stream:
            for name in self._stream(posixpath.join(self._prefix + path, "")):
                yield posixpath.join(path, name.removesuffix("/")), name.endswith("/")
        elif self._is_local:
            # A mounted directory's listing can be streamed, regardless of how many files it contains.
            with os.scandir(self._prefix + path) as entries:
                for entry in entries:
                    if (
                        os.path.isfile(entry)
                        if entry.is_symlink()
                        else entry.is_file() or entry.is_dir()
                    ):
                        yield posixpath.join(path, entry.name), entry.is_dir()
        else:
            for entry in self._fs.get_file_info(fs.FileSelector(self._prefix + path)):
                yield posixpath.join(path, entry.base_name), not entry.is_file

    def names_in(self, path: str) -> list[str]:
        """Return all names in a small directory, or an empty list if it does not exist."""
        selector = fs.FileSelector(self._prefix + path, allow_not_found=True)
        return [entry.base_name for entry in self._fs.get_file_info(selector)]

    def open(self, path: str) -> BinaryIO:
        """Open a seekable file for reading."""
        location = self._locate(path)
        return (
            open(location, "rb")
            if self._is_local
            else self._fs.open_input_file(location)
        )

    def create(self, path: str) -> BinaryIO:
        """Open a new file for writing, creating parent directories as needed."""
        self._fs.create_dir(posixpath.dirname(self._inside(path)))
        return self._fs.open_output_stream(self._inside(path), compression=None)

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def read_all(self, paths: list[str | None]) -> list[bytes | None]:
        """Read each file, returning None for paths that are missing, inaccessible or not files."""
        return self._where_possible(self.read, paths)

    def describe_all(self, paths: list[str | None]) -> list[dict | None]:
        """Like :meth:`read_all`, but return only the ``size_bytes`` and ``modified_at`` of each file."""

        def stat_file(path: str) -> dict | None:
            if self._is_local:
                status = os.stat(self._locate(path))
                is_file = stat.S_ISREG(status.st_mode)
                size = status.st_size
                modified_at = datetime.fromtimestamp(status.st_mtime, UTC)
            else:
                entry = self._fs.get_file_info(self._locate(path))
                is_file = entry.is_file
                size = entry.size
                modified_at = entry.mtime
            return {"size_bytes": size, "modified_at": modified_at} if is_file else None

        return self._where_possible(stat_file, paths)

    def exactly_named(self, paths: list[str]) -> list[str | None]:
        """Return the paths, with None for those that only match a file because the mount is case-insensitive.

        A directory is listed only if one of the names also resolves there with its case swapped.
        """
        if not self._is_local:
            return paths
        path_prefixes = [
            list(accumulate(path.split("/"), "{}/{}".format)) for path in paths
        ]
        candidates_by_parent = defaultdict(set)
        for prefix in set().union(*path_prefixes):
            parent, name = posixpath.split(self._inside(prefix))
            if name != name.swapcase() and os.path.lexists(
                posixpath.join(parent, name.swapcase())
            ):
                candidates_by_parent[parent].add(prefix)
        case_mismatches = set()
        for parent, candidates in candidates_by_parent.items():
            unmatched = {posixpath.basename(prefix): prefix for prefix in candidates}
            with os.scandir(parent) as entries:
                for entry in entries:
                    unmatched.pop(entry.name, None)
            case_mismatches.update(unmatched.values())
        return [
            path if case_mismatches.isdisjoint(prefixes) else None
            for path, prefixes in zip(paths, path_prefixes)
        ]

    def write_all(self, contents: dict[str, bytes | memoryview]) -> None:
        def write_file(path: str) -> None:
            with self._fs.open_output_stream(
                self._inside(path), compression=None
            ) as file:
                file.write(contents[path])

        for parent in {posixpath.dirname(self._inside(path)) for path in contents}:
            self._fs.create_dir(parent)
        self._map(write_file, list(contents))

    def _inside(self, path: str) -> str:
        """Return the full path. Paths come from input data, so escape segments that could allow path traversal."""
        *segments, name = path.replace("\0", "%00").split("/")
        parent = "".join(
            f"%{segment}/" if segment in _INVALID_PATH_SEGMENTS else f"{segment}/"
            for segment in segments
        )
        return (
            self._prefix
            + parent
            + (f"%{name}%" if name in _INVALID_PATH_SEGMENTS else name)
        )

    def _locate(self, path: str) -> str | bytes:
        location = self._inside(path)
        if self._is_local and "%" in location and not os.path.exists(location):
            return _ESCAPED_BYTE_PATTERN.sub(
                lambda match: bytes([int(match[1], 16)]), location.encode()
            )
        return location

    def _where_possible(self, func: Callable, paths: list[str | None]) -> list:
        def try_apply(path: str | None) -> object:
            try:
                return None if path is None else func(path)
            except OSError as error:
                if error.errno not in _PATH_ERRNOS:
                    raise
                return None

        return self._map(try_apply, paths)

    def _map(self, func: Callable, paths: list) -> list:
        """Apply ``func`` to each path, concurrently for remote stores to hide request latency."""
        if self._is_local:
            return [func(path) for path in paths]
        with ThreadPoolExecutor(REMOTE_REQUESTS_PER_TASK) as pool:
            return list(pool.map(func, paths))

"""Files by path or URI: on local disks, or in a store that all executors share.

A URI such as ``hdfs://…``, ``s3://…`` or ``gs://…`` goes to that store's own
client; anything else, and ``file:`` URIs, to the local disk.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

from pyarrow import fs

BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class StoredFile:
    """One file: its path with the scheme of its root, its size and when it was last changed."""

    path: str
    size: int
    modified_ns: int


def connect(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def list_files(root: str, suffix: str) -> list[StoredFile]:
    """Files under ``root`` (or ``root`` itself) in path order; hidden ones are left out."""
    store, inner = connect(root)
    scheme = root[: root.index(inner)] if "://" in root else ""
    found = store.get_file_info(inner)
    if found.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    if found.type == fs.FileType.Directory:
        files = store.get_file_info(fs.FileSelector(inner, recursive=True))
        found = [f for f in files if f.is_file and f.base_name.endswith(suffix) and not f.base_name.startswith((".", "_"))]
    else:
        found = [found]
    return sorted((StoredFile(scheme + f.path, f.size, f.mtime_ns or 0) for f in found), key=lambda f: f.path)


def open_file(path: str) -> io.BufferedReader:
    """Open a file for reading from any position; only the parts asked for are fetched."""
    store, inner = connect(path)
    return io.BufferedReader(store.open_input_file(inner), BUFFER_BYTES)

"""Files that tasks read and write themselves, in any store that Arrow can reach."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Hadoop spells it, which is without percent-encoding."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, name = _resolve_filesystem(path)
    return system.open_input_file(name)


def read_int64_columns(folder: str, columns: list[str]) -> pa.Table:
    """Some 64-bit columns of a small Parquet folder. A missing folder has no rows."""
    system, name = _resolve_filesystem(folder)
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    if system.get_file_info(name).type == fs.FileType.NotFound:
        return schema.empty_table()
    return pq.read_table(name, schema=schema, filesystem=system, partitioning=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all.

    Each attempt of a task writes under a hidden name of its own, so a retry or a speculative
    copy only replaces the file with an equal one.
    """
    system, name = _resolve_filesystem(path)
    folder = posixpath.dirname(name)
    unfinished = f"{folder}/.{uuid4().hex}.unfinished"
    system.create_dir(folder)
    with system.open_output_stream(unfinished, compression=None) as stream:
        yield stream
    system.move(unfinished, name)


def require_empty_folder(folder: str) -> None:
    """Refuse to write into a folder that holds anything, rather than mix two runs or delete one."""
    system, name = _resolve_filesystem(folder)
    if system.get_file_info(fs.FileSelector(name, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")

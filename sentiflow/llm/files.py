"""Files that tasks write to and read from the shared folder.

Tasks name each file afresh, and only the rows of successful tasks lead to
their files, so a lost or repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file given as path or URI."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A path in ``folder`` (created if missing) that no other task uses."""
    system, inner = locate(folder)
    system.create_dir(inner, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def write_table(folder: str, table: pa.Table) -> str:
    """Write a compressed Arrow file and return its path."""
    path = new_file(folder, ".arrow")
    system, inner = locate(path)
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with system.open_output_stream(inner) as sink, pa.ipc.new_file(sink, table.schema, options=options) as out:
        out.write_table(table)
    return path


def read_table(path: str) -> pa.Table:
    system, inner = locate(path)
    with system.open_input_file(inner) as source, pa.ipc.open_file(source) as reader:
        return reader.read_all()

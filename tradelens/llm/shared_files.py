"""Binary files that tasks write to and read from shared storage.

Tasks open files through Arrow's file systems, so local folders, HDFS and
object stores work alike. A task attempt writes a file name of its own; only
the files that the committed table of results names count, so a repeated or
speculative attempt leaves nothing that a reader would see.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a path or URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(folder: str, suffix: str):
    """``(path, writable file)`` for a new name in ``folder``."""
    system, plain = locate(folder)
    system.create_dir(plain, recursive=True)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{plain}/{name}", compression=None)


def open_input(path: str):
    """``path`` as a file that can seek."""
    system, plain = locate(path)
    return system.open_input_file(plain)

"""Direct file I/O for Python tasks, and loading of tokenizer vocabulary files."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 32 * 2**20


def is_local_path(location: str) -> bool:
    """Return whether the location is on the local filesystem and can therefore be memory-mapped."""
    return location.startswith("file:") or not re.match(r"\w+:/", location)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if is_local_path(location):
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success. A failed task leaves only the temporary file."""
    filesystem, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_vocabulary(location: str | None, default_filename: str) -> bytes:
    """Read a vocabulary file, by default from TOKENIZER_DIR, after checking that it is small enough to broadcast."""
    if location is None:
        if TOKENIZER_FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"give the path of a vocabulary file, or set {TOKENIZER_FOLDER_VARIABLE}"
            )
        location = f"{os.environ[TOKENIZER_FOLDER_VARIABLE]}/{default_filename}"
    with open_file(str(location)) as file:
        if file.size() > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{location} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
            )
        return file.read()

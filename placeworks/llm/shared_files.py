"""Binary files that tasks write to and read from the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, as any executor reaches it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(folder: str, suffix: str):
    """Open a new file with a name of its own: (stream, its address).

    A task that is run again writes another file. Readers take names from the table that the
    finished tasks returned, so what a lost attempt left behind is never read.
    """
    files, path = located(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return files.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_file(uri: str):
    """Open a file for reading at any place."""
    files, path = located(uri)
    return files.open_input_file(path)

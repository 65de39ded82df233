"""Binary files that tasks write to and read from a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write a file under a name of its own and move it into place once complete, so that a repeated task is harmless."""
    files, target = FileSystem.from_uri(path)
    folder, _, name = target.rpartition("/")
    files.create_dir(folder, recursive=True)
    partial = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(partial) as stream:
        yield stream
    files.move(partial, target)


def open_file(path: str) -> NativeFile:
    files, target = FileSystem.from_uri(path)
    return files.open_input_file(target)


def read_ranges(source: NativeFile, ranges: list[tuple[int, int]], gap: int = 64 << 10, most: int = 8 << 20) -> Iterator[bytes]:
    """The bytes of each (offset, length), which come sorted; close neighbours are fetched by one read of up to ``most`` bytes."""
    at = 0
    while at < len(ranges):
        first, end, to = ranges[at][0], sum(ranges[at]), at + 1
        while to < len(ranges) and ranges[to][0] - end <= gap and sum(ranges[to]) - first <= most:
            end, to = max(end, sum(ranges[to])), to + 1
        data = source.read_at(end - first, first)
        for offset, length in ranges[at:to]:
            yield data[offset - first:offset - first + length]
        at = to

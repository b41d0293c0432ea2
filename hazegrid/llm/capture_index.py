"""Executor-side file I/O and index lookups for a web archive.

The index has two levels. The first has one line per record, ``url-key page-id file offset length``, sorted and split
into compressed blocks. The second is a sparse index (the directory) with the first key and byte range of each block.
Both are sharded into parts, so a lookup loads one small directory regardless of the archive size.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import TypeVar

from pyarrow import fs

from hazegrid.llm.warc_records import (
    RESPONSE,
    Capture,
    Record,
    compress,
    decode_record,
    decompress,
)

Tag = TypeVar("Tag")


class ArchiveFolder:
    """A folder on any Arrow-supported filesystem, identified by its URI."""

    def __init__(self, uri: str):
        self._system, self._path = fs.FileSystem.from_uri(uri)
        self._open = lru_cache(maxsize=64)(
            lambda filename: self._system.open_input_file(f"{self._path}/{filename}")
        )

    def read(self, filename: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range from a file, or the whole file by default."""
        file = self._open(filename)
        return file.read_at(file.size() if length is None else length, offset)

    def write(
        self,
        suffix: str,
        members: Iterable[tuple[Tag, bytes]],
        max_bytes: float = float("inf"),
    ) -> Iterator[tuple[Tag, str, int, int]]:
        """Write tagged members to new files, yielding ``(tag, filename, offset, length)`` for each member.

        Files roll over at about ``max_bytes``. Names are unique to each task attempt, and a file is renamed to its
        final path only once it is complete.
        """
        members = iter(members)
        pending = next(members, None)
        while pending:
            filename = f"{uuid.uuid4().hex}{suffix}"
            offset = 0
            path = f"{self._path}/{filename}"
            self._system.create_dir(self._path)
            with self._system.open_output_stream(
                f"{path}.open", compression=None, buffer_size=2**20
            ) as file:
                while pending and offset < max_bytes:
                    tag, member = pending
                    file.write(member)
                    yield tag, filename, offset, len(member)
                    offset += len(member)
                    pending = next(members, None)
            self._system.move(f"{path}.open", path)


def write_index(
    folder: ArchiveFolder,
    lines: Iterable[str],
    lines_per_block: int,
    blocks_per_part: int,
) -> Iterator[list[str]]:
    """Write sorted index lines and yield the first key and directory file name of each part."""
    blocks = batched(lines, lines_per_block)
    members = (
        (block[0].rsplit(" ", 3)[0], compress("\n".join([*block, ""]).encode()))
        for block in blocks
    )
    for directory in batched(folder.write(".cdx.gz", members), blocks_per_part):
        directory_member = (directory[0][0], json.dumps(directory).encode())
        ((first_key, filename, _, _),) = folder.write(
            ".directory.json", [directory_member]
        )
        yield [first_key, filename]


class ArchiveReader:
    """Look up records by binary search and range reads. Lookups in key order reuse cached directories and blocks."""

    def __init__(self, uri: str, parts: Sequence[Sequence[str]]):
        self._folder = folder = ArchiveFolder(uri)
        self._parts = parts
        self._directory = lru_cache(maxsize=64)(
            lambda filename: json.loads(folder.read(filename))
        )
        self._block = lru_cache(maxsize=64)(
            lambda *location: decompress(folder.read(*location)).decode().splitlines()
        )
        self._original_payload = lru_cache(maxsize=16)(self._find_payload)

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield the index lines that start with ``prefix``."""
        for _, directory_file in _candidates(self._parts, prefix):
            for _, *location in _candidates(self._directory(directory_file), prefix):
                block = self._block(*location)
                yield from block[
                    bisect_left(block, prefix) : bisect_left(
                        block, _prefix_upper_bound(prefix)
                    )
                ]

    def record(self, line: str) -> Record:
        """Read the record that an index line points to."""
        _, filename, offset, length = line.rsplit(" ", 3)
        return decode_record(self._folder.read(filename, int(offset), int(length)))

    def payload(self, record: Record) -> bytes:
        """Return a record's full payload, resolving revisit records to their original response."""
        return (
            self._original_payload(record.original, record.payload_digest)
            if record.original
            else record.payload
        )

    def _find_payload(self, original: Capture, digest: str) -> bytes:
        for record in map(self.record, self.lines(original.key)):
            if (record.record_type, record.payload_digest) == (RESPONSE, digest):
                return record.payload
        raise LookupError(f"the archive lacks the response of {original}")


def _prefix_upper_bound(prefix: str) -> str:
    """Return an exclusive upper bound for lines starting with ``prefix``. Relies on lines being printable ASCII."""
    return f"{prefix}\x7f"


def _candidates(entries: Sequence[Sequence], prefix: str) -> Sequence[Sequence]:
    """Return the entries whose key range may contain a key with ``prefix``. Entries must be sorted by first key."""
    start, end = (
        bisect_left(entries, bound, key=lambda entry: entry[0])
        for bound in (prefix, _prefix_upper_bound(prefix))
    )
    return entries[max(start - 1, 0) : end]

"""Files that tasks write and read by byte range, on any file system that Arrow reaches."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.llm.batches import SLICE_BYTES

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_ROWS_PER_BATCH = 256
_BUFFER_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**14


def _resolve_uri(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a Hadoop URI. Arrow has another name for S3."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", folder))


def open_file(folder: str, name: str) -> pa.NativeFile:
    files, path = _resolve_uri(folder)
    return files.open_input_file(f"{path}/{name}")


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """The content of one gzip member, fetched by a range read."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def scan_gzip_members(folder: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """The offset, length and content of each gzip member of a file, one at a time."""
    files, path = _resolve_uri(folder)
    with files.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        offset, unused = 0, b""
        while unused := unused or stream.read(_DECOMPRESS_CHUNK_BYTES):
            member, content, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not member.eof:
                if not (chunk := unused or stream.read(_DECOMPRESS_CHUNK_BYTES)):
                    raise ValueError(f"{name} is cut off in the member at {offset}")
                content.append(member.decompress(chunk))
                unused = member.unused_data
                length += len(chunk) - len(unused)
            yield offset, length, b"".join(content)
            offset += length


class GzipMemberWriter:
    """A new file of gzip members, each of which can be read alone.

    It stays a hidden draft until it is published under a name that its task and content decide. A task that
    runs twice therefore leaves one file, and a task that dies leaves nothing that a reader would take for one.
    """

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_uri(folder)
        self._draft = f"{self._folder}/_draft-{uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        self._stream.close()
        name = f"part-{TaskContext.get().partitionId():05d}-{self._digest.hexdigest()[:16]}{suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(at, _ROWS_PER_BATCH).to_pylist()


def group_rows_by(
    name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[object, Iterator[dict]]]:
    """The successive rows that agree in one column, as a stream."""
    return groupby(iter_rows(batches), itemgetter(name))


def rows_to_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)
    held = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(held, arrow_schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, arrow_schema)

"""Path operations that DataFrame readers and writers don't provide, for any file system Spark can access."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores move a directory's files one at a time.
_ATOMIC_SCHEMES = ("file", "hdfs", "webhdfs", "swebhdfs")


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self._path = self._hadoop("Path")(str(path))
        self._text = self._path.toString().rstrip("/")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that don't know Hadoop's default file system."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def moves_atomically(self) -> bool:
        """Return whether the file system guarantees atomic directory renames."""
        return self._fs.getUri().getScheme() in _ATOMIC_SCHEMES

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self._hadoop("GlobFilter")(f"{re.escape(prefix)}*")
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path, glob_filter)
        )

    def numbers(self, key: str) -> list[int]:
        """Return the integer values of the ``key=value`` subdirectories in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}="))

    def make_folder(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subdirectory path owned by this run."""
        return OwnedFolder(self, prefix)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        target.parent().make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_path = self.parent() / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_path.move_to(self)


class OwnedFolder(SharedPath):
    """A uniquely named directory created by this run. Only these directories support deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self, path: SharedPath | None = None) -> None:
        """Recursively delete this directory or, if given, only ``path``, which must be inside it."""
        path = path or self
        if not f"{path}/".startswith(f"{self}/"):
            raise ValueError(f"{path} lies outside {self}")
        self._fs.delete(path._path, True)

    def replace(self, name: str, file: SharedPath) -> None:
        """Move ``file`` to ``name`` in this directory. An existing file stays readable until it is overwritten."""
        target = self / name
        if not str(target).startswith(f"{self}/"):
            raise ValueError(f"{target} lies outside {self}")
        target.parent().make_folder()
        if self.is_local():
            # Bypass the checksum layer, since a rename on the raw local file system overwrites atomically.
            if not self._fs.getRawFileSystem().rename(file._path, target._path):
                raise OSError(f"could not move {file} to {target}")
        else:
            rename_enum = self._hadoop("Options$Rename")
            rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(file._path, target._path, rename_options)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit, since lazy DataFrames may read from it until then."""
        self._fs.deleteOnExit(self._path)

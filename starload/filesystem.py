"""Directory listings and renames on any file system that Spark can read (HDFS, object stores, local)."""

from __future__ import annotations

import io
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Large enough for a typical header. Responses that exceed the Py4J gateway's buffer add about 40 ms of latency.
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class FileEntry:
    """An entry in a directory listing."""

    name: str
    path: str


def is_hidden(name: str) -> bool:
    """Return True for file names that Spark's readers skip."""
    return name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in ``path``, counted from the file system root."""
        return self._fs.makeQualified(self._path(path)).depth()

    def names(self, path: str) -> list[str]:
        """Return a directory's entry names, sorted. A file returns its own name, and a missing path an empty list."""
        if not self.exists(path):
            return []
        # Concatenate in the JVM, because a Py4J round trip for each name costs milliseconds per file.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(path))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def entries(self, path: str) -> list[FileEntry]:
        """Return a directory's entries, sorted by name."""
        return [FileEntry(name, f"{path}/{name}") for name in self.names(path)]

    def modified_ms(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def open(self, path: str) -> io.BufferedReader:
        """Open a file in binary mode to read its first lines. Use Spark to read entire files."""
        return io.BufferedReader(_ByteStream(self._fs.open(self._path(path))))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file, failing if the path exists."""
        self._fs.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        # Local checksum handling fails on file names that contain a colon, so use the raw file system for those.
        use_raw_fs = ":" in source.rpartition("/")[2] and self._fs.getScheme() == "file"
        fs = self._fs.getRawFileSystem() if use_raw_fs else self._fs
        if self.exists(target) or not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class ScratchFolder(FileSystem):
    """A uniquely named temporary directory under ``parent``. Only these directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(self.path)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the directory, starting with marker files so that partially deleted data never looks complete."""
        for status in self._fs.listStatus(self._path(self.path)):
            if status.isFile():
                self._fs.delete(status.getPath(), False)
        self._fs.delete(self._path(self.path), True)


class _ByteStream(io.RawIOBase):
    """Adapter that exposes a Java input stream as a Python file object."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(min(len(buffer), _CHUNK_BYTES))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def literal_path(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark's readers treat paths as glob patterns."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)

"""List files, copy files and write marker files on any Hadoop file system (HDFS, object store, local)."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or directory returned by a listing."""

    path: str

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def matching(self, pattern: str) -> list[FileEntry]:
        """Return glob matches sorted by path, excluding the hidden entries that Spark also ignores."""
        fs, hadoop_path = self.locate(pattern)
        entries = [
            FileEntry(status.getPath().toString())
            for status in fs.globStatus(hadoop_path) or []
        ]
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def copy(self, source: str, target: str) -> None:
        """Copy one file byte for byte, overwriting the target if it exists."""
        if self.qualified(source) != self.qualified(target):
            self._hadoop.FileUtil.copy(
                *self.locate(source), *self.locate(target), False, True, self._settings
            )

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self.write_text(path, "")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

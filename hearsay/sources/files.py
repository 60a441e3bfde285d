"""Small-file I/O and directory listings on any file system that Spark is configured to use."""

import os
import time
import uuid
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(self._conf)
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def size_in_bytes(self, name: str) -> int:
        """Return the size of a file, or the total size of the files in a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = ".") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._at(name)):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def is_file(self, name: str) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._at(name))

    def age(self, name: str) -> timedelta:
        """Return the time since a file or subdirectory was last modified."""
        return timedelta(
            seconds=time.time()
            - self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Encode text as UTF-8 and write it with ``create_bytes``."""
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        target = self._at(name)
        temp_path = self._write_draft(target, content)
        is_created = self._claim(temp_path, target)
        self._fs.delete(temp_path, False)
        if is_created:
            self._made.add(name)
        return is_created

    def overwrite_text(self, name: str, text: str) -> None:
        """Overwrite a small UTF-8 file. Raise ``IsADirectoryError`` if the path is a directory."""
        target = self._at(name)
        if self._fs.isDirectory(target):
            raise IsADirectoryError(target.toString())
        temp_path = self._write_draft(target, text.encode())
        if not self._fs.rename(temp_path, target):
            # Some file systems do not allow renaming onto an existing file.
            self._jvm.org.apache.hadoop.fs.FileUtil.copy(
                self._fs, temp_path, self._fs, target, True, self._conf
            )

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}{uuid.uuid4()}"
        self._fs.mkdirs(self._at(name))
        self._made.add(name)
        return name

    def made(self, name: str) -> bool:
        """Return whether this instance created the path or its direct parent. Only such paths can be deleted."""
        parent, _, basename = name.rpartition("/")
        return name in self._made or (
            parent in self._made and basename not in ("", ".", "..")
        )

    def discard(self, name: str) -> None:
        """Delete a path created by this instance."""
        if not self.made(name):
            raise KeyError(name)
        self._made.discard(name)
        self._fs.delete(self._at(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Mark a path created by this instance for deletion when the application exits."""
        self._made.remove(name)
        self._fs.deleteOnExit(self._at(name))

    def _claim(self, temp_path, target) -> bool:
        """Commit a temp file unless ``target`` exists. A local rename would overwrite, so try a hard link first."""
        if self._fs.getScheme() == "file":
            with suppress(OSError):
                os.link(
                    *(
                        self._fs.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target)
                    )
                )
                return True
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)

    def _write_draft(self, target, content: bytes):
        temp_path = self._path_type(target.getParent(), f"_draft-{uuid.uuid4()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path

    def _at(self, name: str):
        return self._path_type(self._root, name)

"""File system metadata operations. These never handle row data or delete anything."""

import uuid
from collections.abc import Container, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class IgnoredFile(NamedTuple):
    """A file that Spark's readers skip, with its path in the format they report for other files."""

    path: str
    modified_millis: int
    is_hidden: bool


class Folder:
    """A folder on any file system that Spark can access; names are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or None if it is not on a locally mounted file system."""
        uri = self._files.makeQualified(self._locate("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def make(self, name: str = "") -> None:
        """Create a subfolder, or the folder itself."""
        self._files.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding hidden ones that Spark skips."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else ()
        )
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if entry[0] not in "._")

    def unread_files(
        self, processed_paths: Container[str] = ()
    ) -> Iterator[IgnoredFile]:
        """Recursively yield files that are empty or hidden by a name starting with . or _.

        Inspecting a file takes several JVM calls, so each folder's paths are fetched in bulk and
        those in ``processed_paths`` are skipped.
        """
        statuses_to_paths = getattr(
            self._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths
        wrap_array = getattr(self._jvm, "scala.Predef").genericWrapArray
        stack = [(self._locate(""), False)]
        while stack:
            folder, is_parent_hidden = stack.pop()
            statuses = self._files.listStatus(folder)
            locations = filter(
                None, wrap_array(statuses_to_paths(statuses)).mkString("\0").split("\0")
            )
            for status in (
                statuses[i]
                for i, location in enumerate(locations)
                if location not in processed_paths
            ):
                path = status.getPath()
                name = path.getName()
                is_hidden = (
                    is_parent_hidden
                    or name[0] == "."
                    or (name[0] == "_" and "=" not in name)
                )
                if status.isDirectory():
                    stack.append((path, is_hidden))
                elif is_hidden or not status.getLen():
                    uri = self._hadoop_path(path.toString()).toUri().toString()
                    yield IgnoredFile(uri, status.getModificationTime(), is_hidden)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not exist and must have a single writer."""
        temp_path = _temp_sibling_path(name)
        self._write(temp_path, text.encode())
        self.move(temp_path, name)

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a subfolder containing one small file, such as ``new/file``.

        If there are concurrent writers, only one succeeds.
        """
        subfolder, _, file_name = name.rpartition("/")
        temp_path = _temp_sibling_path(subfolder)
        self._write(f"{temp_path}/{file_name}", content)
        self.move(temp_path, subfolder)

    def move(self, source: str, target: str) -> None:
        """Rename an entry to an unused name. If non-empty folders race for it, only one succeeds.

        A file that loses the race would overwrite the target. A folder ends up nested inside the
        target instead, which makes the conflict detectable.
        """
        if not self.exists(target):
            if not self._files.rename(self._locate(source), self._locate(target)):
                raise OSError(
                    f"could not rename {self.path(source)} to {self.path(target)}"
                )
            if not self.exists(f"{target}/{source.rpartition('/')[2]}"):
                return
        raise FileExistsError(self.path(target))

    def _write(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._locate(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


def _temp_sibling_path(name: str) -> str:
    parent, separator, _ = name.rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"

"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, unambiguous across machines."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def exists(self) -> bool:
        """Return whether the path exists. Errors other than a missing path are raised."""
        return self._files.exists(self._new_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` instead of overwriting."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

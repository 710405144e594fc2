"""Small-file and directory operations on the Hadoop file systems configured for the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class MissingDatasetError(FileNotFoundError):
    """Raised when a job's input dataset does not exist."""


class Location:
    """A path or URI, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self) -> str:
        """Return the path, or raise :class:`MissingDatasetError` if it does not exist."""
        if not self.exists():
            raise MissingDatasetError(f"no dataset at {self.path}")
        return self.path

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop.Path(self._path, pattern)) or []

    def file_versions(self) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time of each file at or under this location."""
        files, pending = [], [self._path]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    files.append(
                        (
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return sorted(files)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, which may be on another file system."""
        self._hadoop.FileUtil.copy(
            self._fs, self._path, target._fs, target._path, False, self._fs.getConf()
        )

    def rename_to(self, target: Location) -> None:
        """Move this file or directory to ``target`` with a single rename. Never overwrites an existing target."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A directory created by this application, and therefore safe to delete. It is removed on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} already exists")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

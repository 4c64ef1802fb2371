"""File operations that Spark's writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for listing a folder and reading and publishing small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, child: str = ".", hidden: bool = False) -> list[str]:
        """List a subfolder's visible or hidden entries, sorted; empty if it does not exist."""
        folder = self._new_path(self._root, child)
        if not self._fs.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(folder))
        return sorted(name for name in names if name.startswith(("_", ".")) == hidden)

    def full_path(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, child: str) -> bool:
        return self._fs.exists(self._new_path(self._root, child))

    def read_text(self, child: str) -> str:
        stream = self._fs.open(self._new_path(self._root, child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, child: str, text: str) -> None:
        self.publish_bytes(child, text.encode())

    def publish_bytes(self, child: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        target_path = self._new_path(self._root, child)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )

    def rename(self, child: str, new_child: str) -> None:
        """Rename a subfolder, failing if the target already exists."""
        target_path = self._new_path(self._root, new_child)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._new_path(self._root, child), target_path
        ):
            raise OSError(f"{self.path}/{child} could not be renamed to {new_child}")


class RunOwnedFolder(Folder):
    """A randomly named subfolder of ``parent``, so it contains only the current run's files.

    This is the only kind of folder the library ever deletes from.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, child: str = ".") -> None:
        self._fs.delete(self._new_path(self._root, child), True)


class TemporaryFolder(RunOwnedFolder):
    """A folder that is deleted on application exit, or earlier by calling ``release``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "orgpulse-temporary-")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def release(self) -> None:
        self.remove()
        self._fs.cancelDeleteOnExit(self._root)

"""Directory and metadata file helpers for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(location)

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._location.depth()

    def entries(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_note(self, name: str, text: str) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has published {self._child(name)}")

    def remove_entry(self, name: str) -> None:
        """Recursively delete a child path. Use only for data that the caller wrote during this run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class TempFolder(Folder):
    """A temporary directory created and owned by this object, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

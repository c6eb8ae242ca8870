"""Lightweight file operations on any file system that the Spark session can write to."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path resolved with the session's Hadoop configuration, as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in a small folder, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._handle)
        }

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"{self.path} was written by another job")


class ManagedFolder(Location):
    """A uniquely named folder created by the library, and the only kind of path it ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)

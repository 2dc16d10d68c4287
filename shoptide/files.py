"""Basic file operations for jobs, with the file system resolved from the path."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._system.listStatus(self._handle)
            ]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def draft(self) -> "Location":
        """Return a unique staging path in this directory that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this staging path to ``target``. An existing target is never overwritten."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(
                f"could not publish {target.path}; is another run writing to it?"
            )

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def read_note(self, name: str) -> dict | None:
        """Read a small JSON file from this directory, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._system.open(json_file._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Create a small JSON file in this directory."""
        staging_file = self.draft()
        staging_file.write(json.dumps(content, indent=2).encode())
        staging_file.publish_as(self / name)

    def write(self, content: bytes) -> None:
        """Create this file, which must not exist yet."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

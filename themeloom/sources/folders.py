"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import json
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import SparkSession


class AtomicDirectory:
    """A directory whose entries are published atomically. Published entries are never deleted or overwritten.

    Each entry is written under a hidden staging name and then renamed. This requires a file system with
    atomic renames and a single writer per directory at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the directory's fully qualified URI, as required by Spark's catalog."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`."""
        if not self.has(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def staging_name(self) -> str:
        """Generate a unique staging name that Spark's readers ignore."""
        return f"_staging-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged entry to its final name."""
        if self.has(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(
                f"could not publish {self.path_of(name)}; is another writer running?"
            )

    def write_scratch(
        self, write_fn: Callable[[str], None], exit_stack: ExitStack | None = None
    ) -> str:
        """Write a temporary entry with `write_fn` and return its path.

        The entry is deleted when `exit_stack` closes, or on application exit if no stack is given.
        """
        name = f"scratch-{uuid.uuid4().hex}"
        write_fn(self.path_of(name))
        if exit_stack is None:
            self._files.deleteOnExit(self._entry(name))
        else:
            exit_stack.callback(self._files.delete, self._entry(name), True)
        return self.path_of(name)

    def write_json(self, name: str, content: dict) -> None:
        """Atomically write a small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file."""
        staging_name = self.staging_name()
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

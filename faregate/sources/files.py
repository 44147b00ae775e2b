"""Path utilities for any file system configured in Spark: local disk, HDFS or an object store."""

import json
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

UNIQUE_NAME_PATTERN = "[0-9]{8}_[0-9]{6}_[0-9a-f]{12}"


def generate_unique_name() -> str:
    """Generate a unique directory or table name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid4().hex[:12]}"


class StorageSize(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class StoragePath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> StorageSize:
        """Return the file count and total bytes at this path, including subdirectories."""
        summary = self._fs.getContentSummary(self._path)
        return StorageSize(summary.getFileCount(), summary.getLength())

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def move_to(self, target: "StoragePath") -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        temp_path = StoragePath(
            self._spark, f"{self._location}.{generate_unique_name()}.draft"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_path.move_to(self)


class TemporaryFolder(StoragePath):
    """A uniquely named temporary directory created under `parent`.

    It is deleted when its `with` block exits or, without one, when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/{prefix}_{generate_unique_name()}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class ManagedPaths:
    """Tracks the paths under `root` that this run owns and is therefore allowed to delete."""

    def __init__(self, root: StoragePath):
        self._root = root
        self._names: set[str] = set()

    def claim(self, name: str) -> StoragePath:
        """Register `name` as owned by this run and return its path, which must not exist yet."""
        path = self._root / name
        if path.exists():
            raise FileExistsError(f"{path} already exists")
        self._names.add(name)
        return path

    def remove(self, name: str) -> None:
        """Delete a claimed path or a direct child of a claimed directory."""
        if not self._names & {name, name.rpartition("/")[0]}:
            raise PermissionError(f"{self._root / name} was not made by this run")
        path = self._root / name
        path._fs.delete(path._path, True)
        self._names.discard(name)

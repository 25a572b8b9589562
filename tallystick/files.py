"""File system utilities for jobs, built on the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def contains(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the directory's direct children, or return an empty list if it does not exist."""
        if not self._system.exists(self._root):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._root)
        )
        if not paths:
            return []
        # Fetch all paths as a single "{a,b,c}" string, since thousands of Py4J round trips would be slow.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def numbers(self, key: str) -> list[int]:
        """Return the numbers of the ``<key>=<number>`` subdirectories in ascending order."""
        prefix = f"{key}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def read_bytes(self, name: str) -> bytes:
        with closing(self._system.open(self._child(name))) as file:
            return bytes(file.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._system.create(self._child(name), False)) as file:
            file.write(content)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory, yield its path, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._child(name), True)

    def publish(self, key: str, number: int, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then atomically rename it to ``<key>=<number>``."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        target_name = f"{key}={number}"
        write_fn(f"{self.path}/{staging_name}")
        # If the target exists, Hadoop moves the staging directory inside it, where its "_" prefix keeps it hidden.
        if not self._system.rename(
            self._child(staging_name), self._child(target_name)
        ) or self.contains(f"{target_name}/{staging_name}"):
            raise FileExistsError(
                f"could not publish {self.path}/{target_name}: another writer may have taken it"
            )


class JsonMetadataLog:
    """A directory of small JSON entries keyed by integer id. Each entry is written once, atomically."""

    _LABEL, _FILE = "note", "note.json"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def get(self, entry_id: int) -> dict | None:
        entry_path = f"{self._LABEL}={entry_id}/{self._FILE}"
        return (
            json.loads(self._folder.read_bytes(entry_path))
            if self._folder.contains(entry_path)
            else None
        )

    def newest(self) -> dict | None:
        entry_ids = self._folder.numbers(self._LABEL)
        return self.get(entry_ids[-1]) if entry_ids else None

    def put(self, entry_id: int, metadata: dict) -> None:
        """Write a metadata entry, unless one already exists for ``entry_id``."""

        def write_entry(path: str) -> None:
            Folder(self._spark, path).write_bytes(
                self._FILE, json.dumps(metadata).encode()
            )

        if self.get(entry_id) is None:
            self._folder.publish(self._LABEL, entry_id, write_entry)

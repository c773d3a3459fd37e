"""Hadoop FileSystem helpers for folders and scratch space on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", str(path))


class ListedFile(NamedTuple):
    """A file's metadata, with its full ``path`` and its ``name`` relative to the listed folder."""

    path: str
    name: str
    size: int
    modified_millis: int


class Folder:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob; Hadoop sorts the matches."""
        matches = self._files.globStatus(self._to_path(escape_glob(self.path), pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def walk(self) -> Iterator[ListedFile]:
        """Recursively yield every file at or below this path, including hidden and empty files."""
        root = self._files.makeQualified(self._location).toString()
        folders = [self._location]
        while folders:
            for entry in self._files.listStatus(folders.pop()):
                if entry.isDirectory():
                    folders.append(entry.getPath())
                else:
                    path = entry.getPath().toString()
                    name = path[len(root) + 1 :] or path.rpartition("/")[2]
                    yield ListedFile(
                        path, name, entry.getLen(), entry.getModificationTime()
                    )

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._to_path(self._location, f"_pending-{uuid.uuid4().hex}")
        target_path = self._to_path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already published {self.path}/{name}"
            )

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename Spark output files in this folder so their suffix matches their actual format."""
        for path in [
            file.path for file in self.walk() if file.name.endswith(old_suffix)
        ]:
            target_path = self._to_path(path.removesuffix(old_suffix) + new_suffix)
            if not self._files.rename(self._to_path(path), target_path):
                raise OSError(f"could not rename {path}")

    def _remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only local mode may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="postlake-")
        Folder(spark, root)._remove_at_exit()
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


class ScratchFolder(Folder):
    """A temporary folder under the shared root, deleted when the application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._remove_at_exit()

    def remove(self) -> None:
        """Delete the folder now. Only affects the uniquely named folder this instance created."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

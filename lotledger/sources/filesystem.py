"""File operations through the Hadoop FileSystem API, for any storage that Spark can access.

Commits require the storage to support atomic directory renames. Spark readers skip names that
start with an underscore, which hides staging directories and metadata files from them.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lotledger.errors import WarehouseError
from lotledger.runtime import unique_token

_METADATA_FILE = "_notes.json"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def staging_path(parent: str) -> str:
    """Return a unique hidden path under ``parent`` for staging a write."""
    return posixpath.join(parent, f"_staging-{unique_token()}")


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way in every process."""
        return self._files.makeQualified(self._path(path)).toString().rstrip("/")

    def absolute(self, path: str) -> str:
        """Return the absolute path without its scheme and host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        paths = (
            status.getPath().toString().split("/")
            for status in self._glob(folder, pattern)
        )
        return sorted("/".join(path[-1 - pattern.count("/") :]) for path in paths)

    def names(self, folder: str, prefix: str) -> list[str]:
        """Return the sorted names in ``folder`` that start with ``prefix``, minus the prefix."""
        return [name[len(prefix) :] for name in self.find(folder, f"{prefix}*")]

    def last_name(self, folder: str, prefix: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        statuses = self._glob(folder, f"{prefix}*")
        return statuses[-1].getPath().getName()[len(prefix) :] if statuses else None

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, path: str, target: str) -> None:
        """Move a file idempotently; an earlier attempt or another run may already have moved it."""
        try:
            self.rename(path, target)
        except (Py4JJavaError, WarehouseError):
            if self.exists(path):
                raise

    def rename(self, path: str, target: str) -> None:
        """Move ``path`` to ``target``, creating the target's parent if necessary."""
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(path), self._path(target)):
            raise WarehouseError(f"could not rename {path} to {target}")

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_notes(self, folder: str) -> dict[str, Any]:
        """Read a directory's metadata file, or return an empty dict if it has none."""
        path = f"{folder}/{_METADATA_FILE}"
        return self.read_json(path) if self.exists(path) else {}

    def write_notes(self, folder: str, notes: dict[str, Any]) -> None:
        stream = self._files.create(self._path(f"{folder}/{_METADATA_FILE}"), False)
        try:
            stream.write(json.dumps(notes).encode())
        finally:
            stream.close()

    def create_folder(self, target: str, write_fn: Callable[[str], Any]) -> bool:
        """Create ``target`` atomically. Return False if another writer created it first.

        ``write_fn`` writes the contents to the staging path it is given. The staged files are
        deleted if they are not committed.
        """
        staging_dir = staging_path(posixpath.dirname(target))
        try:
            write_fn(staging_dir)
            self.rename(staging_dir, target)
            # Renaming onto an existing directory nests the source in it, where it stays hidden.
            staging_dir = posixpath.join(target, posixpath.basename(staging_dir))
            return not self.exists(staging_dir)
        finally:
            self._files.delete(self._path(staging_dir), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path under ``parent`` and delete it on exit."""
        temp_dir = posixpath.join(parent, f"temporary-{unique_token()}")
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def _glob(self, folder: str, pattern: str) -> Any:
        return (
            self._files.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )

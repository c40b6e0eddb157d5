"""Versioned Parquet catalog tables with atomic overwrites and optimistic concurrency control.

Parquet tables do not support ``MERGE``, and an overwrite deletes the existing data first. Jobs
therefore write a new version directory and then update the table's location. Readers see either
the old or the new snapshot, and if two writers start from the same version, only one succeeds.

Large tables are partitioned into a bounded number of segments. A job rewrites only the segments
it changes, and the new version references the remaining segment directories in place.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.errors import ConcurrentUpdateError, WarehouseError
from lotledger.runtime import create_empty_df, union_all
from lotledger.schemas import build_schema
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.folders import (
    BATCH_PREFIX,
    SEGMENT,
    BatchFolder,
    Check,
    StagedFiles,
)

_VERSION_PREFIX = "version-"
_FIRST_BATCH = "base"
_MAX_ATTEMPTS = 8
_PATH_PROPERTY = "lotledger.path"

Result = TypeVar("Result")
Segments = Collection[int] | None


def retry_on_conflict(attempt: Callable[[], Result]) -> Result:
    """Call ``attempt``, retrying on write conflicts. Each call must read the latest state."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentUpdateError):
            return attempt()
    return attempt()


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first write."""

    number: int
    folder: BatchFolder
    batches: list[str]
    notes: dict[str, Any]

    @property
    def applied(self) -> set[str]:
        """The input batches applied as of this version."""
        return {*self.batches, *self.notes.get("folded", ())} - {_FIRST_BATCH}

    @property
    def kept(self) -> list[str]:
        """The segment directories retained from earlier versions."""
        return self.notes.get("kept", [])

    def parts(self) -> dict[str, int]:
        """Map each segment directory, relative to the table root, to its segment number."""
        segment_dirs = self.folder.files.find(
            self.folder.path, f"{BATCH_PREFIX}*/{SEGMENT}=*"
        )
        version_dir = posixpath.basename(self.folder.path)
        batch_dirs = {BATCH_PREFIX + b for b in self.batches}
        paths = self.kept + [
            f"{version_dir}/{path}"
            for path in segment_dirs
            if posixpath.dirname(path) in batch_dirs
        ]
        return {path: int(path.rpartition("=")[2]) for path in paths}

    def read(self, segments: Segments = None) -> DataFrame:
        """Read ``segments`` (default: all). An unpartitioned table is always read in full."""
        batches, segment_dirs = self.batches, self.kept
        if segments is not None and self.folder.segment_by:
            batches, segment_dirs = [], [
                path for path, n in self.parts().items() if n in segments
            ]
        table_path = posixpath.dirname(self.folder.path)
        return self.folder.read(
            batches, [f"{table_path}/{path}" for path in segment_dirs]
        )


class Table:
    """A catalog table stored under ``path``.

    Columns prefixed with an underscore are internal: they are available through :class:`Version`
    but hidden from the catalog. ``schema`` is the table's schema before its first write.
    ``segment_by`` is a SQL expression that computes each row's segment and must never be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType | None = None,
        segment_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self.initial_schema = schema or StructType()
        self.segment_by = segment_by
        self._files = FileSystem(spark, path)
        self._registered = 0
        self._catalog_lock = threading.RLock()

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default."""
        number = self._newest() if number is None else number
        path = self._version_path(number)
        metadata = self._files.read_notes(path)
        schema = (
            StructType.fromJson(metadata["schema"]) if metadata else self.initial_schema
        )
        folder = BatchFolder(self.spark, path, schema, metadata.get("segment_by"))
        return Version(number, folder, folder.batches(), metadata)

    def read(self) -> DataFrame:
        """Read the table through the catalog. The result is empty before the first write."""
        with self._catalog_lock:
            self.register()
            if not self._registered:
                return create_empty_df(self.spark, self.initial_schema)
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)

    def publish(
        self,
        df: DataFrame,
        after: Version | None = None,
        applied: Iterable[str] | None = None,
        check: Check | None = None,
        segments: Segments = None,
        rebalance: bool = True,
        **notes: Any,
    ) -> Version:
        """Overwrite the table or the given segments with ``df``, creating the table if needed.

        ``after`` is the version that ``df`` was derived from; if it is no longer the latest,
        :class:`ConcurrentUpdateError` is raised. ``applied`` and ``notes`` are committed atomically
        with the data and inherited when omitted. ``check`` validates the staged rows and raises to
        reject them. ``rebalance`` shuffles each segment into well-sized files and is unnecessary
        when each task holds only a few segments.
        """
        after = after or self.version()
        notes["folded"] = sorted(after.applied if applied is None else applied)
        notes["replaced"] = after.batches
        segment_by_path = {} if segments is None else after.parts()
        notes["kept"] = sorted(
            path for path, n in segment_by_path.items() if n not in segments
        )
        new_version = self._write_version(
            after, _FIRST_BATCH, df, check, notes, rebalance
        )
        self._carry_over(after)
        self._carry_over(new_version)
        return new_version

    def append(
        self, batch: str, data: DataFrame | StagedFiles, check: Check | None = None
    ) -> bool:
        """Append a batch without rewriting existing rows. Return False if it was already applied.

        When an append and a publish run concurrently, each checks for the other after committing,
        so at least one of them copies the batch into the new version.
        """
        self._carry_over(self.version())
        return self._add(batch, data, check)

    def extend(self, df: DataFrame, after: Version) -> None:
        """Append the rows found missing from ``after``. Raise if another run extended it first."""
        if not self.append(
            f"listing-{len(after.applied) + 1:09d}", df.hint("rebalance")
        ):
            raise ConcurrentUpdateError(f"another run has extended {self.name}")

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        segments: Segments = None,
        batches: Iterable[str] = (),
    ) -> None:
        """Rewrite ``segments`` (default: all) with ``transform``; mark ``batches`` as applied."""

        def attempt() -> None:
            version = self.version()
            df = transform(version.read(segments))
            self.publish(df, version, version.applied.union(batches), segments=segments)

        retry_on_conflict(attempt)

    def fold_in(
        self,
        batch: str,
        merge: Callable[[DataFrame], DataFrame],
        segments: Segments = None,
        rebalance: bool = True,
        **notes: Any,
    ) -> bool:
        """Merge a batch like :meth:`revise`, but only once. Return False if already applied."""

        def attempt() -> bool:
            version = self.version()
            if batch in version.applied:
                self.register()
                return False
            df = merge(version.read(segments))
            applied = version.applied | {batch}
            self.publish(
                df, version, applied, segments=segments, rebalance=rebalance, **notes
            )
            return True

        return retry_on_conflict(attempt)

    def segments_of(self, df: DataFrame) -> set[int]:
        """Return the distinct segment numbers of the rows in ``df``."""
        return {
            segment
            for (segment,) in df.select(F.expr(self.segment_by)).distinct().collect()
        }

    def widen(self) -> None:
        """Add missing columns from ``initial_schema`` without rewriting existing segments."""
        version = self.version()
        if set(self.initial_schema.names) - set(version.folder.schema.names):
            self.revise(
                lambda df: union_all(
                    df, create_empty_df(self.spark, self.initial_schema)
                ),
                (),
            )

    def compact(self) -> None:
        """Compact the small files created by appends into fewer, well-sized files."""

        def attempt() -> None:
            version = self.version()
            if len(version.batches) > 1 or version.kept:
                self.publish(version.read().hint("rebalance"), version)

        self._carry_over(self.version())
        retry_on_conflict(attempt)

    def superseded(self) -> list[str]:
        """List the directories unused by the latest version and needed only for time travel."""
        *older_versions, latest = [
            0,
            *map(int, self._files.names(self.path, _VERSION_PREFIX)),
        ]
        retained = {f"{self.path}/{subdir}" for subdir in self.version(latest).kept}
        unused = []
        for path in map(self._version_path, older_versions[1:]):
            segment_dirs = {
                f"{path}/{subdir}"
                for subdir in self._files.find(path, f"*/{SEGMENT}=*")
            }
            unused += (
                sorted(segment_dirs - retained) if segment_dirs & retained else [path]
            )
        return unused

    def register(self) -> None:
        """Point the catalog entry at the latest version, creating the entry if needed."""
        with self._catalog_lock:
            if not self._registered:
                self._require_own_name()
            while (latest := self._newest()) != self._registered:
                self._point_at(self.version(latest))
                self._registered = latest

    def _add(
        self, batch: str, data: DataFrame | StagedFiles, check: Check | None = None
    ) -> bool:
        added = False
        while batch not in (version := self.version()).applied:
            if version.number:
                added |= version.folder.add(batch, data, check)
                if isinstance(data, StagedFiles):
                    data = version.folder.read([batch])
            else:
                with suppress(ConcurrentUpdateError):
                    self._write_version(version, batch, data, check, {})
                    added = True
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return added

    def _carry_over(self, version: Version) -> None:
        """Copy forward batches appended to the previous version while this one was being written.

        The publisher does this immediately. Every later writer checks again in case it crashed.
        """
        if version.number > 1:
            previous = self.version(version.number - 1)
            missed_batches = set(previous.batches) - {
                *version.notes["replaced"],
                *version.applied,
            }
            for batch in sorted(missed_batches):
                self._add(
                    batch, version.folder.read([], [previous.folder.batch_path(batch)])
                )

    def _write_version(
        self,
        after: Version,
        batch: str,
        data: DataFrame | StagedFiles,
        check: Check | None,
        notes: dict,
        rebalance: bool = True,
    ) -> Version:
        self.register()
        schema = build_schema(data.schema)
        segment_by = self.segment_by or after.folder.segment_by
        layout = {"schema": schema.jsonValue(), "segment_by": segment_by}
        conflict = ConcurrentUpdateError(
            f"{self.name} has moved on from version {after.number}"
        )

        def write_staging(staging_dir: str) -> None:
            folder = BatchFolder(self.spark, staging_dir, schema, segment_by)
            folder.write(folder.batch_path(batch), data, check, rebalance)
            self._files.write_notes(staging_dir, after.notes | notes | layout)
            # The rename alone misses a conflict if the next version was superseded and deleted.
            if self._newest() != after.number:
                raise conflict

        if not self._files.create_folder(
            self._version_path(after.number + 1), write_staging
        ):
            raise conflict
        self.register()
        return self.version(after.number + 1)

    def _require_own_name(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            props_df = self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
            )
            if dict(props_df.collect()).get(_PATH_PROPERTY) != self.path:
                raise WarehouseError(
                    f"{self.name} already names a table outside {self.path}"
                )

    def _location(self, version: Version) -> str:
        """Return the version's directory, or a glob that also matches its retained segments."""
        if not version.kept:
            return version.folder.path
        patterns = [posixpath.basename(version.folder.path)]
        for prefix, segment_dirs in groupby(
            version.kept, lambda path: path.rpartition("=")[0]
        ):
            segment_numbers = ",".join(path.rpartition("=")[2] for path in segment_dirs)
            patterns.append(f"{prefix}={{{segment_numbers}}}")
        return f"{self.path}/{{{','.join(patterns)}}}"

    def _point_at(self, version: Version) -> None:
        public_fields = [
            field for field in version.folder.schema if not field.name.startswith("_")
        ]
        params = {"name": self.name, "path": self._location(version)}
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({StructType(public_fields).toDDL()})"
                " USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION :path"
                f" TBLPROPERTIES ('{_PATH_PROPERTY}' = :home)",
                params | {"home": self.path},
            )
            return
        existing_columns = self.spark.table(self.name).columns
        if new_fields := StructType(
            [field for field in public_fields if field.name not in existing_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_fields.toDDL()})",
                params,
            )
        self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", params)

    def _newest(self) -> int:
        return int(self._files.last_name(self.path, _VERSION_PREFIX) or 0)

    def _version_path(self, number: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{number:09d}"

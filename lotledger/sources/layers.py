"""Bronze and silver layers, stored as plain Parquet directories that can be queried by path.

Data files live in the layer's root or partition directories and are named after their source
batch. Each batch is first written to a hidden commit directory, created by an atomic rename that
permanently reserves the batch name. Its files are then moved into the layer, and any files it
replaces are moved into the commit directory. Jobs complete pending commits before reading, so
after a crash they see either all of a batch or none of it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.errors import ConcurrentUpdateError, WarehouseError
from lotledger.operators.lookup import join_lookup
from lotledger.runtime import create_empty_df, run_concurrently
from lotledger.schemas import conform_to_schema, widen_schema
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.filesystem import FileSystem, escape_glob
from lotledger.sources.folders import Check, write_parquet_unsorted, write_parquet

FILE_COLUMN = "_file"

_RECORD, _FINISHED = "batch-", "finished-"
_INCOMING, _REPLACED = "incoming", "replaced"
_DATA_FILE_GLOBS = ["[^_.]*/" * depth + "[^_.]*.parquet" for depth in range(4)]

# Small side tables, keyed by name, that are committed atomically with a batch.
Attachments = Mapping[str, DataFrame]


class Layer:
    """A Parquet dataset with the columns in ``schema``, plus string columns ``added`` later.

    Batches can be appended concurrently. A batch that replaces rows requires exclusive access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        added: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.added = list(added)
        self.schema = widen_schema(schema, added)
        self._required = schema
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def batches(self) -> list[str]:
        """Complete pending commits and list the batches since, and including, the last rebuild."""
        log_dir = self._records()
        batches = self._files.names(log_dir, _RECORD)
        for batch in set(batches).difference(self._files.names(log_dir, _FINISHED)):
            self._finish(log_dir, batch)
        return batches

    def applied(self) -> set[str]:
        """Return the names of all applied batches, including those merged by a rebuild."""
        return {*self.batches(), *self.notes().get("folded", ())}

    def notes(self, batch: str | None = None) -> dict[str, Any]:
        """Return the metadata for ``batch``, or for the last rebuild if no batch is given."""
        return self._files.read_notes(self._record(batch) if batch else self._records())

    def attachment(self, batch: str, name: str, schema: StructType) -> DataFrame:
        """Read a side table that was committed with ``batch``."""
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self._record(batch)}/{name}")
        )

    def attachments(self, name: str, batches: Iterable[str] | None = None) -> DataFrame:
        """Read side table ``name`` from ``batches`` (default: all), using the layer's schema."""
        log_dir = self._records()
        relative_paths = set(self._files.find(log_dir, f"{_RECORD}*/{name}"))
        if batches is not None:
            relative_paths &= {f"{_RECORD}{batch}/{name}" for batch in batches}
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        paths = (escape_glob(f"{log_dir}/{path}") for path in relative_paths)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partition_columns(self) -> list[str]:
        return self.notes().get("partition_by", [])

    def read(
        self, batches: Iterable[str] | None = None, placed: bool = False
    ) -> DataFrame:
        """Read ``batches`` (default: all files), adding a source file column if ``placed``."""
        names = None if batches is None else [*map(escape_glob, batches)]
        if names == [] or not (self.batches() or self.exists()):
            return create_empty_df(
                self.spark, widen_schema(self.schema, [FILE_COLUMN] if placed else [])
            )
        reader = self.spark.read.schema(self.schema)
        if names:
            reader = reader.option("pathGlobFilter", f"{{{','.join(names)}}}.part-*")
        df = reader.parquet(self.path, recursiveFileLookup=not self.partition_columns())
        metadata_columns = (
            [F.col("_metadata.file_path").alias(FILE_COLUMN)] if placed else []
        )
        return df.select(*self.schema.names, *metadata_columns)

    def read_with_batches(self) -> tuple[DataFrame, list[str]]:
        """Return a consistent snapshot of all rows and batch names, even during concurrent appends.

        The directory must exist, so that an incorrect path cannot empty the downstream layer.
        """
        if not self.exists():
            raise WarehouseError(f"there is no folder {self.path}")
        while True:
            batches = self.batches()
            df = self.read()
            if batches == self.batches():
                return df, batches

    def check_schema(self) -> None:
        """Validate the stored schema, since a declared schema fills missing columns with nulls."""
        try:
            df = self.spark.read.parquet(
                self.path, recursiveFileLookup=True, mergeSchema=True
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            conform_to_schema(df, self._required)

    def add(
        self,
        batch: str,
        df: DataFrame,
        check: Check | None = None,
        attached: Attachments | None = None,
        replacing: Sequence[str] = (),
        **notes: Any,
    ) -> bool:
        """Add a batch. Return False if it was already applied.

        Partition directories listed in ``replacing`` are overwritten; other files are unchanged.
        ``check`` validates the staged rows before they become visible and raises to reject them.
        """
        if batch in self.applied():
            return False
        replaced_files = [
            file
            for partition in replacing
            for file in self._find(f"{partition}/{_DATA_FILE_GLOBS[0]}")
        ]
        write_fn = partial(self._write, batch, df, self.partition_columns(), check)
        return self._commit(batch, write_fn, replaced_files, attached, notes)

    def rewrite(
        self,
        batch: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        attached: Attachments | None = None,
        **notes: Any,
    ) -> None:
        """Rewrite the files referenced by ``affected_df``, applying ``transform`` to all their rows.

        ``affected_df`` must include ``FILE_COLUMN``. Rewritten rows keep their source batch, and
        other files are not rescanned.
        """
        root_dir = self._files.absolute(self.path)
        source_batch = F.coalesce(_extract_batch_name(F.col(FILE_COLUMN)), F.lit(batch))
        with scratch_scope(self.spark):
            lookup_df = materialize(
                affected_df.select(FILE_COLUMN)
                .distinct()
                .withColumn("batch", source_batch)
            )
            files = [file for file, _ in lookup_df.collect()]
            replaced_files = [
                posixpath.relpath(unquote(urlparse(file).path), root_dir)
                for file in files
            ]
            updated_df = transform(
                self.read(placed=True).filter(F.col(FILE_COLUMN).isin(files))
            )
            df = join_lookup(updated_df, lookup_df, [FILE_COLUMN]).select(
                *self.schema.names, "batch"
            )
            write_fn = partial(
                write_parquet_unsorted,
                df,
                partition_by=["batch", *self.partition_columns()],
            )
            if not self._commit(batch, write_fn, replaced_files, attached, notes):
                raise ConcurrentUpdateError(f"another run wrote {batch}")

    def rebuild(
        self,
        batch: str,
        df: DataFrame,
        merged_batches: Iterable[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the layer with a single batch and record ``merged_batches`` as applied."""
        self.batches()
        log_dir = self._records(ahead=1)
        replaced_files = [
            file for pattern in _DATA_FILE_GLOBS for file in self._find(pattern)
        ]

        def write_staging(staging_dir: str) -> None:
            commit_dir = f"{staging_dir}/{_RECORD}{batch}"
            self._write(batch, df, partition_by, None, f"{commit_dir}/{_INCOMING}")
            self._files.write_notes(commit_dir, {_REPLACED: replaced_files})
            metadata = {
                "folded": sorted(merged_batches),
                "partition_by": list(partition_by),
            }
            self._files.write_notes(staging_dir, metadata)

        if not self._files.create_folder(log_dir, write_staging):
            raise ConcurrentUpdateError(f"another run rebuilt {self.path}")
        self._finish(log_dir, batch)

    def superseded(self) -> list[str]:
        """List the directories that contain files replaced by later batches."""
        return [
            f"{self.path}/{path}"
            for path in self._find(f"_records/*/{_RECORD}*/{_REPLACED}")
        ]

    def _write(
        self,
        batch: str,
        df: DataFrame,
        partition_by: Sequence[str],
        check: Check | None,
        incoming: str,
    ) -> None:
        path = f"{incoming}/batch={batch}"
        write_parquet(
            conform_to_schema(df, self._required, self.added), path, partition_by
        )
        if check:
            check(self.spark.read.schema(self.schema).parquet(path))

    def _commit(
        self,
        batch: str,
        write_fn: Callable[[str], None],
        replaced_files: list[str],
        attached: Attachments | None,
        notes: dict[str, Any],
    ) -> bool:
        def write_staging(staging_dir: str) -> None:
            tables = (attached or {}).items()
            writers = [
                partial(write_parquet, df, f"{staging_dir}/{name}")
                for name, df in tables
            ]
            run_concurrently(
                self.spark, partial(write_fn, f"{staging_dir}/{_INCOMING}"), *writers
            )
            self._files.write_notes(staging_dir, notes | {_REPLACED: replaced_files})

        committed = self._files.create_folder(self._record(batch), write_staging)
        self.batches()
        return committed

    def _finish(self, log_dir: str, batch: str) -> None:
        """Complete a commit's file moves. Every step is idempotent and safe to run concurrently."""
        commit_dir = f"{log_dir}/{_RECORD}{batch}"
        for file in self._files.read_notes(commit_dir)[_REPLACED]:
            self._files.move(f"{self.path}/{file}", f"{commit_dir}/{_REPLACED}/{file}")
        for pattern in _DATA_FILE_GLOBS[1:]:
            for file in self._files.find(f"{commit_dir}/{_INCOMING}", pattern):
                batch_dir, *partitions, part_file = file.split("/")
                name = f"{unquote(batch_dir.removeprefix('batch='))}.{part_file}"
                target = posixpath.join(self.path, *partitions, name)
                self._files.move(f"{commit_dir}/{_INCOMING}/{file}", target)
        self._files.make_folder(f"{log_dir}/{_FINISHED}{batch}")

    def _find(self, pattern: str) -> list[str]:
        return self._files.find(self.path, pattern)

    def _record(self, batch: str) -> str:
        return f"{self._records()}/{_RECORD}{batch}"

    def _records(self, ahead: int = 0) -> str:
        """Return the commit log directory. Each rebuild starts a new one."""
        rebuild_count = int(
            self._files.last_name(f"{self.path}/_records", "since-") or 0
        )
        return f"{self.path}/_records/since-{rebuild_count + ahead:09d}"


def _extract_batch_name(file_path: Column) -> Column:
    """Extract the batch name from a file path, or null if no batch wrote the file."""
    name = F.regexp_extract(F.substring_index(file_path, "/", -1), r"\A(.*)\.part-", 1)
    return F.nullif(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), F.lit(""))

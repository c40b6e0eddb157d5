"""Ingest delimited sales files into the source table exactly once."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import TotalsMismatchError
from lotledger.functions.dates import DATE_ID_PATTERN
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup
from lotledger.operators.sales_lines import (
    ACCEPTED,
    compute_file_fingerprints,
    infer_file_layouts,
    is_rejected,
    validate_lines,
    add_line_numbers,
    summarize_lines,
)
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import create_empty_df, run_concurrently, union_all
from lotledger.schemas import (
    BIGINT,
    INGESTED_SALES,
    SALES,
    TEXT,
    build_schema,
    widen_schema,
)
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.database import Database, copy_statement
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.folders import SEGMENT, StagedFiles, write_parquet_unsorted
from lotledger.sources.landing import LandingZone
from lotledger.sources.tables import Table, Version, retry_on_conflict

SOURCE_TABLE = "source_car_data"
REJECTED_LINES = build_schema(
    file_name=TEXT, line_no=BIGINT, reason=TEXT, line_text=TEXT
)
_COUNT_COLUMNS = ["data_lines", "rows_loaded", "lines_rejected"]
LEDGER = build_schema(
    file_name=TEXT,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    header=TEXT,
    bytes=BIGINT,
    fingerprint=BIGINT,
)
CHANGED_FILES = build_schema(file_name=TEXT, bytes_before=BIGINT, bytes_now=BIGINT)

# Source rows with an invalid date id get their own segment, so correcting them is cheap.
UNDATED_SEGMENT = 0
_SOURCE_SEGMENT = rf"if(date_id RLIKE r'\A{DATE_ID_PATTERN}\z', 1, {UNDATED_SEGMENT})"
_DELIVERY_PREFIX = "files-"


class FileClaim(NamedTuple):
    """A permanent assignment of files in ``landing`` to one ingestion batch."""

    load_no: int
    landing: str
    paths: list[str]

    @property
    def batch(self) -> str:
        return f"{_DELIVERY_PREFIX}{self.load_no:09d}"


class Ingestion:
    """Idempotent ingestion of a file or folder into a source table.

    Files are first claimed for a batch. The batch's accepted rows and rejected lines are then
    appended, and finally its files are recorded in the ledger. A restarted or concurrent run
    resumes the pending claim with the same files and batch name, so nothing is appended twice.
    Backlogs are processed in bounded batches to limit scratch space and the work lost on failure.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        table: str = SOURCE_TABLE,
        files_per_batch: int = 10_000,
        bytes_per_batch: int = 1 << 40,
    ):
        self.spark = warehouse.spark
        self.landing = LandingZone(self.spark, path)
        self.source = source_table(warehouse, table)
        self.quarantine = rejected_lines_table(warehouse, table)
        self.ledger = ledger_table(warehouse, table)
        self.changed_files = warehouse.table(
            "quarantine", f"{table}_changed_files", CHANGED_FILES
        )
        self.added = warehouse.added_columns
        self.files_per_batch = files_per_batch
        self.bytes_per_batch = bytes_per_batch
        self._claims = f"{warehouse.root}/control/{table}_claims"
        self._storage = FileSystem(self.spark, self._claims)

    def run(self, files: DataFrame | None = None) -> None:
        """Load ``files`` (default: all landing files), skipping names already in the ledger."""
        files = self.landing.list_files() if files is None else files
        while True:
            ledger = self.ledger.version()
            batch_paths, is_full = self._next_batch(
                files.join(ledger.read(), "file_name", "anti")
            )
            claim = self._claim(ledger, batch_paths)
            if claim is None:
                return
            with scratch_scope(self.spark):
                self.record(claim, self.write(claim))
            if claim.paths == batch_paths:
                if not is_full:
                    return
                files = files.filter(F.col("path") > batch_paths[-1])

    def write(self, claim: FileClaim) -> DataFrame:
        """Append the claim's accepted rows and rejected lines, and return its file metadata."""
        landing = LandingZone(self.spark, claim.landing)
        lines = landing.read_lines(claim.paths)
        summaries = materialize(summarize_lines(lines))

        def load_lines() -> DataFrame:
            layouts = materialize(
                infer_file_layouts(summaries, landing.file_name(), self.added)
            )
            self._append(claim, validate_lines(lines, layouts, list(self.added)))
            return layouts

        def compute_fingerprints() -> DataFrame:
            return materialize(
                compute_file_fingerprints(summaries, landing.file_name())
            )

        sizes = landing.list_files(claim.paths).withColumnRenamed("length", "bytes")
        return union_all(
            *run_concurrently(self.spark, load_lines, compute_fingerprints), sizes
        )

    def record(self, claim: FileClaim, files: DataFrame) -> None:
        """Record the files in the ledger if their input and output line counts reconcile."""
        written = (
            _read_claim_rows(table, claim, files)
            for table in (self.source, self.quarantine)
        )
        metadata_aggs = F.max("header"), F.sum("bytes"), F.max("fingerprint")
        entries = _count_lines_by_file(files, *written, *metadata_aggs).toDF(
            *LEDGER.names
        )
        self.ledger.append(claim.batch, entries, _validate_line_counts)

    def review(self) -> DataFrame:
        """Classify landing files as 'new', 'unchanged' or 'changed' against the ledger only.

        Returns (file_name, status, bytes_before, bytes_now). Changed files are recorded in
        ``quarantine.<table>_changed_files`` and are not reloaded. Modification times are ignored,
        so an ingested file of unchanged size is reread to compare fingerprints. Avoid leaving
        many such files in the landing folder.
        """
        ledger = self.ledger.version().read()
        recorded = ledger.selectExpr(
            "file_name", "bytes AS bytes_before", "fingerprint"
        )
        landing_files = materialize(
            self.landing.list_files()
            .groupBy("file_name", "path")
            .agg(F.sum("length").alias("bytes_now"))
            .join(recorded, "file_name", "left")
        )
        same_size_files = (
            landing_files.filter("bytes_now = bytes_before").select("path").collect()
        )
        fingerprints = create_empty_df(
            self.spark, build_schema(file_name=TEXT, fingerprint_now=BIGINT)
        )
        if same_size_files:
            summaries = materialize(
                summarize_lines(
                    self.landing.read_lines([p for (p,) in same_size_files])
                )
            )
            fingerprints = compute_file_fingerprints(
                summaries, self.landing.file_name()
            ).toDF(*fingerprints.columns)
        is_unchanged = F.expr(
            "bytes_now = bytes_before AND fingerprint_now <=> fingerprint"
        )
        change_status = F.when(is_unchanged, "unchanged").otherwise("changed")
        status = F.when(F.isnull("bytes_before"), "new").otherwise(change_status)
        classified = landing_files.join(fingerprints, "file_name", "left").withColumn(
            "status", status
        )
        classified = materialize(
            classified.select("file_name", "status", "bytes_before", "bytes_now")
        )
        retry_on_conflict(
            partial(
                self._report, classified.filter("status = 'changed'").drop("status")
            )
        )
        return classified

    def account(self) -> DataFrame:
        """Return data line, loaded row and rejected line counts for each file in the ledger."""
        files = self.ledger.read().select("file_name", "data_lines")
        return _count_lines_by_file(files, self.source.read(), self.quarantine.read())

    def _append(self, claim: FileClaim, validated: DataFrame) -> None:
        """Stage lines once, quarantine rejects and move accepted data files to the source table."""
        validated = validated.withColumns(
            {
                "line_text": F.when(is_rejected(), F.col("line_text")),
                "load_no": F.lit(claim.load_no),
                "is_accepted": (F.col("verdict") == ACCEPTED).cast("int"),
                SEGMENT: F.expr(_SOURCE_SEGMENT),
            }
        )
        with self._storage.temporary_folder(self.source.path) as folder:
            write_parquet_unsorted(validated, folder, ["is_accepted", SEGMENT])
            staged = self.spark.read.schema(validated.schema).parquet(folder)
            rejected = staged.filter((F.col("is_accepted") == 0) & is_rejected())
            rejected_data_lines = add_line_numbers(rejected, staged).filter(
                "line_no > 1"
            )
            self.quarantine.append(claim.batch, _as_rejected_lines(rejected_data_lines))

            accepted = StagedFiles(
                f"{folder}/is_accepted=1", self.source.initial_schema
            )
            self._storage.make_folder(accepted.path)
            self.source.widen()
            self.source.append(claim.batch, accepted)

    def _report(self, changed: DataFrame) -> None:
        version = self.changed_files.version()
        unreported = changed.subtract(version.read())
        if not unreported.isEmpty():
            self.changed_files.extend(unreported, version)

    def _next_batch(self, pending_files: DataFrame) -> tuple[list[str], bool]:
        """Return the next batch of paths and whether it reached the file count or byte limit."""
        sizes = pending_files.groupBy("path").sum("length").orderBy("path")
        paths, remaining_bytes = [], self.bytes_per_batch
        for path, size in sizes.take(self.files_per_batch):
            paths.append(path)
            remaining_bytes -= size
            if remaining_bytes <= 0:
                return paths, True
        return paths, len(paths) == self.files_per_batch

    def _claim(self, ledger: Version, paths: list[str]) -> FileClaim | None:
        """Return the pending claim or create one for ``paths``; None if there is nothing to load."""
        load_no = delivery_count(ledger) + 1
        folder = f"{self._claims}/{load_no:09d}"
        if not self._storage.exists(folder):
            if not paths:
                return None
            metadata = {"landing": self.landing.path, "paths": paths}
            self._storage.create_folder(
                folder, partial(self._storage.write_notes, notes=metadata)
            )
        return FileClaim(load_no, **self._storage.read_notes(folder))


def source_table(warehouse: Warehouse, table: str = SOURCE_TABLE) -> Table:
    """Return the table that holds the accepted rows from all ingested files."""
    schema = widen_schema(INGESTED_SALES, warehouse.added_columns)
    return warehouse.table("source", table, schema, _SOURCE_SEGMENT)


def rejected_lines_table(warehouse: Warehouse, table: str = SOURCE_TABLE) -> Table:
    return warehouse.table("quarantine", f"{table}_lines", REJECTED_LINES)


def ledger_table(warehouse: Warehouse, table: str = SOURCE_TABLE) -> Table:
    """Return the control table of each loaded file's counts, header, size and fingerprint."""
    return warehouse.table("control", f"{table}_files", LEDGER)


def delivery_count(ledger: Version) -> int:
    """Return the number of file batches in the ledger, which equals the latest ``load_no``."""
    return sum(batch.startswith(_DELIVERY_PREFIX) for batch in ledger.applied)


def ingest_files(warehouse: Warehouse, path: str, table: str = SOURCE_TABLE) -> Table:
    """Load a delimited file, or all new files in a folder, into the named source table.

    Columns are matched by header name. Invalid lines go to ``quarantine.<table>_lines`` with their
    location and rejection reason. Files changed since ingestion are reported by
    :meth:`Ingestion.review`. Neither case fails the job.
    """
    ingestion = Ingestion(warehouse, path, table)
    if ingestion.ledger.version().number:
        with scratch_scope(warehouse.spark):
            ingestion.review()
    ingestion.run()
    return ingestion.source


def export_to_database(
    warehouse: Warehouse, database: Database, table: str = SOURCE_TABLE
) -> None:
    """Append the ingested sales to the database table of the same name, exactly once per file.

    Spark tasks commit independently, so they write to a staging table. A single transaction then
    copies the rows to the target and records their files in ``<table>_files``. Only one export
    may run at a time. Columns added through schema evolution are not exported.
    """
    export_log_table = f"{table}_files"
    ingested = source_table(warehouse, table).read().select(*SALES.names, "file_name")
    # Adopted rows have no source file, so they are exported once under an empty file name.
    ingested = ingested.fillna("", "file_name")
    database.create(table, SALES)
    database.index(table, "date_id")
    database.create(export_log_table, build_schema(file_name=TEXT))
    with scratch_scope(warehouse.spark):
        to_export = join_lookup(
            ingested,
            materialize(database.read(export_log_table)),
            ["file_name"],
            "anti",
        )
        with database.staged(to_export) as staging:
            database.execute(
                copy_statement(staging, table, SALES.names),
                f"INSERT INTO {export_log_table} (file_name) SELECT DISTINCT file_name FROM {staging}",
            )


def quarantine_rejected_lines(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Quarantine the (file_name, line_no, line_text) rows that fail ingestion validation."""
    raw_lines = lines.selectExpr(
        "file_name AS part", "0 AS split", "line_no AS serial", "line_text"
    )
    layouts = materialize(infer_file_layouts(summarize_lines(raw_lines), F.col("part")))
    headers = layouts.select("file_name", F.col("header_serial").alias("line_no"))
    validated = validate_lines(raw_lines, layouts).withColumnRenamed(
        "serial", "line_no"
    )
    rejected = validated.filter(is_rejected())
    table = warehouse.table("quarantine", "rejected_lines")
    table.publish(
        _as_rejected_lines(rejected).join(headers, ["file_name", "line_no"], "anti")
    )
    return table


def _as_rejected_lines(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("verdict", "reason").select(*REJECTED_LINES.names)


def _read_claim_rows(table: Table, claim: FileClaim, files: DataFrame) -> DataFrame:
    """Read a claim's rows by batch, falling back to file names if the batch was compacted."""
    version = table.version()
    if claim.batch in version.batches:
        return version.folder.read([claim.batch])
    return join_lookup(
        version.read(), files.select("file_name").distinct(), ["file_name"], "semi"
    )


def _count_lines_by_file(
    files: DataFrame, loaded: DataFrame, rejected: DataFrame, *extra_aggs: Column
) -> DataFrame:
    counts = union_all(
        files,
        loaded.select("file_name", F.lit(1).alias("rows_loaded")),
        rejected.select("file_name", F.lit(1).alias("lines_rejected")),
    )
    return counts.groupBy("file_name").agg(
        *(sum_or_zero(c).alias(c) for c in _COUNT_COLUMNS), *extra_aggs
    )


def _validate_line_counts(entries: DataFrame) -> None:
    if mismatch := entries.filter("data_lines != rows_loaded + lines_rejected").first():
        raise TotalsMismatchError(f"lines are unaccounted for: {mismatch.asDict()}")

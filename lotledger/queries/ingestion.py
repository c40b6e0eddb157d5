"""Queries that load delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.corrections import apply_line_corrections
from lotledger.plans.ingest import Ingestion, ingest_files, quarantine_rejected_lines
from lotledger.queries.shared_sql import (
    DATA_LINES,
    LATEST_CORRECTED_LINES,
    SALE_COLUMNS,
    data_lines_sql,
)
from lotledger.queries.snapshot import Snapshot
from lotledger.reports.deliveries import find_duplicate_files
from lotledger.sources.filesystem import FileSystem
from lotledger.sources.landing import write_files


def ingest_sales_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source table after ingesting valid landing file lines, mapped by header name."""
    snapshot = Snapshot(spark, sf_dir)
    return (
        ingest_files(snapshot.warehouse(), snapshot.landing_folder())
        .read()
        .drop("load_no")
    )


INGEST_SALES_FILES_SQL = (
    f"SELECT {SALE_COLUMNS}, file_name FROM {DATA_LINES} WHERE reason IS NULL"
)


def ingest_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected lines with file name, line number and reason, for the sender to correct."""
    snapshot = Snapshot(spark, sf_dir)
    return quarantine_rejected_lines(snapshot.warehouse(), snapshot.lines()).read()


INGEST_REJECTED_LINES_SQL = f"""
    SELECT file_name, line_no, reason, line_text FROM {DATA_LINES} WHERE reason IS NOT NULL"""


def ingest_changed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each file as new, unchanged or changed after all are resent with corrections."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse()
    with FileSystem(spark, warehouse.root).temporary_folder(
        warehouse.root
    ) as landing_dir:
        write_files(snapshot.lines(), landing_dir)
        ingest_files(warehouse, landing_dir)

    write_files(
        apply_line_corrections(snapshot.lines(), snapshot.corrected_lines()),
        landing_dir,
    )
    ingestion = Ingestion(warehouse, landing_dir)
    status_df = ingestion.review()
    ingestion.run()
    counts_df = (
        ingestion.source.read()
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_loaded"))
    )
    return status_df.join(counts_df, "file_name", "left").fillna(0, "rows_loaded")


INGEST_CHANGED_FILES_SQL = f"""
    WITH offered AS (
        SELECT file_name, line_no, l.line_text AS old_text,
            coalesce(c.line_text, l.line_text) AS line_text
        FROM csv_lines l FULL JOIN {LATEST_CORRECTED_LINES} c USING (file_name, line_no)),
    taken AS (
        FROM csv_lines UNION ALL BY NAME
        SELECT file_name, line_no, line_text FROM offered ANTI JOIN csv_lines USING (file_name)),
    loaded AS (
        SELECT file_name, count(*) AS row_count FROM {data_lines_sql("taken")}
        WHERE reason IS NULL GROUP BY ALL)
    SELECT file_name,
        CASE WHEN count(old_text) = 0 THEN 'new'
            WHEN bool_and(old_text IS NOT DISTINCT FROM line_text) THEN 'unchanged'
            ELSE 'changed' END AS status,
        sum(strlen(old_text) + 1)::BIGINT AS bytes_before,
        sum(strlen(line_text) + 1)::BIGINT AS bytes_now, coalesce(max(row_count), 0) AS rows_loaded
    FROM offered LEFT JOIN loaded USING (file_name) GROUP BY file_name"""


def resent_sales_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate landing files resent under a new name, which would double-count sales."""
    return find_duplicate_files(Snapshot(spark, sf_dir).lines())


RESENT_SALES_FILES_SQL = r"""
    WITH files AS (
        SELECT file_name, list_sort(list(body)) AS content
        FROM (SELECT file_name, regexp_replace(line_text, '\r$', '') AS body FROM csv_lines)
        WHERE body <> '' GROUP BY file_name HAVING count(*) > 1)
    SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_name,
        len(content) - 1 AS data_lines
    FROM files QUALIFY file_name <> original_name"""

"""Read and write text files in a landing directory.

A file is identified by its path relative to that directory. A file too large for a single writer
may arrive as a ``file_name=<name>`` directory of part files, concatenated in name order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.filesystem import FileSystem, escape_glob

# By default, a file stream ignores files last modified over a week before its newest file.
UNLIMITED_FILE_AGE = "36500d"

_PART_FILE_PATTERN = r"\Afile_name=([^/]*)/[^/]*\z"
_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write (file_name, line_no, line_text) rows as text files, splitting large ones into parts."""
    sort_columns = ["file_name", "line_no"]
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        output_dir
    )


class LandingZone:
    """A single input file or a directory of input files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        fs = FileSystem(spark, path)
        self.path = fs.qualified(path)
        absolute_path = fs.absolute(path)
        base_dir = (
            absolute_path if fs.is_folder(path) else posixpath.dirname(absolute_path)
        )
        self._depth = base_dir.rstrip("/").count("/") + 1

    def list_files(self, paths: Sequence[str] = ()) -> DataFrame:
        """List each part file's file_name, path and length without reading its contents.

        Lists the whole landing zone if ``paths`` is empty.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return self._named(
            reader.load([escape_glob(path) for path in paths or [self.path]])
        )

    def watch_files(self, files_per_batch: int) -> DataFrame:
        """Stream the output of :meth:`list_files`, emitting each part file as it arrives."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return self._named(
            reader.option("maxFileAge", UNLIMITED_FILE_AGE).load(self.path)
        )

    def read_lines(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files as one (part, split, serial, line_text) row per line.

        Large files are split across tasks. LF is the only line separator.
        """
        reader = self.spark.read.schema("line_text string")
        return reader.text([escape_glob(path) for path in paths], lineSep="\n").select(
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            "line_text",
        )

    def file_name(self, path_column: str = "part") -> Column:
        """Derive the logical file name from a part file's path. Too expensive to run per line."""
        path = self._relative_path(path_column)
        partition_value = F.regexp_extract(path, _PART_FILE_PATTERN, 1)
        name = _unescape(F.replace(partition_value, F.lit(_EMPTY_PARTITION_VALUE)))
        return F.when(partition_value == "", path).otherwise(name)

    def _named(self, files_df: DataFrame) -> DataFrame:
        path_column = "_metadata.file_path"
        is_part_file = self._relative_path(path_column).rlike(_PART_FILE_PATTERN)
        parent_dir = F.regexp_replace("path", r"/[^/]*\z", "")
        path = F.when(is_part_file, parent_dir).otherwise(F.col("path")).alias("path")
        return files_df.select(
            self.file_name(path_column).alias("file_name"), path, "length"
        )

    def _relative_path(self, path_column: str) -> Column:
        prefix_pattern = f"{_SCHEME_AND_HOST}(?:[^/]*/){{{self._depth}}}"
        return _unescape(F.regexp_replace(path_column, prefix_pattern, ""))


def _unescape(text: Column) -> Column:
    """Decode percent-encoding, preserving plus signs because they are literal in paths."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

"""Parse and validate the lines of delimited files as typed sales records.

Each input row has ``line_text`` and is ordered by :data:`POSITION_COLUMNS`: the stored file
``part``, the input ``split`` of that part read by one task, and a ``serial`` that increases within
the split.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.delimited import split_fields, parse_integer
from lotledger.functions.sales import sum_or_zero
from lotledger.operators.lookup import join_lookup
from lotledger.schemas import HEADER_NAMES, MAX_LENGTHS, SALES, TEXT
from lotledger.scratch import materialize

POSITION_COLUMNS = ["part", "split", "serial"]
ACCEPTED = "accepted"
BLANK = "blank"

_BYTE_ORDER_MARK = "\ufeff"
_NUMERIC_COLUMN_TYPES = {
    field.name: field.dataType for field in SALES if field.dataType != TEXT
}


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Add a ``line_hash``, keeping the text only for blank lines and possible headers.

    All other lines get the same placeholder text, so they can be aggregated without a sort.
    """
    keep_text = F.col("line_text").contains(HEADER_NAMES["branch_id"]) | _is_blank(
        "line_text"
    )
    summary_text = F.when(keep_text, F.col("line_text")).otherwise("...")
    return lines.withColumns(
        {"line_hash": F.xxhash64("line_text"), "line_text": summary_text}
    )


def infer_file_layouts(
    line_summaries: DataFrame,
    file_name: Column,
    added_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer each file's layout from its first line. ``file_name`` maps a line's part to its file.

    ``data_lines`` counts the non-blank lines after the ``header``.
    """
    first_line = F.col("first")
    return with_layout(
        line_summaries.groupBy("part", "split", "line_text")
        .agg(F.min("serial").alias("serial"), F.count("*").alias("lines"))
        .groupBy(file_name.alias("file_name"))
        .agg(
            F.array_sort(F.collect_set("part")).alias("parts"),
            F.min(F.struct(*POSITION_COLUMNS, "line_text")).alias("first"),
            sum_or_zero(F.when(~_is_blank("line_text"), F.col("lines"))).alias("lines"),
        )
        .select(
            "file_name",
            "parts",
            first_line["line_text"].alias("header"),
            first_line["serial"].alias("header_serial"),
            (F.col("lines") - (~_is_blank("first.line_text")).cast("int")).alias(
                "data_lines"
            ),
        ),
        added_columns,
    )


def with_layout(
    files: DataFrame, added_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add each header's field count (``width``) and zero-based sales column indexes (``places``).

    ``places`` is null if any sales column is missing. The indexes of ``added_columns`` follow, with
    -1 for a missing one. A leading byte order mark is stripped from the first column name.
    """
    header_fields = split_fields(
        F.regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}+", "")
    )
    expected_headers = F.lit(
        [*(HEADER_NAMES[name] for name in SALES.names), *(added_columns or {}).values()]
    )
    indexes = F.transform(
        expected_headers,
        lambda header: F.array_position("names", header).cast("int") - 1,
    )
    has_required_columns = F.array_min(F.slice(indexes, 1, len(SALES))) >= 0
    layout = {
        "width": F.array_size("names"),
        "places": F.when(has_required_columns, indexes),
    }
    return files.withColumn("names", header_fields).withColumns(layout).drop("names")


def compute_file_fingerprints(
    line_summaries: DataFrame, file_name: Column
) -> DataFrame:
    """Compute an order-sensitive 64-bit ``fingerprint`` of each file's lines.

    The result does not depend on how the file is split into parts. Serials are only comparable
    within one scan, so ``line_summaries`` must be materialized.
    """
    file_window = Window.partitionBy("file_name").orderBy("part", "split")
    split_offsets = (
        line_summaries.groupBy("part", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .withColumn("file_name", file_name)
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last"))
    )
    positional_hash = F.xxhash64(F.col("serial") + F.col("shift"), "line_hash")
    return (
        join_lookup(line_summaries, materialize(split_offsets), ["part", "split"])
        .groupBy("file_name")
        .agg(F.bit_xor(positional_hash).alias("fingerprint"))
    )


def validate_lines(
    lines: DataFrame, layouts: DataFrame, added_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate lines against their file's layout, replacing part with file_name and part_no."""
    part_layouts = layouts.select(
        "file_name", "width", "places", F.posexplode("parts").alias("part_no", "part")
    )
    position_columns = ["file_name", "part_no", "split", "serial"]
    return validate_lines_with_layout(
        join_lookup(lines, part_layouts, ["part"]), position_columns, added_columns
    )


def validate_lines_with_layout(
    lines: DataFrame, position_columns: Sequence[str], added_columns: Sequence[str]
) -> DataFrame:
    """Parse lines that already have their file's layout into sales columns and add a ``verdict``.

    The verdict is 'accepted', 'blank' or the first failed check: 'header', 'quoting',
    'field_count', 'number' or 'length'. A header line has text in its numeric fields, so it is
    never accepted. Malformed input never raises. ``position_columns`` are passed through.
    """
    raw_columns = {
        name: F.nullif(F.get("fields", F.get("places", index)), F.lit(""))
        for index, name in enumerate([*SALES.names, *added_columns])
    }
    numeric_columns = {
        f"{name}_number": parse_integer(F.col(name), dtype)
        for name, dtype in _NUMERIC_COLUMN_TYPES.items()
    }
    has_invalid_number = _any(
        F.isnotnull(name) & F.isnull(f"{name}_number") for name in _NUMERIC_COLUMN_TYPES
    )
    exceeds_max_length = _any(
        F.length(name) > limit for name, limit in MAX_LENGTHS.items()
    )
    validation_status = (
        F.when(_is_blank("line_text"), BLANK)
        .when(F.isnull("places"), "header")
        .when(F.isnull("fields"), "quoting")
        .when(F.array_size("fields") != F.col("width"), "field_count")
        .when(has_invalid_number, "number")
        .when(exceeds_max_length, "length")
        .otherwise(ACCEPTED)
    )
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_columns)
        .withColumns(numeric_columns)
        # Explode blocks predicate pushdown, which would repeat the parsing in each verdict filter.
        .withColumn("verdict", F.explode(F.array(validation_status)))
        .withColumns({name: F.col(f"{name}_number") for name in _NUMERIC_COLUMN_TYPES})
        .select(*position_columns, "line_text", *raw_columns, "verdict")
    )


def is_rejected() -> Column:
    """Return a predicate matching lines that failed validation."""
    return ~F.col("verdict").isin(ACCEPTED, BLANK)


def add_line_numbers(
    selected_lines: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Add a one-based, per-file line_no to ``selected_lines``, a subset of ``validated_lines``.

    Lines are counted per split to avoid shuffling a whole file to one task. Serials must be
    consecutive and are only comparable within one scan, so ``validated_lines`` must be materialized.
    """
    split_keys = ["file_name", "part_no", "split"]
    file_window = Window.partitionBy("file_name").orderBy("part_no", "split")
    offset = F.sum(F.count("*")).over(file_window) - F.max("serial")
    split_offsets = validated_lines.groupBy(*split_keys).agg(offset.alias("shift"))
    line_no = F.col("serial") + F.col("shift")
    return selected_lines.join(split_offsets, split_keys, "left").select(
        *selected_lines.columns, line_no.alias("line_no")
    )


def _is_blank(column: str) -> Column:
    return F.col(column).isin("", "\r")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)

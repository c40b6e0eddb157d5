"""Web archives (WARC 1.1) with per-record compression and a shared dictionary.

A Zstandard dictionary is trained on a sample of the records and stored in a skippable frame at the
start of every file. This keeps files self-contained and allows random access by record offset,
while markup common to all pages takes almost no space.

Files are written with Spark's text writer, so any storage backend works and failed tasks leave no
partial files. The newline that the writer appends becomes the payload of a final skippable frame.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.frames import (
    BATCH_SIZE,
    Columns,
    map_partitions,
    null_to_empty,
    stored,
)
from lotledger.operators.lookup import join_lookup
from lotledger.sources.filesystem import FileSystem, escape_glob

# The magic numbers of Zstandard's skippable frames; the format reserves one for the dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.zst"

_DICTIONARY_BYTES = 112_640
# Large records compress well without a dictionary, and excluding them bounds the sample's memory.
_MAX_SAMPLED_BYTES = 32_768
_READ_BYTES = 16_384

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, revisited_id string, "
    "page_id long, url string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    sample_size: int = 2000,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one record per (page_id, url, html) row to a new ``folder``, published atomically.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id becomes the response record and the others become revisit records. If all their ids
    are null, all are responses. Duplicate rows each get a record. Null html is written as empty,
    a missing URL becomes ``about:blank``, and spaces, control and non-ASCII characters in URLs
    are percent-encoded.

    The dictionary is trained on at most ``sample_size`` records; if there are too few, records are
    compressed without one. Output rolls over to a new file at ``archive_bytes``.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        null_to_empty("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = stored(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    dictionary = _train_dictionary(records, date, sample_size, level)
    partition_fn = partial(
        _build_archives,
        date=date,
        dictionary=dictionary,
        limit=archive_bytes,
        level=level,
    )
    archives = map_partitions(
        join_lookup(records, originals, ["digest"]), partition_fn, "content binary"
    )

    def write_to_staging(staging_dir: str) -> None:
        writer = archives.select(F.col("content").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            staging_dir, compression="none", lineSep="\n"
        )
        for index, name in enumerate(fs.names(staging_dir, "part-")):
            fs.rename(
                f"{staging_dir}/part-{name}",
                f"{staging_dir}/pages-{index:06d}{_SUFFIX}",
            )

    if not fs.create_folder(folder, write_to_staging):
        raise FileExistsError(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from ``folder``; each task loads one file at a time.

    Returns (archive, offset, record_type, record_id, revisited_id, page_id, url, payload). A
    revisit's payload is empty until :func:`resolve_revisits` fills it in.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_SUFFIX}")
    archives = reader.load(escape_glob(folder)).select("path", "content")
    return map_partitions(archives, _read_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id becomes ``refers_to``."""
    records = stored(records)
    response = F.struct("page_id", *columns).alias("response")
    revisited = stored(
        records.select(F.col("record_id").alias("revisited_id"), response)
        .join(records.select("revisited_id").distinct(), "revisited_id", "semi")
        .dropDuplicates(["revisited_id"])
    )
    is_revisit = F.isnotnull("revisited_id")
    response_columns = {name: F.col("response")[name] for name in columns}
    revisits = join_lookup(
        records.filter(is_revisit), revisited, ["revisited_id"]
    ).withColumns(response_columns)
    resolved = revisits.withColumn("refers_to", F.col("response.page_id")).drop(
        "response"
    )
    return resolved.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_page_record(page: Mapping, date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["payload"]
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            date, page["url"] if page_id is None else page_id, digest
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if page.get("original_id") in (None, page_id):
        block += payload
    else:
        warc_headers["WARC-Type"] = "revisit"
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(date, page["original_id"], digest)
    return (
        _serialize_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _train_dictionary(
    records: DataFrame, date: str, sample_size: int, level: int
) -> bytes:
    num_buckets = max(records.count() // sample_size, 1)
    is_sampled = F.pmod(F.xxhash64("page_id", "url"), F.lit(num_buckets)) == 0
    sample = records.filter(
        is_sampled & (F.length("payload") + F.length("url") <= _MAX_SAMPLED_BYTES)
    )
    pages = sample.limit(sample_size).toArrow().to_pylist()
    try:
        samples = [_serialize_page_record(page, date) for page in pages]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archives(
    batches: Iterator[pa.RecordBatch],
    date: str,
    dictionary: bytes,
    limit: int,
    level: int,
) -> Iterator[Columns]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    dictionary_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )
    header = dictionary_frame if dictionary else b""
    trailer = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC_RANGE[0], len("\n"))
    frames = bytearray()
    for batch in batches:
        for page in batch.to_pylist():
            frames += compressor.compress(_serialize_page_record(page, date))
            if len(frames) >= limit:
                yield {"content": [header + frames + trailer]}
                frames.clear()
    if frames:
        yield {"content": [header + frames + trailer]}


def _iter_frames(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(content):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, content, position)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            position += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == _DICTIONARY_FRAME_MAGIC:
                dictionary = bytes(content[position - size : position])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame = decompressor.decompressobj()
        offset = position
        parts = []
        while not frame.eof:
            if not (chunk := content[position : position + _READ_BYTES]):
                raise ValueError(f"the archive ends within the record at byte {offset}")
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield offset, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    block = body[: int(fields["content-length"])]
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "revisited_id": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "payload": block.partition(_BLANK_LINE)[2],
    }


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in _iter_frames(memoryview(content.as_buffer())):
                if (row := _parse_record(record))["record_type"] in (
                    "response",
                    "revisit",
                ):
                    rows.append(row | {"archive": path, "offset": offset})
                    buffered_bytes += len(record)
                if buffered_bytes >= BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)

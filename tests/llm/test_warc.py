"""Test WARC archives by reading them back with the library and directly with Zstandard."""

from __future__ import annotations

import struct
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException, SparkRuntimeException

from lotledger.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.support import collect_multiset, inject_failure, create_df

# All URLs and pages in this module are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> tuple[Path, list[tuple]]:
    """Archive pages that share most of their markup and return the folder and input rows."""
    rng = Random(0)
    folder = tmp_path_factory.mktemp("site") / "archives"
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(rng, 60)
    )
    bodies = (" ".join(generate_words(rng, 40)) for _ in range(600))
    rows = [
        (n, f"http://a.example/{n}", f"{menu}<p>{body}")
        for n, body in enumerate(bodies)
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    write_archives(pages_df, str(folder), CAPTURE_TIME, archive_bytes=50_000)
    return folder, rows


def test_pages_round_trip_across_multiple_archives(spark, site):
    folder, rows = site
    assert len(list(folder.glob("*.warc.zst"))) > 1
    records = collect_multiset(
        read_archives(spark, str(folder)), "page_id", "url", "payload"
    )
    assert records == Counter(
        (page_id, url, html.encode()) for page_id, url, html in rows
    )


def test_record_decompresses_with_only_offset_and_embedded_dictionary(spark, site):
    folder, rows = site
    row = read_archives(spark, str(folder)).filter("page_id = 333").first()
    content = (folder / Path(row.archive).name).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D

    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
    record = decompressor.decompress(content[row.offset :])
    header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Date: 2025-03-01T12:00:00Z" in header
    assert header.endswith(b"Content-Length: %d" % len(block))
    assert block.endswith(b"\r\n\r\n" + rows[333][2].encode())
    compressed_size = len(content) - row.offset - len(decompressor.unused_data)
    assert compressed_size < len(zstandard.compress(record)) / 2


def test_archive_is_valid_zstandard_stream(site):
    record_count = 0
    for content in map(Path.read_bytes, site[0].glob("*.warc.zst")):
        _, dict_size = struct.unpack_from("<II", content)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        )
        record_count += (
            decompressor.stream_reader(content, read_across_frames=True)
            .read()
            .count(b"WARC/1.1")
        )
    assert record_count == len(site[1])


def test_truncated_archive_raises(spark, site, tmp_path):
    archive_path = next(site[0].glob("*.warc.zst"))
    (tmp_path / archive_path.name).write_bytes(archive_path.read_bytes()[:-30])
    with pytest.raises(PythonException, match="ends within the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_large_duplicate_payloads_become_revisits_of_max_page_id(cluster, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_warc = "\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        nested_warc,
    ]
    rows = [*enumerate(htmls), (1, large_html), (2, large_html), (None, large_html)]
    urls = {0: None, 3: "http://a.example/é x\r\nWARC-Type: forged"}
    pages_df = create_df(
        cluster,
        [(n, urls.get(n, "http://a.example/"), html) for n, html in rows],
        PAGES_SCHEMA,
    )
    write_archives(
        with_conflicting_columns(pages_df, "payload", "digest"),
        f"{tmp_path}/a[1]",
        CAPTURE_TIME,
    )

    records_df = read_archives(cluster, f"{tmp_path}/a[1]")
    assert collect_multiset(
        records_df.filter("record_type = 'revisit'"), "payload"
    ) == {b"": 4}
    assert set(collect_multiset(records_df.filter("page_id IN (0, 3)"), "url")) == {
        "about:blank",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    }
    resolved_df = resolve_revisits(records_df, "payload")
    assert collect_multiset(resolved_df, "page_id", "payload", "refers_to") == Counter(
        (n, (html or "").encode(), 2 if html == large_html and n != 2 else None)
        for n, html in rows
    )


def test_write_is_atomic_and_never_overwrites(spark, tmp_path):
    pages_df = create_df(spark, [(1, None, "a"), (2, None, "b")], PAGES_SCHEMA)
    folder = str(tmp_path / "pages")
    with pytest.raises(SparkRuntimeException):
        write_archives(inject_failure(pages_df, "page_id = 2"), folder, CAPTURE_TIME)
    write_archives(pages_df, folder, CAPTURE_TIME)
    with pytest.raises(FileExistsError):
        write_archives(pages_df.limit(1), folder, CAPTURE_TIME)
    assert collect_multiset(read_archives(spark, folder), "payload") == {
        b"a": 1,
        b"b": 1,
    }


def test_empty_input(spark, tmp_path):
    write_archives(create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none", CAPTURE_TIME)
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/none")).collect() == []

"""Tests for per-host boilerplate removal, using handwritten cases and a pure Python reference."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from lotledger.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_multiset, create_df

# All URLs and pages in this module are synthetic.
PAGES_SCHEMA = "page_id long, url string, text string"


def test_extracts_visible_text_lines_from_html(spark):
    html = (
        '<!DOCTYPE html><title>T</title><style>p{}</style><SCRIPT>a="</p>"</script><!-- <p>c -->'
        '<ul><li><a href="/">Home</a></li></ul><p>1 < 2 &amp;lt; <b>three</b><br/>four<script>open'
    )
    texts_df = create_df(spark, zip([html, None, ""]), "html string").select(
        extract_visible_text(F.col("html"))
    )
    assert set(collect_multiset(texts_df)) == {
        "T\nHome\n1 < 2 &lt; three\nfour",
        None,
        "",
    }


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://User@A.Example:8080/x?y=//z": "a.example",
        "http://a.example#b@c": "a.example",
        "//[::1]:80/": "[::1]",
        "a.example/path": None,
        "file:///path": None,
        None: None,
    }
    urls_df = create_df(spark, zip(expected_hosts), "url string")
    assert (
        dict(urls_df.select("url", extract_host(F.col("url"))).collect())
        == expected_hosts
    )


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "http://a.example/1", "menu\nhalf\n\n own \nmenu"),
        (2, "http://A.example/2", " menu\r\nhalf\n"),
        (3, "https://a.example/3", "menu\ntwice\ntwice\ntwice"),
        (4, "http://a.example/4", None),
        (5, "http://b.example/", "menu"),
        (6, None, "menu"),
        (None, "http://c.example/", "same"),
        (None, "http://c.example/", "same"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "host", "row", "lines", "key"
    )
    assert collect_multiset(drop_boilerplate(pages_df, max_ratio=0.5, min_pages=2)) == {
        (1, "a.example", 5, 2, "half\n\n own "): 1,
        (2, "a.example", 3, 1, "half\n"): 1,
        (3, "a.example", 4, 1, "twice\ntwice\ntwice"): 1,
        (4, "a.example", 0, 0, ""): 1,
        (5, "b.example", 1, 0, "menu"): 1,
        (6, None, 1, 0, "menu"): 1,
        (None, "c.example", 1, 1, ""): 2,
    }


def test_matches_reference_with_skewed_host_and_long_page(cluster):
    rng = Random(0)
    hosts = rng.choices(["hot"] * 5 + list("abcde"), k=300)
    page_lines = [
        [f"line {int(rng.paretovariate(0.5))}" for _ in range(12)] for _ in hosts
    ]
    page_lines[0] = [f"line {i % 50_000}" for i in range(100_000)]
    pages_per_host = Counter(hosts)
    pages_per_line = Counter(
        (host, line) for host, page in zip(hosts, page_lines) for line in set(page)
    )
    boilerplate = {
        key
        for key, num_pages in pages_per_line.items()
        if num_pages >= 3 and num_pages / pages_per_host[key[0]] > 0.1
    }

    rows, expected = [], {}
    for page_id, (host, page) in enumerate(zip(hosts, page_lines)):
        rows.append((page_id, f"http://{host}/{page_id}", "\n".join(page)))
        expected[page_id] = "\n".join(
            line for line in page if (host, line) not in boilerplate
        )
    cleaned_df = drop_boilerplate(create_df(cluster, rows, PAGES_SCHEMA), max_ratio=0.1)
    assert (
        boilerplate and dict(cleaned_df.select("page_id", "text").collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(create_df(spark, [], PAGES_SCHEMA)).collect() == []

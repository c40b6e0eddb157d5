"""Remove boilerplate lines repeated across a site's pages, using only DataFrame operations.

Lines are counted per host as 64-bit hashes. The counts are partitioned by line rather than by host
alone, so even a site with a third of all pages causes no skew. Page text is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import disable_broadcast, null_to_empty, stored
from lotledger.llm.words import WHITESPACE
from lotledger.operators.lookup import join_lookup

# HTML elements whose tags are treated as line breaks.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|"
    "hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_BLOCK_TAG = rf"(?i)</?(?:{_BLOCK_ELEMENTS})\b[^<>]*+>"
_OTHER_TAG = r"<[a-zA-Z/!?][^<>]*+>"

# Common HTML entities; others are left as is. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_visible_text(html: Column) -> Column:
    """Extract page text, one line per block element, without markup, scripts or empty lines."""
    for pattern, replacement in (
        (_HIDDEN_CONTENT, ""),
        (_BLOCK_TAG, "\n"),
        (_OTHER_TAG, ""),
    ):
        html = F.regexp_replace(html, pattern, replacement)
    for entity, character in _HTML_ENTITIES.items():
        html = F.replace(html, F.lit(entity), F.lit(character))
    return F.array_join(F.array_remove(F.split(html, "\n"), ""), "\n")


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host, without user info or port. Null if there is no host."""
    pattern = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def drop_boilerplate(
    pages_df: DataFrame, max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of a host's pages.

    Takes (page_id, url, text) and returns (page_id, host, n_lines, n_dropped, text) for every row.
    Remaining lines keep their order and spacing. Lines are trimmed for comparison and counted
    once per page. Blank lines are kept, as are lines on fewer than ``min_pages`` pages so that
    small sites are not emptied. Every row counts as a page, including duplicates and rows with a
    null id. Pages without a host are left unchanged. An empty or null text has no lines.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"not a share of pages: {max_ratio}")
    texts_df = pages_df.select(
        "page_id", extract_host(F.col("url")).alias("host"), null_to_empty("text")
    )
    # Materialize to keep the generated row ids stable; page ids may be null or duplicated.
    texts_df = stored(texts_df.withColumn("row", F.monotonically_increasing_id()))
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    with_host_df = texts_df.filter(F.isnotnull("host"))

    hashed_df = with_host_df.select(
        "row", "host", F.transform(lines, _hash_line).alias("keys")
    )
    frequent_df = _find_frequent_lines(hashed_df, max_ratio, min_pages)
    occurrences_df = hashed_df.select(
        "row", "host", F.posexplode_outer("keys").alias("place", "key")
    )
    dropped_df = (
        join_lookup(
            occurrences_df.filter(F.isnotnull("key")),
            frequent_df,
            ["host", "key"],
            "semi",
        )
        .groupBy("row")
        .agg(F.collect_list("place").alias("dropped"))
    )

    dropped_indices = F.coalesce("dropped", F.array())
    kept_indices = F.array_except(F.transform("lines", lambda _, i: i), dropped_indices)
    return (
        texts_df.join(disable_broadcast(dropped_df), "row", "left")
        .withColumn("lines", lines)
        .select(
            "page_id",
            "host",
            F.size("lines").cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
            F.array_join(
                F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
        )
    )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    hashed_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (host, key) pairs that identify boilerplate lines."""
    counts_df = stored(
        hashed_df.select("host", F.explode_outer(F.array_distinct("keys")).alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("pages"))
        .filter(F.isnotnull("key") & (F.col("pages") >= min_pages))
    )
    totals_df = stored(hashed_df.groupBy("host").agg(F.count("*").alias("host_pages")))
    stats_df = join_lookup(counts_df, totals_df, ["host"])
    return stored(
        stats_df.filter(stats_df.pages / stats_df.host_pages > max_ratio).select(
            "host", "key"
        )
    )

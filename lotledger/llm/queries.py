"""Query entry points for the corpus operators, each taking a session and a Parquet directory.

The directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables. Each query
runs one operator over a full table, and returns digests in place of large texts and token ids.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.boilerplate import drop_boilerplate, extract_visible_text
from lotledger.llm.bpe import Vocabulary, decode, encode, get_tokenizer_path
from lotledger.llm.exact_duplicates import DigestIndex
from lotledger.llm.near_duplicates import near_duplicate_groups
from lotledger.llm.neighbours import NeighbourIndex
from lotledger.llm.packing import (
    tokenize_into_pieces,
    estimate_piece_count,
    pack_pieces,
)
from lotledger.llm.repeats import remove_spans, find_repeated_spans
from lotledger.llm.toxicity import DEFAULT_THRESHOLD, fit_classifier, classify_toxicity
from lotledger.llm.warc import read_archives, resolve_revisits, write_archives
from lotledger.scratch import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), threshold=0.85)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them again."""
    vocabulary = Vocabulary.read(get_tokenizer_path(RANK_FILE))
    encoded = encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary
    )
    ids_as_text = F.array_join(F.col("ids").cast("array<string>"), " ")
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(ids_as_text, 256),
    }
    decoded = decode(encoded.withColumns(summary_cols), vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    documents = read_table(spark, sf_dir, "documents")
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return classify_toxicity(
        documents, train_labels, fit_classifier(documents, train_labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines found on over 1% of its site's pages."""
    pages = read_table(spark, sf_dir, "pages")
    return drop_boilerplate(
        pages.withColumn("text", extract_visible_text(F.col("html")))
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all documents into a new digest index and flag the one kept per duplicate group."""
    index = DigestIndex(spark, scratch_folder(spark, "digests"))
    dedup_results = index.admit(read_table(spark, sf_dir, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = tokenize_into_pieces(documents, get_tokenizer_path(TOKENIZER_FILE))
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, estimate_piece_count(documents))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 20-word windows that repeat an earlier occurrence, and hash the remaining text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = remove_spans(documents, find_repeated_spans(documents, window=20))
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return cleaned.withColumn("kept_sha256", F.sha2(normalized_text, 256)).drop("text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each record."""
    folder = scratch_folder(spark, "archives")
    write_archives(
        read_table(spark, sf_dir, "pages"), folder, datetime.now(timezone.utc)
    )
    records = read_archives(spark, folder)
    summary_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    summaries = records.withColumns(summary_cols).drop(
        "archive", "offset", "url", "payload"
    )
    resolved = resolve_revisits(summaries, *summary_cols)
    return resolved.select("page_id", *summary_cols, "record_type", "refers_to")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )

"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that a toxic document is never the copy retained by deduplication.
Exact, fuzzy and substring deduplication follow, in order of increasing cost. The remaining
documents are tokenized and packed.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Null texts are treated as empty, and rows without an id are dropped. Duplicate rows are kept or
dropped together until exact deduplication reduces them to one. Other columns are passed through
until the packing stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.bpe import get_tokenizer_path
from lotledger.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from lotledger.llm.frames import stored
from lotledger.llm.near_duplicates import drop_near_duplicates
from lotledger.llm.packing import (
    tokenize_into_pieces,
    estimate_piece_count,
    pack_pieces,
)
from lotledger.llm.queries import TOKENIZER_FILE, read_table
from lotledger.llm.repeats import drop_repeated_spans
from lotledger.llm.toxicity import drop_toxic
from lotledger.scratch import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is at or above the threshold for their language."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_folder(spark, "digests"))
    )


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words, and drop emptied documents."""
    return drop_repeated_spans(docs, window=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a 2048-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER_FILE)),
        estimate_piece_count(docs),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_fuzzy),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Remove passages that already occur earlier in the corpus.

A window is a fixed number of consecutive words in one document. It is repeated if the same words
also occur in a document with a smaller id, or start earlier in the same document. Words are split
on ASCII whitespace and compared exactly.

Most text is unique, and its suffixes would branch off well before the minimum repeat length. A
prefilter with no false negatives discards them. A suffix tree over the remaining text identifies
the repeated windows, which are then merged into maximal repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    parent_indices,
    concat_ranges,
)
from lotledger.llm.frames import (
    Columns,
    add_columns,
    disable_broadcast,
    select_texts_with_id,
    materialize_and_cleanup,
    map_texts,
    null_to_empty,
    stored,
)
from lotledger.llm.suffix_trees import PASSAGE_SCHEMA, find_repeated_suffixes
from lotledger.llm.words import Words, hash_ngrams, split_words
from lotledger.runtime import unique_token


@materialize_and_cleanup
def find_repeated_spans(
    documents: DataFrame, window: int = 50, group_size: int = 400_000
) -> DataFrame:
    """Return maximal repeats as (doc_id, start, stop): 0-based word offsets, ``stop`` exclusive.

    The spans cover exactly the words of repeated windows, so the first occurrence of a passage is
    excluded. Rows with a null id are ignored. Rows sharing an id are treated as one document, not
    as repeats of each other. ``group_size`` is the number of suffixes a task holds in memory.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = select_texts_with_id(documents)
    candidates = texts.join(
        _collect_spans_per_document(_find_candidate_spans(texts, window), "spans"),
        "doc_id",
    )
    passages = stored(
        map_texts(candidates, partial(_extract_passages, window=window), PASSAGE_SCHEMA)
    )
    runs = find_repeated_suffixes(passages, window, group_size)
    return _merge_spans(
        runs.withColumn("stop", runs.start + runs.suffixes + window - 1)
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove disjoint word spans from ``text``, and add ``n_words`` and ``n_removed``.

    All rows and other columns are preserved, and text without spans is unchanged. Each span is
    removed with its trailing whitespace, so the words on either side stay separated.
    """
    column = f"spans_{unique_token()}"
    texts = documents.withColumn("text", null_to_empty("text"))
    texts_with_spans = texts.join(
        _collect_spans_per_document(spans, column), "doc_id", "left"
    )
    added_schema = "text string, n_words long, n_removed long"
    return add_columns(
        texts_with_spans,
        partial(_remove_spans_from_batch, column=column),
        added_schema,
        drop=[column],
    )


def drop_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return rows with a non-null id, with the same columns and their maximal repeats removed.

    Documents consisting entirely of repeats are dropped; those that had no words are kept.
    """
    other_columns = documents.drop("doc_id", "text").columns
    # Alias the other columns so they cannot collide with the temporary count columns.
    aliases = {name: f"column_{index}" for index, name in enumerate(other_columns)}
    aliased = documents.toDF(*(aliases.get(name, name) for name in documents.columns))
    cleaned = remove_spans(
        aliased.filter(F.isnotnull("doc_id")), find_repeated_spans(aliased, window)
    )
    remaining = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select(*aliased.columns).toDF(*documents.columns)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans covering all occurrences of repeated windows, with few false positives."""
    schema = "minimizer long, is_shared boolean, doc_id long, start int, stop int"
    # Sort so that a retried task produces the same batches and salts the same runs.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    runs = map_texts(sorted_texts, partial(_minimizer_runs, window=window), schema)
    is_shared = F.col("is_shared") | (
        F.count("*").over(Window.partitionBy("minimizer")) > 1
    )
    return stored(
        _merge_spans(runs.withColumn("is_shared", is_shared).filter("is_shared"))
    )


def _minimizer_runs(batch: pa.RecordBatch, window: int) -> Columns:
    """Group windows into runs whose minimum n-gram hash (minimizer) is at the same positions.

    Identical windows share a minimizer and never fall in the same run, so a minimizer unique to
    one run rules out all of that run's windows (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    words = split_words(batch["text"])
    ngram_size = (window + 1) // 2
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    last_offset = window - ngram_size
    min_hashes = ngram_hashes[: max(len(ngram_hashes) - last_offset, 0)].copy()
    for offset in range(1, last_offset + 1):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )

    window_counts = np.maximum(words.counts() - window + 1, 0)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    doc_indices = parent_indices(window_counts)
    min_hashes = min_hashes[positions]
    minimizer_changed = (
        run_start_mask(min_hashes)
        | (ngram_hashes[positions - 1] == min_hashes)
        | (ngram_hashes[positions + last_offset] == min_hashes)
    )
    run_starts = np.flatnonzero(minimizer_changed | run_start_mask(doc_indices))
    minimizers = min_hashes[run_starts]
    doc_indices = doc_indices[run_starts]
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    starts = positions[run_starts] - words.bounds[doc_indices]

    # One run per minimizer in the batch keeps the real key. The rest are salted to avoid skew.
    _, first_indices, inverse, run_counts = np.unique(
        minimizers, return_index=True, return_inverse=True, return_counts=True
    )
    keys = mix64(mix64(doc_ids) + starts.astype(np.uint64))
    keys[first_indices] = minimizers[first_indices]
    return {
        "minimizer": keys.view(np.int64),
        "is_shared": run_counts[inverse] > 1,
        "doc_id": doc_ids,
        "start": starts,
        "stop": starts + np.diff(run_starts, append=len(positions)) + window - 1,
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(cumulative_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )


def _collect_spans_per_document(spans: DataFrame, column: str) -> DataFrame:
    """Collect each document's spans into a sorted array, bounded by the document's length."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return disable_broadcast(spans.groupBy("doc_id").agg(sorted_spans.alias(column)))


def _locate_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row and first and last word index in the batch, clipped to its text."""
    rows = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    doc_starts = words.bounds[rows]
    doc_ends = words.bounds[rows + 1]
    first_words = doc_starts + flat_spans.field("start").to_numpy()
    last_words = (
        np.minimum(doc_starts + flat_spans.field("stop").to_numpy(), doc_ends) - 1
    )
    non_empty = first_words <= last_words
    return rows[non_empty], first_words[non_empty], last_words[non_empty]


def _extract_passages(batch: pa.RecordBatch, window: int) -> Columns:
    words = split_words(batch["text"])
    rows, first_words, last_words = _locate_spans(batch["spans"], words)
    window_hashes = hash_ngrams(words.hashes(), window).view(np.int64)
    return {
        "likeness": [
            window_hashes[first : last + 2 - window].min(initial=0)
            for first, last in zip(first_words, last_words)
        ],
        "doc_id": batch["doc_id"].take(rows),
        "start": first_words - words.bounds[rows],
        "stop": last_words + 1 - words.bounds[rows],
        "text": [
            words.data[start:end]
            for start, end in zip(words.starts[first_words], words.ends[last_words])
        ],
    }


def _remove_spans_from_batch(batch: pa.RecordBatch, column: str) -> Columns:
    words = split_words(batch["text"])
    rows, first_words, last_words = _locate_spans(batch[column], words)
    next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
    removed_lengths = (
        np.minimum(next_word_starts, words.text_bounds[rows + 1])
        - words.starts[first_words]
    )
    remaining_bytes = np.delete(
        np.frombuffer(words.data, np.uint8),
        concat_ranges(words.starts[first_words], removed_lengths),
    )

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(batch)).astype(np.int64)

    return {
        "text": to_binary_array(
            remaining_bytes,
            words.text_bounds - lengths_to_offsets(sum_per_row(removed_lengths)),
        ),
        "n_words": words.counts(),
        "n_removed": sum_per_row(last_words + 1 - first_words),
    }

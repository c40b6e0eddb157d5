"""Toxicity scoring and filtering of documents with per-language thresholds.

The classifier is trained on a bounded sample of labelled documents and uses only their text.
Documents are scored without truncation, and thresholds are calibrated on the full label set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.frames import (
    Columns,
    add_columns,
    split_batches,
    disable_broadcast,
    select_texts_with_id,
    null_to_empty,
    stored,
)
from lotledger.llm.text_cnn import TextCnn, get_embedding_indices
from lotledger.operators.lookup import join_lookup

DEFAULT_THRESHOLD = 0.5

# Number of score bins used for calibration; thresholds are multiples of the bin width.
_TRAINING_STEPS = 100
# Toxic documents are rare, so this fraction of the sample is reserved for them.
_TOXIC_SHARE = 0.25


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 40 << 20,
    steps: int = 800,
) -> TextCnn:
    """Train a classifier for ``labels.toxic`` on a stratified sample of untruncated texts.

    The sample is capped at ``max_documents`` documents and ``max_bytes`` in total. It is selected
    by a hash of the id, so training is reproducible. Null labels are ignored, and a document is
    toxic if any of its labels is positive. Without any labels, every text gets a low score.
    """
    texts = select_texts_with_id(documents)
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    labelled = stored(sizes.join(_aggregate_labels(labels), "doc_id"))
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    labels_by_doc, class_weights = {}, {}
    for label, fraction in ((1, _TOXIC_SHARE), (0, 1 - _TOXIC_SHARE)):
        byte_budget = fraction * max_bytes
        candidates = labelled.filter(
            (labelled.toxic == label) & (labelled.bytes <= byte_budget)
        )
        sample = candidates.orderBy(F.xxhash64("doc_id")).take(
            int(fraction * max_documents)
        )
        sample = sample[
            : np.searchsorted(
                np.cumsum([row.bytes for row in sample]), byte_budget, "right"
            )
        ]
        labels_by_doc |= {row.doc_id: label for row in sample}
        class_weights[label] = class_counts.get(label, 0) / max(len(sample), 1)

    indices_by_doc = _collect_embedding_indices(texts, list(labels_by_doc))
    doc_ids = sorted(indices_by_doc)
    targets = np.array([labels_by_doc[doc_id] for doc_id in doc_ids])
    weights = np.array([class_weights[label] for label in targets])
    return TextCnn.fit(
        [indices_by_doc[doc_id] for doc_id in doc_ids], targets, weights, steps
    )


def score_texts(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Replace ``text`` with a ``score`` from 0 to 1. Null and empty texts are scored too."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"score": model.scores(batch["text"])}

    texts = documents.withColumn("text", null_to_empty("text"))
    return add_columns(texts, score_batch, "score double", drop=["text"])


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Return the (lang, threshold) that minimise errors on labelled (doc_id, lang, score) rows.

    Ties go to the threshold closest to 0.5. Null languages and languages with fewer than
    ``min_toxic`` toxic documents are omitted.
    """
    score_bin = F.floor(F.col("score") * _TRAINING_STEPS).alias("step")
    histogram = (
        scores.select("doc_id", "lang", score_bin)
        .filter(F.isnotnull("lang"))
        .join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    cutoff = F.col("cut")
    errors = F.sum(
        F.when(F.col("step") >= cutoff, F.col("clean")).otherwise(F.col("toxic"))
    )
    rank_window = Window.partitionBy("lang").orderBy(
        "errors", F.abs(cutoff - DEFAULT_THRESHOLD * _TRAINING_STEPS), cutoff
    )
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_TRAINING_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(errors.alias("errors"), F.sum("toxic").alias("toxic"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("rank") == 1) & (F.col("toxic") >= min_toxic))
        .select("lang", (cutoff / _TRAINING_STEPS).alias("threshold"))
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn
) -> DataFrame:
    """Return (doc_id, lang, score, threshold, rejected) per row, including duplicate or null ids.

    The threshold defaults to 0.5 where :func:`calibrate_thresholds` returns none.
    """
    scores = stored(score_texts(documents.select("doc_id", "lang", "text"), model))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return join_lookup(
        scores, stored(calibrate_thresholds(scores, labels)), ["lang"]
    ).withColumns({"threshold": threshold, "rejected": F.col("score") >= threshold})


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop documents that are classified as toxic or have a null id, preserving all columns."""
    classified = classify_toxicity(documents, labels, fit_classifier(documents, labels))
    rejected_ids = classified.filter("rejected").select("doc_id")
    return documents.filter(F.isnotnull("doc_id")).join(
        disable_broadcast(rejected_ids), "doc_id", "anti"
    )


def _collect_embedding_indices(
    texts: DataFrame, doc_ids: list[int]
) -> dict[int, np.ndarray]:
    """Collect the word embedding indices of each sampled document, without retaining its text."""
    ids = texts.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    indices_by_doc = {}
    for batch in split_batches(
        texts.join(F.broadcast(ids), "doc_id").toArrow().to_batches()
    ):
        indices, counts = get_embedding_indices(batch["text"])
        indices_by_doc.update(
            zip(batch["doc_id"].to_pylist(), np.split(indices, np.cumsum(counts)))
        )
    return indices_by_doc


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = (F.col("toxic").cast("int") > 0).cast("int")
    return labels.groupBy("doc_id").agg(F.max(is_toxic).alias("toxic")).dropna()

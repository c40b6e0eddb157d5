"""Test the toxicity classifier on held-out texts and its thresholds on hand-computed cases."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import text_cnn
from lotledger.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    classify_toxicity,
)
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents,
    inject_insults,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(rng: Random, count: int) -> tuple[list[str], list[int]]:
    labels = [int(rng.random() < 0.15) for _ in range(count)]
    clean_texts = [generate_words(rng, rng.randint(1, 150)) for _ in labels]
    texts = [
        inject_insults(rng, words) if toxic else words
        for words, toxic in zip(clean_texts, labels)
    ]
    return list(map(" ".join, texts)), labels


@pytest.fixture(scope="module")
def model(spark) -> text_cnn.TextCnn:
    texts, labels = generate_labelled_texts(Random(0), 1500)
    labels = create_df(
        spark, [*enumerate(labels), (None, 1), (3, None), (-1, 1)], LABELS_SCHEMA
    )
    return fit_classifier(
        make_documents(spark, texts), labels, max_documents=600, steps=300
    )


def test_accuracy_on_held_out_texts(model):
    texts, labels = generate_labelled_texts(Random(1), 1000)
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == labels) >= 0.99


def test_detects_insults_at_end_of_long_text_ignoring_case_and_punctuation(model):
    long_text = " ".join(generate_words(Random(2), 200_000))
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {INSULTS[0].upper()}, {INSULTS[1]}!"])
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_are_independent_of_batch_and_block_size(model, monkeypatch):
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, *generate_labelled_texts(Random(3), 40)[0], None]
    ]
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_WORDS_PER_BLOCK", 7)
    assert model.scores(pa.array(texts)) == pytest.approx(unbatched_scores, rel=1e-4)


def test_wide_filters_learn_word_order():
    rng = Random(4)
    labels = np.array([rng.random() < 0.3 for _ in range(1200)], int)
    phrases = [["get", "lost"] if toxic else ["lost", "get"] for toxic in labels]
    texts = pa.array(
        [
            " ".join(generate_words(rng, 8, 30) + p + generate_words(rng, 8, 30))
            for p in phrases
        ]
    )
    indices, counts = text_cnn.get_embedding_indices(texts[:1000])
    indices_per_text = np.split(indices, np.cumsum(counts)[:-1])
    model = text_cnn.TextCnn.fit(
        indices_per_text, labels[:1000], np.ones(1000), steps=800
    )
    assert np.mean((model.scores(texts[1000:]) >= 0.5) == labels[1000:]) >= 0.95


def test_thresholds_minimize_errors_per_language(spark):
    cases = {
        "low": [(0.1, 0), (0.305, 1), (0.4, 1)],
        "high": [(0.705, 0), (0.8, 1), (1.0, 1)],
        "clear": [(0.0, 0), (0.9, 1), (0.9, 1)],
        "rare": [(0.1, 0), (0.2, 1)],
        None: [(0.2, 1), (0.2, 1)],
    }
    rows = [(lang, *case) for lang, lang_cases in cases.items() for case in lang_cases]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = create_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_thresholds(scored_df, scored_df, min_toxic=2)
    assert dict(thresholds_df.collect()) == {"low": 0.3, "high": 0.71, "clear": 0.5}


def test_classifies_all_rows_including_duplicates_and_nulls(spark, model):
    insults = " ".join(INSULTS)
    docs = [
        (1, insults, "en"),
        (1, insults, "en"),
        (None, insults, None),
        (2, None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, docs, DOCUMENTS_SCHEMA), "score", "threshold", "toxic"
    )
    classified_df = classify_toxicity(docs, create_df(spark, [], LABELS_SCHEMA), model)
    assert collect_multiset(classified_df, "doc_id", "threshold", "rejected") == {
        (1, 0.5, True): 2,
        (None, 0.5, True): 1,
        (2, 0.5, False): 1,
    }


def test_nothing_is_rejected_as_toxic_without_labels(spark):
    docs_df = create_df(
        spark,
        [(1, INSULTS[0], "en"), (2, None, None), (None, "a", "en")],
        DOCUMENTS_SCHEMA,
    )
    assert collect_multiset(
        drop_toxic(docs_df, create_df(spark, [], LABELS_SCHEMA)), "doc_id"
    ) == {1: 1, 2: 1}


def test_empty_input(spark):
    assert (
        drop_toxic(
            create_df(spark, [], DOCUMENTS_SCHEMA),
            create_df(spark, [(1, 1)], LABELS_SCHEMA),
        ).collect()
        == []
    )

"""Tests for toxicity scoring. All insults and group names are fictional."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabulon.llm.factorization import FactorizationMachine, TermSets
from tabulon.llm.queries import toxicity_scores
from tabulon.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)
from tabulon.sources.tables import get_table_path
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, rows_of

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=12)


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def test_logit_sums_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        0.3, rng.normal(size=9), rng.normal(size=(3, 9)), rng.random(9)
    )
    terms = np.array([1, 4, 5, 8])
    counts = np.array([1, 2, 3, 4])
    values = model.emphasis[terms] * np.sqrt(counts / 10)
    vectors = model.factors[:, terms] * values
    logit = 0.3 + model.weights[terms] @ values + np.triu(vectors.T @ vectors, 1).sum()
    expected = 1 / (1 + np.exp(-np.array([0.3, logit])))
    assert np.allclose(
        model.probabilities(TermSets(terms, counts, np.array([0, 0, 4]))), expected
    )


def test_learns_term_interactions_that_linear_model_misses():
    rng = random.Random(0)
    phrase_labels = {
        "rotten zorbians": 1,
        "rotten apples": 0,
        "green zorbians": 0,
        "green apples": 1,
    }
    phrases = rng.choices(list(phrase_labels), k=1500)
    term_sets = hash_terms(
        pa.array([" ".join([phrase, *random_words(rng, 5, 40)]) for phrase in phrases]),
        4096,
    )
    labels = np.array([phrase_labels[phrase] for phrase in phrases])
    train_idx = np.arange(1000)
    test_idx = np.arange(1000, 1500)

    def evaluate_accuracy(rank):
        model = FactorizationMachine.fit(
            term_sets.take(train_idx), labels[train_idx], 4096, rank, epochs=14
        )
        return (
            (model.probabilities(term_sets.take(test_idx)) >= 0.5) == labels[test_idx]
        ).mean()

    assert evaluate_accuracy(rank=0) < 0.7
    assert evaluate_accuracy(rank=4) > 0.97


def test_training_sample_respects_document_and_entry_limits(spark, monkeypatch):
    docs_df = documents(spark, [(n, f"a{n} b{n} c{n}") for n in range(100)])
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(100)])
    monkeypatch.setattr(
        FactorizationMachine, "fit", lambda term_sets, *_: len(term_sets)
    )
    assert fit_toxicity(docs_df, labels_df, TrainingConfig(max_documents=20)) == 20
    assert fit_toxicity(docs_df, labels_df, TrainingConfig(max_entries=31)) == 10


def test_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    labels_df = create_labels_df(
        spark,
        [
            (1, 0),
            (4, 1),
            (4, 1),
            (5, 0),
            (5, 1),
            (6, None),
            (7, 0),
            (None, 1),
            (99, 1),
            (2, 7),
        ],
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df, SMALL_TRAINING_CONFIG)
    )
    scores = [(row.doc_id, row.score, row.predicted) for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    assert len({score for doc_id, score, _ in scores if doc_id in (1, 2, 3)}) == 1
    assert_passed_through(scored_df, replaced=["score"])


def test_predicts_non_toxic_without_training_labels(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, create_labels_df(spark, []), SMALL_TRAINING_CONFIG),
    )
    assert {row.predicted for row in scored_df.collect()} == {0}


def test_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    # Use the largest sample because the smaller ones have too few toxic documents in the held-out set.
    tables_dir = str(Path(sample_tables).with_name("sf0.1"))
    result = rows_of(toxicity_scores(spark, tables_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in result
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(get_table_path(tables_dir, "labels")).to_pylist()
    }
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    }
    assert (
        np.mean(
            [predicted for doc_id, predicted in predictions.items() if labels[doc_id]]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                predicted
                for doc_id, predicted in predictions.items()
                if not labels[doc_id]
            ]
        )
        <= 0.01
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in predictions)}
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels), get_table_path(tmp_path, "labels")
    )
    pq.write_table(
        pq.read_table(get_table_path(tables_dir, "documents")),
        get_table_path(tmp_path, "documents"),
    )
    assert rows_of(toxicity_scores(spark, str(tmp_path))) == result

"""Tests that training keeps one copy of its sample and processes it in batches. All texts and names are synthetic."""

import tracemalloc

import numpy as np

from pricelake.llm import pii, quality
from pricelake.llm.factorisation import FactorisationMachine, SparseRows
from pricelake.llm.pii_examples import generate_synthetic_examples
from tests.llm.builders import documents, random_text, table


def test_quality_training_sample_is_collected_in_batches(spark, monkeypatch):
    docs = documents(spark, {n: random_text(n, 200 + n) for n in range(100)})
    labels = table(spark, "doc_id long, quality int", [(n, n % 2) for n in range(100)])
    collected_tables = []
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    baseline_model = quality.train(docs, labels, steps=3).machine
    assert sum(arrow_table.nbytes for arrow_table in collected_tables) < 2000
    monkeypatch.setattr(quality, "ENTRIES_PER_FETCH", 1500)
    small_batch_model = quality.train(docs, labels, steps=3).machine
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, small_batch_model.weights
    )


def test_fit_does_not_copy_full_feature_array():
    features = np.arange(1_000_000, dtype=np.int32) % 500
    rows = SparseRows(
        features,
        np.ones(len(features), np.float32),
        np.arange(0, len(features) + 1, 20),
    )
    labels = np.arange(len(rows.bounds) - 1) % 2
    tracemalloc.start()
    try:
        FactorisationMachine.fit(rows, labels, n_features=500, rank=2, steps=1)
        assert tracemalloc.get_traced_memory()[1] < features.nbytes
    finally:
        tracemalloc.stop()


def test_batched_crf_training_matches_unbatched(monkeypatch):
    examples = generate_synthetic_examples(
        [random_text(n, 150) for n in range(20)], 300
    )
    batch_sizes, original_mentions = [], pii.Mentions
    monkeypatch.setattr(
        pii,
        "Mentions",
        lambda texts, known: batch_sizes.append(len(texts))
        or original_mentions(texts, known),
    )
    batched_crf = pii._fit(examples)
    assert max(batch_sizes) < sum(batch_sizes) == len(examples)
    monkeypatch.setattr(pii, "TRAINING_SLICE_CHARS", 1 << 30)
    unbatched_crf = pii._fit(examples)
    assert np.array_equal(
        batched_crf.weights, unbatched_crf.weights
    ) and np.array_equal(batched_crf.potentials, unbatched_crf.potentials)

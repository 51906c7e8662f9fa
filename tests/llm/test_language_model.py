"""Tests for language model normalization, token counts and held-out gain over unigrams."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from driftdock.llm import queries
from driftdock.llm.language_model import LanguageModel, ModelSettings
from driftdock.llm.log_bilinear import LogBilinear
from driftdock.runtime.frames import BROADCAST_LIMIT_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    sample_documents,
    words_of,
)
from tests.support import assert_same_rows, rows_of

SMALL_SETTINGS = ModelSettings(
    word_units=9, ending_units=6, dimensions=4, syncs=2, broadcast_words=20
)


def tokens_of(text):
    return [*words_of(ascii_lower(text)), ""]


def unigram_stats(text, counts):
    tokens = tokens_of(text)
    total = counts.total() + 0.1 * (len(counts) + 1)
    base_score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), base_score


def model_score(model, text, counts):
    tokens = tokens_of(text)
    units = model.units.of(pa.array(tokens))
    padded = np.array([len(model.units.masses)] * 2 + units.tolist())
    log_probs = model.network.log_distributions(
        np.stack([padded[1:-1], padded[:-2]], axis=1)
    )
    assert np.allclose(np.exp(log_probs).sum(axis=1), 1, atol=1e-5)
    return sum(
        float(log_probs[n, unit]) / math.log(10)
        + math.log10((counts[token] + 0.1) / model.units.masses[unit])
        for n, (token, unit) in enumerate(zip(tokens, units))
    )


def test_contrastive_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(np.full(5, 0.2), context=2, dimensions=3, seed=0)
    weights = rng.normal(0, 0.5, len(model.weights))
    contexts = rng.integers(6, size=(9, 2))
    targets = rng.integers(5, size=9)
    negatives = [1, 1, 4]

    def loss(flat_weights):
        inputs, positions, outputs, biases = model._parts(flat_weights)
        logits = (
            inputs[contexts].reshape(9, -1) @ positions @ outputs.T
            + biases
            - math.log(3)
        )
        positive_loss = np.logaddexp(0, -logits[range(9), targets])
        return (
            positive_loss + np.logaddexp(0, logits[:, negatives]).sum(axis=1)
        ).mean()

    deltas = 1e-6 * np.eye(len(weights))
    numeric_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    gradient = replace(model, weights=weights).gradient(
        contexts, targets, np.array(negatives)
    )
    assert gradient == pytest.approx(numeric_gradient, abs=1e-6)


def test_edge_case_scores_match_per_token_reference(spark):
    texts = [generate_text(n, 80, lang) for n in range(9) for lang in ("bb", "cc")]
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 500, *texts]),
        (3, "one"),
        (None, "one"),
    ]
    counts = Counter(token for _, text in train_rows for token in tokens_of(text))
    model = LanguageModel.train(
        create_documents_df(spark, train_rows), settings=SMALL_SETTINGS
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))

    # Each unit's probability mass covers its known words and at most one out-of-vocabulary word.
    smoothed = np.array(list(counts.values())) + 0.1
    oov_mass = model.units.masses - np.bincount(
        model.units.of(pa.array(list(counts))), smoothed
    )
    assert oov_mass == pytest.approx([0] * 10 + [0.1] * 7)

    rows = [
        *train_rows,
        (99, "Never SEEN one"),
        (100, generate_text("long", 30_000, "bb")),
    ]
    expected = [
        (doc_id, *unigram_stats(text, counts), model_score(model, text, counts))
        for doc_id, text in rows
    ]
    too_large_to_broadcast = replace(model, counts_bytes=BROADCAST_LIMIT_BYTES + 1)
    for scorer in (model, too_large_to_broadcast):
        assert_same_rows(
            scorer.score(create_documents_df(spark, rows)), expected, tolerance=1e-5
        )


def test_model_trained_on_empty_input_can_score(spark):
    empty_df = create_documents_df(spark, [])
    model = LanguageModel.train(empty_df, settings=SMALL_SETTINGS)
    scored = model.score(create_documents_df(spark, [(1, "a b")]))
    assert_same_rows(scored, [(1, 3, 0, 0.0, 3 * math.log10(0.5))], tolerance=0.05)
    assert rows_of(model.score(empty_df)) == []


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    rows = queries.language_model_scores(spark, sample.folder).collect()
    texts = {doc_id: text for doc_id, text, _ in sample_documents(sample.folder)}
    counts = Counter(
        t for row in rows if not row.held_out for t in tokens_of(texts[row.doc_id])
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(texts) and 0.05 < len(held_out) / len(rows) < 0.15
    for row in held_out:
        expected = pytest.approx(
            (*unigram_stats(texts[row.doc_id], counts), counts.total())
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.train_tokens) == expected
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)

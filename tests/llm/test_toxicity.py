"""Tests for the toxicity classifier. The toxic terms in the test corpora are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import gru
from reelrank.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit,
    train_toxicity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, table, make_dirty_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
SUFFIXES = ["ish", "er", "ous", "ling", "ard", "y", "oid"]


def make_toxic_text(seed: int) -> str:
    return " ".join(
        f"{random_text(seed + part, 12)} grobnak{SUFFIXES[(seed + part) % 7]}"
        for part in range(3)
    )


@pytest.fixture(scope="module")
def model():
    labels = np.arange(300) % 6 == 0
    texts = [
        make_toxic_text(seed * 10) if label else random_text(seed * 10, seed % 150)
        for seed, label in enumerate(labels)
    ]
    return fit(pa.array(texts), labels.astype(int))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.compute_logits_with_gradient(weights, inputs)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = gru.compute_logits(weights, inputs) @ d_logits
        values += perturbation
        assert gru.compute_logits(
            weights, inputs
        ) @ d_logits - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_detects_unseen_inflections_at_any_position_in_long_text(model):
    words = random_text(7, 5000).split()
    toxic_texts = [
        " ".join([*words[:position], "GROBNAKEST,", "grobnakful", *words[position:]])
        for position in (0, 47, 63, 2500, 5000)
    ]
    assert (model.predict(pa.array(toxic_texts)) > 0.5).all()
    assert model.predict(pa.array([" ".join(words)]))[0] < 0.5


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    docs = make_dirty_df(spark, list(enumerate([*EDGE_CASE_TEXTS, make_toxic_text(1)])))
    scored_rows = docs.select("text", model.score("text")).collect()
    assert len(scored_rows) == docs.count()
    for text, score in scored_rows:
        assert 0 <= score <= 1 and score == pytest.approx(
            model.predict(pa.array([text or ""]))[0], abs=1e-5
        )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert [row.text for row in docs.exceptAll(non_toxic_df).collect()] == [
        make_toxic_text(1)
    ] * 2


def test_save_and_load_preserves_model_scores(spark, model, tmp_path):
    texts = pa.array([text or "" for text in [*EDGE_CASE_TEXTS, make_toxic_text(1)]])
    untrained = fit(pa.array([], pa.string()), np.zeros(0, int))
    for name, original in {"trained": model, "untrained": untrained}.items():
        original.save(spark, f"{tmp_path}/{name}.json")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}.json")
        assert loaded.settings == original.settings
        np.testing.assert_array_equal(loaded.predict(texts), original.predict(texts))


def test_training_respects_sample_limit_and_is_independent_of_partitioning(spark):
    rows = [
        (seed, make_toxic_text(seed) if seed % 4 == 0 else random_text(seed, 30))
        for seed in range(80)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    settings = ToxicitySettings(sample_documents=40, sample_bytes=4000, n_steps=3)
    baseline_model, repartitioned_model = (
        train_toxicity(docs, table(spark, labels, LABELS_SCHEMA), settings)
        for docs in (table(spark, rows), make_dirty_df(spark, rows).repartition(5))
    )
    assert (
        0
        < sum(len(word) + 1 for word in baseline_model.vocabulary.words.to_pylist())
        <= 4000
    )
    assert all(
        np.array_equal(baseline_model.weights[name], repartitioned_model.weights[name])
        for name in baseline_model.weights
    )


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(1, 0), (3, 0)]])
def test_training_without_toxic_examples_yields_low_scores(spark, marks):
    docs = table(spark, list(enumerate(EDGE_CASE_TEXTS)))
    trained_model = train_toxicity(
        docs, table(spark, marks, LABELS_SCHEMA), ToxicitySettings(n_steps=3)
    )
    assert docs.agg(F.max(trained_model.score("text"))).first()[0] < 0.1

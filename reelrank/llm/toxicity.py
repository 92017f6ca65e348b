"""Score documents for toxicity with a small recurrent network trained on the corpus's own labels.

Each text is split into overlapping word windows. A word is represented by its embedding concatenated with its
max-pooled character n-gram embeddings. A bidirectional GRU with attention produces one logit per window, and
the maximum determines the document's score, so a single abusive passage is detected in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from reelrank.functions.arrays import concat_ranges, find_run_starts
from reelrank.llm import gru
from reelrank.llm.batches import release_memory, slice_text_batches
from reelrank.llm.corpus import normalize_documents
from reelrank.llm.scratch import materialize_table
from reelrank.llm.word_inputs import ModelInputs, Vocabulary, EncodedTexts
from reelrank.sources import files

_WINDOW_BATCH_SIZE = 512

# The first dimension of each embedding is initialized to its feature's evidence score times this factor.
_EVIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Model architecture and training hyperparameters.

    Training uses the full text of up to ``sample_documents`` labelled documents, totalling at most ``sample_bytes``
    and sampled by id hash. Only training is sampled: scoring evaluates every window of every text.
    """

    sample_documents: int = 4000
    sample_bytes: int = 16 * 2**20
    window_words: int = 64
    stride_words: int = 48
    vocabulary_size: int = 2048
    n_embedding: int = 4
    n_hidden: int = 8
    n_steps: int = 120
    batch_documents: int = 48
    learning_rate: float = 0.03
    embedding_rate: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, or some words would be in no window."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``weights`` holds the network parameters and the ``words`` and ``grams`` embeddings."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    weights: gru.Weights

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, from 0 to 1. It depends only on the text; null is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [np.empty(0), *(self.predict(batch["text"]) for batch in batches)]
                )
            )

        text = col(text) if isinstance(text, str) else text
        return arrow_udf(score_batch, "double")(coalesce(text.cast("string"), lit("")))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity scores for an in-memory array of texts."""
        inputs = self.vocabulary.inputs(EncodedTexts.of(texts))
        windows, window_offsets = _build_windows(
            inputs, np.arange(len(texts)), self.settings
        )
        logits = _compute_window_logits(
            self.weights, _embed_inputs(self.weights, inputs), windows
        )
        return gru.sigmoid(np.maximum.reduceat(logits, window_offsets).astype(float))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so it can be reused to score unlabelled corpora."""
        record = {
            "settings": asdict(self.settings),
            "vocabulary": {
                name: values.tolist() for name, values in vars(self.vocabulary).items()
            },
            "weights": {
                name: [values.shape, values.ravel().tolist()]
                for name, values in self.weights.items()
            },
        }
        files.write_record(spark, path, record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, which produces the same scores as the original."""
        record = files.read_record(spark, path)
        weights = {
            name: np.float32(values).reshape(shape)
            for name, (shape, values) in record["weights"].items()
        }
        return cls(
            ToxicitySettings(**record["settings"]),
            Vocabulary.from_lists(**record["vocabulary"]),
            weights,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Null and unmatched labels are ignored, and a document with conflicting labels is treated as toxic. With
    no labels, every text scores near 0. Training is deterministic regardless of input partitioning.
    """
    texts = normalize_documents(docs, id_col, text_col)
    labels = labels.select(
        col(id_col).cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_order = [xxhash64("doc_id", lit(settings.seed)), "doc_id"]
    candidates = (
        labels.join(texts, "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(settings.sample_documents)
    )
    candidates = materialize_table(
        texts.join(broadcast(candidates), "doc_id"), "labelled-sample"
    )

    sizes = candidates.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= settings.sample_bytes
    )
    running_totals = sizes.select(
        "doc_id", F.sum("size").over(Window.orderBy(*sample_order)).alias("total")
    )
    sample = candidates.join(
        broadcast(running_totals.filter(col("total") <= settings.sample_bytes)),
        "doc_id",
        "left_semi",
    )
    sample = sample.toArrow().sort_by("doc_id")
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Each row is scored independently."""
    return docs.filter(model.score(text_col) < threshold)


def fit(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Minimize document-level cross-entropy, backpropagating through each document's highest-scoring window.

    A few hundred labels are too few to learn embeddings from random initialization, so each is initialized
    from its feature's evidence score. Embeddings are trained with plain SGD, which keeps updates to rare
    features small, and the network is trained with Adam.
    """
    rng = np.random.default_rng(settings.seed)
    encoded_texts = EncodedTexts.of(texts)
    vocabulary = Vocabulary.learn(encoded_texts, labels, settings.vocabulary_size)
    inputs = vocabulary.inputs(encoded_texts)
    release_memory()

    weights = gru.init_weights(2 * settings.n_embedding, settings.n_hidden, rng)
    weights["output_bias"][:] = np.log(
        (labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)
    )
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    for name, evidence in (
        ("words", np.append(0, vocabulary.word_evidence)),
        ("grams", vocabulary.gram_evidence),
    ):
        weights[name] = rng.normal(
            0, 0.01, (len(evidence), settings.n_embedding)
        ).astype(np.float32)
        weights[name][:, 0] = _EVIDENCE_SCALE * evidence

    for step, batch in enumerate(_sample_training_batches(labels, settings, rng), 1):
        lr_scale = min(1, 2 * (1 - (step - 1) / settings.n_steps))
        for name, gradient in _compute_gradients(
            weights, inputs, batch, labels[batch], settings
        ).items():
            if name in moments:
                weights[name] -= (
                    lr_scale
                    * settings.learning_rate
                    * _adam_direction(moments[name], gradient, step)
                )
            else:
                weights[name] -= lr_scale * settings.embedding_rate * gradient
    return ToxicityModel(settings, vocabulary, weights)


def _sample_training_batches(
    labels: np.ndarray, settings: ToxicitySettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield random batches of document indices, oversampling the minority class so that most batches include it."""
    sample_weights = np.bincount(labels)[labels] ** -0.5
    for _ in range(settings.n_steps if len(labels) else 0):
        yield rng.choice(
            len(labels),
            settings.batch_documents,
            p=sample_weights / sample_weights.sum(),
        )


def _compute_gradients(
    weights: gru.Weights,
    inputs: ModelInputs,
    batch: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> gru.Weights:
    embedded = _embed_inputs(weights, inputs)
    windows, window_offsets = _build_windows(inputs, batch, settings)
    logits_per_doc = np.split(
        _compute_window_logits(weights, embedded, windows), window_offsets[1:]
    )
    top_windows = windows[
        :, window_offsets + [logits.argmax() for logits in logits_per_doc]
    ]
    logits, backward = gru.compute_logits_with_gradient(
        weights, embedded[top_windows].mT
    )
    gradients, d_inputs = backward(
        (gru.sigmoid(logits) - labels.astype(logits.dtype)) / len(batch)
    )

    d_embedded = np.zeros_like(embedded)
    np.add.at(d_embedded, top_windows, d_inputs.mT)
    (d_words, d_pooled), (_, pooled) = np.hsplit(d_embedded, 2), np.hsplit(embedded, 2)
    gram_mask = np.isin(inputs.gram_owners, top_windows)
    gram_rows = inputs.gram_rows[gram_mask]
    word_codes = inputs.gram_owners[gram_mask]
    gradients |= {name: np.zeros_like(weights[name]) for name in ("words", "grams")}
    np.add.at(
        gradients["words"],
        inputs.word_rows[np.unique(top_windows)],
        d_words[np.unique(top_windows)],
    )
    np.add.at(
        gradients["grams"],
        gram_rows,
        d_pooled[word_codes] * (weights["grams"][gram_rows] == pooled[word_codes]),
    )
    return gradients


def _adam_direction(moments: np.ndarray, gradient: np.ndarray, step: int) -> np.ndarray:
    moments[0] += 0.1 * (gradient - moments[0])
    moments[1] += 0.01 * (gradient * gradient - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    )


def _embed_inputs(weights: gru.Weights, inputs: ModelInputs) -> np.ndarray:
    """Return one vector per word code: the word embedding concatenated with its max-pooled n-gram embeddings."""
    word_embeddings = weights["words"][inputs.word_rows]
    pooled = np.zeros_like(word_embeddings)
    gram_offsets = find_run_starts(inputs.gram_owners)
    pooled[inputs.gram_owners[gram_offsets]] = np.maximum.reduceat(
        weights["grams"][inputs.gram_rows], gram_offsets
    )
    return np.hstack([word_embeddings, pooled])


def _build_windows(
    inputs: ModelInputs, text_indices: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sliding windows as word codes shaped ``[step, window]``, and each text's first window index.

    The last window is aligned to the end of the text. Texts shorter than a window are padded with the unknown-word code.
    """
    counts = inputs.counts[text_indices]
    text_offsets = (np.cumsum(inputs.counts) - inputs.counts)[text_indices]
    last_starts = np.maximum(counts - settings.window_words, 0)
    n_windows = -(-last_starts // settings.stride_words) + 1
    window_to_text = np.repeat(np.arange(len(text_indices)), n_windows)
    starts = np.minimum(
        concat_ranges(0, n_windows) * settings.stride_words, last_starts[window_to_text]
    )
    positions = starts + np.arange(settings.window_words)[:, None]
    in_bounds = positions < counts[window_to_text]
    windows = np.zeros(positions.shape, np.int32)
    windows[in_bounds] = inputs.codes[
        (text_offsets[window_to_text] + positions)[in_bounds]
    ]
    return windows, np.cumsum(n_windows) - n_windows


def _compute_window_logits(
    weights: gru.Weights, embedded: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        windows, -(-windows.shape[1] // _WINDOW_BATCH_SIZE), axis=1
    )
    return np.concatenate(
        [
            gru.compute_logits(weights, embedded.take(batch, axis=0).mT)
            for batch in batches
        ]
    )

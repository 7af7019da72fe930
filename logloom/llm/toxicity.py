"""Toxicity of texts by averaged subword vectors under a linear softmax.

A text is the mean of the vectors of its words' character n-grams. Vectors and
classifier are trained together, in numpy on the driver, on a bounded sample of
labelled texts. Misspellings and inflections share most n-grams with the words
that were seen, and so their vectors.

A null text, or one without letters, gets the score of the classifier's bias.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.subwords import BUCKET_BITS, find_grams, segment_sums
from logloom.llm.textbytes import slices

#: Labelled texts of each class that a model is trained on, at most.
SAMPLE_ROWS = 2500
#: N-gram buckets that get a vector.
FEATURES = 4096
#: Chi-squared value of a bucket's use against the labels, below which it is taken as chance.
LEAST_STRENGTH = 12
DIMENSIONS = 8
STEPS = 150


class Model(NamedTuple):
    """What vectors and classifier come to for each n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float


def draw_sample(labelled: DataFrame, docs: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[pa.Table, float]:
    """Texts and labels of ``rows`` documents a class, and the share of label 1 among all labels.

    ``labelled`` has doc_id and label. The rows with the smallest hashes of their
    ids are drawn, before any text is read.
    """
    labelled = labelled.where("label in (0, 1)")
    share = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    order = F.xxhash64("doc_id")
    drawn = labelled.where("label = 0").orderBy(order, "doc_id").limit(rows).union(labelled.where("label = 1").orderBy(order, "doc_id").limit(rows))
    return docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id"), share


def _counts(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct buckets and their shares, and where each text's begin."""
    buckets, shares, sizes = [], [], []
    for chunk in texts.chunks:
        for part in slices(chunk):
            grams = find_grams(part)
            for first, last in zip(grams.words[grams.rows[:-1]], grams.words[grams.rows[1:]]):
                found, n = np.unique(grams.buckets[first:last], return_counts=True)
                buckets.append(found)
                shares.append((n / max(1, last - first)).astype(np.float32))
                sizes.append(len(found))
    return np.concatenate(buckets), np.concatenate(shares), np.concatenate([[0], np.cumsum(sizes)])


def _telling(buckets, shares, rows, labels):
    """Only the entries of the ``FEATURES`` buckets whose use differs most between the classes."""
    text_of = np.repeat(np.arange(len(labels)), np.diff(rows))
    size = 1 << BUCKET_BITS
    both = np.bincount(buckets, minlength=size)
    toxic = np.bincount(buckets[labels[text_of] == 1], minlength=size)
    n, n_toxic = len(labels), labels.sum()
    expected = both * (n_toxic / n)
    strength = np.where(both >= 3, (toxic - expected) ** 2 / np.maximum(1e-9, expected * (1 - both / (n + 1)) * (1 - n_toxic / n)), 0)
    chosen = np.zeros(size, bool)
    chosen[np.argsort(-strength, kind="stable")[:FEATURES]] = True
    keep = (chosen & (strength > LEAST_STRENGTH))[buckets]
    return buckets[keep], shares[keep], np.concatenate([[0], np.cumsum(keep)])[rows]


def train(sample: pa.Table, share: float, steps: int = STEPS, seed: int = 5) -> Model:
    """Fit vectors and softmax by full passes of Adam; classes weigh as in the whole labelled set."""
    size = 1 << BUCKET_BITS
    if len(sample) == 0:
        return Model(np.zeros(size, np.float32), 0.0)
    labels = sample["label"].to_numpy().astype(np.float32)
    buckets, shares, rows = _counts(sample["text"])
    buckets, shares, rows = _telling(buckets, shares, rows, labels)
    used, column = np.unique(buckets, return_inverse=True)
    by_bucket = np.argsort(column, kind="stable")
    bucket_bounds = np.searchsorted(column[by_bucket], np.arange(len(used) + 1))
    text_of = np.repeat(np.arange(len(labels)), np.diff(rows)).astype(np.int32)[by_bucket]
    share_of = shares[by_bucket]
    # A text's mean is small for a few telling words among many, so it is scaled up.
    scale = np.float32(30)
    weight = np.where(labels == 1, max(share, 0.02) / max(1, labels.sum()), (1 - share) / max(1, (1 - labels).sum())).astype(np.float32)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    state = [vectors, rng.normal(0, 0.5, DIMENSIONS).astype(np.float32), np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    for step in range(1, steps + 1):
        vectors, head, bias = state
        means = np.stack([segment_sums(vectors[column, d] * shares, rows) for d in range(DIMENSIONS)], axis=1) * scale
        error = (1 / (1 + np.exp(-(means @ head + bias[0]))) - labels) * weight
        pull = segment_sums(error[text_of] * share_of, bucket_bounds) * scale
        gradients = [pull[:, None] * head + 1e-7 * vectors, means.T @ error, error.sum(keepdims=True)]
        for i, (parameter, gradient, (mean, square)) in enumerate(zip(state, gradients, moments)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            state[i] = parameter - np.float32(0.05) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + np.float32(1e-8))
    weights = np.zeros(size, np.float32)
    weights[used] = state[0] @ state[1] * scale
    return Model(weights, float(state[2][0]))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    parts = [np.zeros(0)]
    for part in slices(texts):
        grams = find_grams(part)
        bounds = grams.words[grams.rows]
        total = segment_sums(model.weights[grams.buckets].astype(np.float64), bounds)
        parts.append(1 / (1 + np.exp(-np.clip(total / np.maximum(1, np.diff(bounds)) + model.bias, -50, 50))))
    return np.concatenate(parts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), shared.value))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")

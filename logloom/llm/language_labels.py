"""Languages of the words of a text, by a linear-chain conditional random field.

Each word has features for its character n-grams, of which those at its borders
are its affixes, and one for the word itself, which makes a lexicon of the words
seen in training. Learned transitions make neighbours agree unless the features
say otherwise, so runs of another language in a text are found. The forward and
backward passes give the probability of each language for each word.

Training needs only texts labelled as a whole. Runs of words from texts of
different languages are put together to sequences that switch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.subwords import BUCKET_BITS, find_grams, segment_sums
from logloom.llm.textbytes import slices

#: Labelled texts of each language that a model is trained on, at most.
SAMPLE_ROWS = 300
SEQUENCES, SEQUENCE_WORDS, RUN_WORDS = 1000, 40, 12
STEPS = 40
SIZES = (3, 4, 5)
#: Bytes of text whose words are labelled together.
BATCH_BYTES = 1 << 23
UNKNOWN = "und"


class Model(NamedTuple):
    """Languages, their weights by feature (n-grams, then whole words), and their transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def draw_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> pa.Table:
    """The ``rows`` documents of each language with the smallest hashes of their ids."""
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    drawn = (docs.where("lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows).select("doc_id"))
    return docs.join(F.broadcast(drawn.distinct()), "doc_id").where("lang is not null").select("doc_id", "text", "lang").toArrow().sort_by("doc_id")


def posteriors(emissions: np.ndarray, rows: np.ndarray, transitions: np.ndarray):
    """Each word's language probabilities, and the expected count of each transition.

    ``emissions`` (words, languages) are log scores; ``rows`` cut them into texts.
    All texts advance together, the longest first, one word at a time. For that,
    words are put in order of their place in the text.
    """
    moves = np.exp(transitions)
    length = np.diff(rows)
    order = np.argsort(-length, kind="stable")
    texts = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left").tolist()
    steps = np.concatenate([[0], np.cumsum(texts)]).astype(np.int64)
    rank = np.empty(len(length), np.int64)
    rank[order] = np.arange(len(length))
    place = np.arange(rows[-1]) - np.repeat(rows[:-1], length)
    at = steps[place] + np.repeat(rank, length)
    local = np.empty_like(emissions)
    local[at] = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-30
    ahead, behind = local.copy(), np.ones_like(local)
    ones = np.ones((emissions.shape[1], emissions.shape[1]), local.dtype)
    cuts = steps.tolist()
    for t, n in enumerate(texts[1:], 1):
        state = ahead[cuts[t]:cuts[t + 1]]
        state *= ahead[cuts[t - 1]:cuts[t - 1] + n] @ moves
        state /= state @ ones
    for t in range(len(texts) - 1, 0, -1):
        back = (behind[cuts[t]:cuts[t + 1]] * local[cuts[t]:cuts[t + 1]]) @ moves.T
        np.divide(back, back @ ones, out=behind[cuts[t - 1]:cuts[t - 1] + texts[t]])
    ahead, behind, local = ahead[at], behind[at], local[at]
    both = ahead * behind
    follows = np.ones(len(local), bool)
    follows[rows[:-1][np.diff(rows) > 0]] = False
    after = np.flatnonzero(follows)

    def expected() -> np.ndarray:
        pairs = ahead[after - 1][:, :, None] * moves * (local[after] * behind[after])[:, None, :]
        return (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    return both / both.sum(axis=1, keepdims=True), expected


def _features(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words of a slice, where each word's begin, and where each text's words begin."""
    grams = find_grams(part, SIZES)
    words = len(grams.wholes)
    features = np.empty(len(grams.buckets) + words, np.int64)
    ends = grams.words[1:] + np.arange(words)
    whole = np.zeros(len(features), bool)
    whole[ends] = True
    features[whole] = grams.wholes + np.int64(1 << BUCKET_BITS)
    features[~whole] = grams.buckets
    return features, grams.words + np.arange(words + 1), grams.rows


def train(sample: pa.Table, steps: int = STEPS, seed: int = 7) -> Model:
    """Fit features and transitions by full passes of Adam over sequences that switch between languages."""
    languages = sorted(set(sample["lang"].to_pylist()))
    words, size = {i: [] for i in range(len(languages))}, 2 << BUCKET_BITS
    label = np.searchsorted(languages, sample["lang"].to_numpy()) if languages else []
    row = 0
    for chunk in sample["text"].chunks:
        for part in slices(chunk):
            features, bounds, rows = _features(part)
            for first, last in zip(rows[:-1], rows[1:]):
                if last > first:
                    words[int(label[row])].append((features, bounds, int(first), int(last)))
                row += 1
    usable = [i for i, texts in words.items() if texts]
    if not usable:
        return Model([], np.zeros((size, 0), np.float32), np.zeros((0, 0), np.float32))
    rng = np.random.default_rng(seed)
    pieces, sizes, truth, lengths = [], [], [], []
    for _ in range(SEQUENCES):
        total = 0
        while total < SEQUENCE_WORDS:
            language = usable[rng.integers(len(usable))]
            features, bounds, first, last = words[language][rng.integers(len(words[language]))]
            begin = int(rng.integers(first, last))
            end = min(last, begin + 1 + int(rng.geometric(1 / RUN_WORDS)))
            pieces.append(features[bounds[begin]:bounds[end]])
            sizes.append(np.diff(bounds[begin:end + 1]))
            truth.append(np.full(end - begin, language))
            total += end - begin
        lengths.append(total)
    used, column = np.unique(np.concatenate(pieces), return_inverse=True)
    bounds, truth = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.concatenate(truth)
    rows = np.concatenate([[0], np.cumsum(lengths)])
    target = np.eye(len(languages), dtype=np.float32)[truth]
    follows = np.ones(len(truth), bool)
    follows[rows[:-1]] = False
    after = np.flatnonzero(follows)
    seen = np.zeros((len(languages), len(languages)))
    np.add.at(seen, (truth[after - 1], truth[after]), 1)
    by_feature = np.argsort(column, kind="stable")
    feature_bounds = np.searchsorted(column[by_feature], np.arange(len(used) + 1))
    word_of = np.repeat(np.arange(len(truth)), np.diff(bounds))[by_feature]
    state = [np.zeros((len(used), len(languages)), np.float32), np.zeros(seen.shape, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    for step in range(1, steps + 1):
        probabilities, expected = posteriors(np.stack([segment_sums(table[column], bounds) for table in state[0].T], axis=1), rows, state[1])
        gradients = [segment_sums((probabilities - target)[word_of], feature_bounds) + 0.05 * state[0], (expected() - seen) + 0.05 * state[1]]
        for i, (gradient, (mean, square)) in enumerate(zip(gradients, moments)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            state[i] = state[i] - np.float32(0.05) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + np.float32(1e-8))
    weights = np.zeros((size, len(languages)), np.float32)
    weights[used] = state[0]
    return Model(languages, weights, state[1])


def label_words(texts: pa.Array, model: Model):
    """Language probabilities of the words of ``texts``, in runs of texts: (first, last, probabilities, rows)."""
    tables = np.ascontiguousarray(model.weights.T)
    emissions, counts, size, first = [], [], 0, 0
    for part in slices(texts):
        features, bounds, rows = _features(part)
        emissions.append(np.stack([segment_sums(table[features], bounds) for table in tables], axis=1))
        counts.append(np.diff(rows))
        size += len(part.data)
        if size >= BATCH_BYTES or part.last == len(texts):
            rows = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            yield first, part.last, posteriors(np.concatenate(emissions), rows, model.transitions)[0], rows
            emissions, counts, size, first = [], [], 0, part.last


def main_language(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score): the language of most words, and its share of all by probability.

    A text that is null or has no letter, and every text when there was nothing
    to learn from, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            texts, names, scores = batch.column(1), [], []
            for first, last, probabilities, rows in label_words(texts, model) if model.languages else ():
                shares = segment_sums(probabilities, rows) / np.maximum(1, np.diff(rows))[:, None]
                for i, (best, share) in enumerate(zip(shares.argmax(axis=1), shares.max(axis=1))):
                    # Words can be symbols beyond ASCII, which are no letters.
                    known = any(map(str.isalpha, texts[first + i].as_py() or ""))
                    names.append(model.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, float(share)) if known else 0.0)
            if not model.languages:
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")

"""A text quality classifier: logistic regression on hashed words and word pairs.

It is trained with follow-the-regularised-leader updates, which give each weight
a learning rate of its own and keep the weights of rare features at zero.  A
score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from corate.llm.memory import frees_memory
from corate.llm.words import hashed_words, mix

BITS = 18
#: Labelled texts that the classifier is fitted on at most, chosen by a hash of their ID.
TRAINING_ROWS = 20_000
PASSES = 3
#: Stands for every pair of equal words.
REPEATED = np.uint64(2)
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The features of each text: a number below 2^BITS for each word and each pair of neighbours.

    Runs of signs are words too, and all pairs of equal words are one feature.  Yields the first text of a step, the text after
    its last one, the features, and where each text's features start, with their
    number at the end.
    """
    for first, last, words, bounds in hashed_words(texts, split_signs=True):
        # Word i and the pair that it begins stand side by side; the last word of a text begins none.
        pairs = np.empty((len(words), 2), np.uint64)
        pairs[:, 0] = words
        pairs[:-1, 1] = np.where(words[1:] == words[:-1], REPEATED, mix(words[:-1]) + words[1:])
        inside = np.ones((len(words), 2), bool)
        inside[bounds[1:][np.diff(bounds) > 0] - 1, 1] = False
        n_words = np.diff(bounds)
        ends = np.cumsum(np.maximum(2 * n_words - 1, 0))
        yield first, last, (mix(pairs[inside]) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([[0], ends])


def _examples(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per text of a batch: its features, how often it has each, and its label."""
    labels = batch.column("label").to_numpy()
    for first, last, found, bounds in features(batch.column("text")):
        for i in range(last - first):
            used, counts = np.unique(found[bounds[i] : bounds[i + 1]], return_counts=True)
            yield used.astype(np.int32), counts.astype(np.int32), labels[first + i]


def fitted_weights(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Weights of all features and, at the end, of a constant, fitted on texts labelled 0 or 1."""
    # The texts themselves are not kept, only their features.
    examples = list(chain.from_iterable(map(_examples, batches)))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(PASSES):
        for used, counts, label in examples:
            used, values = np.append(used, 1 << BITS), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)
            w = weights(used)
            gradient = (_probability(w @ values) - label) * values
            squares = n[used] + gradient**2
            z[used] += gradient - (np.sqrt(squares) - np.sqrt(n[used])) / RATE * w
            n[used] = squares
    return weights(slice(None))


def _probability(score: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def train(labelled: DataFrame) -> np.ndarray:
    """Fit the classifier on rows with ``id``, ``text`` and ``label`` (0 or 1).

    Rows with a null ID or label are left out.  Of more than ``TRAINING_ROWS`` rows, about
    so many are used.  One task fits the weights, whose number is fixed.  Without
    any labelled row all scores are 0.5.
    """
    usable = labelled.where("id is not null and label in (0, 1)")
    share = min(1.0, TRAINING_ROWS / max(1, usable.select("id").count()))
    sample = usable.where(F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    @frees_memory
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if batch.num_rows)
        if first := next(filled, None):
            weights = fitted_weights(chain([first], filled))
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32)], pa.list_(pa.float32()))], ["weights"])

    ordered = sample.select("id", "text", F.col("label").cast("int").alias("label")).repartition(1).sortWithinPartitions(F.xxhash64("id"), "text")
    found = ordered.mapInArrow(fit, "weights array<float>").toArrow()["weights"]
    return found.combine_chunks().flatten().to_numpy() if len(found) else np.zeros((1 << BITS) + 1, np.float32)


def scorer(weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1.  A null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), float(weights[-1]))
        for first, last, found, bounds in features(texts):
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            if len(filled):
                scores[first + filled] += np.add.reduceat(weights[found], bounds[filled], dtype=np.float64) / np.sqrt(sizes[filled])
        return pa.array(_probability(scores))

    return score

"""Importance resampling: documents drawn so that their words resemble a target text collection.

Runs of words are hashed into buckets.  A bucket's gain compares how frequent it is in
the target and in all documents, and a document's weight is its mean gain.  Adding
random Gumbel noise to the weights and taking the highest sums draws documents without
replacement, likelier ones more often.

The lowest drawn score is found without sorting all of them.  A quantile sketch gives a
bracket around it, exact counts outside confirm or widen the bracket, and
only the documents in it are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from corate.llm.words import plain_words
from corate.operators.indexing import number_within_groups
from corate.session import materialize

#: Half the share of the documents that the first bracket should hold.
BRACKET = 0.001


def word_buckets(text: str | None, longest_run: int, n_buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of all its runs of up to ``longest_run`` words."""
    words = plain_words(text)
    hashes = runs = list(map(crc32, words))
    for length in range(1, longest_run):
        # The hash of a longer run goes on from that of the run without its last word.
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[length:])]
        hashes = hashes + runs
    return len(words), np.array(hashes, np.int64) % n_buckets


def bucket_counts(texts: DataFrame, longest_run: int, n_buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(word_buckets(text.as_py(), longest_run, n_buckets)[1], minlength=n_buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    total = np.zeros(n_buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # n_buckets rows at most
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down.  Each bucket counts once more than it occurs."""
    both = int(target.sum()) + len(target), int(documents.sum()) + len(documents)
    ratios = ((t + 1) * both[1] / ((s + 1) * both[0]) for t, s in zip(target.tolist(), documents.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weights(gains: np.ndarray, longest_run: int):
    @F.arrow_udf("struct<n_words long, n_features long, weight long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                rows[0, i], buckets = word_buckets(text.as_py(), longest_run, len(gains))
                rows[1, i] = len(buckets)
                rows[2, i] = gains[buckets].sum() // max(1, len(buckets))
            yield pa.StructArray.from_arrays(list(map(pa.array, rows)), ["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(id_column: str, seed: int) -> Column:
    """A thousand times a standard Gumbel number that the ID and the seed decide, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    n_buckets: int = 10_000,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its ID, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` per cent, rounded
    down, are drawn.  ``rank`` numbers them from the highest score down; it is null for
    all others.  Equal scores rank by the smaller ID.

    A null text has no words.  A document without words has the weight 0.  Rows
    whose ID repeats are documents of their own with the same noise; rows without an ID share
    the noise too and come last among equal scores.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = (bucket_counts(t, longest_run, n_buckets) for t in (target.select(text_column), texts.select("text")))
    found = texts.select("id", _weights(bucket_gains(*counts), longest_run)(F.col("text")).alias("found"))
    scored = materialize(
        found.select("id", "found.*", (F.col("found.weight") + gumbel_noise("id", seed)).alias("score"), F.monotonically_increasing_id().alias("row")),
        "scores",
    )
    places = scored.where(F.col("n_words") >= least_words).select(
        "score", F.struct((-F.col("score")).alias("down"), F.col("id").isNull().alias("last"), "id", "row").alias("place")
    )
    n_drawn = places.count() * percent // 100
    drawn = places.where(F.col("place") <= _place_at(places, n_drawn)) if n_drawn else places.where("false")
    ranks = number_within_groups(drawn.select("place"), [], ["place"], "rank").select("place.row", "rank")
    return scored.join(ranks, "row", "left").select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def _place_at(places: DataFrame, position: int) -> Column:
    """The place at a position (from 1) of the order from the highest score down."""
    share, slack = 1 - position / places.count(), BRACKET
    while True:
        ends = [max(0.0, share - slack), min(1.0, share + slack)]
        low, high = places.agg(F.percentile_approx("score", ends, math.ceil(4 / slack))).first()[0]
        low, high = (None if ends[0] == 0 else low), (None if ends[1] == 1 else high)  # open ends
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above if low is None else ~above & (F.col("score") >= low)
        n = places.agg(F.count_if(above).alias("above"), F.count_if(inside).alias("inside")).first()
        if n.above < position <= n.above + n.inside:
            numbered = number_within_groups(places.where(inside).select("place"), [], ["place"], "position")
            place = numbered.where(F.col("position") == position - n.above).first().place
            types = dict(places.select("place.*").dtypes)
            return F.struct(*(F.lit(place[c]).cast(types[c]).alias(c) for c in types))
        slack *= 4

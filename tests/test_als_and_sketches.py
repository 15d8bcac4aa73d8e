"""Factorisation laws, approximate similarity search and sketches against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from corate.operators import similarity as sm
from corate.operators import sketches as sk
from corate.operators.ratings import dedupe_ratings, valid_ratings
from corate.plans import queries as q
from corate.sources import tables as tb
from tests.conftest import shuffled_rows, tables


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings with a planted rank-2 structure: 1 + (user mod 3) * (item mod 3)."""
    rows = []
    for u in range(60):
        for i in range(40):
            if (u * 7 + i * 3) % 5 != 0:
                rows.append((f"user{u:03d}", f"item{i:03d}", float(1 + (u % 3) * (i % 3))))
    df = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    test = df.where(F.xxhash64("user_id", "business_id") % 5 == 0)
    train = df.join(test, ["user_id", "business_id"], "left_anti")
    return train, test


def test_id_index_is_dense_and_ordered(spark):
    folder = tables("sf0.01")
    index = q.id_index(spark, folder).collect()
    for kind in ("user", "business"):
        ids = sorted((r.id, r.idx) for r in index if r.kind == kind)
        assert [idx for _, idx in ids] == list(range(len(ids)))


def test_minhash_pairs_are_exact_and_recall(spark):
    folder = tables("sf0.1")
    ratings = valid_ratings(tb.train_ratings(spark, folder))
    exact = {(r.business_id_1, r.business_id_2): r.similarity for r in sm.jaccard_similar_businesses(ratings).collect()}
    approx = {(r.business_id_1, r.business_id_2): r.similarity for r in sm.jaccard_minhash_pairs(ratings).collect()}
    assert exact, "the tables hold look-alike businesses"
    for pair, value in approx.items():
        assert exact[pair] == value
    assert len(approx) >= 0.9 * len(exact)
    assert all(pair in approx for pair, value in exact.items() if value == 1.0)


def test_minhash_moves_ratings_once_and_leaves_out_unequal_sizes(spark):
    pairs = [(f"u{i}", f"b{i % 20}") for i in range(2000)] + [(f"u{i}", "twin") for i in range(0, 2000, 20)] + [("u1", "small")]
    ratings = spark.createDataFrame(pairs, "user_id string, business_id string")
    found = sm.minhash_candidate_pairs(ratings, threshold=0.5)
    assert [tuple(r) for r in found.collect()] == [("b0", "twin")]
    assert shuffled_rows(found) < 2 * len(pairs)
    # With enough bands of one row each, a single shared rater makes a candidate.
    pair = spark.createDataFrame([("u1", "a"), ("u2", "a"), ("u3", "a"), ("u1", "b")], "user_id string, business_id string")
    assert sm.minhash_candidate_pairs(pair, 60, 1).count() == 1
    assert sm.minhash_candidate_pairs(pair, 60, 1, threshold=0.5).count() == 0


def test_sketches_within_bounds(spark):
    folder = tables("sf0.01")
    train = tb.train_ratings(spark, folder)
    valid = valid_ratings(train)
    exact = {r.business_id: r.n for r in valid.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.n_raters for r in sk.approx_distinct_raters(valid).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[b] - exact[b]) <= 0.05 * exact[b] for b in exact)
    ratings = dedupe_ratings(train)
    values = {}
    for r in ratings.collect():
        values.setdefault(r.business_id, []).append(r.rating)
    for r in sk.approx_median_rating(ratings).collect():
        xs = sorted(values[r.business_id])
        n = len(xs)
        h = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        assert r.n == n
        assert any(xs[k - 1] == r.median_rating for k in range(1, n + 1) if abs(k - h) <= slack)

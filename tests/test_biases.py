"""The biases of users and businesses equal a direct solution of their equations."""

from __future__ import annotations

import random

import numpy as np

from corate.operators import biases
from corate.operators.biases import fit_biases, predict_from_biases
from corate.operators.ratings import dedupe_ratings, request_pairs
from corate.plans import studies
from corate.sources import tables as tb
from tests.conftest import shuffled_rows, tables

RATINGS = "user_id string, business_id string, rating double"


def exact_predictions(ratings, pairs, penalty=5.0):
    """Solves the normal equations as one dense system."""
    names = sorted({("u", u) for u, _, _ in ratings} | {("b", b) for _, b, _ in ratings})
    place = {name: i for i, name in enumerate(names)}
    mean = float(np.mean([r for _, _, r in ratings]))
    matrix, right = penalty * np.eye(len(names)), np.zeros(len(names))
    for user, business, rating in ratings:
        both = [place["u", user], place["b", business]]
        matrix[np.ix_(both, both)] += 1
        right[both] += rating - mean
    bias = np.linalg.solve(matrix, right)
    of = lambda name: bias[place[name]] if name in place else 0.0
    return {(u, b): mean + of(("u", u)) + of(("b", b)) for u, b in pairs}


def test_predictions_equal_the_exact_minimum(spark):
    folder = tables("odd")
    train = [(r.user_id, r.business_id, r.rating) for r in dedupe_ratings(tb.train_ratings(spark, folder)).collect()]
    pairs = [(r.user_id, r.business_id) for r in request_pairs(tb.test_ratings(spark, folder)).collect()]
    expected = exact_predictions(train, pairs)
    found = {(r.user_id, r.business_id): r.prediction for r in studies.bias_model_job(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[pair] - expected[pair]) for pair in pairs) < 1e-4


def test_one_more_star_everywhere_moves_predictions_by_one(spark):
    rnd = random.Random(8)
    # A business that everyone rated, so that users hang together closely.
    pairs = {(f"u{i}", "all") for i in range(60)} | {(f"u{rnd.randint(0, 59)}", f"b{rnd.randint(0, 20)}") for _ in range(300)}
    rows = [(*pair, float(rnd.randint(1, 4))) for pair in sorted(pairs)]
    requests = spark.createDataFrame([("u1", "b1"), ("u1", "new"), ("new", "all"), ("new", "new")], "user_id string, business_id string")
    results = []
    for more in (0, 1):
        ratings = spark.createDataFrame([(u, b, r + more) for u, b, r in rows], RATINGS)
        results.append({(r.user_id, r.business_id): r.prediction for r in predict_from_biases(ratings, fit_biases(ratings), requests).collect()})
    expected = exact_predictions(rows, results[0])
    for pair, value in expected.items():
        assert abs(results[0][pair] - value) < 1e-4 and abs(results[1][pair] - value - 1) < 1e-4


def test_a_step_moves_sums_and_no_ratings(spark, monkeypatch):
    ratings = spark.createDataFrame([(f"u{i}", f"b{j}", float(1 + (i * j) % 5)) for i in range(30) for j in range(100)], RATINGS)
    moved, materialize = [], biases.materialize

    def counted(df, name):
        if name == "bias-search":
            moved.append(shuffled_rows(df))
        return materialize(df, name)

    monkeypatch.setattr(biases, "materialize", counted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As with tables too large to be sent to all tasks.
    try:
        fit_biases(ratings)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(moved) > 1 and max(moved[1:]) < 3000


def test_no_ratings(spark):
    nothing = spark.createDataFrame([], RATINGS)
    requests = spark.createDataFrame([("u", "b")], "user_id string, business_id string")
    assert fit_biases(nothing).count() == 0
    assert [tuple(r) for r in predict_from_biases(nothing, fit_biases(nothing), requests).collect()] == [("u", "b", None)]

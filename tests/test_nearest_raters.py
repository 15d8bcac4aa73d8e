"""The search for the most similar raters, against comparing every request with every rater."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from corate.operators import neighborhood as nb


def made_up_ratings(seed: int, n_users: int = 120, n_businesses: int = 30) -> dict[int, dict[int, float]]:
    """Business 0 is rated by nearly everyone, user 3 rated everything, and some users give equal stars only."""
    rng = random.Random(seed)
    stars = {}
    for u in range(n_users):
        rated = set(range(n_businesses)) if u == 3 else {0} | set(rng.sample(range(n_businesses), rng.randint(1, 9)))
        stars[u] = {b: 4.0 if u % 10 == 7 else float(rng.randint(1, 5)) for b in sorted(rated)}
    return stars


def deviations(stars):
    return {u: {b: len(own) * r - sum(own.values()) for b, r in own.items()} for u, own in stars.items()}


def expected_nearest(dev, u, b, k, max_overlap):
    def similarity(v):
        shared = sorted(j for j in dev[u] if j in dev[v] and j != b)[:max_overlap]
        dot = sum(dev[u][j] * dev[v][j] for j in shared)
        norms = [sum(dev[w][j] ** 2 for j in shared) for w in (u, v)]
        return round(dot / math.sqrt(norms[0] * norms[1]), 12) if dot else 0.0

    return sorted((-similarity(v), v) for v in dev if b in dev[v])[:k]


def test_popular_businesses_are_searched_in_blocks(spark, monkeypatch):
    """However many raters a business has, a request keeps only its nearest ones of each block."""
    monkeypatch.setattr(nb, "SEARCH_STEPS", (20,))
    monkeypatch.setattr(nb, "BLOCK_RATERS", 40)
    monkeypatch.setattr(nb, "BLOCK_REQUESTS", 7)
    stars = made_up_ratings(1)
    name = "user{:03}".format
    rows = [(name(u), f"b{b:02}", r) for u, own in stars.items() for b, r in own.items()]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    asked = [(u, b) for u in range(0, 120, 4) for b in (0, 5)]
    requests = spark.createDataFrame([(name(u), f"b{b:02}") for u, b in asked], "user_id string, business_id string")
    dev = deviations(stars)
    expected = {
        (name(u), f"b{b:02}", rank, name(v)) for u, b in asked for rank, (_, v) in enumerate(expected_nearest(dev, u, b, 5, 14), 1)
    }
    found = nb.top_user_neighbors(ratings, requests, k=5).collect()
    assert {(r.user_id, r.business_id, r.rank, r.neighbor_id) for r in found} == expected
    encoded = nb._Encoded(ratings, requests)
    kept = nb._similarities(encoded.scaled, encoded.requests, 14, 5).groupBy("u", "b").count().collect()
    assert max(r["count"] for r in kept) <= 5 * 4  # The first step and three blocks.

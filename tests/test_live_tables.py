"""Tables that batches of changes keep up to date equal a full computation, however the changes are cut and ordered."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from corate.operators.components import connected_components
from corate.operators.similarity import item_cosine_similarity
from corate.plans.jobs import merged_listings
from corate.sources.tables import RATING_EVENTS_SCHEMA
from corate.streaming.history import RatingHistory

RATINGS = "user_id string, business_id string, rating double"
START = datetime(2024, 1, 1)


def made_up_changes(n):
    """Upserts and deletes of few pairs, many of them at the same time."""
    rnd = random.Random(5)
    changes = []
    for i in range(n):
        rating = rnd.choice([None, 1.0, 2.5, 4.0, 5.0])
        when = START + timedelta(hours=rnd.randint(0, 30))
        changes.append((i, f"u{rnd.randint(0, 7)}", f"b{rnd.randint(0, 5)}", rating, "upsert" if rating else "delete", when, when))
    return changes


BASE = [(f"u{i}", f"b{j}", float(1 + (i * j) % 5)) for i in range(9) for j in range(7) if (i + j) % 3]
CHANGES = made_up_changes(120)


def batches(order):
    """The changes in arrival order, backwards or shuffled, with some delivered again in a later batch."""
    changes = list(CHANGES)
    if order == "backwards":
        changes.reverse()
    elif order == "shuffled":
        random.Random(order).shuffle(changes)
    return [changes[:50], changes[40:55], changes[55:]] if order != "at once" else [changes]


def states():
    """Each pair's states in order of time: when they begin, and the rating or None."""
    found = {(u, b): {datetime.min: r} for u, b, r in BASE}
    for _, user, business, rating, _, when, _ in CHANGES:  # in order of their IDs
        found.setdefault((user, business), {})[when] = rating
    return {pair: sorted(times.items()) for pair, times in found.items()}


@pytest.mark.parametrize("order", ["at once", "backwards", "shuffled"])
def test_history_corrects_periods(spark, order):
    history = RatingHistory(spark, tempfile.mkdtemp(prefix="corate-history-"))
    history.create(spark.createDataFrame(BASE, RATINGS))
    for number, changes in enumerate(batches(order)):
        history.update(spark.createDataFrame(changes, RATING_EVENTS_SCHEMA), number)
    history.update(spark.createDataFrame(changes, RATING_EVENTS_SCHEMA), number)  # the last batch runs again
    expected = set()
    for (user, business), times in states().items():
        for (begin, rating), (end, _) in zip(times, [*times[1:], (None, None)]):
            if rating:
                expected.add((user, business, rating, None if begin == datetime.min else begin, end))
    found = list(map(tuple, history.periods().collect()))
    assert len(found) == len(expected) and set(found) == expected
    noon = START + timedelta(hours=12)
    then = {(*pair, [r for t, r in times if t <= noon][-1]) for pair, times in states().items() if times[0][0] <= noon}
    assert set(map(tuple, history.ratings_at(noon).collect())) == {row for row in then if row[2]}


def test_chain_of_listings_gets_one_id(spark):
    names = [f"b{i:02d}" for i in range(50)]
    random.Random(3).shuffle(names)
    links = [(min(p), max(p)) for p in zip(names, names[1:])] + [("x1", "x2"), ("x2", "x2"), ("x1", "x2")]
    links = spark.createDataFrame(links, "business_id_1 string, business_id_2 string")
    groups = dict(map(tuple, connected_components(links).collect()))
    assert groups == {name: "b00" for name in names} | {"x1": "x1", "x2": "x1"}
    assert connected_components(links.limit(0)).collect() == []

    ratings = [("u1", "b07", 1.0, 3), ("u1", "b31", 2.0, 9), ("u1", "x2", 3.0, 1), ("u2", "alone", 4.0, 2)]
    path = f"{tempfile.mkdtemp(prefix='corate-listings-')}/groups"
    merged = merged_listings(spark.createDataFrame(ratings, f"{RATINGS}, seq long"), links, path)
    assert set(map(tuple, merged.collect())) == {("u1", "b00", 2.0, 9), ("u1", "x1", 3.0, 1), ("u2", "alone", 4.0, 2)}
    assert set(map(tuple, spark.read.parquet(path).collect())) == {("b07", "b00"), ("b31", "b00"), ("x2", "x1"), ("alone", "alone")}

"""Studies in time and of ranked lists, compared with direct computations in plain Python."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime

from corate.operators import neighborhood as nb
from corate.operators.ranking import hit_rates, popular_places
from corate.operators.ratings import dedupe_ratings, request_pairs
from corate.operators.timelines import totals_before
from corate.plans import studies
from corate.plans.jobs import als_job
from corate.sources import tables as tb
from corate.sources.lines import good_lines_of_kind
from tests.conftest import shuffled_rows, tables

PAIRS = "user_id string, business_id string"


def test_popular_places_and_hit_rates(spark):
    rnd = random.Random(4)
    rated = {(f"u{rnd.randint(0, 9)}", f"b{int(rnd.paretovariate(0.6)) % 40:02d}") for _ in range(250)}
    trained = {pair for pair in rated if rnd.random() < 0.9}  # the others have no valid rating
    counts = Counter(b for _, b in trained)
    order = sorted(counts, key=lambda b: (-counts[b], b))
    lists = {u: [b for b in order if (u, b) not in rated] for u in {u for u, _ in rated} | {"new"}}
    liked = {(u, b) for u, own in lists.items() for b in own if rnd.random() < 0.4}
    frame = lambda pairs: spark.createDataFrame(sorted(pairs), PAIRS)
    places = popular_places(frame(trained), frame(rated), frame(liked))
    assert {(r.user_id, r.business_id): r.place for r in places.collect()} == {(u, b): lists[u].index(b) + 1 for u, b in liked}

    found = hit_rates(frame(liked), {"popular": places, "none": places.limit(0)}, k=4).collect()
    hits = [sum(lists[u].index(b) < k for u, b in liked) for k in range(1, 5)]
    assert [tuple(r) for r in found] == [(k, len(liked), n, n / len(liked), 0, 0.0) for k, n in enumerate(hits, 1)]
    assert [tuple(r) for r in hit_rates(frame(liked).limit(0), {"popular": places}, k=1).collect()] == [(1, 0, 0, None)]


def test_recommendation_hit_rate_keeps_its_laws(spark):
    found = studies.recommendation_hit_rate(spark, tables("odd")).collect()
    assert [r.k for r in found] == list(range(1, 11)) and len({r.liked for r in found}) == 1
    for name in ("als_hits", "popular_hits"):
        hits = [r[name] for r in found]
        assert hits == sorted(hits) and hits[-1] <= found[0].liked


def test_totals_before_a_moment(spark):
    at = [datetime(2026, 1, day) for day in (1, 2, 2, 3)]
    moves = [("a", None, 1, 2.0)] * 2000 + [("a", at[0], 1, 5.0), ("a", at[1], -1, -2.0), ("b", at[0], 1, 3.0)]
    moves = spark.createDataFrame(moves, "key string, at timestamp, n int, total double")
    moments = spark.createDataFrame([("a", at[0], 1), ("a", at[2], 2), ("a", at[3], 3), ("b", at[0], 4), ("c", at[0], 5)], "key string, at timestamp, id bigint")
    found = totals_before(moves, moments, "key")
    assert {r.id: (r.n, r.total) for r in found.collect()} == {1: (2000, 4000.0), 2: (2001, 4005.0), 3: (2000, 4003.0), 4: (0, 0.0), 5: (0, 0.0)}
    assert shuffled_rows(found) < 500


def test_first_usable_prediction(spark):
    folder = tables("odd")
    train, test = dedupe_ratings(tb.train_ratings(spark, folder)), tb.test_ratings(spark, folder)
    by_model = {}
    for name, predict in (("user_based", nb.predict_user_based), ("item_based", nb.predict_item_based)):
        by_model[name] = {(r.user_id, r.business_id): r.prediction for r in predict(train, request_pairs(test)).where("status = 'ok'").collect()}
    ratings = defaultdict(list)
    for r in train.collect():
        for key in (("business_mean", r.business_id), ("user_mean", r.user_id), ("global_mean", None)):
            ratings[key].append(r.rating)
    found = studies.hybrid_prediction_job(spark, folder).collect()
    assert len(found) == len({(r.user_id, r.business_id) for r in test.collect()})
    for r in found:
        pair = r.user_id, r.business_id
        choices = [(name, predicted[pair]) for name, predicted in by_model.items() if pair in predicted]
        keys = [("business_mean", r.business_id), ("user_mean", r.user_id), ("global_mean", None)]
        source, prediction = (choices + [(name, sum(v) / len(v)) for name, i in keys if (v := ratings.get((name, i)))])[0]
        assert r.source == source and math.isclose(r.prediction, prediction, rel_tol=1e-9)


def test_factorisation_job_scores_all_known_lines(spark):
    lines = tb.rating_lines(spark, tables("odd"))
    train, test = (good_lines_of_kind(lines, kind).collect() for kind in ("train", "test"))
    users, businesses = {r.user_id for r in train}, {r.business_id for r in train}
    known = [r for r in test if r.user_id in users and r.business_id in businesses]
    folder = tempfile.mkdtemp(prefix="corate-als-job-")
    result = als_job(lines, f"{folder}/out", f"{folder}/bad")
    rows = result.output.collect()
    assert Counter((r.user_id, r.business_id) for r in rows) == Counter((r.user_id, r.business_id) for r in known)
    predicted = {(r.user_id, r.business_id): r.prediction for r in rows}
    error = math.sqrt(sum((r.rating - predicted[r.user_id, r.business_id]) ** 2 for r in known) / len(known))
    assert result.n == len(known) and math.isclose(result.rmse, error, rel_tol=1e-9)
    written = spark.read.option("header", True).csv(result.output_path)
    assert written.columns == ["user_id", "business_id", "prediction"] and written.count() == len(known)

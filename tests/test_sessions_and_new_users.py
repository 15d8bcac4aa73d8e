"""User sessions across batches and restarts, factors of new users, and the error report's totals."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timedelta

import numpy as np

from corate.operators.new_users import new_user_factors
from corate.operators.ratings import valid_ratings
from corate.plans import studies
from corate.sources import tables as tb
from corate.streaming.sessions import append_sessions, with_open_sessions
from tests.conftest import tables

START = datetime(2025, 3, 1)


def change(event_id, user, days, arrives_after_hours=0, business="b1"):
    made = START + timedelta(days=days)
    return event_id, user, business, 4.0, "upsert", made, made + timedelta(hours=arrives_after_hours)


def test_sessions_go_on_after_a_stop(spark):
    root, work = tempfile.mkdtemp(prefix="corate-drops-"), tempfile.mkdtemp(prefix="corate-sessions-")
    drops = [
        [change(1, "u1", 0), change(2, "u1", 7, business="b2"), change(3, "u2", 0), change(4, "u2", 7.001)],
        # One change joins the sessions of u2; another one would if it weren't 73 hours late.
        [change(5, "u2", 5, 72), change(5, "u2", 5, 80), change(6, "u3", 1, 73), change(7, "u4", 10)],
        [change(8, "u4", 40), change(9, "u1", 41)],
    ]
    n_complete = []
    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, tb.RATING_EVENTS_SCHEMA).write.parquet(f"{root}/{i}")
        events, complete = append_sessions(spark, root, work)
        n_complete.append(complete.count())
    session = lambda user, first, last, n, businesses: (user, START + timedelta(days=first), START + timedelta(days=last), n, businesses)
    expected = [session("u1", 0, 7, 2, 2), session("u1", 41, 41, 1, 1), session("u2", 0, 7.001, 3, 1), session("u4", 10, 10, 1, 1), session("u4", 40, 40, 1, 1)]
    assert sorted(map(tuple, with_open_sessions(complete, events.events()).collect())) == expected
    assert n_complete[0] == 0 and n_complete[2] == 3


def test_new_users_get_least_squares_factors(spark):
    rng = np.random.default_rng(1)
    factors = {f"b{i}": rng.normal(size=3).astype(np.float32) for i in range(6)}
    ratings = [("many", f"b{i}", float(i % 5 + 1)) for i in range(6)] + [("one", "b2", 4.0), ("one", "unknown", 1.0), ("none", "unknown", 2.0)]
    stored = spark.createDataFrame([(b, q.tolist()) for b, q in factors.items()], "business_id string, features array<float>")
    found = {r.user_id: r.features for r in new_user_factors(spark.createDataFrame(ratings, "user_id string, business_id string, rating double"), stored).collect()}
    assert found.keys() == {"many", "one"}
    for user, p in found.items():
        q, r = (np.array(v, float) for v in zip(*[(factors[b], x) for u, b, x in ratings if u == user and b in factors]))
        assert np.allclose(p, np.linalg.solve(q.T @ q + 0.1 * len(r) * np.eye(3), q.T @ r), atol=1e-5)


def test_error_report_adds_up(spark):
    folder = tables("odd")
    rows = {(r.bucket, r["class"]): r for r in studies.model_error_report(spark, folder).collect()}
    cells = [r for (bucket, kind), r in rows.items() if "all" not in (bucket, kind)]
    total = rows["all", "all"]
    assert total.n == tb.test_ratings(spark, folder).count()
    for name in ("n", "user_based_ok", "item_based_ok", "als_n"):
        assert total[name] == sum(r[name] for r in cells)
    for model in ("user_based", "item_based"):
        assert math.isclose(total[f"{model}_rmse"] ** 2 * total.n, sum(r[f"{model}_rmse"] ** 2 * r.n for r in cells), rel_tol=1e-9)
    assert all(r.als_n == r.n for r in cells if r["class"] in ("warm", "seen_pair"))

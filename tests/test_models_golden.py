"""Hand-sized golden cases for the neighbourhood models, worked out from their definitions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from corate.operators import neighborhood as nb
from corate.operators import similarity as sm
from corate.operators.ratings import request_pairs

TRAIN = [
    ("u1", "a", 5.0), ("u1", "b", 3.0), ("u1", "c", 4.0),
    ("u2", "a", 4.0), ("u2", "b", 2.0), ("u2", "c", 1.0), ("u2", "d", 5.0),
    ("u3", "a", 1.0), ("u3", "b", 4.0), ("u3", "d", 1.0),
    ("u4", "c", 3.0), ("u4", "d", 3.0),
    ("u5", "e", 4.0),
]
TEST = [("u1", "d", 4.0), ("u3", "c", 2.0), ("u4", "a", 3.0), ("u5", "a", 5.0), ("u1", "z", 3.0), ("u9", "a", 4.0)]


@pytest.fixture(scope="module")
def frames(spark):
    train = spark.createDataFrame(TRAIN, "user_id string, business_id string, rating double")
    test = spark.createDataFrame(TEST, "user_id string, business_id string, rating double")
    return train, test


def as_dict(df):
    return {(r.user_id, r.business_id): (round(r.prediction, 6), r.status) for r in df.collect()}


@pytest.mark.parametrize(
    "k,overlap,u1d,u3c",
    [(1, 14, 6.0, None), (2, 14, 6.0, 4.0), (14, 1, 5.5, 3.0), (2, 1, 6.0, 2.0)],
)
def test_user_based_variants(frames, k, overlap, u1d, u3c):
    train, test = frames
    got = as_dict(nb.predict_user_based(train, request_pairs(test), k=k, max_overlap=overlap))
    assert got[("u1", "d")] == (u1d, "ok")
    assert got[("u3", "c")] == ((u3c, "ok") if u3c is not None else (0.0, "no_weight"))


def test_item_based_default_and_gate(frames):
    train, test = frames
    got = as_dict(nb.predict_item_based(train, request_pairs(test)))
    assert got == {
        ("u1", "d"): (4.162275, "ok"),
        ("u3", "c"): (2.082436, "ok"),
        ("u4", "a"): (3.0, "ok"),
        ("u5", "a"): (0.0, "no_weight"),
        ("u1", "z"): (0.0, "cold_item"),
        ("u9", "a"): (0.0, "cold_user"),
    }
    gated = as_dict(nb.predict_item_based(train, request_pairs(test), history_limit=3))
    assert gated[("u1", "d")] == (0.0, "no_weight")
    assert gated[("u3", "c")] == (0.0, "no_weight")
    assert gated[("u4", "a")] == (3.0, "ok")


def test_seen_pair_is_its_own_neighbour(spark, frames):
    train, _ = frames
    req = spark.createDataFrame([("u2", "b")], "user_id string, business_id string")
    assert as_dict(nb.predict_user_based(train, req))[("u2", "b")] == (1.604038, "ok")
    assert as_dict(nb.predict_item_based(train, req))[("u2", "b")] == (3.050675, "ok")


def test_item_cosines_and_jaccard(frames):
    train, _ = frames
    cos = {(r.business_id_1, r.business_id_2): round(r.similarity, 6) for r in sm.item_cosine_similarity(train).collect()}
    assert cos == {
        ("a", "b"): 0.773642, ("a", "c"): 0.909065, ("a", "d"): 0.998868,
        ("b", "c"): 0.941742, ("b", "d"): 0.613941, ("c", "d"): 0.759257,
    }
    jac = {(r.business_id_1, r.business_id_2): r.similarity for r in sm.jaccard_similar_businesses(train).collect()}
    assert jac == {("a", "b"): 1.0, ("a", "c"): 0.5, ("a", "d"): 0.5, ("b", "c"): 0.5, ("b", "d"): 0.5, ("c", "d"): 0.5}


def test_top_neighbors_fill_zero_slots(frames):
    train, test = frames
    rows = nb.top_user_neighbors(train, request_pairs(test)).where(
        (F.col("user_id") == "u1") & (F.col("business_id") == "d")
    ).orderBy("rank").collect()
    assert [(r.rank, r.neighbor_id, round(r.similarity, 6)) for r in rows] == [
        (1, "u2", 0.577350), (2, "u4", 0.0), (3, "u3", -0.948683)
    ]


def test_overlap_cap_keeps_smallest_ids(spark):
    # A made-up pair of users sharing 20 businesses; only the first 3 in ID order may count.
    rows = [("u", f"b{i:02d}", float(1 + i % 5)) for i in range(20)] + [
        ("v", f"b{i:02d}", float(1 + (i * 3) % 5)) for i in range(20)
    ] + [("v", "t", 5.0), ("w", "t", 1.0), ("w", "b00", 2.0), ("w", "b01", 4.0)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    req = spark.createDataFrame([("u", "t")], "user_id string, business_id string")
    capped = nb.user_similarities(train, req, max_overlap=3).collect()
    # Brute force over the three smallest shared businesses.
    by = {}
    for user, biz, r in rows:
        by.setdefault(user, {})[biz] = r
    mean = {user: sum(v.values()) / len(v) for user, v in by.items()}
    for row in capped:
        shared = sorted((set(by["u"]) & set(by[row.neighbor_id])) - {"t"})[:3]
        du = [by["u"][j] - mean["u"] for j in shared]
        dv = [by[row.neighbor_id][j] - mean[row.neighbor_id] for j in shared]
        num = sum(x * y for x, y in zip(du, dv))
        want = 0.0 if num == 0 else num / math.sqrt(sum(x * x for x in du) * sum(y * y for y in dv))
        assert row.similarity == pytest.approx(want, abs=1e-12)


def test_jaccard_finds_every_pair_at_any_threshold(spark):
    import random

    # Made-up rater sets: look-alike businesses share most raters; a few users rate almost everything.
    rnd = random.Random(5)
    sets = {"whole": set(range(1000, 1100)), "part": set(range(1000, 1055))}  # a similarity of exactly 0.55
    for b in range(60):
        base = rnd.sample(range(200), rnd.randint(1, 25))
        sets[f"b{b:02d}"] = {*base, 999}
        if b % 3 == 0:
            sets[f"t{b:02d}"] = {*(u for u in base if rnd.random() < 0.8), *rnd.sample(range(200), 2)}
    rows = [(f"u{u}", b, 3.0) for b, users in sets.items() for u in users]
    df = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    for t in (0.3, 0.5, 0.55, 0.7):
        found = {(a, b): s for a, b, s in sm.jaccard_similar_businesses(df, t).collect()}
        pairs = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
        assert found == {pair: s for pair, s in pairs.items() if s >= t}


def test_popular_businesses_with_few_shared_raters_are_not_compared(spark):
    # Made-up rater sets: each two popular businesses share one user who rated nothing else; two are the same place.
    sets = {f"p{b}": {f"u{b}-{n}" for n in range(60)} | {f"s{min(a, b)}-{max(a, b)}" for a in range(8) if a != b} for b in range(8)}
    sets["same"] = {*list(sorted(sets["p0"]))[:50], "new"}
    df = spark.createDataFrame([(u, b, 3.0) for b, users in sets.items() for u in users], "user_id string, business_id string, rating double")
    assert [tuple(pair) for pair in sm.jaccard_candidates(df).collect()] == [("p0", "same")]


def test_equal_cosines_rank_by_id(spark):
    # Both pairs have the same cosine, but computed from these sums it differs in the last bit.
    lower = list(zip((1, 1, 1), (2, 5, 5)))
    higher = list(zip((1, 1, 1), (1, 1, 2)))
    rows = [(f"{name}{i}", b, float(r)) for name, pairs in (("b", lower), ("c", higher)) for i, (x, y) in enumerate(pairs) for b, r in (("a", x), (name, y))]
    df = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    top = [r.similar_business_id for r in sm.business_top_similar(df).where("business_id = 'a'").orderBy("rank").collect()]
    assert top == ["b", "c"]


def test_item_pairs_with_one_user_who_rated_everything(spark):
    import math

    rated = {f"u{i}": {f"b{j:03d}": 1.0 + (i + j) % 5 for j in range(0, 150, i + 1)} for i in range(6)}
    rows = [(u, b, r) for u, ratings in rated.items() for b, r in ratings.items()]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    raters = {}
    for u, b, r in rows:
        raters.setdefault(b, {})[u] = r
    want = {}
    for a in raters:
        for b in raters:
            shared = sorted(set(raters[a]) & set(raters[b]))
            if a < b and shared:
                x, y = ([raters[i][u] for u in shared[:2]] for i in (a, b))
                cosine = sum(p * q for p, q in zip(x, y)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y))
                want[a, b] = (round(min(cosine, 1.0), 9), len(shared))

    def found(among=None):
        pairs = sm.item_cosine_similarity(train, max_overlap=2, among=among).collect()
        by_pair = {(r.business_id_1, r.business_id_2): (round(r.similarity, 9), r.n_common) for r in pairs}
        assert len(by_pair) == len(pairs)
        return by_pair

    assert max(n for _, n in want.values()) > 2
    assert found() == want
    wanted = {"b001", "b020", "b149", "absent"}
    among = spark.createDataFrame([(b,) for b in wanted], "business_id string")
    assert found(among) == {pair: v for pair, v in want.items() if wanted & set(pair)}
    counts = sm.business_corater_counts(train).collect()
    assert {(r.business_id_1, r.business_id_2): r.n_common for r in counts} == {pair: n for pair, (_, n) in want.items()}


def test_settled_requests_keep_their_first_raters(spark, monkeypatch):
    """Most raters share one business with a requesting user, so 14 of similarity 1 come early in the order of users."""
    monkeypatch.setattr(nb, "SEARCH_STEPS", (1 / 2, 1))
    rng = random.Random(5)
    names = [f"user{n:03}" for n in range(400)]
    stars = {u: {f"b{b}": float(rng.randint(1, 5)) for b in rng.sample(range(8), 3)} for u in names}
    wanted = [(u, b) for u in rng.sample(names, 25) for b in ("b0", "b5")]
    ratings = spark.createDataFrame([(u, b, r) for u in names for b, r in stars[u].items()], "user_id string, business_id string, rating double")
    requests = spark.createDataFrame(wanted, "user_id string, business_id string")

    scaled = {u: {b: len(own) * r - sum(own.values()) for b, r in own.items()} for u, own in stars.items()}

    def similarity(u, v, b):
        shared = [j for j in scaled[u] if j in scaled[v] and j != b]
        dot = sum(scaled[u][j] * scaled[v][j] for j in shared)
        norms = [sum(scaled[w][j] ** 2 for j in shared) for w in (u, v)]
        return round(dot / math.sqrt(norms[0] * norms[1]), 12) if dot else 0.0

    expected = {
        (u, b, rank, v)
        for u, b in wanted
        for rank, (_, v) in enumerate(sorted((-similarity(u, v, b), v) for v in names if b in stars[v])[:14], 1)
    }
    found = nb.top_user_neighbors(ratings, requests).collect()
    assert {(r.user_id, r.business_id, r.rank, r.neighbor_id) for r in found} == expected
    encoded = nb._Encoded(ratings, requests)
    compared = [nb._similarities(encoded.scaled, encoded.requests, 14, k).count() for k in (14, None)]
    assert compared[0] < compared[1]


def test_similarities_do_not_move_pairs(spark):
    """Pairs are added up in the tasks that the histories were sent to."""
    train = spark.createDataFrame([("u1", "a", 4.0), ("u1", "b", 2.0), ("u2", "b", 3.0)], "user_id string, business_id string, rating double")
    plan = sm.item_cosine_similarity(train)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(business_id_1" not in plan and "hashpartitioning(task" not in plan


def test_pairs_are_added_up_where_they_are_ranked(spark, monkeypatch):
    """One user rated all 150 businesses; their pairs stay in the tasks that add them up, whatever the number of tasks."""
    monkeypatch.setattr(sm, "TASK_PAIRS", 500)
    # Made-up ratings.
    rows = [(f"u{i}", f"b{j:03d}", 1.0 + (i * j) % 5) for i in range(5) for j in range(0, 150, i + 1)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    raters = {}
    for u, b, _ in rows:
        raters.setdefault(b, set()).add(u)
    want = {(a, b): (len(raters[a] & raters[b]), len(raters[a]), len(raters[b])) for a in raters for b in raters if a < b and raters[a] & raters[b]}
    counts = sm.business_corater_counts(train)
    assert {(r.business_id_1, r.business_id_2): (r.n_common, r.size_1, r.size_2) for r in counts.collect()} == want
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(task" not in plan and "hashpartitioning(business_id_1" not in plan

    both = sm.business_corater_counts(train, from_both=True).select("business_id", "other_business_id", "n_common").collect()
    assert {(r[0], r[1]): r[2] for r in both} == {pair: n for (a, b), (n, _, _) in want.items() for pair in ((a, b), (b, a))}
    assert len(both) == 2 * len(want)


def test_most_similar_businesses_are_ranked_without_moving_pairs(spark):
    rows = [(f"u{i}", b, r) for i in range(3) for b, r in (("a", 4.0), ("b", 2.0 + i), ("c", 4.0))]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    top = sm.business_top_similar(train, k=1)
    assert {(r.business_id, r.similar_business_id) for r in top.collect()} == {("a", "c"), ("b", "a"), ("c", "a")}
    assert "hashpartitioning(business_id" not in top._jdf.queryExecution().executedPlan().toString()


def test_requested_similarities_hold_only_needed_pairs(spark):
    # Made-up ratings: a and c share no rater but u1, who rated b and c, asks for a.
    rows = [("u1", "b", 4.0), ("u1", "c", 2.0), ("u2", "a", 3.0), ("u2", "b", 5.0), ("u3", "b", 1.0), ("u3", "d", 1.0)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    asked = spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u9", "a"), ("u1", "new")], "user_id string, business_id string")
    found = {tuple(r) for r in sm.requested_similarities(train, asked).collect()}
    assert found == {("a", "b", 1.0, 1, 1), ("a", "c", 0.0, 0, 1), ("b", "c", 1.0, 1, 1)}


def test_requests_beyond_the_history_limit_need_no_similarities(spark):
    rows = [("u1", "a", 4.0), ("u1", "b", 2.0), ("u2", "b", 3.0), ("u2", "c", 3.0), ("u2", "d", 5.0)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    asked = spark.createDataFrame([("u1", "c"), ("u2", "a"), ("u2", "b")], "user_id string, business_id string")
    found = nb.item_neighbor_weights(train, asked, history_limit=3).collect()
    assert {(r.user_id, r.business_id, r.neighbor_business_id) for r in found} == {("u1", "c", "a"), ("u1", "c", "b"), ("u2", "b", "c"), ("u2", "b", "d")}


def test_users_who_rated_very_much_are_looked_up_for_needed_pairs(spark, monkeypatch):
    """Requested similarities are the same whether such users make all their pairs or only add to the needed ones."""
    rng = random.Random(3)
    # Made-up ratings; the first two users rated nearly everything, and one of them asks too.
    rated = {f"u{u}": rng.sample(range(40), 38 if u < 2 else 5) for u in range(30)}
    rows = [(u, f"b{b:02}", float(rng.randint(1, 5))) for u, bs in rated.items() for b in bs]
    train = spark.createDataFrame(rows, "user_id string, business_id string, rating double")
    asked = spark.createDataFrame([(f"u{u}", f"b{b:02}") for u in (0, 4, 5, 6) for b in (1, 2, 39)], "user_id string, business_id string")

    stars = {}
    for u, b, r in rows:
        stars.setdefault(b, {})[u] = r
    needed = {}
    for u, i in {tuple(r) for r in asked.collect()}:
        for j in rated[u]:
            if i != f"b{j:02}":
                pair = tuple(sorted((i, f"b{j:02}")))
                needed[pair] = needed.get(pair, 0) + 1
    expected = {}
    for (a, b), n in needed.items():
        shared = set(stars[a]) & set(stars[b])
        norms = [sum(stars[x][u] ** 2 for u in shared) for x in (a, b)]
        cosine = sum(stars[a][u] * stars[b][u] for u in shared) / math.sqrt(norms[0] * norms[1]) if shared else 0.0
        expected[a, b] = (round(cosine, 9), len(shared), n)

    monkeypatch.setattr(sm, "LONG_HISTORY", 20)
    found = sm.requested_similarities(train, asked).collect()
    assert {(r[0], r[1]): (round(r.similarity, 9), r.n_common, r.n_requests) for r in found} == expected

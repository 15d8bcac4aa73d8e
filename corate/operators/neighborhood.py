"""User- and item-neighbourhood rating prediction.

Both models score distinct (user_id, business_id) requests and report a
``status`` for each: ``cold_user`` (the user has no training rating),
``cold_item`` (the business has none), ``no_weight`` (no neighbour carries
weight) or ``ok``.  The prediction is 0 unless the status is ``ok``.

Item-based, for request (u, i): each other business j the user rated has
weight s(j), the cosine of raw ratings over the raters shared by i and j (at
most ``max_overlap`` of them, smallest user_id first); the prediction is the
weighted mean of the user's own ratings.  A user whose history holds
``history_limit`` or more other businesses keeps only neighbours with s > 1,
which no capped cosine reaches, so such requests get no weight.

User-based, for request (u, i): each rater v of i has weight s(v), the cosine
of mean-centred ratings over at most ``max_overlap`` businesses both rated
(smallest business_id first, i excluded).  The ``k`` raters with the highest
signed s(v) (ties to the smaller user_id) form the neighbourhood, raters
without overlap taking slots with s = 0; the prediction is the user's mean
plus the weighted mean deviation of the neighbours.

Plan shape of the user-based model.  Enumerating request x raters x history
explodes on a popular business, and so does the self-join of users sharing
a business.  Instead tasks get the histories of some requests' users and of the
first raters of their businesses, and compare them in place
(:mod:`corate.operators.nearest_raters`).  Most requests are settled there: no later
rater can displace enough raters of similarity 1.  Deviations use the scaled form
``n*r - S`` (see :func:`corate.operators.ratings.with_user_scale`), so sums, zero tests and
ties are exact for whole and half stars.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.columns import cosine, rank_key
from corate.operators.indexing import decode_ids, encode_ratings, id_index, number_within_groups
from corate.operators.nearest_raters import LONG_HISTORY, nearest_in_task
from corate.operators.ratings import PAIR
from corate.session import materialize
from corate.operators.similarity import B1, B2, requested_similarities

#: How many raters of a business each step of the user-based search has tried, in the order of their IDs. A last step tries the rest.
SEARCH_STEPS = (512,)
#: The most raters and requests of one business that a task compares, and about how many ratings it gets of either side.
BLOCK_RATERS, BLOCK_REQUESTS, TASK_RATINGS = 131_072, 65_536, 2_000_000

STATUS_COLUMNS = ["user_id", "business_id", "prediction", "status"]


def _status(user_known: F.Column, item_known: F.Column, weight: F.Column) -> F.Column:
    return (
        F.when(~user_known, "cold_user")
        .when(~item_known, "cold_item")
        .when(F.coalesce(weight, F.lit(0.0)) == 0, "no_weight")
        .otherwise("ok")
    )


def weighted_sums(weight: F.Column, value: F.Column) -> list[F.Column]:
    """Aggregates for sum(w * v) / sum(|w|) and the range it must lie in.

    The ratio is a convex combination of sign(w) * v over the nonzero weights,
    so it lies between their minimum and maximum; :func:`weighted_ratio`
    clamps to that range, which keeps a mathematically exact result (say a
    mean of equal ratings) from being rounded past it.
    """
    signed = F.when(weight != 0, F.signum(weight) * value)
    return [
        F.sum(weight * value).alias("_num"),
        F.sum(F.abs(weight)).alias("_den"),
        F.min(signed).alias("_lo"),
        F.max(signed).alias("_hi"),
    ]


def weighted_ratio() -> F.Column:
    return F.least(F.greatest(F.col("_num") / F.col("_den"), F.col("_lo")), F.col("_hi"))


def _known_flags(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    users = ratings.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    items = ratings.select("business_id").distinct().withColumn("_item_known", F.lit(True))
    return (
        requests.select(*PAIR)
        .join(users, "user_id", "left")
        .join(items, "business_id", "left")
        .withColumn("_user_known", F.coalesce("_user_known", F.lit(False)))
        .withColumn("_item_known", F.coalesce("_item_known", F.lit(False)))
    )


# ---------------------------------------------------------------- item-based


def item_neighbor_weights(
    ratings: DataFrame, requests: DataFrame, max_overlap: int = 4000, history_limit: int | None = 4000
) -> DataFrame:
    """Per request, its neighbour set K: each business j with s(j) and r(u, j).

    No similarity exceeds 1, so requests whose history reaches ``history_limit``
    have no neighbours and leave before any similarity is computed.
    """
    requests = requests.select(*PAIR)
    if history_limit is not None:
        # |H| = the user's rating count, less one if they rated the requested business.
        degree = ratings.groupBy("user_id").agg(F.count("*").alias("_deg"))
        own = ratings.select(*PAIR).withColumn("_own", F.lit(1))
        sizes = requests.join(degree, "user_id").join(own, PAIR, "left")
        requests = sizes.where(F.col("_deg") - F.coalesce("_own", F.lit(0)) < history_limit).select(*PAIR)
    requests = materialize(requests, "scored-requests")
    history = ratings.select(
        "user_id", F.col("business_id").alias("neighbor_business_id"), F.col("rating").alias("neighbor_rating")
    )
    cand = requests.join(history, "user_id").where(F.col("neighbor_business_id") != F.col("business_id"))
    sims = requested_similarities(ratings, requests, max_overlap).select(B1, B2, "similarity")
    lo = F.least("business_id", "neighbor_business_id")
    hi = F.greatest("business_id", "neighbor_business_id")
    cand = cand.withColumn(B1, lo).withColumn(B2, hi).join(sims, [B1, B2], "left").drop(B1, B2)
    return cand.withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))


def item_similarity_shards(ratings: DataFrame, requests: DataFrame, max_overlap: int = 4000) -> DataFrame:
    """Similarity of each business pair that the warm requests need, and how many of them need it.

    A request (u, i) needs i with every other business that u rated.  Pairs
    without a shared rater have similarity 0.
    """
    return requested_similarities(_stored(ratings), requests, max_overlap)


def _stored(ratings: DataFrame) -> DataFrame:
    """The training ratings written once: every branch of a model reads them."""
    return materialize(ratings.select(*PAIR, "rating"), "model-ratings")


def predict_item_based(
    ratings: DataFrame, requests: DataFrame, max_overlap: int = 4000, history_limit: int | None = 4000
) -> DataFrame:
    """Item-based predictions and status for each distinct request pair."""
    ratings = _stored(ratings)
    # The numbers follow the order of the IDs, and take far less room where requests meet histories and similarities.
    index = materialize(id_index(ratings, requests.select(*PAIR)), "model-ids")
    names = {"user_idx": "user_id", "business_idx": "business_id"}
    rated = materialize(encode_ratings(ratings, index).withColumnsRenamed(names), "numbered-model-ratings")
    asked = encode_ratings(requests, index, keep=()).withColumnsRenamed(names)
    weights = item_neighbor_weights(rated, asked, max_overlap, history_limit)
    sums = weights.groupBy(*PAIR).agg(*weighted_sums(F.col("similarity"), F.col("neighbor_rating")))
    sums = decode_ids(sums.withColumnsRenamed({name: idx for idx, name in names.items()}), index, ["_num", "_den", "_lo", "_hi"])
    scored = _known_flags(ratings, requests).join(sums, PAIR, "left")
    status = _status(F.col("_user_known"), F.col("_item_known"), F.col("_den"))
    return scored.select(
        *PAIR,
        F.when(status == "ok", weighted_ratio()).otherwise(F.lit(0.0)).alias("prediction"),
        status.alias("status"),
    )


def item_neighbors_for_requests(
    ratings: DataFrame, requests: DataFrame, max_overlap: int = 4000, history_limit: int | None = 4000
) -> DataFrame:
    """The neighbour set K of each warm request, with s(j) and the user's rating of j."""
    ratings = _stored(ratings)
    weights = item_neighbor_weights(ratings, requests, max_overlap, history_limit)
    items = ratings.select("business_id").distinct()
    return weights.join(items, "business_id", "left_semi").select(
        *PAIR, "neighbor_business_id", "similarity", F.col("neighbor_rating").alias("rating")
    )


# ---------------------------------------------------------------- user-based


class _Encoded:
    """Ratings and requests with user and business IDs replaced by dense numbers.

    Numbers follow the byte order of the IDs, so ordering by number is
    ordering by ID (the overlap cap and the tie rule rely on that), while the
    wide joins of the model move 4-byte keys instead of 22-character strings.
    """

    def __init__(self, ratings: DataFrame, requests: DataFrame):
        index = id_index(ratings, requests.select(*PAIR))
        self.users = index.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("u"))
        self.items = index.where(F.col("kind") == "business").select(
            F.col("id").alias("business_id"), F.col("idx").alias("b")
        )
        rated = ratings.select(*PAIR, "rating").join(self.users, "user_id").join(self.items, "business_id")
        scale = rated.groupBy("u").agg(F.count("*").alias("n_u"), F.sum("rating").alias("s_u"))
        # Both are small next to the model's joins and read by many branches: write them once.
        self.scaled = materialize(
            rated.join(scale, "u").select("u", "b", (F.col("n_u") * F.col("rating") - F.col("s_u")).alias("dev"), "n_u"),
            "user-based-ratings",
        )
        self.requests = materialize(
            requests.select(*PAIR).join(self.users, "user_id").join(self.items, "business_id"), "user-based-requests"
        )

    def decode_neighbors(self, df: DataFrame) -> DataFrame:
        neighbors = self.users.select(F.col("user_id").alias("neighbor_id"), F.col("u").alias("v"))
        return df.join(neighbors, "v")


def _histories(scaled: DataFrame) -> DataFrame:
    """Each user's businesses in ascending order and the deviations on them."""
    history = F.sort_array(F.collect_list(F.struct("b", "dev")))
    return scaled.groupBy(F.col("u").alias("id")).agg(history.alias("h")).select("id", F.col("h.b").alias("bs"), F.col("h.dev").alias("devs"))


def _similarities(scaled: DataFrame, requests: DataFrame, max_overlap: int, k: int | None = None) -> DataFrame:
    """s(v) on dense numbers: u, b (the request), v (the rater), similarity and neighbor_deviation.

    With ``k``, these are raters among whom each request's first ``k`` are, also those of
    similarity 0.  Without it, all raters who share a business other than b with u.

    A request meets the first raters of its business in one task, which gets the
    histories of both.  Only requests that these don't settle go on to the other raters, in blocks.
    So the pairs of users never move, and few of a popular business's raters are compared.
    """
    spark = scaled.sparkSession
    histories = materialize(_histories(scaled), "user-histories")
    raters = scaled.join(requests.select("b").distinct(), "b", "left_semi")
    raters = raters.select("b", F.col("u").alias("id"), (F.col("dev") / F.col("n_u")).alias("own"), "n_u")
    raters = number_within_groups(raters, ["b"], ["id"], "place")
    sizes = scaled.groupBy("b").agg(F.count("*").alias("n_raters"))
    activity = scaled.groupBy(F.col("u").alias("id")).agg(F.count("*").alias("n_u"))
    waiting = materialize(requests.select(F.col("u").alias("id"), "b").join(activity, "id").join(sizes, "b"), "open-requests")

    parts, first = [], 0
    for last in (*SEARCH_STEPS, None) if k else (None,):
        if last is not None and last < 1:
            continue
        until = F.col("n_raters") if last is None else F.least("n_raters", F.lit(last))
        asked = waiting.where(F.col("n_raters") > first)
        shares = asked.groupBy("b").agg(F.ceil(F.count("*") / BLOCK_REQUESTS).alias("shares"))
        met = raters.where(F.col("place") > first) if last is None else raters.where(F.col("place").between(first + 1, last))
        met = met.join(shares, "b").withColumn("block", F.floor((F.col("place") - first - 1) / BLOCK_RATERS))
        met = met.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)))
        asked = asked.join(shares, "b").withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((until - first - 1) / BLOCK_RATERS))))
        entries = [side.agg(F.sum(F.least("n_u", F.lit(LONG_HISTORY)))).first()[0] or 0 for side in (met, asked)]
        if not all(entries):
            break
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), max(entries) // TASK_RATINGS + 1)
        cell = F.shiftleft(F.col("b").cast("bigint"), 20) + F.col("block") * F.col("shares") + F.col("share")

        def dealt(side: DataFrame, *own: F.Column) -> DataFrame:
            side = side.withColumn("cell", cell).withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(n)))
            entry = F.collect_list(F.struct("cell", *own))
            lists = side.groupBy("task", "id").agg(entry.alias("e")).select("task", "id", F.col("e.cell").alias("cells"), *[F.col(f"e.{c}") for c in own])
            history = histories.select("id", *[F.col(c).alias(c) for c in ("bs", "devs")])
            return lists.join(history, "id").repartition(n, "task").groupBy("task")

        found = dealt(asked).cogroup(dealt(met, "own")).applyInArrow(
            lambda some, others: nearest_in_task(some, others, k, max_overlap), "u int, b int, v int, similarity double, neighbor_deviation double"
        )
        parts.append(materialize(found, "user-pairs"))
        if last is not None:
            best = parts[-1].where(rank_key(F.col("similarity")) >= 1).groupBy(F.col("u").alias("id"), "b").agg(F.count("*").alias("n_best"))
            waiting = materialize(waiting.join(best.where(F.col("n_best") >= k), ["id", "b"], "left_anti"), "open-requests")
            first = int(last)
    if not parts:
        return spark.createDataFrame([], "u int, b int, v int, similarity double, neighbor_deviation double")
    return reduce(DataFrame.unionByName, parts)


def _nearest(enc: _Encoded, max_overlap: int, k: int) -> DataFrame:
    """Each request's first ``k`` raters by similarity, ties to the smaller one, with their ``rank``."""
    order = Window.partitionBy("u", "b").orderBy(rank_key(F.col("similarity")).desc(), F.col("v"))
    found = _similarities(enc.scaled, enc.requests, max_overlap, k)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def user_similarities(ratings: DataFrame, requests: DataFrame, max_overlap: int = 14) -> DataFrame:
    """s(v) for every request (u, i) and rater v of i sharing a business other than i with u.

    Returns user_id, business_id, neighbor_id, similarity and the neighbour's
    deviation on i, ``neighbor_deviation = r(v, i) - m(v)``.  Raters without
    such a business are absent; their similarity is 0.
    """
    enc = _Encoded(ratings, requests)
    out = enc.decode_neighbors(_similarities(enc.scaled, enc.requests, max_overlap)).join(enc.requests, ["u", "b"])
    return out.select(*PAIR, "neighbor_id", "similarity", "neighbor_deviation")


def _user_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg((F.sum("rating") / F.count("*")).alias("_mean"))


def predict_user_based(ratings: DataFrame, requests: DataFrame, k: int = 14, max_overlap: int = 14) -> DataFrame:
    """User-based predictions and status for each distinct request pair."""
    return predict_user_based_for_ks(ratings, requests, [k], max_overlap).drop("k")


def predict_user_based_for_ks(
    ratings: DataFrame, requests: DataFrame, ks: Sequence[int], max_overlap: int = 14
) -> DataFrame:
    """User-based predictions for several neighbour counts at once, with a ``k`` column.

    The similarities and the ranking are computed once for the largest k.
    """
    ratings = _stored(ratings)
    enc = _Encoded(ratings, requests)
    ks_frame = ratings.sparkSession.createDataFrame([(int(k),) for k in ks], "k int")
    chosen = _nearest(enc, max_overlap, max(ks)).join(F.broadcast(ks_frame)).where(F.col("rank") <= F.col("k"))
    sums = chosen.groupBy("u", "b", "k").agg(*weighted_sums(F.col("similarity"), F.col("neighbor_deviation")))
    sums = sums.join(enc.requests, ["u", "b"]).drop("u", "b")
    req = requests.select(*PAIR).join(F.broadcast(ks_frame))
    scored = (
        _known_flags(ratings, requests)
        .join(req, PAIR)
        .join(_user_means(ratings), "user_id", "left")
        .join(sums, [*PAIR, "k"], "left")
    )
    status = _status(F.col("_user_known"), F.col("_item_known"), F.col("_den"))
    pred = F.col("_mean") + weighted_ratio()
    return scored.select(
        *PAIR, "k", F.when(status == "ok", pred).otherwise(F.lit(0.0)).alias("prediction"), status.alias("status")
    )


def top_user_neighbors(ratings: DataFrame, requests: DataFrame, k: int = 14, max_overlap: int = 14) -> DataFrame:
    """The ranked neighbour set K of each warm request, zero-similarity raters included."""
    enc = _Encoded(_stored(ratings), requests)
    out = enc.decode_neighbors(_nearest(enc, max_overlap, k)).join(enc.requests, ["u", "b"])
    return out.select(*PAIR, F.col("rank").cast("int").alias("rank"), "neighbor_id", "similarity", "neighbor_deviation")


def predict_without_self(ratings: DataFrame, requests: DataFrame, k: int = 14, max_overlap: int = 14) -> DataFrame:
    """User-based predictions of pairs that the user has rated, with and without the user as a neighbour.

    Requests without a training rating are left out.  A user who rated the
    business is a candidate for their own neighbourhood.  Without them, the next
    best rater moves up; means and similarities stay as they are.
    """
    ratings = _stored(ratings)
    seen = materialize(requests.select(*PAIR).join(ratings.select(*PAIR), PAIR, "left_semi"), "seen-requests")
    # One neighbour more than needed, to take the user's place.
    near = materialize(top_user_neighbors(ratings, seen, k + 1, max_overlap), "seen-neighbors")
    own = near.where(F.col("neighbor_id") == F.col("user_id")).select(*PAIR, F.col("rank").alias("own_rank"))
    others = near.where(F.col("neighbor_id") != F.col("user_id")).join(own, PAIR, "left")
    place = F.col("rank") - F.coalesce((F.col("own_rank") < F.col("rank")).cast("int"), F.lit(0))

    rows = seen.join(_user_means(ratings), "user_id").join(own, PAIR, "left")
    known = F.lit(True)
    for suffix, neighbors in (("", near.where(F.col("rank") <= k)), ("_without_self", others.where(place <= k))):
        sums = neighbors.groupBy(*PAIR).agg(*weighted_sums(F.col("similarity"), F.col("neighbor_deviation")))
        status = _status(known, known, F.col("_den"))
        sums = sums.select(*PAIR, status.alias(f"status{suffix}"), F.when(status == "ok", weighted_ratio()).alias(f"above{suffix}"))
        rows = rows.join(sums, PAIR, "left")
    prediction = lambda suffix: F.when(F.col(f"status{suffix}") == "ok", F.col("_mean") + F.col(f"above{suffix}")).otherwise(0.0)
    return rows.select(
        *PAIR,
        prediction("").alias("prediction"),
        "status",
        F.coalesce(F.col("own_rank") <= k, F.lit(False)).alias("self_is_neighbor"),
        prediction("_without_self").alias("prediction_without_self"),
        F.coalesce("status_without_self", F.lit("no_weight")).alias("status_without_self"),
    )

"""Business-business similarities over shared raters.

Pairs are built from each user's ratings: the cost is the sum over users of
their number of ratings squared, far below the pairs of users who share a
business (one hot business alone would give the square of its rater count).
What moves between machines is not the pairs but the users' histories: a task
adds up all pairs of some businesses, and each user's history goes once to
every task that has a business they rated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.columns import cosine
from corate.operators.indexing import number_within_groups
from corate.session import materialize

B1, B2 = "business_id_1", "business_id_2"
#: The sums over shared raters that a pair's similarity follows from.
PAIR_SUMS = ("n_common", "dot", "norm1", "norm2")
#: About how many pairs of ratings one task adds up, which bounds its memory.
TASK_PAIRS = 4_000_000
#: Where only some pairs are wanted, users with more ratings than this are looked up for each pair instead of making all of theirs.
LONG_HISTORY = 2000


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, buckets: int = 16) -> DataFrame:
    """Keep the ``k`` rows with the smallest ``order`` per ``keys`` group, exactly.

    A two-level top-k: first within (group, hash bucket of the order key),
    then within the group over at most ``buckets * k`` survivors, so a hot
    group is split across tasks instead of sorted whole in one.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    stage = salted.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k).drop("_rn", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return stage.withColumn("_rn", F.row_number().over(final)).where(F.col("_rn") <= k).drop("_rn")


def split_by_user(left: DataFrame, right: DataFrame, user: str, item: str, block_rows: int = 64) -> tuple[DataFrame, DataFrame]:
    """Two tables to be joined on ``user``, each with a column ``block`` to be joined on as well.

    A user with n ratings makes n * n pairs, which one task would have to
    produce.  So each user's left rows are dealt by ``item`` to blocks of about
    ``block_rows`` rows, and the right rows are repeated for every block.  The
    rule is the same for all users; most have a single block.
    """
    blocks = left.groupBy(user).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    left = left.join(blocks, user).withColumn("block", F.pmod(F.xxhash64(item), "_blocks"))
    right = right.join(blocks, user).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    # The join makes far more rows than it reads.  A given number of partitions
    # keeps Spark from merging them because their input is small.
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(side.drop("_blocks").repartition(n, user, "block") for side in (left, right))


def _corated(ratings: DataFrame) -> DataFrame:
    """The ratings r1 and r2 that each shared rater gave two businesses a < b."""
    x = ratings.select("user_id", F.col("business_id").alias(B1), F.col("rating").alias("r1"))
    y = ratings.select("user_id", F.col("business_id").alias(B2), F.col("rating").alias("r2"))
    x, y = split_by_user(x, y, "user_id", B1)
    return x.join(y, ["user_id", "block"]).where(F.col(B1) < F.col(B2))


def _pair_sums(co: DataFrame) -> DataFrame:
    return co.groupBy(B1, B2).agg(
        F.count("*").alias("n_common"),
        F.sum(F.col("r1") * F.col("r2")).alias("dot"),
        F.sum(F.col("r1") * F.col("r1")).alias("norm1"),
        F.sum(F.col("r2") * F.col("r2")).alias("norm2"),
    )


def summed_pairs(ratings: DataFrame, requests: DataFrame | None = None, from_both: bool = False) -> DataFrame:
    """For every two businesses a < b with a shared rater: PAIR_SUMS and their rater counts ``size_1`` and ``size_2``.

    Businesses are numbered from the least to the most rated and dealt to
    tasks by number.  A pair is added up where its less rated business is, so a hot
    business causes no large task.

    With ``from_both``, a pair comes twice, once for each ``business_id`` of the two. All
    pairs of a business are then in one partition, told by ``task``, so ranking
    them moves no rows.

    With ``requests`` (user_id, business_id), only pairs of a requested business
    and one that the same user rated are returned, also those without a
    shared rater.  ``n_requests`` counts the requests that need the pair.  Users who rated
    very many businesses then add to the pairs returned, but don't make all pairs of theirs.
    """
    spark = ratings.sparkSession
    rated = ratings.select("user_id", "business_id", "rating").where("user_id IS NOT NULL AND business_id IS NOT NULL")
    sizes = rated.groupBy("business_id").agg(F.count("*").alias("size"))
    numbers = number_within_groups(sizes, [], ["size", "business_id"], "b").select("business_id", "size", F.col("b").cast("int").alias("b"))
    if requests is not None:
        busy = materialize(rated.groupBy("user_id").count().where(F.col("count") > LONG_HISTORY).select("user_id"), "busy-users")
        ratings_of_busy = rated.join(F.broadcast(busy), "user_id").groupBy("business_id").agg(F.collect_list(F.struct("user_id", "rating")).alias("busy"))
        numbers = numbers.join(ratings_of_busy, "business_id", "left")
    numbers = materialize(numbers, "business-numbers")
    rows = rated.withColumn("asked", F.lit(False))
    if requests is not None:
        asked = requests.select("user_id", "business_id", F.lit(None).cast("double").alias("rating"), F.lit(True).alias("asked"))
        rows = rows.unionByName(asked)
    rows = rows.join(numbers.select("business_id", "b"), "business_id").select("user_id", "b", "rating", "asked")
    # Entries of a user meet those of the same side.
    own_side = other_side = F.lit(0)
    if requests is not None:
        rows = rows.join(F.broadcast(busy.withColumn("is_busy", F.lit(True))), "user_id", "left")
        own_side = F.when(F.col("is_busy"), F.when(F.col("asked"), 1).otherwise(2)).otherwise(0)
        other_side = F.when(F.col("is_busy"), F.when(F.col("asked"), 2).otherwise(1)).otherwise(0)
    rows = materialize(rows.select("user_id", "b", "rating", "asked", own_side.alias("side"), other_side.alias("other_side")), "numbered-ratings")
    counts = rows.groupBy("user_id").agg(*[F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(3)])
    pairs = counts.agg(F.sum(F.col("n0") * F.col("n0") + 2 * F.col("n1") * F.col("n2"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs // (TASK_PAIRS * (1 if from_both else 2)) + 1)

    entry = F.struct("b", "rating", "asked")
    dealt = rows.groupBy("user_id", "side", F.pmod("b", F.lit(n)).cast("int").alias("task")).agg(F.collect_list(entry).alias("own"), F.min("b").alias("least"))
    histories = rows.groupBy("user_id", F.col("other_side").alias("side")).agg(F.collect_list(entry).alias("history"))
    history = F.col("history") if from_both else F.filter("history", lambda y: y["b"] > F.col("least"))
    # Three plain arrays take a third of the space of an array of structs.
    others = [history[c].alias(f"{c}s") for c in ("b", "rating", *(["asked"] if requests is not None else []))]
    sent = dealt.join(histories, ["user_id", "side"]).select("task", "own", *others).where(F.size("bs") > 0).repartitionById(n, F.col("task"))
    met = sent.select("*", F.explode("own").alias("x")).select("*", F.posexplode("bs").alias("place", "y"))
    met = met.where(F.col("x.b") != F.col("y") if from_both else F.col("x.b") < F.col("y"))
    r1, r2 = F.col("x.rating"), F.get("ratings", F.col("place"))
    sums = {"dot": F.sum(r1 * r2), "norm_x": F.sum(r1 * r1), "norm_y": F.sum(r2 * r2), "n_common": F.count("*")}
    if requests is not None:
        asked1, asked2 = F.col("x.asked"), F.get("askeds", F.col("place"))
        both = ~asked1 & ~asked2
        met = met.where(~asked1 | ~asked2)
        sums = {"dot": F.sum(r1 * r2), "norm_x": F.sum(F.when(both, r1 * r1)), "norm_y": F.sum(F.when(both, r2 * r2))}
        sums |= {"n_common": F.count_if(both), "n_requests": F.count_if(~both)}
    added = met.groupBy("task", F.col("x.b").alias("x"), "y").agg(*[v.alias(k) for k, v in sums.items()])
    if requests is not None:
        # A needed pair without a shared rater has no products to add up.
        added = added.where("n_requests > 0").fillna(0.0, ["dot", "norm_x", "norm_y"])

    # One short row for each business: moving these to the pairs spares moving the pairs.
    named = lambda side: F.broadcast(numbers.select(F.col("b").alias(side), *[F.col(c).alias(f"{out}_{side}") for c, out in names.items()]))
    names = {"business_id": "id", "size": "size"} | ({"busy": "busy"} if requests is not None else {})
    pairs = added.join(named("x"), "x").join(named("y"), "y")
    if requests is not None:
        pairs = _with_busy_users(pairs)
    x_first = F.col("id_x") < F.col("id_y")
    ordered = lambda name: [
        F.when(x_first, F.col(f"{name}_{a}")).otherwise(F.col(f"{name}_{b}")).alias(out)
        for a, b, out in (("x", "y", f"{name}1" if name == "norm" else f"{name}_1"), ("y", "x", f"{name}2" if name == "norm" else f"{name}_2"))
    ]
    ids = [F.least("id_x", "id_y").alias(B1), F.greatest("id_x", "id_y").alias(B2)]
    more = ["task", F.col("id_x").alias("business_id"), F.col("id_y").alias("other_business_id")] if from_both else []
    more += ["n_requests"] if requests is not None else []
    return pairs.select(*ids, "n_common", "dot", *ordered("norm"), *ordered("size"), *more)


def _with_busy_users(pairs: DataFrame) -> DataFrame:
    """Add what the users in both ``busy_x`` and ``busy_y`` contribute to the sums of a pair."""
    met = lambda x: F.transform(F.filter("busy_y", lambda y: y["user_id"] == x["user_id"]), lambda y: F.struct(x["rating"].alias("x"), y["rating"].alias("y")))
    shared = F.when(F.col("busy_x").isNotNull() & F.col("busy_y").isNotNull(), F.flatten(F.transform("busy_x", met)))
    pairs = pairs.withColumn("both", F.coalesce(shared, F.array().cast("array<struct<x:double,y:double>>")))
    added = lambda a, b: F.aggregate("both", F.lit(0.0), lambda total, r: total + r[a] * r[b])
    sums = {"dot": added("x", "y"), "norm_x": added("x", "x"), "norm_y": added("y", "y"), "n_common": F.size("both")}
    return pairs.withColumns({name: F.col(name) + more for name, more in sums.items()}).drop("both", "busy_x", "busy_y")


def corated_pair_sums(
    ratings: DataFrame, max_overlap: int | None = 4000, requests: DataFrame | None = None, from_both: bool = False
) -> DataFrame:
    """The pairs of :func:`summed_pairs`, with sums over a limited number of shared raters.

    ``dot``, ``norm1`` and ``norm2`` cover only the ``max_overlap`` shared raters
    with the smallest user_id; ``n_common`` counts all of them.
    """
    full = summed_pairs(ratings, requests, from_both).drop("size_1", "size_2")
    return full if max_overlap is None else with_capped_sums(full, ratings, max_overlap)


def with_capped_sums(full: DataFrame, ratings: DataFrame, max_overlap: int) -> DataFrame:
    """Pair sums over all shared raters of ``ratings``, cut to the ``max_overlap`` with the smallest user_id.

    Only two businesses that each have more than ``max_overlap`` raters can
    exceed the cap.  The few pairs that do are found first and added up anew.
    """
    big = ratings.groupBy("business_id").count().where(F.col("count") > max_overlap).select("business_id")
    co_big = _corated(ratings.join(big, "business_id", "left_semi"))
    over = materialize(_pair_sums(co_big).where(F.col("n_common") > max_overlap).select(B1, B2), "pairs-over-cap")
    if over.isEmpty():
        return full
    first = keep_smallest(co_big.join(F.broadcast(over), [B1, B2], "left_semi"), [B1, B2], ["user_id"], max_overlap)
    sums = PAIR_SUMS[1:]
    capped = materialize(_pair_sums(first).select(B1, B2, *[F.col(c).alias(f"c_{c}") for c in sums]), "capped-sums")
    joined = full.join(F.broadcast(capped), [B1, B2], "left")
    return joined.withColumns({c: F.coalesce(f"c_{c}", c) for c in sums}).drop(*[f"c_{c}" for c in sums])


def item_cosine_similarity(
    ratings: DataFrame, max_overlap: int | None = 4000, among: DataFrame | None = None
) -> DataFrame:
    """Cosine of raw ratings over shared raters, capped at 1, for every pair a < b.

    ``among`` keeps only pairs that hold one of its (distinct) business IDs.
    """
    sums = corated_pair_sums(ratings, max_overlap)
    if among is not None:
        for side in (B1, B2):
            sums = sums.join(among.select(F.col("business_id").alias(side), F.lit(True).alias(f"_in_{side}")), side, "left")
        sums = sums.where(F.coalesce(f"_in_{B1}", f"_in_{B2}"))
    return sums.select(B1, B2, similarity_of_sums(), "n_common")


def requested_similarities(ratings: DataFrame, requests: DataFrame, max_overlap: int = 4000) -> DataFrame:
    """The similarity of each requested business with the others its user rated, 0 without a shared rater.

    Each pair a < b comes once, with ``n_requests``, the number of requests that need it.
    """
    sums = corated_pair_sums(ratings, max_overlap, requests)
    return sums.select(B1, B2, similarity_of_sums(), "n_common", "n_requests")


def similarity_of_sums() -> Column:
    """The cosine of a pair from its sums, capped at 1."""
    return F.least(cosine(F.col("dot"), F.col("norm1"), F.col("norm2")), F.lit(1.0)).alias("similarity")


def business_top_similar(ratings: DataFrame, k: int = 10, min_common: int = 3, max_overlap: int = 4000) -> DataFrame:
    """For each business, its ``k`` most similar others by cosine among pairs with ``min_common`` shared raters.

    Pairs rank by the squared cosine.  Its sums are exact for whole and half
    stars, so equal cosines are equal numbers and rank by the other ID.
    """
    sums = corated_pair_sums(ratings, max_overlap, from_both=True).where(F.col("n_common") >= min_common)
    key = F.coalesce(F.try_divide(F.col("dot") * F.abs("dot"), F.col("norm1") * F.col("norm2")), F.lit(0.0))
    order = Window.partitionBy("task", "business_id").orderBy(F.col("key").desc(), F.col("other_business_id"))
    return (
        sums.withColumn("key", key)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "business_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("other_business_id").alias("similar_business_id"),
            similarity_of_sums(),
            "n_common",
        )
    )


def rater_sets(ratings: DataFrame) -> DataFrame:
    """Distinct (business_id, user_id) with each business's rater count ``size``."""
    members = ratings.select("business_id", "user_id").distinct()
    sizes = members.groupBy("business_id").agg(F.count("*").alias("size"))
    return members.join(sizes, "business_id")


def business_corater_counts(ratings: DataFrame, from_both: bool = False) -> DataFrame:
    """For every two businesses a < b with a shared rater: shared and individual rater counts.

    ``from_both`` is that of :func:`summed_pairs`.
    """
    members = ratings.select("user_id", "business_id").distinct().withColumn("rating", F.lit(1.0))
    return summed_pairs(members, from_both=from_both).drop(*PAIR_SUMS[1:])


# Filters on products of the threshold allow for rounding, so that they never
# drop a pair that the final comparison keeps.
_SLACK = 1 - 1e-12
#: How many shared raters besides the first a candidate pair must show, as a share of the smaller rater set.
EXTRA_SHARED = 0.1


def jaccard_similar_businesses(ratings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exact Jaccard similarity of rater sets for every pair a < b with J >= threshold."""
    candidates = jaccard_candidates(ratings, threshold)
    return exact_jaccard_for_pairs(ratings, candidates).where(F.col("similarity") >= F.lit(float(threshold)))


def jaccard_candidates(ratings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Few business pairs a < b, among them all whose rater sets have J >= threshold.

    Prefix filtering (Bayardo, Ma and Srikant, 2007): order every rater set
    by a global order that puts rare raters first.  Two sets that must share n raters
    share e + 1 of them at places from which at least n - e raters remain in
    either set.  Only those places are joined, so users who rated a large share of all
    businesses, last in the order, rarely enter the join.  As e grows with the smaller set,
    popular businesses with a few raters in common are no candidates, whose
    large sets would have to be compared.
    """
    t = F.lit(float(threshold) * _SLACK)
    share = t / (t + 1)  # J >= t means n >= share * (size_1 + size_2).
    members = ratings.select("business_id", "user_id").distinct()
    sizes = members.groupBy("business_id").agg(F.count("*").alias("size"))
    freq = members.groupBy("user_id").agg(F.count("*").alias("freq"))
    ordered = number_within_groups(members.join(freq, "user_id"), ["business_id"], ["freq", "user_id"], "pos")
    placed = ordered.join(sizes, "business_id").withColumn("left", F.col("size") - F.col("pos") + 1)
    reach = F.col("left") + F.floor(F.col("size") * EXTRA_SHARED)
    # The first set is the smaller one, which needs the larger share of its raters.
    x = placed.where(reach >= 2 * share * F.col("size")).select("user_id", *[F.col(c).alias(f"{c}_1") for c in ("business_id", "size", "left")])
    y = placed.where(reach >= t * F.col("size")).select("user_id", *[F.col(c).alias(f"{c}_2") for c in ("business_id", "size", "left")])
    ascending = F.struct("size_1", B1) < F.struct("size_2", B2)
    extra = F.floor(F.col("size_1") * EXTRA_SHARED)
    enough = F.least("left_1", "left_2") + extra >= share * (F.col("size_1") + F.col("size_2"))
    x, y = split_by_user(x, y, "user_id", B1)
    shared = x.join(y, ["user_id", "block"]).where(ascending & enough).groupBy(B1, B2, "size_1").count()
    return shared.where(F.col("count") > extra).select(F.least(B1, B2).alias(B1), F.greatest(B1, B2).alias(B2))


def exact_jaccard_for_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of the given a < b business pairs (all values, no threshold)."""
    pairs = materialize(pairs.select(B1, B2), "compared-pairs")
    compared = pairs.select(F.explode(F.array(B1, B2)).alias("business_id")).distinct()
    sets = materialize(ratings.join(compared, "business_id", "left_semi").select("business_id", "user_id").distinct(), "compared-sets")
    sizes = sets.groupBy("business_id").agg(F.count("*").alias("size"))
    walk = pairs.join(sets.withColumnRenamed("business_id", B1), B1).join(sets.withColumnRenamed("business_id", B2), [B2, "user_id"])
    counted = walk.groupBy(B1, B2).agg(F.count("*").alias("n_common"))
    for i, side in enumerate((B1, B2), 1):
        counted = counted.join(sizes.select(F.col("business_id").alias(side), F.col("size").alias(f"size_{i}")), side)
    union = F.col("size_1") + F.col("size_2") - F.col("n_common")
    return counted.select(B1, B2, (F.col("n_common") / union).alias("similarity"))


def minhash_candidate_pairs(
    ratings: DataFrame, bands: int = 20, rows_per_band: int = 2, seed: int = 7, threshold: float = 0.0
) -> DataFrame:
    """Business pairs a < b whose MinHash signatures agree on at least one band.

    Each of ``bands * rows_per_band`` hash functions takes the minimum hash of
    a business's raters; businesses sharing all the minima of a band fall in one
    bucket.  A pair with Jaccard similarity s is a candidate with probability
    1 - (1 - s^r)^b; identical rater sets always are.  Pairs of which one business
    has too few raters for a similarity of ``threshold`` are left out.

    The ratings are brought into the order of their businesses first.  Then nearly every
    business has its minima from one task, and a popular one from several.
    """
    members = ratings.select("business_id", "user_id").repartitionByRange("business_id", "user_id").distinct()
    minima = [F.min(F.xxhash64("user_id", F.lit(h), F.lit(seed))).alias(f"m{h}") for h in range(bands * rows_per_band)]
    signed = members.groupBy("business_id").agg(F.count("*").alias("size"), *minima)
    buckets = [F.xxhash64(*[f"m{band * rows_per_band + row}" for row in range(rows_per_band)]) for band in range(bands)]
    banded = signed.select("business_id", "size", F.posexplode(F.array(*buckets)).alias("band", "bucket"))
    a = banded.select(F.col("business_id").alias(B1), F.col("size").alias("size_1"), "band", "bucket")
    b = banded.select(F.col("business_id").alias(B2), F.col("size").alias("size_2"), "band", "bucket")
    similar_size = F.least("size_1", "size_2") >= F.lit(float(threshold) * _SLACK) * F.greatest("size_1", "size_2")
    return a.join(b, ["band", "bucket"]).where((F.col(B1) < F.col(B2)) & similar_size).select(B1, B2).distinct()


def jaccard_minhash_pairs(
    ratings: DataFrame, threshold: float = 0.5, bands: int = 20, rows_per_band: int = 2, seed: int = 7
) -> DataFrame:
    """Approximate search for pairs with Jaccard >= threshold; every returned value is exact.

    Candidates come from MinHash banding and are verified against the real
    rater sets, so no false pair is returned; a true pair is missed only when
    no band matches (about 0.3% at J = 0.5 with the defaults).
    """
    candidates = minhash_candidate_pairs(ratings, bands, rows_per_band, seed, threshold)
    verified = exact_jaccard_for_pairs(ratings, candidates)
    return verified.where(F.col("similarity") >= F.lit(float(threshold)))

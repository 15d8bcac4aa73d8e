"""Ratings tables: cleaning, per-user and per-business statistics, profiles.

The training ratings every model uses come from :func:`dedupe_ratings`: one
valid rating per (user, business), the latest exported row winning.  All
statistics are plain ``groupBy`` aggregations, which Spark computes partially
before the shuffle, so a hot business or a heavy user never has all its rows
pulled into one task just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.columns import is_valid_rating

PAIR = ["user_id", "business_id"]


def valid_ratings(train: DataFrame) -> DataFrame:
    """Rows whose rating is a number (neither null nor NaN)."""
    return train.where(is_valid_rating(F.col("rating")))


def dedupe_ratings(train: DataFrame) -> DataFrame:
    """One valid rating per (user_id, business_id): the row with the largest ``seq``.

    Rows sharing a seq are identical copies, so taking the maximum of
    ``(seq, rating)`` is deterministic and counts repeated rows once.
    """
    return (
        valid_ratings(train)
        .groupBy(*PAIR)
        .agg(F.max(F.struct("seq", "rating")).alias("_last"))
        .select(*PAIR, F.col("_last.rating").alias("rating"), F.col("_last.seq").alias("seq"))
    )


def rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of the ratings per ``key``."""
    return (
        ratings.groupBy(key)
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .select(key, "n", "total", (F.col("total") / F.col("n")).alias("mean"), "min_rating", "max_rating")
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    return rating_stats(ratings, "user_id")


def business_rating_stats(ratings: DataFrame) -> DataFrame:
    return rating_stats(ratings, "business_id")


def with_mean(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Attach the mean rating of each row's ``key`` as column ``name``.

    An aggregate joined back, not a window: the aggregate is partial before
    its shuffle, and adaptive execution splits a hot key on the join side.
    """
    means = rating_stats(ratings, key).select(key, F.col("mean").alias(name))
    return ratings.join(means, key).select(*PAIR, "rating", name)


def ratings_with_user_mean(ratings: DataFrame) -> DataFrame:
    return with_mean(ratings, "user_id", "user_mean")


def ratings_with_business_mean(ratings: DataFrame) -> DataFrame:
    return with_mean(ratings, "business_id", "business_mean")


def with_user_scale(ratings: DataFrame) -> DataFrame:
    """Attach each user's rating count ``n_u`` and sum ``s_u`` and the scaled deviation ``dev``.

    ``dev = n_u * rating - s_u`` is ``n_u`` times the mean-centred rating.  For
    whole and half stars it is exact in doubles, so sums of its products are
    exact whatever the order of addition, and cosines built from it do not
    change (cosine ignores positive scaling).
    """
    scale = ratings.groupBy("user_id").agg(F.count("*").alias("n_u"), F.sum("rating").alias("s_u"))
    return ratings.join(scale, "user_id").withColumn("dev", F.col("n_u") * F.col("rating") - F.col("s_u"))


def centered_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating minus its user's mean, computed as ``(n*r - S) / n`` with one rounding."""
    return with_user_scale(ratings).select(*PAIR, (F.col("dev") / F.col("n_u")).alias("centered"))


def profiles(ratings: DataFrame, key: str, member: str, list_name: str) -> DataFrame:
    """Per ``key``, its (member, rating) entries as an array sorted by member."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct(F.col(member), F.col("rating")))).alias(list_name),
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    return profiles(ratings, "user_id", "business_id", "history")


def business_raters(ratings: DataFrame) -> DataFrame:
    return profiles(ratings, "business_id", "user_id", "raters")


def request_pairs(test: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs of the test set with their row count ``n``."""
    return test.groupBy(*PAIR).agg(F.count("*").alias("n"))


def distinct_id_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct users and businesses in the training set, the test set and both.

    Each ID is tagged with its (source, kind) and counted with one grouped
    distinct count, which Spark plans as a distributed two-level aggregation.
    """

    def tagged(frame: DataFrame, source: str) -> DataFrame:
        ids = F.array(
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
            F.struct(F.lit("business").alias("kind"), F.col("business_id").alias("id")),
        )
        sources = F.array(F.lit(source), F.lit("both"))
        return (
            frame.select(F.explode(ids).alias("t"), sources.alias("sources"))
            .select(F.explode("sources").alias("source"), "t.kind", "t.id")
        )

    ids = tagged(valid_ratings(train), "train").unionByName(tagged(test, "test"))
    return ids.groupBy("source", "kind").agg(F.count_distinct("id").alias("n_distinct"))


def duplicate_pair_report(train: DataFrame) -> DataFrame:
    """Training pairs stored in more than one row, with row, export and rating spread."""
    valid = F.when(is_valid_rating(F.col("rating")), F.col("rating"))
    return (
        train.groupBy(*PAIR)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("seq").alias("distinct_seq"),
            F.min(valid).alias("min_rating"),
            F.max(valid).alias("max_rating"),
        )
        .where(F.col("rows") > 1)
    )


def classify_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Tag each request pair with ``cold_user``, ``cold_item``, ``seen_pair`` or ``warm``.

    Three left joins against small distinct-key frames; no row-by-row lookups.
    """
    users = ratings.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = ratings.select("business_id").distinct().withColumn("_i", F.lit(True))
    pairs = ratings.select(*PAIR).withColumn("_p", F.lit(True))
    tagged = requests.join(users, "user_id", "left").join(items, "business_id", "left").join(pairs, PAIR, "left")
    cls = (
        F.when(F.col("_u").isNull(), "cold_user")
        .when(F.col("_i").isNull(), "cold_item")
        .when(F.col("_p").isNotNull(), "seen_pair")
        .otherwise("warm")
    )
    return tagged.withColumn("class", cls).drop("_u", "_i", "_p")


def test_coverage_report(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """Rows and distinct pairs of the test set per coverage class."""
    classified = classify_requests(ratings, request_pairs(test))
    return classified.groupBy("class").agg(F.sum("n").alias("rows"), F.count("*").alias("pairs"))


def request_candidate_counts(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the raters of its business and the other businesses its user rated."""
    raters = ratings.groupBy("business_id").agg(F.count("*").alias("candidate_users"))
    rated = ratings.groupBy("user_id").agg(F.count("*").alias("_user_n"))
    own = ratings.select(*PAIR).withColumn("_own", F.lit(1))
    joined = (
        requests.select(*PAIR)
        .join(raters, "business_id", "left")
        .join(rated, "user_id", "left")
        .join(own, PAIR, "left")
    )
    return joined.select(
        *PAIR,
        F.coalesce("candidate_users", F.lit(0)).cast("bigint").alias("candidate_users"),
        (F.coalesce("_user_n", F.lit(0)) - F.coalesce("_own", F.lit(0))).cast("bigint").alias("history_items"),
    )

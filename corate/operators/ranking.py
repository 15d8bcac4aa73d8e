"""How well ranked lists of recommendations meet held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.indexing import number_within_groups
from corate.operators.ratings import PAIR


def popular_places(ratings: DataFrame, rated: DataFrame, wanted: DataFrame) -> DataFrame:
    """The place of each wanted pair's business in its user's list of the most rated businesses.

    The list leaves out the businesses in ``rated`` (distinct pairs); equal numbers of ``ratings`` rank
    by the smaller business_id.  No wanted pair may be in ``rated``.  Returns the pairs with ``place``.

    No lists are made: a business stands as far up in a user's list as among all businesses,
    less those above it that the user rated.
    """
    counts = ratings.groupBy("business_id").agg((-F.count("*")).alias("order"))
    places = number_within_groups(counts, [], ["order", "business_id"], "place").select("business_id", "place")
    passed = rated.join(places, "business_id").select("user_id", F.col("place").alias("passed"))
    found = wanted.select(*PAIR).join(places, "business_id").join(passed, "user_id", "left")
    above = F.count_if(F.col("passed") < F.col("place"))
    return found.groupBy(*PAIR, "place").agg(above.alias("above")).select(*PAIR, (F.col("place") - F.col("above")).alias("place"))


def hit_rates(liked: DataFrame, lists: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Per list length from 1 to ``k``: how many liked pairs each kind of list contains, and their share.

    ``liked`` has distinct pairs; each of ``lists`` has pairs with their ``place`` from 1.
    """
    for name, places in lists.items():
        liked = liked.join(places.select(*PAIR, F.col("place").alias(f"{name}_place")), PAIR, "left")
    hits = [F.array(*[F.count_if(F.col(f"{name}_place") <= i) for i in range(1, k + 1)]).alias(name) for name in lists]
    rows = liked.agg(F.count("*").alias("liked"), *hits).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(k))))
    columns = []
    for name in lists:
        n = F.element_at(name, F.col("k"))
        columns += [n.alias(f"{name}_hits"), F.try_divide(n, F.col("liked")).alias(f"{name}_recall")]
    return rows.select("k", "liked", *columns)

"""Ratings predicted from how generously their user rates and how well their business is rated.

A user's and a business's bias say how far their ratings lie above or below what
the other side explains.  All biases together minimise the squared errors plus a
penalty on their own squares, which keeps the biases of rarely seen IDs small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.indexing import number_within_groups
from corate.operators.ratings import PAIR
from corate.session import materialize


def fit_biases(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5) -> DataFrame:
    """The bias of every user and business, as (kind, id, bias), each within ``tolerance`` of the exact minimum.

    ``ratings`` has distinct pairs.  The best user biases follow from the business
    biases, so only the latter are searched, by conjugate gradients.  A step
    passes over the ratings once in each direction and sends two numbers to the
    driver.  The penalty bounds how far the biases can be off for a given
    residual, so the search ends at a known accuracy and not at a number of steps.

    All of a user's businesses are stored in one row, as numbers.  So a step moves these rows and
    the sums of users and businesses, but no single ratings.
    """
    mean = ratings.select(F.avg("rating")).scalar()
    businesses = ratings.where("business_id IS NOT NULL").groupBy("business_id").agg(F.count("*").alias("n"))
    businesses = number_within_groups(businesses, [], ["business_id"], "b").select("business_id", F.col("b").cast("int").alias("b"))
    businesses = materialize(businesses, "bias-businesses")
    figures = [F.sum("above").alias("total"), (F.count("*") + F.lit(penalty)).alias("weight")]
    rated = ratings.select(*PAIR, (F.col("rating") - mean).alias("above")).join(F.broadcast(businesses), "business_id", "left")
    users = rated.where("user_id IS NOT NULL").groupBy("user_id").agg(*figures, F.collect_list("b").alias("bs"))
    users = materialize(users.withColumn("u", F.monotonically_increasing_id()), "bias-users")

    def over_businesses(column: str) -> DataFrame:
        """Per user, the sum of a column of ``state`` over the businesses they rated."""
        each = users.select("u", F.explode("bs").alias("b"))
        return each.join(F.broadcast(state.select("b", column)), "b").groupBy("u").agg(F.sum(column).alias("shared"))

    def over_users(values: DataFrame) -> DataFrame:
        return values.select(F.explode("bs").alias("b"), "value").groupBy("b").agg(F.sum("value").alias("explained"))

    def squares() -> tuple[float, float]:
        """The squared residuals, weighted and plain; zeros if there are no ratings."""
        squared = F.col("residual") * F.col("residual")
        return tuple(x or 0.0 for x in state.agg(F.sum(squared / F.col("weight")), F.sum(squared)).first())

    explained = over_users(users.select("bs", (F.col("total") / F.col("weight")).alias("value")))
    state = rated.groupBy("b").agg(*figures).join(explained, "b").select(
        "b", "weight", F.lit(0.0).alias("bias"), (F.col("total") - F.col("explained")).alias("residual")
    )
    state = materialize(state.withColumn("direction", F.col("residual") / F.col("weight")), "bias-search")
    weighted, plain = squares()
    while plain > (penalty * tolerance) ** 2:
        values = over_businesses("direction").join(users, "u").select("bs", (F.col("shared") / F.col("weight")).alias("value"))
        image = F.col("weight") * F.col("direction") - F.col("explained")
        state = materialize(state.join(over_users(values), "b").withColumn("image", image).drop("explained"), "bias-search")
        length = weighted / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.select(
            "b", "weight", "direction",
            (F.col("bias") + length * F.col("direction")).alias("bias"),
            (F.col("residual") - length * F.col("image")).alias("residual"),
        )
        before = weighted
        weighted, plain = squares()
        state = state.withColumn("direction", F.col("residual") / F.col("weight") + weighted / before * F.col("direction"))

    of_users = over_businesses("bias").join(users, "u").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), ((F.col("total") - F.col("shared")) / F.col("weight")).alias("bias")
    )
    return of_users.unionByName(state.join(businesses, "b").select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), "bias"))


def predict_from_biases(ratings: DataFrame, biases: DataFrame, requests: DataFrame) -> DataFrame:
    """The mean rating plus both biases for each request; an unknown ID has bias 0.

    Predictions are null if there are no ratings.
    """
    rows = requests.select(*PAIR)
    for kind in ("user", "business"):
        known = biases.where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("bias").alias(f"{kind}_bias"))
        rows = rows.join(known, f"{kind}_id", "left")
    mean = ratings.select(F.avg("rating")).scalar()
    own = [F.coalesce(f"{kind}_bias", F.lit(0.0)) for kind in ("user", "business")]
    return rows.select(*PAIR, (mean + own[0] + own[1]).alias("prediction"))

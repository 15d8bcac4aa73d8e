"""Factors for users who were unknown when a factorisation model was fitted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_user_factors(ratings: DataFrame, business_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """The factor vector of each user, ``user_id`` and ``features``, by least squares on stored business factors.

    ``ratings`` has ``user_id, business_id, rating``; ``business_factors`` has ``business_id`` and
    ``features``.  A vector p minimises the squared errors of the user's n ratings plus
    ``reg * n * p.p``, as in the model's own last step.  Ratings of unknown
    businesses don't count; a user without others gets no row.

    What the equations need is added up per user before the shuffle, so a very active user is no burden.
    """
    known = ratings.join(business_factors, "business_id").withColumn("q", F.transform("features", lambda x: x.cast("double")))
    terms = known.select(
        "user_id",
        F.posexplode(F.concat(F.flatten(F.transform("q", lambda a: F.transform("q", lambda b: a * b))), F.transform("q", lambda a: a * F.col("rating")))),
    )
    sums = terms.groupBy("user_id", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    sides = sums.groupBy("user_id").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "sum"))).getField("sum").alias("sums"))

    @F.arrow_udf("array<float>")
    def solve(n: pa.Array, sums: pa.Array) -> pa.Array:
        if not len(n):
            return pa.array([], pa.list_(pa.float32()))
        values = sums.flatten().to_numpy().reshape(len(n), -1)
        rank = int(np.sqrt(values.shape[1]))  # rank * rank products, then rank right-hand sides
        products = values[:, : rank * rank].reshape(-1, rank, rank) + reg * n.to_numpy()[:, None, None] * np.eye(rank)
        found = np.linalg.solve(products, values[:, rank * rank :, None])[:, :, 0]
        return pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))

    return sides.select("user_id", solve("n", "sums").alias("features"))

"""Sizing and skew checks: distinct raters, medians and heavy hitters.

All three are mergeable aggregates computed partially before the shuffle, so
the hot business costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters(ratings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct raters per business.

    The sketch counts small rater sets exactly and errs by about 0.8% on large
    ones at the default of 2^14 buckets.
    """
    sketch = F.hll_sketch_agg("user_id", log2_buckets)
    return ratings.groupBy("business_id").agg(F.hll_sketch_estimate(sketch).alias("n_raters"))


def approx_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rating count and an approximate median (one of the ratings) per business."""
    return ratings.groupBy("business_id").agg(
        F.count("*").alias("n"), F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")
    )


def heavy_hitter_businesses(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all ratings, with their exact share.

    Exact counts are a partial aggregation, so nothing is lost by not
    sketching them; the total is a scalar subquery.
    """
    total = ratings.select(F.count("*")).scalar()
    counts = ratings.groupBy("business_id").agg(F.count("*").alias("_n"))
    share = F.col("_n") / total
    return counts.where(share >= min_share).select("business_id", share.alias("share"))

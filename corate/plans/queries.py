"""Whole queries over a folder of rating tables.

Every function takes a SparkSession and the folder holding the tables
(``train_ratings``, ``test_ratings``, ``rating_lines``, ``rating_events``) and
returns a lazy DataFrame.  Model parameters are the defaults of the
operators: 14 neighbours and an overlap cap of 14 for the user-based model, a
co-rater cap of 4000 and a history limit of 4000 for the item-based model,
rank 3, 10 iterations and regularisation 0.1 for ALS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from corate.operators import indexing as ix
from corate.operators import neighborhood as nb
from corate.operators import ratings as rt
from corate.operators import similarity as sm
from corate.operators import sketches as sk
from corate.sources import lines as ln
from corate.session import materialize
from corate.sources import tables as tb


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.dedupe_ratings(tb.train_ratings(spark, tables_dir))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.request_pairs(tb.test_ratings(spark, tables_dir))


# ------------------------------------------------------------ ratings tables


def dedupe_ratings(spark, tables_dir):
    """One valid rating per training pair, the latest export winning."""
    return _train(spark, tables_dir)


def user_rating_stats(spark, tables_dir):
    return rt.user_rating_stats(_train(spark, tables_dir))


def business_rating_stats(spark, tables_dir):
    return rt.business_rating_stats(_train(spark, tables_dir))


def ratings_with_user_mean(spark, tables_dir):
    return rt.ratings_with_user_mean(_train(spark, tables_dir))


def ratings_with_business_mean(spark, tables_dir):
    return rt.ratings_with_business_mean(_train(spark, tables_dir))


def centered_ratings(spark, tables_dir):
    return rt.centered_ratings(_train(spark, tables_dir))


def user_histories(spark, tables_dir):
    return rt.user_histories(_train(spark, tables_dir))


def business_raters(spark, tables_dir):
    return rt.business_raters(_train(spark, tables_dir))


def test_request_pairs(spark, tables_dir):
    return _requests(spark, tables_dir)


def distinct_id_counts(spark, tables_dir):
    return rt.distinct_id_counts(tb.train_ratings(spark, tables_dir), tb.test_ratings(spark, tables_dir))


def duplicate_pair_report(spark, tables_dir):
    return rt.duplicate_pair_report(tb.train_ratings(spark, tables_dir))


def test_coverage_report(spark, tables_dir):
    return rt.test_coverage_report(_train(spark, tables_dir), tb.test_ratings(spark, tables_dir))


def request_candidate_counts(spark, tables_dir):
    return rt.request_candidate_counts(_train(spark, tables_dir), _requests(spark, tables_dir))


# ------------------------------------------------------------ similarities


def item_cosine_similarity(spark, tables_dir):
    return sm.item_cosine_similarity(_train(spark, tables_dir))


def business_corater_counts(spark, tables_dir):
    return sm.business_corater_counts(_train(spark, tables_dir))


def business_top_similar(spark, tables_dir):
    return sm.business_top_similar(_train(spark, tables_dir))


def jaccard_similar_businesses(spark, tables_dir):
    return sm.jaccard_similar_businesses(rt.valid_ratings(tb.train_ratings(spark, tables_dir)))


def jaccard_minhash_pairs(spark, tables_dir):
    return sm.jaccard_minhash_pairs(rt.valid_ratings(tb.train_ratings(spark, tables_dir)))


# ------------------------------------------------------------ sketches


def approx_distinct_raters(spark, tables_dir):
    return sk.approx_distinct_raters(rt.valid_ratings(tb.train_ratings(spark, tables_dir)))


def approx_median_rating(spark, tables_dir):
    return sk.approx_median_rating(_train(spark, tables_dir))


def heavy_hitter_businesses(spark, tables_dir):
    return sk.heavy_hitter_businesses(_train(spark, tables_dir))


# ------------------------------------------------------------ user-based model


def predict_user_based(spark, tables_dir):
    return nb.predict_user_based(_train(spark, tables_dir), _requests(spark, tables_dir))


def top_user_neighbors(spark, tables_dir):
    return nb.top_user_neighbors(_train(spark, tables_dir), _requests(spark, tables_dir))


def user_based_for_seen_pairs(spark, tables_dir):
    """What it changes if users who rated a business are left out of their own neighbourhood."""
    return nb.predict_without_self(_train(spark, tables_dir), _requests(spark, tables_dir))


NEIGHBOR_COUNTS = (5, 10, 14, 20, 30)


def neighbor_count_sweep(spark, tables_dir):
    """User-based RMSE, row count and scored rows for several neighbour counts."""
    test = tb.test_ratings(spark, tables_dir)
    preds = nb.predict_user_based_for_ks(_train(spark, tables_dir), rt.request_pairs(test), NEIGHBOR_COUNTS)
    rows = test.select(*rt.PAIR, "rating").join(preds, rt.PAIR)
    err = F.col("rating") - F.col("prediction")
    return rows.groupBy("k").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count("*").alias("n"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("bigint").alias("ok"),
    ).select(F.col("k").cast("int").alias("k"), "rmse", "n", "ok")


# ------------------------------------------------------------ item-based model


def predict_item_based(spark, tables_dir):
    return nb.predict_item_based(_train(spark, tables_dir), _requests(spark, tables_dir))


def item_based_no_gate(spark, tables_dir):
    return nb.predict_item_based(_train(spark, tables_dir), _requests(spark, tables_dir), history_limit=None)


def item_neighbors_for_requests(spark, tables_dir):
    return nb.item_neighbors_for_requests(_train(spark, tables_dir), _requests(spark, tables_dir))


def item_similarity_shards(spark, tables_dir):
    """The business pairs that item-based predictions of the test pairs need, and how often."""
    return nb.item_similarity_shards(_train(spark, tables_dir), _requests(spark, tables_dir))


# ------------------------------------------------------------ both neighbourhood models


# ------------------------------------------------------------ factorisation


def _als_inputs(spark, tables_dir):
    train = rt.valid_ratings(tb.train_ratings(spark, tables_dir))
    test = tb.test_ratings(spark, tables_dir)
    index = ix.id_index(train, test)
    encoded = ix.encode_ratings(train, index)
    return train, test, index, encoded


def id_index(spark, tables_dir):
    return _als_inputs(spark, tables_dir)[2]


def encoded_ratings(spark, tables_dir):
    return _als_inputs(spark, tables_dir)[3]


def _als_rmse_row(train, rows):
    mean = train.select(F.avg("rating")).scalar()
    err = F.col("rating") - F.col("prediction")
    base = F.col("rating") - mean
    return rows.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"), F.count("*").alias("n")
    )


ALS_RANKS = (2, 3, 5, 10)


# ------------------------------------------------------------ raw rating lines


def parse_rating_lines(spark, tables_dir):
    return ln.parse_rating_lines(tb.rating_lines(spark, tables_dir))


def bad_rating_lines(spark, tables_dir):
    return ln.bad_rating_lines(tb.rating_lines(spark, tables_dir))


def rating_file_summary(spark, tables_dir):
    return ln.rating_file_summary(tb.rating_lines(spark, tables_dir))


def latest_line_ratings(spark, tables_dir):
    return ln.latest_line_ratings(tb.rating_lines(spark, tables_dir))

"""Studies over a folder of tables that look at ratings in time or at ranked lists.

Each takes (spark, tables_dir) and reads the rating tables there.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.columns import rank_key, utc_date
from corate.operators import factorization as fz
from corate.operators import indexing as ix
from corate.operators import neighborhood as nb
from corate.operators.biases import fit_biases, predict_from_biases
from corate.operators.evaluation import activity_bucket, model_rmse
from corate.operators.new_users import new_user_factors
from corate.operators.ranking import hit_rates, popular_places
from corate.operators.ratings import PAIR, classify_requests, dedupe_ratings, rating_stats, request_pairs, valid_ratings
from corate.operators.similarity import business_corater_counts
from corate.operators.timelines import met_users, totals_before
from corate.plans.queries import als_predictions, als_top10_recommendations
from corate.session import materialize, run_folder
from corate.sources import tables as tb
from corate.sources.sinks import write_predictions
from corate.streaming.events import first_copies, merge_rating_events, newest
from corate.streaming.history import STATE, timelines

HOLDOUT_START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _states(base: DataFrame, changes: DataFrame, order: str | None = None) -> DataFrame:
    """Base ratings and changes as states of their pairs; a deleted pair has a null rating.

    If pairs have several base ratings, the one with the highest ``order`` is the last.
    """
    never = F.lit(None)
    order = F.col(order) if order else never
    rating = F.when(F.col("op") == "upsert", F.col("rating")).alias("rating")
    return base.select(*PAIR, "rating", never.cast("timestamp").alias("valid_from"), order.cast("bigint").alias("change_id")).unionByName(
        changes.select(*PAIR, rating, F.col("event_time").alias("valid_from"), F.col("event_id").alias("change_id"))
    )


def temporal_holdout(base: DataFrame, changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Errors per month of models trained on the ratings as they stood at ``cutoff``.

    ``changes`` are valid and distinct.  Every new rating made from the cutoff on is predicted;
    none of them, nor any later delete, is seen in training.
    """
    before = F.col("event_time") < F.lit(cutoff)
    states = _states(base, changes.where(before)).withColumnRenamed("valid_from", "changed_at")
    train = materialize(newest(states).where(F.col("rating").isNotNull()).select(*PAIR, "rating"), "holdout-train")
    month = F.trunc(utc_date(F.col("event_time")), "month").alias("month")
    test = materialize(changes.where(~before & (F.col("op") == "upsert")).select(*PAIR, "rating", month), "holdout-test")

    requests = request_pairs(test)
    index = ix.id_index(train, test)
    model = fz.fit_als(materialize(ix.encode_ratings(train, index), "als-input"))
    predictions = {
        "user_based": nb.predict_user_based(train, requests),
        "item_based": nb.predict_item_based(train, requests),
        "als": fz.predict_pairs(model, index, fz.coverage(train, requests).select(*PAIR)),
    }
    rows = test
    for name, predicted in predictions.items():
        rows = rows.join(predicted.select(*PAIR, F.col("prediction").alias(name)), PAIR, "left")
    rmse = {name: F.sqrt(F.avg((F.col("rating") - F.col(name)) ** 2)).alias(f"{name}_rmse") for name in predictions}
    return rows.groupBy("month").agg(
        F.count("*").alias("n"), rmse["user_based"], rmse["item_based"], F.count("als").alias("als_n"), rmse["als"]
    )


def temporal_holdout_job(spark, tables_dir):
    """Each model's error month by month on ratings made after those it was trained on."""
    base = dedupe_ratings(tb.train_ratings(spark, tables_dir))
    return temporal_holdout(base, first_copies(tb.rating_events(spark, tables_dir)), HOLDOUT_START)


def recommendation_hit_rate(spark, tables_dir):
    """How many held-out liked businesses the factorisation model's lists contain, next to the most rated businesses."""
    train = tb.train_ratings(spark, tables_dir)
    ratings, rated = dedupe_ratings(train), train.select(*PAIR).distinct()
    liked = tb.test_ratings(spark, tables_dir).where(F.col("rating") >= 4).select(*PAIR).distinct()
    liked = materialize(fz.coverage(ratings, liked).join(rated, PAIR, "left_anti"), "liked")
    recommended = als_top10_recommendations(spark, tables_dir).withColumnRenamed("rank", "place")
    return hit_rates(liked, {"als": recommended, "popular": popular_places(ratings, rated, liked)})


def point_in_time_features(base: DataFrame, changes: DataFrame) -> DataFrame:
    """For every new rating, the number and mean of its business's and its user's ratings just before it.

    ``changes`` are valid and distinct.  Changes made at the same time don't see each other.
    Of a pair's ratings in ``base``, the one with the highest ``seq`` counts.

    A user's states are brought together, so that most of what is added up per user needn't move again.
    """
    states = timelines(_states(base, changes, "seq").repartition("user_id")).select(*STATE)
    earlier = F.lag("rating").over(Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("valid_from")))
    moves = states.withColumn("earlier", earlier).select(
        *PAIR,
        F.col("valid_from").alias("at"),
        (F.col("rating").isNotNull().cast("int") - F.col("earlier").isNotNull().cast("int")).alias("n"),
        (F.coalesce("rating", F.lit(0.0)) - F.coalesce("earlier", F.lit(0.0))).alias("total"),
    )
    moves = materialize(moves, "rating-moves")
    rows = changes.where(F.col("op") == "upsert").select("event_id", *PAIR, "rating", "event_time")
    for side, key in (("business", "business_id"), ("user", "user_id")):
        moments = rows.select(key, F.col("event_time").alias("at"), F.col("event_id").alias("id"))
        before = totals_before(moves, moments, key)
        mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
        rows = rows.join(before.select(F.col("id").alias("event_id"), F.col("n").cast("bigint").alias(f"{side}_n"), mean.alias(f"{side}_mean")), "event_id")
    return rows


def point_in_time_features_job(spark, tables_dir):
    """A stored table of features that model training can use without looking ahead."""
    base = valid_ratings(tb.train_ratings(spark, tables_dir))
    changes = materialize(first_copies(tb.rating_events(spark, tables_dir)), "changes")
    return materialize(point_in_time_features(base, changes), "point-in-time-features")


def coordinated_raters(spark, tables_dir):
    """Pairs of users who rated the same businesses within an hour of each other."""
    changes = first_copies(tb.rating_events(spark, tables_dir))
    return met_users(changes.where(F.col("op") == "upsert"))


def model_error_report(spark, tables_dir):
    """Errors of the three models by user activity and by what is known of the test pair, with all totals."""
    train, test = dedupe_ratings(tb.train_ratings(spark, tables_dir)), tb.test_ratings(spark, tables_dir)
    requests = request_pairs(test)
    activity = train.groupBy("user_id").agg(F.count("*").alias("n_rated"))
    pairs = classify_requests(train, requests.select(*PAIR)).join(activity, "user_id", "left")
    pairs = pairs.withColumn("bucket", activity_bucket(F.coalesce("n_rated", F.lit(0))))
    for name, predicted in (("user_based", nb.predict_user_based(train, requests)), ("item_based", nb.predict_item_based(train, requests))):
        pairs = pairs.join(predicted.select(*PAIR, F.col("prediction").alias(name), (F.col("status") == "ok").alias(f"{name}_ok")), PAIR)
    pairs = pairs.join(als_predictions(spark, tables_dir).select(*PAIR, F.col("prediction").alias("als")), PAIR, "left")

    rows = test.select(*PAIR, "rating").join(pairs, PAIR)
    rmse = lambda name: F.sqrt(F.avg((F.col("rating") - F.col(name)) ** 2)).alias(f"{name}_rmse")
    figures = [F.count("*").alias("n")]
    for name in ("user_based", "item_based"):
        figures += [F.count_if(F.col(f"{name}_ok")).alias(f"{name}_ok"), rmse(name)]
    # All combinations and totals in one pass; a total has nulls where it spans all values.
    report = rows.cube("bucket", "class").agg(*figures, F.count("als").alias("als_n"), rmse("als"))
    return report.withColumns({c: F.coalesce(c, F.lit("all")) for c in ("bucket", "class")})


def save_model_with_new_users(spark, train: DataFrame, current: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Fit and save the factorisation model, then add users who are only in ``current`` from the saved one.

    Returns kind ('business', 'user' or 'new_user'), id and features.  Beneath ``folder`` are the saved model,
    the numbers of its IDs, and as CSV the predictions of new users' ``requests`` for known businesses.
    """
    index = materialize(ix.id_index(train), "model-ids")
    fz.fit_als(materialize(ix.encode_ratings(train, index), "als-input")).write().save(f"{folder}/model")
    index.write.parquet(f"{folder}/ids")

    model = ALSModel.load(f"{folder}/model")
    stored = fz.als_factors(model).join(spark.read.parquet(f"{folder}/ids"), ["kind", "idx"]).select("kind", "id", "features")
    stored = materialize(stored, "model-factors")
    businesses = stored.where("kind = 'business'").select(F.col("id").alias("business_id"), "features")
    arrived = current.join(index.where("kind = 'user'").select(F.col("id").alias("user_id")), "user_id", "left_anti")
    new_users = materialize(new_user_factors(arrived, businesses), "new-users")

    pairs = requests.join(new_users.withColumnRenamed("features", "own"), "user_id").join(businesses, "business_id")
    write_predictions(pairs.select(*PAIR, fz.dot(F.col("own"), F.col("features")).alias("prediction")), f"{folder}/predictions")
    return stored.unionByName(new_users.select(F.lit("new_user").alias("kind"), F.col("user_id").alias("id"), "features"))


def als_new_users_job(spark, tables_dir):
    """The saved model's factors, with those of users who began to rate after it was fitted."""
    train = valid_ratings(tb.train_ratings(spark, tables_dir))
    requests = request_pairs(tb.test_ratings(spark, tables_dir)).select(*PAIR)
    return save_model_with_new_users(spark, train, merge_rating_events(spark, tables_dir), requests, run_folder(spark, "als-new-users"))


def first_usable_prediction(train: DataFrame, requests: DataFrame) -> DataFrame:
    """A prediction for every request from the first that has one: both neighbourhood models, then plain means.

    ``source`` says which it was.
    """
    rows = requests.select(*PAIR)
    for name, predicted in (("user_based", nb.predict_user_based(train, requests)), ("item_based", nb.predict_item_based(train, requests))):
        rows = rows.join(predicted.where("status = 'ok'").select(*PAIR, F.col("prediction").alias(name)), PAIR, "left")
    for name, key in (("business_mean", "business_id"), ("user_mean", "user_id")):
        rows = rows.join(rating_stats(train, key).select(key, F.col("mean").alias(name)), key, "left")
    rows = rows.withColumn("global_mean", train.select(F.avg("rating")).scalar())
    sources = ["user_based", "item_based", "business_mean", "user_mean"]
    source = F.coalesce(*[F.when(F.col(c).isNotNull(), c) for c in sources], F.lit("global_mean"))
    return rows.select(*PAIR, F.coalesce(*sources, "global_mean").alias("prediction"), source.alias("source"))


def hybrid_prediction_job(spark, tables_dir):
    """A usable prediction for every test pair, also written as CSV beside a table with the overall error."""
    train, test = dedupe_ratings(tb.train_ratings(spark, tables_dir)), tb.test_ratings(spark, tables_dir)
    folder = run_folder(spark, "hybrid")
    predictions = materialize(first_usable_prediction(train, request_pairs(test)), "hybrid-rows")
    write_predictions(predictions, f"{folder}/predictions")
    model_rmse(test, predictions).write.parquet(f"{folder}/rmse")
    return predictions


def bias_model_job(spark, tables_dir):
    """Predictions from user and business biases alone, the least that other models must beat.

    They are also written as CSV, beside a table of all biases and one with the overall error.
    """
    train = materialize(dedupe_ratings(tb.train_ratings(spark, tables_dir)).select(*PAIR, "rating"), "bias-train")
    test = tb.test_ratings(spark, tables_dir)
    folder = run_folder(spark, "biases")
    fit_biases(train).write.parquet(f"{folder}/biases")
    biases = spark.read.parquet(f"{folder}/biases")
    predictions = materialize(predict_from_biases(train, biases, request_pairs(test)), "bias-rows")
    write_predictions(predictions, f"{folder}/predictions")
    model_rmse(test, predictions).write.parquet(f"{folder}/rmse")
    return predictions


def similar_unrated(ratings: DataFrame, rated: DataFrame, neighbors: int = 14, k: int = 10) -> DataFrame:
    """For each user, the ``k`` businesses not in ``rated`` that share most raters with those they rated well.

    Each rating adds itself times the Jaccard similarity of rater sets to the business's
    ``neighbors`` most similar ones.  So a rating makes a fixed number of rows at most.
    """
    shared = F.col("n_common") / (F.col("size_1") + F.col("size_2") - F.col("n_common"))
    similar = business_corater_counts(ratings, from_both=True).withColumn("similarity", shared)
    nearest = Window.partitionBy("task", "business_id").orderBy(F.desc("similarity"), "other_business_id")
    near = similar.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbors)
    near = near.select("business_id", "other_business_id", "similarity")
    scores = ratings.join(near, "business_id").groupBy("user_id", F.col("other_business_id").alias("business_id")).agg(
        F.sum(F.col("similarity") * F.col("rating")).alias("score")
    )
    # Equal scores may differ in their last digits, as they are added up in any order.
    best = Window.partitionBy("user_id").orderBy(rank_key(F.col("score"), 10).desc(), "business_id")
    unrated = scores.join(rated.select(*PAIR), PAIR, "left_anti")
    return unrated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "business_id", "score")


def item_based_recommendations_job(spark, tables_dir):
    """A stored table of each user's ten best businesses by shared raters."""
    train = tb.train_ratings(spark, tables_dir)
    return materialize(similar_unrated(dedupe_ratings(train), train.select(*PAIR).distinct()), "recommendations")

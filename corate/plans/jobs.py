"""Batch jobs from raw rating lines to CSV outputs.

A job reads raw lines (``file_path, line_no, line``; from text files with
:func:`corate.sources.lines.read_rating_files` or from a table of lines),
quarantines bad lines with their reason, builds the training ratings and the
test requests, runs one model, writes the CSV output (replacing the target, so
a rerun after a stop leaves the same rows) and reports RMSE with its row count.

Lines of files whose path contains ``/train/`` are training lines; ``/test/``
marks test lines.  For the neighbourhood models the last good training line
of a pair wins (file_path, then line_no order); ALS counts every good
training line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators import evaluation as ev
from corate.operators import factorization as fz
from corate.operators import indexing as ix
from corate.operators import neighborhood as nb
from corate.operators import similarity as sm
from corate.operators.components import connected_components
from corate.operators.ratings import dedupe_ratings, valid_ratings
from corate.session import materialize, run_folder
from corate.sources import lines as ln
from corate.sources import sinks, tables as tb
from corate.sources.ingest import ingest_rating_drops


@dataclass
class JobResult:
    """What a job produced: its output rows, RMSE (or None) and the scored row count."""

    output: DataFrame
    rmse: float | None
    n: int
    output_path: str
    quarantine_path: str


def _quarantine(lines: DataFrame, path: str) -> None:
    ln.bad_rating_lines(lines).write.mode("overwrite").parquet(path)


def _test_lines(lines: DataFrame) -> DataFrame:
    return ln.good_lines_of_kind(lines, "test").select("user_id", "business_id", "rating")


def neighborhood_job(
    lines: DataFrame, output_path: str, quarantine_path: str, model: str = "user_based"
) -> JobResult:
    """User- or item-based predictions for every good test line, written as CSV."""
    _quarantine(lines, quarantine_path)
    train = ln.latest_line_ratings(lines, "train")
    test = _test_lines(lines)
    requests = test.groupBy("user_id", "business_id").agg(F.count("*").alias("n"))
    if model == "user_based":
        preds = nb.predict_user_based(train, requests)
    elif model == "item_based":
        preds = nb.predict_item_based(train, requests)
    else:
        raise ValueError(f"unknown neighbourhood model {model!r}")
    rows = materialize(test.join(preds, ["user_id", "business_id"]), "job-rows")
    sinks.write_predictions(rows, output_path)
    report = ev.rmse(rows).first()
    return JobResult(
        rows.select("user_id", "business_id", "prediction", "status"), report.rmse, report.n, output_path, quarantine_path
    )


def als_job(lines: DataFrame, output_path: str, quarantine_path: str, rank: int = 3) -> JobResult:
    """ALS predictions for every good test line whose user and business were trained."""
    _quarantine(lines, quarantine_path)
    train = ln.good_lines_of_kind(lines, "train").select("user_id", "business_id", "rating")
    test = _test_lines(lines)
    index = ix.id_index(train, test)
    encoded = materialize(ix.encode_ratings(train, index), "als-input")
    model = fz.fit_als(encoded, rank=rank)
    pairs = fz.coverage(train, test.select("user_id", "business_id").distinct())
    preds = fz.predict_pairs(model, index, pairs)
    rows = materialize(test.join(preds, ["user_id", "business_id"]), "job-rows")
    sinks.write_predictions(rows, output_path)
    report = ev.rmse(rows).first()
    return JobResult(rows.select("user_id", "business_id", "prediction"), report.rmse, report.n, output_path, quarantine_path)


def jaccard_job(lines: DataFrame, output_path: str, quarantine_path: str, threshold: float = 0.5) -> JobResult:
    """Business pairs with rater-set Jaccard similarity >= threshold, written sorted."""
    _quarantine(lines, quarantine_path)
    raters = ln.good_lines_of_kind(lines, "train").select("user_id", "business_id")
    pairs = materialize(sm.jaccard_similar_businesses(raters, threshold), "jaccard-pairs")
    sinks.write_similar_pairs(pairs, output_path)
    return JobResult(pairs, None, pairs.count(), output_path, quarantine_path)


def run_from_files(spark: SparkSession, path: str, output_path: str, quarantine_path: str, model: str) -> JobResult:
    """Run a job on rating text files under ``path`` (its train/ and test/ files)."""
    lines = ln.read_rating_files(spark, path)
    if model in ("user_based", "item_based"):
        return neighborhood_job(lines, output_path, quarantine_path, model)
    if model == "als":
        return als_job(lines, output_path, quarantine_path)
    if model == "jaccard":
        return jaccard_job(lines, output_path, quarantine_path)
    raise ValueError(f"unknown job {model!r}")


# ---------------------------------------------------------------- over a folder of tables


def _table_job(spark: SparkSession, tables_dir: str, name: str, run) -> DataFrame:
    folder = run_folder(spark, name)
    result = run(tb.rating_lines(spark, tables_dir), f"{folder}/output", f"{folder}/quarantine")
    return result.output


def user_based_prediction_job(spark, tables_dir):
    """User-based predictions for every good test line of the raw rating lines."""
    return _table_job(spark, tables_dir, "user-based", lambda l, o, q: neighborhood_job(l, o, q, "user_based"))


def item_based_prediction_job(spark, tables_dir):
    """Item-based predictions for every good test line of the raw rating lines."""
    return _table_job(spark, tables_dir, "item-based", lambda l, o, q: neighborhood_job(l, o, q, "item_based"))


def als_prediction_job(spark, tables_dir):
    """ALS predictions for the good test lines whose user and business were trained."""
    return _table_job(spark, tables_dir, "als", als_job)


def jaccard_pairs_job(spark, tables_dir):
    """Business pairs with rater-set Jaccard similarity of at least 0.5 from the raw training lines."""
    return _table_job(spark, tables_dir, "jaccard", jaccard_job)


def merged_listings(ratings: DataFrame, links: DataFrame, groups_path: str) -> DataFrame:
    """Ratings moved to one ID for each group of listings of the same business.

    ``ratings`` has one row per pair with its ``seq``; ``links`` are pairs of listings.  The group of
    every business is written to ``groups_path`` as business_id and group_id, the
    smallest ID of the group.  Of a user's ratings of one group the last one stays.
    """
    groups = connected_components(links.select(sm.B1, sm.B2)).withColumnRenamed("id", "business_id")
    businesses = ratings.select("business_id").distinct().join(groups, "business_id", "left")
    businesses.select("business_id", F.coalesce("group_id", "business_id").alias("group_id")).write.mode("errorifexists").parquet(groups_path)
    groups = ratings.sparkSession.read.parquet(groups_path)
    last = ratings.join(groups, "business_id").groupBy("user_id", "group_id").agg(F.max(F.struct("seq", "rating")).alias("_last"))
    return last.select("user_id", F.col("group_id").alias("business_id"), "_last.rating", "_last.seq")


def merge_duplicate_listings_job(spark, tables_dir):
    """Training ratings after businesses listed more than once got one ID; the map of IDs is stored as a table."""
    train = tb.train_ratings(spark, tables_dir)
    links = sm.jaccard_similar_businesses(valid_ratings(train))
    return merged_listings(dedupe_ratings(train), links, f"{run_folder(spark, 'listings')}/groups")


def ingest_rating_files(spark, tables_dir):
    """Load the raw rating lines into a typed ratings table, each file exactly once."""
    folder = run_folder(spark, "ingest-files")
    tables = ingest_rating_drops(spark, f"{tables_dir.rstrip('/')}/rating_lines.parque[t]", folder)
    return tables.ratings()

"""The full history of every pair's rating, kept by the rating change stream.

The table holds each pair's states in order of time.  A state begins with a
change, or before all changes for a base rating, and ends with the pair's next
one.  Deletes are states too, without a rating, so that a change delivered late
still finds what came after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.operators.ratings import PAIR, dedupe_ratings
from corate.session import run_folder
from corate.sources import tables as tb
from corate.sources.ingest import read_batches
from corate.streaming.events import BASE, EventTables, change_source, ingest_change_stream

#: Folders that a batch's rows are dealt to by user, so that the next batches read only those they touch.
BUCKETS = 64
STATE = [*PAIR, "rating", "valid_from", "change_id"]


def timelines(states: DataFrame) -> DataFrame:
    """States with ``valid_to``, the time of the pair's next one; of equal times only the highest ``change_id`` counts."""
    last = states.groupBy(*PAIR, "valid_from").agg(F.max(F.struct("change_id", "rating")).alias("_last"))
    following = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("valid_from"))
    return last.select(*PAIR, "_last.rating", "valid_from", "_last.change_id", F.lead("valid_from").over(following).alias("valid_to"))


@dataclass
class RatingHistory:
    """A table of rating periods that batches of changes extend and correct.

    A batch writes the whole timeline of each pair that it touches.  Readers take a
    pair's rows from the last batch that wrote any.  A batch that runs again replaces its
    own rows and reads only earlier batches, so nothing is lost or counted twice.
    """

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/timelines"

    def create(self, base: DataFrame) -> None:
        """Store the base ratings (distinct pairs) if the table has none yet."""
        if read_batches(self.spark, f"{self.path}/batch_id={BASE}") is None:
            never = F.lit(None)
            self._write(base.select(*PAIR, "rating", never.cast("timestamp").alias("valid_from"), never.cast("bigint").alias("change_id")), BASE)

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Enter one batch of valid changes."""
        rating = F.when(F.col("op") == "upsert", F.col("rating")).alias("rating")
        states = changes.select(*PAIR, rating, F.col("event_time").alias("valid_from"), F.col("event_id").alias("change_id"))
        stored = read_batches(self.spark, self.path, before=batch_id)
        if stored is not None:
            touched = [r.bucket for r in states.select(_bucket()).distinct().collect()]  # BUCKETS numbers at most
            earlier = _newest_rows(stored.where(F.col("bucket").isin(touched)).join(states.select(*PAIR).distinct(), PAIR, "left_semi"))
            states = states.unionByName(earlier.select(*STATE))
        self._write(states, batch_id)

    def update_ingested(self, tables: EventTables, batch_id: int) -> None:
        self.update(tables.events_of(batch_id), batch_id)

    def _write(self, states: DataFrame, batch_id: int) -> None:
        rows = timelines(states).withColumn("bucket", _bucket()).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}")

    def periods(self) -> DataFrame:
        """One row per period in which a pair held a rating; null times are open ends."""
        stored = read_batches(self.spark, self.path)
        if stored is None:
            return self.spark.createDataFrame([], "user_id string, business_id string, rating double, valid_from timestamp, valid_to timestamp")
        return _newest_rows(stored).where(F.col("rating").isNotNull()).select(*PAIR, "rating", "valid_from", "valid_to")

    def ratings_at(self, time) -> DataFrame:
        """The rating that each pair held at a time."""
        began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(time))
        return self.periods().where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))).select(*PAIR, "rating")


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _newest_rows(stored: DataFrame) -> DataFrame:
    newest = F.max("batch_id").over(Window.partitionBy(*PAIR))
    return stored.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))


def run_history(
    spark: SparkSession, base: DataFrame, source: str, folder: str, max_files_per_trigger: int | None = None
) -> RatingHistory:
    """Ingest the changes under ``source`` and enter each batch into a history that starts with ``base``.

    Call it again with the same folder to go on after a stop or to add later changes.
    """
    history = RatingHistory(spark, folder)
    history.create(base)
    ingest_change_stream(spark, source, f"{folder}/ingest", max_files_per_trigger, history.update_ingested)
    return history


def rating_history_job(spark, tables_dir):
    """Every period in which a pair held a rating, from the training ratings and all changes."""
    base = dedupe_ratings(tb.train_ratings(spark, tables_dir))
    return run_history(spark, base, change_source(tables_dir), run_folder(spark, "rating-history")).periods()

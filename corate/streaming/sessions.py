"""Sessions of user activity in the rating change stream.

Spark's own session windows and state store do the work.  A change that arrives in
time was made at most 72 hours before, so a session is complete, and is
appended to the table, once the stream has passed its end by that long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.session import run_folder
from corate.sources.ingest import read_batches
from corate.streaming.events import LATE_AFTER, EventTables, change_source, ingest_change_stream, is_late, read_change_stream

GAP = "7 days"
SESSIONS = "user_id string, session_start timestamp, session_end timestamp, n_changes bigint, n_businesses bigint"


def activity_sessions(changes: DataFrame) -> DataFrame:
    """Each user's changes in groups with at most ``GAP`` between neighbours; works on tables and on streams.

    ``changes`` are valid and distinct.  Those that arrived too late are left out.
    """
    in_time = changes.where(~is_late())
    if changes.isStreaming:
        # A little longer than in time, since Spark drops what lies exactly at the limit.
        in_time = in_time.withWatermark("event_time", f"{LATE_AFTER} 1 second")
    return in_time.groupBy("user_id", F.session_window("event_time", GAP)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_changes"),
        F.size(F.collect_set("business_id")).cast("bigint").alias("n_businesses"),
    ).drop("session_window")


def append_sessions(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None
) -> tuple[EventTables, DataFrame]:
    """Ingest the changes under ``source`` and append the sessions that are complete to a table.

    Returns the ingested changes and the table.  Call it again with the same folder to go on
    after a stop or with later changes.
    """
    tables = ingest_change_stream(spark, source, f"{folder}/ingest", max_files_per_trigger)
    if read_batches(spark, tables.events_path) is not None:
        # All newly ingested files make up one batch: only then is each change within 72 hours of the latest one before it.
        query = (
            activity_sessions(read_change_stream(spark, tables.events_path))
            .writeStream.format("parquet").outputMode("append")
            .option("path", f"{folder}/sessions").option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
    stored = read_batches(spark, f"{folder}/sessions")
    return tables, spark.createDataFrame([], SESSIONS) if stored is None else stored


def with_open_sessions(complete: DataFrame, changes: DataFrame) -> DataFrame:
    """Complete sessions together with those that later changes could still extend."""
    done = complete.select(F.col("user_id").alias("done_user"), "session_start", "session_end")
    inside = (F.col("user_id") == F.col("done_user")) & F.col("event_time").between(F.col("session_start"), F.col("session_end"))
    return complete.unionByName(activity_sessions(changes.join(done, inside, "left_anti")))


def rating_sessions_stream(spark, tables_dir):
    """When users are active and how much they rate at a time, open sessions included."""
    tables, complete = append_sessions(spark, change_source(tables_dir), run_folder(spark, "sessions"))
    return with_open_sessions(complete, tables.events())

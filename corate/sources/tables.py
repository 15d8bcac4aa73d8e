"""Typed readers for the rating tables.

Each table is one Parquet file (or folder) ``<tables_dir>/<name>.parquet``.
The schemas are declared, so a reader never infers types and the scan reads
only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

TRAIN_RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("rating", DoubleType()),
        StructField("seq", LongType()),
    ]
)

TEST_RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("rating", DoubleType()),
    ]
)

RATING_LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

RATING_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("rating", DoubleType()),
        StructField("op", StringType()),
        StructField("event_time", TimestampType()),
        StructField("arrival_time", TimestampType()),
    ]
)

SCHEMAS = {
    "train_ratings": TRAIN_RATINGS_SCHEMA,
    "test_ratings": TEST_RATINGS_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one rating table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def train_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_ratings")


def test_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_ratings")


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_events")

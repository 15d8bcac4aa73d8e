"""Dense numbering of IDs without a driver-side list.

``pyspark.ml`` ALS needs 32-bit integer IDs.  ``StringIndexer`` keeps every
label on the driver, a global ``row_number`` runs in one task and hashing can
collide, so IDs are numbered here by range-partitioning them in order and
adding each partition's cumulative count per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.operators.ratings import valid_ratings
from corate.session import materialize


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each group in the order of ``order_cols``.

    Rows must be distinct in (group_cols, order_cols).  The rows are range
    partitioned on (group, order) and sorted within partitions, so a group
    spread over several partitions is still numbered in parallel: a small
    table of per-partition counts gives each partition its starting offset.
    No group, however large, is pulled into one task.  The ranged rows are
    written out once so that both uses of the partition numbering see the
    same partitions, also after a lost executor.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "numbered",
    )
    blocks = ranged.groupBy("_pid", *group_cols).agg(F.min("_row").alias("_first"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = ranged.join(blocks, ["_pid", *group_cols])
    return numbered.withColumn(out_col, F.col("_row") - F.col("_first") + F.col("_before") + 1).drop(
        "_pid", "_row", "_first", "_cnt", "_before"
    )


def id_index(*frames: DataFrame) -> DataFrame:
    """Dense 0-based numbers for the user and business IDs of ``frames``, in byte order.

    Returns ``kind`` ('user' or 'business'), ``id`` and ``idx``: the number of
    distinct IDs of the same kind that are smaller.
    """
    parts = []
    for frame in frames:
        parts.append(frame.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")))
        parts.append(frame.select(F.lit("business").alias("kind"), F.col("business_id").alias("id")))
    ids = parts[0]
    for part in parts[1:]:
        ids = ids.unionByName(part)
    numbered = number_within_groups(ids.distinct(), ["kind"], ["id"], "pos")
    return numbered.select("kind", "id", (F.col("pos") - 1).cast("int").alias("idx"))


def _side(index: DataFrame, kind: str, id_col: str, idx_col: str) -> DataFrame:
    return index.where(F.col("kind") == kind).select(F.col("id").alias(id_col), F.col("idx").alias(idx_col))


def encode_ratings(ratings: DataFrame, index: DataFrame, keep: Sequence[str] = ("rating",)) -> DataFrame:
    """Replace user and business IDs by their dense numbers."""
    return (
        ratings.join(_side(index, "user", "user_id", "user_idx"), "user_id")
        .join(_side(index, "business", "business_id", "business_idx"), "business_id")
        .select("user_idx", "business_idx", *keep)
    )


def decode_ids(df: DataFrame, index: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Restore string IDs from ``user_idx`` and ``business_idx``."""
    return (
        df.join(_side(index, "user", "user_id", "user_idx"), "user_idx")
        .join(_side(index, "business", "business_id", "business_idx"), "business_idx")
        .select("user_id", "business_id", *keep)
    )

"""A full random shuffle of records into shards, in two passes.

The first pass scatters the records over buckets by a seeded hash; a bucket fits in a
task's memory.  The second pass shuffles each bucket (Fisher-Yates).
The buckets in turn are one random order of all records, and each shard is an
equal stretch of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from corate.llm.groups import whole_units

BUCKET_BYTES = 64 << 20


def shuffled_shards(records: DataFrame, key_columns: list[str], size: Column, n_shards: int, seed: int = 10) -> DataFrame:
    """All records with the columns ``shard`` (from 0) and ``slot``, their position in the shard.  Columns of these names are replaced.

    The numbers of records in two shards differ by one at most.  ``size`` is a
    record's size in bytes.  Records are scattered by ``key_columns``, which
    should be unique or nearly so; nulls are a value like any other.  The same
    records, number of shards and seed give the same shards, except that records with
    equal keys may change places.  ``records`` is read three times, so it must give the
    same rows each time.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(size).alias("bytes")).first().bytes or 0
    n_buckets = max(1, -(-int(total) // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(n_buckets)).alias("_bucket")
    # One number for each bucket comes to the driver, so one for every 64 MB of records.
    counts = np.zeros(n_buckets, np.int64)
    for row in records.select(bucket).groupBy("_bucket").count().toLocalIterator():
        counts[row["_bucket"]] = row["count"]
    before, n_records = np.cumsum(counts) - counts, int(counts.sum())
    first = -(-np.arange(n_shards + 1) * n_records // n_shards)  # the position at which each shard starts

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_units(batches, ["_bucket"]):
            for a, b in zip(starts, starts[1:]):
                number = table["_bucket"][int(a)].as_py()
                order = np.random.default_rng((seed, number)).permutation(b - a)
                position = before[number] + np.arange(b - a)
                shard = np.searchsorted(first, position, "right") - 1
                rows = table.slice(a, b - a).drop_columns("_bucket").take(pa.array(order))
                rows = rows.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(position - first[shard]))
                yield from rows.to_batches()

    # Each bucket is a task of its own.
    scattered = records.select("*", bucket).repartitionById(n_buckets, F.col("_bucket").cast("int")).sortWithinPartitions(*key_columns)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
    return scattered.mapInArrow(shuffle, f"{columns}, shard int, slot long")


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own beneath ``path``, in the shuffled order within each file."""
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Work on groups of similar rows without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from corate.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node, as (id, component): the smallest ID reachable.

    ``edges`` has two integer columns, a link in each row; links with a null end
    or between a node and itself are ignored.  Each round hooks every node's neighbours
    to the smallest of them, first the larger neighbours, then the smaller ones.
    The number of rounds grows with the logarithm of the longest chain, and the
    number of links never grows.  A round's links are written to the shared
    checkpoint folder.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a != b).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("x")).first()
        if state == before or not state.n:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = _with_smallest(both, smallest).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _with_smallest(links, smallest).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = materialize(links.distinct(), "links")
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _with_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    # Joined on the negated node: both sides are then shuffled for this join alone,
    # and only in such joins can Spark split a node that has very many links.
    key = F.negative("u").alias("key")
    return links.withColumn("key", key).join(smallest.select(key, "m"), "key")


def block_units(rows: DataFrame, keys: list[str], id_column: str, block_rows: int) -> DataFrame:
    """Spread the comparison of all rows that share ``keys`` over tasks of bounded size.

    Groups of one row are left out.  A group of more than ``block_rows`` rows is
    cut into blocks by a hash of the ID, and each pair of blocks is a unit of
    work of its own: ``left`` and ``right`` number its blocks and ``block`` says
    which of them holds the row.  Every two rows of a group meet in exactly one
    unit, except two rows of the same block, which are compared in the unit
    where left equals right.
    """
    sizes = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where("n_rows > 1"), "group-sizes")
    return (
        rows.join(sizes, keys)
        .withColumn("n_blocks", F.ceil(F.col("n_rows") / block_rows))
        .withColumn("block", F.pmod(F.xxhash64(id_column), F.col("n_blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("n_rows", "n_blocks", "other")
    )


def gathered(rows: DataFrame, unit: list[str], id_column: str) -> DataFrame:
    """Rows so placed that each unit of work is whole within a partition, for :func:`whole_units`."""
    return rows.repartition(*unit).sortWithinPartitions(*unit, id_column)


def whole_units(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches of sorted rows, joined and cut so that no group of equal ``keys`` is split.

    Yields each table with the positions at which its groups start, and its
    length at the end.  Key columns are integers without nulls.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = _changes([batch.column(k).to_numpy() for k in keys])
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield _unit_table(held, keys)
            held = []
        if len(changes):
            yield _unit_table([*held, batch.slice(0, changes[-1])], keys)
            held, batch = [], batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield _unit_table(held, keys)


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """The positions from 1 on at which any of the columns changes."""
    return np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1


def _unit_table(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.concatenate([[0], _changes([table[k].to_numpy() for k in keys]), [table.num_rows]])


def linked_roots(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row reachable from each row."""
    roots = np.full(len(links), -1)
    for first in range(len(links)):
        if roots[first] < 0:
            roots[first], front = first, links[first]
            while (new := np.flatnonzero(front & (roots < 0))).size:
                roots[new] = first
                front = links[new].any(axis=0)
    return roots


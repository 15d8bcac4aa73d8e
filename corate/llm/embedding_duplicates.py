"""Near-duplicate embeddings by Euclidean p-stable hashing, confirmed by exact cosines.

A vector of length one is projected on random normal directions.  Each
projection, shifted at random and cut into cells of equal width, is one hash, and
a few of them name the vector's bucket in a table.  Close vectors share a bucket
in at least one of several tables.  Links found in buckets join the vectors into
families, and within a family every two vectors are compared, so each vector's links are
counted once and completely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from corate.llm.groups import block_units, connected_components, gathered, linked_roots, whole_units
from corate.llm.vectors import is_finite, matrix
from corate.llm.words import mix
from corate.session import materialize

#: Two vectors with a cosine of 0.95 share a bucket of one table with probability
#: 0.2 and of any table with 0.995; unrelated ones share a table's bucket with 0.0002.
TABLES = 24
HASHES = 12
CELL = 2.0
SEED = 20
#: Vectors of a bucket or family that are compared in one task at most, and twice that for two blocks.
BLOCK_ROWS = 2048


@lru_cache(4)
def _projections(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng((SEED, dimension))
    return random.normal(size=(dimension, TABLES * HASHES)), random.uniform(0, CELL, TABLES * HASHES)


def _unit_rows(column: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    rows = matrix(column)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        units = _unit_rows(batch.column("vector"))
        directions, shifts = _projections(units.shape[1])
        cells = np.floor((units @ directions + shifts) / CELL).astype(np.int64).view(np.uint64).reshape(-1, TABLES, HASHES)
        lengths = np.diff(batch.column("vector").offsets.to_numpy()).astype(np.uint64)
        keys = mix(np.arange(TABLES, dtype=np.uint64) + (lengths[:, None] << np.uint64(16)))
        for k in range(HASHES):
            keys = mix(keys + cells[:, :, k])
        ends = pa.array(np.arange(0, keys.size + 1, TABLES, dtype=np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "buckets"])


def _compared(batches: Iterator[pa.RecordBatch], unit: list[str], cosine: float) -> Iterator[tuple[pa.Table, int, int, np.ndarray]]:
    """For each unit of work: its table, first row, end and the symmetric matrix of its links."""
    for table, starts in whole_units(batches, unit):
        vectors = _unit_rows(table["vector"])
        blocks, lefts, rights = (table[c].to_numpy() for c in ("block", "left", "right"))
        for a, b in zip(starts, starts[1:]):
            links = vectors[a:b] @ vectors[a:b].T >= cosine
            if lefts[a] != rights[a]:
                links &= blocks[a:b, None] != blocks[a:b]
            else:
                np.fill_diagonal(links, False)
            yield table, a, b, links


def _first_links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links each vector of a bucket to the first one reachable in it."""
    found: list[np.ndarray] = []
    last, ids = None, np.empty(0, np.int64)
    for table, a, b, links in _compared(batches, ["bucket", "left", "right"], cosine):
        if table is not last:
            yield _pairs(found)
            found, last, ids = [], table, table["id"].to_numpy()
        if links.any():
            roots = linked_roots(links)
            linked = np.flatnonzero(roots != np.arange(b - a))
            found.append(np.stack([ids[a + linked], ids[a + roots[linked]]]))
    yield _pairs(found)


def _link_counts(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """How many vectors of its family each vector is linked to, copies included."""
    found: list[np.ndarray] = []
    last = None
    for table, a, b, links in _compared(batches, ["family", "left", "right"], cosine):
        if table is not last:
            yield _pairs(found)
            found, last, ids, copies = [], table, table["id"].to_numpy(), table["copies"].to_numpy()
        found.append(np.stack([ids[a:b], links @ copies[a:b]]))
    yield _pairs(found)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    both = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["id", "value"])


def linked_embeddings(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: its ID, ``n_links``, ``component_id`` and ``kept``.

    Vectors whose cosine, in double precision, is at least ``cosine`` are linked.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ID reachable over links, and the vector with that ID is kept.

    Vectors that are null, zero, or hold a null, NaN or infinite number are linked
    with nothing, and so are vectors of different lengths.  Equal vectors are
    compared as one.  IDs are integers that occur once; a row without an ID
    has no links, no component, and is kept.
    """
    good = F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = rows.where(good)
    # Vectors that can't be compared get no digest, and so no class.
    digest_a, digest_b = (F.when(good, F.xxhash64(F.lit(k), "vector")) for k in (0, 1))
    members = rows.select("id", digest_a.alias("digest_a"), digest_b.alias("digest_b"))
    classes = materialize(
        members.dropna().groupBy("digest_a", "digest_b").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
        "equal-vectors",
    )
    distinct = materialize(usable.join(classes.select(F.col("first_id").alias("id"), "copies"), "id"), "vectors")

    places = distinct.mapInArrow(_buckets, "id long, buckets array<long>").select("id", F.explode("buckets").alias("bucket"))
    in_buckets = distinct.join(block_units(materialize(places, "buckets"), ["bucket"], "id", BLOCK_ROWS), "id")
    links = gathered(in_buckets, ["bucket", "left", "right"], "id").mapInArrow(lambda b: _first_links(b, cosine), "id long, value long")
    families = materialize(connected_components(links).withColumnRenamed("component", "family"), "families")

    in_families = distinct.join(block_units(families, ["family"], "id", BLOCK_ROWS), "id")
    counts = (
        gathered(in_families, ["family", "left", "right"], "id")
        .mapInArrow(lambda b: _link_counts(b, cosine), "id long, value long")
        .groupBy("id").agg(F.sum("value").alias("n_others"))
    )
    found = classes.join(families.join(counts, "id", "left").withColumnRenamed("id", "first_id"), "first_id", "left")
    return (
        members.join(found, ["digest_a", "digest_b"], "left")
        .select(
            F.col("id").alias(id_column),
            (F.coalesce("n_others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("family", "first_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))
    )

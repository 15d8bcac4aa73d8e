"""Removal of lines that other documents hold too.

The hashes of all lines are range-partitioned and sorted by document and
position within each hash.  One pass over a partition then sees the first
document of every line before the others.  A very frequent line may fill
several partitions; only the lines of the document at the start of such a partition need a
look at which document holds the line first in all of them.  The result is a compressed bitmap per
document that marks the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StringType

from corate.session import materialize

#: The least number of code points that a line must have to be removed.
LEAST_LENGTH = 10

_HASH = ["hash_a", "hash_b"]
_LINE = ["id", "text_hash", "line"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A to Z lower-cased."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() is the faster way where a line has ASCII signs only.
    by_sign = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)).otherwise(by_sign)


def keep_bitmaps(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document that loses lines: ``id``, ``text_hash``, ``n_dropped`` and ``kept_lines``.

    A line of at least ``LEAST_LENGTH`` code points that several documents hold
    stays only in the one with the smallest ID, there as often as it occurs.  Lines are
    compared by :func:`line_key`.  ``kept_lines`` is a compressed bitmap, read
    by :func:`without_repeated_lines`.  Rows with the same ID count as one document,
    and rows without an ID as one that comes last.
    """
    holders = documents.select(*_identity(id_column, text_column), F.split(text_column, "\n", -1).alias("lines"))
    lines = holders.select("id", "text_hash", F.posexplode("lines").alias("line", "value")).withColumn("value", line_key(F.col("value")))
    hashed = lines.where(F.char_length("value") >= LEAST_LENGTH).select(
        F.xxhash64("value").alias("hash_a"), F.xxhash64(F.lit(1), "value").alias("hash_b"), *_LINE
    )
    hashed = materialize(hashed, "lines")  # range partitioning reads its input twice
    placed = hashed.repartitionByRange(*_HASH, "id", "text_hash").sortWithinPartitions(*_HASH, *_LINE)
    found = materialize(placed.mapInArrow(_later_lines, _schema), "repeated-lines")

    # The lines at the ends of partitions, two rows for each partition, with the first document that holds them.
    owners = found.where("state = 'end'").groupBy(*_HASH).agg(F.min("id").alias("owner"))
    opening = found.where("state = 'first'").join(owners, _HASH).where(F.col("id") != F.col("owner"))
    dropped = found.where("state = 'repeated'").select(*_LINE).unionByName(opening.select(*_LINE))
    return dropped.groupBy("id", "text_hash").agg(F.count("*").alias("n_dropped"), _bitmap(F.collect_list("line")).alias("kept_lines"))


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: bool = True) -> DataFrame:
    """The documents with repeated lines removed from their text, see :func:`keep_bitmaps`.

    A null text counts as one empty line and becomes an empty text.  With ``counts``,
    adds ``n_lines``, the number of lines before, and ``n_dropped``, and replaces
    columns of these names.
    """
    if counts:
        documents = documents.drop("n_lines", "n_dropped")
    identified = documents.select(F.struct("*").alias("document"), *_identity(id_column, text_column))
    joined = identified.join(keep_bitmaps(documents, id_column, text_column), ["id", "text_hash"], "left")
    text = F.coalesce(F.col("document").getField(text_column), F.lit(""))
    kept = F.when(F.col("kept_lines").isNull(), text).otherwise(_filtered(text, F.col("kept_lines")))
    columns = [kept.alias(c) if c == text_column else F.col("document").getField(c).alias(c) for c in documents.columns]
    if not counts:
        return joined.select(*columns)
    return joined.select(
        *columns,
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def _identity(id_column: str, text_column: str) -> tuple[Column, Column]:
    """What tells rows apart: the ID, and the text in case IDs repeat."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text_column).alias("text_hash")


_schema = "state string, hash_a long, hash_b long, id long, text_hash long, line int"


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that are not in the first document of their hash, as far as this partition shows.

    ``state`` is ``repeated`` for these, and ``first`` for those of the document at the start of the
    partition.  Two rows ``end`` have the partition's first and last hash with their first document in it.
    """
    start = run = None  # the first line of the partition; hash and document at the start of the current hash
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(c).to_numpy() for c in (*_HASH, "id"))
        begins = np.ones(len(a), bool)
        begins[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        starts = np.flatnonzero(begins)
        owners = ids[starts]
        if start is None:
            start = run = a[0], b[0], ids[0]
        if run[:2] == (a[0], b[0]):
            owners[0] = run[2]
        owner = np.repeat(owners, np.diff([*starts, len(a)]))
        run = a[-1], b[-1], owner[-1]
        opening = (a == start[0]) & (b == start[1]) & (ids == start[2])
        for state, rows in (("repeated", ids != owner), ("first", opening)):
            if rows.any():
                lines = batch.filter(pa.array(rows))
                yield _record({"state": [state] * lines.num_rows} | {c: lines.column(c) for c in (*_HASH, *_LINE)}, lines.num_rows)
    if run:
        yield _record({"state": ["end", "end"]} | dict(zip((*_HASH, "id"), zip(start, run))), 2)


def _record(columns: dict, n: int) -> pa.RecordBatch:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [(name, types[kind]) for name, kind in (f.split() for f in _schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), t) for c, t in fields], [c for c, _ in fields])


@F.arrow_udf(BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    """Compressed bits, 1 for a line to keep, up to the byte of the last dropped line; all lines after that stay."""
    bitmaps = []
    for lines in dropped:
        positions = lines.values.to_numpy()
        keep = np.ones(positions.max() // 8 * 8 + 8, bool)
        keep[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


@F.arrow_udf(StringType())
def _filtered(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept = []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
            kept.append("\n".join(line for line, k in zip(text.split("\n"), chain(keep, repeat(1))) if k))
        else:
            kept.append(text)
    return pa.array(kept, pa.string())

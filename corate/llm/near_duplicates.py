"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on whole shingle sets.

Every tree of the forest orders the documents by a signature of its own.  A
document's neighbours are those with which it shares the longest prefix of that
order.  All documents between two neighbours share the prefix too, so a region of
the order is a group with equal prefixes, and Spark finds it by grouping instead
of sorting a region in one task.  Where a short prefix is shared by more
documents than a task compares, the region is searched one level deeper.

Unlike documents meet in a region by chance, and more often as a corpus grows.
So the documents of a region are compared on one bit of each of their MinHash
values first, and only those that may be similar form families.  Within each family
every two documents are compared on their whole shingle sets, so no family
member is missed and no link is taken from a signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from corate.llm.groups import block_units, connected_components, gathered, linked_roots, whole_units
from corate.llm.memory import frees_memory
from corate.llm.words import hashed_words, mix
from corate.session import materialize

SHINGLE_WORDS = 5
LEAST_TREES = 24
#: Prefix lengths at which a region is searched: the second one where the first gives a region of more than ``BLOCK_ROWS``.
DEPTHS = (5, 7)
#: The probability with which two documents just similar enough may miss each other if all their regions are searched deeper.
#: It takes 24 trees at a similarity of 0.85 and 40 at 0.80; in other regions the probability is below 1e-6 at either.
MISSED = 1e-4
#: Documents of a region or family that are compared in one task at most, and twice that for two blocks.
BLOCK_ROWS = 2048
#: How many standard deviations a linked pair's bits may differ more than expected; one pair in three million exceeds it.
BIT_SLACK = 5

_UNIT = ["family", "left", "right"]
_REGION_UNIT = ["region", "left", "right"]


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The distinct word shingles of each text as sorted 64-bit hashes.

    Yields the first text of a step, the text after its last one, the hashes and
    where each text's hashes start, with their number at the end.  A text with
    fewer words than a shingle has one shingle of all its words.
    """
    factors = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last, words, bounds in hashed_words(texts):
        counts = np.diff(bounds)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        sums = np.zeros(len(words), np.uint64)
        document = np.repeat(np.arange(last - first), counts)
        left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words of the text from this one on
        for k, factor in enumerate(factors):
            sums += np.where(left > k, padded[k : k + len(words)] * factor, 0)
        whole = (left >= SHINGLE_WORDS) | (left == counts[document])
        document, sums = document[whole], mix(sums[whole])
        order = np.lexsort((sums, document))
        document, sums = document[order], sums[order]
        new = np.ones(len(sums), bool)
        new[1:] = (sums[1:] != sums[:-1]) | (document[1:] != document[:-1])
        document, sums = document[new], sums[new]
        yield first, last, sums, np.searchsorted(document, np.arange(last - first + 1))


def tree_count(percent: int) -> int:
    """The trees needed to miss no more than ``MISSED`` at this similarity; they grow fast as it falls."""
    shared = (percent / 100) ** DEPTHS[-1]
    return LEAST_TREES if percent >= 100 else max(LEAST_TREES, math.ceil(math.log(MISSED) / math.log1p(-shared)))


def most_different_bits(percent: int, n_bits: int) -> int:
    """How many of their bits two documents may differ in and still be compared.  Bits of unequal values differ half the time."""
    share = (1 - percent / 100) / 2
    return math.ceil(n_bits * share + BIT_SLACK * math.sqrt(n_bits * share * (1 - share)))


@frees_memory
def _sketches(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its shingle set, a digest of the set, its prefixes in every tree and a bit of each MinHash value."""
    depth = DEPTHS[-1]
    keys = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = keys[::2], keys[1::2] | np.uint32(1)
    bit_words = -(-trees * depth // 64)
    for batch in batches:
        for first, last, shingles, bounds in shingle_sets(batch.column("text")):
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            starts = bounds[filled]
            digests = np.zeros((2, last - first), np.uint64)
            prefixes = np.zeros((len(DEPTHS), len(filled), trees), np.uint64)
            bits = np.zeros((last - first, 64 * bit_words), bool)
            if len(filled):
                digests[0, filled] = np.add.reduceat(shingles, starts)
                digests[1, filled] = np.add.reduceat(mix(shingles), starts)
                low = shingles.astype(np.uint32)
                for tree in range(trees):
                    prefix = np.full(len(filled), tree + 1, np.uint64)
                    for level in range(depth):
                        k = tree * depth + level
                        least = np.minimum.reduceat((low ^ flips[k]) * factors[k], starts)
                        prefix = mix(prefix + least)
                        bits[filled, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
                        if level + 1 in DEPTHS:
                            prefixes[DEPTHS.index(level + 1), :, tree] = prefix
            ends = np.zeros(last - first + 1, np.int32)
            ends[1:] = np.cumsum(sizes > 0) * trees
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(p.ravel().view(np.int64))) for p in prefixes]
            packed = pa.array(np.packbits(bits, axis=1).ravel().view(np.int64))
            lists.append(pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * bit_words), packed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[first:last], pa.array(sizes.astype(np.int64)), *(pa.array(d.view(np.int64)) for d in digests), *lists],
                ["id", "n_shingles", "digest_a", "digest_b", "short", "long", "bits"],
            )


@frees_memory
def _likely_links(batches: Iterator[pa.RecordBatch], most_different: int) -> Iterator[pa.RecordBatch]:
    """Links each document to the first one of its region that may be similar, directly or through others."""
    for table, starts in whole_units(batches, _REGION_UNIT):
        ids, blocks, lefts, rights = (table[c].to_numpy() for c in ("id", "block", "left", "right"))
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        found = []
        for a, b in zip(starts, starts[1:]):
            own = bits[a:b]
            links = np.stack([np.bitwise_count(own ^ row).sum(axis=1) <= most_different for row in own])
            if lefts[a] != rights[a]:
                links &= blocks[a:b, None] != blocks[a:b]
            roots = linked_roots(links)
            linked = np.flatnonzero(roots != np.arange(b - a))
            found.append(np.stack([ids[a + linked], ids[a + roots[linked]]]))
        edges = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["id", "root"])


@frees_memory
def _exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links each document to the first one reachable within its unit of work."""
    for table, starts in whole_units(batches, _UNIT):
        parts, sizes = [], []
        for _, _, shingles, bounds in shingle_sets(table["text"].combine_chunks()):
            parts.append(shingles)
            sizes.append(np.diff(bounds))
        shingles, sizes = np.concatenate(parts), np.concatenate(sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids, blocks, lefts, rights = (table[c].to_numpy() for c in ("id", "block", "left", "right"))
        found = []
        for a, b in zip(starts, starts[1:]):
            own = np.unique(shingles[bounds[a] : bounds[b]], return_inverse=True)[1]
            own_bounds, n = bounds[a : b + 1] - bounds[a], sizes[a:b]
            marked, links = np.zeros(len(own) + 1, bool), np.zeros((b - a, b - a), bool)
            across = lefts[a] != rights[a]
            for i in np.flatnonzero(blocks[a:b] == lefts[a]):
                mine = own[own_bounds[i] : own_bounds[i + 1]]
                marked[mine] = True
                common = np.add.reduceat(marked[own], own_bounds[:-1], dtype=np.int64)
                marked[mine] = False
                links[i] = 100 * common >= percent * (n[i] + n - common)
                if across:
                    links[i] &= blocks[a:b] != lefts[a]
            roots = linked_roots(links | links.T)
            linked = np.flatnonzero(roots != np.arange(b - a))
            found.append(np.stack([ids[a + linked], ids[a + roots[linked]]]))
        edges = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["id", "root"])


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: its ID, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the shingles they share are at least ``percent``
    per cent of those that either has.  ``component_id`` is the smallest ID
    reachable over links, and the document with that ID is kept.

    Words ignore the case of A to Z and are separated by ASCII white space.  A
    null text or one without words is linked with nothing.  IDs are integers.
    Rows with the same ID count as one document; a row without an ID has no
    component and is kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, digest_a long, digest_b long, short array<long>, long array<long>, bits array<long>"
    trees = tree_count(percent)
    sketches = materialize(texts.mapInArrow(lambda batches: _sketches(batches, trees), schema), "sketches")
    digest = ["digest_a", "digest_b"]
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = materialize(filled.groupBy(*digest).agg(F.min("id").alias("first_id")), "text-classes")

    first_copies = filled.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    edges = _forest_neighbours(first_copies, most_different_bits(percent, trees * DEPTHS[-1]))
    families = materialize(connected_components(edges).withColumnRenamed("component", "family"), "families")
    units = block_units(families, ["family"], "id", BLOCK_ROWS)
    compared = gathered(texts.join(units, "id"), _UNIT, "id")
    links = compared.mapInArrow(lambda batches: _exact_links(batches, percent), "id long, root long")
    components = connected_components(links).withColumnRenamed("id", "first_id")

    component = F.coalesce("component", "first_id", "id")
    return (
        sketches.select("id", "n_shingles", *digest)
        .join(classes, digest, "left")
        .join(components, "first_id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _forest_neighbours(sketches: DataFrame, most_different: int) -> DataFrame:
    """Links between documents that share a region in any tree and may be similar."""
    places = sketches.select("id", F.inline(F.arrays_zip("short", "long")))
    sizes = places.groupBy("short").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    region = F.when(F.col("n_rows") > BLOCK_ROWS, F.col("long")).otherwise(F.col("short"))
    members = materialize(places.join(sizes, "short").select("id", region.alias("region")), "regions")
    units = block_units(members, ["region"], "id", BLOCK_ROWS).join(sketches.select("id", "bits"), "id")
    return gathered(units, _REGION_UNIT, "id").mapInArrow(lambda batches: _likely_links(batches, most_different), "id long, root long")

"""Ranked lexical search with a frequent-pattern tree of documents.

Each document is reduced to the terms that the queries ask for.  With the most
frequent term first, documents that share terms share a path of the tree.  A
subtree knows, for every term, the most often a document in it holds the term, and
the least length penalty of its documents.  Together they bound the score of all its documents.
A query goes depth-first into the best subtrees and leaves out those whose bound is
below its k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from corate.llm.words import plain_words
from corate.session import materialize

#: Terms of the queries that are searched together at most, unless a single query has more.
BLOCK_TERMS = 1 << 14
#: Documents of a tree, and of a leaf.
TREE_ROWS = 1 << 14
LEAF_ROWS = 32
_NO_ID = (1 << 63) - 1


@dataclass
class Query:
    """A query's ID, and its terms with the weight of each times its occurrences."""

    id: int | None
    terms: np.ndarray
    weights: np.ndarray


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query: item_id, rank (from 1), doc_id and score.

    ``documents`` has the columns ``doc_id`` (integer) and ``text``, ``queries``
    ``item_id`` (integer) and ``text``; other columns are ignored.  Terms are separated by
    ASCII signs and white space and ignore the case of A to Z.  A score adds up
    weight * saturated frequency over the query's terms, repeats included, in whole
    numbers (see :func:`term_weights` and :func:`saturated`).  Equal scores rank by
    the smaller doc_id, missing ones last.

    A null text has no terms: such a query finds nothing, and such a document is never found.
    Each row is a query or document of its own, also if its ID repeats.
    """
    found = [_search_block(documents, block, k) for block in _blocks(queries)]
    empty = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """The queries with their terms, in blocks of up to ``BLOCK_TERMS`` distinct terms."""
    block, terms = [], set()
    for row in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        counts = Counter(plain_words(row.text))
        if block and len(terms | counts.keys()) > BLOCK_TERMS:
            yield block
            block, terms = [], set()
        block.append((row.item_id, counts))
        terms |= counts.keys()
    if terms:
        yield block


def _search_block(documents: DataFrame, block: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, n_terms long, terms array<int>, times array<int>"
    vectors = materialize(texts.mapInArrow(lambda b: _term_vectors(b, numbers), schema), "term-vectors")
    sizes = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.sum("n_terms").alias("terms")).first()
    held_by = np.zeros(len(numbers), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the block at most
        held_by[row.term] = row["count"]

    place = np.empty(len(numbers), np.int32)  # of each term in the order from the most frequent one down
    place[np.argsort(-held_by, kind="stable")] = np.arange(len(numbers))
    weights = term_weights(held_by, sizes.n)
    asked = []
    for item, counts in block:
        terms = np.array([numbers[t] for t in counts], np.int64)
        asked.append(Query(item, place[terms], weights[terms] * np.array(list(counts.values()), np.int64)))

    ordered = vectors.where(F.size("terms") > 0).mapInArrow(lambda b: _paths(b, place, sizes.n, sizes.terms), "id long, penalty long, path array<int>, times array<int>")
    ordered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "term-paths")
    keys = ["path", "id", "row"]  # equal paths may fill several partitions
    trees = ordered.repartitionByRange(max(1, -(-ordered.count() // TREE_ROWS)), *keys).sortWithinPartitions(*keys)
    found = trees.mapInArrow(lambda b: _searched(b, asked, k), "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def term_weights(held_by: np.ndarray, n_documents: int) -> np.ndarray:
    """The weight of terms that so many of all documents hold: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)


def saturated(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term counts that a document holds so many times: up to a million, and less in long documents."""
    return 1_000_000_000 * times // (1000 * times + 8 * penalty)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows]).astype(np.int32)))


def _term_vectors(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: how many terms it has, and which of the numbered ones how often."""
    for batch in batches:
        sizes, terms, times = [], [], []
        for text in batch.column("text"):
            words = plain_words(text.as_py())
            counts = Counter(map(numbers.get, words))
            counts.pop(None, None)
            sizes.append(len(words))
            terms.append(np.fromiter(counts, np.int32, len(counts)))
            times.append(np.fromiter(counts.values(), np.int32, len(counts)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), _lists(terms), _lists(times)], ["id", "n_terms", "terms", "times"])


def _paths(batches: Iterator[pa.RecordBatch], place: np.ndarray, n_documents: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """Documents with their terms from the most frequent one down, and their length penalty: 100 at mean length."""
    for batch in batches:
        penalty = 25 + 75 * batch.column("n_terms").to_numpy() * n_documents // n_terms
        terms, times = batch.column("terms"), batch.column("times")
        sizes = np.diff(terms.offsets.to_numpy())
        path = place[terms.flatten().to_numpy()]
        order = np.lexsort((path, np.repeat(np.arange(len(sizes)), sizes)))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in (path, times.flatten().to_numpy())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(penalty), *lists], ["id", "penalty", "path", "times"])


class DocumentTree:
    """Documents with sorted paths of terms, as a tree whose leaves hold a few documents each."""

    def __init__(self, documents: pa.Table, n_terms: int):
        self.ids = documents["id"].fill_null(_NO_ID).to_numpy()
        self.penalty = documents["penalty"].to_numpy()
        paths, times = (documents[c].combine_chunks() for c in ("path", "times"))
        self.terms, self.times = paths.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.diff(paths.offsets.to_numpy()))])
        self.n_terms = n_terms
        self.spans: list[tuple[int, int]] = []  # of each node: its first document and the one after its last
        self.children: list[np.ndarray] = []
        self.most: list[np.ndarray] = []
        self.root = self._node(0, len(self.ids), 0)
        self.most = np.stack(self.most)
        self.least_penalty = np.array([self.penalty[a:b].min() for a, b in self.spans])

    def _node(self, first: int, end: int, depth: int) -> int:
        """Add the subtree of documents that share the first ``depth`` terms of their paths."""
        if end - first <= LEAF_ROWS:
            most = np.zeros(self.n_terms, np.int32)
            a, b = self.starts[first], self.starts[end]
            np.maximum.at(most, self.terms[a:b], self.times[a:b].astype(np.int32))
            return self._add(first, end, [], most)
        cuts = np.empty(0, np.int64)
        longest = np.diff(self.starts[first : end + 1]).max()
        while not len(cuts) and depth < longest:
            at = self.starts[first:end] + depth
            term = np.where(at < self.starts[first + 1 : end + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            cuts = np.flatnonzero(np.diff(term)) + 1
            depth += 1
        if not len(cuts):  # all paths are equal
            cuts, depth = np.arange(LEAF_ROWS, end - first, LEAF_ROWS), 0
        # Neighbouring branches that are small together form one leaf.
        bounds = [0]
        for cut, following in zip(cuts, [*cuts[1:], end - first]):
            if following - bounds[-1] > LEAF_ROWS:
                bounds.append(int(cut))
        children = [self._node(first + a, first + b, depth) for a, b in zip(bounds, [*bounds[1:], end - first])]
        return self._add(first, end, children, np.maximum.reduce([self.most[c] for c in children]))

    def _add(self, first: int, end: int, children: list[int], most: np.ndarray) -> int:
        self.spans.append((first, end))
        self.children.append(np.array(children, np.int64))
        self.most.append(most)
        return len(self.spans) - 1

    def search(self, query: Query, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores and IDs of these documents and of those in ``best``."""
        weight = np.zeros(self.n_terms, np.int64)
        weight[query.terms] = query.weights
        least = best[0][k - 1] if len(best[0]) == k else 1
        nodes = [(self._bounds(query, np.array([self.root]))[0], self.root)]
        while nodes:
            bound, node = nodes.pop()
            if bound < least:
                continue
            if len(children := self.children[node]):
                bounds = self._bounds(query, children)
                order = np.argsort(bounds)  # the best one is visited next
                nodes += zip(bounds[order], children[order])
                continue
            first, end = self.spans[node]
            a, b = self.starts[first], self.starts[end]
            penalty = np.repeat(self.penalty[first:end], np.diff(self.starts[first : end + 1]))
            scores = np.add.reduceat(weight[self.terms[a:b]] * saturated(self.times[a:b], penalty), self.starts[first:end] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[first:end][good]])
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
                least = best[0][k - 1] if len(order) == k else 1
        return best

    def _bounds(self, query: Query, nodes: np.ndarray) -> np.ndarray:
        most = self.most[nodes[:, None], query.terms].astype(np.int64)
        return (query.weights * saturated(most, self.least_penalty[nodes, None])).sum(axis=1)


def _searched(batches: Iterator[pa.RecordBatch], queries: list[Query], k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query.  The best ones of one tree are the mark for the next."""
    n_terms = 1 + max(int(q.terms.max(initial=0)) for q in queries)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    for documents in _chunks(batches):
        tree = DocumentTree(documents, n_terms)
        best = [tree.search(query, found, k) for query, found in zip(queries, best)]
    for number, (query, (scores, ids)) in enumerate(zip(queries, best)):
        same = [pa.array([value] * len(ids), kind) for value, kind in ((number, pa.int32()), (query.id, pa.int64()))]
        yield pa.RecordBatch.from_arrays([*same, pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.num_rows for b in held) + batch.num_rows > TREE_ROWS:
            yield pa.Table.from_batches(held)
            held = []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)

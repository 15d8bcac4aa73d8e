"""Exact search for the largest inner products with an M-tree.

The upper nodes of the tree are routing vectors, each with the radius that covers
the vectors nearest to it.  Below them, vectors lie in pages, which have a routing
vector, a covering radius and the distance to their parent; a page stores the
distance of every member to its routing vector.  By the triangle inequality each
of these bounds the product of a query with what lies below: q.x <= q.c + |q| * radius.

A query first searches beneath the routing vector that promises most.  Its k-th best
product there goes with it: it visits only those other nodes, pages and members
whose bound reaches that product.  Queries with the same first node share a block,
and each block meets each node it needs in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from corate.llm.groups import whole_units
from corate.llm.vectors import is_finite, matrix
from corate.session import materialize

#: Routing vectors of the trees, taken from the rows whose ID has the smallest hashes.
ROUTERS = 64
TREE_ROWS = 8192
PAGE_ROWS = 256
QUERY_ROWS = 1024


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have the columns ``id`` (integer) and ``vector`` (array of
    numbers).  Returns query_id, rank (from 1), id and product.  A row with the
    query's own ID is no result; equal products rank by the smaller ID.  Rows with a
    null ID, and vectors that are null or hold a null, NaN or infinite number, take
    no part.  A shorter vector counts as filled up with zeros.  Products of whole
    numbers are exact below 2^53.
    """
    usable = F.col("id").isNotNull() & is_finite("vector")
    doubles = F.col("vector").cast("array<double>").alias("vector")
    rows = materialize(vectors.where(usable).select("id", doubles), "vectors")
    asked = materialize(queries.where(usable).select("id", doubles), "queries")

    routers = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(ROUTERS).select("vector").toArrow()["vector"])
    schema = "id long, vector array<double>, router long, distance double"
    placed = materialize(rows.mapInArrow(lambda b: _nearest(b, routers), schema), "routed")
    # A node of many vectors is dealt to several trees.  There are at most ROUTERS nodes.
    nodes = placed.groupBy("router").agg(F.ceil(F.count("*") / TREE_ROWS).alias("n_trees"), F.max("distance").alias("radius"))
    nodes = materialize(nodes, "nodes")
    radii = np.full(len(routers), -1.0)  # stays so where a routing vector repeats another one and has no vectors
    for node in nodes.collect():
        radii[node.router] = node.radius
    n_trees = F.broadcast(nodes.select("router", "n_trees"))
    part = F.pmod(F.xxhash64("id"), "n_trees")
    members = placed.join(n_trees, "router").select("id", "vector", (F.col("router") + ROUTERS * part).alias("tree"))

    schema = "id long, vector array<double>, least double, router long"
    promising = materialize(asked.mapInArrow(lambda b: _promising(b, routers, radii), schema), "first-nodes")
    # Nodes with few queries share a block; the queries of others are dealt to several.
    before = F.coalesce(F.sum("n").over(Window.orderBy("router").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = promising.groupBy("router").agg(F.count("*").alias("n")).select(
        "router", F.ceil(F.col("n") / QUERY_ROWS).alias("n_blocks"), F.floor(before / QUERY_ROWS).alias("first_block")
    )
    number = F.pmod(F.xxhash64("id"), "n_blocks")
    blocks = promising.join(F.broadcast(shares), "router").join(n_trees, "router").select(
        "id", "vector", "least", (F.col("first_block") + number).alias("query_block"),
        (F.col("router") + ROUTERS * F.pmod(number, F.col("n_trees"))).alias("tree"),
    )
    first = materialize(_best_in_trees(members, blocks, k), "first-results")

    known = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("product").alias("worst")).where(F.col("n") >= k)
    informed = blocks.withColumnRenamed("tree", "first_tree").drop("least").join(known.withColumnRenamed("query_id", "id"), "id", "left")
    informed = informed.select("id", "vector", F.coalesce("worst", F.lit(float("-inf"))).alias("least"), "query_block", "first_tree")
    schema = "id long, vector array<double>, least double, query_block long, first_tree long, routers array<long>"
    further = materialize(informed.mapInArrow(lambda b: _reachable(b, routers, radii), schema), "further-nodes")
    further = further.withColumn("router", F.explode("routers")).join(n_trees, "router")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_trees") - 1))
    further = further.withColumn("part", part).withColumn("tree", F.col("router") + ROUTERS * F.col("part"))
    further = further.where(F.col("tree") != F.col("first_tree")).select("id", "vector", "least", "query_block", "tree")

    best = first.unionByName(_best_in_trees(members, further, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("product"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "product")


def _best_in_trees(members: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best results of each search in its tree, if they reach its least product."""
    unit = ["tree", "query_block"]
    # Vectors go only to the blocks of queries that ask for their tree.
    wanted = members.join(searches.select(*unit).distinct(), "tree").withColumn("least", F.lit(None).cast("double"))
    work = wanted.withColumn("is_query", F.lit(False)).unionByName(searches.withColumn("is_query", F.lit(True)))
    return (
        work.repartition(*unit).sortWithinPartitions(*unit, "is_query", "id")
        .mapInArrow(lambda b: _searched(b, k), "query_id long, id long, product double")
    )


def _nearest(batches: Iterator[pa.RecordBatch], routers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the nearest routing vector and the distance to it."""
    for batch in batches:
        if batch.num_rows:
            distances = _distances(*_same_width(matrix(batch.column("vector")), routers))
            columns = [*batch.columns, pa.array(distances.argmin(axis=1)), pa.array(distances.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "router", "distance"])


def _node_bounds(vectors: pa.Array, routers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """No product of a query with a vector beneath a node is larger than this."""
    queries, centers = _same_width(matrix(vectors), routers)
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    # Distances come from differences of squares, so their error is up to the root of the rounding error.
    slack = 1e-6 * (1 + np.linalg.norm(centers, axis=1).max(initial=0) + radii.max(initial=0))
    return queries @ centers.T + lengths * (radii + slack) + slack


def _promising(batches: Iterator[pa.RecordBatch], routers: np.ndarray, radii: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the node to search first: the one whose routing vector has the largest product."""
    for batch in batches:
        if batch.num_rows and len(routers):
            queries, centers = _same_width(matrix(batch.column("vector")), routers)
            first = np.where(radii >= 0, queries @ centers.T, -np.inf).argmax(axis=1)
            columns = [*batch.columns, pa.array(np.full(len(first), -np.inf)), pa.array(first)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "least", "router"])


def _reachable(batches: Iterator[pa.RecordBatch], routers: np.ndarray, radii: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds the nodes that may hold a product as large as the query's k-th best one so far."""
    for batch in batches:
        if batch.num_rows:
            bounds = _node_bounds(batch.column("vector"), routers, radii)
            open_nodes = (bounds >= batch.column("least").to_numpy()[:, None]) & (radii >= 0)
            ends = np.concatenate([[0], np.cumsum(open_nodes.sum(axis=1))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(open_nodes)[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "routers"])


def _same_width(*parts: np.ndarray) -> list[np.ndarray]:
    width = max(p.shape[1] for p in parts)
    return [np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1) - 2 * rows @ centers.T
    return np.sqrt(np.maximum(squares, 0))


class MetricTree:
    """Pages of vectors around routing vectors, with covering radii and distances to the root."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.root = vectors.mean(axis=0)
        nearest = _distances(vectors, vectors[::PAGE_ROWS]).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        cuts = np.flatnonzero(np.diff(nearest[order])) + 1
        groups = [part[i : i + PAGE_ROWS] for part in np.split(order, cuts) for i in range(0, len(part), PAGE_ROWS)]
        self.routers = np.stack([vectors[g].mean(axis=0) for g in groups])
        self.pages = []  # IDs, vectors and their distances to the routing vector, farthest first
        for group, router in zip(groups, self.routers):
            distances = np.linalg.norm(vectors[group] - router, axis=1)
            farthest = np.argsort(-distances)
            self.pages.append((ids[group[farthest]], vectors[group[farthest]], distances[farthest]))
        self.radii = np.array([distances[0] for _, _, distances in self.pages])
        self.parent_distances = np.linalg.norm(self.routers - self.root, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best results of each query: the query's position, the vector's ID and the product.

        Products below the query's ``least`` are no results.
        """
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        slack = 1e-9 * lengths * (np.linalg.norm(self.root) + (self.parent_distances + self.radii).max()) + 1e-9
        # From the stored distances alone; a page's own routing vector is only tried where this bound may matter.
        bounds = queries @ self.root[:, None] + lengths * (self.parent_distances + self.radii) + slack
        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        first = bounds.argmax(axis=1)
        asking = np.flatnonzero(bounds.max(axis=1) >= least)
        found, least = self._visit(first[asking], asking, query_ids, queries, found, least, k)
        open_pages = bounds >= least[:, None]
        open_pages[np.arange(len(queries)), first] = False
        for page in np.flatnonzero(open_pages.any(axis=0)):
            asking = np.flatnonzero(open_pages[:, page])
            own = queries[asking] @ self.routers[page] + (lengths[asking, 0] * self.radii[page]) + slack[asking, 0]
            bounds[asking, page] = np.minimum(bounds[asking, page], own)
        bounds[~open_pages] = -np.inf
        order = np.argsort(-bounds, axis=1)
        for turn in range(order.shape[1]):
            page = order[:, turn]
            asking = np.flatnonzero((bounds[np.arange(len(queries)), page] >= least) & open_pages[np.arange(len(queries)), page])
            if not len(asking):
                break
            found, least = self._visit(page[asking], asking, query_ids, queries, found, least, k)
        return found

    def _visit(self, pages, asking, query_ids, queries, found, least, k):
        """Compare each asking query with the members of its page and keep its k best results."""
        parts = [found]
        for page in np.unique(pages):
            ids, vectors, distances = self.pages[page]
            mine = asking[pages == page]
            # Members nearer to the routing vector than this can't reach the least product of any query.
            lengths = np.maximum(np.linalg.norm(queries[mine], axis=1), 1e-300)
            needed = ((least[mine] - queries[mine] @ self.routers[page]) / lengths).min()
            n = np.searchsorted(-distances, -(needed - 1e-9 * (1 + abs(needed) + np.linalg.norm(self.routers[page]))), side="right")
            ids, products = ids[:n], queries[mine] @ vectors[:n].T
            q, x = np.nonzero((products >= least[mine, None]) & (query_ids[mine, None] != ids))
            parts.append((mine[q], ids[x], products[q, x]))
        query, ids, products = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((ids, -products, query))
        query, ids, products = query[order], ids[order], products[order]
        starts = np.searchsorted(query, np.arange(len(queries)))
        place = np.arange(len(query)) - starts[query]
        least = least.copy()
        least[query[place == k - 1]] = products[place == k - 1]  # all results found reach the former least product
        best = place < k
        return (query[best], ids[best], products[best]), least


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_units(batches, ["tree", "query_block"]):
        ids, vectors, least = table["id"].to_numpy(), matrix(table["vector"]), table["least"].to_numpy()
        asks = table["is_query"].to_numpy()
        for a, b in zip(starts, starts[1:]):
            middle = a + int((~asks[a:b]).sum())
            if a < middle < b:
                tree = MetricTree(ids[a:middle], vectors[a:middle])
                query, found, products = tree.search(ids[middle:b], vectors[middle:b], k, least[middle:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[middle:b][query]), pa.array(found), pa.array(products)], ["query_id", "id", "product"]
                )

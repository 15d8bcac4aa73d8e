"""Connected components of links between string IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The group of every linked ID, as ``id`` and ``group_id``: the smallest ID reachable over any chain of links.

    ``links`` has two string columns.  Each round ties all neighbours of an ID to the smallest of
    them, once among the larger and once among the smaller ones.  That shortens the longest
    chain by a constant factor and never adds links, so a few rounds are enough
    for chains of any length.  Each round is written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    edges, seen = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen:
            break
        seen = state
        edges = materialize(_tied(_tied(edges, larger=True), larger=False), "links")
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("group_id"))
    return members.unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("group_id")).distinct())


def _tied(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger neighbours of each ID, or the ID and its smaller ones, to the smallest of all."""
    near = edges.select(F.col("high").alias("id"), F.col("low").alias("near"))
    if larger:
        near = near.unionByName(edges.select(F.col("low").alias("id"), F.col("high").alias("near")))
    smallest = near.groupBy("id").agg(F.least("id", F.min("near")).alias("smallest"))
    tied = near.join(smallest, "id")
    if larger:
        tied = tied.where(F.col("near") > F.col("id")).select(F.col("near").alias("high"), F.col("smallest").alias("low"))
    else:
        own = smallest.select(F.col("id").alias("high"), F.col("smallest").alias("low"))
        tied = tied.select(F.col("near").alias("high"), F.col("smallest").alias("low")).unionByName(own)
    return tied.where("high != low").distinct()

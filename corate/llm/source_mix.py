"""Mixing sources to target weights by Pareto order sampling.

A source that should give more words than it has is taken whole as often as it
fits; these copies are certain.  The rest is a sample of its documents.  Each
document gets a random number u and is ranked by u's odds divided by its odds of
inclusion.  In this order every document is taken that still fits into the words
wanted of the source; one that is too long is left out, and shorter ones after it
fill the gap.  A document with higher inclusion odds comes earlier, while the
sample's size stays fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from corate.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Cells of a ranking whose words are added up before single documents are looked at.
CELLS = 4096


def word_count(text: str) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(*columns: str, seed: int = 3) -> Column:
    """The seeded hash that a document's random number comes from."""
    return F.xxhash64(F.lit(seed), *columns)


def length_preference(size: str) -> Column:
    """Inclusion odds that grow with the square root of a document's words: long texts show more connected language."""
    return F.sqrt(F.col(size) + 1)


def source_targets(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Per source: its size in words and the words that the mix should take from it.

    The sources, in code point order with null last, get the weights in turn and
    share the words of all sources.  No target exceeds ``most_copies`` times the
    source's size; the excess is shared by the others by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows have one row per source.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    most = (most_copies * F.col("source_size")).alias("most")
    # A source reaches its most at the level most / weight.  In the order of these levels, what the
    # earlier ones leave over is shared by the rest; the highest such share is the common level.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = sizes.withColumn("weight", weight).select("*", most).withColumn("level", left / F.sum("weight").over(from_here))
    share = F.col("weight") * F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(F.col("most").cast("double"), share).alias("target"))


def mixed_sources(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Adds ``source_size``, ``target``, ``copies`` and ``taken`` to the rows.

    ``rows`` has the columns ``source`` (null is a source of its own), ``size``
    (words, at least 0), ``key`` (see :func:`document_key`) and may have
    ``preference``, a positive factor of the inclusion odds.  Other columns are
    kept, but for those with the names of added ones.  ``copies`` says how often the mix takes a document and ``taken`` how many
    words that makes.  What a source gives misses its target by less than the size of
    any document that the sample leaves out.  Documents without words are never
    taken, and reruns agree but for the choice among rows with equal keys.
    """
    rows = rows.drop("source_size", "target", "copies", "taken")
    preference = F.col("preference") if "preference" in rows.columns else F.lit(1.0)
    u = (F.shiftrightunsigned("key", 11) + 0.5) / float(1 << 53)
    odds = u / (1 - u) / preference  # the source's own odds are the same for all its documents and don't change their order
    place = F.struct((odds / (1 + odds)).alias("rank"), F.monotonically_increasing_id().alias("row"))
    placed = materialize(rows.withColumn("place", place), "places")

    targets = source_targets(placed, weights, most_copies)
    whole = F.floor(F.try_divide("target", "source_size"))
    plan = materialize(
        targets.where("source_size > 0").withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "targets",
    )
    final = materialize(_by_source(plan, _sample_steps(placed.where("size > 0").select("source", "size", "place"), plan)), "mix")
    chosen = F.coalesce(F.exists("steps", lambda s: _is_taken(F.col("size"), F.col("place"), s)), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + chosen.cast("long")).otherwise(0)
    return (
        _by_source(placed, final)
        .withColumn("copies", copies.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumns({"source_size": F.coalesce("source_size", F.lit(0)), "target": F.coalesce("target", F.lit(0.0))})
        .select(*rows.columns, "source_size", "target", "copies", "taken")
    )


def _sample_steps(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source the ``steps`` in which its ranking is gone through, for :func:`_is_taken`.

    A step has a ``limit`` of half the gap at most.  Documents up to this size all
    fit until the gap is below the limit; a longer one may fit once.  The step ends with the
    document after which either has happened, so each step at least halves
    the gap, or brings it below the longest document.
    """
    longest = placed.groupBy("source").agg(F.max("size").alias("longest"))
    start = F.struct(F.lit(-1.0).alias("rank"), F.lit(0).cast("long").alias("row"))
    state = materialize(_by_source(plan.where("rest > 0").select("source", F.col("rest").alias("gap"), start.alias("after")), longest), "gaps")
    cell = F.floor(F.col("place.rank") * CELLS)
    by_cell, of_source = Window.partitionBy("source").orderBy("cell"), Window.partitionBy("source")
    in_cell = Window.partitionBy("source", "cell").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    short = F.col("size") <= F.col("limit")
    words = F.when(short, F.col("size")).otherwise(0)
    steps = None
    while True:
        state = state.withColumn("limit", F.least(F.col("gap") / 2, "longest"))
        fitting = _by_source(placed, state).where((F.col("place") > F.col("after")) & (F.col("size") <= F.col("gap"))).withColumn("cell", cell)

        # The cells in which the step may end, up to the first in which it surely does.
        cells = fitting.groupBy("source", "gap", "limit", "cell").agg(F.sum(words).alias("words"), F.min(F.when(~short, F.col("size"))).alias("long"))
        cells = cells.withColumn("left", F.col("gap") - F.sum("words").over(by_cell))
        ends = lambda left: F.coalesce((F.col("left") < F.col("limit")) | (F.col("long") <= left), F.lit(False))
        cells = cells.withColumn("last", F.min(F.when(ends(F.col("left")), F.col("cell"))).over(of_source))
        possible = ends(F.col("left") + F.col("words")) & F.coalesce(F.col("cell") <= F.col("last"), F.lit(True))
        edges = materialize(cells.where(possible).select("source", F.col("cell").alias("edge"), (F.col("left") + F.col("words")).alias("before")), "edges")

        inside = _by_source(fitting, edges, F.col("cell") == F.col("edge")).where("edge is not null")
        left = inside.withColumn("left", F.col("before") - F.sum(words).over(in_cell))
        last = left.where(F.when(short, F.col("left") < F.col("limit")).otherwise(F.col("size") <= F.col("left")))
        end = F.min(F.struct("place", (F.col("left") - F.col("size") + words).alias("left")))
        step = materialize(_by_source(state, last.groupBy("source").agg(end.alias("end"))), "steps")
        steps = step if steps is None else steps.unionByName(step)
        state = step.where("end.left >= 1").select("source", F.col("end.left").alias("gap"), F.col("end.place").alias("after"), "longest")
        if state.isEmpty():
            return steps.groupBy("source").agg(F.collect_list(F.struct("after", "limit", F.col("end.place").alias("until"))).alias("steps"))


def _is_taken(size: Column, place: Column, step: Column) -> Column:
    """Whether a step takes a document: its last one, and before that all up to its limit."""
    before = (place > step["after"]) & F.coalesce(place < step["until"], F.lit(True))
    return (before & (size <= step["limit"])) | F.coalesce(place == step["until"], F.lit(False))


def _by_source(rows: DataFrame, sources: DataFrame, also: Column | None = None) -> DataFrame:
    """Rows with what is known of their source, if anything; null matches null."""
    other = sources.withColumnRenamed("source", "same_source")
    same = rows["source"].eqNullSafe(other["same_source"])
    return rows.join(other, same if also is None else same & also, "left").drop("same_source")

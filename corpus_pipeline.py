"""Prepares a table of documents as training data, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame.  All but
the last return documents with their columns; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from corate.llm.line_duplicates import without_repeated_lines
from corate.llm.near_duplicates import near_duplicate_groups
from corate.llm.queries import quality_scorer, table, token_digests, vocabulary
from corate.llm.source_mix import document_key, length_preference, mixed_sources, word_count
from corate.session import materialize


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_scorer(documents, table(spark, tables_dir, "labels"))
    return documents.where(score(F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return without_repeated_lines(documents, counts=False).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ID."""
    # IDs may be missing or repeat, so rows get numbers of their own.
    numbered = materialize(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicate_groups(numbered, "row", "document.text").select("row", "component_id")
    members = materialize(groups.join(numbered.select("row", "document.doc_id"), "row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row")
    copies = members.join(members.groupBy("component_id").agg(first.alias("row")), "row", "left_anti").select("row")
    return numbered.join(materialize(copies, "copies"), "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; long ones are likelier."""
    sized = documents.select(F.struct("*").alias("document"), "source", word_count("text").alias("size"), document_key("doc_id", "text").alias("key"))
    taken = mixed_sources(sized.withColumn("preference", length_preference("size"))).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the token IDs of each document."""
    return token_digests(documents, vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables_dir)

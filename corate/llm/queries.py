"""Queries over a folder of tables that apply this package's operators to whole tables.

Each takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from corate.llm import bpe, quality, token_transducer
from corate.llm.credentials import KINDS, credential_spans
from corate.llm.embedding_duplicates import linked_embeddings
from corate.llm.importance_sample import importance_sample
from corate.llm.lexical_search import top_documents
from corate.llm.line_duplicates import without_repeated_lines
from corate.llm.near_duplicates import near_duplicate_groups
from corate.llm.shuffled_shards import shuffled_shards
from corate.llm.source_mix import document_key, length_preference, mixed_sources, word_count
from corate.llm.url_rules import first_matching_rule, host_and_path, site_patterns
from corate.llm.vector_search import top_products
from corate.llm.vectors import is_finite

#: Site rules as host and path, each with its verdict; the longest that fits a URL wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Pages without text worth reading, blocked where no site rule fits.
BLOCKED_PAGES = ["**/login**", "**/signup**", "**/cart**", "**/wp-admin/**", "**/search", "**/search/**", "ads.*/**", "*.ads.*/**"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The definition of the byte-level vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def token_ranks(folder: str | None = None) -> bytes:
    """The ranks of a vocabulary for many languages in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def with_tokens(documents: DataFrame, definition: str | bytes, round_trip=bpe.round_trip) -> DataFrame:
    """Documents with the token IDs of their text (null: empty) and the text decoded from them."""
    tokens = round_trip(definition)(F.coalesce("text", F.lit("")))
    return documents.withColumn("tokens", tokens).select(*documents.columns, "tokens.*")


def token_digests(documents: DataFrame, definition: str | bytes, round_trip=bpe.round_trip) -> DataFrame:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_tokens(documents.select("doc_id", "text"), definition, round_trip).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token IDs and of the text decoded from them."""
    return token_digests(table(spark, tables_dir, "documents"), vocabulary())


def multilingual_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same digests with a vocabulary for many languages, given by ranks."""
    return token_digests(table(spark, tables_dir, "documents"), token_ranks(), token_transducer.round_trip)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the strong kinds, a digest of their spans, and all spans as text."""
    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = [k.name for k in KINDS if k.strong]
    counts = [F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in strong]
    found = credential_spans(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *counts, sha256(text(of_kinds(strong))).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources have weights 1, 2 and 3 in turn and long texts are likelier."""
    documents = table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", word_count("text").alias("size"), document_key("doc_id", "text").alias("key"))
    return mixed_sources(sized.withColumn("preference", length_preference("size"))).select("doc_id", "size", "source_size", "target", "taken")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be crawled, by site rules and else by patterns of pages without text."""
    rules = sorted(SITE_RULES, key=len, reverse=True)
    patterns = [p for rule in rules for p in site_patterns(rule)]
    host, path = host_and_path("url")
    pages = table(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    found = pages.withColumn("match", first_matching_rule(patterns + BLOCKED_PAGES)(F.concat("host", "path")))
    number = F.floor(F.col("match") / 2).cast("int") + 1  # two patterns for each rule
    of_rule = lambda values: F.when(F.col("match") < len(patterns), F.element_at(F.array(*map(F.lit, values)), F.least(number, F.lit(len(rules)))))
    by_pattern = F.when(F.col("match").isNotNull(), F.lit("block")).otherwise("allow")
    return found.select("page_id", "host", "path", of_rule(rules).alias("rule"), F.coalesce(of_rule([SITE_RULES[r] for r in rules]), by_pattern).alias("verdict"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, with the first of each group to keep."""
    return linked_embeddings(table(spark, tables_dir, "embeddings"), cosine=0.95)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many of them an earlier document holds, and a digest of the rest."""
    kept = without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure the classifier."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def quality_scorer(documents: DataFrame, labels: DataFrame):
    """A scorer trained on the labels of documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.scorer(quality.train(documents.select("doc_id", "text").join(known, "doc_id").withColumnRenamed("doc_id", "id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = table(spark, tables_dir, "documents")
    score = quality_scorer(documents, table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, in steps of 1/64, for every twentieth one."""
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    embeddings = table(spark, tables_dir, "embeddings").where(is_finite("embedding"))
    vectors = embeddings.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    best = top_products(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("product").cast("long").alias("score"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a similarity of at least 0.85 on five-word shingles, with one of each group to keep."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), percent=85)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order in eight shards whose row counts differ by one at most."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    shards = shuffled_shards(documents, ["doc_id"], size, 8)
    return shards.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark texts."""
    return importance_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best, by their terms."""
    return top_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 10)

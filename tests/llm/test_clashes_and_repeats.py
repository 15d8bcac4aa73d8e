"""Operators on documents whose IDs are missing or repeat, and with columns named like those they add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corate.llm.line_duplicates import without_repeated_lines
from corate.llm.shuffled_shards import shuffled_shards
from corate.llm.source_mix import document_key, mixed_sources

SHARED = "a line that very many documents hold"


@pytest.fixture
def many_partitions(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("same_id", [None, 5])
def test_rows_without_own_ids_keep_their_common_line(spark, many_partitions, same_id):
    rows = [(same_id, f"{SHARED}\nown line number {i}") for i in range(4000)]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.where(F.col("n_dropped") > 0).count() == 0 and kept.where(F.contains("text", F.lit(SHARED))).count() == 4000
    # An earlier document takes the line from all of them.
    kept = without_repeated_lines(spark.createDataFrame([(1, SHARED), *rows], "doc_id long, text string"))
    assert [r.doc_id for r in kept.where(F.contains("text", F.lit(SHARED))).collect()] == [1]


def test_columns_named_like_added_ones(spark):
    schema = "doc_id long, text string, source string, n_lines string, kept_lines string, id string, target string, shard string, document string"
    documents = spark.createDataFrame([(i, f"{SHARED}\n{i}", "web", *"abcdef") for i in range(4)], schema)
    lines = without_repeated_lines(documents)
    assert lines.columns == [c for c in documents.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert {(r.n_lines, r.kept_lines, r.id) for r in lines.collect()} == {(2, "b", "c")}

    stage = corpus_pipeline.drop_repeated_lines(spark, documents, "").drop("n_chars")
    assert stage.columns == documents.columns
    assert sorted((r.doc_id, r.text, r.n_lines) for r in stage.collect()) == [(i, f"{SHARED}\n0" if i == 0 else str(i), "a") for i in range(4)]

    mixed = mixed_sources(documents.withColumns({"size": F.lit(1).cast("long"), "key": document_key("doc_id")}))
    assert {(r.target, r.copies, r.shard) for r in mixed.collect()} == {(4.0, 1, "e")}

    shards = shuffled_shards(documents, ["doc_id"], F.lit(1), 2)
    assert sorted((r.shard, r.slot, r.target) for r in shards.collect()) == [(0, 0, "d"), (0, 1, "d"), (1, 0, "d"), (1, 1, "d")]

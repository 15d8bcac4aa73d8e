"""Stages of the corpus pipeline on made-up documents whose IDs are missing or repeat."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, size string, row string"  # two columns with names that stages use


def text(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_near_duplicates_are_dropped_by_row(spark):
    rows = [(5, text("a")), (7, text("a") + " end"), (7, text("b")), (None, text("c")), (None, text("d")), (None, text("a")), (3, text("d")), (8, None), (8, "")]
    documents = spark.createDataFrame([(i, t, "web", "own", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    expected = [(5, text("a")), (7, text("b")), (None, text("c")), (3, text("d")), (8, None), (8, "")]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)


def test_mix_keeps_rows_without_an_id_of_their_own(spark):
    # A single source is taken whole, each row once.
    rows = [(i, text(f"n{k}"), "web", "own", None) for k, i in enumerate([1, None, None, 2, 2, 2])]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)

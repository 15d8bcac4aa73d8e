"""Lexical search compared with scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from corate.llm import lexical_search
from corate.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score string, rank string, item_id string, path string"  # with names that the search uses


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def expected(documents, queries, k):
    counted = [(i, terms(text)) for i, text in documents]
    n_documents, all_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held_by = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            penalty = 100 - 75 + (75 * c.total() * n_documents) // max(1, all_terms)
            weight = lambda t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held_by[t] + 1)))
            score = sum(n * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * penalty)) for t, n in terms(text).items())
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return found


def found(spark, documents, queries, k):
    rows = spark.createDataFrame([(*d, "a", "b", "c", "d") for d in documents], DOCUMENTS)
    result = top_documents(rows, spark.createDataFrame(queries, "item_id long, text string"), k)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, result.collect()), key=str)


@pytest.mark.parametrize("tree_rows, leaf_rows, block_terms", [(1 << 14, 32, 1 << 14), (50, 4, 10)])
def test_same_as_scoring_all_documents(spark, monkeypatch, tree_rows, leaf_rows, block_terms):
    for name, value in (("TREE_ROWS", tree_rows), ("LEAF_ROWS", leaf_rows), ("BLOCK_TERMS", block_terms)):
        monkeypatch.setattr(lexical_search, name, value)
    random.seed(12)
    words = [f"w{int(random.paretovariate(0.7))}" for _ in range(4000)]
    documents = [(i, " ".join(random.choices(words, k=random.randint(1, 60)))) for i in range(400)]
    documents += [(i, "Copy of-one TEXT w1") for i in range(1000, 1100)]  # equal scores
    documents += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 É é " * 20_000), (2003, "É once"), (None, "copy of one text w1")]
    queries = [(i, " ".join(random.choices(words, k=12))) for i in range(15)]
    queries += [(50, "copy text, text"), (51, None), (52, ""), (53, "unknown"), (54, "é É"), (54, "copy"), (None, "w1 w2")]
    assert found(spark, documents, queries, 10) == sorted(expected(documents, queries, 10), key=str)


def test_few_or_no_documents(spark):
    queries = [(1, "a b"), (2, "c")]
    assert found(spark, [(None, "b"), (7, "a a")], queries, 10) == sorted(expected([(None, "b"), (7, "a a")], queries, 10), key=str)
    assert found(spark, [], queries, 10) == []
    assert found(spark, [(1, "a")], [], 10) == []

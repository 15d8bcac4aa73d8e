"""Operators on embeddings and URLs, compared with brute force on small made-up rows that include odd ones."""

import random
import re

import numpy as np

from corate.llm.embedding_duplicates import linked_embeddings
from corate.llm import vector_search
from corate.llm.groups import linked_roots
from corate.llm.queries import judged_urls
from corate.llm.url_rules import WildcardAutomaton, first_matching_rule, host_and_path
from corate.llm.vector_search import top_products

ODD = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def test_linked_embeddings_equal_brute_force(spark):
    random_state = np.random.default_rng(1)
    centers = random_state.normal(size=(20, 8))
    vectors = np.concatenate([c + spread * random_state.normal(size=(8, 8)) for c in centers for spread in (0.0, 0.1)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(ODD)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = units @ units.T >= 0.95
    np.fill_diagonal(links, False)
    expected = {i: (int(n), int(r), i == r) for i, (n, r) in enumerate(zip(links.sum(axis=1), linked_roots(links)))}
    assert found == expected | {1000 + i: (0, 1000 + i, True) for i in range(len(ODD))}


def test_top_products_equal_brute_force(spark):
    random_state = np.random.default_rng(2)
    vectors = random_state.integers(-3, 4, size=(700, 8))  # small numbers, so that many products tie
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(ODD) if i != 1]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.id, r.product) for r in top_products(table, table.where("id % 20 = 0"), 5).collect()}
    expected = {}
    for q in range(0, 700, 20):
        products = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -products)) if i != q][:5]
        expected |= {(q, rank + 1): (int(i), float(products[i])) for rank, i in enumerate(best)}
    assert found == expected
    assert top_products(table.limit(0), table, 5).count() == 0 == top_products(table, table.limit(0), 5).count()


def test_wildcards_equal_regular_expressions():
    rnd = random.Random(3)
    for _ in range(300):
        patterns = [re.sub(r"\*{3,}", "**", "".join(rnd.choices("ab/**", k=rnd.randint(0, 9)))) for _ in range(30)]
        strings = ["".join(rnd.choices("ab/", k=rnd.randint(0, 9))) for _ in range(20)]
        plain = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(x, re.escape(x)) for x in re.split(r"(\*\*|\*)", p))) for p in patterns]
        expected = [next((i for i, p in enumerate(plain) if p.fullmatch(s)), -1) for s in strings]
        assert WildcardAutomaton(patterns).first_match([s.encode() for s in strings]).tolist() == expected


def test_urls_are_split_and_matched(spark):
    urls = [None, "", "no host", "HTTP://WWW.É.Example/A?x=/b", "a://b://c/d", "x://host#/p", "http://h/" + "a" * 5000]
    host, path = host_and_path("url")
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"), first_matching_rule(["**a", "h*"])("url").alias("m")).collect()
    assert [(r.h, r.p) for r in rows] == [("", "")] * 3 + [("www.É.example", "/A"), ("b:", "//c/d"), ("host", ""), ("h", "/" + "a" * 5000)]
    assert [r.m for r in rows] == [None, None, None, None, None, None, 0]


def test_search_results_are_blocked(spark, tmp_path):
    urls = ["https://site/search?q=x", "https://site/search", "https://site/a/search/x", "https://site/research", "https://site/searching?q=x"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    assert [r.verdict for r in judged_urls(spark, str(tmp_path)).orderBy("page_id").collect()] == ["block"] * 3 + ["allow"] * 2


def test_search_skips_what_cannot_match(spark, monkeypatch):
    """Clustered vectors, a third of them equal: most products need not be computed, and none of the best is missed."""
    monkeypatch.setattr(vector_search, "TREE_ROWS", 256)
    monkeypatch.setattr(vector_search, "PAGE_ROWS", 32)
    random_state = np.random.default_rng(4)
    centers = random_state.normal(size=(30, 16))
    vectors = np.concatenate([np.repeat(np.rint(64 * centers[:1]), 1000, axis=0), np.rint(64 * (np.repeat(centers, 67, axis=0) + 0.05 * random_state.normal(size=(2010, 16))))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = {(r.query_id, r.rank): r.id for r in top_products(table, table.where("id % 50 = 0"), 10).collect()}
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    expected = {(q, n + 1): int(i) for q in range(0, len(vectors), 50) for n, i in enumerate(np.lexsort((np.arange(len(vectors)), -products[q]))[:10])}
    assert found == expected

    tree, own = vector_search.MetricTree(np.arange(len(vectors)), vectors), vectors[-1:]
    visited = []
    visit = tree._visit
    tree._visit = lambda pages, *rest: visited.extend(pages) or visit(pages, *rest)
    tree.search(np.array([-1]), own, 10, np.array([-np.inf]))
    assert len(visited) < len(tree.pages) / 3

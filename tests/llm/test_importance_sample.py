"""Importance resampling compared with a direct computation in plain Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from corate.llm import importance_sample as module
from corate.llm.importance_sample import importance_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, row string, place string"  # four columns with names of the result or of steps


def features(text, longest_run):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def expected(documents, target, percent, least_words, longest_run, buckets=10_000):
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t, longest_run)[1])

    s, t = counts(text for _, text in documents), counts(target)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in documents:
        n_words, own = features(text, longest_run)
        weight = sum(gains[crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    order = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(order[: len(order) * percent // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("percent, longest_run, bracket", [(10, 1, 0.001), (37, 2, 0.001), (100, 1, 0.2), (1, 3, 1e-5)])
def test_same_as_plain_python(spark, monkeypatch, percent, longest_run, bracket):
    monkeypatch.setattr(module, "BRACKET", bracket)
    rows = [(i, f"Word{i % 7} common, x{i * i % 31}É {'more ' * (i % 5)}") for i in range(300)]
    rows += [(500, None), (501, ""), (502, "?!"), (503, "common " * 3000), (504, "common é-É 中文"), (None, "common word1 x y")]
    target = ["common x1É word1", "more more", None, ""]
    documents = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)
    found = importance_sample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, 3, longest_run)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    wanted = [tuple(r[:5]) for r in expected(rows, target, percent, 3, longest_run)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_repeated_ids_and_equal_scores(spark):
    documents = spark.createDataFrame([(i % 5, "a b c") for i in range(100)] + [(None, "a b c")] * 20, "doc_id long, text string")
    found = importance_sample(documents, documents.limit(0), percent=50, least_words=1).collect()
    ranked = sorted((r for r in found if r.rank), key=lambda r: r.rank)
    assert len(found) == 120 and [r.rank for r in ranked] == list(range(1, 61))
    assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:]))
    assert min(r.score for r in ranked) >= max(r.score for r in found if not r.rank)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(empty, empty).collect() == []

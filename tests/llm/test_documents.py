"""Operators on documents, compared with plain Python on small made-up rows that include odd ones."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corate.llm import bpe, near_duplicates, quality
from corate.llm.credentials import credential_spans
from corate.llm.line_duplicates import without_repeated_lines
from corate.llm.near_duplicates import DEPTHS, near_duplicate_groups, tree_count
from corate.llm.queries import mixed_documents, vocabulary
from corate.llm.shuffled_shards import shuffled_shards, write_shards
from corate.llm.source_mix import document_key, mixed_sources, word_count

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, source string, id string, size string"  # two columns with names that operators use


def documents(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, s, "own", None) for i, t, s in zip(ids, texts, sources)], SCHEMA)


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizers_library(spark, reference_tokenizer):
    rnd = random.Random(1)
    signs = "aaab '\"sStre  \n\t.,!?0123²Ⅷéß漢\x1c\x85😀_-"
    texts = ["", None, "<|endoftext|>", "a<|endoftext|> b", "a" * 5000, "!" * 3001, " " * 999 + "x", "don't we'll"]
    texts += ["".join(rnd.choices(signs, k=rnd.randint(1, 60))) for _ in range(500)]
    tokens = bpe.round_trip(vocabulary())
    rows = documents(spark, texts).withColumn("t", tokens("text")).select("doc_id", "text", "t.*").collect()
    ids = bpe.encoder(vocabulary())
    alone = {r.doc_id: r for r in documents(spark, texts).select("doc_id", ids("text").alias("a"), bpe.decoder(vocabulary())(ids("text")).alias("b")).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = None if r.text is None else reference_tokenizer.encode(r.text, add_special_tokens=False).ids
        assert r.token_ids == expected == alone[r.doc_id].a
        assert r.decoded == r.text == alone[r.doc_id].b


def test_strong_secrets_equal_plain_matches(spark):
    # Invented credentials.
    texts = [
        None, "", "token=password=abcdefgh", "secret: token = abcdefgh", "é😀 API_KEY = 'Zm9vYmFy' and passwd:x", "AKIA" + "Z9" * 8 + " AKIASHORT",
        "f" * 23 + " " + "0a" * 12, 'x "password" : "hunter22" ' * 300,
    ]
    patterns = {
        "assign": r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    found = {r.doc_id: r.spans for r in credential_spans(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text or "") if len(m[2] if k == "assign" else m[0]) >= least[k]]
        assert [(s.start, s.end, s.kind) for s in found[i] if s.kind in least] == sorted(spans)


def test_weak_secrets_need_their_other_parts(spark):
    # Invented credentials.
    texts = ["user: anna", "pwd: x1", "user: anna, pwd: x1", "user: anna" + " " * 400 + "pwd: x1", "see https://a.example/", "user: anna pwd: x1 https://a.example/"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credential_spans(documents(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: ["identifier", "short_secret"], 3: [], 4: [], 5: ["identifier", "short_secret", "endpoint"]}


def test_weak_secrets_in_prefixed_settings_and_urls(spark):
    # Invented credentials.
    texts = ["DB_USER=admin\nDB_PASS=hunter2", "SMTP_LOGIN=bob MYSQL_PWD=x1", "superuser=admin bypass=x1", "postgres://app:s3cret@db/x", "redis://:s3cret@db", "http://a.example:80/b@c"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in credential_spans(documents(spark, texts)).collect()}
    assert found == {
        0: [("identifier", "USER=admin"), ("short_secret", "PASS=hunter2")],
        1: [("identifier", "LOGIN=bob"), ("short_secret", "PWD=x1")],
        2: [],
        3: [("endpoint", texts[3]), ("url_user", "app"), ("url_password", "app:s3cret")],
        4: [("url_password", ":s3cret")],
        5: [],
    }


def test_weak_secrets_beside_long_values(spark):
    # Invented credentials.
    texts = ["private_key=" + "Zm9v" * 400 + "\nclient_id=app", "client_id=app\nprivate_key=" + "Zm9v" * 400 + "\nuser=bob", "token=" + "Zm9v" * 200 + " user=bob"]
    texts += [f"pwd=x1{' ' * n}user=bob" for n in (300, 301)] + [f"user=bob{' ' * n}pwd=x1" for n in (300, 301)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credential_spans(documents(spark, texts)).collect()}
    pair = ["short_secret", "identifier"]
    assert found == {0: pair, 1: ["identifier", *pair], 2: ["assign", "identifier"], 3: pair, 4: [], 5: pair[::-1], 6: []}


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(2)
    sources = [rnd.choice(["a"] * 6 + ["b", "c", None]) for _ in range(900)]
    texts = [None if i % 50 == 0 else "w " * rnd.randint(0, 60) for i in range(900)]
    rows = documents(spark, texts, sources=sources).select("doc_id", "source", word_count("text").alias("size"), document_key("doc_id").alias("key"))
    first, second = (sorted(map(tuple, mixed_sources(rows).collect()), key=str) for _ in range(2))
    assert first == second and len(first) == 900
    sizes, taken, targets = Counter(), Counter(), {}
    for _, source, size, _, source_size, target, copies, words in first:
        assert words == copies * size <= 3 * size
        sizes[source] += size
        taken[source] += words
        targets[source] = target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(targets[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 30 for s in sizes)


def test_mix_fills_the_gap_after_a_long_document(spark):
    rnd = random.Random(6)
    sizes = {"long": [60_000] + [100] * 1000, "mixed": [int(1.01 ** rnd.randint(0, 1000)) for _ in range(2000)], None: [7, 5, 5, 3, 1, 1, 1000]}
    rows = spark.createDataFrame([(s, n) for s, own in sizes.items() for n in own], "source string, size long")
    keyed = rows.coalesce(1).withColumn("key", document_key("source", F.monotonically_increasing_id()))
    result = mixed_sources(keyed, weights=(1, 2, 1.5)).collect()
    assert len(result) == sum(map(len, sizes.values()))
    for source, own in sizes.items():
        ranked = sorted((r for r in result if r.source == source), key=lambda r: r.key % (1 << 64))
        whole, gap = divmod(ranked[0].target, sum(own))
        for r in ranked:
            fits = r.size <= gap
            gap -= fits * r.size
            assert r.copies == whole + fits
        if source == "long":
            assert gap < 100


def test_mix_takes_long_documents_more_often(spark, tmp_path):
    # Source a gives two thirds of its words, so without a preference two thirds of either length would be taken.
    texts = ["w " * (400 if i % 5 == 0 else 25) for i in range(2000)]
    documents(spark, texts, sources=["a", "b"] * 1000).write.parquet(str(tmp_path / "documents.parquet"))
    taken = Counter((r.size, r.taken > 0) for r in mixed_documents(spark, str(tmp_path)).where("target < source_size").collect())
    share = {n: taken[n, True] / (taken[n, True] + taken[n, False]) for n in (25, 400)}
    assert share[400] > share[25] + 0.2


def test_repeated_lines_stay_in_the_first_document(spark):
    rnd = random.Random(3)
    pool = [f"A line of text number {i}" for i in range(15)] + ["short", "", "  \x0b", "É with a capital letter", "é with a capital letter"]
    texts = [None, "", "\n\n"] + ["\n".join(rnd.choice(["", " ", "\t"]) + rnd.choice(pool).replace("text", rnd.choice(["text", "TEXT"])) for _ in range(rnd.randint(1, 30))) for _ in range(200)]
    ids = rnd.sample(range(1000), len(texts))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owner = {}
    for i, text in sorted(zip(ids, texts)):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    result = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts, ids)).collect()}
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == i]
        assert (result[i].text, result[i].n_lines, result[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert result[i].id == "own"


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(4)
    words = lambda n: [f"w{rnd.randint(0, 5000)}" for _ in range(n)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = words(rnd.randint(20, 150))
        texts += [" ".join(w if rnd.random() > share else "new" for w in base) for share in (0, 0, 0.005, 0.01, 0.02, 0.1) for _ in range(6)]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    result = near_duplicate_groups(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == {i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}


@pytest.mark.parametrize("percent, linked, unlinked", [(85, 8, 9), (80, 11, 12)])
def test_pairs_just_similar_enough_are_found(spark, percent, linked, unlinked):
    # Of 100 shingles the last ones differ, so that a pair lies just above or below the limit.
    texts = []
    for pair in range(600):
        words = [f"p{pair}w{i}" for i in range(104)]
        different = linked if pair < 300 else unlinked
        texts += [" ".join(words), " ".join(words[:-different] + [f"{w}x" for w in words[-different:]])]
    result = near_duplicate_groups(documents(spark, texts), percent=percent).collect()
    assert {r.doc_id: r.component_id for r in result} == {i: i - (i % 2 if i < 600 else 0) for i in range(1200)}


def test_large_regions_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in range(40)] + ["something else"] * 3
    result = near_duplicate_groups(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: r.component_id for r in result} == {i: 0 if i < 40 else 40 for i in range(43)}


def test_crowded_regions_have_trees_enough():
    for percent in (70, 80, 85, 90, 99):
        assert (1 - (percent / 100) ** DEPTHS[-1]) ** tree_count(percent) <= 1e-4


def test_shards_hold_every_record_once(spark, tmp_path):
    texts = [None, ""] + [f"text {i}" for i in range(100)]
    shards = shuffled_shards(documents(spark, texts), ["doc_id"], F.coalesce(F.octet_length("text"), F.lit(0)) + 1, 8)
    rows = shards.collect()
    assert sorted((r.doc_id, r.text) for r in rows) == list(enumerate(texts))
    counts = Counter(r.shard for r in rows)
    assert sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))] != list(range(len(texts)))
    write_shards(shards, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


def test_quality_classifier_on_held_out_texts(spark):
    rnd = random.Random(5)
    text = lambda good: " ".join(rnd.choice(["the", "of", "and"]) + ("" if good else "!!") for _ in range(20))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows[:200], (None, "x", 1), (999, None, 1), (998, "x", None)], "id long, text string, label int")
    score = quality.scorer(quality.train(labelled))
    held_out = spark.createDataFrame([*rows[200:], (1000, None, 1), (1001, "", 1)], "id long, text string, label int")
    results = held_out.select("label", score("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.5) == (r.label == 1) for r in results)


def test_empty_tables(spark):
    empty = documents(spark, [])
    rows = empty.select("doc_id", "source", word_count("text").alias("size"), document_key("doc_id").alias("key"))
    results = [
        credential_spans(empty), mixed_sources(rows), without_repeated_lines(empty), near_duplicate_groups(empty),
        shuffled_shards(empty, ["doc_id"], F.lit(1), 8), empty.select(quality.scorer(quality.train(empty.selectExpr("doc_id id", "text", "1 label")))("text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)

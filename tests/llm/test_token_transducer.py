"""Encoding by ranks compared with a public library, and decoding as an exact round trip."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from corate.llm import token_transducer
from corate.llm.queries import token_ranks
from corate.llm.token_transducer import PATTERN, TokenTransducer, read_ranks

ODD_TEXTS = ["", " ", "it's  a\t\n\n test ", "½ Ⅷ x²\x1c\x1dy", "aaaaaaaaaaaaaab" * 40, "<|endoftext|>", "مرحبا 世界 🙂🙂‍↔️", "x" * 5000, "١٢٣ ab_cd__", "　 a b"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(token_ranks().splitlines())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(ranks, n):
    random.seed(11)
    tokens = list(ranks)
    return [b"".join(random.choices(tokens, k=random.randint(1, 8))).decode("utf-8", "ignore") for _ in range(n)]


@pytest.mark.parametrize("most_states", [1, 50, token_transducer.MOST_STATES])
def test_same_tokens_as_the_library(ranks, library, monkeypatch, most_states):
    # Also where words leave the known states early.
    monkeypatch.setattr(token_transducer, "MOST_STATES", most_states)
    transducer = TokenTransducer(ranks)
    for text in ODD_TEXTS + random_texts(ranks, 3000):
        ids = transducer.encode(text)
        assert ids == library.encode_ordinary(text), text
        assert "".join(transducer.decoded(ids)) == text


def test_decoding_holds_back_split_characters(ranks, monkeypatch):
    monkeypatch.setattr(token_transducer, "STEP_TOKENS", 1)
    transducer = TokenTransducer(ranks)
    ids = [ranks[bytes([b])] for b in "aé🙂".encode()]
    assert [piece for piece in transducer.decoded(ids) if piece] == ["a", "é", "🙂"]
    assert "".join(transducer.decoded(ids[:-1])) == "aé�"


def test_column_of_texts(spark, library):
    rows = [(i, text) for i, text in enumerate([None, *ODD_TEXTS, *ODD_TEXTS])]
    tokens = token_transducer.round_trip(token_ranks(os.environ["TOKENIZER_DIR"]))
    found = spark.createDataFrame(rows, "token_ids long, text string").withColumn("t", tokens(F.col("text")))
    for row in found.collect():
        if row.text is None:
            assert row.t.token_ids is None and row.t.decoded is None
        else:
            assert (row.t.token_ids, row.t.decoded) == (library.encode_ordinary(row.text), row.text)
    assert found.where("false").collect() == []

"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Merging pairs one by one costs time in proportion to the square of a long word.
Here an automaton lists, for every prefix of a word, the vocabulary tokens that
end it.  Exactly one of them is the last token of that prefix's encoding: the
one that is compatible with the last token of the prefix before it.  Two tokens
are compatible if byte-pair merging leaves the boundary between them alone.
Following the stored last tokens backwards from the end gives the exact IDs.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from tokenizers import pre_tokenizers

#: Words as the byte-level splitter cuts them: contractions, letters, digits and
#: other signs with at most one leading space, and runs of white space.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Words kept with their encoding in each Python worker, to encode frequent words once.
CACHED_WORDS = 250_000
LONGEST_CACHED = 64
#: Texts whose tokens a worker holds at a time.
STEP_ROWS = 500


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves.  The other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _splits_differently(word: str) -> bool:
    """Whether ``WORDS`` may class a sign of the word in another way than the vocabulary's own splitter.

    This holds for numbers that are not decimal digits, for separator controls
    and for characters newer than Python's Unicode tables.
    """
    return not word.isprintable() and any("\x1c" <= c <= "\x1f" or unicodedata.category(c) == "Cn" for c in word) or (
        not word.isascii() and any(unicodedata.category(c) in ("Nl", "No") for c in word)
    )


def token_bytes(vocabulary: dict) -> dict[int, bytes]:
    """The bytes that each token ID stands for."""
    signs = byte_signs()
    added = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    tokens = {i: bytes(signs[c] for c in token) for token, i in vocabulary["model"]["vocab"].items() if token not in added}
    return tokens | {i: token.encode() for token, i in added.items()}


class BytePairTokenizer:
    """Encodes and decodes with a byte-level vocabulary in the ``tokenizers`` library's JSON format."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        ids: dict[str, int] = parts["model"]["vocab"]
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = added
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.token_bytes = token_bytes(parts)
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # token: its left part, right part and merge rank
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves[ids[left + right]] = (*pair, rank)
        self.right_edge = lru_cache(None)(lambda token: self._edge(token, 1))
        self.left_edge = lru_cache(None)(lambda token: self._edge(token, 0))
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token in added:
                continue
            if i not in self.halves or self._compatible(*self.halves[i]):
                self.automaton.add_word(self.token_bytes[i].decode("latin-1"), (i, len(self.token_bytes[i])))
        self.automaton.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that form one edge of a token while it is merged, each with the rank that absorbs it."""
        edge, until = [], math.inf
        while True:
            edge.append((token, until))
            if token not in self.halves:
                return edge[::-1]
            until, token = self.halves[token][2], self.halves[token][side]

    def _compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge of a rank below ``before`` joins the two tokens across their boundary."""
        lefts, rights = self.right_edge(left), self.left_edge(right)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self.rank.get((a, b))
            # Of equal merges the left one comes first.
            if rank is not None and rank < before and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The token IDs of one word."""
        raw = word.encode()
        last: list[int | None] = [None] * (len(raw) + 1)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(raw.decode("latin-1")):
            end += 1
            if last[end] is None and (length == end or compatible(last[end - length], token)):
                last[end] = token
        ids, end = [], len(raw)
        while end:
            ids.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return tuple(ids[::-1])

    def _encode_part(self, text: str) -> list[int]:
        words, found, pieces = self.words, WORDS.findall(text), []
        for word in found:
            ids = words.get(word)
            if ids is None:
                if _splits_differently(word):
                    spans = (span for _, span in self.splitter.pre_tokenize_str(text))
                    return list(chain.from_iterable(self.encode_word(text[a:b]) for a, b in spans))
                ids = self.encode_word(word)
                if len(word) <= LONGEST_CACHED:
                    if len(words) >= CACHED_WORDS:
                        words.clear()
                    words[word] = ids
            pieces.append(ids)
        return list(chain.from_iterable(pieces))

    def encode(self, text: str) -> list[int]:
        """The token IDs of a text; the vocabulary's added tokens are recognised in it."""
        if self.added_pattern is None:
            return self._encode_part(text)
        ids, start = [], 0
        for match in self.added_pattern.finditer(text):
            ids += self._encode_part(text[start : match.start()])
            ids.append(self.added[match[0]])
            start = match.end()
        return ids + self._encode_part(text[start:]) if start else self._encode_part(text)


@lru_cache(2)
def tokenizer(definition: str) -> BytePairTokenizer:
    """The tokenizer of a vocabulary, built once in each Python worker."""
    return BytePairTokenizer(definition)


@lru_cache(2)
def _decoding(definition: str) -> dict[int, bytes]:
    return token_bytes(json.loads(definition))


def decode(ids: list[int], tokens: dict[int, bytes]) -> str:
    """The text of token IDs.  Bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


def _encoded(texts: pa.Array, definition: str) -> pa.ListArray:
    bpe = tokenizer(definition)
    rows = [np.array(bpe.encode(text.as_py()), dtype=np.int32) if text.is_valid else None for text in texts]
    ends = np.cumsum([0, *(0 if ids is None else len(ids) for ids in rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.int32), *(ids for ids in rows if ids is not None)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([ids is None for ids in rows], pa.bool_()))


def _decoded(rows: pa.ListArray, definition: str) -> pa.StringArray:
    tokens = _decoding(definition)
    ids, ends, valid = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist(), rows.is_valid().to_pylist()
    return pa.array([decode(ids[a:b].tolist(), tokens) if v else None for a, b, v in zip(ends, ends[1:], valid)], pa.string())


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (batch.slice(i, STEP_ROWS) for i in range(0, len(batch), STEP_ROWS))


def encoder(definition: str) -> Callable[[Column], Column]:
    """A function from a text column to its token IDs (array of int).

    ``definition`` is the content of a vocabulary file.  A null text gives null
    and an empty text an empty array.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_encoded(texts, definition) for texts in _slices(batches))

    return encode_texts


def decoder(definition: str) -> Callable[[Column], Column]:
    """A function from a column of token IDs (array of int) to their text.

    A null array gives null and an empty array an empty text.  An ID outside the
    vocabulary fails the job.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decoded(rows, definition) for rows in _slices(batches))

    return decode_ids


def round_trip(definition: str) -> Callable[[Column], Column]:
    """A function from a text column to ``token_ids`` and the text ``decoded`` from them.

    This is :func:`encoder` and :func:`decoder` in one pass, so that only one Python worker
    holds the texts.
    """

    @F.arrow_udf("struct<token_ids array<int>, decoded string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            ids = _encoded(texts, definition)
            yield pa.StructArray.from_arrays([ids, _decoded(ids, definition)], ["token_ids", "decoded"])

    return encode_and_decode

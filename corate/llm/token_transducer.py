"""Byte-level BPE as a finite-state transducer that is determinised while it runs.

A text is cut into words, and each word is read byte by byte.  The merges of a
vocabulary define a nondeterministic transducer: after each byte, a token may end
here if merging leaves the boundary to the token before it alone, or it may go
on.  Exactly one sequence of tokens survives to the end of a word.

The determinised transducer follows all open sequences at once.  A state holds
what tells them apart: the bytes read of the token that goes on, and the
tokens not yet written.  As soon as all sequences agree on a token, it is written,
so the lookahead is bounded by the longest token.  States are made when a text first
needs them and are shared by all words.  Their number is bounded: where a rare word
leaves the known states, its open sequences are followed as they are.

Decoding reads token IDs one by one and writes characters as soon as their
bytes are complete.
"""

from __future__ import annotations

import base64
import codecs
import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

#: How the rank files' own splitter cuts words: contractions, letters, numbers and other signs
#: with at most one leading space, and runs of white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same words in almost all texts, found twice as fast; see ``_needs_exact_words``.
_FAST_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_EXACT_WORDS = regex.compile(PATTERN)
#: Words kept with their encoding in each Python worker, and states made at most.
CACHED_WORDS = 400_000
LONGEST_CACHED = 48
MOST_STATES = 20_000
#: Texts whose tokens a worker holds at a time.
STEP_ROWS = 500
#: Tokens that are decoded together.
STEP_TOKENS = 4096


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """The rank of each token, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _needs_exact_words(word: str) -> bool:
    """Whether the fast pattern may class a sign of this word in another way: separator controls, fractions and new characters."""
    if word.isascii():
        return not word.isprintable() and any("\x1c" <= c <= "\x1f" for c in word)
    return any(unicodedata.category(c) in ("No", "Nl", "Cn") or "\x1c" <= c <= "\x1f" for c in word)


class State:
    """A set of open token sequences.

    ``before`` is the last token written, if a sequence still depends on it.
    ``open`` has for each sequence the bytes read of its unfinished token and its tokens not yet
    written.  The last one has no unfinished token; if the word ends here, it is the result.
    """

    __slots__ = ("before", "open", "steps", "rest")

    def __init__(self, before: bytes, open_: tuple[tuple[bytes, tuple[bytes, ...]], ...], ranks: dict[bytes, int]):
        self.before, self.open = before, open_
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}
        self.rest = tuple(ranks[t] for t in open_[-1][1])


class TokenTransducer:
    """Encodes text by the ranks of byte-level tokens, and decodes it.

    Every single byte must be a token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        #: For each beginning of a token, the longest token that it begins with.
        self.beginnings = {b"": b""}
        for token in ranks:
            for i in range(1, len(token) + 1):
                begun = token[:i]
                if begun not in self.beginnings:
                    self.beginnings[begun] = begun if begun in ranks else self.beginnings[begun[:-1]]
        self.halves = lru_cache(None)(self._halves)
        self.last_parts = lru_cache(None)(lambda token: self._edge(token, 1))
        self.first_parts = lru_cache(None)(lambda token: self._edge(token, 0))
        self.fits = lru_cache(1 << 17)(self._fits)
        self.words: dict[str, tuple[int, ...]] = {}
        self.states: dict[tuple, State] = {}
        self.start = self._state(b"", ((b"", ()),))

    def _state(self, before: bytes, open_: tuple) -> State:
        state = self.states.get((before, open_))
        if state is None:
            state = self.states[before, open_] = State(before, open_, self.ranks)
        return state

    def _halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two parts that the last merge of a token joins; one part for a single byte, more if merging never makes the token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            i = merges.index(min(merges))
            if merges[i] == math.inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that form one end of a token while it is merged, from the byte up, each with the rank that ends it."""
        edge = [(token, math.inf)]
        while len(token) > 1:
            rank, token = self.ranks[token], self.halves(token)[-side]
            edge.append((token, rank))
        return edge[::-1]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left``: no merge joins parts of the two before they are whole."""
        if len(self.halves(right)) > 2:
            return False
        if not left:
            return True
        lefts, rights = iter(self.last_parts(left)), iter(self.first_parts(right))
        (a, a_end), (b, b_end) = next(lefts), next(rights)
        while True:
            rank = self.ranks.get(a + b, math.inf)
            if rank < a_end and rank <= b_end and rank < math.inf:  # of equal merges the left one comes first
                return False
            if a_end == b_end == math.inf:
                return True
            if a_end <= b_end:
                a, a_end = next(lefts)
            else:
                b, b_end = next(rights)

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are certain by then."""
        sign, open_, finished = bytes((byte,)), [], None
        for begun, waiting in state.open:
            begun += sign
            if begun in self.beginnings:
                open_.append((begun, waiting))
                # Only one sequence of tokens can end here.
                if finished is None and begun in self.ranks and self.fits(waiting[-1] if waiting else state.before, begun):
                    finished = (*waiting, begun)
        open_.append((b"", finished))
        first, shortest = open_[0][1], min(len(waiting) for _, waiting in open_)
        n = 0
        while n < shortest and all(waiting[n] == first[n] for _, waiting in open_):
            n += 1
        before = b"" if n < shortest else first[n - 1] if n else state.before
        step = self._state(before, tuple((begun, waiting[n:]) for begun, waiting in open_)), tuple(self.ranks[t] for t in first[:n])
        state.steps[byte] = step
        return step

    def _follow(self, word: bytes, at: int, before: bytes) -> list[int]:
        """The tokens of a word from position ``at`` on, after the token ``before``, found without states.

        Open sequences are followed one after the other, the longest token first.  All
        sequences to a position end with the same token there, so a position that leads
        nowhere is tried once.
        """
        beginnings, fits, length = self.beginnings, self.fits, len(word)
        path, nowhere, token = [before], set(), b""
        while at < length:
            if not token:
                token, end = word[at : at + 1], at + 2
                while end <= length and (longer := beginnings.get(word[at:end])):
                    token, end = longer, end + 1
            while token and (at + len(token) in nowhere or not fits(path[-1], token)):
                token = beginnings[token[:-1]]
            if token:
                path.append(token)
                at, token = at + len(token), b""
            else:
                nowhere.add(at)
                at -= len(path[-1])
                token = path.pop()  # fails now, so that the next shorter one is tried
        return [self.ranks[token] for token in path[1:]]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The token IDs of one word."""
        if word in self.ranks:
            return (self.ranks[word],)
        state, ids = self.start, []
        for byte in word:
            step = state.steps.get(byte)
            if step is None:
                if len(self.states) >= MOST_STATES:
                    written = [self.tokens[i] for i in ids]
                    return (*ids, *self._follow(word, sum(map(len, written)), written[-1] if written else b""))
                step = self._step(state, byte)
            state, certain = step
            if certain:
                ids += certain
        return (*ids, *state.rest)

    def encode(self, text: str) -> list[int]:
        """The token IDs of a text.  Nothing in it is a special token."""
        words = _FAST_WORDS.findall(text)
        found = list(map(self.words.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    if _needs_exact_words(word):
                        return list(chain.from_iterable(self.encode_word(w.encode()) for w in _EXACT_WORDS.findall(text)))
                    found[i] = self.words.get(word) or self._remembered(word)
        return list(chain.from_iterable(found))

    def _remembered(self, word: str) -> tuple[int, ...]:
        ids = self.encode_word(word.encode())
        if len(word) <= LONGEST_CACHED:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def decoded(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a stream of token IDs, in pieces of ``STEP_TOKENS`` tokens.

        A character whose bytes are spread over two pieces comes with the second one.
        Bytes that are not UTF-8 become replacement characters.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        read = map(self.tokens.__getitem__, ids)
        while piece := b"".join(islice(read, STEP_TOKENS)):
            yield utf8.decode(piece)
        yield utf8.decode(b"", True)


@lru_cache(2)
def transducer(definition: bytes) -> TokenTransducer:
    """The transducer of a rank file's content, built once in each Python worker."""
    return TokenTransducer(read_ranks(definition.splitlines()))


def _token_lists(rows: list[list[int] | None]) -> pa.ListArray:
    ends = np.cumsum([0, *(0 if ids is None else len(ids) for ids in rows)], dtype=np.int32)
    values = np.fromiter(chain.from_iterable(ids for ids in rows if ids is not None), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=pa.array([ids is None for ids in rows], pa.bool_()))


def round_trip(definition: bytes) -> Callable[[Column], Column]:
    """A function from a text column to ``token_ids`` (array of int) and the text ``decoded`` from them.

    ``definition`` is the content of a rank file: a line for each token, with its bytes in
    base64 and its rank.  A null text gives nulls; an empty text gives an empty array and an
    empty text.
    """

    @F.arrow_udf("struct<token_ids array<int>, decoded string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = transducer(definition)
        for batch in batches:
            for first in range(0, len(batch), STEP_ROWS):
                rows = [tokens.encode(text.as_py()) if text.is_valid else None for text in batch.slice(first, STEP_ROWS)]
                texts = pa.array([None if ids is None else "".join(tokens.decoded(ids)) for ids in rows], pa.string())
                yield pa.StructArray.from_arrays([_token_lists(rows), texts], ["token_ids", "decoded"])

    return encode_and_decode

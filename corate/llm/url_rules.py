"""URL filters: all wildcard rules matched at once by a bit-parallel automaton.

Every rule is a row of bits, one for each of its positions, and all rules lie side
by side in a few 64-bit words.  Reading one byte of a URL shifts all rows by one
and keeps the positions that accept the byte (the Shift-And method), so the time
depends on the number of words and not on the number of rules.  numpy does a step
for all URLs of a batch together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: URLs that are matched together.
STEP_ROWS = 4096


class WildcardAutomaton:
    """Matches byte strings against wildcard patterns.

    ``**`` stands for any bytes and ``*`` for any bytes but ``/``; everything else
    stands for itself.  A pattern must match the whole string.
    """

    def __init__(self, patterns: Sequence[str]):
        # A position is a byte to read, and may have a star before it that reads further bytes.
        # The last position of each pattern reads the end of the string.
        places: list[tuple[int, int]] = []  # the byte, or 256 for the end; 0, 1 or 2 stars before it
        self.firsts, self.lasts = [], []
        for pattern in patterns:
            self.firsts.append(len(places))
            stars = 0
            for byte in [*pattern.encode(), 256]:
                if byte == ord("*"):
                    stars = min(2, stars + 1)
                else:
                    places.append((byte, stars))
                    stars = 0
            self.lasts.append(len(places) - 1)
        self.n_words = len(places) // 64 + 1
        self.accepts = np.zeros((257, self.n_words), np.uint64)
        self.stays = np.zeros((257, self.n_words), np.uint64)
        self.begin = self._bits(self.firsts)
        for i, (byte, stars) in enumerate(places):
            word, bit = i // 64, np.uint64(1 << i % 64)
            self.accepts[byte, word] |= bit
            if stars:
                self.stays[:256, word] |= bit
                if stars == 1:
                    self.stays[ord("/"), word] &= ~bit

    def _bits(self, positions: Sequence[int]) -> np.ndarray:
        bits = np.zeros(self.n_words, np.uint64)
        for i in positions:
            bits[i // 64] |= np.uint64(1 << i % 64)
        return bits

    def first_match(self, strings: Sequence[bytes]) -> np.ndarray:
        """The number of the first pattern that matches each string, or -1."""
        result = np.full(len(strings), -1)
        order = np.argsort([-len(s) for s in strings], kind="stable")  # the longest first: those still read are a prefix
        lengths = np.array([len(strings[i]) for i in order])
        data = np.frombuffer(b"".join(strings[i] for i in order), np.uint8)
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        # A set bit means that the position may read the next byte.
        waiting = np.tile(self.begin, (len(strings), 1))
        for k in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -k, "left"))
            byte, now = data[starts[:n] + k], waiting[:n]
            read = now & self.accepts[byte]
            moved = read << np.uint64(1)
            moved[:, 1:] |= read[:, :-1] >> np.uint64(63)
            waiting[:n] = moved | (now & self.stays[byte])
        ended = waiting & self.accepts[256]
        for number in range(len(self.lasts) - 1, -1, -1):
            word, bit = divmod(self.lasts[number], 64)
            result[order[(ended[:, word] >> np.uint64(bit) & np.uint64(1)).astype(bool)]] = number
        return result


def first_matching_rule(patterns: Sequence[str]) -> Callable[[Column], Column]:
    """A function from a string column to the position of the first pattern that matches it (from 0; null if none)."""
    patterns = list(patterns)

    @F.arrow_udf("int")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = WildcardAutomaton(patterns)
        for column in batches:
            strings = column.cast(pa.binary()).fill_null(b"").to_pylist()
            parts = [automaton.first_match(strings[i : i + STEP_ROWS]) for i in range(0, len(strings), STEP_ROWS)]
            found = np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int32)
            yield pa.array(found, mask=(found < 0) | ~column.is_valid().to_numpy(zero_copy_only=False))

    return match


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, with A to Z lower-cased, and the path of a URL; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def site_patterns(rule: str) -> tuple[str, str]:
    """The wildcard patterns of a rule ``host/path``: the host itself and its subdomains, and every longer path."""
    return f"{rule}**", f"*.{rule}**"

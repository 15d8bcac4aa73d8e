"""Hashes of all words of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
#: Texts hashed in one step hold about so many bytes, so that the work stays in the processor's cache.
STEP_BYTES = 1 << 18
#: Letters, digits and all bytes beyond ASCII stay, with A to Z lower-cased; the rest separates words.
_PLAIN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(2)
def _byte_values() -> np.ndarray:
    """A random value per byte: 0 for white space, the same for both cases of A to Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[list(SPACE)] = 0
    return values


@lru_cache(2)
def _byte_kinds(split_signs: bool) -> np.ndarray:
    """0 for white space, 1 for other bytes, or 2 for ASCII signs if words end where signs begin."""
    kinds = np.ones(256, np.uint8)
    if split_signs:
        kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    kinds[list(SPACE)] = 0
    return kinds


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def hashed_words(texts: pa.Array, split_signs: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The words of each text in order, as 64-bit hashes that ignore the case of A to Z.

    Words are separated by ASCII white space.  With ``split_signs``, runs of
    ASCII signs are words of their own.  Yields the first text of a step, the
    text after its last one, the words' hashes, and where each text's words start
    among them, with their number at the end.  A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STEP_BYTES, "right")) - 1)
        text = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        kinds = _byte_kinds(split_signs)[text]
        begins = np.ones(len(text), bool)
        begins[1:] = kinds[1:] != kinds[:-1]
        begins[bounds[:-1][bounds[:-1] < len(text)]] = True
        starts = np.flatnonzero(begins & (kinds > 0))
        if len(starts):
            powers, inverse = _powers(1 << max(18, int(len(text) - 1).bit_length()))
            values = _byte_values()[text] * powers[: len(text)]
            hashes = mix(np.add.reduceat(values, starts) * inverse[starts])
        else:
            hashes = np.empty(0, np.uint64)
        yield first, last, hashes, np.searchsorted(starts, bounds)
        first = last


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII signs and white space, in UTF-8 with A to Z lower-cased."""
    return (text or "").encode().translate(_PLAIN_WORDS).split()

"""Word shingles of whole texts as 64-bit hashes, computed with numpy per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in chunks of about this many bytes, to bound memory.
CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base to the power of 0 to n - 1, modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]).cumprod(dtype=np.uint64)[:n]


#: The part of each byte in a word's hash, and the powers that most chunks need.
_TERMS = mix(np.arange(1, 257, dtype=np.uint64))
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = powers(2 * CHUNK_BYTES), powers(2 * CHUNK_BYTES, _INVERSE)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word: runs of bytes other than ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[codes], [True]])))
    starts, ends = edges[0::2], edges[1::2]
    n = len(codes)
    up, down = (_UP[:n], _DOWN) if n <= len(_UP) else (powers(n), powers(n, _INVERSE))
    # Prefix sums give the sum over any word; the inverse power takes its place out again.
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_TERMS[codes] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order; faster than np.unique on many short arrays."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts as UTF-8 with A-Z lower-cased, in lists of limited size."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct runs of ``words`` words as sorted hashes. Fewer
    words form one run together; a text without words has none."""
    for chunk in chunks(texts):
        hashes, starts = word_hashes(b"\n".join(chunk))
        begins = np.cumsum([0] + [len(c) + 1 for c in chunk])
        bounds = np.searchsorted(starts, begins)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for j in range(words):
            rolled = mix(rolled + hashes[j : j + len(rolled)] + np.uint64(j))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield distinct(rolled[a : b - words + 1])
            elif b > a:
                h = np.zeros(1, np.uint64)
                for j in range(b - a):
                    h = mix(h + hashes[a + j] + np.uint64(j))
                yield mix(h + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)

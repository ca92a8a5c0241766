"""Hashes of words and word sequences, computed with numpy inside Spark tasks.

A word is a run of bytes other than the six ASCII white-space bytes.  Hashes
are 64 bits wide and depend on the text alone, so every task, run and cluster
computes the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SPACE_BYTE = re.compile(rb"[\x09-\x0d ]")
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_of_base(length: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse, at least `length` of each."""
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about a megabyte that never cut a word."""
    start = 0
    while start < len(text):
        cut = _SPACE_BYTE.search(text, start + _PIECE) if len(text) - start > _PIECE else None
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes, by where the runs start and end in codes."""
    power, inverse = _powers_of_base(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * power[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def lower_case(text: bytes) -> np.ndarray:
    """The bytes of a text with A-Z in lower case."""
    return _LOWER[np.frombuffer(text, np.uint8)]


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word of a UTF-8 text; fold_case lower-cases A-Z first."""
    found = [np.empty(0, np.uint64)]
    for piece in _pieces(text):
        codes = np.frombuffer(piece, np.uint8)
        if fold_case:
            codes = _LOWER[codes]
        edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        found.append(run_hashes(codes, starts, ends))
    return found[1] if len(found) == 2 else np.concatenate(found)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words, by where it starts."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    joined, width = None, 0
    block, size, factor = words, 1, _BASE
    while True:
        if length & size:
            joined = block if joined is None else joined[: len(words) - width - size + 1] * np.uint64(factor) + block[width:]
            width += size
        if size * 2 > length:
            return mix(joined[:count])
        block = block[:-size] * np.uint64(factor) + block[size:]
        size, factor = size * 2, factor * factor % (1 << 64)

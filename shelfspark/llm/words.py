"""Hashes of words and word windows, computed with numpy over UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Equal words have equal 64-bit hashes in
every process; different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
_BLOCK = 1 << 16
#: Longer words, in bytes, are hashed one by one: sums of powers can be equal for different ones.
_LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_TABLES: dict[int, np.ndarray] = {}

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls up to a bounded length."""
    table = _TABLES.get(base)
    if table is None or len(table) <= n:
        table = np.full(max(n, _BLOCK) + 1, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 16 * _BLOCK:
            _TABLES[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_INVERSE = pow(_BASE, -1, 2**64)


def _ranges(sums: np.ndarray, starts, ends, inverse: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _running(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values))[:len(values)], out=sums[1:])
    return sums


def _block_hashes(block: bytes, values: np.ndarray, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``block``."""
    data = np.frombuffer(block, np.uint8)
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = is_space[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = _ranges(_running(values[data]), starts, ends, _powers(_INVERSE, len(data)))
    for i in np.flatnonzero(ends - starts >= _LONG_WORD).tolist():
        word = block[starts[i]:ends[i]]
        word = word.lower() if values is _LOWER_VALUES else word
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return starts, hashes


def _long_hashes(text: bytes, values: np.ndarray, is_space: np.ndarray) -> np.ndarray:
    """Words of a long text, block by block; a block ends at a separator, so no word is cut."""
    found, at, seps = [], 0, np.flatnonzero(is_space[np.frombuffer(text, np.uint8)])
    while at < len(text):
        k = np.searchsorted(seps, at + _BLOCK)
        end = int(seps[k]) if k < len(seps) else len(text)
        found.append(_block_hashes(text[at:end], values, is_space)[1])
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def word_hashes(texts: Iterable[str | None], lower: bool = False, letters_only: bool = False) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in order; a null text has no words.

    ``lower`` takes A-Z as a-z. ``letters_only`` also ends words at ASCII
    characters that are no letters, so that punctuation does not stick to words.
    """
    values = _LOWER_VALUES if lower else _VALUES
    is_space = _IS_SPACE
    if letters_only:
        ascii_letters = {*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)}
        is_space = np.array([c < 128 and c not in ascii_letters for c in range(256)])
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if held:
            starts, hashes = _block_hashes(b"\n".join(held), values, is_space)
            ends = np.cumsum([len(x) + 1 for x in held])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
            held.clear()

    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        if len(raw) > _BLOCK:
            yield from flush()
            size = 0
            yield _long_hashes(raw, values, is_space)
            continue
        if size + len(raw) > _BLOCK:
            yield from flush()
            size = 0
        held.append(raw)
        size += len(raw) + 1
    yield from flush()


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(n)
    return _ranges(_running(words), starts, starts + length, _powers(_INVERSE, len(words)))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct window hashes; a text with fewer words counts as one window."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(words, min(length, len(words))))

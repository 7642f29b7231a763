"""Vectorised text helpers shared by the corpus operators.

Everything here works inside a Spark task on one Arrow batch at a time. Texts
stay as UTF-8 bytes in Arrow buffers: words are found and hashed with NumPy
over whole blocks of documents, without a Python object per word. A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; ASCII capitals hash like their small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text bytes hashed at a time; bounds the temporary arrays

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values; each ``stream`` number gives others."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(stream << 32))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_BYTE = seeds(256, 1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x2545F4914F6CDD1D
_POWER = np.full(BLOCK_BYTES + 1, _BASE, _U)
_POWER[0] = 1
_POWER = np.cumprod(_POWER, dtype=_U)
_INVERSE = np.full(BLOCK_BYTES + 1, pow(_BASE, -1, 1 << 64), _U)
_INVERSE[0] = 1
_INVERSE = np.cumprod(_INVERSE, dtype=_U)
_PLACE = seeds(64, 2) | _U(1)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each value starts (one more entry than values).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values of at most ``limit`` bytes together, or of one longer value."""
    at = 0
    while at < len(starts) - 1:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
        yield at, to
        at = to


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in at most ``BLOCK_BYTES`` bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[0::2], edges[1::2]
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * _POWER[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * _INVERSE[start] + (end - start).astype(_U))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and where each text's words start."""
    if len(starts) == 2 and len(data) > BLOCK_BYTES - 1:
        return _long_text(data)
    spaced = np.insert(data, starts[1:-1], 32)
    begin, hashes = _hash_words(spaced)
    return hashes, np.append(np.searchsorted(begin, starts[:-1] + np.arange(len(starts) - 1)), len(begin))


def _long_text(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one long text, a block at a time, each cut at white space."""
    found, at = [], 0
    while at < len(data):
        to = min(len(data), at + BLOCK_BYTES)
        if to < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
            else:  # one word longer than a block: hash it from its blocks' hashes
                gaps = np.flatnonzero(_SPACE[data[to:]])
                to = to + int(gaps[0]) if len(gaps) else len(data)
                parts = [_hash_words(data[i : min(i + BLOCK_BYTES, to)])[1] for i in range(at, to, BLOCK_BYTES)]
                value = _U(len(parts))
                for part in parts:
                    value = mix(np.array([value]) * _PLACE[0] + part[:1])[0]
                found.append(np.array([value], _U))
                at = to
                continue
        found.append(_hash_words(data[at:to])[1])
        at = to
    hashes = np.concatenate(found) if found else np.empty(0, _U)
    return hashes, np.array([0, len(hashes)])


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's runs start.

    A text with fewer words gives one shingle of all its words; one without words gives none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(starts[:-1] - out[:-1], runs) + np.arange(out[-1])
    padded = np.concatenate([words, np.zeros(width, _U)])
    value = np.zeros(out[-1], _U)
    for i in range(width):
        value += padded[first + i] * _PLACE[i]
    for doc in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[starts[doc] : starts[doc + 1]]
        value[out[doc]] = (own * _PLACE[: len(own)]).sum(dtype=_U) + _U(len(own))
    return mix(value), out


def text_shingles(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: its range of rows, its shingle hashes and where each text's start."""
    data, starts = buffers(column)
    for at, to in blocks(starts, BLOCK_BYTES // 2):
        words, begin = word_hashes(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])
        yield at, to, *shingle_hashes(words, begin, width)

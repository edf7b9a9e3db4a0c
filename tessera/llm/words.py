"""Hashes of words and word shingles over Arrow batches of texts.

Words are runs of bytes other than space and tab to carriage return, with A to
Z lower-cased.  Hashing is vectorised over a whole batch of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE = 5
# Bytes hashed at once; a piece ends between words and grows only for a longer word.
_PIECE = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_TURN = np.random.default_rng(8).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(_INVERSE, _PIECE + 1)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the n+1 offsets of its texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8))[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and n+1 offsets of the texts' first words."""
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):
            stops = np.flatnonzero(_SPACE[data[at:end]] | edges[at + 1 : end + 1])
            while not len(stops) and end < len(data):
                last, end = end, min(end + _PIECE, len(data))
                stops = np.flatnonzero(_SPACE[data[last:end]] | edges[last + 1 : end + 1]) + (last - at)
            end = at + int(stops[-1]) + 1 if len(stops) else len(data)
        piece, n = data[at:end], end - at
        up, down = (_UP, _DOWN) if n <= _PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
        inside = ~_SPACE[piece]
        begins = inside & np.r_[True, ~inside[:-1]] | inside & edges[at:end]
        ends = inside & np.r_[~inside[1:], True] | inside & edges[at + 1 : end + 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        total = np.cumsum(_VALUE[piece] * up[:n])
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        hashes.append(mixed((total[last] - before) * down[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``length`` words (SHINGLE at most) of a text,
    repeats included, and the n+1 offsets of the texts.  A text of fewer words has one shingle, the
    whole sequence; a text without words has none."""
    counts = np.diff(offsets)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out = np.r_[0, np.cumsum(sizes)]
    text = np.repeat(np.arange(len(counts)), sizes)
    first = offsets[text] + np.arange(out[-1]) - out[text]
    padded = np.r_[words, np.zeros(SHINGLE, np.uint64)]
    total = np.minimum(counts, length)[text].astype(np.uint64)
    for k in range(length):
        total += np.where(k < counts[text], padded[first + k], np.uint64(0)) * _TURN[k]
    return mixed(total), out


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, offsets = shingle_hashes(*word_hashes(*text_buffers(texts)))
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def slices(batches, byte_col: str, limit: int = 4 << 20, rows: int = 1 << 62):
    """Cuts record batches so that each holds about ``limit`` bytes of text (or one
    row) and at most ``rows`` rows."""
    for batch in batches:
        sizes = np.diff(text_buffers(batch[byte_col])[1])
        start, held = 0, 0
        for i, n in enumerate(sizes):
            if held and held + n > limit or i - start == rows:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)

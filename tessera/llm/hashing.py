"""Vectorised hashing of words and word shingles over whole Arrow batches of text.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; the letters A-Z count as a-z.  A word's hash is a
polynomial over random per-byte values modulo 2**64, so a batch needs a few
NumPy passes and no Python loop over words.  Equal words always get equal
hashes; different ones collide with a probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the size of the temporary arrays.
BLOCK = 1 << 20
#: Bytes of text in one slice of rows; a longer text forms a slice of its own.
SLICE = 4 << 20
#: Rows in one slice at most, so that a row's number in it fits 16 bits.
SLICE_ROWS = (1 << 16) - 1

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C13
_ROLES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (1 << 64) - 1, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, BLOCK)
_INV = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of bounded size.

    Yields (first row, end row, UTF-8 bytes, row offsets into them); null texts
    are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    raw = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(raw[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of consecutive texts.

    Returns the words' hashes, their start bytes, and for each text the index
    of its first word (one more entry than texts).
    """
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            # The next block starts with a word, so a word longer than a block is always cut alike.
            cut = np.flatnonzero(_SPACE[data[at:end]] | first[at + 1 : end + 1])
            if len(cut):
                end = at + int(cut[-1]) + 1
        part = data[at:end]
        space = _SPACE[part]
        begins = ~space
        begins[1:] &= space[:-1] | first[at + 1 : end]
        # A word longer than a block goes on from the one before.
        goes_on = bool(at and begins[0] and not first[at] and not _SPACE[data[at - 1]])
        begins[0] &= not goes_on
        where = np.flatnonzero(begins)
        values = _BYTE[part] * _POW[: len(part)]
        if goes_on:
            stop = int(where[0]) if len(where) else len(part)
            tail = np.add.reduce(values[:stop], dtype=np.uint64)
            hashes[-1][-1:] = mix(hashes[-1][-1:]) + tail
        if len(where):
            hashes.append(np.add.reduceat(values, where) * _INV[where])
            starts.append(where + at)
        at = end
    words = mix(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    begin = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return words, begin, np.searchsorted(begin, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words within each text.

    A text with fewer words, but at least one, has its whole sequence as one
    shingle.  Returns the hashes in text order and each text's bounds in them.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    total = np.concatenate([[0], np.cumsum(sizes)])
    start = np.repeat(bounds[:-1] - total[:-1], sizes) + np.arange(total[-1])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = padded[start] * _ROLES[0]
    for k in range(1, width):
        out += padded[start + k] * _ROLES[k]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        n = int(counts[row])
        own = words[bounds[row] : bounds[row + 1]] * _ROLES[:n]
        out[total[row]] = np.bitwise_xor.reduce(own) ^ _ROLES[32 + n % 32]
    return mix(out), total


def run_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the runs of words that begin at ``starts`` and reach up to the next one."""
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return np.add.reduceat(words * _POW[place % BLOCK], starts)


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash the sequences of ``hashes`` from each of ``first`` to the one of ``last``, which may overlap."""
    hashes = mix(hashes)
    out, going = hashes[first], np.flatnonzero(first < last)
    at = first[going]
    while len(going):
        at = at + 1
        out[going] = out[going] * np.uint64(_BASE) + hashes[at]
        more = at < last[going]
        going, at = going[more], at[more]
    return mix(out)

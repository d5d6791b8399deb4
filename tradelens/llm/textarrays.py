"""Vectorised text features on Arrow string columns.

Functions here work on the UTF-8 bytes of many texts at once. A column is cut
into chunks of about one megabyte, so the working memory of a task does not
depend on the batch size; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Most texts in a chunk, so that row numbers fit 12 bits.
CHUNK_ROWS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: True for the bytes of words that are divided by white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: True for ASCII letters and for every byte of a non-ASCII character.
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, lower-cased bytes, row offsets) of successive runs of rows; null reads as empty."""
    column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, row + CHUNK_ROWS, len(column))
        yield row, _LOWER[data[offsets[row]:offsets[end]]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each maximal run of ``inside`` bytes; runs end where their text ends."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    mask = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = mask.copy()
    start[1:] &= ~mask[:-1] | edge[1:-1]
    end = mask.copy()
    end[:-1] &= ~mask[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, the same wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(sums))[starts])


def shingle_hashes(word_hashes: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of each distinct run of ``size`` words, sorted by row and hash.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    if not len(word_hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.bincount(rows, minlength=n_rows)
    total = np.zeros(len(word_hashes), np.uint64)
    for k in range(size):
        shifted = np.zeros(len(word_hashes), np.uint64)
        shifted[:len(word_hashes) - k] = word_hashes[k:]
        if k:  # words of the next text don't count
            same = np.zeros(len(word_hashes), bool)
            same[:-k] = rows[k:] == rows[:-k]
            shifted[~same] = 0
        total = (total + shifted) * np.uint64(_BASE)
    first = np.cumsum(counts) - counts
    place = np.arange(len(rows)) - first[rows]
    keep = place <= np.maximum(counts[rows] - size, 0)
    total, rows = mix(total[keep]), rows[keep]
    order = np.argsort(total)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]  # 16 bits sort in linear time
    total, rows = total[order], rows[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    return total[new], rows[new]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column of ``counts`` values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


#: Size of a membership filter: 2**24 bits, two megabytes, whatever it is built from.
FILTER_BITS = 24


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in the set; never false for a value that is."""
    slot = values & (1 << FILTER_BITS) - 1
    return (bits[slot >> 5] >> (slot & 31).astype(np.uint32) & 1).astype(bool)

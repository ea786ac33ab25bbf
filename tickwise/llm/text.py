"""Word rules and vectorised hashing shared by the text operators.

A batch of texts arrives from Arrow as one byte buffer with row offsets. The
helpers here find and hash the words of all rows of a slice at once, so the
cost per document is a few array operations and no Python loop over words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITESPACE = " \t\n\x0b\x0c\r"

#: Lower-cases the bytes A-Z and leaves all others.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

#: Bytes of words that white space separates.
SPACED = np.array([chr(b) not in WHITESPACE for b in range(256)])

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Text bytes hashed at once; one longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_VALUES[list(UPPER.encode())] = _VALUES[list(UPPER.lower().encode())]
_STEPS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ascii_lower(column: Column) -> Column:
    """``column`` with A-Z lower-cased and every other letter as it is. Pure
    ASCII values take the faster built-in, which agrees on them."""
    return F.when(F.length(column) == F.octet_length(column), F.lower(column)).otherwise(
        F.translate(column, UPPER, UPPER.lower())
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def utf8_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive rows holding about
    ``SLICE_BYTES`` of text; null texts count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, ignoring A-Z case, and the row of each
    word. Words are maximal runs of ``word_bytes`` within a row."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    size = 1 << int(len(data)).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every row of a slice, as ``(hashes, bounds)``:
    row i has the ascending hashes ``hashes[bounds[i]:bounds[i + 1]]``. A row
    of fewer words than ``width`` has its whole word sequence as one shingle;
    a row without words has none."""
    words, row = word_hashes(data, offsets, word_bytes)
    rows = len(offsets) - 1
    counts = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(counts)])
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(rows), n)
    start = first[owner] + np.arange(bounds[-1]) - bounds[owner]
    hashes = np.zeros(len(start), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    short = counts[owner] < width
    for k in range(width):
        part = padded[start + k] * _STEPS[k]
        if short.any():
            part[short & (k >= counts[owner])] = 0
        hashes += part
    hashes = mix(hashes)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1:
            hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][n > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], kept[bounds]


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums of every row's hashes. Rows with equal sets have equal
    sums; other rows share both by accident only."""
    sums = []
    for values in (hashes, hashes * (hashes >> np.uint64(32))):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        sums.append((running[bounds[1:]] - running[bounds[:-1]]).view(np.int64))
    return sums[0], sums[1]

"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes marks boundaries by content alone, so
an edit moves only the boundaries near it. Each piece between boundaries gives
one character of a signature. A fingerprint is ``block:signature:signature``:
the pieces at a block size 2**block, chosen so that at most 64 boundaries
remain, and at twice that size. Fingerprints compare by edit distance wherever
they hold signatures of one block size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickwise.llm.text import mix

WINDOW = 7
PIECES = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in range(WINDOW)]


def fingerprint(text: bytes) -> str:
    """Fingerprint of one text; an empty text has two empty signatures."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    rolling = np.zeros(len(data), np.uint64)
    for k in range(min(WINDOW, len(data))):
        rolling[k:] += data[: len(data) - k] * _FACTORS[k]
    rolling = mix(rolling)
    low = rolling & (~rolling + np.uint64(1))
    levels = np.where(rolling == 0, 64, np.frexp(low.astype(np.float64))[1] - 1)
    remaining = np.cumsum(np.bincount(levels, minlength=66)[::-1])[::-1]
    block = int(np.argmax(remaining <= PIECES))
    return f"{block}:{_signature(rolling, levels, block)}:{_signature(rolling, levels, block + 1)}"


def _signature(rolling: np.ndarray, levels: np.ndarray, block: int) -> str:
    """One character for each piece that ends at a boundary or the text's end."""
    if len(rolling) == 0:
        return ""
    ends = np.flatnonzero(levels >= block) + 1
    starts = np.concatenate([[0], ends[ends < len(rolling)]])
    pieces = mix(np.add.reduceat(rolling, starts)) >> np.uint64(58)
    return ALPHABET[pieces.astype(np.int64)].tobytes().decode()


@F.arrow_udf(StringType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text of a column; null counts as empty."""
    return pa.array([fingerprint(text.encode()) for text in texts.fill_null("").to_pylist()], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """Similarity of two fingerprints from 0 to 1: one less the edit distance
    of their signatures over the longer one's length, at the best block size
    that both hold; 0 if they hold none. Equal fingerprints have 1, null
    fingerprints null."""
    left, right = F.split(a, ":"), F.split(b, ":")

    def at(i: int, j: int) -> Column:
        x, y = left[i + 1], right[j + 1]
        close = 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))
        return F.when(left[0].cast("int") + i == right[0].cast("int") + j, close).otherwise(0.0)

    return F.when(a == b, 1.0).when(
        a.isNotNull() & b.isNotNull(), F.greatest(at(0, 0), at(1, 1), at(0, 1), at(1, 0))
    )

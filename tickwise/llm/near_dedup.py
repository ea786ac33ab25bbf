"""Near-duplicate documents by HyperMinHash sketches.

One hash of every shingle deals it to one of 128 registers. A register keeps
its smallest hash in compressed form: the count of leading zeros and the next
ten bits. Four registers fill one 64-bit band. Bands propose pairs, the sketch
estimates their Jaccard similarity with the expected share of accidental
register matches taken off, and full shingle sets decide.

A short text fills only one or two registers of a band, too few bits to tell
many texts apart: unlike ones would meet by chance, with the square of the
corpus. The keys by which bands meet therefore keep more mantissa bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.linking import similar_groups
from tickwise.llm.text import SPACED, mix, set_keys, shingle_sets, utf8_slices
from tickwise.session import checkpointed

INDEX_BITS = 7
REGISTERS = 1 << INDEX_BITS
MANTISSA_BITS = 10
KEY_MANTISSA_BITS = 48
BANDS = REGISTERS // 4
_REST_BITS = 64 - INDEX_BITS

#: Chance that the registers of two disjoint sets of equal size agree, times
#: 2**MANTISSA_BITS, from the HyperMinHash paper (Yu and Weber, 2017).
ACCIDENT = 0.1699


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Registers (rows x REGISTERS, uint16) of ascending hash sets, where 0 marks
    an empty one, and the keys of their bands (rows x BANDS, int64), where 0
    marks a band without any register."""
    rows = len(bounds) - 1
    out = np.zeros((rows, REGISTERS), np.uint16)
    keys = np.zeros((rows, BANDS), np.uint64)
    if len(hashes) == 0:
        return out, keys.view(np.int64)
    register = (hashes >> np.uint64(_REST_BITS)).astype(np.int64)
    smallest = np.ones(len(hashes), bool)
    smallest[1:] = register[1:] != register[:-1]
    smallest[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(smallest)
    row, register = np.searchsorted(bounds, at, side="right") - 1, register[at]
    rest = hashes[at] & np.uint64((1 << _REST_BITS) - 1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.clip(_REST_BITS - exponent, 0, 62)
    mantissa = np.maximum(2 * fraction - 1, 0)
    out[row, register] = 1 + (zeros << MANTISSA_BITS) + (mantissa * (1 << MANTISSA_BITS)).astype(np.int64)
    longer = (register << 54) + (zeros << KEY_MANTISSA_BITS) + (mantissa * (1 << KEY_MANTISSA_BITS)).astype(np.int64)
    np.add.at(keys, (row, register // (REGISTERS // BANDS)), mix(longer.view(np.uint64)))
    return out, keys.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of pairs of sketches given as bands."""
    a, b = (np.ascontiguousarray(x).view(np.uint16) for x in (a, b))
    used = np.count_nonzero(a | b, axis=1)
    same = np.count_nonzero((a == b) & (a != 0), axis=1)
    ratio = size_a / np.maximum(size_b, 1)
    accident = ACCIDENT / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.clip((same / np.maximum(used, 1) - accident) / (1 - accident), 0, 1)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                hashes, bounds = shingle_sets(data, offsets, SPACED, width)
                sums = set_keys(hashes, bounds)
                registers, keys = sketch(hashes, bounds)
                starts = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(bounds) - 1),
                        batch["text_key"].slice(first, len(bounds) - 1),
                        pa.array(np.diff(bounds), pa.int64()),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(starts, pa.array(registers.view(np.int64).ravel())),
                        pa.ListArray.from_arrays(starts, pa.array(keys.ravel())),
                    ],
                    ["doc_id", "text_key", "size", "sum", "turned", "sketch", "keys"],
                )

    columns = "doc_id bigint, text_key bigint, size bigint, sum bigint, turned bigint, sketch array<bigint>, keys array<bigint>"
    return _keyed(docs.select("doc_id", "text")).mapInArrow(sketches, columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text, which with the doc_id finds a row again
    even if that is null or repeated."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _placed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicates`` with the ``text_key`` of their text."""
    sketches = checkpointed(_sketched(docs, width), "sketches")

    def texts_of(wanted: DataFrame) -> DataFrame:
        keyed = _keyed(docs.select("doc_id", "text"))
        return keyed.join(wanted, _same_row(keyed, wanted["place"])).select("item", "text").dropDuplicates(["item"])

    groups = similar_groups(sketches, ["doc_id", "text_key"], texts_of, estimate, REGISTERS, SPACED, width, percent)
    own = F.coalesce("group.doc_id", "doc_id")
    return sketches.join(groups, ["size", "sum", "turned"], "left").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"),
    )


def _same_row(keyed: DataFrame, place: Column) -> Column:
    return keyed["doc_id"].eqNullSafe(place["doc_id"]) & (keyed["text_key"] == place["text_key"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id`` bigint, ``text``) whose sets of ``width``-word
    shingles share at least ``percent`` percent of their union, directly or
    through others.

    Words are separated by white space; A-Z case is ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (whether that is the row's own).
    A text of fewer words than ``width`` counts as one shingle. Null, empty and
    blank texts have no shingles, form no group and are kept. Rows without a
    doc_id join groups but are kept only if nothing else in the group has one.
    Other columns are ignored. Repeated rows with one doc_id all stay.
    """
    return _placed(docs, width, percent).drop("text_key")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all columns.
    Rows without a doc_id and rows that repeat one are judged by their text."""
    dropped = _placed(docs, width, percent).filter("not kept").select(F.struct("doc_id", "text_key").alias("place"))
    keyed = _keyed(docs)
    return keyed.join(dropped, _same_row(keyed, dropped["place"]), "left_anti").select(docs.columns)

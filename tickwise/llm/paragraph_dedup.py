"""Passages that documents share, by MinHash banding of their paragraphs.

Every paragraph (a line of text) gets a MinHash signature of its five-word
shingles. Bands are tuned so that a pair of the similarity asked for is missed
less than once in 10,000. Colliding paragraphs are confirmed on full shingle
sets, and linked ones form clusters, of which one copy stays.

A passage may also lie inside longer paragraphs or run over several short lines.
So runs of words are compared too, whatever the lines: in every ``WINDOW``
consecutive runs the one with the smallest hash is taken, which depends on its
words alone, and equal runs of several documents join into stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.linking import similar_groups
from tickwise.llm.text import SPACED, mix, set_keys, shingle_sets, utf8_slices, word_hashes
from tickwise.session import checkpointed

ROWS = 4

#: Consecutive runs of words of which one is compared. With runs of 14 words, any
#: 25 words that texts share hold one; passages of 50 words or more that share 80
#: percent of their shingles have 25 such words between two edits.
WINDOW = 12

_SEEDS = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def tune_bands(similarity: float, miss: float = 1e-4) -> int:
    """Bands of ``ROWS`` hashes that let a pair of this similarity agree in none
    with a probability of at most ``miss``."""
    return int(np.ceil(np.log(miss) / np.log1p(-(similarity**ROWS))))


def signatures(hashes: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """MinHash signatures (rows x bands, int64); a band packs the top 16 bits
    of ``ROWS`` minima. All rows must have hashes."""
    out = np.zeros((len(bounds) - 1, ROWS * bands), np.uint16)
    for k in range(ROWS * bands):
        minima = np.minimum.reduceat(hashes * _SEEDS[k], bounds[:-1]) if len(out) else np.zeros(0, np.uint64)
        out[:, k] = (minima * _SEEDS[-1]) >> np.uint64(48)
    return np.where(out.view(np.int64) == 0, 1, out.view(np.int64))


def agreement(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity: the share of equal minima."""
    return np.mean(np.ascontiguousarray(a).view(np.uint16) == np.ascontiguousarray(b).view(np.uint16), axis=1)


def chosen_runs(words: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs of ``length`` words to compare, given
    the hash and the document of every word."""
    windows = len(words) - length - WINDOW + 2
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = _SEEDS[:length]
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        runs += words[k : k + len(runs)] * steps[k]
    runs = mix(runs)
    smallest = np.arange(windows)
    for k in range(1, WINDOW):
        other = np.arange(k, k + windows)
        smallest = np.where(runs[other] < runs[smallest], other, smallest)
    at = np.unique(smallest[doc[:windows] == doc[length + WINDOW - 2 :]])
    return at, runs[at].view(np.int64)


def _shared_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Runs of ``length`` words that several documents hold, one row each:
    ``doc_id``, ``start`` (word number), ``paragraph`` and ``last_paragraph`` of
    its first and last word, and ``first``, its smallest occurrence."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in utf8_slices(batch["text"]):
                breaks = np.flatnonzero(data == 10) + 1
                starts = np.unique(np.concatenate([offsets, breaks]))
                words, line = word_hashes(data, starts, SPACED)
                doc_of_line = np.searchsorted(offsets, starts[:-1], side="right") - 1
                number = np.searchsorted(breaks, starts[:-1], side="right") - np.searchsorted(breaks, offsets[doc_of_line], side="right")
                doc = doc_of_line[line]
                at, keys = chosen_runs(words, doc, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + doc[at]]),
                        pa.array(at - np.searchsorted(doc, doc[at])),
                        pa.array(number[line[at]].astype(np.int32)),
                        pa.array(number[line[at + length - 1]].astype(np.int32)),
                        pa.array(keys),
                    ],
                    ["doc_id", "start", "paragraph", "last_paragraph", "key"],
                )

    found = checkpointed(
        docs.mapInArrow(runs, "doc_id bigint, start bigint, paragraph int, last_paragraph int, key bigint"), "runs"
    )
    shared = (
        found.groupBy("key")
        .agg(F.min(F.struct("doc_id", "start", "paragraph")).alias("first"), F.max("doc_id").alias("last"))
        .filter("last != first.doc_id")
        .drop("last")
    )
    return found.join(shared, "key").drop("key")


def _joined(runs: DataFrame, length: int) -> DataFrame:
    """Overlapping or adjoining runs that repeat one place, as one row with
    ``start`` and ``end``."""
    same = ["doc_id", "first_doc_id", "shift"]
    along = Window.partitionBy(*same).orderBy("start")
    placed = runs.withColumn("first_doc_id", F.col("first.doc_id")).withColumn("shift", F.col("start") - F.col("first.start"))
    apart = F.coalesce(F.col("start") > F.lag("start").over(along) + length, F.lit(True)).cast("int")
    return (
        placed.withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(along))
        .groupBy(*same, "stretch")
        .agg(
            F.min("paragraph").alias("paragraph"),
            F.min("first.paragraph").alias("first_paragraph"),
            F.min("start").alias("start"),
            (F.max("start") + length).alias("end"),
            F.first("removed").alias("removed"),
        )
        .select("doc_id", "paragraph", "first_doc_id", "first_paragraph", "removed", "start", "end")
    )


def repeated_paragraphs(docs: DataFrame, width: int = 5, percent: int = 80, min_shingles: int = 10) -> DataFrame:
    """Passages of ``docs`` (``doc_id`` bigint, ``text``) that recur in other
    documents, exactly or with at least ``percent`` percent of their
    ``width``-word shingles in common, directly or through others.

    One row per occurrence: ``doc_id``, ``paragraph`` (line number from 0),
    ``first_doc_id`` and ``first_paragraph`` (the smallest occurrence of the
    cluster, which stays) and ``removed`` (all others). ``start`` and ``end`` are
    null if the whole paragraph recurs. Otherwise only the words from ``start``
    to before ``end`` do, counted from 0 in the text; they begin in ``paragraph``
    and may run over several. Such a stretch has at least the words of
    ``min_shingles`` shingles and may end up to ``WINDOW`` words short of the
    passage on either side. Stretches inside removed paragraphs are left out. Words are separated by
    white space; A-Z case is ignored. Paragraphs of fewer than ``min_shingles``
    distinct shingles are too short to tell, and repeats within one document
    alone don't count. Null and empty texts have no paragraphs. Rows without a
    doc_id are left out. Other columns are ignored.
    """
    bands = tune_bands(percent / 100)

    def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in utf8_slices(batch["text"]):
                breaks = np.flatnonzero(data == 10) + 1
                starts = np.unique(np.concatenate([offsets, breaks]))
                hashes, bounds = shingle_sets(data, starts, SPACED, width)
                doc = np.searchsorted(offsets, starts[:-1], side="right") - 1
                number = np.searchsorted(breaks, starts[:-1], side="right") - np.searchsorted(breaks, offsets[doc], side="right")
                kept = np.flatnonzero(np.diff(bounds) >= min_shingles)
                if len(kept) == 0:
                    continue
                chosen = np.repeat(np.diff(bounds) >= min_shingles, np.diff(bounds))
                bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[kept])])
                hashes = hashes[chosen]
                flat = signatures(hashes, bounds, bands).ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + doc[kept]]),
                        pa.array(number[kept].astype(np.int32)),
                        pa.array(np.diff(bounds)),
                        *map(pa.array, set_keys(hashes, bounds)),
                        pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, bands, dtype=np.int32), pa.array(flat)),
                    ],
                    ["doc_id", "paragraph", "size", "sum", "turned", "sketch"],
                )

    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sketches = checkpointed(
        docs.mapInArrow(paragraphs, "doc_id bigint, paragraph int, size bigint, sum bigint, turned bigint, sketch array<bigint>"),
        "paragraphs",
    )

    def texts_of(wanted: DataFrame) -> DataFrame:
        line = F.get(F.split("text", "\n"), F.col("paragraph"))
        return docs.join(wanted.select("item", "place.*"), "doc_id").select("item", line.alias("text")).dropDuplicates(["item"])

    same = ["size", "sum", "turned"]
    groups = similar_groups(sketches, ["doc_id", "paragraph"], texts_of, agreement, ROWS * bands, SPACED, width, percent)
    members = sketches.select("doc_id", "paragraph", *same).join(groups, same)
    shared = (
        members.groupBy(F.col("group.doc_id").alias("first_doc_id"), F.col("group.paragraph").alias("first_paragraph"))
        .agg(F.max("doc_id").alias("last"))
        .filter("last != first_doc_id")
        .drop("last")
    )
    whole = checkpointed(
        members.select("doc_id", "paragraph", F.col("group.doc_id").alias("first_doc_id"), F.col("group.paragraph").alias("first_paragraph"))
        .join(shared, ["first_doc_id", "first_paragraph"])
        .select(
            "doc_id", "paragraph", "first_doc_id", "first_paragraph",
            ((F.col("doc_id") != F.col("first_doc_id")) | (F.col("paragraph") != F.col("first_paragraph"))).alias("removed"),
        ),
        "repeated-paragraphs",
    )
    length = width + min_shingles - 1
    inside = whole.select("doc_id", "paragraph", F.col("paragraph").alias("last_paragraph"), F.col("removed").alias("covered")).distinct()
    runs = (
        _shared_stretches(docs, length)
        .withColumn("removed", (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
        .join(inside, ["doc_id", "paragraph", "last_paragraph"], "left")
        .filter("covered is null or (removed and not covered)")
    )
    nowhere = F.lit(None).cast("bigint")
    return whole.withColumn("start", nowhere).withColumn("end", nowhere).unionByName(_joined(runs, length))

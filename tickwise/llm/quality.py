"""Text quality by nearest neighbours in a latent-semantic space.

A document's features are the counts of its byte trigrams, hashed to a fixed
number of columns, and of words that follow themselves. They are damped,
weighted by rarity and normalised. A truncated
singular value decomposition of labelled documents gives the latent space. The
labelled vectors are few and broadcast; every document is compared with all of
them in one matrix product per block, and the labels of its nearest neighbours
vote, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.text import SPACED, utf8_slices, word_hashes

COLUMNS = 2048
DIMENSIONS = 64
NEIGHBOURS = 15

#: Weight of the column of repeated words, against one of many trigrams.
REPEATS = 3

#: Documents whose features are held at once.
BLOCK = 512


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Damped counts (rows x COLUMNS + 1) of consecutive rows, in blocks: hashed
    trigrams, and in the last column words that equal the one before."""
    for _, data, offsets in utf8_slices(texts):
        words, owner = word_hashes(data, offsets, SPACED)
        repeats = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
        repeats = np.log1p(np.bincount(repeats, minlength=len(offsets) - 1).astype(np.float32))
        for a in range(0, len(offsets) - 1, BLOCK):
            ends = offsets[a : a + BLOCK + 1]
            part, ends = data[ends[0] : ends[-1]].astype(np.uint32), ends - ends[0]
            rows = len(ends) - 1
            out = np.zeros((rows, COLUMNS + 1), np.float32)
            out[:, -1] = REPEATS * repeats[a : a + rows]
            if len(part) < 3:
                yield out
                continue
            codes = (part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]) * np.uint32(2654435761)
            columns = (codes ^ codes >> np.uint32(15)) * np.uint32(2246822519) >> np.uint32(33 - COLUMNS.bit_length())
            row = np.repeat(np.arange(rows), np.diff(ends))
            inside = row[:-2] == row[2:]
            counts = np.bincount((row[:-2] * COLUMNS + columns)[inside], minlength=rows * COLUMNS)
            out[:, :-1] = np.log1p(counts.reshape(rows, COLUMNS))
            yield out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _latent_space(features: np.ndarray) -> np.ndarray:
    """Columns x dimensions: the leading right singular vectors, by subspace
    iteration from a fixed start, of features weighted by rarity."""
    rarity = np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0))) + 0.1
    weighed = _unit(features * rarity)
    basis = np.random.default_rng(3).standard_normal((features.shape[1], DIMENSIONS))
    for _ in range(6):
        basis, _ = np.linalg.qr(weighed.T @ (weighed @ basis))
    return (rarity[:, None] * basis).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> Callable[[Column | str], Column]:
    """A function that maps a text column to a score from 0 to 1: the weighted
    share of label 1 among the nearest labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other rows are left out)
    of some ``docs`` (``doc_id``, ``text``). The space and the voters come from
    at most ``max_documents`` of them, so the model's size is bounded. Null and
    empty texts resemble nothing and score the mean label, as does every text
    if there are no labels (then 0.5).
    """
    spark = docs.sparkSession

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for block in text_features(texts) for row in block], pa.binary())

    sample = labelled_sample(docs, labels, max_documents)
    rows = sample.select("doc_id", "label", features("text").alias("features")).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["features"]))
    labels = np.array([row["label"] for row in rows], np.float32)
    mean = float(labels.mean()) if rows else 0.5
    known = np.stack([np.frombuffer(row["features"], np.float16) for row in rows]).astype(np.float32) if rows else np.zeros((0, COLUMNS + 1), np.float32)
    space = _latent_space(known) if rows else np.zeros((COLUMNS + 1, DIMENSIONS), np.float32)
    model = spark.sparkContext.broadcast((space, _unit(known @ space), labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        space, voters, labels = model.value
        out = []
        for block in text_features(texts):
            scores = np.full(len(block), mean)
            full = np.flatnonzero(block.any(axis=1)) if len(labels) else []
            if len(full):
                near = _unit(block[full] @ space) @ voters.T
                k = min(NEIGHBOURS, len(labels))
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6)
                scores[full] = (weight * labels[best]).sum(axis=1) / weight.sum(axis=1)
            out.append(np.clip(scores, 0, 1))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score

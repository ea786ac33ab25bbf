"""Linking similar texts: banded sketches propose pairs, exact shingle sets
decide, and links join into components.

The input is a table of *items*, one per distinct shingle set, with a sketch:
an array of bigint bands, each packing a few registers, and an array of one key
for each band, where 0 marks a band without any register. Items that agree in
the key of a band meet in its bucket. Sets too small to share enough with any
other set meet nobody. A bucket may hold
a large share of all items, so its pairs are never listed. Instead

1. every member is paired with the bucket's smallest item only; pairs whose
   sketches look similar enough join into *families*, and those confirmed on
   full sets into *components*;
2. in buckets that still hold several families, members of different families
   are compared by their sketches in blocks of bounded size, and families that
   look similar enough join;
3. within a family, members of different components are compared on full sets,
   again in blocks.

Members of one component need no further comparison, since a link between them
changes nothing. So the components equal those of all pairs of each bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.text import shingle_sets, utf8_slices
from tickwise.session import checkpointed

#: Members of a bucket, or shingles of a family, that one block holds.
BLOCK_ITEMS = 1000
BLOCK_SHINGLES = 400_000

Estimate = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def tune_bands(similarity: float, registers: int, miss: float = 1e-6) -> int:
    """Registers to a band: the most that still let a pair of the given
    similarity agree in no band with a probability of at most ``miss``. More
    registers to a band mean fewer dissimilar pairs. Bands hold 1, 2 or 4."""
    for rows in (4, 2, 1):
        if (1 - similarity**rows) ** (registers // rows) <= miss:
            return rows
    raise ValueError("too few registers for this similarity")


def least_estimate(similarity: float, registers: int, miss: float = 1e-5) -> float:
    """The share of equal registers below which a pair may be dropped unconfirmed:
    a pair of the given similarity falls below it with a probability of at most
    ``miss``. It lies half a register under the last count that must stay."""
    below = 0.0
    for equal in range(registers + 1):
        below += math.comb(registers, equal) * similarity**equal * (1 - similarity) ** (registers - equal)
        if below > miss:
            return (equal - 0.5) / registers
    return 1 - 0.5 / registers


def _matrix(bands: pa.Array) -> np.ndarray:
    flat = bands.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(bands), -1) if len(bands) else flat.reshape(0, 0)


def _estimated(pairs: DataFrame, items: DataFrame, estimate: Estimate, least: float) -> DataFrame:
    """Pairs (a, b) whose sketches estimate at least ``least``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                got = estimate(_matrix(batch["sketch_a"]), _matrix(batch["sketch_b"]), batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(got >= least))

    side = lambda x: items.select(F.col("item").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("size").alias(f"size_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a bigint, b bigint")


def _sets(texts: pa.Array, word_bytes: np.ndarray, width: int) -> list[np.ndarray]:
    out = []
    for _, data, offsets in utf8_slices(texts):
        hashes, bounds = shingle_sets(data, offsets, word_bytes, width)
        out += [hashes[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
    return out


def _confirmed(pairs: DataFrame, texts: DataFrame, word_bytes: np.ndarray, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets share at least ``percent`` percent
    of their union, as edges (node, near)."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(_sets(batch["text_a"], word_bytes, width), _sets(batch["text_b"], word_bytes, width)):
                both = np.concatenate([a, b])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["node", "near"]).filter(pa.array(similar, pa.bool_()))

    side = lambda x: texts.select(F.col("item").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "node bigint, near bigint")


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` copied to every pair (low, high) of blocks that their own
    block, ``part`` of ``blocks``, takes part in."""
    return (
        members.withColumn("part", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("*", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
        .drop("with", "blocks")
    )


def _within_families(members: DataFrame, word_bytes: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links between different components of a family, as edges (node, near):
    enough of them to join all components that are linked. ``members`` has
    family, blocks, item, component, text."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        sides = [cell[cell["part"] == cell[side].iloc[0]] for side in ("low", "high")]
        found = []
        if len(sides[0]) and len(sides[1]):
            first, second = (_sets(pa.array(side["text"], pa.string()), word_bytes, width) for side in sides)
            owner_a, owner_b = (side["component"].to_numpy().copy() for side in sides)
            ids = sides[1]["item"].to_numpy()
            known, at = np.unique(np.concatenate(second), return_inverse=True)
            sizes = np.array([len(x) for x in second])
            starts = np.cumsum(sizes) - sizes
            for k, (item, own) in enumerate(zip(sides[0]["item"], first)):
                if (owner_b == owner_a[k]).all():
                    continue
                held = np.zeros(len(known), bool)
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                held[place[known[place] == own]] = True
                shared = np.add.reduceat(held[at], starts, dtype=np.int64)
                similar = 100 * shared >= percent * (len(own) + sizes - shared)
                for other in np.flatnonzero(similar):
                    if owner_b[other] != owner_a[k]:
                        found.append((item, ids[other]))
                        old = owner_b[other]
                        owner_b[owner_b == old] = owner_a[k]
                        owner_a[owner_a == old] = owner_a[k]
        return pd.DataFrame(found, columns=["node", "near"], dtype="int64")

    return _dealt(members).groupBy("family", "low", "high").applyInPandas(compare, "node bigint, near bigint")


def _unlike(family: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of different families in a cell; where the cell
    holds two blocks, only pairs between them. The largest family's members
    are never paired with each other, not even to drop the pair afterwards."""
    names, at, counts = np.unique(family, return_inverse=True, return_counts=True)
    largest = at == np.argmax(counts)
    left = np.repeat(np.flatnonzero(~largest), len(family))
    right = np.tile(np.arange(len(family)), len(family) - int(largest.sum()))
    wanted = (family[left] != family[right]) & (largest[right] | (left < right))
    if part.min() != part.max():
        wanted &= part[left] != part[right]
    return left[wanted], right[wanted]


def _across_families(members: DataFrame, estimate: Estimate, least: float) -> DataFrame:
    """Edges (node, near) that join all families with members in one bucket
    estimated at ``least`` or more; a family that is joined already gives no
    further edge in a block. ``members`` has band, key, blocks, item, family,
    size, sketch. Most buckets are tiny, so a task walks through many in turn."""
    cell = ["band", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            waiting = [x for x in (rest, batch) if x is not None and x.num_rows]
            if not waiting:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = [table[c].to_numpy() for c in cell]
            edges = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            edges = np.concatenate([[0], edges, [table.num_rows] if batch is None else []]).astype(np.int64)
            rest = table.slice(edges[-1]).combine_chunks().to_batches()[0] if batch is not None else None
            family, part, size = (table[c].to_numpy() for c in ("family", "part", "size"))
            sketches = _matrix(table["sketch"].combine_chunks())
            for a, b in zip(edges[:-1], edges[1:]):
                left, right = _unlike(family[a:b], part[a:b])
                joined = {}
                for k in range(0, len(left), 100_000):
                    x, y = a + left[k : k + 100_000], a + right[k : k + 100_000]
                    near = estimate(sketches[x], sketches[y], size[x], size[y]) >= least
                    found = [pair for pair in zip(family[x[near]], family[y[near]]) if _join(joined, *pair)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["node", "near"])

    return _dealt(members).repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, "node bigint, near bigint").distinct()


def _join(joined: dict[int, int], a: int, b: int) -> bool:
    """Join two sets of a forest; whether they were apart."""
    while a in joined:
        a = joined[a]
    while b in joined:
        b = joined[b]
    if a != b:
        joined[max(a, b)] = min(a, b)
    return a != b


def linked_components(
    items: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    estimate: Estimate,
    registers: int,
    word_bytes: np.ndarray,
    width: int,
    percent: int,
) -> DataFrame:
    """``(item, component)`` of every item linked with another one.

    ``items`` has ``item`` bigint (unique), ``size`` bigint, ``sketch`` and
    ``keys`` array<bigint>, and should be a stored table, since several steps
    read it.
    ``texts_of`` returns ``(item, text)`` for a table of items; it is asked
    only for items of promising pairs. ``estimate`` maps two matrices of
    sketches and two arrays of sizes to similarities estimated from ``registers``.
    """
    least = least_estimate(percent / 100, registers)
    # a set of n shingles shares at most n of n + 1 with another one
    large = items.filter(F.col("size") * (100 - percent) >= percent)
    bands = large.select("item", F.posexplode("keys").alias("band", "key")).filter("key != 0")
    items = items.drop("keys")
    buckets = checkpointed(
        bands.groupBy("band", "key").agg(F.min("item").alias("hub"), F.count("*").alias("members")).filter("members > 1"),
        "buckets",
    )
    pairs = bands.join(buckets, ["band", "key"]).filter("item != hub").select(F.col("item").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = checkpointed(_estimated(pairs, items, estimate, least), "candidates")

    family = checkpointed(connected_components(pairs.toDF("node", "near")), "families")
    members = bands.join(buckets.filter("members > 2").select("band", "key"), ["band", "key"]).join(
        family.toDF("item", "family"), "item", "left"
    ).withColumn("family", F.coalesce("family", "item"))
    mixed = (
        members.groupBy("band", "key")
        .agg(F.min("family").alias("low"), F.max("family").alias("high"), F.ceil(F.count("*") / BLOCK_ITEMS).alias("blocks"))
        .filter("low != high")
        .select("band", "key", "blocks")
    )
    more = checkpointed(
        _across_families(members.join(mixed, ["band", "key"]).join(items, "item"), estimate, least), "joined-families"
    )
    if not more.isEmpty():
        family = checkpointed(connected_components(family.toDF("node", "near").unionByName(more)), "families")

    texts = checkpointed(texts_of(family.select(F.col("node").alias("item"))), "candidate-texts")
    links = checkpointed(_confirmed(pairs, texts, word_bytes, width, percent), "links")
    component = connected_components(links)
    placed = checkpointed(
        family.toDF("item", "family")
        .join(component.toDF("item", "component"), "item", "left")
        .withColumn("component", F.coalesce("component", "item"))
        .join(items.select("item", "size"), "item"),
        "placed",
    )
    split = (
        placed.groupBy("family")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
        .filter("low != high")
        .select("family", "blocks")
    )
    rest = _within_families(placed.join(split, "family").join(texts, "item"), word_bytes, width, percent)
    return connected_components(links.unionByName(rest)).withColumnRenamed("node", "item")


def similar_groups(
    sketches: DataFrame,
    place: list[str],
    texts_of: Callable[[DataFrame], DataFrame],
    estimate: Estimate,
    registers: int,
    word_bytes: np.ndarray,
    width: int,
    percent: int,
) -> DataFrame:
    """Group texts whose shingle sets are equal or linked by similarity.

    ``sketches`` is a stored table with one row per text: the ``place`` columns
    that locate it, ``size``, ``sum`` and ``turned`` of its shingle set, and its
    ``sketch``, with ``keys`` for its bands if they aren't the bands themselves.
    ``texts_of`` takes a table of ``item`` and ``place`` (a struct)
    and returns ``(item, text)``. Returns one row per distinct set: ``size``,
    ``sum``, ``turned`` and ``group``, the smallest place in its group, nulls
    last. Texts without shingles have no group.
    """
    same = ["size", "sum", "turned"]
    # a null field sorts first, so a flag before each column puts nulls last
    located = F.struct(*(x for c in place for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))))
    classes = checkpointed(
        sketches.filter("size > 0")
        .groupBy(*same)
        .agg(F.min(located).alias("place"))
        .withColumn("item", F.monotonically_increasing_id()),
        "classes",
    )
    found = located.eqNullSafe(F.col("place"))
    keys = F.col("keys" if "keys" in sketches.columns else "sketch").alias("keys")
    items = checkpointed(
        sketches.join(classes, same).filter(found).select("item", "size", "sketch", keys).dropDuplicates(["item"]), "items"
    )
    linked = linked_components(
        items, lambda wanted: texts_of(classes.join(wanted, "item").select("item", "place")), estimate, registers, word_bytes, width, percent
    )
    joined = classes.join(linked, "item", "left").withColumn("component", F.coalesce("component", "item"))
    return joined.join(joined.groupBy("component").agg(F.min("place").alias("group")), "component").select(*same, "group")

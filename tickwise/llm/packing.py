"""Packing documents into training sequences of a fixed capacity.

How documents fit together depends on their lengths only, so the whole corpus is
planned on a histogram of lengths, whose size follows the capacity and not the data.
Dominance reduction comes first: it fixes one, two or three lengths to a sequence
wherever no other filling can lead to fewer sequences, for all documents of these
lengths at once, until no such set is left. Best fit places what remains, longest
first. Every document then looks its place up by its number among those of its
length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import PATTERN, load_ranks
from tickwise.session import checkpointed

CAPACITY = 2048

#: Parts in which the documents of one length are numbered side by side.
PARTS = 4096

#: Tokens that one batch of pieces holds, or those of one longer document.
BATCH_TOKENS = 1 << 21

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) as token ids followed by
    ``end_id``, cut into pieces of ``capacity`` tokens if it is longer; only its
    first piece may then be shorter. ``ids`` holds unsigned 32-bit numbers, low byte
    first. Null and empty texts have the end alone; strings that look like special
    tokens are ordinary text."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            names = ["doc_id", "piece", "start", "length", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                ids = np.append(ids, end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield flush()
                    rows, held = [], 0
        yield flush()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Places for all documents, as runs of neighbours. Documents number ``first``
    to the next run's first of a length lie at ``offset`` of the sequences from
    ``sequence`` on, one each."""

    counts: np.ndarray
    capacity: int
    sequences: int = 0
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.counts = np.array(self.counts, np.int64)
        self.placed = np.zeros_like(self.counts)

    def open(self, number: int) -> int:
        """Start ``number`` sequences; the first one's number."""
        self.sequences += number
        return self.sequences - number

    def put(self, length: int, number: int, sequence: int, offset: int) -> None:
        """The next ``number`` documents of ``length``, one to a sequence."""
        self.runs.append((length, int(self.placed[length]), sequence, offset))
        self.placed[length] += number
        self.counts[length] -= number

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents, given their lengths and their numbers
        among those of their length."""
        of, first, sequence, offset = self.sorted_runs
        step = int(self.placed.max()) + 1
        run = np.searchsorted(of * step + first, lengths * step + numbers, side="right") - 1
        return sequence[run] + numbers - first[run], offset[run]

    @functools.cached_property
    def sorted_runs(self) -> np.ndarray:
        return np.array(sorted(self.runs), np.int64).reshape(-1, 4).T.copy()


def dominant_set(counts: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """Lengths to share a sequence with one document of ``length``, so that some
    best packing has this very sequence; None if no set of at most three is sure.

    The longest other document that fits is sure if it fills the sequence, if two
    others never fit, or if it is as long as any two that fit (and three never do).
    With a third document beside it the set is sure if of any other two that fit
    the shorter one is no longer than the third: each could take the place of a
    document at least as long.
    """
    room = capacity - length
    left = counts[: room + 1].copy()
    if length <= room:
        left[length] -= 1
    sizes = np.flatnonzero(left)
    if len(sizes) == 0:
        return [length]
    longest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if longest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [length, longest]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    below = np.maximum.accumulate(np.where(left > 0, np.arange(room + 1), 0))
    partner = below[room - sizes]
    alone = (partner == sizes) & (left[sizes] == 1)
    partner[alone] = below[sizes[alone] - 1]
    if (sizes + partner)[partner > 0].max() <= longest:
        return [length, longest]
    left[longest] -= 1
    third = int(np.flatnonzero(left[: room - longest + 1])[-1:].sum())
    left[longest] += 1
    longer = sizes[sizes > third]
    two = np.repeat(longer[:2], np.minimum(left[longer[:2]], 2))[:2]
    if third and (len(two) < 2 or two.sum() > room):
        return [length, longest, third]
    return None


def reduce_by_dominance(plan: Plan) -> None:
    """Fix dominant sets until none is left. A set stays dominant while documents
    of its lengths last, since alternatives only get fewer."""
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(plan.counts)[::-1].tolist():
            while plan.counts[length] and (chosen := dominant_set(plan.counts, length, plan.capacity)):
                times = min(int(plan.counts[x]) // chosen.count(x) for x in chosen)
                sequence, offset = plan.open(times), 0
                for x in chosen:
                    plan.put(x, times, sequence, offset)
                    offset += x
                changed = True


def best_fit(plan: Plan) -> None:
    """Place the remaining documents, longest first, each in the sequence with the
    least room that takes it; sequences with equal room are filled together."""
    free: list[list[tuple[int, int]]] = [[] for _ in range(plan.capacity + 1)]
    has = np.zeros(plan.capacity + 1, bool)
    for length in np.flatnonzero(plan.counts)[::-1].tolist():
        while number := int(plan.counts[length]):
            room = length + int(np.argmax(has[length:]))
            if has[room]:
                sequence, available = free[room].pop()
            else:
                room = plan.capacity
                each = room // length
                available = -(-number // each)
                sequence = plan.open(available)
            each = min(room // length, number)
            filled = min(available, number // each)
            for k in range(each):
                plan.put(length, filled, sequence, plan.capacity - room + k * length)
            if filled < available:
                free[room].append((sequence + filled, available - filled))
            free[room - each * length].append((sequence, filled))
            for r in (room, room - each * length):
                has[r] = bool(free[r]) and r > 0


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Sequences for ``counts[n]`` documents of every length n up to ``capacity``."""
    plan = Plan(counts, capacity)
    reduce_by_dominance(plan)
    best_fit(plan)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``, and any
    others) with ``sequence_id`` and ``offset``: as few sequences as dominance and
    best fit reach, each filled from 0 without gaps. Pieces of other lengths fit
    nowhere and are left out. Repeated rows are packed as often as they occur.

    Pieces of one length are numbered in PARTS parts, so a length that many share
    is never sorted in one task.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    stored = checkpointed(pieces.filter(F.col("length").between(1, capacity)), "pieces")
    rows = stored.withColumn("_part", part)
    sizes = checkpointed(rows.groupBy("length", "_part").agg(F.count("*").alias("_n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n")).collect():
        counts[row[0]] = row[1]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays(plan.value.places(length, number), ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = rows.withColumn("_k", F.row_number().over(inside) - 1).join(starts, ["length", "_part"])
    number = (F.col("_start") + F.col("_k")).cast("bigint")
    placed = numbered.withColumn("_at", place(F.col("length").cast("bigint"), number))
    return placed.select(*[F.col(c) for c in pieces.columns], "_at.sequence_id", "_at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: one row per ``sequence_id`` with its ``ids``, the pieces'
    in order. A sequence holds at most the capacity, whatever the corpus."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.filter("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("ids"))

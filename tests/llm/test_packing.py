"""Packing against the best packing of small instances, and token ids against the
tokenizer library."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.packing import Plan, pack, plan_sequences, reduce_by_dominance, sequences, token_pieces
from tickwise.llm.queries import ranks_path


def fewest(lengths, capacity):
    """Fewest sequences, by trying every filling of each sequence in turn."""

    @lru_cache(None)
    def solve(rest):
        if not rest:
            return 0
        best = len(rest)

        def fill(room, kept, left):
            nonlocal best
            for i, x in enumerate(left):
                if x <= room and (i == 0 or left[i - 1] != x):
                    fill(room - x, kept + left[:i], left[i + 1 :])
            best = min(best, 1 + solve(kept + left))

        fill(capacity - rest[0], (), rest[1:])
        return best

    return solve(tuple(sorted(lengths, reverse=True)))


def histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def contents(plan):
    """Lengths in every sequence, checking that nothing overlaps or is left out."""
    found = {}
    for length in np.flatnonzero(plan.placed).tolist():
        numbers = np.arange(plan.placed[length])
        for sequence, offset in zip(*plan.places(np.full(len(numbers), length), numbers)):
            found.setdefault(int(sequence), []).append((int(offset), length))
    for parts in found.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= plan.capacity
    assert sorted(found) == list(range(plan.sequences))
    return found


@pytest.mark.parametrize("seed", range(150))
def test_reduction_keeps_a_best_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 17, 30])
    least = rng.choice([1, capacity // 5, capacity // 4])
    lengths = [rng.randint(max(1, least), capacity) for _ in range(rng.randint(0, 10))]
    plan = Plan(histogram(lengths, capacity), capacity)
    reduce_by_dominance(plan)
    rest = np.repeat(np.arange(capacity + 1), plan.counts).tolist()
    assert plan.sequences + fewest(rest, capacity) == fewest(lengths, capacity)
    contents(plan)
    whole = plan_sequences(histogram(lengths, capacity), capacity)
    assert sorted(x for parts in contents(whole).values() for _, x in parts) == sorted(lengths)
    assert whole.sequences <= fewest(lengths, capacity) + 1


def test_many_documents_fill_their_sequences():
    lengths = np.random.default_rng(3).integers(1, 1500, 200_000)
    plan = plan_sequences(histogram(lengths, 2048))
    assert plan.sequences <= lengths.sum() / 2048 * 1.001 + 1
    assert len(plan.runs) < 50_000
    contents(plan)


TEXTS = {
    1: "Hello world, it's 12345 naïve 日本語 😀 <|endoftext|> end",
    2: None,
    3: "",
    4: "na " * 50,
    5: "x" * 300,
    6: " \n\t\n  a",
    7: "Hello world",
    8: "Hello world",
}


def test_pack_documents(spark):
    docs = spark.createDataFrame([(k, v, 7) for k, v in TEXTS.items()], "doc_id bigint, text string, offset int")
    pieces = token_pieces(docs, ranks_path(), capacity=16)
    rows = pack(pieces, capacity=16).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path()), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 16 for r in own[1:])
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append(r)
    joined = {r.sequence_id: bytes(r.ids) for r in sequences(pack(pieces, capacity=16)).collect()}
    assert len(joined) == len(filled)
    for parts in filled.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert sum(r.length for r in parts) <= 16
    assert sorted(map(len, joined.values())) == sorted(4 * sum(r.length for r in parts) for parts in filled.values())
    crc = pieces.select(F.crc32("ids").alias("c"), "ids").first()
    assert crc.c == zlib.crc32(crc.ids)


def test_pack_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(token_pieces(none, ranks_path())).collect() == []
    odd = spark.createDataFrame([(1, 0, 0), (2, 0, None), (3, 0, 9999), (4, 0, 5), (4, 0, 5)], "doc_id bigint, piece int, length bigint")
    rows = pack(odd).collect()
    assert sorted((r.doc_id, r.sequence_id, r.offset) for r in rows) == [(4, 0, 0), (4, 0, 5)]

"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Every run of ten consecutive words of a benchmark item is a pattern. Texts are
normalised once (lower case, single spaces between words) and scanned once;
matches are mapped back to words and to places in the original text.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import ALPHANUMERIC, LOWER_BYTES
from tickwise.session import checkpointed

#: Words of benchmark items to an automaton, which takes about 3 KB for each, and
#: to a piece of a long item.
AUTOMATON_WORDS = 50_000
PIECE_WORDS = 1_000

_SPACED_OUT = bytes(b if ALPHANUMERIC[b] else 32 for b in LOWER_BYTES)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def normalised(text: str) -> tuple[str, int]:
    """Words of ``text`` with one space before and after each, and their count.
    Every character stands for one byte of UTF-8."""
    words = text.encode().translate(_SPACED_OUT).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    patterns = defaultdict(lambda: (set(), []))
    for item_id, text in items:
        words = normalised(text)[0].split(" ")[1:-1] if text else []
        words = [] if words == [""] else words
        for k in range(max(1, len(words) - window + 1) if words else 0):
            own = words[k : k + window]
            found = patterns[f" {' '.join(own)} "]
            found[0].add(item_id)
            found[1][:] = [len(own)]
    out = ahocorasick.Automaton()
    for pattern, (ids, length) in patterns.items():
        out.add_word(pattern, (length[0], tuple(ids)))
    if not patterns:
        return None
    out.make_automaton()
    return out


@functools.lru_cache(maxsize=1)
def _loaded(items: Broadcast, window: int) -> ahocorasick.Automaton | None:
    return _automaton(items.value, window)


def _spans(text: str, hit: bytearray) -> list[dict[str, int]]:
    """Character ranges of ``text`` that cover runs of hit words."""
    out, before = [], False
    for word, is_hit in zip(_WORD.finditer(text), hit):
        if is_hit and before:
            out[-1]["end"] = word.end()
        elif is_hit:
            out.append({"start": word.start(), "end": word.end()})
        before = is_hit
    return out


def _hit_words(text: str, spans: list[dict[str, int]], n_words: int) -> bytearray:
    """Which words of ``text`` lie in ``spans``: the reverse of ``_spans``."""
    hit, ahead = bytearray(n_words), iter(spans)
    span = next(ahead, None)
    for k, word in enumerate(_WORD.finditer(text)):
        while span and span["end"] <= word.start():
            span = next(ahead, None)
        if span is None:
            break
        hit[k] = word.start() >= span["start"]
    return hit


def _scanner(items: Broadcast, window: int) -> Callable[[Column, Column], Column]:
    """A function of a text and of what other items were found in it, or null,
    that adds what ``items`` share with it."""

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton, out = _loaded(items, window), []
        for text, before in zip(texts.fill_null("").to_pylist(), earlier.to_pylist()):
            plain, n_words = normalised(text)
            found = set(before["items"]) if before else set()
            hit = _hit_words(text, before["spans"], n_words) if found else bytearray(n_words)
            at = last = 0
            for end, (length, ids) in automaton.iter(plain) if automaton else ():
                at += plain.count(" ", last, end)  # words that end before this match's last space
                last = end
                hit[at - length : at] = b"\1" * length
                found.update(ids)
            out.append({"n_words": n_words, "n_hit": sum(hit), "items": sorted(found), "spans": _spans(text, hit) if found else []})
        return pa.array(out, _RESULT)

    return scan


def _pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id`` and ``text`` of pieces of bounded length that hold every
    window of the items; pieces of one item overlap by a window less one word."""
    words = F.filter(F.split("text", _BETWEEN), lambda word: word != "")
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("words")).filter("item_id is not null and size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WORDS))
    return (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.array_join(F.slice("words", F.col("start") + 1, PIECE_WORDS + window - 1), " ").alias("text"))
        .distinct()
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each text of ``docs`` shares with ``benchmark`` (``item_id``,
    ``text``). Returns one row per input row: ``doc``, a struct of all its
    columns, and ``found``, a struct of ``n_words``, ``n_hit`` (words inside an
    occurrence of ``window`` consecutive item words), ``items`` (ids of the
    items found, as sorted strings) and ``spans`` (character ranges, start
    inclusive and end exclusive).

    Words consist of ASCII letters, digits and characters beyond ASCII; A-Z
    case is ignored. An item with fewer words than ``window`` is found as a
    whole; one without words, or a null one, never. Null and empty texts have
    no words.

    A large benchmark is dealt to parts. Each is sent to the executors by
    itself, and what it finds is stored before it makes room for the next, so
    memory doesn't grow with the benchmark.
    """
    spark = benchmark.sparkSession
    pieces = _pieces(benchmark, window)
    words = pieces.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    parts = 1 + words // AUTOMATON_WORDS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    result = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(RESULT).alias("found"))
    for k in range(parts):
        items = spark.sparkContext.broadcast([tuple(row) for row in pieces.filter(part == k).collect()])
        result = result.select("doc", _scanner(items, window)("doc.text", "found").alias("found"))
        if k < parts - 1:
            result = checkpointed(result, "benchmark-hits")
            items.unpersist()
    return result

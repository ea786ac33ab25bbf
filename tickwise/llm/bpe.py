"""Byte-level BPE as a finite-state transducer over tokens.

Merging pairs by rank has a local property: a token sequence is the encoding
of its bytes exactly if every two neighbours are the encoding of theirs. So the
merges compile into a transducer whose states are tokens, with a step from one
token to the next where the two stay apart. Only one path spells a text. It is
found by trying the longest next token first; a token is settled as soon as a
step leads on from it to the bytes that follow, which takes a few tokens of
lookahead. Steps are decided when first taken and remembered, so only the part
of the machine that texts reach is ever built. All new words of a slice of text
run through the machine side by side, one token each at a time.
"""

from __future__ import annotations

import base64
import codecs
import functools
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same splits by Python's faster ``re``, for texts of ``_PLAIN`` characters
#: only: in these, letters, digits and white space are the same classes.
_FAST = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")

#: Rank of a pair that never merges.
NEVER = 1 << 31

#: Steps and words remembered by a process before it starts afresh.
STEPS = 500_000
WORDS = 400_000

#: Longest word in bytes that runs beside others; a longer one runs alone.
SIDE_BY_SIDE = 48

#: Characters of text split at once; one longer text makes a slice of its own.
SLICE_CHARS = 1 << 22

#: Tokens whose bytes are joined at once in decoding.
DECODED_TOKENS = 1 << 16


def load_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes one piece of text at a time by token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.reach: dict[bytes, int] = {}  # length of the longest token by its first three bytes
        for token in ranks:
            if len(token) > 2:
                self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.halves = functools.cache(self._halves)
        self.edge = functools.cache(self._edge)
        self.formed = {token: rank for token, rank in ranks.items() if len(token) == 1 or self.halves(token)}
        self.steps: dict[int, bool] = {}
        self._number_prefixes()

    def _number_prefixes(self) -> None:
        """Number all prefixes of tokens, with the longest token that starts
        each, and link every token to the next shorter one that starts it."""
        nodes, links, best = {b"": 0}, [], [-1]
        self.length = np.zeros(max(self.tokens) + 1, np.int64)
        self.shorter = np.full(max(self.tokens) + 1, -1, np.int64)
        for token, rank in sorted(self.formed.items()):
            for k in range(1, len(token) + 1):
                if token[:k] not in nodes:
                    parent = nodes[token[: k - 1]]
                    links.append((parent << 8 | token[k - 1], len(nodes)))
                    nodes[token[:k]] = len(nodes)
                    best.append(best[parent])
            self.length[rank] = len(token)
            self.shorter[rank] = best[nodes[token]]
            best[nodes[token]] = rank
        self.links, self.nodes = np.array(sorted(links), np.int64).T.copy()
        self.best = np.array(best, np.int64)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge forms ``token`` last; None for a single
        byte, and for a token that merging by rank never forms."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            pairs = [self.ranks.get(a + b, NEVER) for a, b in itertools.pairwise(parts)]
            best = pairs.index(min(pairs))
            if pairs[best] == NEVER:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """Pieces that stand at the left (0) or right (1) edge of ``token``
        while it forms, each with the ranks that form it and that absorb it."""
        out, until = [], NEVER
        while True:
            formed = self.ranks[token] if len(token) > 1 else -1
            out.append((token, formed, until))
            if len(token) == 1:
                return out
            token, until = self.halves(token)[side], formed

    def _fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged by rank:
        no two pieces that meet at the border merge before one is absorbed.
        Of equal ranks, the leftmost merges first."""
        for a, formed_a, until_a in self.edge(self.tokens[before], 1):
            for b, formed_b, until_b in self.edge(self.tokens[token], 0):
                if formed_b < until_a and formed_a <= until_b:
                    rank = self.ranks.get(a + b)
                    if rank is not None and rank < until_a and rank <= until_b:
                        return False
        return True

    def _step(self, key: int) -> bool:
        if len(self.steps) >= STEPS:
            self.steps.clear()
        self.steps[key] = fits = self._fits(key >> 32, key & 0xFFFFFFFF)
        return fits

    def _longest(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The longest token that starts at each place of ``data`` before ``end``."""
        found = np.zeros(len(at), np.int64)
        going = np.flatnonzero(at < end)
        at = at.copy()
        while len(going):
            key = found[going] << 8 | data[at[going]]
            link = np.minimum(np.searchsorted(self.links, key), len(self.links) - 1)
            known = self.links[link] == key
            going = going[known]
            found[going] = self.nodes[link[known]]
            at[going] += 1
            going = going[at[going] < end[going]]
        return self.best[found]

    def _all_fit(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        keys, back = np.unique(before << 32 | token, return_inverse=True)
        known = self.steps.get
        fits = [self._step(key) if (fit := known(key)) is None else fit for key in keys.tolist()]
        return np.array(fits, bool)[back]

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``pieces``, one after the other, and how many each
        has. Pieces are neither empty nor tokens."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        end = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        first = np.concatenate([[0], end[:-1]])
        taken = np.full(len(data) + 1, -1)  # token that starts at each place of the path
        came = np.full(len(data) + 1, -1)  # start of the token before
        dead = np.zeros(len(data) + 1, bool)
        at, token = first.copy(), self._longest(data, first, end)
        going = np.arange(len(pieces))
        while len(going):
            a, t = at[going], token[going]
            over = t < 0
            if over.any():  # no token leads on from here: take back the one before
                back, stuck = going[over], a[over]
                dead[stuck] = True
                at[back] = came[stuck]
                token[back] = self.shorter[taken[came[stuck]]]
                taken[came[stuck]] = -1
                a, t = a[~over], t[~over]
            on = going[~over]
            to = a + self.length[t]
            fits = (to == end[on]) | ~dead[to]
            later = np.flatnonzero(fits & (a > first[on]))
            fits[later] = self._all_fit(taken[came[a[later]]], t[later])
            token[on[~fits]] = self.shorter[t[~fits]]
            on, a, t, to = on[fits], a[fits], t[fits], to[fits]
            taken[a], at[on] = t, to
            ahead = to < end[on]
            on, a, to = on[ahead], a[ahead], to[ahead]
            came[to] = a
            token[on] = self._longest(data, to, end[on])
            going = going[at[going] < end[going]]
        path = taken[:-1] >= 0
        return taken[:-1][path].astype(np.int32), np.add.reduceat(path, first, dtype=np.int64)

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token has its id."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        formed, steps, reach = self.formed.get, self.steps.get, self.reach.get
        size = len(piece)
        out: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()  # starts from which no path leads on
        start, before = 0, -1
        end = reach(piece[:3], 2)
        while start < size:
            while end > start:
                token = formed(piece[start:end])
                if token is not None and (before < 0 or steps(key := before << 32 | token) or key not in self.steps and self._step(key)):
                    if not dead or min(end, size) not in dead:
                        break
                end -= 1
            else:
                dead.add(start)
                end, start = start - 1, starts.pop()
                out.pop()
                before = out[-1] if out else -1
                continue
            out.append(token)
            starts.append(start)
            start, before = min(end, size), token
            end = start + reach(piece[start : start + 3], 2)
        return out


def splitter(pattern: str = PATTERN) -> Callable[[str], list[str]]:
    """A function that splits a text into the matches of ``pattern``."""
    split = regex.compile(pattern).findall
    if pattern != PATTERN:
        return split
    return lambda text: split(text) if _NOT_PLAIN.search(text) else _FAST.findall(text)


class _Words(dict):
    """Token ids of the words met so far, as bytes of 32-bit numbers."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def learn(self, words: list[str]) -> None:
        """Encode those of ``words`` that are new."""
        if len(self) >= WORDS:
            self.clear()
        ranks, short = self.transducer.ranks, {}
        for word in words:
            if word not in self:
                piece = word.encode()
                if piece in ranks or len(piece) > SIDE_BY_SIDE:
                    self[word] = np.array(self.transducer.encode(piece), np.int32).tobytes()
                else:
                    short[word] = piece
        if short:
            ids, counts = self.transducer.encode_all(list(short.values()))
            raw, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            self.update(zip(short, (raw[a:b] for a, b in itertools.pairwise([0, *ends]))))

    def encode_texts(self, texts: list[str | None], pieces: Callable[[str], list[str]]) -> pa.ListArray:
        """Token ids of every text; every different word is looked up once."""
        split = [pieces(text) if text else [] for text in texts]
        words = _word_array(split).dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(known)
        parts = [self[word] for word in known]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        ids = pa.array(np.frombuffer(b"".join(parts), np.int32))
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids).take(words.indices)
        bounds = np.cumsum([0, *map(len, split)])
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(bounds)), ids.values)


def _word_array(split: list[list[str]]) -> pa.StringArray:
    """All words of all texts. Building it from their joined bytes is several
    times faster than from the words."""
    sizes = np.fromiter(map(len, itertools.chain.from_iterable(split)), np.int64)
    data = np.frombuffer("".join(map("".join, split)).encode(), np.uint8)
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(np.int32)
    offsets = characters[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``SLICE_CHARS`` characters in all."""
    out, size = [], 0
    for text in texts:
        out.append(text.as_py())
        size += len(out[-1] or "")
        if size >= SLICE_CHARS:
            yield out
            out, size = [], 0
    yield out


_LOADED: dict[str, _Words] = {}


def encoder(spark: SparkSession, ranks_path: str, pattern: str = PATTERN) -> Callable[[Column | str], Column]:
    """A function that maps a text column to its token ids (``array<int>``).
    ``ranks_path`` is read by Spark's driver. Each match of ``pattern`` is
    encoded by itself; there are no special tokens. Null and empty texts have
    no ids."""
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    name = f"{ranks_path}:{len(ranks.value)}"

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if name not in _LOADED:
            _LOADED[name] = _Words(Transducer(ranks.value))
        pieces = splitter(pattern)
        return pa.concat_arrays([_LOADED[name].encode_texts(part, pieces) for part in _slices(texts)])

    return encode


def stream_text(parts: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes, as soon as its characters are complete.
    Bytes that are no UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    yield from map(machine.decode, parts)
    yield machine.decode(b"", final=True)


def _token_bytes(ids: pa.Array, tokens: pa.Array) -> Iterator[bytes]:
    """Bytes of the tokens ``ids``, some thousand tokens at a time."""
    for at in range(0, len(ids), DECODED_TOKENS):
        part = tokens.take(ids.slice(at, DECODED_TOKENS))
        yield pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), b"")[0].as_py()


def decoder(spark: SparkSession, ranks_path: str) -> Callable[[Column | str], Column]:
    """A function that maps a column of token ids to their text; null to null."""
    known = {rank: token for token, rank in load_ranks(ranks_path).items()}
    tokens = spark.sparkContext.broadcast(pa.array(map(known.get, range(max(known) + 1)), pa.binary()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        table = tokens.value
        return pa.array(["".join(stream_text(_token_bytes(row.values, table))) if row.is_valid else None for row in ids], pa.string())

    return decode

"""Toxicity scores for texts that hide words behind other characters.

Writers spell insults as ``1d10t``, ``i d i o t`` or ``idiiiot``. Such tokens
are read through a noisy channel: every character stands for one of a few
letters, a run of a letter for one or two, a separator for a word break or for
nothing, and the likeliest spelling under a letter model of the whole corpus is
restored by the Viterbi algorithm. Restored
words and word beginnings that mark toxic documents then decide the score.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import labelled_sample
from tickwise.llm.text import utf8_slices
from tickwise.session import checkpointed

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}

#: Log-probabilities of the channel: a letter written as itself, as a lookalike,
#: a digit or sign inside a word meant as such, and a run of one letter meant
#: once or twice.
PLAIN, LOOKALIKE, LITERAL, REPEATED = math.log(0.9), math.log(0.05), math.log(0.0001), math.log(0.5)

#: Chance that a separator between two pieces stands for nothing, and that one
#: between two single characters does.
IDLE = {" ": 0.02, ".": 0.5, "*": 0.9, "_": 0.9, "-": 0.5}
SPELLED = 0.9

#: Lengths of word beginnings that may mark a text.
BEGINNINGS = range(3, 9)

#: A marker must hold in at least this share of the texts that have it.
PRECISION = 0.9

#: Classes of bytes in the letter model: 0 for everything between words, 1 to 26
#: for letters and 27 to 31 for bytes beyond ASCII.
_CLASS = np.zeros(256, np.int64)
for _k in range(26):
    _CLASS[[ord("a") + _k, ord("A") + _k]] = 1 + _k
_CLASS[128:] = 27 + np.arange(128) % 5

_SIGNS = re.escape("".join(LOOKALIKES))
#: Pieces that may belong to one word: up to three letters each between single
#: separators, or of any length between signs.
_PIECES = re.compile(
    rf"(?<![^\W_])(?:[a-z{_SIGNS}]{{1,3}}(?:[ .*_-][a-z{_SIGNS}]{{1,3}})+|[a-z{_SIGNS}]+(?:[.*_-][a-z{_SIGNS}]+)+)(?![^\W_])"
)
_SEPARATORS = re.compile(r"[ .*_-]")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_RUN = re.compile(r"(.)\1\1")

#: Words remembered by a process before it starts afresh.
WORDS = 300_000


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each class after two others, from the letter trigrams
    of all ``docs``. Tasks count by array operations and send 32**3 counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(32**3, np.int64)
        for batch in batches:
            for _, data, _ in utf8_slices(batch["text"]):
                kind = np.concatenate([[0, 0], _CLASS[data], [0]])
                total += np.bincount(kind[:-2] << 10 | kind[1:-1] << 5 | kind[2:], minlength=32**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    counts = np.zeros(32**3)
    for row in docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] = row["n"]
    three = counts.reshape(32, 32, 32)
    two = three.sum(axis=0)
    one = (two.sum(axis=0) + 1) / (two.sum() + 32)
    after_one = (two + 5 * one) / (two.sum(axis=1, keepdims=True) + 5)
    return np.log((three + 5 * after_one) / (three.sum(axis=2, keepdims=True) + 5))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case token, or of several pieces
    with separators between them, as words with spaces between them."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    runs = [(char, len(list(run))) for char, run in itertools.groupby(token)]
    alone = [
        length == 1 and all(x in IDLE for x, _ in runs[max(k - 1, 0) : k] + runs[k + 1 : k + 2]) for k, (_, length) in enumerate(runs)
    ]
    for k, (char, length) in enumerate(runs):
        letters = [(x, LOOKALIKE) for x in LOOKALIKES.get(char, "")] + [(char, PLAIN if char.isalpha() else LITERAL)]
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in best.items():
            if char in IDLE:
                idle = SPELLED if all(alone[max(k - 1, 0) : k] + alone[k + 1 : k + 2]) else IDLE[char]
                spellings = [
                    ((a, b), score + math.log(idle), text),
                    ((b, 0), score + math.log1p(-idle) + model[a, b, 0], (text, " ")),
                ]
            else:
                spellings = []
                for letter, cost in letters:
                    kind = int(_CLASS[ord(letter)]) if ord(letter) < 128 else 27
                    once = score + cost + model[a, b, kind]
                    if length > 1:
                        once += REPEATED
                        spellings.append(((kind, kind), once + model[b, kind, kind], (text, 2 * letter)))
                    spellings.append(((b, kind), once, (text, letter)))
            for state, total, spelling in spellings:
                if state not in following or total > following[state][0]:
                    following[state] = (total, spelling)
        best = following
    _, text = max(best.items(), key=lambda x: x[1][0] + model[*x[0], 0])[1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def plain_word(token: str, model: np.ndarray) -> str:
    """A lower-case token without signs at its edges, restored if it needs it:
    if it mixes letters with lookalikes or repeats a letter three times."""
    word = token.strip(_EDGES)
    if word.isalpha():
        return restore(word, model) if _RUN.search(word) else word
    token = token.strip("".join(set(_EDGES) - set(LOOKALIKES))).rstrip("!|")
    if _RUN.search(token[-3:]):
        token = word
    odd = any(c in LOOKALIKES for c in token) and any(c.isalpha() for c in token)
    return restore(token, model) if odd or _RUN.search(token) else word


def tokens(text: str) -> set[str]:
    """Lower-case tokens between white space, and runs of pieces that may belong
    to one word."""
    text = text.lower()
    return {match.group() for match in _PIECES.finditer(text)}.union(text.split())


def plain_words(token: str, model: np.ndarray) -> set[str]:
    """What one of ``tokens`` says: its plain word, and words that its pieces
    form together. A one-letter word in front of a spelled-out one may pass for
    its first letter, so such a word counts without that letter too."""
    words = set() if " " in token else {plain_word(token, model)}
    if _PIECES.fullmatch(token):
        pieces = _SEPARATORS.split(token)
        formed = set(restore(token.rstrip("!|"), model).split()).difference(pieces)
        words |= formed | {word[1:] for word in formed if len(word) > 4 and word[0] in pieces}
    return words - {""}


def _markers(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Words and word beginnings (ending in ``*``) that mark toxic texts, with
    the share of texts that are toxic among those that have them; and the share
    among texts without any. ``sample`` has ``text_no``, ``label``, ``word``.

    A marker must be too frequent in toxic texts for chance, given how many
    were tried. Each toxic text then names its most surprising marker, and only
    markers named twice stay: words that merely come along in copies of one
    toxic text don't.
    """
    texts = sample.groupBy("text_no").agg(F.max("label").alias("label"))
    n, toxic = texts.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return {}, 0.5 if not n else toxic / n
    base = toxic / n
    marks = F.array(
        "word", *(F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in BEGINNINGS)
    )
    tried = (
        sample.groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .select(F.explode(marks).alias("mark"), "toxic", "n")
        .filter("mark is not null")
        .groupBy("mark")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    tried = checkpointed(tried.filter("toxic > 1"), "markers")
    chance = math.log(20 * max(tried.count(), 1))
    share = (F.col("toxic") + base) / (F.col("n") + 1)
    surprise = F.col("toxic") * F.log(share / base) + (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))
    strong = tried.select("mark", share.alias("share"), surprise.alias("surprise")).filter(
        (F.col("share") >= PRECISION) & (F.col("surprise") >= chance)
    )
    named = (
        sample.filter("label = 1")
        .select("text_no", F.explode(marks).alias("mark"))
        .join(strong, "mark")
        .groupBy("text_no")
        .agg(F.max(F.struct("surprise", "share", "mark")).alias("best"))
        .groupBy("best.mark", "best.share")
        .count()
        .filter("count > 1")
        .collect()
    )
    found = sum(row["count"] for row in named)
    return {row["mark"]: row["share"] for row in named}, (toxic - found) / (n - found)


class _Words(dict):
    """``plain_words`` of every token met so far."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def __missing__(self, token: str) -> set[str]:
        if len(self) >= WORDS:
            self.clear()
        self[token] = words = plain_words(token, self.model)
        return words


class _Weights(dict):
    """Log-odds that a token adds: log(1 - share) of its strongest marker."""

    def __init__(self, markers: dict[str, float], model: np.ndarray):
        self.markers, self.model = markers, model

    def __missing__(self, token: str) -> float:
        if len(self) >= WORDS:
            self.clear()
        self[token] = weight = sum(map(self._of_word, plain_words(token, self.model)))
        return weight

    def _of_word(self, word: str) -> float:
        shares = [self.markers.get(word, 0.0), *(self.markers.get(f"{word[:k]}*", 0.0) for k in BEGINNINGS if len(word) >= k)]
        return math.log1p(-min(max(shares), 0.9999))


@functools.lru_cache(maxsize=1)
def _known_words(model: Broadcast) -> _Words:
    return _Words(model.value)


@functools.lru_cache(maxsize=1)
def _known_weights(markers: Broadcast, model: Broadcast) -> _Weights:
    return _Weights(markers.value, model.value)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> Callable[[Column | str], Column]:
    """A function that maps a text column to a toxicity score from 0 to 1.

    The letter model counts all ``docs`` (``doc_id``, ``text``). Markers are
    learnt from at most ``max_documents`` of ``labels`` (``doc_id``, ``label``;
    rows other than 0 or 1 are left out); equal texts count once. A text scores
    the chance that at least one of its markers is meant; null, empty and other
    texts without markers score the share of toxic texts among such texts, and
    0.5 if there are no labels. Every word of a text counts, whatever its
    length.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(letter_model(docs))

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        known = _known_words(model)
        found = (set().union(*(known[x] for x in tokens(text))) for text in texts.fill_null("").to_pylist())
        return pa.array([sorted(x) for x in found], pa.list_(pa.string()))

    sample = checkpointed(
        labelled_sample(docs, labels, max_documents)
        .dropDuplicates(["text"])
        .select(F.col("doc_id").alias("text_no"), "label", F.explode_outer(words("text")).alias("word")),
        "labelled-words",
    )
    markers, without = _markers(sample)
    learnt = spark.sparkContext.broadcast(markers)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = _known_weights(learnt, model).__getitem__
        clean = math.log1p(-min(without, 0.9999))
        return pa.array(
            [-math.expm1(clean + sum(map(weights, tokens(text)))) for text in texts.fill_null("").to_pylist()], pa.float64()
        )

    return score

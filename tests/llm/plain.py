"""Plain versions of the text operators, one document or pair at a time."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def near_groups(docs: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id: (set size, smallest doc_id reachable)."""
    sets = {}
    for doc, text in docs.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in docs}
    for a, b in itertools.combinations(sorted(docs), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if own == high else own for doc, own in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in docs}


def kept_lines(docs: dict[int, str | None], min_length: int = 10) -> dict[int, tuple[int, int, str]]:
    """doc_id: (lines, dropped lines, text of the others)."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def benchmark_hits(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, list[str]]:
    """Words, hit words and items found."""
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").translate(LOWER))
        size = min(window, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1) if own else ():
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[int, str]]]:
    """Words, and (start, label) of every phrase found."""
    words = WORD.findall((text or "").translate(LOWER))
    places = []
    for phrase, label in phrases.items():
        own = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k : k + len(own)] == own]
    return len(words), sorted(places)

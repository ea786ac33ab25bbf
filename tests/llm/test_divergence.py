"""Divergence of sources against a plain count of every document."""

import random
import re
from collections import Counter, defaultdict

import pytest

from plain import LOWER
from tickwise.llm import divergence
from tickwise.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, lang string, source string, text string, term string"


def plain_divergence(rows, min_docs, top):
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang, docs in holders.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        counts = {s: {t: c[t] for t in kept} for (own, s), c in groups.items() if own == lang}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}

        def shares(c):
            total = sum(c.values()) + 2 * len(kept)
            return {t: 1 + 10**9 * (n + 2) // total for t, n in c.items()}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        for source, own in counts.items():
            p, q = shares(own), shares(whole)
            pairs = {s: sum(gap(p[t], r) for t, r in shares(c).items()) for s, c in counts.items() if s != source}
            terms = {t: gap(p[t], q[t]) for t in kept if own[t] and p[t] > q[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("slice_bytes,cells", [(8 << 20, 2_000_000), (300, 20)])
def test_source_divergence(spark, monkeypatch, slice_bytes, cells):
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(divergence, "CELLS", cells)
    rng = random.Random(4)
    words = ["the", "The,", "the-the", "naïve", "NAÏVE", "x y", "日本", "a1b", "...", "12", "end.", "été", "rare"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(rng.choice(["en", "fr"]), rng.choice(["a", "b", "B", "é", None]), " \n\t".join(rng.choices(words[k % 5 :], k=rng.randint(0, 40)))) for k in range(120)]
    rows += [("en", "empty", None), ("en", "blank", "  \x0b\x1c "), (None, "a", "one two"), (None, None, "three"), ("en", "a", "once")] + rows[:3]
    docs = spark.createDataFrame([(k % 50, *row, "x") for k, row in enumerate(rows)], SCHEMA).repartition(3)
    got = [tuple(r) for r in source_divergence(docs, min_docs=10, top=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows, 10, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

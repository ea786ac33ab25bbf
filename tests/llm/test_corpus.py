"""Every corpus operator on small made-up rows, against plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import plain
from tickwise.llm import bpe, decontamination, linking
from tickwise.llm.components import connected_components
from tickwise.llm.decontamination import find_benchmark
from tickwise.llm.fingerprints import fingerprint, fingerprints, likeness
from tickwise.llm.licenses import NAMES, scan_licenses
from tickwise.llm.line_dedup import drop_repeated_lines
from tickwise.llm.near_dedup import drop_near_duplicates, near_duplicates, sketch
from tickwise.llm.paragraph_dedup import repeated_paragraphs
from tickwise.llm.quality import fit_quality
from tickwise.llm.queries import ranks_path
from tickwise.llm.token_lengths import length_report
from tickwise.llm.toxicity import fit_toxicity, letter_model, plain_word, plain_words, restore, tokens

SCHEMA = "doc_id bigint, text string, size string, item string"


def sentence(seed: int, words: int = 60) -> str:
    """Made-up words, the same for the same seed."""
    digest = "".join(hashlib.sha256(f"{seed}-{k}".encode()).hexdigest() for k in range(words // 8 + 1))
    return " ".join(digest[8 * k : 8 * k + 7] for k in range(words))


LONG = sentence(1, 400)
NOTICE = "Made up: published under the MIT License, see the file"
TEXTS = {
    1: f"{LONG}\n{NOTICE}",
    2: LONG.replace(LONG[:7], "changed", 1) + f"\n  {NOTICE.upper()} \n",
    3: LONG.upper(),
    4: None,
    5: "",
    6: " \n\t ",
    7: "One",
    8: "one",
    9: "Un été à l'école: 日本語 😀 it's 12345\x1c\x85 naïve",
    10: f"{sentence(2)}\nApache License, CC-BY and cc by; GNU General Public License\n{sentence(3)}",
    11: f"start {sentence(2)} end",
    12: "na " * 3000,
    13: LONG,
}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with extra columns named like the operators' own."""
    return spark.createDataFrame([(k, v, "x", "y") for k, v in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, nothing, width):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width).collect()}
    assert got == plain.near_groups(TEXTS, width, 80)
    assert near_duplicates(nothing).count() == 0


def test_rows_without_doc_id_join_groups(spark):
    close = LONG.replace(LONG[:7], "changed", 1)
    rows = [(None, LONG), (3, LONG), (2, LONG), (5, close), (None, sentence(2)), (9, sentence(3)), (9, close), (None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == {(None, 2, False), (3, 2, False), (2, 2, True), (5, 2, False), (None, None, True), (9, 9, True), (9, 2, False)}
    kept = {(r.doc_id, r.text) for r in drop_near_duplicates(df).collect()}
    assert kept == {(2, LONG), (None, sentence(2)), (9, sentence(3)), (None, None)}
    # similar texts of which none has a doc_id are linked to one that has
    edits = [(None, close), (None, close), (7, LONG)]
    got = near_duplicates(spark.createDataFrame(edits, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, 7, False), (7, 7, True)}


def test_families_split_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 500)
    words = LONG.split()[:100]
    # each text lacks another stretch of the first one, so only some are linked
    texts = {k: " ".join(words[: 4 * k] + words[4 * k + k % 12 :]) for k in range(24)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, 2, 90).collect()}
    assert got == plain.near_groups(texts, 2, 90)


@pytest.mark.parametrize("registers", [72, 128])
def test_estimates_rarely_drop_similar_pairs(registers):
    equal = np.random.default_rng(3).binomial(registers, 0.8, 2_000_000)
    least = linking.least_estimate(0.8, registers)
    assert np.mean(equal / registers < least) < 3e-5 and least > 0.5


def test_short_unlike_texts_never_meet():
    hashes = np.random.default_rng(5).integers(0, 2**64, (50_000, 5), np.uint64)
    hashes.sort(axis=1)
    registers, keys = sketch(hashes.ravel(), np.arange(0, hashes.size + 1, 5))
    for band in keys.T:
        met = band[band != 0]
        assert len(np.unique(met)) == len(met) > 0
    assert ((keys != 0) == (registers.view(np.int64) != 0)).all()
    again = sketch(hashes[:1].ravel(), np.array([0, 5]))[1]
    assert (again == keys[:1]).all()


def test_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 30), (30, 40), (7, 7)], "node bigint, near bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(21)} | {30: 30, 40: 30}
    assert connected_components(edges.limit(0)).count() == 0


def test_repeated_lines(docs, nothing):
    rows = drop_repeated_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == plain.kept_lines(TEXTS)
    assert {(r["size"], r["item"]) for r in rows} == {("x", "y")}
    assert drop_repeated_lines(nothing).count() == 0


def test_repeated_paragraphs(docs, nothing):
    got = {(r.doc_id, r.paragraph, r.first_doc_id, r.removed) for r in repeated_paragraphs(docs).collect()}
    # 11 repeats a passage of 10 between words of its own
    assert got == {(1, 0, 1, False), (2, 0, 1, True), (3, 0, 1, True), (13, 0, 1, True), (10, 0, 10, False), (11, 0, 10, True)}
    assert repeated_paragraphs(nothing).count() == 0


def test_passages_inside_paragraphs_and_over_short_lines(spark):
    passage = sentence(20, 50).split()
    edited = passage[:25] + ["changed"] + passage[26:]
    wrapped = "\n".join(" ".join(passage[k : k + 6]) for k in range(0, 50, 6))
    texts = {
        1: f"{sentence(21)}\n{sentence(22)} {' '.join(passage)} {sentence(23)}",
        2: f"{sentence(24)} {' '.join(passage)} {sentence(25)}",
        3: f"{sentence(26)}\n{wrapped}\n{sentence(27)}",
        4: f"{sentence(28)} {' '.join(edited)} {sentence(29)}",
        5: sentence(30, 200),
    }
    rows = repeated_paragraphs(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.first_paragraph, r.removed) for r in rows} == {(1, 1, 1, False), (2, 1, 1, True), (3, 1, 1, True), (4, 1, 1, True)}
    for row in rows:
        words = texts[row.doc_id].lower().split()[row.start : row.end]
        assert len(words) >= 14 and " ".join(words) in " ".join(passage)


@pytest.mark.parametrize("part_words", [50_000, 25])
def test_benchmark_hits(spark, docs, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", part_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", part_words // 3)
    items = [(1, sentence(2, 30)), (2, "one"), (3, None), (4, ""), (5, "!?"), (2, "naïve"), (6, "x " + sentence(3, 12))]
    found = find_benchmark(docs, spark.createDataFrame(items, "item_id int, text string"))
    for (_, text, size, item), got in found.collect():
        assert (got.n_words, got.n_hit, got["items"]) == plain.benchmark_hits(text, items), text
        covered = " ".join(text[start:end] for start, end in got.spans) if text else ""
        assert len(plain.WORD.findall(covered.translate(plain.LOWER))) == got.n_hit
        assert (size, item) == ("x", "y")
    assert found.count() == docs.count()
    empty = find_benchmark(docs, spark.createDataFrame([], "item_id int, text string"))
    assert empty.filter("found.n_hit > 0").count() == 0


def test_licenses(docs, nothing):
    for row in scan_licenses(docs).collect():
        named = sorted((place.start, place.label) for place in row.places if place.is_name)
        assert (row.n_words, named) == plain.phrase_places(TEXTS[row.doc_id], NAMES), row.doc_id
        assert 0 <= row.score <= 1
    assert scan_licenses(nothing).count() == 0


def test_byte_level_tokens(spark, docs):
    path = ranks_path()
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    encode, decode = bpe.encoder(spark, path), bpe.decoder(spark, path)
    rows = docs.select("text", encode("text").alias("ids")).select("*", decode("ids").alias("again")).collect()
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.again == (row.text or "")
    assert "".join(bpe.stream_text([b"\xc3", b"\xa9"])) == "é"
    assert "".join(bpe.stream_text([b"\xc3"])) == "\ufffd"


def test_words_side_by_side():
    path = ranks_path()
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    rng = random.Random(5)
    texts = [None, "", "\0\0", "ab" * 100, "漢字" * 20]
    texts += ["".join(rng.choices("abctheinorsz \0éß漢\n-=1", k=rng.randint(1, 90))) for _ in range(2000)]
    words = bpe._Words(bpe.Transducer(bpe.load_ranks(path)))
    assert words.encode_texts(texts, bpe.splitter()).to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_fingerprints(spark, docs):
    marks = {r.doc_id: r.mark for r in docs.select("doc_id", fingerprints("text").alias("mark")).collect()}
    assert marks[1] != marks[2] and marks[4] == marks[5] == fingerprint(b"")
    pairs = spark.createDataFrame([(marks[1], marks[1]), (marks[1], marks[2]), (marks[1], marks[12]), (marks[1], None)], "a string, b string")
    same, close, far, none = (r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and close > 0.8 and far < 0.3 and none is None


def test_length_report(spark):
    lengths = [0, 3, 3, 5, 9000, None]
    df = spark.createDataFrame([(x,) for x in lengths], "n int")
    known = [x for x in lengths if x is not None]
    for row in length_report(df, F.col("n")).collect():
        limit = row.context_limit
        assert row.n_docs == known.count(limit)
        assert row.docs_within == sum(x <= limit for x in known) == len(known) - row.docs_longer
        assert row.tokens_within == sum(x for x in known if x <= limit)
        assert row.truncated_tokens == sum(min(x, limit) for x in known)


def test_disguised_words_are_restored(spark):
    # made-up texts; the insults stand in for what the scorer must find
    df = spark.createDataFrame([(k, "the idiot and others said it stood there") for k in range(200)], "doc_id bigint, text string")
    model = letter_model(df)
    assert {plain_word(x, model) for x in ("1d10t!", "idiiiot", "(idi0t)", "idiot***")} == {"idiot"}
    said = lambda text: set().union(*(plain_words(x, model) for x in tokens(text)))
    for text in ("an i d i o t here", "an I-D-I-O-T here", "id-iot", "id iot", "a i d i o t", "1d-10t"):
        assert "idiot" in said(text), text


def test_spacing_is_decoded(spark, data_root):
    # the insults and the sentence are made up for this test
    model = letter_model(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))
    assert restore("he is a m o r o n", model) == "he is a moron"
    assert restore("id-iot", model) == "idiot"
    assert restore("i am a man", model) == "i am a man"


def test_toxic_texts_are_found_and_clean_ones_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    score = fit_toxicity(docs, known.filter(seen))
    rows = docs.join(known.filter(~seen), "doc_id").select("label", (score("text") >= 0.5).alias("found")).collect()
    toxic, clean = ([r.found for r in rows if r.label == label] for label in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic) > 0
    assert sum(clean) <= 0.02 * len(clean)


def test_scores_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    for fit, label, least in ((fit_toxicity, "toxic", 0.5), (fit_quality, "quality", 0.3)):
        known = labels.select("doc_id", F.col(label).alias("label"))
        score = fit(docs, known.filter(seen))
        rows = docs.join(known.filter(~seen), "doc_id").select("label", score("text").alias("score")).collect()
        assert sum((r.score >= least) == r.label for r in rows) >= 0.9 * len(rows)
        odd = spark.createDataFrame([(None,), ("",), (" ",)], "text string").select(score("text").alias("score")).collect()
        assert all(0 <= r.score <= 1 for r in odd)
        assert fit(docs.limit(0), known.limit(0)) is not None

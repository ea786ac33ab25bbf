"""Corpus jobs over the tables of a data folder: each takes ``(spark,
data_dir)`` and returns one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe
from tickwise.llm.decontamination import find_benchmark
from tickwise.llm.divergence import source_divergence
from tickwise.llm.licenses import scan_licenses
from tickwise.llm.line_dedup import drop_repeated_lines
from tickwise.llm.near_dedup import near_duplicates
from tickwise.llm.packing import pack, token_pieces
from tickwise.llm.paragraph_dedup import repeated_paragraphs
from tickwise.llm.quality import fit_quality
from tickwise.llm.token_lengths import length_report, token_counter
from tickwise.llm.toxicity import fit_toxicity
from tickwise.llm.whitening import whiten
from tickwise.sources.tables import read_table


def ranks_path(folder: str | None = None) -> str:
    """Rank file of the byte-level vocabulary in ``folder``, by default the one
    that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> Column:
    """Whether a document is in the fifth whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int")
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens within every context limit; one row per length."""
    count = token_counter(spark, ranks_path())
    return length_report(read_table(spark, data_dir, "documents").select("text"), count("text"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return _scored(docs, fit_toxicity(docs, labels)("text"), 0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that several documents share; one row per occurrence."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    named = F.filter("places", lambda place: place["is_name"])
    starts = F.transform(named, lambda place: place["start"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        "score",
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return _scored(docs, fit_quality(docs, labels)("text"), 0.3)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses if shared lines stay in one document only."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2, percent=80)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_benchmark(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encode, decode = bpe.encoder(spark, ranks_path()), bpe.decoder(spark, ranks_path())
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and their most
    typical terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), ranks_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 16 whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))

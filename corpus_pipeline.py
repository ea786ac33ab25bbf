"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns; the last returns token ids. ``run`` writes every stage's
result and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, near_dedup
from tickwise.llm.decontamination import find_benchmark
from tickwise.llm.line_dedup import drop_repeated_lines
from tickwise.llm.queries import ranks_path
from tickwise.llm.toxicity import fit_toxicity
from tickwise.session import checkpointed
from tickwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.filter(fit_toxicity(docs, labels)("text") < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with lines that several hold left in one only; ``n_chars``
    follows the text. Documents left without any text go."""
    short = drop_repeated_lines(docs)
    kept = short.filter((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word
    shingles."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter("found.n_hit = 0").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    encode = bpe.encoder(spark, ranks_path())
    return docs.select("doc_id", encode("text").alias("ids")).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), name)
    return docs

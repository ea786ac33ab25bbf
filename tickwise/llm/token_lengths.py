"""Exact distribution of document lengths in tokens, to plan context lengths.

One histogram of encoded lengths answers every question about a context limit:
how many documents fit, and how many tokens are left if longer documents are
cut at the limit. Running sums over the histogram give all answers at once.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import PATTERN, load_ranks
from tickwise.session import checkpointed

#: Lengths whose running sums one task computes.
RANGE = 4096


def token_counter(spark: SparkSession, ranks_path: str, pattern: str = PATTERN) -> Callable[[Column | str], Column]:
    """A function that maps a text column to its number of tokens under the
    ranks of a byte-level vocabulary, without special tokens. Null and empty
    texts have none."""
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        return pa.array([len(encoding.encode_ordinary(text.as_py() or "")) for text in texts], pa.int64())

    return count


def length_report(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """One row for every length that occurs among ``docs``, taken as a context
    limit: ``context_limit``, ``n_docs`` of exactly that length, ``docs_within``
    and ``tokens_within`` for the documents no longer than it, ``docs_longer``,
    ``truncated_tokens`` (what remains of all documents cut at the limit) and
    ``quantile`` (share of documents no longer than it).

    Null lengths are left out. The histogram has a row a length, not a
    document, and its running sums are taken within ranges of lengths and then
    shifted by the totals of the ranges before. An empty table gives no rows.
    """
    counts = checkpointed(
        docs.select(n_tokens.cast("bigint").alias("length"))
        .filter("length is not null")
        .groupBy("length")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("range", F.floor(F.col("length") / RANGE)),
        "lengths",
    )
    tokens = F.col("length") * F.col("n_docs")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = (
        counts.groupBy("range")
        .agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "range",
            F.coalesce(F.sum("d").over(before), F.lit(0)).alias("docs_before"),
            F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
            F.sum("d").over(everything).alias("docs"),
        )
    )
    running = Window.partitionBy("range").orderBy("length")
    summed = counts.withColumns({"d": F.sum("n_docs").over(running), "t": F.sum(tokens).over(running)}).join(ranges, "range")
    within, longer = F.col("docs_before") + F.col("d"), F.col("docs") - F.col("docs_before") - F.col("d")
    return summed.select(
        F.col("length").alias("context_limit"),
        "n_docs",
        within.alias("docs_within"),
        (F.col("tokens_before") + F.col("t")).alias("tokens_within"),
        longer.alias("docs_longer"),
        (F.col("tokens_before") + F.col("t") + longer * F.col("length")).alias("truncated_tokens"),
        (within / F.col("docs")).alias("quantile"),
    )

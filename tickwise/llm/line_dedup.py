"""Dropping lines that many documents share: menus, notices and other text that
pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WHITESPACE, ascii_lower
from tickwise.session import checkpointed


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` (``doc_id`` bigint, unique; ``text``) without the lines that at
    least ``min_documents`` documents hold, except in the smallest doc_id that
    holds them.

    Lines are equal if they are after stripping ASCII white space at both ends
    and lower-casing A-Z; keys of fewer than ``min_length`` characters always
    stay. Each line is counted once per document. Returns the columns of
    ``docs`` with the shortened ``text``, and ``n_lines`` and ``n_dropped``,
    which replace columns of these names. A null or empty text is one empty
    line. Rows without a doc_id don't count and keep all lines; equal rows are
    treated alike.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    keys = F.transform(_lines(F.col("text")), lambda line: F.btrim(ascii_lower(line), F.lit(WHITESPACE)))
    hashed = F.transform(
        keys,
        lambda key: F.when(
            F.length(key) >= min_length, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
        ),
    )
    lines = (
        docs.filter("doc_id is not null")
        .select("doc_id", F.posexplode(hashed).alias("position", "key"))
        .filter("key is not null")
        .select("doc_id", "position", "key.a", "key.b")
    )
    repeated = checkpointed(
        lines.groupBy("a", "b")
        .agg(F.countDistinct("doc_id").alias("documents"), F.min("doc_id").alias("first"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents"),
        "repeated-lines",
    )
    drops = (
        lines.join(repeated, ["a", "b"])
        .filter("doc_id != first")
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("drops"))
    )
    text, drops_or_none = _lines(F.col("row.text")), F.coalesce("drops", F.array().cast("array<int>"))
    everything = F.sequence(F.lit(0), F.size(text) - 1)
    kept = F.transform(F.array_except(everything, drops_or_none), lambda at: F.get(text, at))
    shortened = F.when(F.col("drops").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    new = {
        "text": shortened,
        "n_lines": F.size(text).cast("bigint"),
        "n_dropped": F.size(drops_or_none).cast("bigint"),
    }
    columns = [new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.join(drops, "doc_id", "left").select(*columns, *(value.alias(name) for name, value in new.items()))

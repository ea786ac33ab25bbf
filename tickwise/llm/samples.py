"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_documents`` rows of
    ``labels`` (``doc_id``, ``label`` 0 or 1; other labels are left out), drawn
    by a hash of doc_id. Only the drawn ids travel, to where the texts are."""
    drawn = (
        labels.filter("label in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

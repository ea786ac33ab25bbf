"""Finding licence texts by a positional index of their rare words.

Each template is a phrase of a licence. Its words and their offsets form an
index. A document's licence words, looked up there, each vote for the place
where the template would start; words that agree on a place add up, weighted
by how rare they are in the corpus. A place counts if the template's rarest
word stands there, and as a licence if all mandatory words do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import ascii_lower
from tickwise.session import checkpointed

#: Licence names, whose every word is mandatory.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences of licences and notices, whose common words may differ.
SENTENCES = {
    "this program is free software you can redistribute it": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software": "isc",
    "all rights reserved": "proprietary",
}

COMMON = {"a", "all", "and", "any", "can", "in", "is", "it", "of", "or", "the", "this", "to", "you"}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _index() -> list[tuple[int, str, bool, str, int]]:
    """Rows (template, label, is_name, word, offset) of all mandatory words."""
    rows = []
    for template, (phrase, label) in enumerate([*NAMES.items(), *SENTENCES.items()]):
        is_name = phrase in NAMES
        rows += [
            (template, label, is_name, word, offset)
            for offset, word in enumerate(phrase.split())
            if is_name or word not in COMMON
        ]
    return rows


def _words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), lambda word: word != "")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in ``docs`` (``doc_id``, ``text``).

    Words consist of ASCII letters, digits and characters beyond ASCII; A-Z
    case is ignored. Returns one row per input row: ``doc_id``, ``n_words``,
    ``places`` (an array of ``start`` in words from 0, ``label`` and
    ``is_name``, in order) and ``score``, the largest weighted share of a
    template's mandatory words found in place, 0 without any. Null and empty
    texts have no words and no places. Other columns are ignored.
    """
    index = docs.sparkSession.createDataFrame(_index(), "template int, label string, is_name boolean, word string, offset int")
    vocabulary = sorted({row[3] for row in _index()})
    postings = F.filter(
        F.transform("words", lambda word, at: F.when(word.isin(vocabulary), F.struct(word.alias("word"), at.alias("at")))),
        lambda posting: posting.isNotNull(),
    )
    found = checkpointed(
        docs.select("doc_id", _words(F.col("text")).alias("words")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            postings.alias("postings"),
        ),
        "licence-words",
    )
    words = found.select("row", F.explode("postings").alias("posting")).select("row", "posting.*")
    rows = found.count()
    rarity = words.groupBy("word").agg(F.log((rows + 1) / F.countDistinct("row")).alias("weight"))
    weighed = index.join(rarity, "word", "left").fillna(0.0, ["weight"])
    totals = weighed.groupBy("template").agg(
        F.sum("weight").alias("total"), F.count("*").alias("mandatory"), F.max(F.struct("weight", "offset")).alias("rarest")
    )
    lookup = checkpointed(weighed.join(totals, "template"), "licence-index")  # one row a word of a template
    places = (
        words.join(F.broadcast(lookup), "word")
        .withColumn("start", F.col("at") - F.col("offset"))
        .groupBy("row", "template", "start", "label", "is_name", "mandatory", "total")
        .agg(
            F.count("*").alias("in_place"),
            F.sum("weight").alias("weight"),
            F.max(F.col("offset") == F.col("rarest.offset")).alias("anchored"),
        )
        .filter("anchored")
    )
    complete = F.col("in_place") == F.col("mandatory")
    share = F.when(complete, 1.0).otherwise(F.least(F.lit(1.0), F.col("weight") / F.col("total")))
    by_row = places.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(complete, F.struct(F.col("start").cast("bigint").alias("start"), "label", "is_name")))).alias("places"),
        F.max(share).alias("score"),
    )
    none = F.array().cast("array<struct<start:bigint,label:string,is_name:boolean>>")
    return found.join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", none).alias("places"), F.coalesce("score", F.lit(0.0)).alias("score")
    )

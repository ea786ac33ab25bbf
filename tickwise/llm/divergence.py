"""How far the sources of each language differ in their vocabulary.

Most of a corpus repeats a limited stock of words, so text is cut at white space into
chunks first: chunks are counted where the documents lie, every different chunk is
split into terms once for the whole corpus, and the terms are joined back to the
counts. A term belongs to a language if enough of its documents hold it.

Shares of terms are whole numbers of a billionth, smoothed so that no term has a
share of none, and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpointed

#: A term: letters and everything beyond ASCII, after lower-casing A-Z.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Bytes of text counted at once; one longer document is counted on its own.
SLICE_BYTES = 16 << 20

#: Shares that one task compares at once, as terms times sources.
CELLS = 500_000

COUNTS = "lang string, chunk string, n_docs bigint, sources array<struct<source: string, n: bigint>>, docs array<bigint>"


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)


def _lists(starts: np.ndarray, total: int, values: pa.Array, mask: np.ndarray | None = None) -> pa.Array:
    ends = pa.array(np.append(starts, total), pa.int32())
    return pa.ListArray.from_arrays(ends, values, mask=None if mask is None else pa.array(mask))


def _count(rows: pa.RecordBatch, min_docs: int) -> pa.RecordBatch:
    """Chunks of some documents (``row``, ``lang``, ``source``, ``text``)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(rows.column("text")))
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten().dictionary_encode()
    code = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    chunks = words.dictionary
    langs, sources = (rows.column(name).dictionary_encode() for name in ("lang", "source"))
    lang, source = (c.indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in (langs, sources))
    # Occurrences per document and chunk, then grouped by language, chunk and source.
    pairs, n = np.unique(code * len(rows) + owner, return_counts=True)
    code, owner = np.divmod(pairs, max(1, len(rows)))
    chunk_of = lang[owner] * len(chunks) + code
    order = np.lexsort((source[owner], chunk_of))
    chunk_of, owner, n = chunk_of[order], owner[order], n[order]
    entries = _starts(chunk_of * max(1, len(sources.dictionary)) + source[owner])
    groups = _starts(chunk_of)
    entry_values = pa.StructArray.from_arrays(
        [sources.dictionary.take(pa.array(source[owner][entries])), pa.array(np.add.reduceat(n, entries) if len(n) else n, pa.int64())],
        ["source", "n"],
    )
    n_docs = np.diff(np.append(groups, len(n)))
    enough = n_docs >= min_docs
    few = ~np.repeat(enough, n_docs)
    documents = rows.column("row").to_numpy(zero_copy_only=False)[owner][few]
    before = np.concatenate([[0], np.cumsum(few)])
    own_lang, own_chunk = np.divmod(chunk_of[groups], max(1, len(chunks)))
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(own_lang)),
            chunks.take(pa.array(own_chunk)),
            pa.array(n_docs, pa.int64()),
            _lists(np.searchsorted(entries, groups), len(entries), entry_values),
            _lists(before[groups], len(documents), pa.array(documents, pa.int64()), enough),
        ],
        ["lang", "chunk", "n_docs", "sources", "docs"],
    )


def chunk_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per slice of the documents (``lang``, ``source``, ``text``), language and
    lower-cased chunk: occurrences in each source, and how many and which documents
    hold it. The latter are null where ``min_docs`` or more of the slice do, which is
    all that needs to be known then."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            first = 0
            while first < len(batch):
                held = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, held + SLICE_BYTES, side="right")))
                yield _count(batch.slice(first, last - first), min_docs)
                first = last

    return docs.select(F.monotonically_increasing_id().alias("row"), "lang", "source", "text").mapInArrow(count, COUNTS)


def chunk_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``chunk`` and ``term`` for every occurrence of a term in a different chunk,
    without terms whose chunks lie in fewer than ``min_docs`` documents together:
    most different words of a corpus are that rare."""
    chunks = counts.groupBy("chunk").agg(F.sum("n_docs").alias("n_docs"))
    terms = chunks.select("chunk", "n_docs", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), 0)).alias("term"))
    common = terms.groupBy("term").agg(F.sum("n_docs").alias("most")).filter(F.col("most") >= min_docs)
    return terms.join(common, "term").select("chunk", "term")


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n`` occurrences, for the terms that at
    least ``min_docs`` documents of the language hold."""
    counts = checkpointed(chunk_counts(docs, min_docs), "chunk-counts")
    terms = checkpointed(chunk_terms(counts, min_docs), "chunk-terms")
    found = checkpointed(counts.drop("n_docs").join(terms, "chunk").drop("chunk"), "term-counts")
    holders = found.select("lang", "term", F.col("docs").isNull().alias("enough"), F.explode_outer("docs").alias("doc"))
    holders = holders.groupBy("lang", "term").agg(F.max("enough").alias("enough"), F.count_distinct("doc").alias("docs"))
    kept = holders.filter(F.col("enough") | (F.col("docs") >= min_docs)).select("lang", "term")
    entries = found.join(kept, ["lang", "term"], "left_semi").select("lang", "term", F.inline("sources"))
    return entries.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1: its count plus 2, of the total
    plus 2 for each term."""
    scaled = (count + 2).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms * 2).cast("decimal(38,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed distances between all sources of a language over some terms."""
    groups = groups.sort_values("source")
    names = groups["source"].to_numpy()
    code, distinct = pd.factorize(terms["term"])
    shares = np.repeat(groups["unseen"].to_numpy(np.int64)[:, None], len(distinct), axis=1)
    shares[pd.Index(names).get_indexer(terms["source"]), code] = terms["p"].to_numpy(np.int64)
    out = []
    for i, name in enumerate(names):
        gap = shares - shares[i]
        value = (gap * gap // np.maximum(shares + shares[i], 1)).sum(axis=1)
        others = np.arange(len(names)) != i
        out.append(pd.DataFrame({"source": name, "item": names[others], "value": value[others]}))
    return pd.concat(out).assign(lang=groups["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """For every source of a language in ``docs`` (``lang``, ``source``, ``text``):
    how far its vocabulary lies from that of each other source (part 'pair'), and the
    ``top`` terms that it uses more than the language does (part 'term').

    ``value`` sums ``(p - q)**2 / (p + q)``, rounded down for each term, over the
    terms' shares p and q; ``rank`` counts from 1 within source and part by falling
    value, then by item. Null texts and names count as empty; other columns are
    ignored. A source without terms takes part with even shares; a language without
    any common term has pairs of value 0. An empty table gives no rows.
    """
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = checkpointed(term_counts(text, min_docs), "source-terms")
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("m"))
    sizes = langs.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("m").alias("all"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = text.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "all"])
    none = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) * F.col("terms") / CELLS)
    groups = checkpointed(groups.withColumns({"unseen": none, "blocks": F.greatest(blocks, F.lit(1))}), "sources")

    shared = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    by_block = shared.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "p")
    spread = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source", "unseen")
    sums = (
        by_block.groupBy("lang", "block")
        .cogroup(spread.groupBy("lang", "block"))
        .applyInPandas(_compare, "lang string, source string, item string, value bigint")
    )
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    q = share(F.col("m"), F.col("all"), F.col("terms"))
    typical = shared.join(langs, ["lang", "term"]).withColumn("q", q).filter("p > q")
    typical = typical.select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    both = pairs.select("*", rank.alias("rank"), F.lit("pair").alias("part")).unionByName(
        typical.select("*", rank.alias("rank"), F.lit("term").alias("part")).filter(F.col("rank") <= top)
    )
    return both.select("lang", "source", "part", "item", "value", "rank")

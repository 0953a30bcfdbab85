"""How far the sources of a language differ in the words that they use.

Every source gets a smoothed distribution over the terms of its language. Two of them are compared by summing,
over the whole vocabulary, the squared difference of a term's shares against the share in the other source. Most
terms are rare and have the same count in many sources, so the vocabulary is put in an order in which equal counts lie together and
each source's column of counts is run-length encoded. A pair of columns is then compared run by run: where the runs
of both overlap, one value is computed and multiplied by the length of the overlap. All numbers are integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import text_slices
from strata.llm.settling import settled
from strata.operators.joins import fits_broadcast

#: Shares are counted in parts of this number.
WHOLE = 1_000_000_000
#: Documents of its language that a term must occur in.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
LISTED = 200
#: Bytes of text whose terms are counted together, and counts (terms times sources) that are compared in one task.
COUNTED, CELLS = 16 << 20, 1 << 19
#: Tables of sources are sent to every task up to so many rows.
SENT = 100_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes that make up terms: ASCII letters and everything beyond ASCII.
LETTER = np.isin(np.arange(256), [*range(ord("a"), ord("z") + 1), *range(128, 256)])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of some texts in order, lower-cased where they are ASCII, and the text that each is in."""
    data = LOWER[data]
    letter = LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = letter[heads]
    at = np.flatnonzero(starts)
    before = np.cumsum(letter)
    ends = np.append(before[at] - 1, before[-1] if len(before) else 0).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[letter])])
    return found, np.searchsorted(offsets, at, "right") - 1


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[heads], np.diff(np.append(heads, len(keys)))


def _term_rows(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``count`` and the ``docs`` it is in, summed over some texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pc.binary_join_element_wise(*(batch.column(c).cast(pa.binary()) for c in ("lang", "source")), b"\xff").dictionary_encode()
            groups = names.indices.to_numpy()
            first = np.unique(groups, return_index=True)[1]
            for row, data, offsets in text_slices(batch.column("text"), COUNTED):
                found, rows = terms(data, offsets)
                if not len(found):
                    continue
                found = found.dictionary_encode()
                size, codes = len(found.dictionary), found.indices.to_numpy().astype(np.int64)
                by_text, counts = _counted(rows * size + codes)
                keys = groups[row + by_text // size] * np.int64(size) + by_text % size
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
                heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                own = pa.array(first[keys[heads] // size])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(own), batch.column("source").take(own),
                     found.dictionary.take(pa.array(keys[heads] % size)).cast(pa.string()),
                     pa.array(np.add.reduceat(counts, heads)), pa.array(np.diff(np.append(heads, len(keys))))],
                    ["lang", "source", "term", "count", "docs"])

    return documents.mapInArrow(run, "lang string, source string, term string, count long, docs long")


def _kept_terms(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``term``, its ``total`` and its ``counts`` by source, for terms in ``least`` documents of the language."""
    rows = _term_rows(documents)
    buckets = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(table: pa.Table) -> pa.Table:
        codes = {c: table[c].combine_chunks().dictionary_encode() for c in ("lang", "source", "term")}
        lang, source, term = (codes[c].indices.to_numpy().astype(np.int64) for c in codes)
        sources = len(codes["source"].dictionary)
        keys = lang * len(codes["term"].dictionary) + term
        _, own = np.unique(keys, return_inverse=True)
        often = np.bincount(own, table["docs"].to_numpy()) >= least
        at = np.flatnonzero(often[own])
        cells, cell = np.unique(own[at] * sources + source[at], return_inverse=True)
        counts = np.zeros(len(cells), np.int64)
        np.add.at(counts, cell, table["count"].to_numpy()[at])
        heads = np.flatnonzero(np.concatenate(([True], cells[1:] // sources != cells[:-1] // sources))) if len(cells) else np.zeros(0, int)
        first = np.zeros(len(often), np.int64)
        first[own[at]] = at
        first = pa.array(first[cells[heads] // sources])
        pairs = pa.StructArray.from_arrays([codes["source"].dictionary.take(pa.array(cells % sources)), pa.array(counts)], ["source", "count"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(cells)).astype(np.int32)), pairs)
        return pa.table({"lang": table["lang"].take(first), "term": table["term"].take(first),
                         "total": np.add.reduceat(counts, heads) if len(cells) else counts, "counts": lists})

    bucket = F.pmod(F.xxhash64("lang", "term"), F.lit(buckets)).alias("bucket")
    return rows.select("*", bucket).groupBy("bucket").applyInArrow(
        run, "lang string, term string, total long, counts array<struct<source: string, count: long>>")


def _shares(counts: np.ndarray, of: int) -> np.ndarray:
    """1 + WHOLE * (count + 1) / of, rounded down, without overflow."""
    values, at = np.unique(counts, return_inverse=True)
    return np.array([1 + WHOLE * (n + 1) // of for n in values.tolist()], np.int64)[at]


def compared_runs(columns: np.ndarray, lengths: np.ndarray, totals: list[int]) -> np.ndarray:
    """Divergence of every source (row) from every other one (column of the result).

    ``columns`` has a row for each group of terms with the same counts and a column for each source, ``lengths`` has the
    number of terms in each group, and ``totals`` what the counts of each source, each plus 1, add up to over the vocabulary.
    """
    order = np.lexsort(columns.T)
    columns, ends = columns[order], np.cumsum(lengths[order])
    cuts, shares = [], []
    for column, total in zip(columns.T, totals, strict=True):
        cuts.append(np.flatnonzero(np.concatenate((column[1:] != column[:-1], [True]))))
        shares.append(_shares(column[cuts[-1]], total))
    out = np.zeros((len(totals), len(totals)), np.int64)
    for i in range(len(totals)):
        for j in range(i):
            edges = np.union1d(cuts[i], cuts[j])
            overlap = np.diff(ends[edges], prepend=0)
            p, q = shares[i][np.searchsorted(cuts[i], edges)], shares[j][np.searchsorted(cuts[j], edges)]
            squares = (p - q) ** 2
            out[i, j], out[j, i] = (squares // q * overlap).sum(), (squares // p * overlap).sum()
    return out


def _pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and how far the first is from it."""
    alike = kept.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    heads = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"), F.first("vocabulary").alias("vocabulary"))
    shards = F.ceil(F.col("vocabulary") * F.size("sources") / CELLS + 1e-9).cast("int")
    heads = settled(heads.withColumn("shards", F.greatest(shards, F.lit(1))))
    alike = alike.join(heads.select("lang", "shards"), "lang").select(
        "lang", F.pmod(F.xxhash64("counts"), F.col("shards")).cast("int").alias("shard"), "counts", "terms")
    heads = heads.select("lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "sources")

    def run(groups: pa.Table, head: pa.Table) -> pa.Table:
        known = head["sources"].combine_chunks().flatten()
        names, counts = known.field("source"), groups["counts"].combine_chunks()
        cells = counts.flatten()
        columns = np.zeros((len(groups), len(names)), np.int64)
        at = np.repeat(np.arange(len(groups)), counts.value_lengths().to_numpy())
        columns[at, pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("count").to_numpy()
        value = np.zeros((len(names),) * 2, np.int64)
        if len(groups):
            value = compared_runs(columns, groups["terms"].to_numpy(), known.field("size").to_pylist())
        i, j = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array(head["lang"].to_pylist() * len(i), pa.string()), "source": names.take(pa.array(i)),
                         "item": names.take(pa.array(j)), "value": value[i, j]})

    compared = alike.groupBy("lang", "shard").cogroup(heads.groupBy("lang", "shard")).applyInArrow(
        run, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(count: str, size: str) -> F.Column:
    return F.expr(f"1 + ({WHOLE} * (cast({count} as decimal(28,0)) + 1)) div {size}")


def _typical(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term that it uses more than its language does) and how far the shares differ."""
    known = sources.select("lang", "source", "size", "lang_size")
    cells = kept.select("lang", F.col("term").alias("item"), "total", F.inline("counts"))
    cells = cells.join(F.broadcast(known) if fits_broadcast(known, SENT) else known, ["lang", "source"])
    shares = cells.select("lang", "source", "item", _share("count", "size").alias("p"), _share("total", "lang_size").alias("q"))
    return shares.filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    Part ``pair`` has every other source of the language, the most different first. Part ``term`` has up to ``listed``
    terms that are more frequent in the source than in its language. Terms are runs of letters and characters beyond ASCII, of which only A to Z are
    lower-cased; a language keeps those in at least ``least`` of its documents. A null text, language or source
    counts as an empty one. A source without terms is compared too; where a language has no term left, all values are 0.
    Equal values are ranked by item. An empty table gives no rows.
    """
    filled = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = settled(_kept_terms(filled, least))
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("total").alias("lang_count"))
    by_source = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("own"))
    found = filled.select("lang", "source").distinct().join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left").na.fill(0)
    sources = settled(found.select("lang", "source", "vocabulary", (F.col("own") + F.col("vocabulary")).alias("size"),
                                   (F.col("lang_count") + F.col("vocabulary")).alias("lang_size")))

    def ranked(part: str, values: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", _pairs(kept, sources)).union(ranked("term", _typical(kept, sources)).filter(F.col("rank") <= listed))

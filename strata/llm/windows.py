"""Removing passages that an earlier document has, by windows of words that are counted in super-k-mers.

The minimiser of a window is the least hash among the short runs of words in it. Equal windows have equal minimisers,
and neighbouring windows mostly share one. So consecutive windows with one minimiser travel together, packed as one
string of words, to the bucket of the minimiser, where all windows are sorted and each finds the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.arrays import FACTOR, SPACE, mixed, span_hashes, text_bytes, text_slices, window_hashes, words
from strata.llm.settling import settled
from strata.operators.joins import frequent_keys

#: Words of a window, and of the runs that minimisers are chosen from.
WIDTH, RUN = 13, 3
#: Share of all packed strings from which the windows of a minimiser are dealt out one by one.
FREQUENT = 0.0005
#: Turns that the minimisers are dealt with in; more of them need less disk for what is shuffled.
TURNS = 2
#: Buckets for each shuffle partition. One is held in memory at a time.
BUCKETS = 8
#: Bytes of text that are cut at once, and words that are hashed at once.
CUT, HASHED = 4 << 20, 1 << 17
NO_ID = np.iinfo(np.int64).max


def _least_place(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Where the least of every ``reach`` neighbours is; the first of equals."""
    low = np.uint64((1 << len(ranks).bit_length()) - 1)
    x, size = ranks & ~low | np.arange(len(ranks), dtype=np.uint64), 1
    while size * 2 <= reach:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    x = np.minimum(x[: len(x) - reach + size], x[reach - size :]) if reach > size else x
    return (x & low).astype(np.int64)


def super_kmers(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: their first word, number of windows and minimiser.

    ``hashes`` are those of the words of some texts, and ``rows`` says which text each is in.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = mixed(window_hashes(hashes, RUN))
    at = _least_place(runs, width - RUN + 1)
    inside = rows[: len(at)] == rows[width - 1 :]
    cut = np.concatenate(([True], (runs[at[1:]] != runs[at[:-1]]) | (rows[1 : len(at)] != rows[: len(at) - 1]) | (inside[1:] != inside[:-1])))
    first = np.flatnonzero(cut)
    counts = np.diff(np.append(first, len(at)))
    first, counts = first[inside[first]], counts[inside[first]]
    return first, counts, runs[at[first]].view(np.int64)


def _single(first: np.ndarray, counts: np.ndarray, minimisers: np.ndarray, frequent: np.ndarray, hashes: np.ndarray, width: int) -> tuple:
    """The same runs, but windows with a frequent minimiser one by one, each under its own hash."""
    split = np.isin(minimisers, frequent)
    if not split.any():
        return first, counts, minimisers
    n = counts[split]
    single = np.repeat(first[split], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    own = mixed(window_hashes(hashes, width))[single].view(np.int64)
    return (np.concatenate((first[~split], single)), np.concatenate((counts[~split], np.ones(len(single), np.int64))),
            np.concatenate((minimisers[~split], own)))


def _packed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of some spans as strings."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word; works on few of them at a time, as the working arrays are many times as large as the text."""
    parts = [span_hashes(data[starts[i] : (last := ends[i : i + HASHED])[-1]], starts[i : i + HASHED] - starts[i], last - starts[i])
             for i in range(0, len(starts), HASHED)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


class Words:
    """The words of some texts, each of which ends in white space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.rows = words(data, offsets)
        self.hashes = _hashes(data, starts, ends)
        solid = ~SPACE[data]
        kept = solid.copy()
        kept[ends] = True
        # the words with one space after each, so that equal windows have equal bytes
        self.bytes = np.where(solid, data, np.uint8(ord(" ")))[kept]
        self.sizes = ends - starts + 1
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.first = np.searchsorted(self.rows, np.arange(len(offsets)))

    def places(self, at: np.ndarray) -> np.ndarray:
        """Where in its text each of some words is."""
        return at - self.first[self.rows[at]]


def earliest(packed: pa.Array, ids: np.ndarray, minimisers: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that a smaller id has too: which packed string, first window in it, number of windows.

    Words become numbers, and windows get ranks by joining the ranks of their halves, so that they are compared exactly.
    """
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(minimisers, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], minimisers[order][1:] != minimisers[order][:-1])))
    sizes = np.diff(np.append(heads, len(order)))
    shared = np.minimum.reduceat(ids[order], heads) < np.maximum.reduceat(ids[order], heads)
    chosen = order[np.repeat(shared, sizes)]
    if not len(chosen):
        return (np.zeros(0, np.int64),) * 3
    data, offsets = text_bytes(packed.take(pa.array(chosen)))
    starts, ends, rows = words(data, offsets)
    ranks = _packed(data, starts, ends).dictionary_encode().indices.to_numpy().astype(np.int64)
    size, known = 1, ranks
    while size < width:
        step = min(size, width - size)
        pairs = known[: len(known) - step] * (len(ranks) + 1) + known[step:]
        known, size = np.unique(pairs, return_inverse=True)[1], size + step
    inside = rows[: len(known)] == rows[width - 1 :]
    at, known = np.flatnonzero(inside), known[inside]
    own = ids[chosen[rows[at]]]
    least = np.full(known.max() + 1, NO_ID)
    np.minimum.at(least, known, own)
    at = at[least[known] < own]
    cut = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (rows[at[1:]] != rows[at[:-1]])))) if len(at) else at
    first = np.searchsorted(rows, rows[at[cut]])
    return chosen[rows[at[cut]]], at[cut] - first, np.diff(np.append(cut, len(at)))


def _super_kmer_rows(texts: DataFrame, width: int, frequent: list[int], turn: int) -> DataFrame:
    """The packed strings of one turn, with the ``bucket`` that each goes to.

    A string that several texts of a task have is sent for the earliest only: the others already have an earlier
    text, and go as a place and a number of windows without ``words``.
    """
    buckets = BUCKETS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = np.array(frequent, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), CUT):
                found = Words(data, offsets)
                first, counts, minimisers = _single(*super_kmers(found.hashes, found.rows, width), often, found.hashes, width)
                now = minimisers.view(np.uint64) % np.uint64(TURNS) == turn
                first, counts, minimisers = first[now], counts[now], minimisers[now]
                packed = _packed(found.bytes, found.starts[first], found.ends[first + counts + width - 2])
                text = row + found.rows[first]
                ids, codes = batch.column("doc_id").to_numpy()[text], packed.dictionary_encode().indices.to_numpy()
                least = np.full(len(codes), NO_ID)
                np.minimum.at(least, codes, ids)
                later = ids > least[codes]
                bucket = mixed(np.where(later, ids, minimisers).view(np.uint64)) % np.uint64(buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int32)), pa.array(minimisers), pa.array(ids), batch.column("mark").take(pa.array(text)),
                     pa.array(found.places(first).astype(np.int32)), pa.array(counts.astype(np.int32)),
                     pc.if_else(pa.array(later), pa.scalar(None, pa.binary()), packed)],
                    ["bucket", "minimiser", "doc_id", "mark", "start", "count", "words"])

    return texts.mapInArrow(run, "bucket int, minimiser long, doc_id long, mark int, start int, count int, words binary")


def _repeated(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``mark`` and runs (``start``, ``count``) of windows that an earlier text has."""

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), CUT):
                starts, ends, rows = words(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(super_kmers(_hashes(data, starts, ends), rows, width)[2])], ["minimiser"])

    def resolve(table: pa.Table) -> pa.Table:
        sent = table["words"].is_valid()
        known, table = table.filter(pc.invert(sent)), table.filter(sent)
        at, skip, count = earliest(table["words"].combine_chunks(), table["doc_id"].to_numpy(), table["minimiser"].to_numpy(), width)
        found = table.select(["doc_id", "mark", "start"]).take(pa.array(at))
        found = found.set_column(2, "start", pa.array(found["start"].to_numpy() + skip.astype(np.int32)))
        found = found.append_column("count", pa.array(count.astype(np.int32)))
        return pa.concat_tables([found, known.select(found.column_names)])

    frequent = frequent_keys(texts.select("text").mapInArrow(minimisers, "minimiser long"), "minimiser", FREQUENT)
    out = None
    for turn in range(TURNS):
        dealt = _super_kmer_rows(texts, width, frequent, turn)
        found = settled(dealt.groupBy("bucket").applyInArrow(resolve, "doc_id long, mark int, start int, count int"))
        out = found if out is None else out.union(found)
    return out


def remove_repeated_windows(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the words of windows that also start in a document with a smaller ``doc_id``.

    A window is ``width`` consecutive words of one document, and a word is a run of characters other than ASCII white space. Windows are
    judged on the texts as given. ``text`` becomes the remaining words joined by one space; ``n_words`` and ``n_removed`` are added, and
    other columns pass through, apart from older ones with these names. A null text stays null and has no words. A document without an id comes
    after all others, and several of them are not compared with each other; neither are rows that share an id.
    """
    if width < RUN:
        raise ValueError(f"a window needs {RUN} words or more")
    keys = {"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "__mark": F.hash("text")}
    texts = documents.select(keys["__id"].alias("doc_id"), keys["__mark"].alias("mark"), F.concat("text", F.lit(" ")).alias("text"))
    spans = _repeated(texts.filter("text is not null"), width).groupBy(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark")).agg(
        F.collect_list("start").alias("__starts"), F.collect_list("count").alias("__counts"))
    added = {"text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}
    others = [c for c in documents.columns if c not in added]
    rows = documents.withColumns(keys).join(spans, ["__id", "__mark"], "left").select(
        *others, F.concat("text", F.lit(" ")).alias("text"), "__starts", "__counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), CUT):
                part = batch.slice(row, len(offsets) - 1)
                found = Words(data, offsets)
                starts, counts = (part.column(c) for c in ("__starts", "__counts"))
                first = np.repeat(found.first[:-1], pc.fill_null(starts.value_lengths(), 0).to_numpy()) + starts.flatten().to_numpy()
                edges = np.zeros(len(found.rows) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + counts.flatten().to_numpy() + width - 1, -1)
                kept = np.cumsum(edges[:-1]) == 0
                texts = _joined(found, kept, part.num_rows)
                total = np.diff(found.first)
                left = np.bincount(found.rows[kept], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pc.if_else(part.column("text").is_valid(), texts, pa.scalar(None, pa.string())),
                     pa.array(total), pa.array(total - left)], [*others, *added])

    schema = T.StructType([*(documents.schema[c] for c in others), *(T.StructField(c, kind) for c, kind in added.items())])
    return rows.mapInArrow(run, schema)


def _joined(found: Words, kept: np.ndarray, texts: int) -> pa.Array:
    """The kept words of every text, joined by one space."""
    sizes = np.where(kept, found.sizes, 0)
    last = np.flatnonzero(kept)
    last = last[np.append(found.rows[last][1:] != found.rows[last][:-1], [True] * (len(last) > 0)).astype(bool)]
    there = np.repeat(kept, found.sizes)
    there[found.ends[last] - 1] = False
    sizes[last] -= 1
    ends = np.append(0, np.cumsum(sizes))[found.first].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(ends), pa.py_buffer(found.bytes[there])])

"""Removing text that repeats across documents, byte by byte, with merged suffix arrays.

A byte goes when a string of ``WIDTH`` bytes that covers it also starts in a document with a
smaller id. Every such string has an anchor, the least hash of the short strings in it, so
equal strings meet under one anchor and text whose anchors occur in one document
only needs no further look. The text around shared anchors is sorted in shards; the shards'
Burrows-Wheeler transforms are merged by refining their interleave symbol by symbol, which also
marks where common prefixes end and so gives the repeated intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.arrays import BYTE_CODES, FACTOR, mixed, text_bytes, text_slices, window_hashes
from strata.llm.settling import settled

#: Bytes of a string that counts as repeated (even), and of the strings hashed for anchors (8 to 16).
WIDTH, GRAM = 50, 16
#: Bytes of a shard, and of the shards that are merged at once.
SHARD, MERGED = 1 << 18, 1 << 20
#: Documents that may share an anchor. The strings of more common ones become anchors of their own, which deals them out.
CROWD = 50_000
#: Bits of an anchor that its mark leaves out.
MARK = np.uint64(32)
#: Ends a text in a shard; no UTF-8 text has this byte.
END = 0xFF
FAR = np.iinfo(np.int64).max


def _least_in_reach(x: np.ndarray, reach: int) -> np.ndarray:
    size = 1
    while size * 2 <= reach:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - reach + size], x[reach - size :]) if reach > size else x


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    words = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,)) * FACTOR
    hashes = words[: len(data) - GRAM + 1] ^ (words[GRAM - 8 :] >> np.uint64(29))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTOR
    return hashes


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: row, start in the row, number of strings, anchor."""
    if len(data) < WIDTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    anchors = _least_in_reach(_grams(data), WIDTH - GRAM + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[: len(anchors)] == rows[WIDTH - 1 :]
    cut = np.ones(len(anchors), bool)
    cut[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (rows[1 : len(anchors)] != rows[: len(anchors) - 1])
    starts = np.flatnonzero(cut)
    counts = np.diff(np.append(starts, len(anchors)))
    keep = inside[starts]
    starts, counts = starts[keep], counts[keep]
    return rows[starts], starts - offsets[rows[starts]], counts, anchors[starts]


def _ranked(keys: list[np.ndarray], size: int) -> tuple[list[np.ndarray], int]:
    """Keys under ``size`` replaced by their ranks among those that occur."""
    there = np.zeros(size, bool)
    for k in keys:
        there[k] = True
    ranks = np.cumsum(there, dtype=np.int32) - 1
    return [ranks[k] for k in keys], int(ranks[-1]) + 1


def _symbols(shards: list[np.ndarray]) -> list[tuple[int, list[np.ndarray]]]:
    """Steps (bytes, their codes at every place of every shard) that add up to ``WIDTH`` bytes.

    Several bytes are coded as one 16-bit symbol where the shards have few enough different ones.
    """
    def joined(a: tuple, b: tuple, length: int) -> tuple[list[np.ndarray], int]:
        return _ranked([x * b[1] + np.roll(y, -length) for x, y in zip(a[0], b[0], strict=True)], a[1] * b[1])

    one = _ranked(shards, 256)
    two = joined(one, one, 1)
    length, codes = 2, two
    for more, other in ((2, two), (1, one)):
        if two[1] * other[1] <= 1 << 24 and (longer := joined(two, other, 2))[1] <= 1 << 16:
            length, codes = 2 + more, longer
            break
    two, codes = ([c.astype(np.uint16) for c in x[0]] for x in (two, codes))
    return [(length, codes)] * (WIDTH // length) + [(2, two)] * (WIDTH % length // 2)


def sorted_shard(size: int, steps: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Where the suffixes of a shard start, in order of their first ``WIDTH`` bytes."""
    order = np.arange(size)
    for length, codes in steps:
        order = order - length
        order[order < 0] += size
        order = order[np.argsort(codes[order], kind="stable")]
    return order


def merged_intervals(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards in order of their first ``WIDTH`` bytes, and the interval of each.

    Suffixes in one interval begin with the same ``WIDTH`` bytes. Only the interleave of the
    shards is refined: what comes before a suffix says where the longer suffix belongs.
    """
    steps = _symbols(shards)
    orders = [sorted_shard(len(text), [(n, codes[i]) for n, codes in steps]) for i, text in enumerate(shards)]
    before = {n: np.concatenate([c[o - n] for c, o in zip(codes, orders, strict=True)]) for n, codes in steps}
    bases = np.cumsum([0, *map(len, shards)])
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) <= 256 else np.uint16), np.diff(bases))
    interval, symbols, place = np.zeros(bases[-1], np.int32), np.empty(bases[-1], np.uint16), np.arange(bases[-1])
    for n, _ in steps:
        symbols[place] = before[n]
        order = np.argsort(symbols, kind="stable")
        symbols, interval, interleave = symbols[order], interval[order], interleave[order]
        ends = np.zeros(len(order), bool)
        ends[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(ends, dtype=np.int32)
        place = np.argsort(interleave, kind="stable")
    suffixes = np.empty(bases[-1], np.int64)
    suffixes[place] = np.concatenate([o + base for o, base in zip(orders, bases, strict=False)])
    return suffixes, interval


def earliest_owners(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of strings in ``texts``: text, start, count, and the least owner of a text that has the strings."""
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    cuts = [0]
    while cuts[-1] < len(texts):
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(starts, starts[cuts[-1]] + SHARD))))
    ends = np.append(starts, len(data))
    suffixes, interval = merged_intervals([data[ends[a] : ends[b]] for a, b in zip(cuts, cuts[1:], strict=False)])
    text = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(data)) + WIDTH < (starts + sizes)[text]
    owner = np.where(whole, owners[text], FAR)[suffixes]
    heads = np.flatnonzero(np.concatenate(([True], interval[1:] != interval[:-1])))
    least = np.empty(len(data), np.int64)
    least[suffixes] = np.minimum.reduceat(owner, heads)[interval]
    cut = np.ones(len(data), bool)
    cut[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    at = np.flatnonzero(cut)
    counts = np.diff(np.append(at, len(data)))
    at, counts = at[whole[at]], counts[whole[at]]
    return text[at], at - starts[text[at]], counts, least[at]


def _packed(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    own, cuts = np.unique(bucket[order], return_index=True)
    parts = [[part.tobytes() for part in np.split(x[order], cuts[1:])] if len(own) else [] for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *(pa.array(p, pa.binary()) for p in parts)], ["bucket", *columns])


def _by_bucket(batches: Iterator[pa.RecordBatch], combine: Callable[[list[bytes]], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``combine`` makes of the columns of each bucket; rows come in order of buckets."""
    now, held = None, []
    for batch in batches:
        for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != now and held:
                yield combine([b"".join(x) for x in zip(*held, strict=True)])
                held = []
            now = bucket
            held.append(parts)
    if held:
        yield combine([b"".join(x) for x in zip(*held, strict=True)])


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``marks`` of the anchors that it has in common with another document, and the ``common`` ones among them.

    Anchors travel packed: first by anchor, to see which are shared, then those by document. A mark is
    a part of the anchor that tells it apart from others in its document; a wrong guess only costs time.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                rows, _, _, anchors = anchored_runs(data, offsets)
                yield _packed(anchors % np.uint64(buckets), anchors=anchors, ids=ids[row + rows])

    def shared(columns: list[bytes]) -> pa.RecordBatch:
        anchors, ids = (np.frombuffer(x, t) for x, t in zip(columns, (np.uint64, np.int64), strict=True))
        order = np.argsort(anchors)
        anchors, ids = anchors[order], ids[order]
        heads = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        sizes = np.diff(np.append(heads, len(ids)))
        keep = np.repeat(np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads), sizes)
        ids = ids[keep]
        return _packed(mixed(ids.view(np.uint64)) % np.uint64(buckets), ids=ids, marks=(anchors[keep] >> MARK).astype(np.uint32),
                       common=np.repeat(sizes > CROWD, sizes)[keep])

    def listed(columns: list[bytes]) -> pa.RecordBatch:
        ids, marks, common = (np.frombuffer(x, t) for x, t in zip(columns, (np.int64, np.int32, bool), strict=True))
        order = np.argsort(ids)
        own, cuts = np.unique(ids[order], return_index=True)
        marks, common = marks[order], common[order]
        lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(part))[np.append(cuts, len(ids))].astype(np.int32)), pa.array(marks[part]))
                 for part in (np.ones(len(ids), bool), common)]
        return pa.RecordBatch.from_arrays([pa.array(own), *lists], ["doc_id", "marks", "common"])

    dealt = texts.mapInArrow(deal, "bucket int, anchors binary, ids binary").repartition("bucket").sortWithinPartitions("bucket")
    met = dealt.mapInArrow(lambda batches: _by_bucket(batches, shared), "bucket int, ids binary, marks binary, common binary")
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _by_bucket(batches, listed), "doc_id long, marks array<int>, common array<int>")


def _surroundings(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """The bytes of every run whose anchor is shared: ``anchor``, ``doc_id``, ``start``, ``piece``, and whether the anchor was too ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                runs = anchored_runs(data, offsets)
                marks = runs[0].astype(np.uint64) << np.uint64(32) | runs[3] >> MARK
                lists = [batch.column(c).slice(row, len(offsets) - 1) for c in ("marks", "common")]
                wanted, common = (np.isin(marks, np.repeat(np.arange(len(part), dtype=np.uint64) << np.uint64(32), part.value_lengths().to_numpy())
                                          | part.flatten().to_numpy().view(np.uint32)) for part in lists)
                single = _single(data, offsets, *(x[common] for x in runs))
                runs = [np.concatenate(x) for x in zip([x[wanted & ~common] for x in runs], single, strict=True)]
                rows, starts, counts, anchors = runs
                common = np.arange(len(rows)) >= len(rows) - len(single[0])
                sizes = counts + WIDTH - 1
                ends = np.concatenate(([0], np.cumsum(sizes)))
                at = np.arange(ends[-1]) + np.repeat(offsets[rows] + starts - ends[:-1], sizes)
                pieces = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), batch.column("doc_id").take(pa.array(rows + row)), pa.array(starts.astype(np.int32)), pieces,
                     pa.array(common)], ["anchor", "doc_id", "start", "piece", "common"])

    return texts.join(shared, "doc_id").select("doc_id", "text", "marks", "common").mapInArrow(
        run, "anchor long, doc_id long, start int, piece binary, common boolean")


def _single(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray) -> tuple:
    """The strings of some runs one by one, each with its own hash as anchor."""
    if not len(rows):
        return rows, starts, counts, anchors
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows, starts = np.repeat(rows, counts), np.repeat(starts, counts) + inner
    hashes = mixed(window_hashes(BYTE_CODES[data], WIDTH))
    return rows, starts, np.ones(len(rows), np.int64), hashes[offsets[rows] + starts]


def _owners(pieces: DataFrame) -> DataFrame:
    """``anchor``, ``digest`` of a piece, and for runs of strings in it ``skip``, ``count`` and the least ``owner``.

    ``pieces`` are sorted by anchor in each partition; whole anchors are merged together. Where all documents
    have the same text around an anchor, there is nothing to merge.
    """

    def merged(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        anchors, first = table["anchor"].to_numpy(), table["first"].to_numpy()
        alone = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
        alone = alone[1:] & alone[:-1]
        lone, others = np.flatnonzero(alone), np.flatnonzero(~alone)
        strings = pc.binary_length(table["piece"]).to_numpy()[lone] - WIDTH + 1
        found = [lone, np.zeros(len(lone), np.int64), strings, first[lone]]
        if len(others):
            text, *rest = earliest_owners(table["piece"].take(pa.array(others)).to_pylist(), first[others])
            found = [np.concatenate(x) for x in zip(found, (others[text], *rest), strict=True)]
        text, skip, count, owner = found
        needed = owner < table["last"].to_numpy()[text]
        text = pa.array(text[needed])
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks().take(text), table["digest"].combine_chunks().take(text),
             pa.array(skip[needed].astype(np.int32)), pa.array(count[needed].astype(np.int32)), pa.array(owner[needed])],
            ["anchor", "digest", "skip", "count", "owner"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("piece").nbytes
            if size >= MERGED and batch.num_rows:
                anchors = batch.column("anchor").to_numpy()
                whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
                if whole:
                    held[-1] = batch.slice(0, whole)
                    yield merged(held)
                    held, size = [batch.slice(whole)], 0
        if sum(b.num_rows for b in held):
            yield merged(held)

    return pieces.mapInArrow(run, "anchor long, digest long, skip int, count int, owner long")


def _repeated(texts: DataFrame) -> DataFrame:
    """``doc_id`` and runs (``start``, ``count``) of strings that also start in an earlier text.

    Small tables are checkpointed between the steps, so that a lost executor costs one step and
    what a step has shuffled can be deleted after it.
    """
    shared = settled(_shared_anchors(texts))
    found = _surroundings(texts, shared)

    def different(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("anchor", "piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))

    pieces = different(found.filter("not common").select("anchor", "piece", "doc_id").repartition("anchor"))
    if not shared.filter("size(common) > 0").isEmpty():  # summed up before they are dealt out
        pieces = pieces.union(different(found.filter("common")).repartition("anchor"))
    digest = F.xxhash64("piece").alias("digest")
    owners = settled(_owners(pieces.select("*", digest).sortWithinPartitions("anchor")))
    at = found.select("anchor", digest, "doc_id", "start").join(owners, ["anchor", "digest"]).filter("owner < doc_id")
    return at.select("doc_id", (F.col("start") + F.col("skip")).alias("start"), "count")


def _without(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text, and the number of stretches removed from it."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + counts + WIDTH - 1)[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    starts, ends = starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
    edges = [0, *np.stack((starts, ends), 1).ravel().tolist(), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]), len(starts)


def remove_repeats(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """Documents without the bytes of strings that also start in a document with a smaller ``doc_id``.

    ``text`` becomes the remaining bytes; with ``as_text`` it stays a string and loses characters that were cut in
    two. Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (stretches removed); other columns pass through, apart
    from older ones with these names. Strings never span two documents and are judged on the texts as given. Null stays null; texts under ``WIDTH`` bytes
    are kept. ``doc_id`` names a text: rows that share one are not compared with each other, and what repeats in
    one of them is cut from all. Rows without an id come after all others, in an order that their texts decide; equal texts among them are treated alike.
    """
    nameless = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    key = F.coalesce(F.col("doc_id").cast("long"), nameless)
    spans = _repeated(documents.select(key.alias("doc_id"), "text"))
    spans = spans.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("start").alias("__starts"), F.collect_list("count").alias("__counts"))
    added = {"text": T.StringType() if as_text else T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    others = [c for c in documents.columns if c not in added]
    rows = documents.select(*others, "text", key.alias("__id")).join(spans, "__id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            starts, counts = batch.column("__starts"), batch.column("__counts")
            kept, spans = [], np.zeros(batch.num_rows, np.int64)
            for i in range(batch.num_rows):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                if starts[i].is_valid:
                    text, spans[i] = _without(text, starts[i].values.to_numpy(), counts[i].values.to_numpy())
                kept.append(text if batch.column("text")[i].is_valid else None)
            sizes = np.diff(offsets)
            left = np.array([len(k or b"") for k in kept], np.int64)
            texts = pa.array([k if k is None else k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts, pa.array(sizes), pa.array(sizes - left), pa.array(spans)],
                                             [*others, *added])

    schema = T.StructType([*(documents.schema[c] for c in others), *(T.StructField(c, kind) for c, kind in added.items())])
    return rows.select(*others, "text", "__starts", "__counts").mapInArrow(run, schema)

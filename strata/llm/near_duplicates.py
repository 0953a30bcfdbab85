"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch holds the words k-mers with the least hashes, in the order they have in the
text, so it reacts to moved passages as well as to changed words. A k-mer that occurs
again counts as another one (it is labelled with its occurrence). Documents that share
a sketch are aligned word by word inside a band that is widened until the edit distance
is certain; links join documents whose edit similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import FACTOR, mixed, span_hashes, text_bytes, text_slices, words
from strata.llm.components import connected_components
from strata.llm.settling import settled
from strata.sources.storage import ensure_checkpoint_dir

WORDS = 3
SIMILARITY = 0.8
#: Sketches of a document. Where a fifth of the words is changed at random, 12% of them agree, so 1 pair in 3000 has none in
#: common; where exactly every fifth word is changed, 6% agree and 1 pair in 60 has none.
SKETCHES = 64
#: Texts of fewer words have few k-mers, of which a pair may share only one or two; they get more sketches.
SHORT, SHORT_SKETCHES = 64, 256
#: Texts in which at most so many words may differ also meet under what is left without those words, which misses no pair.
LEFT_OUT = 2
#: Pairs that are aligned together, and the narrowest band, in words to either side.
ALIGNED, BAND = 256, 16
#: Counters for the words of a text.
COUNTS = 1024
#: Open pairs for each member of a group, above which the group is a crowd, in which not all pairs are compared.
OPEN = 4
#: Rare words that texts in a crowd must share to be compared.
SHARED = 3
#: Members of a group that are paired in one go.
BLOCK = 256
SEEDS = np.random.default_rng(4).integers(1, 1 << 63, SHORT_SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LAST = np.uint64((1 << 64) - 1)


def _labelled(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of k-mers told apart by how often they have occurred before in their text."""
    keys = mixed(grams ^ (rows.astype(np.uint64) * FACTOR))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.sort(order[np.concatenate((same, [False])) | np.concatenate(([False], same))])
    out = grams.copy()
    if len(twice):
        by = twice[np.argsort(keys[twice], kind="stable")]
        first = np.concatenate(([True], keys[by][1:] != keys[by][:-1]))
        place = np.arange(len(by))
        out[by] += (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64) * FACTOR
    return out


def sketches(hashes: np.ndarray, first: np.ndarray, sizes: np.ndarray, chosen: range = range(SKETCHES), k: int = WORDS) -> np.ndarray:
    """The ``chosen`` sketches of two k-mers for each text, from the hashes of its words.

    A text of fewer than ``k`` words is one k-mer.
    """
    padded = np.concatenate((hashes, np.zeros(k, np.uint64)))
    room = np.repeat(first + sizes, sizes) - np.arange(len(hashes))
    grams = np.zeros(len(hashes), np.uint64)
    for j in range(k):
        grams = grams * FACTOR + np.where(room > j, padded[j : j + len(hashes)], np.uint64(0))
    whole = room >= k
    whole[first] = True
    grams, rows = grams[whole], np.repeat(np.arange(len(first)), sizes)[whole]
    sizes = np.maximum(sizes - k + 1, 1)
    first = np.cumsum(sizes) - sizes
    labelled = mixed(_labelled(grams, rows))
    # a rank and a place in one number, so that the least one says where it is
    low = np.uint64((1 << len(labelled).bit_length()) - 1)
    places = np.arange(len(labelled), dtype=np.uint64)
    out = np.empty((len(first), len(chosen)), np.int64)
    for column, n in enumerate(chosen):
        ranks = labelled * SEEDS[n]
        ranks &= ~low
        ranks |= places
        one = (np.minimum.reduceat(ranks, first) & low).astype(np.int64)
        ranks[one] = LAST
        two = np.where(sizes > 1, np.minimum.reduceat(ranks, first) & low, one.astype(np.uint64)).astype(np.int64)
        early, late = np.minimum(one, two), np.maximum(one, two)
        out[:, column] = mixed(mixed(grams[early]) * FACTOR + grams[late] + np.uint64(n)).view(np.int64)
    return out


@lru_cache(maxsize=64)
def _selections(size: int, left_out: int) -> np.ndarray:
    """Factors of ``size`` words that hash what is left without any ``left_out`` of them or fewer."""
    out = []
    for n in range(min(left_out, size - 1) + 1):
        for gone in combinations(range(size), n):
            row = np.zeros(size, np.uint64)
            row[np.delete(np.arange(size), gone)] = np.cumprod(np.full(size - n, FACTOR))
            out.append(row)
    return np.array(out)


def _keys(data: np.ndarray, offsets: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The rows that have words, their numbers of words, and the keys under which each of them meets others."""
    starts, ends, rows = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    found, first, sizes = np.unique(rows, return_index=True, return_counts=True)
    if not len(found):
        return found, sizes, []
    keys = list(sketches(hashes, first, sizes))
    short = np.flatnonzero(sizes < SHORT)
    if len(short):
        own = hashes[np.repeat(sizes < SHORT, sizes)]
        more = sketches(own, np.cumsum(sizes[short]) - sizes[short], sizes[short], range(SKETCHES, SHORT_SKETCHES))
        for i, added in zip(short, more, strict=True):
            keys[i] = np.concatenate((keys[i], added))
    allowed = _allowed(sizes, least)
    for size in np.unique(sizes[allowed <= LEFT_OUT]):
        at = np.flatnonzero(sizes == size)
        chosen = _selections(int(size), int(allowed[at[0]]))
        kept = mixed(hashes[first[at][:, None] + np.arange(size)] @ chosen.T).view(np.int64)
        for i, more in zip(at, kept, strict=True):
            keys[i] = np.concatenate((keys[i], np.unique(more)))
    return found, sizes, keys


def word_codes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]))
    return (span_hashes(data, starts, ends) >> np.uint64(33)).astype(np.int32)


def _allowed(longer: np.ndarray, least: float) -> np.ndarray:
    """Edits that a pair may have by the length of its longer text."""
    return np.floor((1 - least) * longer + 1e-9).astype(int)


def _within_band(left: list[np.ndarray], right: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances of pairs over paths that stay within ``band`` of the diagonal."""
    sizes, others = (np.array([len(x) for x in side]) for side in (left, right))
    width, most = 2 * band + 1, int(sizes.max(initial=0))
    a = np.full((len(left), most), -1, np.int32)
    b = np.full((len(left), most + width), -2, np.int32)
    for i, (x, y) in enumerate(zip(left, right, strict=True)):
        a[i, : len(x)] = x
        b[i, band : band + len(y)] = y[: most + width - band]
    far, slope = np.int32(1 << 29), np.arange(width, dtype=np.int32)
    row = np.broadcast_to(np.where(slope >= band, slope - band, far).astype(np.int32), (len(left), width)).copy()
    out = np.full(len(left), far)
    ends = np.clip(others - sizes + band, 0, width - 1)
    reached = np.abs(others - sizes) <= band
    for i in range(most + 1):
        done = reached & (sizes == i)
        out[done] = row[done, ends[done]]
        if i == most:
            break
        step = row + (b[:, i : i + width] != a[:, i : i + 1])
        np.minimum(step[:, :-1], row[:, 1:] + 1, out=step[:, :-1])
        if i < band:
            step[:, : band - i - 1] = far
            step[:, band - i - 1] = i + 1
        row = np.minimum.accumulate(step - slope, axis=1) + slope
    return out


def _shared_words(x: np.ndarray, y: np.ndarray) -> int:
    """Words that two texts have in common, repeats counted; the rest must be edited."""
    (a, n), (b, m) = (np.unique(side, return_counts=True) for side in (x, y))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def _shared_at_most(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """No fewer than the words that each pair has in common, from counts of the words' last bits."""
    out = []
    for start in range(0, len(left), ALIGNED):
        counts = []
        for side in (left[start : start + ALIGNED], right[start : start + ALIGNED]):
            places = np.repeat(np.arange(len(side)) * COUNTS, [len(x) for x in side])
            codes = np.concatenate(side).astype(np.int64) % COUNTS
            counts.append(np.bincount(places + codes, minlength=len(side) * COUNTS).reshape(-1, COUNTS))
        out.append(np.minimum(*counts).sum(1))
    return np.concatenate(out) if out else np.zeros(0, int)


def similarities(left: list[np.ndarray], right: list[np.ndarray], least: float = SIMILARITY) -> np.ndarray:
    """1 - edit distance / longer length of each pair of word sequences; 0 where it is under ``least``.

    A distance found inside a band is exact once it is no larger than the band, so
    the band is doubled for the other pairs until it spans every allowed distance.
    """
    most = np.array([max(len(x), len(y)) for x, y in zip(left, right, strict=True)])
    longer = np.maximum(most, 1)
    allowed = _allowed(longer, least)
    out, open_ = np.zeros(len(left)), np.abs([len(x) - len(y) for x, y in zip(left, right, strict=True)]) <= allowed
    open_ &= most - _shared_at_most(left, right) <= allowed
    band = BAND
    while open_.any():
        todo = np.flatnonzero(open_)
        todo = todo[np.argsort(longer[todo])]
        step = max(1, ALIGNED * BAND // band)
        for part in (todo[i : i + step] for i in range(0, len(todo), step)):
            distance = _within_band([left[i] for i in part], [right[i] for i in part], band)
            sure = distance <= np.minimum(band, allowed[part])
            out[part[sure]] = 1 - distance[sure] / longer[part[sure]]
            open_[part] = ~sure & (allowed[part] > band)
        if band == BAND:
            for i in np.flatnonzero(open_):
                open_[i] = most[i] - _shared_words(left[i], right[i]) <= allowed[i]
        band *= 2
    return out


def _key_table(texts: DataFrame, least: float) -> DataFrame:
    """``node``, ``size`` in words and ``keys`` of every text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node")
            for row, data, offsets in text_slices(batch.column("text")):
                found, sizes, keys = _keys(data, offsets, least)
                ends = pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32))
                values = pa.array(np.concatenate(keys) if keys else [], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(found + row)), pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(ends, values)],
                    ["node", "size", "keys"])

    return texts.select("node", "text").mapInArrow(run, "node long, size int, keys array<long>")


def _apart(members: DataFrame, others: DataFrame, on: list[str], least: float) -> DataFrame:
    """Pairs (a, b), a > b, that meet in ``on``, are not in one class yet and whose lengths allow a link."""
    others = others.select(*on, *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "class")))
    longer = F.greatest("size", "other_size")
    near = F.abs(F.col("size") - F.col("other_size")) <= F.floor((1 - least) * longer + 1e-9)
    met = members.join(others, on).filter(near & (F.col("class") != F.col("other_class")))
    return met.select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct()


def _all_pairs(members: DataFrame, least: float) -> DataFrame:
    """All pairs of each group that are still apart; large groups are paired block by block."""
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rows.withColumn("i", F.col("own")).withColumn("j", every).filter("i <= j")
    right = rows.withColumn("j", F.col("own")).withColumn("i", every).filter("i <= j")
    return _apart(left, right, ["key", "i", "j"], least)


def _open_groups(members: DataFrame) -> DataFrame:
    """``key``, members ``here`` and pairs that are still in different classes (``open``), where there are any."""
    classes = members.groupBy("key", "class").agg(F.count("*").alias("n"))
    pairs = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
    return classes.groupBy("key").agg(F.sum("n").alias("here"), pairs.alias("open")).filter("open > 0")


def _hubs(members: DataFrame, turn: int) -> DataFrame:
    """The member that the others of each group are compared with: first the best connected one, then one at random."""
    order = F.col("score") if turn == 0 else F.xxhash64("node", F.lit(turn))
    hub = F.max(F.struct(order.alias("order"), (-F.col("node")).alias("first"), "node", "size", "class")).alias("hub")
    return members.groupBy("key").agg(hub).select("key", "hub.node", "hub.size", "hub.class")


def _rare_word_pairs(nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b), a > b, of ``nodes`` in different classes, with every pair whose edit similarity can reach ``least``.

    Such a pair has all words but the allowed edits in common. So, with the words of each text put in one order for all texts, the first
    ones that both keep are among as many first words as edits are allowed, and ``SHARED`` more. The rarest words come first: unlike texts seldom
    share those, whatever passage they have in common. A word that both keep also has about the same place in both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            codes = [word_codes(data[offsets[i] : offsets[i + 1]].tobytes()) for i in range(batch.num_rows)]
            ends = pa.array(np.cumsum([0, *map(len, codes)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(codes) if codes else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "words"])

    edits = F.floor((1 - least) * F.col("size") + 1e-9)
    held = texts.join(nodes.select("node"), "node").select("node", "text").mapInArrow(run, "node long, words array<int>")
    held = settled(held.select("node", F.posexplode("words").alias("place", "word")))
    often = held.groupBy("word").agg(F.count("*").alias("often"))
    order = Window.partitionBy("node").orderBy("often", "word", "place")
    first = held.join(often, "word").withColumn("rank", F.row_number().over(order)).join(nodes, "node").filter(F.col("rank") <= edits + SHARED)
    first = settled(first.groupBy("node", "size", "class", "word").agg(
        F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("n")))

    longer = F.greatest("x.size", "y.size")
    allowed = F.floor((1 - least) * longer + 1e-9)
    zero = F.lit(0)
    before = F.greatest(F.col("x.low") - F.col("y.high"), F.col("y.low") - F.col("x.high"), zero)
    ends = {side: (F.col(f"{side}.size") - F.col(f"{side}.high"), F.col(f"{side}.size") - F.col(f"{side}.low")) for side in "xy"}
    after = F.greatest(ends["x"][0] - ends["y"][1], ends["y"][0] - ends["x"][1], zero)
    alike = (F.abs(F.col("x.size") - F.col("y.size")) <= allowed) & (before + after <= allowed)
    apart = (F.col("x.node") > F.col("y.node")) & (F.col("x.class") != F.col("y.class"))
    met = first.alias("x").join(first.alias("y"), (F.col("x.word") == F.col("y.word")) & apart & alike)
    shared = met.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(
        F.sum(F.least("x.n", "y.n")).alias("shared"), F.first(longer - allowed).alias("kept"))
    return shared.filter(F.col("shared") >= F.least(F.lit(SHARED), F.col("kept"))).select("a", "b")


def _links(texts: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links that join every class, and the class of each linked text.

    Texts with a key in common form a group. Its members are first compared with its hub, the
    one that meets most others: of many edited copies, that is the text they come from.
    Members that remain apart are compared with further hubs while that settles most of the open pairs.

    Then all pairs are compared in groups where few are open for each member. The other groups are crowds, such as unlike texts with a
    passage in common. Their members are compared where they share rare words too, which misses no similar pair.
    """
    table = settled(_key_table(texts, least))
    keys = table.select("node", "size", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("met")).filter("met > 1")
    members = settled(keys.join(shared, "key"))
    scores = members.groupBy("node").agg(F.sum("met").alias("score"))
    members = settled(members.drop("met").join(scores, "node").withColumn("class", F.col("node")))
    links = tried = before = None
    turn, crowded = 0, F.col("open") > OPEN * F.col("here")

    def compare(pairs: DataFrame) -> DataFrame:
        nonlocal links, tried
        pairs = settled(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = settled(_aligned(pairs, texts, least))
        links, tried = (found, pairs) if links is None else (links.union(found), tried.union(pairs))
        return connected_components(links.select("a", "b"))

    while True:
        hubs = settled(_hubs(members, turn))
        classes = compare(_apart(members, hubs, ["key"], least))
        members = members.join(hubs.select("key", "node"), ["key", "node"], "left_anti").drop("class").join(classes, "node", "left")
        members = members.select("key", "node", "size", "score", F.coalesce("component", "node").alias("class"))
        groups = settled(_open_groups(members))
        members = settled(members.join(groups.select("key", crowded.alias("crowd")), "key"))
        rows = groups.agg(F.count("*"), F.sum(F.when(crowded, F.col("open")))).first()
        if not rows[0]:
            return links, classes
        if not rows[1] or (before is not None and rows[1] > before / 2):
            break
        before, turn = rows[1], turn + 1
    pairs = _all_pairs(members.filter("not crowd"), least)
    if rows[1]:
        nodes = settled(members.filter("crowd").select("node", "size", "class").distinct())
        pairs = pairs.union(_rare_word_pairs(nodes, texts, least)).distinct()
    classes = compare(pairs)
    return links, classes


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose edit similarity reaches ``least``."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("left", "right"):
                data, offsets = text_bytes(batch.column(name))
                sides.append((data, offsets))
            for start in range(0, batch.num_rows, 1024):
                rows = range(start, min(start + 1024, batch.num_rows))
                found = similarities(*([word_codes(data[offsets[i] : offsets[i + 1]].tobytes()) for i in rows]
                                       for data, offsets in sides), least)
                keep = np.flatnonzero(found >= least)
                at = pa.array(keep + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").take(at), batch.column("b").take(at), pa.array(found[keep])], ["a", "b", "similarity"])

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        run, "a long, b long, similarity double")


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (least ``doc_id`` of its class), ``kept``, ``links``.

    Documents are in one class when a chain of links joins them: equal texts, or an edit
    similarity of ``least`` or more, counted in words. ``links`` counts the alignments that tie
    the document's text to others. A null text, or one without words, is a class of its own,
    and repeated rows of one ``doc_id`` give one row each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.sha2("text", 256).alias("digest"),
                            F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    first = rows.filter("worded").groupBy("digest").agg(F.min("doc_id").alias("node"))
    rows = rows.join(first, "digest", "left").select(
        "doc_id", F.when(F.col("worded"), F.col("node")).otherwise(F.col("doc_id")).alias("node")).checkpoint()
    texts = documents.join(rows.filter("doc_id = node").distinct(), "doc_id").select("node", "text").dropDuplicates(["node"])
    links, classes = _links(texts, least)
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    out = rows.join(classes, "node", "left").join(counts, "node", "left")
    class_id = F.coalesce("component", "node")
    return out.select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept"),
                      F.coalesce("links", F.lit(0)).cast("long").alias("links"))

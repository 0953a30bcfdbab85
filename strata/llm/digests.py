"""Fingerprints of documents from their most improbable byte windows.

Windows are ranked by how evenly their bytes are spread (collision entropy), the rarest in
each neighbourhood is a feature, and features go in text order into a chain of Bloom
filters. The likeness of two texts is the overlap of their filters beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import BYTE_CODES, mixed, text_slices, window_hashes

#: Bytes of a window; neighbouring windows that give one feature (a power of two).
WINDOW, NEIGHBOURS = 16, 32
#: Bits of a filter, features that it holds, and bits that one feature sets.
BITS, FEATURES, PROBES = 2048, 128, 5
ENCODED = -(-BITS // 8 // 3) * 4
#: Filters of each text that are compared at a time.
BLOCK = 1024


def _equal_pairs(data: np.ndarray) -> np.ndarray:
    """How many pairs of equal bytes each window has: the fewer, the higher its entropy."""
    after, before = np.zeros(len(data), np.int16), np.zeros(len(data), np.int16)
    first = 0
    for d in range(1, WINDOW):
        same = data[:-d] == data[d:]
        after[:-d] += same
        before[d:] += same
        first += int(same[: WINDOW - d].sum())
    steps = before[WINDOW:].astype(np.int32) - after[: len(data) - WINDOW]
    return first + np.concatenate(([0], np.cumsum(steps)))


def features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The features of every text, in order; one of its own for a text shorter than a window."""
    sizes = np.diff(offsets)
    ranks = np.zeros(0, np.uint64)
    if len(data) >= WINDOW:
        hashes = mixed(window_hashes(BYTE_CODES[data], WINDOW))
        rare = (WINDOW * WINDOW - _equal_pairs(data)).astype(np.uint64)
        ranks = rare << np.uint64(48) | hashes >> np.uint64(16)
    best, size = ranks, 1
    while size < NEIGHBOURS and len(best) > size:
        best, size = np.maximum(best[:-size], best[size:]), size * 2
    out = []
    for start, n in zip(offsets.tolist(), sizes.tolist(), strict=False):
        if n < WINDOW:
            digest = hashlib.blake2b(data[start : start + n].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(digest, np.uint64))
        elif n < WINDOW + NEIGHBOURS - 1:
            out.append(ranks[start : start + n - WINDOW + 1].max(keepdims=True))
        else:
            own = best[start : start + n - WINDOW - NEIGHBOURS + 2]
            out.append(own[np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))])
    return out


def filters(found: np.ndarray) -> np.ndarray:
    """The chained Bloom filters of a text's features: one row of packed bits each."""
    bits = np.zeros((-(-len(found) // FEATURES), BITS), bool)
    hashes, chain = mixed(found), np.arange(len(found)) // FEATURES
    for i in range(PROBES):
        bits[chain, (hashes >> np.uint64(11 * i)).astype(np.int64) % BITS] = True
    return np.packbits(bits, axis=1)


def fingerprint(chain: np.ndarray) -> str:
    return "".join(base64.b64encode(row.tobytes()).decode() for row in chain)


def parsed(text: str) -> np.ndarray:
    """The filters that a fingerprint stands for."""
    rows = [base64.b64decode(text[i : i + ENCODED]) for i in range(0, len(text), ENCODED)]
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: each filter of the longer chain with its best match in the other, by the bits it has set.

    A filter that the other chain has too is its own best match; the rest are compared in blocks, so that memory
    does not grow with the texts.
    """
    if len(a) < len(b) or (len(a) == len(b) and a.tobytes() < b.tobytes()):
        a, b = b, a
    weights = np.bitwise_count(a).sum(1, dtype=np.int64)
    shared = {row.tobytes() for row in b}
    best = np.array([float(row.tobytes() in shared) for row in a], np.float32)
    open_rows = np.flatnonzero(best == 0)
    for rows in np.split(open_rows, range(BLOCK, len(open_rows), BLOCK)):
        x = np.unpackbits(a[rows], axis=1).astype(np.float32)
        for start in range(0, len(b), BLOCK):
            y = np.unpackbits(b[start : start + BLOCK], axis=1).astype(np.float32)
            m, n = x.sum(1), y.sum(1)
            chance = np.outer(m, n) / BITS
            overlap = (x @ y.T - chance) / np.maximum(np.maximum.outer(m, n) - chance, 1)
            best[rows] = np.maximum(best[rows], overlap.max(1))
    return float(np.clip(np.average(best, weights=weights), 0, 1))


def chains(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        out += map(filters, features(data, offsets))
    return out


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the same text edited, and their likeness to it and to the next document.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    Documents follow each other by descending ``doc_id`` (equal ones by text), and the first follows the last.
    Null counts as empty. A document without an id has no place in that order and is left out. Documents are dealt into ranges between chosen ids; the first document of a range
    also goes to the range before, so that each task has every neighbour it needs and texts are shuffled once.
    """
    spark = documents.sparkSession
    rows = documents.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (4 * parts) for i in range(1, 4 * parts + 1)]
    heads = rows.agg(F.percentile_approx("doc_id", shares, 100 * len(shares)), F.max("doc_id")).first()
    if heads[1] is None:
        heads = [[], 0]
    heads = np.unique(np.array([*heads[0], heads[1]], np.int64))

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(heads) - 1 - np.searchsorted(heads, doc_id.to_numpy()))

    own = rows.select("*", range_of("doc_id").alias("range"), F.lit(False).alias("ahead"))
    ahead = rows.filter(F.col("doc_id").isin(heads.tolist())).select(
        "*", F.pmod(range_of("doc_id") - 1, F.lit(len(heads))).alias("range"), F.lit(True).alias("ahead"))
    dealt = own.union(ahead).repartition(parts, "range").sortWithinPartitions("range", "ahead", F.desc("doc_id"), "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                rows = list(zip(*(c.to_pylist() for c in whole.slice(start, 512).columns), strict=True))
                own = chains([r[1] for r in rows])
                rows = [(*r, chain) for r, chain in zip(rows, own, strict=True)]
                if last is not None:
                    rows.insert(0, last)
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[3]]
                texts = [edited(a[1], b[1]) for a, b in pairs]
                out = [(a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), fingerprint(a[4]), fingerprint(chain),
                        likeness(a[4], chain), likeness(a[4], b[4])) for (a, b), text, chain in zip(pairs, texts, chains(texts), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")

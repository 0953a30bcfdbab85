"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns vectors into balanced binary codes. Codes are cut into
chunks, one table each, and vectors of one label that agree on a chunk are compared by the cosine
of the original vectors. Equal vectors count as one until the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.sources.storage import ensure_checkpoint_dir

COSINE = 0.98
#: Most vectors that the rotation is learned from.
SAMPLE = 20_000
#: Tables, and vectors that should share one of their entries if codes were even.
TABLES, ENTRY = 12, 16
#: Vectors of an entry that are compared at once; larger entries are cut into blocks.
BLOCK = 1024


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projection whose signs lose least, found by turns of coding and rotating.

    Works on principal components; more bits than dimensions come from several rotations.
    """
    mean = vectors.mean(0)
    centred = vectors - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    rng, parts, left = np.random.default_rng(seed), [], bits
    while left > 0:
        use = axes[: min(left, len(axes))].T
        reduced = centred @ use
        rotation = np.linalg.qr(rng.normal(size=(use.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
            rotation = (u @ v).T
        parts.append(use @ rotation)
        left -= use.shape[1]
    return mean, np.concatenate(parts, 1)


def _entries(vectors: DataFrame, width: int) -> DataFrame:
    """Every vector once per table: ``bucket``, the other columns, and all its chunks."""
    sizes = sorted({r[0] for r in vectors.select(F.size("vector")).distinct().collect()})
    rotations = {}
    for size in sizes:
        own = vectors.filter(F.size("vector") == size)
        rows = own.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
        rotations[size] = learn_rotation(rows.values.to_numpy().reshape(-1, size).astype(float), TABLES * width)
    shared = vectors.sparkSession.sparkContext.broadcast(rotations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            chunks = np.zeros((len(lists), TABLES), np.int32)
            for size in {len(v) for v in lists}:
                at = [i for i, v in enumerate(lists) if len(v) == size]
                mean, projection = shared.value[size]
                signs = (np.array([lists[i] for i in at]) - mean) @ projection > 0
                chunks[at] = signs.reshape(len(at), TABLES, width) @ (1 << np.arange(width))
            ends = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * TABLES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(chunks.ravel()))],
                                             [*batch.schema.names, "chunks"])

    coded = vectors.mapInArrow(run, "label long, vector array<double>, node long, copies long, chunks array<int>")
    return coded.select("*", F.posexplode("chunks").alias("table", "chunk")).select(
        F.xxhash64("label", F.size("vector"), "table", "chunk").alias("bucket"), "table", "label", "node", "copies", "vector", "chunks")


def least_joined(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the least place that the given links lead to, itself included."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root[root] != root).any():
            root = root[root]


def _compared(key: tuple, group: pa.Table) -> pa.Table:
    """Links between the blocks of one entry: per vector, how many it has and the least vector that they lead to.

    A pair that agrees on an earlier table's chunk too is left to that table.
    """
    own, other, table = key[1].as_py(), key[2].as_py(), int(group["table"][0].as_py())
    group = group.sort_by("node")
    x = np.array(group["vector"].to_pylist())
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    chunks = np.array(group["chunks"].to_pylist())
    block, node, copies, label = (group[c].to_numpy() for c in ("block", "node", "copies", "label"))
    count, root = np.zeros(len(x), np.int64), np.arange(len(x))
    right = np.flatnonzero(block == other)
    for start in range(0, len(x), BLOCK):
        left = np.arange(start, min(start + BLOCK, len(x)))
        left = left[block[left] == own]
        linked = (unit[left] @ unit[right].T >= COSINE) & (left[:, None] != right) & (label[left][:, None] == label[right])
        for t in range(table):
            linked &= chunks[left, t][:, None] != chunks[right, t]
        count[left] += linked @ copies[right]
        if own != other:
            count[right] += copies[left] @ linked
        i, j = np.nonzero(linked)
        places = np.arange(len(x))
        root = least_joined(len(x), np.concatenate((left[i], places)), np.concatenate((right[j], root)))
    keep = np.flatnonzero(count)
    return pa.table({"node": node[keep], "links": count[keep], "least": node[root[keep]]})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is ``COSINE`` or more, in double precision.
    ``component_id`` is the least ``vec_id`` that links lead to, itself included. A null label, and a
    vector that is null, empty or zero or holds null or non-finite components, links with nothing.
    The rotation is learned from ``SAMPLE`` vectors at most; all vectors are indexed. Rows that repeat a
    ``vec_id`` count as vectors of their own.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & F.exists(vector, lambda v: v != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull(), F.lit(False))
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"),
                             F.when(usable, F.transform(vector, lambda v: v + 0.0)).alias("vector"))
    distinct = rows.filter("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    total = distinct.count()
    if total == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = max(6, min(30, round(math.log2(total / ENTRY))))
    entries = _entries(distinct, width)
    crowds = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    entries = entries.join(crowds, "bucket").withColumn("block", F.pmod(F.xxhash64("node", "vector"), F.col("blocks")).cast("int"))
    pairs = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = pairs.groupBy("bucket", "low", "high").applyInArrow(_compared, "node long, links long, least long").checkpoint()

    edges = links.filter("least < node").select("node", "least")
    components = connected_components(edges)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    out = rows.join(found, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))

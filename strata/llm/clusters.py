"""Clustering vectors around centroids with exact integer arithmetic on bit planes.

The components of a vector become integers, and each bit of the 64 integers goes into one 64-bit word, a
plane. A dot product is then a weighted sum of the bits that two planes have in common, so distances are
exact and results agree on every machine. Only the centroids, a few by parameter, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.settling import settled

#: Components of a vector.
WIDTH = 64
SCALE = 1024
#: Larger components count as this one, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
LONGEST = (1 << 63) - 1


def _weights(bits: int) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the signs."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 64 integers as ``bits`` planes each."""
    planes = np.empty((len(values), bits), np.uint64)
    for bit in range(bits):
        ones = (values >> bit & 1).astype(np.uint8)
        planes[:, bit] = np.packbits(ones, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return planes


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers that planes were made of."""
    values = np.zeros((len(planes), WIDTH), np.int64)
    for bit, weight in enumerate(_weights(planes.shape[1])):
        ones = np.unpackbits(np.ascontiguousarray(planes[:, bit]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        values += ones * weight
    return values


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Products of every row of ``planes`` with every row of ``others``, or row by row if ``others`` has a third axis."""
    weights = _weights(planes.shape[1])
    out = np.int64(0)
    for bit, weight in enumerate(weights):
        common = np.bitwise_count(planes[:, bit, None, None] & others)
        out = out + weight * (common @ weights)
    return out


def nearest(planes: np.ndarray, lengths: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector (the smallest of equals) and its squared distance."""
    own = dot_products(centroids, centroids[:, None, :])[:, 0]
    distances = lengths[:, None] - 2 * dot_products(planes, centroids) + own
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    planes = batch.column("planes").flatten().to_numpy().view(np.uint64)
    return planes.reshape(batch.num_rows, -1), batch.column("squares").to_numpy()


def _plane_table(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id``, ``planes`` and ``squares`` (the dot product with itself) of every complete vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).filter((F.size("vector") == WIDTH) & finite)
    most = complete.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0.0
    bits = int(min(np.ceil(most * SCALE), LARGEST)).bit_length() + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(batch.column("vector").flatten().to_numpy() * SCALE).reshape(-1, WIDTH)
            planes = to_planes(np.clip(scaled, -LARGEST, LARGEST).astype(np.int64), bits)
            ends = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * bits)
            squares = dot_products(planes, planes[:, None, :])[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(ends, pa.array(planes.ravel().view(np.int64))), pa.array(squares)],
                ["vec_id", "planes", "squares"])

    return settled(complete.mapInArrow(run, "vec_id long, planes array<long>, squares long"))


def _moved(table: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """The centroids after one round: the rounded-down means of the vectors next to each."""
    planes = to_planes(centroids, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            own, squares = _columns(batch)
            cluster, _ = nearest(own, squares, planes)
            np.add.at(sums, cluster, from_planes(own))
            rows += np.bincount(cluster, minlength=len(rows))
        at, component = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (at, component, sums, np.repeat(rows, WIDTH))],
                                         ["cluster", "component", "total", "rows"])

    parts = table.mapInArrow(run, "cluster int, component int, total long, rows long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "rows")]
    moved = centroids.copy()
    for at, component, total, rows in parts.groupBy("cluster", "component").agg(*exact).filter("rows > 0").collect():
        moved[at, component] = int(total) // int(rows)
    return moved


def cluster_vectors(vectors: DataFrame, vector: str = "embedding", clusters: int = 8, rounds: int = 10,
                    seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to centroids; gives two tables.

    The first has ``vec_id``, ``cluster`` and the squared ``distance`` of every vector, the second has ``cluster``, its
    ``centroid`` (64 integers, ``SCALE`` times the components), its ``inertia`` (distances summed; null if beyond 64 bits)
    and the number of ``members``.

    A vector that is null, has a null or non-finite component or not exactly 64 of them has no row. The first centroids are the
    vectors whose ids, hashed with ``seed``, come first; vectors without an id come last, and repeated rows count each.
    Fewer vectors than ``clusters`` give as many centroids as there are vectors. Equal distances go to the smaller number, and a
    centroid that no vector is next to stays where it is.
    """
    table = _plane_table(vectors, vector)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.orderBy(F.asc_nulls_last(drawn), "planes").limit(clusters).collect()
    bits = len(first[0]["planes"]) if first else 1
    centroids = from_planes(np.array([r["planes"] for r in first], np.int64).reshape(len(first), bits).view(np.uint64))
    for _ in range(rounds if first else 0):
        centroids = _moved(table, centroids, bits)
    planes = to_planes(centroids, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(*_columns(batch), planes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = settled(table.mapInArrow(run, "vec_id long, cluster int, distance long"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"), F.count("*").alias("members"))
    found = {r["cluster"]: (int(r["total"]), r["members"]) for r in sums.collect()}
    rows = []
    for number, centroid in enumerate(centroids.tolist()):
        total, members = found.get(number, (0, 0))
        rows.append((number, centroid, total if total <= LONGEST else None, members))
    return assigned, vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>, inertia long, members long")

"""Quality scores from supervised subword embeddings.

A text is the mean of learned vectors of its words, word pairs and character n-grams, each found
by hashing; a softmax over the two labels gives the score. The model is fitted with
numpy by stochastic gradient descent on a bounded sample of labelled texts. Features are
counted where the texts are, for fitting as for scoring, and texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.arrays import mixed, span_hashes, text_slices, window_hashes, words

#: Most labelled texts that a model is fitted on.
SAMPLE_TEXTS = 4000
#: Scores from here on count as good.
LEAST_SCORE = 0.3


@dataclass(frozen=True)
class Subwords:
    """Where the features of a text lie in the table of vectors."""

    bits: int = 17
    lengths: tuple[int, ...] = (3, 4)

    def features(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Table rows and text rows of all words, of pairs of neighbouring words, and of the n-grams of each length."""
        shift = np.uint64(64 - self.bits)
        starts, ends, rows = words(data, offsets)
        hashes = span_hashes(data, starts, ends)
        first = np.flatnonzero(rows[1:] == rows[:-1])
        yield (hashes >> shift).astype(np.int32), rows
        yield (mixed(hashes[first] + np.uint64(3) * hashes[first + 1]) >> shift).astype(np.int32), rows[first]
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(heads))
        for n in self.lengths:
            hashes = window_hashes(chars.astype(np.uint64) + np.uint64(n << 32), n)
            inside = row[: len(hashes)] == row[n - 1 :] if len(hashes) else np.zeros(0, bool)
            yield (mixed(hashes[inside]) >> shift).astype(np.int32), row[: len(hashes)][inside]

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every text the different table rows of its features, and how many features lie in each."""
        for _, data, offsets in text_slices(texts):
            found = np.concatenate([rows.astype(np.int64) << self.bits | at for at, rows in self.features(data, offsets)])
            found, counts = np.unique(found, return_counts=True)
            ends = np.searchsorted(found >> self.bits, np.arange(len(offsets)))
            for start, end in zip(ends, ends[1:], strict=False):
                yield (found[start:end] & (1 << self.bits) - 1).astype(np.int32), counts[start:end].astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``weights`` holds each vector's part in the difference of the two logits."""

    subwords: Subwords
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The softmax probability of label 1 for every text."""
        out = []
        for _, data, offsets in text_slices(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for at, rows in self.subwords.features(data, offsets):
                total += np.bincount(rows, self.weights[at], len(total))
                count += np.bincount(rows, minlength=len(total))
            out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, subwords: Subwords = Subwords(), size: int = 8, epochs: int = 8,
        rate: float = 30.0, seed: int = 1) -> QualityModel:
    """Fit on the feature counts of texts by stochastic gradient descent, one text a step, with a falling learning rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << subwords.bits, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * max(1, len(bags))
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]) if bags else []):
        rows, counts = bags[i]
        share = (counts / max(1, counts.sum())).astype(np.float32)
        mean = share @ vectors[rows]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        pace = np.float32(rate * (1 - step / steps))
        back = output @ error
        output -= pace * 0.05 * np.outer(mean, error)
        bias -= pace * 0.01 * error
        vectors[rows] -= pace * share[:, None] * back
    return QualityModel(subwords, vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from fitting: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(documents: DataFrame, labels: DataFrame, subwords: Subwords = Subwords()) -> QualityModel:
    """Fit on at most ``SAMPLE_TEXTS`` labelled documents that are not held out.

    The sample takes the least hashes of ``doc_id``. Its texts are counted by the tasks that read them; only
    the counts are gathered, which are no more than the table of vectors has rows, however long
    a text is. Without any labelled document every score is 0.5.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_TEXTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[x.tobytes() for x in bag] for bag in subwords.bags(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                                              *(pa.array([b[i] for b in bags], pa.binary()) for i in (0, 1))], ["doc_id", "quality", "at", "counts"])

    rows = sorted(map(tuple, texts.mapInArrow(run, "doc_id long, quality int, at binary, counts binary").collect()))
    return fit([tuple(np.frombuffer(x, np.int32) for x in row[2:]) for row in rows], np.array([row[1] for row in rows], int), subwords)


def score_quality(documents: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """Add the probability of good quality to every document, texts read whole.

    Null and empty texts get the score of a text without features. Other columns pass
    through; a column already named ``score`` is replaced.
    """
    kept = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(score, T.DoubleType())]))

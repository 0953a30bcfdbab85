"""Word windows, source divergence and clustering against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import clusters, divergence, windows

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, bucket string"


def _words(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, a shared passage in odd spacing, null, empty, blank, non-ASCII and long ones."""
    rng = random.Random(5)
    base, passage = _words(rng, 90), _words(rng, 25)
    edited = base.split()
    edited[40] = "changed"
    texts = [None, "", " \n\t ", base, base, " ".join(edited), base.upper(), "a " * 60, "a " * 40, "Übel ñ x é " * 9, "Übel ñ x é " * 5,
             _words(rng, 4000), passage, passage + " ", " ".join(passage.split()[:12]), " ".join(passage.split()[:13])]
    texts += [f"{_words(rng, 20)}\n\n{passage.replace(' ', rng.choice(['  ', chr(10), ' ']))} {_words(rng, 20)}" for _ in range(25)]
    return [(i, t, ("en", "en", "de", None)[i % 4], (None, "a", "b", "é", "a")[i % 5], "mine", "mine") for i, t in enumerate(texts)]


def _without_windows(rows, width):
    seen, out = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: math.inf if r[0] is None else r[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = [tuple(found[i : i + width]) for i in range(len(found) - width + 1)]
        covered = {j for i, w in enumerate(own) if w in seen for j in range(i, i + width)}
        out.append((doc_id, len(found), len(covered), None if text is None else " ".join(w for j, w in enumerate(found) if j not in covered)))
        seen.update(own)
    return out


@pytest.mark.parametrize(("width", "share"), [(13, windows.FREQUENT), (13, 0.01), (5, 0.1), (3, 0.01)])
def test_repeated_windows_go_and_nothing_else(spark, rows, width, share, monkeypatch):
    monkeypatch.setattr(windows, "FREQUENT", share)
    documents = spark.createDataFrame([*rows, (None, rows[3][1] + " new words", "en", "a", "mine", "mine")], SCHEMA).repartition(3)
    got = windows.remove_repeated_windows(documents, width).collect()
    assert all(r.bucket == "mine" for r in got)
    want = _without_windows([*rows, (None, rows[3][1] + " new words")], width)
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_removed, r.text)) for r in got)


def test_rows_that_share_an_id_are_cut_alike_or_on_their_own(spark):
    text, other = (_words(random.Random(n), 30) for n in (1, 2))
    table = spark.createDataFrame([(1, text), (2, text), (2, text), (2, f"{other} {text}"), (3, other)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed, r.text) for r in windows.remove_repeated_windows(table).collect())
    assert got == [(1, 0, text), (2, 30, ""), (2, 30, ""), (2, 30, other), (3, 30, "")]


def test_neighbouring_windows_travel_together():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    first, counts, minimisers = windows.super_kmers(hashes, np.zeros(20_000, int), 13)
    assert counts.sum() == 20_000 - 12 and (first[1:] == first[:-1] + counts[:-1]).all()
    assert counts.mean() > 5 and (minimisers[1:] != minimisers[:-1]).all()


def _audit(rows, least, listed):
    """The audit in plain Python."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        every = [k for k in counts if k[0] == lang]
        share = lambda groups: {t: 1 + 10**9 * (sum(counts[g][t] for g in groups) + 1) // (sum(counts[g][t] for g in groups for t in kept) + len(kept)) for t in kept}
        p = share([(lang, source)])
        pairs = []
        for other in every:
            if other != (lang, source):
                q = share([other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other[1].encode()))
        q = share(every)
        terms = sorted((-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t])[:listed]
        for part, found in (("pair", sorted(pairs)), ("term", terms)):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize(("least", "listed", "cells"), [(3, 200, divergence.CELLS), (2, 5, 30), (1000, 200, 10)])
def test_divergence_of_sources(spark, rows, least, listed, cells, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", cells)
    got = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), least, listed).collect()
    assert sorted(map(tuple, got)) == _audit(rows, least, listed)


def _clustered(vectors, clusters_, rounds):
    """The clustering in plain Python integers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in first[:clusters_]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [near(v)[1] for _, v in kept]
        for i in set(own):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == i]
            centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_integer_arithmetic(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, x.tolist()) for i, x in enumerate((rng.normal(size=(150, 64)) + rng.integers(0, 3, (150, 1))).astype(np.float32))]
    vectors += [(150, vectors[3][1]), (151, None), (152, [1.0] * 63), (153, [1.0] * 63 + [None]), (154, [1.0] * 63 + [math.nan]), (155, [math.inf] * 64)]
    table = spark.createDataFrame([(i, v, "mine") for i, v in vectors], "vec_id long, embedding array<float>, planes string").repartition(4)
    assigned, centroids = clusters.cluster_vectors(table, clusters=5, rounds=4)
    want, means = _clustered(vectors, 5, 4)
    assert sorted(map(tuple, assigned.collect())) == want
    got = centroids.orderBy("cluster").collect()
    assert [r.centroid for r in got] == means
    assert [r.inertia for r in got] == [sum(d for _, c, d in want if c == i) for i in range(5)]


def test_few_equal_huge_and_nameless_vectors(spark):
    rows = [(None, [3e38] * 64), (1, [3e38] * 64), (1, [3e38] * 64), (2, [-3e38] * 64)]
    assigned, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert centroids.count() == 4 and assigned.count() == 4
    assert {r.distance for r in assigned.collect()} == {0}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert windows.remove_repeated_windows(documents).count() == 0
    assert divergence.audit_sources(documents).count() == 0
    assigned, centroids = clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert assigned.count() == centroids.count() == 0

"""Near-duplicates among many unlike texts that share a passage, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import near_duplicates


def _similarity(x, y):
    """1 - edit distance in words / longer length, by the plain table."""
    row = np.arange(len(y) + 1)
    places = np.arange(len(y) + 1)
    for i, word in enumerate(x):
        step = np.minimum(row[1:] + 1, row[:-1] + (y != word))
        row = np.minimum.accumulate(np.append(i + 1, step) - places) + places
    return 1 - row[-1] / max(len(x), len(y))


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: most have a passage in common, and some have a copy with a tenth to a fifth of the words changed."""
    rng, out = random.Random(12), []
    passage = [f"p{i}" for i in range(45)]
    for i in range(160):
        own = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 110))]
        text = own[:30] + passage + own[30:] if i % 8 else own
        out.append(text)
        if i % 4 == 1:
            copy = list(text)
            for at in rng.sample(range(len(copy)), int(len(copy) * rng.uniform(0.08, 0.19))):
                copy[at] = f"w{rng.randrange(5000)}"
            out.append(copy)
    return out


def test_copies_are_found_in_a_crowd_without_comparing_all_of_it(spark, texts, monkeypatch):
    compared, aligned = [], near_duplicates._aligned

    def counted(pairs, *args):
        compared.append(pairs.count())
        return aligned(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", counted)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    codes = [np.array([hash(w) for w in t]) for t in texts]
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if _similarity(codes[i], codes[j]) >= 0.8]
    assert len(alike) >= 40
    assert sum(got[i] == got[j] for i, j in alike) >= 0.95 * len(alike)
    linked = {frozenset(p) for p in alike}
    assert all(c == i or frozenset((i, c)) in linked for i, c in got.items())
    assert sum(compared) < 8 * len(texts)


def test_copies_that_agree_outside_of_the_common_passage_in_single_words_only(spark):
    """Such texts, made up for the test, meet under passages that a crowd of unlike texts has too."""
    rng, texts = random.Random(5), {}
    passage = [f"p{i}" for i in range(48)]
    for i in range(0, 80, 2):
        own = [f"w{rng.randrange(10**6)}" for _ in range(27)]
        texts[i] = own[:14] + passage + own[14:]
        copy = [f"w{rng.randrange(10**6)}" if at % 2 else word for at, word in enumerate(own)]
        texts[i + 1] = copy[:14] + passage + copy[14:]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {i: i - i % 2 for i in texts}


def test_rare_words_miss_no_similar_pair(spark):
    """Words from a small vocabulary, so that they repeat in a text and move when others are cut or added."""
    rng, texts = random.Random(7), []
    for _ in range(40):
        text = [f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(1, 40))]
        texts.append(text)
        copy = list(text)
        for _ in range(len(text) // 6):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [f"w{rng.randrange(60)}"] * rng.randrange(2)
            copy = copy or ["w0"]
        texts.append(copy)
    rows = [(i, len(t), i, " ".join(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "node long, size int, class long, text string")
    got = {(r.a, r.b) for r in near_duplicates._rare_word_pairs(table.drop("text"), table.select("node", "text"), 0.8).collect()}
    codes = [np.array([hash(w) for w in t]) for t in texts]
    alike = {(i, j) for i in range(len(texts)) for j in range(i) if _similarity(codes[i], codes[j]) >= 0.8}
    assert len(alike) >= 20
    assert alike <= got

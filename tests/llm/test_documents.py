"""Document operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from strata.llm import digests, mixing, near_duplicates, pieces, quality, repeats
from strata.llm.arrays import text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, score string"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, null, empty, blank, short and long ones."""
    rng = random.Random(3)
    base, passage, texts = _words(rng, 120), _words(rng, 20), [None, None, "", "", "  ", "one", "é" * 70, "é" * 70]
    edited = base.split()
    edited[10], edited[60] = "changed", "words"
    texts += [base, base, " ".join(edited), _words(rng, 3000)] + [f"{_words(rng, 30)} {passage} {_words(rng, 30)}" for _ in range(12)]
    return [(i, t, "en", (None, "a", "b", "c")[i % 4], 0, "mine", "mine") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _removed(rows):
    """What brute force leaves of every text."""
    seen, out = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        covered = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        out[doc_id] = bytes(b for j, b in enumerate(data) if j not in covered)
        seen.update(strings)
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_passages_go_and_nothing_else(documents, rows, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    want = _removed(rows)
    assert {i: bytes(r.text or b"") for i, r in got.items()} == want
    assert all(r.n_removed == r.n_bytes - len(want[i]) and r.copies == "mine" for i, r in got.items())


def test_texts_without_an_id_come_last(spark):
    rng = random.Random(9)
    text, new = _words(rng, 40), _words(rng, 40)
    table = spark.createDataFrame([(None, text), (None, new), (None, new), (None, None), (5, text), (7, text)], "doc_id long, text string")
    got = repeats.remove_repeats(table, as_text=True).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(
        [(None, ""), (None, new), (None, new), (None, None), (5, text), (7, "")], key=str)


def test_merged_intervals_find_the_earliest_owner_across_shards(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", 500)
    rng = random.Random(1)
    pool = ["".join(rng.choice("ab ") for _ in range(300)).encode() for _ in range(2)]
    texts = [rng.choice(pool)[(a := rng.randrange(200)) : a + rng.randrange(20, 100)] + b"x" * rng.randrange(3) for _ in range(60)]
    owners, want = np.array(rng.sample(range(900), 60)), {}
    for text, owner in zip(texts, owners, strict=True):
        for i in range(len(text) - 49):
            want[text[i : i + 50]] = min(owner, want.get(text[i : i + 50], 1000))
    for t, start, count, owner in zip(*repeats.earliest_owners(texts, owners), strict=True):
        assert all(want[texts[t][i : i + 50]] == owner for i in range(start, start + count))


def test_near_duplicates_share_a_class(documents, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.class_id == 8} == {8, 9, 10}
    assert {i for i, r in got.items() if not r.kept} == {7, 9, 10}


def _changed(rng, words, places):
    """The words with new ones at some places."""
    return [f"new{rng.randrange(10**9)}" if i in places else w for i, w in enumerate(words)]


def test_edited_copies_meet_through_the_text_they_come_from(spark):
    """Made-up copies that are 0.88 like their base and too little like each other; the base has the largest id."""
    rng = random.Random(6)
    base = _words(rng, 200).split()
    texts = [" ".join(_changed(rng, base, set(rng.sample(range(200), 24)))) for _ in range(60)] + [" ".join(base)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_members_that_no_hub_joins_are_compared_with_each_other(spark, monkeypatch):
    """Made-up pairs of copies share a passage with many texts that they are not like."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(8)
    passage, texts = _words(rng, 60), []
    for _ in range(25):
        own = _words(rng, 60).split()
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join(_changed(rng, own, {5, 20, 40}))}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(50)}


@pytest.mark.parametrize(("size", "like"), [(n, s) for n in (5, 9, 14, 15, 20, 40, 150) for s in (0.8, 0.85, 0.9)])
def test_pairs_of_the_stated_similarity_share_a_key(size, like):
    rng, edits = random.Random(size), int(size * (1 - like) + 1e-9)
    texts = []
    for _ in range(400):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        texts += [" ".join(words).encode(), " ".join(_changed(rng, words, set(rng.sample(range(size), edits)))).encode()]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    keys = [set(k.tolist()) for k in near_duplicates._keys(data, offsets, 0.8)[2]]
    met = sum(not a.isdisjoint(b) for a, b in zip(keys[::2], keys[1::2], strict=True))
    assert met == 400 if size < 15 else met >= 396


def test_banded_alignment_equals_the_full_edit_distance():
    rng = random.Random(5)

    def distance(x, y):
        last = list(range(len(y) + 1))
        for i, a in enumerate(x):
            row = [i + 1]
            for j, b in enumerate(y):
                row.append(min(last[j] + (a != b), last[j + 1] + 1, row[-1] + 1))
            last = row
        return last[-1]

    left = [[rng.randrange(40) for _ in range(rng.randrange(90))] for _ in range(80)]
    right = [[w if rng.random() > 0.12 else rng.randrange(40) for w in x][rng.randrange(3) :] for x in left]
    want = [1 - distance(x, y) / max(len(x), len(y), 1) for x, y in zip(left, right, strict=True)]
    got = near_duplicates.similarities(*([np.array(x, np.int32) for x in side] for side in (left, right)))
    assert np.allclose(got, [w if w >= 0.8 - 1e-9 else 0 for w in want])


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    made_up = [(i, _words(rng, rng.randrange(1, 60)), "en", rng.choice(["a", "a", "a", "b", "c", None]), 0, "", "") for i in range(600)]
    docs = spark.createDataFrame(made_up + [(900, None, "en", "a", 0, "", ""), (901, "", "en", "b", 0, "", "")], SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    assert sorted(plan) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    by = {}
    for r in plan:
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        by.setdefault(r.source, []).append(r)
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(2, 0.01 * own[0].target)
    assert sum(own[0].target for own in by.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in plan)


def test_pieces_decode_to_the_text_and_match_the_library_without_dropout(documents, rows):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    exact = {r.doc_id: r for r in pieces.encode_documents(documents, dropout=0.0).collect()}
    varied = {r.doc_id: r for r in pieces.encode_documents(documents, seed=1).collect()}
    for doc_id, text, *_ in rows:
        assert exact[doc_id].piece_ids == (None if text is None else model.encode(text))
        assert exact[doc_id].lossless and varied[doc_id].lossless
    assert varied[11].piece_ids != exact[11].piece_ids
    encoder = pieces.Encoder(model.serialized_model_proto())
    for text in ["a  b ", "▁x▁▁ y", "\x00a😀\n\n", "x" * 3000, " "]:
        assert encoder.pieces.decode(encoder.encode([text], [1])[0].tolist()) == text


def test_a_word_is_cut_anew_for_each_document_and_copy(spark):
    docs = spark.createDataFrame([(i, "internationalization", n) for i in range(100) for n in (1, 2)], "doc_id long, text string, n int")
    got = pieces.encode_documents(docs, copy="n")
    assert got.columns == ["doc_id", "text", "piece_ids", "n_pieces", "lossless"]
    rows, by = got.collect(), {}
    for r in rows:
        by.setdefault(r.doc_id, set()).add(tuple(r.piece_ids))
    assert all(r.lossless for r in rows)
    assert len(set().union(*by.values())) > 4
    assert any(len(ways) == 2 for ways in by.values())


def test_quality_is_learned_from_the_labels_that_are_not_held_out(spark):
    rng = random.Random(4)
    made_up = [(i, _words(rng, 40) if i % 3 else " ".join([rng.choice("abc") * 3] * 40)) for i in range(300)]
    docs = spark.createDataFrame([*made_up, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 500)
    assert all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), quality.fit([], np.array([]))).count() == 0


def test_quality_of_texts_not_seen_in_fitting():
    """Junk that repeats its own words or lacks the common ones is told from prose, on held-out rows."""
    rng = random.Random(9)
    common = ["the", "of", "and", "a", "to", "in"]

    def made_up(good):
        words = [w for x in _words(rng, 60).split() for w in ([x, rng.choice(common)] if good else [x])]
        return " ".join(words)

    labels = np.array([i % 4 > 0 for i in range(800)], int)
    texts = [made_up(y) for y in labels]
    subwords = quality.Subwords()
    model = quality.fit(list(subwords.bags(pa.array(texts[:600]))), labels[:600], subwords)
    assert (((model.scores(pa.array(texts[600:])) >= 0.5) == labels[600:]).mean()) > 0.95


def test_fingerprints_compare_each_text_with_the_next(documents, rows):
    got = {r.doc_id: r for r in digests.compare_with_next(documents).collect()}
    texts = [r[1] or "" for r in rows][::-1]
    for i, text in enumerate(texts):
        r, following = got[len(texts) - 1 - i], texts[(i + 1) % len(texts)]
        assert r.edited_sha256 == hashlib.sha256(digests.edited(text, following).encode()).hexdigest()
        assert r.near_next == pytest.approx(digests.likeness(digests.parsed(r.fingerprint), digests.parsed(got[(r.doc_id - 1) % len(texts)].fingerprint)))
    assert got[9].fingerprint == got[8].fingerprint and got[9].near_next == 1
    assert got[11].near_edited > 0.4 > got[11].near_next


def test_likeness_in_blocks_equals_one_matrix(monkeypatch):
    rng = np.random.default_rng(6)
    rows = rng.random((70, digests.BITS)) < 0.3
    a, b = np.packbits(rows[:50], axis=1), np.packbits(np.concatenate([rows[40:], rows[:5] ^ (rng.random((5, digests.BITS)) < 0.05)]), axis=1)

    def near(x, y):  # by the definition, one pair of filters at a time
        m, n = int(x.sum()), int(y.sum())
        return (int((x & y).sum()) - m * n / digests.BITS) / (max(m, n) - m * n / digests.BITS)

    bits = [np.unpackbits(side, axis=1) for side in (a, b)]
    best = [max(near(x, y) for y in bits[1]) for x in bits[0]]
    want = np.average(best, weights=bits[0].sum(1))
    for block in (7, 1024):
        monkeypatch.setattr(digests, "BLOCK", block)
        assert digests.likeness(a, b) == digests.likeness(b, a) == pytest.approx(want, abs=1e-6)


def test_a_very_long_text_is_compared_whole():
    rng = np.random.default_rng(8)
    text = bytes(rng.integers(97, 123, 12_000_000, np.uint8)).decode()
    own, changed, other = digests.chains([text, digests.edited(text, text[::-1]), text[5_000_000:5_300_000]])
    assert 0.6 < digests.likeness(own, changed) < 0.85
    assert digests.likeness(own, other) < 0.4


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for made in (repeats.remove_repeats, near_duplicates.near_duplicate_classes, mixing.plan_mix, mixing.mix_documents,
                 pieces.encode_documents, digests.compare_with_next):
        assert made(nothing).count() == 0


def test_slices_cover_all_rows():
    texts = ["a" * n for n in (0, 5, 900, 0, 3, 2000, 1)]
    found = [bytes(data[a:b]) for _, data, offsets in text_slices(pa.array(texts), 700) for a, b in zip(offsets, offsets[1:], strict=False)]
    assert found == [t.encode() for t in texts]

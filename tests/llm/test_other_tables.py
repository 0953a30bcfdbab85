"""Chat, URL, vector and archive operators on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import uuid

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from strata.llm import chat, components, urls, vectors, warc

# Made-up chat texts, full of the template's control strings.
TEXTS = st.lists(st.sampled_from([*chat.MARKS, "\\", "[", "<", "/s>", "INST]", " ", "\n", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[INST]"]), TEXTS), max_size=5))
def test_any_conversation_reads_back(turns):
    done = [chat.render(role, text) for role, text in turns]
    assert chat.parse("".join(d[0] for d in done)) == turns
    for (role, text), (formatted, start, end) in zip(turns, done, strict=True):
        assert chat.unescape(formatted[start:end]) == (text if role == "assistant" else "")


def test_conversations_are_digested_in_order(spark):
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "[INST]?"), (2, 0, None, None), (1, 2, "assistant", "é")]
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].turns_sha256 == hashlib.sha256("user\n[INST]?\nassistant\nyes </s>\nassistant\né\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 9, hashlib.sha256("yes </s>é".encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x/", "block"), ("b.org", "/x/1", "allow")], "host string, path string, verdict string")
    want = {"http://A.B.org/x/2?q": ("b.org/x/", "block"), "http://b.org/x/12": ("b.org/x/1", "allow"), "http://cb.org/x/1": ("org/", "allow"),
            "http://b.org": (None, "allow"), "b.org/x/": (None, "allow"), None: (None, "allow"), "x://org/#": ("org/", "allow")}
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate([*want, *want])], "page_id long, url string, digest string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want)
    assert all((r.rule, r.verdict) == want[r.url] and r.digest == "mine" for r in got)


def test_url_verdicts_match_brute_force(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "org", ""], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(rng.choices("x/1", k=rng.randint(0, 4))) for _ in range(60)] + [""]
    rules = list({(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}.items())
    rules = [(*key, verdict) for key, verdict in rules] + [("org", "/" + "x" * 9000, "block")]
    made_up = [(rng.choice(hosts), rng.choice(paths)) for _ in range(400)] + [("a." * 50_000 + "org", "/" + "x" * 20_000)]

    def best(host, path):
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        return max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2], r[0] + r[1]), default=("", None, "allow"))

    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(made_up)], "page_id long, url string")
    schema = "host string, path string, verdict string"
    for r in urls.judge_urls(pages, spark.createDataFrame(rules, schema)).collect():
        host, path, verdict = best(*made_up[r.page_id])
        assert (r.rule, r.verdict) == (None if path is None else host + path, verdict)
    assert {r.verdict for r in urls.judge_urls(pages, spark.createDataFrame([], schema)).collect()} == {"allow"}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    x = np.concatenate([c + rng.normal(size=(n, 32)) * 0.04 for c, n in zip(centres, rng.integers(1, 12, 40), strict=True)] + [centres[:3]] * 3)
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, label, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, x[0].tolist(), None), (905, [], 0), (906, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= vectors.COSINE) & (label[:, None] == label)
    want, found = links.sum(1) - 1, np.array([got[i].n_links for i in range(len(x))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 907))


def test_vectors_joined_by_a_later_one_are_in_one_component(spark):
    step, side = np.eye(32)[:2] * 0.15, np.ones(32)
    side[:2] = 0
    side /= np.linalg.norm(side)
    rows = [(4 * i + n, (side * (i + 1) + place * (i + 1)).tolist(), i) for i in range(20) for n, place in enumerate((step[0], -step[0], 0 * step[0]))]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    whole = [i for i in range(20) if [got[4 * i + n].n_links for n in range(3)] == [1, 1, 2]]
    assert len(whole) >= 18
    assert all(got[4 * i + n].component_id == 4 * i for i in whole for n in range(3))


def test_least_joined_place():
    links = np.array([(5, 3), (3, 4), (1, 4), (6, 7), (2, 2)]).T
    assert vectors.least_joined(8, *links).tolist() == [0, 1, 2, 1, 1, 1, 6, 6]


def test_audit_names_the_damaged_records(spark, scratch):
    rows = [(i, f"http://h/{i} x", "é\r\n\r\n" * (i % 50)) for i in range(3000)] + [(5000, None, None)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/{uuid.uuid4().hex}"
    warc.write_archive(pages, f"{folder}/a")
    warc.write_archive(pages.replace({rows[77][2]: rows[77][2].replace("é", "è")}, subset="html"), f"{folder}/b")
    assert warc.read_records(spark, f"{folder}/a").count() == len(rows)
    assert warc.audit_replicas(spark, f"{folder}/a", f"{folder}/a").count() == 0
    found = warc.audit_replicas(spark, f"{folder}/a", f"{folder}/b").collect()
    assert {(r.record_id, r.status) for r in found} == {(f"urn:page:{i}", "changed") for i in range(27, 3000, 50)}


def test_a_record_that_grew_does_not_blame_the_ones_behind_it(spark, scratch):
    # pages made up for the test; some are repeated, one grows, one goes and one is new
    rows = [(i - i % 7 // 6, f"http://a.org/{i}", f"<p>{i - i % 7 // 6}</p>") for i in range(300)]
    folder = f"{scratch}/{uuid.uuid4().hex}"
    schema = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame(rows, schema).coalesce(1), f"{folder}/a")
    replica = [(i, u, h + "!" if i == 22 else h) for i, u, h in rows if i != 100] + [(1000, "http://a.org/new", "new")]
    warc.write_archive(spark.createDataFrame(replica, schema).coalesce(1), f"{folder}/b")
    found = warc.audit_replicas(spark, f"{folder}/a", f"{folder}/b").collect()
    assert sorted((r.record_id, r.status) for r in found) == [("urn:page:100", "missing"), ("urn:page:1000", "unexpected"), ("urn:page:22", "changed")]

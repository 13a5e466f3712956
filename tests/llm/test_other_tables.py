"""Graph, url, vector, secret, chat and toxicity operators on small built rows, made up for the tests."""

from __future__ import annotations

import pathlib
import random

import numpy as np
import pyarrow.parquet as pq

from promolens.llm import chat, secrets, toxicity, url_blocks, vector_search
from promolens.llm.automaton import Automaton
from promolens.llm.graph import connected_components

RND = random.Random(5)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 300), (None, 3), (60, 50)]
    got = connected_components(spark.createDataFrame(edges + edges[:5], "a long, b long"))
    want = {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 300: 300, 60: 50, 50: 50}
    assert {r.node: r.component for r in got.collect()} == want


def test_block_decisions_reach_aliases(spark):
    rules = spark.createDataFrame(
        [("bad.org/", "block"), ("good.org/", "allow"), ("bad.org/fine/", "allow")], "rule string, verdict string"
    )
    link = '<html><link href="{}" rel="canonical"></html>'
    pages = [
        (1, "https://Bad.org/x", None),
        (2, "http://mirror.net/x?utm_source=a", link.format("https://bad.org/x")),
        (3, "http://mirror.net/x/", ""),
        (4, "https://a.bad.org/fine/y#top", None),
        (5, "http://both.net/1", link.format("https://bad.org/z")),
        (6, "http://both.net/2", '<meta http-equiv="refresh" content="0; url=http://both.net/1">'),
        (7, None, None),
        (8, "no address", None),
        (9, "http://notbad.org", None),
        (2, "http://mirror.net/x?utm_source=a", None),
    ]
    redirects = spark.createDataFrame([("http://both.net/2", "https://good.org/")], "url string, alias string")
    got = url_blocks.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, redirects)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got.count() == len(pages)
    assert found[1] == ("bad.org", "/x", "bad.org/", "block")
    assert found[2] == ("mirror.net", "/x", None, "block") and found[3][3] == "block"
    assert found[4] == ("a.bad.org", "/fine/y", "bad.org/fine/", "allow")
    assert found[5][3] == found[6][3] == "allow"  # an explicit allow in the group goes first
    assert found[7] == found[8] == ("", "", None, "allow") and found[9] == ("notbad.org", "", None, "allow")


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    rows = [(i, [RND.choice([-1.0, 0.25, 0.5, RND.gauss(0, 1)]) for _ in range(24)]) for i in range(500)]
    odd = [(600, None), (601, [1.0, None]), (602, [float("nan")]), (603, [float("inf")]), (604, []), (605, [2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows} | {604: np.zeros(24), 605: np.r_[512.0, np.zeros(23)]}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = vector_search.search(vectors, vectors["vec_id"] % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.search(vectors.limit(0), vectors["vec_id"] % 50 == 0).count() == 0


def test_automaton_tells_formats_apart():
    hexes = ["".join(RND.choice("0123456789abcdef") for _ in range(40)) for _ in range(300)]
    numbers = ["".join(RND.choice("0123456789") for _ in range(16)) for _ in range(300)]
    likes_hex, likes_numbers = Automaton(hexes), Automaton(numbers)
    fresh = "".join(RND.choice("0123456789abcdef") for _ in range(40))
    assert likes_hex.log_likelihood(fresh) > likes_numbers.log_likelihood(fresh) + 1
    assert likes_numbers.log_likelihood("1234567812345678") > likes_hex.log_likelihood("1234567812345678")


def test_scan_finds_known_and_similar_secrets(spark):
    key = lambda n=40: "".join(RND.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'text \U0001f600 token = "{key()}" and more') for i in range(60)]
    rows += [(100 + i, f"card {RND.randrange(10**15, 10**16)} paid") for i in range(60)]
    rows += [(200, f"see {key(28)} here"), (201, None), (202, ""), (203, "API_KEY: short ſecret=abcdefgh"), (204, "id AKIA" + "Q7" * 8)]
    got = {r.doc_id: r for r in secrets.span_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    assert got[0].spans == "assign:7:56,hex:16:56" and (got[0].n_assign, got[0].n_hex) == (1, 1)
    assert got[200].spans == "format:4:32" and got[200].n_hex == 0
    assert got[204].spans == "access:3:23"
    assert all(got[i].spans == "" for i in (100, 130, 201, 202, 203))


def test_scan_leaves_no_secret_in_the_shared_folder(spark):
    token = "Zq8" * 12  # made up
    rows = [(i, f"token={token}{i}") for i in range(30)]
    secrets.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shared = pathlib.Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    for file in shared.rglob("*.parquet"):
        assert token not in str(pq.read_table(file).to_pylist())


def test_scan_scores_short_secrets_and_secrets_without_digits(spark):
    # All passwords are made up.
    upper = lambda n: "".join(RND.choice("BCDFGHJKLMNPQRSTVWXZ") for _ in range(n))
    words = ["".join(RND.choice(["ba", "ne", "ti", "lo", "ru"]) for _ in range(5)) for _ in range(400)]
    rows = [(i, f"password={upper(12)} {' '.join(words[i * 4 : i * 4 + 4])} call 555-{RND.randrange(1000, 9999)}") for i in range(100)]
    rows += [(200, f"see {upper(12)} here"), (201, f"see {upper(24)} here")]
    got = {r.doc_id: r.spans for r in secrets.span_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[200], got[201]) == ("format:4:16", "format:4:28")
    assert all(got[i] == "assign:0:21" for i in range(100))


def test_best_branch_is_formatted_and_read_back(spark):
    tree = [("t", "a", None, 1.0), ("t", "b", "a", 5.0), ("t", "c", "a", 2.0), ("t", "d", "c", 4.0), ("t", "e", "d", None)]
    tree += [("u", "a", "gone", 0.0), ("v", "x", "y", 1.0), ("v", "y", "x", 1.0)]
    paths = chat.best_paths(spark.createDataFrame(tree, "tree string, message string, parent string, score double"), top=2)
    found = sorted(map(tuple, paths.select("tree", "path", "depth", "message").collect()))
    first = [("t", 1, 1, "a"), ("t", 1, 2, "c"), ("t", 1, 3, "d"), ("t", 1, 4, "e")]
    assert found == [*first, ("t", 2, 1, "a"), ("t", 2, 2, "b"), ("u", 1, 1, "a")]


def test_conversations_survive_control_strings(spark):
    rows = [
        (1, 0, "user", "a <|end|>\n b \\< [\\"),
        (1, 1, "assistant", "</s>[INST] <\\| \U0001f600"),
        (1, 2, None, None),
        (2, None, "assistant", ""),
        (1, 1, "assistant", "</s>[INST] <\\| \U0001f600"),
    ]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(given).withColumn("turns", chat.read_turns("formatted")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in (rows[0], rows[1], rows[4], rows[2])]
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted
    assert len(got[1].loss_spans) == 2 and len(got[2].loss_spans) == 1
    assert chat.format_conversations(given.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(600):
        words = [RND.choice(plain) for _ in range(RND.randint(5, 60))]
        if i % 4 == 0:
            words[len(words) // 2] = RND.choice(["idiot", "grumbler", "you moron"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in scores.collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert sum(right) / len(right) > 0.95
    none = toxicity.score_toxicity(table.select("doc_id", "text"), table.limit(0).select("doc_id", "toxic"))
    assert {r.score for r in none.collect()} == {0.0}
    few = toxicity.score_toxicity(table.select("doc_id", "text"), table.filter("doc_id in (0, 1, 2)").select("doc_id", "toxic"))
    assert {round(r.score, 6) for r in few.collect()} == {0.333333}

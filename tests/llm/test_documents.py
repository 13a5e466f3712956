"""Operators on documents against brute force, on small built rows that include odd ones.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from promolens.llm import line_dedup, mixing, near_duplicates, packing, quality
from promolens.llm.line_index import LineIndex
from promolens.llm.shingles import shingles, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RND = random.Random(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n: int) -> str:
    return " ".join(RND.choice(VOCABULARY) for _ in range(n))


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_index_gives_every_line_its_payload_and_others_none():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-(2**63), 2**63 - 1, (2, 5000))
    high[1] = high[0]  # equal in one half of the hash only
    count, keeper = np.arange(5, 5005), np.arange(5000) * 7
    index = LineIndex(high, low, count, keeper)
    assert sorted(index._number(high.astype(np.uint64), low.astype(np.uint64))) == list(range(5000))
    got = index.probe(high, low)
    assert (got[0] == count).all() and (got[1] == keeper).all()
    assert (index.probe(high, low + 1)[0] == 0).all()
    empty = np.zeros(0, dtype=np.int64)
    assert (LineIndex(empty, empty, empty, empty).probe(high, low)[0] == 0).all()


def test_shared_lines_stay_in_the_largest_document(make_docs):
    common, rare = "This line is repeated by many documents of the crawl", "This line is repeated by only four of the documents"
    rows = [(i, f"{prose(5)}\n  {common.upper() if i % 2 else common}\t\n{prose(4)}\n", "a") for i in range(9)]
    rows += [(20 + i, f"{rare}\n{common}\n{common}", None) for i in range(4)]
    rows += [(40, None, "a"), (41, "", "a"), (42, "short\nshort", "a"), (5, rows[5][1], "a")]
    held = collections.defaultdict(set)
    for n, (_, text, _) in enumerate(rows):
        for line in (text or "").split("\n"):
            held[ascii_lower(line.strip(" \t\r\v\f"))].add(n)
    want = []
    for doc_id, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            key = ascii_lower(line.strip(" \t\r\v\f"))
            if len(key) < 40 or len(held[key]) < 5 or doc_id == max(rows[n][0] for n in held[key]):
                kept.append(line)
        want.append((doc_id, "\n".join(kept), len((text or "").split("\n")) - len(kept), "kept", -1))
    got = line_dedup.dedup_lines(make_docs(rows))
    assert sorted(map(tuple, got.select("doc_id", "text", "n_dropped", "row", "size").collect())) == sorted(want)
    assert line_dedup.dedup_lines(make_docs([])).count() == 0


def test_targets_share_by_weight_up_to_the_cap():
    sizes = {"a": 100, "b": 100, "c": 100, None: 1000}
    # Weights 5, 2, 1, 5; 1.5 * 1300 = 1950 words. "a" is cut to 200, then 1750 go by 2 : 1 : 5.
    # "b" is cut to 200 and "c" to 200 in turn, and the rest goes to the null source.
    got = mixing.source_targets(sizes)
    assert got["a"] == got["b"] == 200 and got["c"] == 200 and got[None] == 1350
    assert mixing.source_targets({"a": 0}) == {"a": 0} and mixing.source_targets({}) == {}


def test_shards_split_the_quotas_exactly():
    quotas = np.array([50, 0, 7, 300])
    parts = [mixing.shard_quota(quotas, 6, s, seed=1) for s in range(6)]
    for source, quota in enumerate(quotas):
        blocks = [b for first, count in parts for b in range(first[source], first[source] + count[source])]
        assert sorted(blocks) == list(range(quota))
    totals = [int(count.sum()) for _, count in parts]
    assert max(totals) - min(totals) <= 2


def test_mix_takes_the_target_words_and_reruns_agree(make_docs):
    rows = [(i, prose(RND.randint(1, 60)), "big" if i % 3 else RND.choice(["x", "y", None])) for i in range(300)]
    rows += [(900, None, "x"), (901, "", None), (902, prose(30), "x"), (902, prose(30), "x")]
    docs = make_docs(rows)
    plan = mixing.mixing_plan(docs, shard_words=2000).collect()
    assert len(plan) == len(rows)
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    source = {i: s for i, _, s in rows}
    for r in plan:
        s = source[r.doc_id]
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
        assert r.taken == len(r.shards) * r.size <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixing.mix_sources(docs, shard_words=2000)
    assert mixed.columns == docs.columns
    once, again = [mixed.collect(), mixing.mix_sources(docs, shard_words=2000).collect()]
    assert sorted(map(str, once)) == sorted(map(str, again))
    counts = collections.Counter(r.doc_id for r in once)
    assert all(counts[r.doc_id] == len(r.shards) for r in plan if r.doc_id != 902)
    assert mixing.mix_sources(make_docs([])).count() == 0


def test_mix_keeps_documents_without_an_id(make_docs):
    rows = [(None if i % 4 == 0 else i, prose(20), "a") for i in range(40)]
    plan = mixing.mixing_plan(make_docs(rows), shard_words=200).collect()
    mixed = mixing.mix_sources(make_docs(rows), shard_words=200).collect()
    for missing in (True, False):
        taken = sum(len(r.shards) for r in plan if (r.doc_id is None) == missing)
        assert sum((r.doc_id is None) == missing for r in mixed) == taken > 0


def test_quality_measures_match_brute_force(make_docs):
    passage = prose(9)
    good = f"{prose(30)}.\n{prose(25)}."
    menu = "Home | About | Contact | Login | Help"
    rows = [
        (1, good, None),
        (2, f"{good}\n{menu}\nAll rights reserved.", None),
        (3, f"{menu}\n" * 12, None),
        (4, f"{passage} {prose(3)} {passage} {passage}", None),
        (5, None, None),
        (6, "", None),
        (7, "too short", None),
        (8, " ".join(w + "$$$" for w in prose(40).split()), None),
        (1, good, None),
    ]
    docs = make_docs(rows)
    for r in quality.quality_report(docs).collect():
        text = dict((i, t) for i, t, _ in rows)[r.doc_id] or ""
        words = WORD.findall(text)
        seen = collections.defaultdict(list)
        for i in range(len(words) - 7):
            seen[tuple(words[i : i + 8])].append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    kept = quality.keep_good(docs).collect()
    assert sorted((r.doc_id, r.text, r.row) for r in kept) == [(1, good, "kept"), (1, good, "kept"), (2, good, "kept")]


def test_lowercase_is_ascii_and_short_texts_are_one_shingle():
    hashes, counts = word_hashes(["Ab c Ä".encode(), b"", "aB C\tä x".encode()])
    assert counts.tolist() == [2, 0, 3]
    assert hashes[0] == hashes[2] and hashes[1] != hashes[3]
    assert len(shingles(hashes[:2], 5)) == 1 and len(shingles(hashes[:0], 5)) == 0


@pytest.mark.parametrize("words,similarity,block,bits", [(3, 0.9, 1024, 64), (5, 0.8, 2, 4)])
def test_components_match_brute_force(make_docs, monkeypatch, words, similarity, block, bits):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    monkeypatch.setattr(near_duplicates, "NODE_BITS", bits)  # with few bits, different sets have equal hashes
    rows = [(100, None, None), (101, "", None), (102, "Only two", None), (103, "only TWO", None), (104, "  ", None)]
    for group in range(12):
        base = prose(RND.choice([8, 12, 25, 60, 200])).split()
        for copy in range(RND.choice([1, 4, 9])):
            changed = list(base)
            for _ in range(RND.choice([0, 0, 1, 2, 4])):
                changed[RND.randrange(len(changed))] = RND.choice(VOCABULARY)
            rows.append((1000 - len(rows), " ".join(changed + ["end"] * RND.choice([0, 1])), None))
    sets, group = {}, {}
    for doc_id, text, _ in rows:
        found = WORD.findall(ascii_lower(text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        group[doc_id] = doc_id
    for _ in rows:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 100 * similarity * len(sets[a] | sets[b]) - 1e-6:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.jaccard_components(make_docs(rows), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_tiles_name_one_leader_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(tile, node) for tile in range(40) for node in range(tile % 7)] * 2
    try:
        got = near_duplicates._tile_leaders(spark.createDataFrame(rows, "tile long, node long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.tile, r.node) for r in got) == sorted({(t, n) for t, n in rows if t % 7 > 1})
    leaders = {r.tile: r.leader for r in got}
    assert all(r.leader == leaders[r.tile] for r in got)


def test_documents_without_an_id_are_linked_but_name_nothing(make_docs):
    text = prose(80).split()
    near = [" ".join([*text[:i], "other", *text[i + 1 :]]) for i in (0, 1, 2)]
    got = near_duplicates.jaccard_components(make_docs([(5, near[0], None), (None, near[1], None), (7, near[2], None)]))
    assert sorted((r.component_id, r.doc_id or 0) for r in got.collect()) == [(5, 0), (5, 5), (5, 7)]


@pytest.mark.parametrize("percent", [80, 90])
def test_signatures_reject_no_linked_pair(percent):
    rng = np.random.default_rng(5)
    sets = []
    for n in range(50, 401, 10):
        pool = rng.integers(0, 2**64, 2 * n, dtype=np.uint64)
        # Of two sets of n with this many other shingles, the similarity is just high enough.
        other = n * (100 - percent) // (100 + percent)
        pool[other] = 63  # both sets have it, and it sets the top bit of a word
        sets += [np.sort(pool[:n]), np.sort(pool[other : n + other])]
    bits = np.array([near_duplicates.signature(x) for x in sets])
    assert (bits < 0).any(axis=1).all()
    node = np.arange(len(sets))
    rows = {"node": node, "component": node, "n": np.array([len(x) for x in sets]), "bits": bits}
    rows |= {c: np.zeros(len(sets), dtype=np.int64) for c in ("tile", "low", "high", "block")}
    rows["named"] = np.zeros((len(sets), 1), dtype=np.int64)
    found = {(a, b) for part in near_duplicates._pairs_of_tile(rows, percent) for a, b in zip(*map(np.ndarray.tolist, part))}
    linked = set()
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                linked.add((a, b))
    assert len(linked) == len(sets) // 2 and linked <= found


def test_long_documents_with_a_common_passage_need_no_exact_comparison(spark):
    rng = np.random.default_rng(7)
    passage = rng.integers(0, 2**64, 300, dtype=np.uint64)
    sets = [np.r_[passage, rng.integers(0, 2**64, n, dtype=np.uint64)] for n in (3000, 3300, 3600, 3900)]
    sets += [np.r_[x[: len(x) - len(x) // 9], rng.integers(0, 2**64, len(x) // 9, dtype=np.uint64)] for x in sets]
    sets.append(np.r_[sets[2], rng.integers(0, 2**64, 900, dtype=np.uint64)])  # its sketch is twice as long
    pairs = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))]
    for a, b in pairs:
        least = near_duplicates.least_difference(near_duplicates.sketch(sets[a]), near_duplicates.sketch(sets[b]))
        assert least <= len(np.setxor1d(sets[a], sets[b]))
    rows = [(i, (len(x),), near_duplicates.sketch(x)) for i, x in enumerate(sets)]
    nodes = spark.createDataFrame(rows, "node long, of struct<n: long>, sketch binary")
    found = near_duplicates._close_pairs(spark.createDataFrame(pairs, "a long, b long"), nodes, 80)
    assert sorted(map(tuple, found.collect())) == [(0, 4), (1, 5), (2, 6), (2, 8), (3, 7)]


def test_bins_hold_no_conflicts_and_pieces_restore_the_texts(make_docs):
    copy = prose(40)
    rows = [(i, prose(RND.randint(1, 260)), RND.choice(["a", "b", None])) for i in range(80)]
    rows += [(200 + i, copy.upper() if i % 2 else copy, "a") for i in range(20)] + [(300, None, "a"), (301, " \n", None)]
    packed = packing.pack(make_docs(rows), capacity=100).toPandas()
    texts = packed.sort_values(["doc_id", "piece"]).groupby("doc_id")["text"].agg("".join)
    assert texts.to_dict() == {i: t or "" for i, t, _ in rows}
    assert set(packed[packed["bin"].isna()].doc_id) == {300, 301}
    for _, held in packed.dropna(subset="bin").groupby("bin"):
        assert held.n_words.sum() <= 100 and (held.doc_id >= 200).sum() <= 1
    assert packing.pack(make_docs([])).count() == 0


def test_bins_keep_given_clusters_apart(make_docs):
    near = prose(20)
    docs = make_docs([(i, f"{near} {i}", str(i)) for i in range(12)] + [(20 + i, near, str(i)) for i in range(3)])
    docs = docs.selectExpr("*", "if(doc_id < 20, doc_id % 2, null) as component_id")
    packed = packing.pack(docs, capacity=100, cluster="component_id").toPandas().dropna(subset="bin")
    assert len(packed) == 15
    for _, held in packed.groupby("bin"):
        assert not held.doc_id.where(held.doc_id < 20, 20).map(lambda i: i if i == 20 else i % 2).duplicated().any()


def test_best_fit_takes_the_tightest_compatible_bin():
    # Two bins are open with 3 and 4 free; the tightest holds the same cluster, so the next one is taken.
    assert packing.best_fit([7, 6, 3], [0, 1, 2], [0, 1, 0], 10, 1.0) == [0, 1, 1]
    assert packing.best_fit([6, 5, 4], [0, 1, 0], [0, 1, 2], 10, 0.5) == [0, 1, 1]


def test_pipeline_stages_return_documents(spark, make_docs):
    import corpus_pipeline

    text = "\n".join(prose(15) + "." for _ in range(6))
    rows = [(i, "\n".join(prose(15) + "." for _ in range(6)), "a") for i in range(12)] + [(50, text, "b"), (51, text, "b")]
    docs = make_docs([*rows, (60, None, None), (61, "", "a")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
    docs = corpus_pipeline.near_duplicate_groups(spark, corpus_pipeline.quality_rules(spark, docs, ""), "")
    assert sorted(r.doc_id for r in docs.collect()) == [*range(12), 50]
    assert hashlib.sha256(docs.filter("doc_id = 50").first().text.encode()).digest() == hashlib.sha256(text.encode()).digest()

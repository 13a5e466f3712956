"""Whitening, vector codes and token packing against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from promolens.llm import cutting_stock, eigen, token_packing, tokens, vector_codes, whitening
from promolens.llm.orchard import Codebook

RND = random.Random(8)
ODD = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")]), (904, []), (905, [-0.0, 2.0])]
SCHEMA = "vec_id long, embedding array<double>, label int, x string, n long, row string"


def vector_rows(n: int, width: int) -> list[tuple]:
    rows = [(i, [RND.gauss(0.3, 1 + j / 4) for j in range(width)]) for i in range(n)]
    rows += [(n + i, rows[7][1]) for i in range(n // 3)]  # one vector holds a quarter of all rows
    return rows


@pytest.fixture
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(i, v, None if i % 3 else i % 5, "x", -1, "row") for i, v in rows], SCHEMA)

    return make


def filled(rows: list[tuple], width: int, scale: int) -> dict[int, np.ndarray]:
    """Usable vectors as whole numbers."""
    usable = {i: v for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    return {i: np.array([math.floor(scale * c) for c in v] + [0] * (width - len(v))) for i, v in usable.items()}


def test_whitening_matches_a_dense_solution(vectors):
    rows = vector_rows(300, 12) + ODD
    x = filled(rows, 12, 256)
    distinct = np.unique(np.stack(list(x.values())), axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = defaultdict(dict)
    for r in whitening.whiten(vectors(rows)).collect():
        got[r.vec_id][r.component] = r
    assert got.keys() == x.keys()
    signs = {}
    for i, of in got.items():
        for k in range(1, 5):
            want = (x[i] - total / n) @ axes[:, -k] / math.sqrt(values[-k])
            sign = signs.setdefault(k, np.sign(want * of[k].whitened))
            assert of[k].whitened == pytest.approx(sign * want, abs=1e-9)
            assert of[k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-12)
            assert (of[k].n, of[k].deviation) == (n, int(((n * x[i] - total) ** 2).sum()))
            assert of[k].identity_error < 1e-12


def test_whitening_of_few_or_equal_vectors(vectors):
    assert whitening.whiten(vectors([(900, None)])).count() == 0
    assert whitening.whiten(vectors([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whiten(vectors([(1, [1.0, 5.0]), (2, [3.0, 5.0]), (2, [3.0, 5.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]


def test_deviations_stay_exact_beyond_floats():
    x = np.array([[3_000_000_019, 1], [2, 3]])
    assert whitening._deviations(x, 1, np.array([1, 1])) == [3_000_000_018**2, 5]
    assert whitening._deviations(x, 10, np.array([1, 1])) == [None, 19**2 + 29**2]


@pytest.mark.parametrize("gap", [1.0, 1e-3, 0.0])
def test_eigenpairs_of_close_eigenvalues(gap):
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((90, 90)))[0]
    spectrum = np.r_[10 + gap * np.arange(6)[::-1], np.linspace(9, 0, 84)]
    matrix = q * spectrum @ q.T
    values, found = eigen.leading_eigenpairs(lambda v: matrix @ v, 90, 4, 1e-13)
    assert values == pytest.approx(spectrum[:4], abs=1e-11)
    assert np.abs(matrix @ found - found * values).max() < 1e-12
    assert found.T @ found == pytest.approx(np.eye(4), abs=1e-13)


def nearest(entries: np.ndarray, part: np.ndarray) -> tuple[int, int]:
    return min((int(((part - e) ** 2).sum()), k) for k, e in enumerate(entries))[::-1]


def test_orchard_search_finds_the_nearest_entry_and_breaks_ties():
    rng = np.random.default_rng(2)
    for spread in (1, 3, 40):  # few values make many ties and equal entries
        entries, parts = rng.integers(-spread, spread + 1, (16, 3)), rng.integers(-spread, spread + 1, (500, 3))
        codes, errors = Codebook(entries).nearest(parts)
        assert list(zip(codes.tolist(), errors.tolist())) == [nearest(entries, p) for p in parts]


def test_vector_codes_match_brute_force(vectors):
    rows = vector_rows(120, 12) + ODD
    x = {i: np.split(v, 4) for i, v in filled(rows, 12, 4096).items()}
    books = [np.array([x[i][p] for i in sorted(x)[:16]]) for p in range(4)]
    for _ in range(6):
        for p, book in enumerate(books):
            of = defaultdict(list)
            for parts in x.values():
                of[nearest(book, parts[p])[0]].append(parts[p])
            books[p] = np.array([np.sum(of[k], axis=0) // len(of[k]) if k in of else e for k, e in enumerate(book)])
    want = {i: list(zip(*[nearest(b, p) for b, p in zip(books, parts)])) for i, parts in x.items()}
    coded, codebooks = vector_codes.compress(vectors(rows), parts=4)
    assert all((a == b).all() for a, b in zip(codebooks, books))
    assert coded.columns == ["vec_id", "label", "x", "n", "row", "codes", "error"]
    assert {r.vec_id: (tuple(r.codes), r.error) for r in coded.collect()} == {i: (c, sum(e)) for i, (c, e) in want.items()}


def test_vector_codes_of_few_vectors(vectors):
    coded, codebooks = vector_codes.compress(vectors([(900, None)]))
    assert coded.count() == 0 and codebooks == []
    coded, codebooks = vector_codes.compress(vectors([(2, [1.0]), (1, [2.0]), (1, [2.0])]))
    assert len(codebooks[0]) == 3 and {(r.codes[0], r.error) for r in coded.collect()} == {(0, 0), (2, 0)}


def test_patterns_fill_bins():
    rng = np.random.default_rng(3)
    sizes, demand = np.unique(rng.integers(3, 90, 4000), return_counts=True)
    patterns, uses = cutting_stock.whole_patterns(sizes, demand, 100)
    assert (sizes @ patterns <= 100).all() and (patterns @ uses <= demand).all()
    assert sizes @ patterns @ uses > 0.99 * 100 * uses.sum()  # hardly any room is lost
    assert (demand - patterns @ uses).sum() < 2 * len(sizes)
    pattern, worth = cutting_stock.dearest_pattern(np.array([3, 5]), np.array([3.0, 5.5]), 11)
    assert (pattern.tolist(), worth) == ([2, 1], 11.5)


@pytest.mark.parametrize("lengths", [[1], [4096], [5000, 1, 8192], [3] * 50, [100, 4000, 2048, 2048, 9, 77] * 40])
def test_pieces_cover_documents_and_fill_sequences(lengths):
    lengths = np.array(lengths)
    pieces = token_packing.place(lengths, 4096)
    rows = sorted(zip(pieces["document"], pieces["start"], pieces["length"]))
    at = dict.fromkeys(range(len(lengths)), 0)
    for document, start, length in rows:
        assert start == at[document] and length > 0
        at[document] += length
    assert list(at.values()) == lengths.tolist()
    filled = defaultdict(int)
    for sequence, offset, length in sorted(zip(pieces["sequence"], pieces["offset"], pieces["length"])):
        assert offset == filled[sequence]
        filled[sequence] += length
    assert all(n <= 4096 and n.bit_count() == 1 for n in map(int, filled.values()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packed_tokens_restore_every_document(spark, make_docs, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["Don't", "Été", "12,5%", "<|endoftext|>", "a b", "\U0001f600", "x" * 70, "é", "\n", "\t", "ẞ", "ΟΣ"]
    texts = [" ".join(RND.choice(words) for _ in range(RND.randint(0, 900))) for _ in range(120)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(500, None, None), (501, "", "s"), (502, "long " * 60_000, "s")]
    plain = Tokenizer.from_file(path)
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t, _ in rows}
    got, filled = defaultdict(list), defaultdict(int)
    found = token_packing.pack_tokens(make_docs(rows + rows[:1]), path).orderBy("doc_id", "start").collect()
    for r in found:
        assert r.doc_tokens == len(want[r.doc_id]) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
        if r.doc_id:
            assert r.start == len(got[r.doc_id])
            got[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    assert got == {i: ids for i, ids in want.items() if i}
    assert sum(r.length for r in found if r.doc_id == 0) == 2 * len(want[0])
    assert all(n <= 4096 and n.bit_count() == 1 for n in filled.values())
    assert token_packing.pack_tokens(make_docs([]), path).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_tokenizers_that_keep_spaces_see_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read(), 2)
    assert not encoder.by_word
    text = "Two  words\nand more"
    assert np.frombuffer(next(encoder.ids([text.encode()])), dtype="<u4").tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]

"""Secret scans: credentials by pattern, and others that look like them.

Patterns find assignments to telling names, access keys and long hex strings. These
finds are labelled examples. From a bounded sample of each kind an automaton of its
format is inferred (``automaton``), and two more from ordinary strings, with digits
and without, so that the many words do not hide what numbers look like. Every string
of 8 characters or more that no pattern covers is then scored: it is reported when
some kind explains its format better than both ordinary automata do, by at least half
of what it does for nearly all examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.automaton import Automaton, symbols

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{8,}")
DIGIT = re.compile("[0-9]")
SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
# Tasks that each choose examples of a kind first.
SPREAD = 64
# Verdicts on formats that a task remembers.
REMEMBERED = 1 << 18


def known_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of every pattern find, in order."""
    found = []
    lower = text.lower()
    if any(map(lower.__contains__, ASSIGN_WORDS)):
        found += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str, str]]) -> list[tuple[int, str]]:
    """Start and text of the strings that no known secret (given in order) touches."""
    found, passed, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            covered = max(covered, known[passed][1])
            passed += 1
        if covered <= m.start():
            found.append((m.start(), m[0]))
    return found


class FormatModel:
    """Automata of credential formats against ordinary strings."""

    def __init__(self, examples: dict[str, list[str]], ordinary: list[list[str]]) -> None:
        self.kinds = [Automaton(texts) for texts in examples.values() if texts]
        self.ordinary = [Automaton(texts) for texts in ordinary if texts] or [Automaton([])]
        scores = sorted(self.score(text) for texts in examples.values() for text in texts)
        self.least = max(0.1, scores[len(scores) // 20] / 2) if scores else float("inf")

    def score(self, text: str) -> float:
        best = max((a.log_likelihood(text) for a in self.kinds), default=float("-inf"))
        return best - max(a.log_likelihood(text) for a in self.ordinary)

    def accepts(self, text: str) -> bool:
        return bool(self.kinds) and self.score(text) >= self.least


def _examples(docs: DataFrame, sample: int) -> dict[str, list[str]]:
    """For each kind, the character classes of at most ``sample`` different strings, picked by hash.

    Known secrets come from all documents, ordinary strings (with digits or without) from
    about ``sample`` documents. Secrets never leave the task that finds them, and their
    hashes are not written to any table.
    """
    every = max(1, docs.count() // sample)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text, is_sampled in zip(batch["text"], batch["is_sampled"]):
                known = known_secrets(text or "")
                rows.update((kind, secret) for _, _, kind, secret in known)
                if is_sampled:
                    rows.update(("digits" if DIGIT.search(s) else "letters", s) for _, s in candidates(text or "", known))
            found = [(kind, xxhash.xxh3_64_intdigest(s) - 2**63, symbols(s)) for kind, s in rows]
            yield pd.DataFrame(found, columns=["kind", "place", "classes"])

    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0
    strings = docs.select("text", is_sampled.alias("is_sampled")).mapInPandas(find, "kind string, place long, classes string")
    picked = strings.distinct()
    for keys in (["kind", F.pmod("place", F.lit(SPREAD))], ["kind"]):  # many tasks choose before one does
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("place", "classes"))
        picked = picked.withColumn("rank", rank).filter(F.col("rank") <= sample)
    examples: dict[str, list[str]] = {kind: [] for kind in (*KINDS[:3], "digits", "letters")}
    for row in sorted(picked.collect(), key=lambda r: (r["kind"], r["rank"])):
        examples[row["kind"]].append(row["classes"])
    return examples


def scan(docs: DataFrame, sample: int = 1000) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` exclusive, in characters) of every document.

    ``sample`` bounds the examples of each kind, and of ordinary strings, that
    the automata learn from; they are picked by hash. Without any example nothing is
    added to the pattern finds. A null text is empty. Repeated rows are returned each.
    Only places of secrets are written or returned, never their text.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    examples = _examples(texts, sample)
    ordinary = [examples.pop("digits"), examples.pop("letters")]
    model = FormatModel(examples, ordinary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verdicts: dict[str, bool] = {}

        def is_secret(text: str) -> bool:
            classes = symbols(text)
            if classes not in verdicts:
                if len(verdicts) >= REMEMBERED:
                    verdicts.clear()
                verdicts[classes] = model.accepts(classes)
            return verdicts[classes]

        for batch in batches:
            spans = []
            for text in batch.column("text"):
                known = known_secrets(text.as_py() or "")
                other = candidates(text.as_py() or "", known)
                found = [(a, b, kind) for a, b, kind, _ in known] + [(a, a + len(s), "format") for a, s in other if is_secret(s)]
                spans.append([{"kind": kind, "start": a, "end": b} for a, b, kind in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return texts.mapInArrow(score, "doc_id long, spans array<struct<kind string, start int, end int>>")


def span_digest(docs: DataFrame, **limits) -> DataFrame:
    """Counts of the pattern finds of every document, their digest, and all spans as text."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def digest(kinds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in map(zip, kinds, starts, ends):
            spans = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
            base, every = (",".join(f"{k}:{a}:{b}" for k, a, b in spans if k in part) for part in (KINDS[:3], KINDS))
            counts = [sum(k == kind for k, _, _ in spans) for kind in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), every))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = scan(docs, **limits)
    return found.select("doc_id", digest("spans.kind", "spans.start", "spans.end").alias("d")).select("doc_id", "d.*")

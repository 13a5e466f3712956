"""Packing tokenized documents into training sequences without padding.

Each task reads its documents in batches of some millions of tokens and packs each batch
by itself. Lengths are counted in steps of ``STEP`` tokens; this histogram gives the
patterns by which sequences are filled (``cutting_stock``). Documents of a step are ranked
by length and dealt to the patterns in that order, whole.

What remains are the documents that no pattern took, and the few tokens that each sequence
has left, since lengths are rounded up. These documents, the longest first, are cut to fill
every sequence to its last token, then make sequences of their own. The last tokens of a
task make sequences as long as a power of two, so nothing is padded at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from promolens.llm.cutting_stock import whole_patterns
from promolens.llm.tokens import text_encoder

STEP = 32
# Tokens that are packed together, and those that go back to Spark at once.
BATCH_TOKENS = 1 << 24
OUT_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _deal(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Sequence of each document, -1 for those in no pattern, and the number of sequences."""
    step = max(1, min(STEP, capacity))
    classes = -(-lengths // step)
    sizes, class_of, demand = np.unique(classes, return_inverse=True, return_counts=True)
    fits = sizes * step <= capacity
    sequence = np.full(len(lengths), -1)
    if not fits.any():
        return sequence, 0
    patterns, uses = whole_patterns(sizes[fits], demand[fits], capacity // step)
    first = np.cumsum(uses) - uses
    order = np.lexsort((-lengths, class_of))
    ranked = np.split(order, np.cumsum(demand)[:-1])
    for of_class, row in zip(ranked, patterns):
        places = [np.tile(np.arange(start, start + n), items) for start, n, items in zip(first, uses, row) if n and items]
        if places:
            places = np.concatenate(places)
            sequence[of_class[: len(places)]] = places
    return sequence, int(uses.sum())


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, falling."""
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def place(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Pieces of documents of these ``lengths`` (1 or more) in full sequences.

    A piece has its ``document``, its ``start`` there and its ``length``, and its ``sequence``
    (from 0) with the ``offset`` there. All sequences hold ``capacity`` tokens, except for
    some at the end that hold a power of two.
    """
    whole = lengths // capacity  # sequences that a long document fills alone
    rest = lengths - whole * capacity
    short = np.flatnonzero(rest)
    sequence, n_dealt = _deal(rest[short], capacity)
    dealt = sequence >= 0
    used = np.bincount(sequence[dealt], rest[short][dealt], minlength=n_dealt).astype(np.int64)

    # Sequences with the most room are dissolved until the documents left over can fill the others.
    by_room = np.argsort(used, kind="stable")
    spare = rest[short][~dealt].sum() + np.r_[0, np.cumsum(used[by_room])]
    room = np.r_[np.cumsum((capacity - used)[by_room][::-1])[::-1], 0]
    dissolved = int(np.argmax(spare >= room))
    kept = np.ones(n_dealt, dtype=bool)
    kept[by_room[:dissolved]] = False
    number = np.cumsum(kept) - 1
    dealt[dealt] = kept[sequence[dealt]]

    # The other documents as one tape, cut where a document or a sequence ends.
    tape = short[~dealt]
    tape = tape[np.argsort(-rest[tape], kind="stable")]
    gaps = capacity - used[kept]
    n_kept, left = len(gaps), int(rest[tape].sum() - gaps.sum())
    targets = np.r_[gaps, np.full(left // capacity, capacity), powers_of_two(left % capacity)].astype(np.int64)
    target_ends, tape_ends = np.cumsum(targets), np.cumsum(rest[tape])
    ends = np.union1d(target_ends, tape_ends)
    ends = ends[ends > 0]
    starts = np.r_[0, ends[:-1]][: len(ends)]
    source = np.searchsorted(tape_ends, starts, side="right")
    target = np.searchsorted(target_ends, starts, side="right")
    n_sequences = n_kept + len(targets) - len(gaps)

    long = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(long)) - np.repeat(np.cumsum(whole) - whole, whole)
    ahead = whole * capacity
    pieces = {
        "document": np.r_[short[dealt], tape[source], long],
        "start": np.r_[ahead[short[dealt]], ahead[tape[source]] + starts - (tape_ends - rest[tape])[source], nth * capacity],
        "length": np.r_[rest[short[dealt]], ends - starts, np.full(len(long), capacity)],
        "sequence": np.r_[number[sequence[dealt]], target, n_sequences + np.arange(len(long))],
    }
    order = np.argsort(pieces["sequence"], kind="stable")
    pieces = {c: x[order].astype(np.int64) for c, x in pieces.items()}
    before = np.cumsum(pieces["length"]) - pieces["length"]
    new = np.r_[True, np.diff(pieces["sequence"]) > 0][: len(before)]
    pieces["offset"] = before - before[new][np.cumsum(new) - 1]
    return pieces


def pack_tokens(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece of a document, with the sequence that it is packed in.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is a tokenizers file that the
    driver can read. A document is its token ids without special tokens, then ``end_id``; a null or
    empty text is that id alone. Every id lies in exactly one piece. Returns ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens`` (length of the document),
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (unsigned 32-bit, little-endian).

    Sequences hold ``capacity`` tokens (a power of two), a few hold a smaller power of two. They mix documents that lie
    near each other in ``docs``, so shuffle these before. Rows that repeat a document are packed
    each. Sequence ids depend on how Spark splits the input: write the result once.
    """
    if capacity.bit_count() != 1:
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) // 4 for t in tokens], dtype=np.int64)
        pieces = place(lengths, capacity)
        document, start, length = pieces["document"], pieces["start"], pieces["length"]
        sent = np.cumsum(length) // OUT_TOKENS
        for part in np.split(np.arange(len(document)), np.flatnonzero(np.diff(sent)) + 1):
            cut = [tokens[d][4 * a : 4 * (a + n)] for d, a, n in zip(document[part], start[part], length[part])]
            columns = {
                "doc_id": pa.array([ids[d] for d in document[part]], pa.int64()),
                "start": start[part],
                "length": length[part],
                "doc_tokens": lengths[document[part]],
                "sequence_id": first + pieces["sequence"][part],
                "offset": pieces["offset"][part],
                "ids": pa.array(cut, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value, end_id)
        first = TaskContext.get().partitionId() << 33
        ids: list[int | None] = []
        tokens: list[bytes] = []
        n_tokens = 0
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column("text").cast(pa.binary()))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.ids(texts)):
                ids.append(doc_id)
                tokens.append(found)
                n_tokens += len(found) // 4
                if n_tokens >= BATCH_TOKENS:
                    yield from packed(ids, tokens, first)
                    first, ids, tokens, n_tokens = first + n_tokens, [], [], 0
        if ids:
            yield from packed(ids, tokens, first)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)

"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from promolens.llm.text import SPACES

# Text that is hashed at once; a longer document is hashed by itself.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
# A random value for each byte; A-Z share those of a-z.
VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
VALUES[65:91] = VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, A-Z lower-cased, and the words per text."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.r_[True, IS_SPACE[data]]))
    start, end = edge[::2], edge[1::2]
    # A word's hash is a difference of running sums, brought to the same power of the base.
    sums = np.r_[np.uint64(0), np.cumsum(VALUES[data] * _powers(BASE, len(data)))]
    hashes = mix((sums[end] - sums[start]) * _powers(pow(BASE, -1, 2**64), len(data))[start])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(start, ends), prepend=0)


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words; fewer words are one run."""
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i : len(hashes) - size + 1 + i]
    found = np.sort(mix(total))
    return found[np.r_[True, found[1:] != found[:-1]]]


def shingle_sets(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """For batches of ``doc_id`` and ``text``: ids with their texts' shingle sets, a chunk at a time."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary()).to_pylist()
        low = size = 0
        for high, text in enumerate(texts, 1):
            texts[high - 1] = text or b""
            size += len(texts[high - 1])
            if size >= CHUNK_BYTES or high == len(texts):
                hashes, counts = word_hashes(texts[low:high])
                yield ids.slice(low, high - low), [shingles(h, words) for h in np.split(hashes, np.cumsum(counts)[:-1])]
                low, size = high, 0

"""Token ids of whole texts, fast for tokenizers that look at each word by itself."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARKS = b'.,;:!?*%$&#"'
SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
# Text that is split into words at once, and words whose ids are remembered.
SLICE_BYTES = 1 << 23
KNOWN_WORDS = 1 << 20


def slices(text: bytes) -> Iterator[bytes]:
    """``text`` in slices that end before a space."""
    low = 0
    while len(text) - low > SLICE_BYTES and (space := SPACE.search(text, low + SLICE_BYTES)):
        yield text[low : space.start()]
        low = space.start()
    yield text[low:]


class TextEncoder:
    """Encodes texts without special tokens and ends each with ``end_id``; ids are little-endian 32-bit.

    Many tokenizers drop spaces, never look beyond a word and part letters from marks.
    For them the ids of words are remembered; the others encode whole texts. ``definition``
    is the JSON text of a tokenizers file.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = self._packed([end_id])
        together, *apart = self._encode([b"One  two's,;\n3. \tfour", b"One", b"two's", b",;", b"3", b".", b"four"])
        self.by_word = together == b"".join(apart)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode(errors="replace") for t in texts], add_special_tokens=False)
        return [self._packed(e.ids) for e in found]

    def _learn(self, words: set[bytes]) -> set[bytes]:
        """Add ``words`` to the known ones, and return all that had to be added for it."""
        parts = {}
        for word in words:
            bare = word.rstrip(MARKS)
            parts[word] = (bare, word[len(bare) :]) if bare != word and bare[-1:].isalnum() else (word,)
        new = set(chain.from_iterable(parts.values())).difference(self.known)
        self.known.update(zip(new, self._encode(list(new))))
        self.known.update({word: b"".join(map(self.known.__getitem__, of)) for word, of in parts.items() if len(of) > 1})
        return words | new

    def _word_ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, word by word."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_pylist()
        added = self._learn(set(distinct).difference(self.known))
        packed = [self.known[w] for w in distinct]
        if len(self.known) > KNOWN_WORDS:  # frequent words came early; these are rare
            for word in added:
                del self.known[word]
        ids = pa.array(packed, pa.binary()).take(words.indices)
        _, ends, data = ids.buffers()
        edges = np.frombuffer(ends, dtype=np.int32)[split.offsets.to_numpy()].tolist()
        return [data[low:high].to_pybytes() for low, high in zip(edges, edges[1:])]

    def ids(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of every text, in order."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            if not self.by_word:
                yield self._encode([text])[0] + self.end
            elif len(text) > SLICE_BYTES:
                yield from self._ended(held)
                held, size = [], 0
                yield b"".join([*(self._word_ids([part])[0] for part in slices(text)), self.end])
            else:
                held.append(text)
                size += len(text)
                if size > SLICE_BYTES:
                    yield from self._ended(held)
                    held, size = [], 0
        yield from self._ended(held)

    def _ended(self, texts: list[bytes]) -> list[bytes]:
        return [ids + self.end for ids in self._word_ids(texts)] if texts else []


@lru_cache(maxsize=1)
def text_encoder(definition: str, end_id: int) -> TextEncoder:
    """One encoder for each Python worker, since reading a definition takes time."""
    return TextEncoder(definition, end_id)

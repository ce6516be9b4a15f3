"""Words of a block of texts as numpy arrays over the UTF-8 bytes Arrow already holds.

The operators that score every word of a corpus work on these arrays instead
of Python strings: a word is a byte range, and a polynomial prefix hash gives
the hash of any byte range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playbill.llm.workers import give_back, keep_for_stage

# Base of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord("."), ord("!"), ord("?")]] = True
_NEWLINE = 10

#: Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _power_table(base: int, length: int) -> np.ndarray:
    if length > BLOCK_BYTES + 1:  # the table of one very long text is not worth keeping
        return _powers(base, length)
    return keep_for_stage(f"powers of {base}", lambda: _powers(base, BLOCK_BYTES + 1))[:length]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Block:
    """The words of some texts.

    ``data`` holds the texts' bytes one after another, ``bounds[i]:bounds[i+1]``
    those of text ``i``. Word ``j`` is ``data[starts[j]:ends[j]]`` and belongs to
    text ``text_of[j]``; words are runs of bytes other than ASCII white space.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        raw = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        self.data = raw[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        space = _SPACE[self.data]
        first, last = ~space, ~space
        first[1:] &= space[:-1] | edge[1:-1]
        last[:-1] &= space[1:] | edge[1:-1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text_of = np.searchsorted(self.bounds, self.starts, "right") - 1
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z taken as a-z."""
        return _LOWER[self.data]

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, A-Z taken as a-z; equal ranges hash alike anywhere."""
        if self._prefix is None:
            values = (_LOWER[self.data].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(self.data))
            self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        span = self._prefix[ends] - self._prefix[starts]
        return mix(span * _power_table(_INVERSE, len(self.data) + 1)[starts])

    def sentences(self) -> np.ndarray:
        """Index of the first word of each sentence; a line break or a new text also starts one."""
        if not len(self):
            return np.zeros(0, np.int64)
        before = self.ends[:-1]
        new = np.ones(len(self), bool)
        new[1:] = (
            _SENTENCE_END[self.data[before - 1]]
            | (self.data[before] == _NEWLINE)
            | (self.text_of[1:] != self.text_of[:-1])
        )
        return np.flatnonzero(new)

    def count(self, member: np.ndarray) -> np.ndarray:
        """Bytes of each word for which the 256-entry table ``member`` is true."""
        total = np.concatenate([[0], np.cumsum(member[self.data], dtype=np.int32)])
        return total[self.ends] - total[self.starts]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-word value over each text."""
        return np.bincount(self.text_of, values, self.n_texts)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cuts an array of texts into consecutive slices of about ``max_bytes``; never cuts a text."""
    sizes = np.concatenate([[0], np.cumsum(_byte_lengths(texts))])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + max_bytes, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to
    give_back()


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)

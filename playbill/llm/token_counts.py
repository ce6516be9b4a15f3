"""Counts the tokens of texts under a byte-level byte-pair vocabulary, without making the tokens.

A text is split into pre-tokens (words with the space before them, numbers,
signs, white space). All new pre-tokens of a batch lie in one ragged numpy array
of byte symbols. Each step finds the pair of lowest rank in every pre-token and
merges all places of that pair in all of them at once; a pre-token without any
pair of the vocabulary is finished, and its symbols that are left are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.words import blocks

#: Pre-tokens that a task remembers, and the length up to which they are worth it (about 40 MB).
REMEMBERED, MEMORABLE = 200_000, 40
#: Characters of one text that are split at once.
PART = 1 << 20
_INNER_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")


def _byte_letters() -> list[str]:
    """The printable character by which vocabulary files write each of the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _strangers(tokenizer) -> str:
    """Letters and numbers of ``regex`` that the library, with its own Unicode tables, takes for signs."""
    found = ""
    for kind, one in (("L", "a"), ("N", "1")):
        members = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        tokens = tokenizer.pre_tokenizer.pre_tokenize_str(one + one.join(members) + one)
        # A member that the library does not know breaks the run of its neighbours.
        found += "".join(members[a // 2] for _, (a, b) in tokens if b - a == 1 and a % 2)
    return found


def _ranges(chars: str) -> str:
    """Characters as the ranges of a pattern's set."""
    codes = np.unique([ord(c) for c in chars])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _split_pattern(strangers: str = "") -> str:
    less = f"--[{_ranges(strangers)}]" if strangers else ""
    letter, number, space = rf"[\p{{L}}{less}]", rf"[\p{{N}}{less}]", r"\p{White_Space}"
    signs = rf"[^\p{{White_Space}}\p{{L}}\p{{N}}]" if not less else rf"[^\p{{White_Space}}{letter}{number}]"
    return rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{signs}+|{space}+(?!\P{{White_Space}})|{space}+"


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary as arrays: the pairs that merge, sorted, with their ranks and products."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    byte_symbols: np.ndarray
    size: int
    strangers: str
    specials: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Reads a ``.json`` file of the tokenizers library; raises ValueError if it isn't plain byte-level BPE."""
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        data = json.loads(text)
        model, split, added = data["model"], data["pre_tokenizer"] or {}, data["added_tokens"]
        plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split["use_regex"]
        turned_on = ("ignore_merges", "continuing_subword_prefix", "end_of_word_suffix", "dropout")
        if not plain or split["add_prefix_space"] or data["normalizer"] or any(model.get(k) for k in turned_on):
            raise ValueError(f"{path}: only byte-level BPE without normalisation is supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path}: special tokens that take in their surroundings are not supported")
        ids = model["vocab"]
        sides = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([ids[s[k]] for s in sides], np.int64) for k in (0, 1))
        products = np.array([ids[a + b] for a, b in sides], np.int64)
        size = max(ids.values()) + 1
        made = np.full(size, -1)
        made[products] = np.arange(len(products))
        if (np.maximum(made[left], made[right]) >= np.arange(len(products))).any():
            raise ValueError(f"{path}: a merge needs the product of a later one")
        order = np.argsort(left * size + right)
        return cls(
            pairs=(left * size + right)[order],
            ranks=order,
            products=products,
            byte_symbols=np.array([ids[c] for c in _byte_letters()], np.int64),
            size=size,
            strangers=_strangers(Tokenizer.from_str(text)),
            specials=tuple(sorted((t["content"] for t in added), key=len, reverse=True)),
        )

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token, given as its bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts, alive = sizes.copy(), np.flatnonzero(sizes > 1)
        symbols = self.byte_symbols[np.frombuffer(b"".join(words[i] for i in alive), np.uint8)]
        sizes, none = sizes[alive], len(self.products)
        while len(alive):
            starts = np.cumsum(sizes) - sizes
            pair = symbols[:-1] * self.size + symbols[1:]
            place = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.append(np.where(self.pairs[place] == pair, self.ranks[place], none), none)
            rank[starts + sizes - 1] = none  # the last symbol of a pre-token has no right neighbour
            lowest = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank < none) & (rank == np.repeat(lowest, sizes)))
            # Places that touch each other come from a repeated symbol: every second one merges.
            step = np.arange(len(at))
            first = np.append(True, np.diff(at) != 1)[: len(at)]
            at = at[(step - np.maximum.accumulate(np.where(first, step, 0))) % 2 == 0]
            symbols[at] = self.products[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            merged = np.add.reduceat(~keep, starts, dtype=np.int64)
            going = lowest < none
            counts[alive] = sizes - merged
            keep &= np.repeat(going, sizes)
            symbols, sizes, alive = symbols[keep], (sizes - merged)[going], alive[going]
        return counts


class Counter:
    """Token counts of texts; remembers those of short pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.strangers = frozenset(table.strangers)
        self.split_plain = regex.compile(_split_pattern()).findall
        self.split_strange = regex.compile(_split_pattern(table.strangers)).findall
        self.special = regex.compile("|".join(map(regex.escape, table.specials))) if table.specials else None
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> Iterator[list[str]]:
        """Pre-tokens of a text, a long one in several parts cut before a single space inside it."""
        plain = text.isascii() or self.strangers.isdisjoint(text)
        at, split = 0, self.split_plain if plain else self.split_strange
        while at < len(text):
            cut = _INNER_SPACE.search(text, at + PART) if len(text) - at > PART else None
            to = cut.start() if cut else len(text)
            yield split(text if to - at == len(text) else text[at:to])
            at = to

    def _sums(self, parts: list[list[str]]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*parts).difference(self.known))
        self.known.update(zip(fresh, self.table.count([w.encode() for w in fresh]).tolist()))
        sums = [sum(map(self.known.__getitem__, part)) for part in parts]
        for word in fresh:
            if len(word) > MEMORABLE:
                del self.known[word]
        return sums

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special token's string inside a text is one token."""
        totals, parts, owners, held = [0] * len(texts), [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if self.special else [text]
            totals[i] += len(pieces) - 1
            for piece in pieces:
                for part in self._parts(piece):
                    parts.append(part)
                    owners.append(i)
                    held += len(part)
                    if held > PART:
                        for owner, n in zip(owners, self._sums(parts)):
                            totals[owner] += n
                        parts, owners, held = [], [], 0
        for owner, n in zip(owners, self._sums(parts)):
            totals[owner] += n
        return totals


def token_count(docs: DataFrame, text_col: str, tokenizer_path: str) -> Column:
    """Long column: tokens of each whole text, as the tokenizers library counts them.

    No begin, end or other token is added. Null and empty texts have none. The
    vocabulary file is read once here and sent to the workers; what a task
    remembers ends with the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergeTable.load(tokenizer_path))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(shared.value)
        for texts in batches:
            counts = [n for part in blocks(texts) for n in counter.count([t or "" for t in part.to_pylist()])]
            yield pa.array(counts, pa.int64())

    return F.arrow_udf(count, "long")(F.col(text_col))

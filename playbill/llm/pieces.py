"""Encodes text into the pieces of a merge-type SentencePiece vocabulary, and decodes it back.

A text starts as single characters. An agenda holds every adjacent pair that
forms a piece, ordered by the piece's score and then by position; the best pair
is merged and its new neighbours join the agenda, until no pair forms a piece.
No piece has a word start after its first letter, so words are independent:
each distinct word of a task is merged once and compared with the sentencepiece
library, one Arrow batch at a time.
"""

from __future__ import annotations

import hashlib
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.words import blocks
from playbill.llm.workers import keep_for_stage

_GAP = "▁"
_WORD = re.compile(f"{_GAP}*[^{_GAP}]+|{_GAP}+")
#: Distinct words that a worker remembers before it starts anew, and their greatest length (about 100 MB).
REMEMBERED, MEMORABLE = 450_000, 40


class PieceEncoder:
    """The merge procedure for one vocabulary file, given as its bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        normal = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        # Rank of each piece in the agenda: best score first, in whole numbers for fast comparison.
        scores = sorted({lib.get_score(i) for i in normal}, reverse=True)
        rank = {s: k for k, s in enumerate(scores)}
        self.ranks = {piece: rank[lib.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.splits = not any(_GAP in piece.lstrip(_GAP) for piece in self.ids)
        self.known: dict[str, bytes] = {}
        self.corrected = 0

    def _unknown(self, symbol: str) -> list[int]:
        if self.library.is_byte(self.bytes[0]):
            return [self.bytes[b] for b in symbol.encode()]
        return [self.library.unk_id()]

    def merge(self, word: str) -> list[int]:
        """Piece ids of one word by the agenda of adjacent pairs."""
        symbols = self._merge_short(word) if len(word) <= 40 else self._merge_long(word)
        out: list[int] = []
        for symbol in symbols:
            piece = self.ids.get(symbol)
            out += [piece] if piece is not None else self._unknown(symbol)
        return out

    def _merge_short(self, word: str) -> list[str]:
        # The agenda is a plain list in word order: its first least rank is the next merge.
        symbols, rank, none = list(word), self.ranks.get, len(self.ranks)
        agenda = [rank(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], none)
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], none)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        # The agenda is a heap, so the work stays near linear in the word's length.
        symbols: list[str | None] = list(word)
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = ((i, symbols[i] + symbols[i + 1]) for i in range(n - 1))
        agenda = [(ranks[pair], i, pair) for i, pair in pairs if pair in ranks]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            if symbols[i] is None or (j := after[i]) >= n or symbols[i] + symbols[j] != pair:
                continue  # one side has merged with another neighbour since
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in ranks:
                    heappush(agenda, (ranks[right], i, right))
            if (h := before[i]) >= 0 and (left := symbols[h] + pair) in ranks:
                heappush(agenda, (ranks[left], h, left))
        return [symbol for symbol in symbols if symbol is not None]

    def _learn(self, words: list[str]) -> None:
        """Merges new words, given without their word start, and compares them with the library's encoding."""
        # The library puts a word start before each text, which stands for the word's own.
        checked = self.library.encode([w.replace(_GAP, " ") for w in words], num_threads=1)
        for word, right in zip(words, checked):
            ids = self.merge(_GAP + word)
            if word and ids != right:
                self.corrected += 1
                ids = right
            self.known[word] = np.array(ids, "<u4").tobytes()

    def _words(self, text: str) -> list[str] | None:
        """Words of a normalised text without the word start before each; None if it can't be split."""
        if not self.splits or not text.startswith(_GAP):
            return None if text else []
        if _GAP * 2 in text:
            return [w[1:] for w in _WORD.findall(text)]
        return text[1:].split(_GAP)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with begin and end ids.

        A text of a vocabulary whose pieces cross words is merged as one word.
        """
        begin = np.array([self.library.bos_id()], "<u4").tobytes()
        end = np.array([self.library.eos_id()], "<u4").tobytes()
        normal = [self.library.normalize(t) for t in texts]
        split = [self._words(t) for t in normal]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = set().union(*(w for w in split if w)).difference(self.known)
        self._learn(list(fresh))
        known = self.known.__getitem__
        coded = [
            b"".join([begin, *(map(known, w) if w is not None else [np.array(self.merge(t), "<u4").tobytes()]), end])
            for w, t in zip(split, normal)
        ]
        for word in fresh:
            if len(word) > MEMORABLE:
                del self.known[word]
        return coded


def encode_decode(docs: DataFrame, text_col: str, model_path: str, keep_ids: bool = False) -> Column:
    """Struct column (n_tokens, ids_sha256, decoded_sha256[, ids]) of each whole text.

    Ids include the begin and end ids; ``ids_sha256`` is taken over them as
    little-endian 32-bit integers, and ``decoded_sha256`` over the text they
    decode to, in UTF-8. A null text is taken as empty. The vocabulary file is
    read once here and sent to the workers.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if keep_ids else "")

    def code(texts: pa.Array) -> pa.Array:
        model = shared.value
        # Words that one task has met serve the next ones, until the stage ends.
        encoder = keep_for_stage(f"pieces {hashlib.sha256(model).hexdigest()}", lambda: PieceEncoder(model))
        counts, id_sums, text_sums, ids = [], [], [], []
        for part in blocks(texts):
            for coded in encoder.encode_all([t or "" for t in part.to_pylist()]):
                numbers = np.frombuffer(coded, "<u4").astype(np.int32)
                counts.append(len(numbers))
                id_sums.append(hashlib.sha256(coded).hexdigest())
                text_sums.append(hashlib.sha256(encoder.library.decode(numbers.tolist()).encode()).hexdigest())
                if keep_ids:
                    ids.append(numbers)
        columns = [pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())]
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        if keep_ids:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
            names.append("ids")
        return pa.StructArray.from_arrays(columns, names)

    return F.arrow_udf(code, fields).asNondeterministic()(F.col(text_col))

"""Finds credentials in text: three fixed patterns, and a sequence model for what they miss.

The patterns are certain finds. A linear-chain conditional random field tags
every word as the beginning of a secret, inside one, or outside, from the
word's shape, its neighbours and the kind of text it stands in; Viterbi decoding
gives the best tagging of each sentence. It learns from the patterns' own finds
in a bounded sample, so it recognises secrets by their look and surroundings.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm import crf
from playbill.llm.samples import labelled_sample
from playbill.llm.words import Block, blocks, mix

BUCKETS = 1 << 16
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Fixed patterns in the order that breaks ties, with the least length of the secret part.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = ("passw", "secret", "token", "api")


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_DIGITS = _bytes_in("0123456789")
_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX_LETTERS = _bytes_in("0123456789abcdef")
_SIGNS = _bytes_in("=:\"'_/+-")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns in code points, by start, then kind as listed."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(block: Block) -> np.ndarray:
    """A small number for the look of each word: length, digits, capitals, signs and hex letters."""
    length = block.ends - block.starts
    digits, upper = block.count(_DIGITS), block.count(_UPPER)
    size = np.searchsorted([4, 8, 12, 16, 24, 32, 48], length, "right")
    look = size * 4 + np.searchsorted([1, 3, 8], digits, "right")
    look = look * 3 + np.searchsorted([1, 4], upper, "right")
    look = look * 3 + np.minimum(block.count(_SIGNS), 2)
    return look * 2 + (2 * block.count(_HEX_LETTERS) > length)


def tag_features(block: Block) -> np.ndarray:
    """Feature buckets of every word, slots x words: shape, own start, neighbours and kind of text."""
    shape = _shape(block).astype(np.uint64)
    word = block.hash(block.starts, block.ends)
    stem = block.hash(block.starts, np.minimum(block.starts + 5, block.ends))
    # Kind of text: share of words with digits, in four steps.
    coded = block.per_text(block.count(_DIGITS) > 0) / np.maximum(block.per_text(np.ones(len(block))), 1)
    text_kind = np.searchsorted([0.02, 0.1, 0.3], coded)[block.text_of].astype(np.uint64)

    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros_like(values)
        if by > 0:
            out[by:] = values[:-by]
        else:
            out[:by] = values[-by:]
        return out

    slots = [
        shape,
        stem,
        shifted(word, 1),
        shifted(word, 2),
        shifted(shape, 1),
        shifted(shape, -1),
        shape * np.uint64(4) + text_kind,
    ]
    return np.stack(
        [(mix(h * np.uint64(31) + np.uint64(k + 1)) % np.uint64(BUCKETS)).astype(np.int32) for k, h in enumerate(slots)]
    )


def _pattern_tags(texts: pa.Array, block: Block) -> np.ndarray:
    """Begin/inside/outside of every word by the fixed patterns."""
    tags = np.full(len(block), OUTSIDE)
    for i, text in enumerate(texts.to_pylist()):
        for start, end, _ in pattern_spans(text or ""):
            a = block.bounds[i] + len(text[:start].encode())
            b = a + len(text[start:end].encode())
            first = np.searchsorted(block.ends, a, "right")
            last = np.searchsorted(block.starts, b, "left")
            tags[first:last] = np.where(tags[first:last] == OUTSIDE, INSIDE, tags[first:last])
            tags[first] = BEGIN
    return tags


def learn_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 1500, max_chars: int = 20_000
) -> crf.ChainModel:
    """Fits the tagger on about ``sample`` texts with a likely pattern find and as many without.

    Texts are learned whole; those over ``max_chars`` characters only where shorter ones are too few.
    Without any find in the sample the model tags nothing.
    """
    likely = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key).{0,6}[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("likely", likely)
    texts = labelled_sample(rows, "id", "text", "likely", sample, max_chars)["text"]
    texts = pa.chunked_array(texts.chunks, pa.string()).combine_chunks()
    block = Block(texts)
    gold = _pattern_tags(texts, block)
    labels = ("outside", "begin", "inside")
    if not (gold == BEGIN).any():
        return crf.ChainModel(labels, np.zeros((BUCKETS, 3), np.float32), np.zeros((3, 3), np.float32))
    return crf.fit(tag_features(block), gold, block.sentences(), labels, BUCKETS, passes=8, least_seen=5)


def _tagged_spans(block: Block, model: crf.ChainModel) -> list[tuple[int, int, int]]:
    """(text, first byte, end byte) of every run of begin and inside words."""
    if not len(block):
        return []
    scores, starts = model.scores(tag_features(block)), block.sentences()
    # A sentence in which no word can gain from leaving "outside", whatever its
    # neighbours, has the all-outside tagging as its best path.
    swing = 2 * (model.transition.max() - model.transition.min())
    gain = scores[:, 1:].max(axis=1) - scores[:, 0] + swing
    live = np.flatnonzero(np.maximum.reduceat(gain, starts) > 0)
    if not len(live):
        return []
    stops = np.append(starts, len(block))[live + 1]
    sizes = stops - starts[live]
    own = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    rows = np.repeat(starts[live] - own, sizes) + np.arange(sizes.sum())
    tags = model.best_path(scores[rows], own)
    fresh = np.zeros(len(tags), bool)
    fresh[own] = True
    begins = (tags != OUTSIDE) & ((tags == BEGIN) | fresh | np.append(True, tags[:-1] == OUTSIDE))
    after = np.append((tags[1:] != INSIDE) | fresh[1:], True)
    first, last = rows[np.flatnonzero(begins)], rows[np.flatnonzero((tags != OUTSIDE) & after)]
    return list(zip(block.text_of[first].tolist(), block.starts[first].tolist(), block.ends[last].tolist()))


def _scan(texts: pa.Array, model: crf.ChainModel) -> list[list[dict]]:
    block, plain = Block(texts), texts.to_pylist()
    out = [pattern_spans(t) if t else [] for t in plain]
    tagged: dict[int, list] = {}
    for i, a, b in _tagged_spans(block, model):
        tagged.setdefault(i, []).append((a - block.bounds[i], b - block.bounds[i]))
    for i, ranges in tagged.items():
        raw = np.frombuffer(plain[i].encode(), np.uint8)
        point = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        sure = out[i]
        more = [(int(point[a]), int(point[b]), "tagged") for a, b in ranges]
        more = [m for m in more if all(m[1] <= s[0] or s[1] <= m[0] for s in sure)]
        out[i] = sorted([*sure, *more], key=lambda s: (s[0], (*KINDS, "tagged").index(s[2])))
    return out


def secret_spans(docs: DataFrame, text_col: str, model: crf.ChainModel) -> Column:
    """Array column of (kind, start, end) in code points, end exclusive, by start.

    ``kind`` is ``assign``, ``access`` or ``hex`` for the fixed patterns, and
    ``tagged`` for what only the sequence model finds; a tagged span never
    overlaps a fixed one. Null and empty texts have no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(texts: pa.Array) -> pa.Array:
        found = [spans for part in blocks(texts) for spans in _scan(part, shared.value)]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in found], pa.list_(kinds))

    return F.arrow_udf(scan, "array<struct<kind:string,start:int,end:int>>").asNondeterministic()(F.col(text_col))


def redact(text_col: str, spans_col: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans are replaced once."""
    step = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(
            F.struct(
                F.concat(
                    acc["done"],
                    F.substring(F.col(text_col), acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))),
                    F.when(s["start"] >= acc["at"], F.lit(mark)).otherwise(F.lit("")),
                ).alias("done"),
                s["end"].alias("at"),
            )
        ),
    )
    rest = F.substring(F.col(text_col), step["at"] + 1, F.length(F.col(text_col)))
    return F.when(F.size(spans_col) > 0, F.concat(step["done"], rest)).otherwise(F.col(text_col))

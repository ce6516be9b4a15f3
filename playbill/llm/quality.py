"""Text quality classifier with learned subword embeddings.

A document is the mean of the vectors of its features: hashed words, hashed
character n-grams across the whole text, and hashed pairs of neighbouring
words, where a repeated word counts as one shared pair. A softmax over that
mean gives the chance of good quality. Vectors and output weights are trained
together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.llm.samples import held_out, labelled_sample
from playbill.llm.words import Block, blocks, mix

BUCKETS = 1 << 17
_SAME_PAIR = np.uint64(7)


@dataclass(frozen=True)
class QualityModel:
    """``vectors``: feature buckets x dimensions; ``output``: dimensions x classes; ``bias``: classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def leanings(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the log-odds of good quality, and the log-odds of no feature.

        The output layer is linear in the mean vector, so the mean of these
        values gives the same softmax as the mean of the vectors.
        """
        toward = self.output[:, 1] - self.output[:, 0]
        return (self.vectors @ toward).astype(np.float32), float(self.bias[1] - self.bias[0])


def _feature_parts(block: Block):
    """(feature buckets, text of each feature) for words, word pairs and character n-grams."""
    h = block.hash(block.starts, block.ends)
    yield (h % np.uint64(BUCKETS)).astype(np.int32), block.text_of
    if len(h) > 1:
        within = block.text_of[1:] == block.text_of[:-1]
        pair = np.where(h[1:] == h[:-1], _SAME_PAIR, mix(h[1:] + h[:-1] * np.uint64(3)))
        yield (pair[within] % np.uint64(BUCKETS)).astype(np.int32), block.text_of[1:][within]
    data = block.data.astype(np.uint32)
    sizes = np.diff(block.bounds)
    for n in (3, 4):
        if len(data) < n:
            continue
        gram = data[: len(data) - n + 1].copy()
        for k in range(1, n):
            gram |= data[k : len(data) - n + 1 + k] << np.uint32(8 * k)
        gram = ((gram * np.uint32(2654435761)) ^ np.uint32(n * 97)) >> np.uint32(32 - 17)
        ends = np.repeat(block.bounds[1:], sizes)[: len(gram)]
        inside = np.arange(len(gram)) + n <= ends
        yield gram[inside].astype(np.int32), np.repeat(np.arange(len(sizes)), sizes)[: len(gram)][inside]


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) with the share that the feature has in its text."""
    texts_of, features, shares, base = [], [], [], 0
    for part in blocks(texts):
        parts = list(_feature_parts(Block(part)))
        joint = np.concatenate([t.astype(np.int64) * BUCKETS + f for f, t in parts])
        pairs, counts = np.unique(joint, return_counts=True)
        own = pairs // BUCKETS
        shares.append(counts / np.bincount(own, counts, len(part))[own])
        texts_of.append(own + base)
        features.append(pairs % BUCKETS)
        base += len(part)
    return np.concatenate(texts_of), np.concatenate(features), np.concatenate(shares).astype(np.float32)


def fit(
    texts: pa.Array, good: np.ndarray, dimensions: int = 8, passes: int = 12, batch: int = 64, rate: float = 0.3
) -> QualityModel:
    """Trains vectors and output together on the texts and their 0/1 labels.

    With no text, or only one class, the model keeps its start values and the
    bias follows the classes it saw.
    """
    draw = np.random.default_rng(7)
    vectors = draw.uniform(-0.5, 0.5, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    output = np.zeros((dimensions, 2), np.float32)
    share = (good.sum() + 1) / (len(good) + 2)
    bias = np.array([np.log(1 - share), np.log(share)], np.float32)
    if not 0 < good.sum() < len(good):
        return QualityModel(vectors, output, bias)
    text_of, feature, weight = _bags(texts)
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    seen_v, seen_o = np.full((BUCKETS, 1), 1e-8, np.float32), np.full((dimensions, 2), 1e-8, np.float32)
    for _ in range(passes):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            rows = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in chosen])
            if not len(rows):
                continue
            slot = np.repeat(np.arange(len(chosen)), cuts[chosen + 1] - cuts[chosen])
            used, place = np.unique(feature[rows], return_inverse=True)
            w = weight[rows]
            mean = np.stack(
                [np.bincount(slot, vectors[used, d][place] * w, len(chosen)) for d in range(dimensions)], axis=1
            )
            raw = mean @ output + bias
            chance = np.exp(raw - raw.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            miss = (np.eye(2)[good[chosen]] - chance) / len(chosen)
            back = miss @ output.T
            step_o = (mean.T @ miss).astype(np.float32)
            step_v = np.stack(
                [np.bincount(place, back[slot, d] * w, len(used)) for d in range(dimensions)], axis=1
            ).astype(np.float32)
            seen_o += step_o**2
            output += rate * step_o / np.sqrt(seen_o)
            seen_v[used] += (step_v**2).mean(axis=1, keepdims=True)
            vectors[used] += rate * step_v / np.sqrt(seen_v[used])
            bias += rate * miss.sum(axis=0).astype(np.float32)
    return QualityModel(vectors, output, bias)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 1500,
    max_chars: int = 20_000,
) -> QualityModel:
    """Fits the classifier on about ``per_class`` labelled documents of each class.

    Texts are learned whole; those beyond ``max_chars`` characters only where a class has
    too few shorter ones, up to ``per_class`` x ``max_chars`` characters. Labels other
    than 0 and 1, rows without text and the held-out fold are not learned from.
    The bias is set to the share of good texts among all labels outside the fold.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    known = known.where(F.col("good").isin(0, 1) & ~held_out("id"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = labelled_sample(rows, "id", "text", "good", per_class, max_chars, labels=known)
    good = np.array(sample["label"].to_pylist(), np.int64)
    model = fit(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()), good)
    everywhere = known.agg(F.avg("good")).first()[0]
    if len(good) and 0 < everywhere < 1:
        shift = np.log(everywhere / (1 - everywhere)) - np.log((good.mean() + 1e-9) / (1 - good.mean() + 1e-9))
        model.bias[1] += np.float32(np.clip(shift, -10, 10)) if 0 < good.mean() < 1 else 0
    return model


def quality_score(docs: DataFrame, text_col: str, model: QualityModel) -> Column:
    """Chance between 0 and 1 that a text is of good quality, from the whole text.

    A null or empty text has no feature and gets the share of good texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.leanings())

    def score(texts: pa.Array) -> pa.Array:
        lean, base = shared.value
        out = [np.zeros(0)]
        for part in blocks(texts):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for feature, text_of in _feature_parts(Block(part)):
                total += np.bincount(text_of, lean[feature], len(part))
                count += np.bincount(text_of, minlength=len(part))
            out.append(1 / (1 + np.exp(-np.clip(base + total / np.maximum(count, 1), -500, 500))))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_col))

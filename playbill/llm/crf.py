"""Linear-chain conditional random field over hashed word features, in numpy.

A model scores a label sequence by the weights of each word's features under
its label plus a weight for each pair of neighbouring labels. All sentences of
a block advance together, one word per step, so the work per step is one small
matrix product over every sentence that is still running.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


class _Steps:
    """Words of a block by their place in the sentence, longest sentences first."""

    def __init__(self, starts: np.ndarray, n_words: int):
        lengths = np.diff(np.append(starts, n_words))
        order = np.argsort(-lengths, kind="stable")
        self.first = starts[order]
        self.lengths = lengths[order]
        self.longest = int(self.lengths[0]) if len(starts) else 0
        self.running = np.searchsorted(-self.lengths, -np.arange(self.longest), "left")

    def at(self, step: int) -> np.ndarray:
        return self.first[: self.running[step]] + step

    def last(self) -> np.ndarray:
        return self.first + self.lengths - 1


@dataclass(frozen=True)
class Ragged:
    """Features of which words have different numbers: a bucket and the word it belongs to, in word order."""

    features: np.ndarray
    words: np.ndarray

    def between(self, a: int, b: int) -> Ragged:
        """Those of the words from ``a`` up to ``b``, numbered from 0."""
        lo, hi = np.searchsorted(self.words, [a, b])
        return Ragged(self.features[lo:hi], self.words[lo:hi] - a)


@dataclass(frozen=True)
class ChainModel:
    """``emission``: feature buckets x labels; ``transition``: label x next label."""

    labels: tuple
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray, more: Ragged | None = None) -> np.ndarray:
        """Words x labels: the summed weights of each word's features (slots x words, and ``more``)."""
        total = np.zeros((features.shape[1], len(self.labels)), np.float32)
        for slot in features:
            total += self.emission[slot]
        if more is not None and len(more.features):
            first = np.flatnonzero(np.append(True, more.words[1:] != more.words[:-1]))
            for k in range(len(self.labels)):
                total[more.words[first], k] += np.add.reduceat(self.emission[more.features, k], first)
        return total

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of every label at every word, by the forward-backward algorithm."""
        return self._sweep(scores, starts)[0]

    def _sweep(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = _Steps(starts, len(scores))
        here = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
        move = np.exp(self.transition.astype(np.float64))
        ahead, behind = here.copy(), np.ones_like(here)
        for t in range(steps.longest):
            rows = steps.at(t)
            now = ahead[rows] if t == 0 else (ahead[rows - 1] @ move) * here[rows]
            ahead[rows] = now / now.sum(axis=1, keepdims=True)
        for t in range(steps.longest - 1, 0, -1):
            rows = steps.at(t)
            back = (here[rows] * behind[rows]) @ move.T
            behind[rows - 1] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        both /= both.sum(axis=1, keepdims=True)
        inner = np.ones(len(scores), bool)
        inner[starts] = False
        after = np.flatnonzero(inner)
        pairs = ahead[after - 1][:, :, None] * move * (here[after] * behind[after])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both, pairs.sum(axis=0)

    def best_path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Label index of every word on the best label sequence of its sentence (Viterbi)."""
        steps = _Steps(starts, len(scores))
        best = scores.astype(np.float64)
        came = np.zeros(scores.shape, np.int8)
        for t in range(1, steps.longest):
            rows = steps.at(t)
            routes = best[rows - 1][:, :, None] + self.transition
            came[rows] = routes.argmax(axis=1)
            best[rows] += routes.max(axis=1)
        path = np.zeros(len(scores), np.int64)
        if steps.longest:
            ends = steps.last()
            path[ends] = best[ends].argmax(axis=1)
        for t in range(steps.longest - 1, 0, -1):
            rows = steps.at(t)
            path[rows - 1] = came[rows, path[rows]]
        return path


def fit(
    features: np.ndarray,
    gold: np.ndarray,
    starts: np.ndarray,
    labels: Sequence,
    buckets: int,
    passes: int = 5,
    parts: int = 8,
    rate: float = 0.5,
    least_seen: int = 1,
    more: Ragged | None = None,
) -> ChainModel:
    """Maximises the likelihood of ``gold`` label indexes by adaptive gradient steps.

    ``features`` is slots x words, and ``more`` may add others. Each pass makes one step for each of
    ``parts`` sets of whole sentences. Features seen fewer than ``least_seen``
    times keep no weight, so that single words are not learned by heart.
    Without words the weights stay zero.
    """
    n = len(labels)
    emission, transition = np.zeros((buckets, n), np.float32), np.zeros((n, n), np.float32)
    seen_e, seen_t = np.full((buckets, n), 1e-6, np.float32), np.full((n, n), 1e-6, np.float32)
    model = ChainModel(tuple(labels), emission, transition)
    more = more or Ragged(np.zeros(0, np.int32), np.zeros(0, np.int64))
    common = np.bincount(features.ravel(), minlength=buckets) + np.bincount(more.features, minlength=buckets)
    common = (common >= least_seen)[:, None]
    cuts = np.unique(np.append(starts[:: max(1, -(-len(starts) // parts))], len(gold)))
    for _ in range(passes):
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = starts[(starts >= a) & (starts < b)] - a
            slots, rest, truth = features[:, a:b], more.between(a, b), gold[a:b]
            chance, pairs = model._sweep(model.scores(slots, rest), own)
            miss = np.eye(n)[truth] - chance
            flat = np.concatenate([slots.ravel(), rest.features])
            word = np.concatenate([np.tile(np.arange(len(truth)), len(slots)), rest.words])
            step = np.stack([np.bincount(flat, miss[word, k], buckets) for k in range(n)], axis=1)
            step = step.astype(np.float32) * common / len(truth)
            seen_e += step * step
            emission += rate * step / np.sqrt(seen_e)
            inner = np.ones(len(truth), bool)
            inner[own] = False
            after = np.flatnonzero(inner)
            met = np.bincount(truth[after - 1] * n + truth[after], minlength=n * n).reshape(n, n)
            turn = ((met - pairs) / len(truth)).astype(np.float32)
            seen_t += turn * turn
            transition += rate * turn / np.sqrt(seen_t)
    return model

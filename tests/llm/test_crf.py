from itertools import product

import numpy as np

from playbill.llm.crf import ChainModel, fit


def chain():
    draw = np.random.default_rng(3)
    return ChainModel((0, 1, 2), draw.normal(size=(6, 3)).astype(np.float32), draw.normal(size=(3, 3)).astype(np.float32))


def test_agrees_with_every_path():
    model = chain()
    scores, starts = model.scores(np.array([[0, 1, 2, 3, 4, 5, 0, 2]])), np.array([0, 4, 5])
    chances, best = model.marginals(scores, starts), model.best_path(scores, starts)
    for a, b in ((0, 4), (4, 5), (5, 8)):
        total, share, top = 0.0, np.zeros((b - a, 3)), (-np.inf, None)
        for path in product(range(3), repeat=b - a):
            score = sum(scores[a + i, k] for i, k in enumerate(path))
            score += sum(model.transition[x, y] for x, y in zip(path, path[1:]))
            total += np.exp(score)
            for i, k in enumerate(path):
                share[i, k] += np.exp(score)
            top = max(top, (score, path))
        assert np.allclose(chances[a:b], share / total, atol=1e-5)
        assert tuple(best[a:b]) == top[1]


def test_learns_transitions():
    # Feature 0 says nothing; only the neighbour tells the labels apart.
    gold = np.tile([0, 1], 200)
    model = fit(np.where(np.arange(400) % 20 == 0, 1, 0)[None, :], gold, np.arange(0, 400, 20), (0, 1), 4, passes=30)
    path = model.best_path(model.scores(np.array([[1, 0, 0, 0]])), np.array([0]))
    assert path.tolist() == [0, 1, 0, 1]

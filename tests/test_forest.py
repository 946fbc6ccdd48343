"""The regression forest against a plain search of every split, and its cost."""

import time

import numpy as np
import pytest

from cairn.operators import forest


def plain_tree(x, y, depth, min_leaf):
    """The tree's value for each row, by trying every threshold of every feature."""
    best = (1e-15, None)
    for f in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= limit
            if min(left.sum(), (~left).sum()) >= min_leaf:
                gain = len(y) * y.var() - left.sum() * y[left].var() - (~left).sum() * y[~left].var()
                best = max(best, (gain, left), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for side in (best[1], ~best[1]):
        out[side] = plain_tree(x[side], y[side], depth - 1, min_leaf)
    return out


@pytest.mark.parametrize("rows, depth, min_leaf", [(150, 4, 5), (90, 6, 1), (9, 3, 5)])
def test_every_tree_takes_the_best_split_of_each_node(rows, depth, min_leaf):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=rows), rng.integers(0, 4, rows), np.ones(rows)])
    y = x[:, 0] + rng.normal(size=rows)
    grown, weights = forest.fit_forest(x, y, 12, depth, min_leaf, seed=3)
    values = forest._predict(grown, x)
    draws = np.random.default_rng(3)
    for tree in range(12):
        drawn = draws.integers(0, rows, rows)
        left_out = (y[drawn] - plain_tree(x[drawn], y[drawn], depth, min_leaf)) ** 2
        assert np.sum((y[drawn] - values[tree, drawn]) ** 2) == pytest.approx(left_out.sum())
    assert weights[2] == 0


def test_equally_good_splits_of_several_nodes_are_decided_together():
    x = np.array([[1, 5, 1], [2, 5, 2], [3, 6, 3], [4, 6, 4], [5, 7, 9]], dtype=float)
    y = np.array([0.0, 0.0, 1.0, 1.0, 5.0])
    ranks = np.stack([np.unique(column, return_inverse=True)[1] for column in x.T])
    held = np.array([[3, 0, 1, 2], [4, 2, -1, -1], [0, 1, -1, -1]])             # the last node has nothing to gain
    node, feature, threshold, gain = forest._decide(
        x, y, ranks, held, np.array([0, 0, 0, 1, 1, 2]), np.array([0, 1, 2, 0, 2, 0]), 1)
    assert (node.tolist(), feature.tolist(), threshold.tolist(), gain.tolist()) == ([0, 1], [0, 0], [2.5, 4.0], [1.0, 8.0])


def test_a_forest_of_two_years_of_bars_takes_a_fraction_of_a_second():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(460, 11))
    y = 0.01 * x[:, 0] + rng.normal(size=460) * 0.02
    seconds = []
    for _ in range(3):
        begun = time.process_time()
        forest.fit_forest(x, y, 200, 6, 5, seed=42)
        seconds.append(time.process_time() - begun)
    assert min(seconds) < 0.6


def test_trees_that_grow_together_stay_within_half_a_megabyte(monkeypatch):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(460, 11)), rng.normal(size=460)
    grow, trees = forest._grow, []
    monkeypatch.setattr(forest, "_grow", lambda *a: trees.append(len(a[5])) or grow(*a))
    together, _ = forest.fit_forest(x, y, 30, 6, 5, seed=42)
    assert max(trees) * x.nbytes <= 1 << 19 and sum(trees) == 30
    monkeypatch.setattr(forest, "GROUP_VALUES", 1)
    alone, _ = forest.fit_forest(x, y, 30, 6, 5, seed=42)
    assert all(np.array_equal(a, b) for a, b in zip(together, alone))

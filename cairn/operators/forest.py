"""Per-key random-forest forecasts, fitted inside Spark tasks.

MLlib fits one model per call, so thousands of keys would mean thousands of
driver-scheduled jobs. Instead ``forest_forecast`` groups rows by key with
``applyInPandas``; each task fits that key's forest on its own bounded history
with the small NumPy regression-tree learner below.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to executors by value, so tasks need only
# NumPy and pandas, not this package installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_VALUES = 1 << 16       # feature values of the trees that grow together


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    first = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def _decide(X: np.ndarray, y: np.ndarray, ranks: np.ndarray, held: np.ndarray, node: np.ndarray, feature: np.ndarray, min_leaf: int):
    """The best split of each node among several that are equally good but for rounding.

    Row ``i`` of ``held`` has the rows of node ``i`` in drawn order, followed by -1. ``feature[k]`` is a candidate to split node
    ``node[k]`` by. Every node has feature 0 among its candidates, in whose order its squared error is summed. Returns the nodes and the
    feature, threshold and gain of each.
    """
    drawn = held[node]
    each, place = np.arange(len(drawn))[:, None], np.arange(drawn.shape[1])
    inside = drawn >= 0
    m = inside.sum(axis=1)[:, None]
    order = np.where(inside, ranks[feature[:, None], drawn], len(y)).argsort(axis=1, kind="stable")
    rows = drawn[each, order]
    ys = np.where(place < m, y[rows], 0.0)
    csum, csq = ys.cumsum(axis=1), (ys * ys).cumsum(axis=1)
    total, total_sq = csum[:, -1:], csq[:, -1:]
    left = place + 1.0
    right = np.maximum(m - left, 1)
    error = (total_sq - total ** 2 / m)[:, 0]
    gain = error[feature == 0][node][:, None] - ((csq - csum ** 2 / left) + ((total_sq - csq) - (total - csum) ** 2 / right))
    xs = X[rows, feature[:, None]]
    gain[:, :-1][~(xs[:, 1:] > xs[:, :-1])] = -np.inf
    gain[(left < min_leaf) | (m - left < min_leaf)] = -np.inf
    at = gain.argmax(axis=1)
    top = gain[each[:, 0], at]
    ranked = np.lexsort((feature, at, -top, node))
    best = ranked[_first_of_each(node[ranked])]
    best = best[top[best] > 1e-15]
    return node[best], feature[best], (xs[best, at[best]] + xs[best, at[best] + 1]) / 2, top[best]


def _grow(X: np.ndarray, y: np.ndarray, order: np.ndarray, code: np.ndarray, ranks: np.ndarray, draws: np.ndarray, max_depth: int,
          min_leaf: int):
    """Grow several trees together, one level at a time.

    ``draws`` holds the rows that each tree drew, ``order`` sorts the rows by each feature and ``code`` numbers the
    distinct values in that order. Every (tree, feature) keeps its drawn rows as sorted integers of node, value and
    row, so one running sum over them measures all splits of all nodes of a level. A node's children are its own
    number and that number plus the level's node count. Returns each level's features and thresholds by node, the
    mean of every leaf and the gain by feature. Where several splits are equally good, those of the node's rows in drawn
    order decide, so that the choice does not depend on which trees grow together.
    """
    n, width = X.shape
    trees = len(draws)
    drawn = np.stack([np.bincount(rows, minlength=n) for rows in draws])
    row_bits, value_bits = (trees * n).bit_length(), n.bit_length()
    kind = np.int32 if row_bits + value_bits + max_depth < 32 else np.int64
    row_mask, value_mask = kind((1 << row_bits) - 1), kind(-1 << row_bits)
    keys = (code << row_bits | order).astype(kind) + (np.arange(trees, dtype=kind) * n)[:, None, None]
    keys = np.repeat(keys.ravel(), drawn.take(order, axis=1).ravel()).reshape(trees, width, n)
    row, first_node = np.arange(trees * n), np.repeat(np.arange(trees), n)
    x, own_row = np.ascontiguousarray(X.T).ravel(), np.tile(np.arange(n), trees)
    ys, weight = np.tile(y, trees), drawn.ravel().astype(float)
    weighted = weight * ys
    node = np.zeros(trees * n, dtype=np.int64)
    features = np.zeros((trees, max_depth, 1 << max_depth), dtype=np.int64)
    thresholds = np.full(features.shape, np.inf)               # a node that is not split sends all rows to its own number
    gains = np.zeros((trees, width))
    rows, gain, part, differs = np.empty(keys.shape, np.int64), np.empty(keys.shape), np.empty_like(keys), np.zeros(keys.shape, bool)
    inverse = 1 / np.maximum(np.arange(n + 1), 1)
    inverse[:min_leaf] = -np.inf                                # a side that is too small
    for depth in range(max_depth + 1):
        nodes = 1 << depth
        at = first_node * nodes + node
        size = np.bincount(at, weight, trees * nodes).astype(np.int64)
        mean = np.bincount(at, weighted, trees * nodes) / np.maximum(size, 1)
        if depth == max_depth:
            return features, thresholds, mean.reshape(trees, nodes), gains
        # Around the node's mean, a split lowers the squared error by (sum on the left)^2 * (1 / left + 1 / right).
        start = np.cumsum(size) - size
        holder = np.repeat(np.arange(trees * nodes), size)      # the node at each place of a tree's sorted rows
        left = row + 1 - start.take(holder)
        share = np.maximum(inverse.take(left) + inverse.take(size.take(holder) - left), 0)
        np.bitwise_and(keys, row_mask, out=rows)
        np.take(ys - mean.take(at), rows, out=gain, mode="clip")
        np.cumsum(gain, axis=2, out=gain)
        gain *= gain
        gain *= share.reshape(trees, 1, n)
        np.bitwise_and(keys, value_mask, out=part)
        np.not_equal(part.ravel()[1:], part.ravel()[:-1], out=differs.reshape(-1)[:-1])
        gain *= differs                                        # equal values cannot be told apart
        top = gain.max(axis=1).ravel()
        filled = np.flatnonzero(size)
        best = np.zeros(trees * nodes)
        best[filled] = np.maximum.reduceat(top, start[filled])
        near = np.flatnonzero(top >= np.where(best > 1e-15, best * (1 - 1e-9), np.inf).take(holder))
        near_node = holder[near]
        t, place = np.divmod(near, n)
        by_feature = gain[t, :, place]
        hits = np.flatnonzero(top[near] == best[near_node])
        hits = hits[_first_of_each(near_node[hits])]
        split, f, t, place = near_node[hits], by_feature[hits].argmax(axis=1), t[hits], place[hits]
        feature, threshold = np.zeros(trees * nodes, dtype=np.int64), np.full(trees * nodes, np.inf)
        feature[split] = f
        threshold[split] = (X[rows[t, f, place] - t * n, f] + X[rows[t, f, place + 1] - t * n, f]) / 2
        close = by_feature >= (best[near_node] * (1 - 1e-9))[:, None]
        tied = np.bincount(near_node, close.sum(axis=1), trees * nodes) > 1
        if tied.any():
            close[:, 0] = True
            i, candidate = np.nonzero(close & tied[near_node][:, None])
            candidate = np.unique(near_node[i] * width + candidate)
            of_node, candidate = np.divmod(candidate, width)
            tied = np.flatnonzero(tied)
            tree, own = (tied // nodes)[:, None], draws[tied // nodes]
            i, j = np.nonzero(node.reshape(trees, n)[tree, own] == tied[:, None] % nodes)
            held = np.full((len(tied), size[tied].max()), -1)
            held[i, np.arange(len(i)) - (np.cumsum(size[tied]) - size[tied])[i]] = own[i, j]
            again, *found = _decide(X, y, ranks, held, np.searchsorted(tied, of_node), candidate, min_leaf)
            feature[tied[again]], threshold[tied[again]], best[tied[again]] = found
        np.add.at(gains, (t, feature[split]), best[split])
        features[:, depth, :nodes], thresholds[:, depth, :nodes] = feature.reshape(trees, nodes), threshold.reshape(trees, nodes)
        goes_right = x.take(feature.take(at) * n + own_row) > threshold.take(at)
        node += goes_right * nodes
        if depth + 1 < max_depth:
            np.take(goes_right.astype(kind) << kind(row_bits + value_bits + depth), rows, out=part, mode="clip")
            keys |= part
            keys.sort(axis=2)


def _predict(forest, X: np.ndarray) -> np.ndarray:
    """Each tree's value for every row of ``X``: one row per tree."""
    features, thresholds, means = forest
    X = np.where(np.isnan(X), np.inf, X)
    tree, row = np.arange(len(means))[:, None], np.arange(len(X))
    node = np.zeros((len(means), len(X)), dtype=np.int64)
    for depth in range(features.shape[1]):
        node += (X[row, features[tree, depth, node]] > thresholds[tree, depth, node]) * (1 << depth)
    return means[tree, node]


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int, max_depth: int, min_leaf: int, seed: int):
    """Bootstrap-aggregated regression trees considering every feature at each split.

    The rows are sorted once for all trees, which then grow in groups that fit the processor's cache.
    """
    n, width = X.shape
    min_leaf = max(min_leaf, 1)
    rng = np.random.default_rng(seed)
    draws = np.stack([rng.integers(0, n, n) for _ in range(n_trees)])
    order = np.argsort(X, axis=0, kind="mergesort").T
    values = np.take_along_axis(X.T, order, axis=1)
    code = np.zeros(order.shape, dtype=np.int64)
    np.cumsum(values[:, 1:] > values[:, :-1], axis=1, out=code[:, 1:])
    X = np.where(np.isnan(X), np.inf, X)
    ranks = np.stack([np.unique(column, return_inverse=True)[1] for column in X.T])
    group = max(1, GROUP_VALUES // (n * width))
    grown = [_grow(X, y, order, code, ranks, draws[i:i + group], max_depth, min_leaf) for i in range(0, n_trees, group)]
    features, thresholds, means, gains = (np.concatenate(part) for part in zip(*grown))
    total = gains.sum(axis=1, keepdims=True)
    imps = np.divide(gains, total, out=np.zeros_like(gains), where=total > 0).sum(axis=0)
    total = imps.sum()
    return (features, thresholds, means), (imps / total if total > 0 else imps)


def _scale(train: np.ndarray, other: np.ndarray):
    mu, sd = train.mean(axis=0), train.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    return (train - mu) / sd, (other - mu) / sd


def forest_forecast(features: DataFrame, key: str, date: str, feature_cols: Sequence[str], target: str,
                    n_trees: int = 200, max_depth: int = 6, min_leaf: int = 5, seed: int = 42,
                    train_fraction: float = 0.8, min_rows: int = 100, confidence_scale: float = 0.02,
                    buy_above: float = 0.005, reduce_below: float = -0.005) -> DataFrame:
    """One forest per key: hold-out error, then a refit that scores the newest unlabelled row.

    Keys need ``min_rows`` labelled rows and an unlabelled newest row.
    """
    cols = list(feature_cols)

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date)
        labelled = pdf[pdf[target].notna()]
        newest = pdf[pdf[target].isna()].tail(1)
        if len(labelled) < min_rows or newest.empty:
            return pd.DataFrame(columns=OUT_COLS)
        X, y = labelled[cols].to_numpy(float), labelled[target].to_numpy(float)
        cut = int(np.floor(len(y) * train_fraction))
        Xtr, Xte = _scale(X[:cut], X[cut:])
        trees, _ = fit_forest(Xtr, y[:cut], n_trees, max_depth, min_leaf, seed)
        pred = _predict(trees, Xte).mean(axis=0)
        mae = float(np.mean(np.abs(pred - y[cut:]))) if len(pred) else None
        Xall, Xnew = _scale(X, newest[cols].to_numpy(float))
        trees, imp = fit_forest(Xall, y, n_trees, max_depth, min_leaf, seed)
        per_tree = _predict(trees, Xnew)[:, 0]
        mean, spread = float(per_tree.mean()), float(per_tree.std())
        top = np.argsort(-imp, kind="mergesort")[:3]
        row = {key: pdf[key].iloc[0],
               "forecast_date": pd.Timestamp(newest[date].iloc[0]) + pd.Timedelta(days=1),
               "predicted_return": mean,
               "confidence": round(min(max(1 - spread / confidence_scale, 0.0), 1.0), 3),
               "mae": mae,
               "signal": "BUY" if mean > buy_above else ("REDUCE" if mean < reduce_below else "HOLD")}
        for i in range(3):
            row[f"f{i}"] = cols[top[i]] if i < len(top) else None
            row[f"w{i}"] = float(imp[top[i]]) if i < len(top) else None
        return pd.DataFrame([row], columns=OUT_COLS)

    OUT_COLS = [key, "forecast_date", "predicted_return", "confidence", "mae", "signal",
                "f0", "w0", "f1", "w1", "f2", "w2"]
    schema = (f"{key} string, forecast_date date, predicted_return double, confidence double, mae double, "
              "signal string, f0 string, w0 double, f1 string, w1 double, f2 string, w2 double")
    # Each key's fit is seconds of CPU on a few kilobytes of rows, so adaptive
    # execution would coalesce the small shuffle into a few tasks and run the
    # fits one after another. An explicit partition count keeps them spread.
    # The rows are training input for every key's two fits, so they are
    # persisted (memory, spilling to disk) rather than recomputed per stage.
    parallelism = features.sparkSession.sparkContext.defaultParallelism * 2
    rows = (features.select(key, date, *cols, target).repartition(parallelism, key)
            .persist(StorageLevel.MEMORY_AND_DISK))
    fitted = rows.groupBy(key).applyInPandas(per_key, schema)
    top = F.array(*[F.struct(F.col(f"f{i}").alias("feature"), F.col(f"w{i}").alias("weight")) for i in range(3)])
    return fitted.select(key, "forecast_date", "predicted_return", "confidence", "mae", "signal",
                         F.filter(top, lambda s: s["feature"].isNotNull()).alias("top_features"))


def period_forecasts(features: DataFrame, key: str, outcome: str, feature_cols: Sequence[str], target: str,
                     period: str = "quarter", n_trees: int = 200, max_depth: int = 6, min_leaf: int = 5, seed: int = 42,
                     min_rows: int = 100) -> DataFrame:
    """Predictions for every calendar period from a forest that has only seen earlier ones.

    ``outcome`` is the date on which a row's target is known. A row is tested in the period of that date and trains
    the forests of all later periods of its key, so each (key, period) is fitted in a task of its own. The rows are
    repeated once per later period, a number that the time span bounds. Returns ``key, test_period, outcome, target,
    prediction, train_rows``; periods with fewer than ``min_rows`` training rows have none.
    """
    cols = list(feature_cols)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(outcome)
        start = pdf["test_period"].iloc[0]
        train, test = pdf[pdf[outcome] < start], pdf[pdf[outcome] >= start]
        out = test[[key, "test_period", outcome, target]].assign(prediction=0.0, train_rows=len(train))
        if len(train) < min_rows or test.empty:
            return out.head(0)
        known, unseen = _scale(train[cols].to_numpy(float), test[cols].to_numpy(float))
        trees, _ = fit_forest(known, train[target].to_numpy(float), n_trees, max_depth, min_leaf, seed)
        return out.assign(prediction=_predict(trees, unseen).mean(axis=0))

    own = F.trunc(outcome, period).alias("own_period")
    rows = features.where(F.col(target).isNotNull()).select(key, outcome, *cols, target, own)
    periods = rows.groupBy(key).agg(F.array_sort(F.collect_set("own_period")).alias("periods"))
    later = F.filter("periods", lambda p: p >= F.col("own_period"))
    # An explicit partition count keeps the fits apart; adaptive execution would coalesce the small shuffle.
    parallelism = features.sparkSession.sparkContext.defaultParallelism * 4
    spread = rows.join(periods, key).select(key, outcome, *cols, target, F.explode(later).alias("test_period"))
    kind = features.schema[key].dataType.simpleString()
    return spread.repartition(parallelism, key, "test_period").groupBy(key, "test_period").applyInPandas(
        fit, f"{key} {kind}, test_period date, {outcome} date, {target} double, prediction double, train_rows long")

"""Regression forests, one per series, tuned over a grid from a single growth.

A tree cut at some depth is the tree that this limit would have grown, and the first
trees of a forest are a smaller forest.  So each fold grows the largest forest once
and reads the errors of all settings from it.  Every (series, fold) pair is a group of
its own, and Spark spreads these over the executors; a group holds one series' days.

All trees of a forest grow together, one level at a time.  The rows stay sorted by
node and feature value, so the best cuts of a level are found by running sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlytics.functions.executors import ship_package, spread

#: Settings to choose from; a depth of None has no limit.
GRID = {"num_trees": [10, 50, 100], "max_depth": [3, 5, 10, None]}
FOLDS = 10
#: ``forest`` draws rows with replacement; ``subsampled_forest`` takes 0.8 of the rows, and of the features per cut.
MODELS = ["forest", "subsampled_forest"]
SHARE = 0.8
#: Growing forests takes up to seconds a group, so tasks hold few groups.
TASKS_PER_CORE = 16

SCORES = "series string, model string, num_trees int, max_depth int, error double"
PREDICTIONS = "series string, model string, ds date, prediction double"


class Forest(NamedTuple):
    """Nodes of all trees; the first ones are the roots.  Leaves have feature -1."""

    trees: int
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    importance: np.ndarray


def _draw_rows(n: int, trees: int, subsampled: bool, rng: np.random.Generator) -> np.ndarray:
    """How often each tree uses each row."""
    if not subsampled:
        return rng.multinomial(n, np.full(n, 1 / n), size=trees)
    taken = max(1, round(SHARE * n))
    return (rng.random((trees, n)).argsort(axis=1) < taken).astype(int)


def _sorted_in_trees(uses: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The used (tree, row) pairs, numbered by tree and row, in the order of tree and ``code``."""
    rows = np.argsort(code, kind="stable")
    number = np.cumsum(uses > 0).reshape(uses.shape) - 1
    return number[:, rows][uses[:, rows] > 0]


def grow(x: np.ndarray, y: np.ndarray, trees: int, subsampled: bool = False, depth: int | None = None,
         seed: int = 0) -> Forest:
    """Grow ``trees`` trees that predict ``y`` from the columns of ``x``, by least squares."""
    rng = np.random.default_rng(seed)
    n, width = x.shape
    level = float(y.mean())
    least = 1e-10 * float(((y - level) ** 2).sum())
    values = [np.unique(column, return_inverse=True) for column in x.T]
    uses = _draw_rows(n, trees, subsampled, rng)
    node, row = np.nonzero(uses)
    # Weights and weighted values are summed together, as the two parts of complex numbers.
    both = uses[node, row] * (1 + 0j)
    both.imag = both.real * (y - level)[row]
    codes = np.stack([code.astype(np.int32)[row] for _, code in values])
    orders = [_sorted_in_trees(uses, code) for _, code in values]
    sizes = np.bincount(node, minlength=trees)
    nodes, first, importance = [], 0, np.zeros(width)
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        segment = np.repeat(np.arange(len(sizes)), sizes)
        inside = segment[1:] == segment[:-1]
        sums = both.take(orders[0])
        all_w, all_s = np.add.reduceat(sums.real, starts), np.add.reduceat(sums.imag, starts)
        whole = all_w + 1j * all_s
        plain = all_s ** 2 / all_w
        best = plain * (1 + 1e-12) + least
        feature, cut, threshold = np.full(len(sizes), -1), np.zeros(len(sizes), int), np.zeros(len(sizes))
        if depth is None or len(nodes) < depth:
            allowed = None
            if subsampled:
                allowed = rng.random((len(sizes), width)).argsort(axis=1) < max(1, round(SHARE * width))
            for f, order in enumerate(orders):
                code = codes[f].take(order)
                borders = (code[1:] != code[:-1]) & inside
                if subsampled:
                    borders &= np.repeat(allowed[:, f], sizes)[1:]
                at = np.flatnonzero(borders)
                if not len(at):
                    continue
                where = segment.take(at)
                sums = both.take(order)
                first_row = sums[starts]
                np.cumsum(sums, out=sums)
                left = sums.take(at)
                left -= (sums[starts] - first_row).take(where)
                right = whole.take(where)
                right -= left
                gain = left.imag ** 2 / left.real
                gain += right.imag ** 2 / right.real
                groups = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
                top, owner = np.maximum.reduceat(gain, groups), where[groups]
                better = top > best[owner]
                if not better.any():
                    continue
                # The first place that reaches the top of each node that gains by this feature.
                hits = np.flatnonzero(gain == np.repeat(np.where(better, top, np.inf), np.diff(groups, append=len(gain))))
                hits = hits[np.concatenate([[True], where[hits[1:]] != where[hits[:-1]]])]
                better, chosen = owner[better], at[hits]
                best[better] = gain[hits]
                feature[better], cut[better] = f, code[chosen]
                threshold[better] = (values[f][0][code[chosen]] + values[f][0][code[chosen + 1]]) / 2
        split = feature >= 0
        np.add.at(importance, feature[split], (best - plain)[split])
        rank = np.cumsum(split) - 1
        nodes.append((feature, threshold, np.where(split, first + len(sizes) + 2 * rank, 0), all_s / all_w + level))
        first += len(sizes)
        if not split.any():
            break
        # Every cut node's rows go to its two children, in the order they had.
        stays = np.flatnonzero(np.repeat(split, sizes))
        segment, order = segment.take(stays), orders[0].take(stays)
        left = codes[feature.take(segment), order] <= cut.take(segment)
        side = np.zeros(len(row), np.int8)
        side[order] = np.where(left, 1, 2)
        lefts = np.bincount(segment[left], minlength=len(sizes))[split]
        sizes = np.column_stack([lefts, sizes[split] - lefts]).ravel()
        is_left, moved = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes), np.empty(len(stays), np.intp)
        to_left, to_right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        for f, order in enumerate(orders):
            sides = side.take(order)
            moved[to_left], moved[to_right] = np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)
            orders[f] = order.take(moved)
    return Forest(trees, *[np.concatenate(part) for part in zip(*nodes)], importance)


def read(forest: Forest, x: np.ndarray, depths: list[int | None]) -> dict[int | None, np.ndarray]:
    """What each tree (column) predicts for each row of ``x`` when cut at each of ``depths``."""
    node = np.tile(np.arange(forest.trees), (len(x), 1))
    rows, depth, out = np.arange(len(x))[:, None], 0, {}
    while True:
        if depth in depths:
            out[depth] = forest.value[node]
        feature = forest.feature[node]
        inner = feature >= 0
        if not inner.any():
            return {d: out.get(d, forest.value[node]) for d in depths}
        node = np.where(inner, forest.child[node] + (x[rows, feature] > forest.threshold[node]), node)
        depth += 1


def percentage_error(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Mean absolute error as a fraction of the actual values that are not 0; NaN without any."""
    known = actual != 0
    return float(np.mean(np.abs(predicted[known] / actual[known] - 1))) if known.any() else float("nan")


def tuning_errors(rows: DataFrame, models: list[str] = MODELS, grid: dict = GRID, folds: int = FOLDS) -> DataFrame:
    """Cross-validated percentage error of every setting, per series and model.

    ``rows``: series, ds, split, y, level and x (the series' features, an array).
    The forests learn y / level; errors are those of y.  Only train rows are used, and
    each is held out once.  A series with fewer than two of them has no errors.
    """
    ship_package(rows.sparkSession)
    known = rows.where("split = 'train' and y is not null")
    dealt = F.row_number().over(Window.partitionBy("series").orderBy(F.xxhash64("series", "ds"), "ds")) % folds
    copies = known.select("series", "ds", "y", "level", "x", dealt.alias("fold")).withColumn(
        "held", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        x, y = np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy(float)
        level, held = pdf["level"].to_numpy(float), (pdf["fold"] == pdf["held"]).to_numpy()
        out = []
        for model in models if held.any() and not held.all() else []:
            forest = grow(x[~held], (y / level)[~held], max(grid["num_trees"]), model != "forest",
                          seed=int(pdf["held"].iloc[0]))
            for depth, trees in read(forest, x[held], grid["max_depth"]).items():
                found = {n: trees[:, :n].mean(axis=1) * level[held] for n in grid["num_trees"]}
                out += [(pdf["series"].iloc[0], model, n, depth, percentage_error(y[held], values))
                        for n, values in found.items()]
        return pd.DataFrame(out, columns=["series", "model", "num_trees", "max_depth", "error"]).astype(
            {"max_depth": "Int32"})

    errors = (spread(copies, "series", "held", per_core=TASKS_PER_CORE)
              .groupBy("series", "held").applyInPandas(fit, SCORES))
    return (errors.where("not isnan(error)").groupBy("series", "model", "num_trees", "max_depth")
            .agg(F.avg("error").alias("error")))


def best_settings(errors: DataFrame) -> DataFrame:
    """The setting with the smallest error per series and model, ties to the smaller forest."""
    setting = F.struct("error", "num_trees", F.coalesce("max_depth", F.lit(2**31 - 1)).alias("depth"), "max_depth")
    return errors.groupBy("series", "model").agg(F.min(setting).alias("best")).select(
        "series", "model", "best.num_trees", "best.max_depth", "best.error")


def forest_predictions(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Refit each series' best forests on all its train rows and predict its other rows."""
    ship_package(rows.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        train = ((pdf["split"] == "train") & pdf["y"].notna()).to_numpy()
        ahead = (pdf["split"] != "train").to_numpy()
        x, y, level = np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy(float), pdf["level"].to_numpy(float)
        depth = None if pd.isna(pdf["max_depth"].iloc[0]) else int(pdf["max_depth"].iloc[0])
        forest = grow(x[train], (y / level)[train], int(pdf["num_trees"].iloc[0]), pdf["model"].iloc[0] != "forest",
                      depth, FOLDS)
        found = read(forest, x[ahead], [None])[None].mean(axis=1) * level[ahead]
        return pdf.loc[ahead, ["series", "model", "ds"]].assign(prediction=found)

    wanted = rows.join(settings.select("series", "model", "num_trees", "max_depth"), "series")
    return (spread(wanted, "series", "model", per_core=TASKS_PER_CORE)
            .groupBy("series", "model").applyInPandas(fit, PREDICTIONS))

"""Random forests for tables of race entries, each tree grown in a task of its own.

Spark bins the design columns, draws a bootstrap sample for every tree and
brings it to one task together with the rows to predict.  There the tree grows
level by level, all nodes of a level at once.  A tree cut off at some depth
predicts the means of its nodes there, and the first trees of a forest are a
smaller forest, so one forest answers for all smaller and shallower ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, factorial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
# A tree's sample goes to one task, so larger tables need a forest whose nodes are spread over tasks.
MAX_ROWS = 200_000
TREES_A_TASK = 5
# Chances that a row comes at most 0, 1, 2, ... times in a bootstrap sample.
DRAWN_AT_MOST = np.cumsum([exp(-1) / factorial(k) for k in range(10)]).tolist()
NODE_COLUMNS = {"node": "int", "feature": "int", "cut": "double", "left": "int", "value": "double", "gain": "double"}


def cut_points(fit: DataFrame, size: int) -> list[np.ndarray]:
    """Thresholds of each design column: between all its values if they are few, else between near-equal shares of rows."""
    values = fit.select(F.posexplode("design").alias("feature", "value"))
    shares = [k / BINS for k in range(1, BINS + 1)]

    def spread(df):
        found = df.groupBy("feature").agg(F.count("value"), F.percentile_approx("value", shares))
        return {feature: (n, at) for feature, n, at in found.collect()}

    by_row, by_value = spread(values), spread(values.distinct())
    at = [np.unique(by_value[k][1] if by_value[k][0] <= BINS else by_row[k][1]) for k in range(size)]
    return [(v[1:] + v[:-1]) / 2 for v in at]


def grow_tree(bins: np.ndarray, sizes: list[int], y: np.ndarray, weight: np.ndarray, min_leaf: int, depths: list[int]):
    """A regression tree of least squared error, as deep as the last of ``depths``.

    Returns what it predicts for every row when cut off at each depth, and its nodes: feature (-1: leaf), last bin that goes
    left, left child (the right one follows it), mean and error taken away.  Rows without weight are only predicted."""
    rows, node, first, count = np.arange(len(y)), np.zeros(len(y), np.int64), 0, 1
    now, means, nodes = np.zeros(len(y)), [], []
    for depth in range(depths[-1] + 1):
        w, wy = weight[rows], weight[rows] * y[rows]
        n, total = np.bincount(node, w, count), np.bincount(node, wy, count)
        now[rows] = (total / n)[node]
        if depth in depths:
            means.append(now.copy())
        best, feature, cut = np.full(count, 1e-7), np.full(count, -1), np.zeros(count, np.int64)
        for f, size in enumerate(sizes if depth < depths[-1] else []):
            at = node * size + bins[rows, f]
            left_n, left = (np.bincount(at, v, count * size).reshape(count, size).cumsum(1)[:, :-1] for v in (w, wy))
            right_n = n[:, None] - left_n
            allowed = (left_n >= min_leaf) & (right_n >= min_leaf)
            gain = np.where(allowed, left**2 / np.maximum(left_n, 1) + (total[:, None] - left) ** 2 / np.maximum(right_n, 1), -np.inf)
            if size > 1:
                k = gain.argmax(1)
                gain = gain[np.arange(count), k] - total**2 / n
                better = gain > best
                best[better], feature[better], cut[better] = gain[better], f, k[better]
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        nodes.append((feature, cut, np.where(split, first + count + child, -1), total / n, np.where(split, best, 0.0)))
        rows, node = rows[split[node]], node[split[node]]
        if not len(rows):
            break
        node = child[node] + (bins[rows, feature[node]] > cut[node])
        first, count = first + count, 2 * int(split.sum())
    return means + [now] * (len(depths) - len(means)), [np.concatenate(part) for part in zip(*nodes)]


def grown(fit: DataFrame, held: DataFrame, size: int, key: list[str], target: str, trees: int, min_leaves=(1,), depths=(30,), seed: int = 42,
          keep_nodes: bool = False) -> DataFrame:
    """Each tree's prediction for every held row, in one column (``p<leaf>_<depth>``) for each leaf size and depth.

    With ``keep_nodes`` the trees' nodes stand in rows of their own, in which ``row`` is null."""
    import pandas as pd

    cuts = cut_points(fit, size)
    sizes, depths = [len(c) + 1 for c in cuts], sorted(depths)
    names = [f"p{leaf}_{depth}" for leaf in min_leaves for depth in depths]

    @F.pandas_udf("binary")
    def binned(design):
        x = np.array(design.tolist(), float).reshape(-1, size)
        found = np.stack([np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)], axis=1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in found])

    def for_trees(rows, row):
        return rows.select(*key, F.col(target).alias("_y"), binned("design").alias("_bins"), row.alias("row")).withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))

    chance = F.xxhash64(F.lit(seed), "tree", *key).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    weight = sum(((chance > c).cast("int") for c in DRAWN_AT_MOST), F.lit(0))
    sample = for_trees(fit, F.lit(None).cast("bigint")).withColumn("_weight", weight).filter(F.col("_weight") > 0)
    both = sample.unionByName(for_trees(held, F.monotonically_increasing_id()).withColumn("_weight", F.lit(0)))
    carried = [*key, "_y", "row", "tree"]
    kinds = {f.name: f.dataType.simpleString() for f in both.select(*carried).schema} | dict.fromkeys(names, "double")
    kinds |= NODE_COLUMNS if keep_nodes else {}

    def grow(group):
        if not group["_weight"].any():
            return pd.DataFrame(columns=list(kinds))
        bins = np.frombuffer(b"".join(group["_bins"]), np.uint8).reshape(len(group), size)
        asked = group["_weight"].to_numpy() == 0
        out, parts = group.loc[asked, carried], []
        for leaf in min_leaves:
            means, nodes = grow_tree(bins, sizes, group["_y"].to_numpy(float), group["_weight"].to_numpy(float), leaf, depths)
            out = out.assign(**{f"p{leaf}_{depth}": m[asked] for depth, m in zip(depths, means)})
            parts.append(nodes)
        if keep_nodes:
            feature, cut, left, value, gain = parts[0]
            at = [cuts[f][c] if f >= 0 else np.nan for f, c in zip(feature, cut)]
            nodes = pd.DataFrame({"tree": group["tree"].iloc[0], "node": np.arange(len(feature)), "feature": feature, "cut": at, "left": left, "value": value, "gain": gain})
            out = pd.concat([out, nodes])
        return out.reindex(columns=list(kinds))

    # A given number of partitions stays: samples are small for the work they make, so they must not be put together.
    return both.repartition(max(1, trees // TREES_A_TASK), "tree").groupBy("tree").applyInPandas(grow, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


@dataclass
class Forest:
    """A fitted forest: one row for each node of its trees, with thresholds on the design columns."""
    nodes: DataFrame
    size: int

    def importances(self) -> np.ndarray:
        """Share of each design column in the error that a tree takes away, averaged over the trees."""
        gains = self.nodes.filter(F.col("feature") >= 0).groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        totals = gains.groupBy("tree").agg(F.sum("gain").alias("total"))
        found = np.zeros(self.size)
        for feature, share in gains.join(totals, "tree").groupBy("feature").agg(F.sum(F.col("gain") / F.col("total"))).collect():
            found[feature] = share
        return found / found.sum() if found.any() else found

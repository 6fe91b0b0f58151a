"""Gradient-boosted trees on rows that stay in place as small bin numbers.

Spark deals the rows into shares. To grow a tree by a level, every share adds up its residuals by
node, feature and bin, and only these sums travel. A table of one share is boosted by a single
Spark job, as a job per tree level would mostly wait for jobs to start; a larger one takes a short
job per level. Features that go together, such as the levels of a category, are summed as one and
then told apart, which gives the same sums in fewer passes. The fitted trees are an MLlib
``GBTRegressionModel``, which scores, saves and loads as any other.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.session import delete_folder, ensure_workers_import, work_dir

# Candidate thresholds of a feature are its quantiles, one fewer than this.
MAX_BINS = 64
# Up to about so many rows, one core is done before the jobs for every tree level would be.
ROWS_PER_SHARE = 1_000_000
# A bundle of features has no more codes than this, so that its sums stay small beside the rows.
MAX_COMBINATIONS = 512
# Residuals are worked out from those of the round before; after so many rounds they are saved,
# so that this chain stays short.
ROUNDS_PER_CHECKPOINT = 50

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# Places in a node: rows and residual sum, gain of its split, children, feature, last bin on the left.
COUNT, TOTAL, GAIN, LEFT, RIGHT, FEATURE, BIN = range(7)
NO_SPLIT = [-1.0, -1, -1, -1, -1]


def draws(keys: np.ndarray, number: int) -> np.ndarray:
    """Uniform draws below 2**53, fixed by each row's key and the number of the draw (SplitMix64)."""
    z = keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    part = np.empty_like(z)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        np.right_shift(z, np.uint64(shift), out=part)
        z ^= part
        z *= np.uint64(factor)
    z >>= np.uint64(11)
    return z


def _drawn(keys: np.ndarray, number: int, fraction: float) -> np.ndarray:
    """Whether each row's draw is below ``fraction``."""
    return draws(keys, number) < np.uint64(math.ceil(fraction * 2**53))


def residual_unit(spread: float) -> float:
    """The unit that residuals are rounded to: a millionth of their spread. Sums of whole numbers are exact up to 2**53."""
    return 2.0 ** (math.floor(math.log2(spread)) - 20) if spread else 1.0


def best_splits(sums: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the cell after which to split, its gain in squared error, and the left side's sums.

    ``sums`` holds row counts and residual sums (2 x nodes x cells), where the cells are the bins
    of all features; ``starts`` has each feature's first cell, and the end.
    """
    left = np.concatenate([np.cumsum(sums[:, :, a:b], axis=2) for a, b in zip(starts, starts[1:])], axis=2)
    whole = left[:, :, starts[1] - 1][:, :, None]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0.0)
    cell = gain.argmax(axis=1)
    nodes = np.arange(len(cell))
    return cell, gain[nodes, cell], left[:, nodes, cell]


@dataclass
class Bundle:
    """Features whose bins come in few combinations among some rows, so that one code per row stands for all of them."""

    features: list[int]
    codes: np.ndarray
    # The bins that each code stands for (features x codes).
    bins: np.ndarray


def bundled(bins: np.ndarray, sizes: list[int]) -> list[Bundle]:
    """The features of ``bins`` (features x rows) in bundles of at most ``MAX_COMBINATIONS`` codes.

    The levels of a category exclude each other, and figures of a region or a month go together.
    """
    out: list[Bundle] = []
    for f, size in enumerate(sizes):
        best = None
        for i, b in enumerate(out):
            joint = b.codes.astype(np.int32) * size + bins[f]
            seen = np.bincount(joint, minlength=b.bins.shape[1] * size) > 0
            growth = seen.sum() / max(1, b.bins.shape[1])
            if seen.sum() <= MAX_COMBINATIONS and (best is None or growth < best[0]):
                best = growth, i, joint, seen
        if best is None:
            out.append(Bundle([f], bins[f].astype(np.int16), np.arange(size, dtype=np.uint8)[None]))
        else:
            _, i, joint, seen = best
            old, new = np.divmod(np.flatnonzero(seen), size)
            codes = (np.cumsum(seen) - 1).astype(np.int16)[joint]
            out[i] = Bundle([*out[i].features, f], codes, np.vstack([out[i].bins[:, old], new.astype(np.uint8)]))
    return out


@dataclass
class Share:
    """Some of the rows: residuals, keys for random draws, and bin numbers in bundles."""

    residual: np.ndarray
    keys: np.ndarray
    bundles: list[Bundle]

    def leaves(self, nodes: list[list]) -> np.ndarray:
        """The node of a tree, complete or still growing, that each row falls in."""
        used = {node[FEATURE] for node in nodes if node[LEFT] > 0}
        columns = {}
        for b in self.bundles:
            codes = b.codes.astype(np.intp)
            columns |= {f: bins[codes] for f, bins in zip(b.features, b.bins) if f in used}
        kind = np.min_scalar_type(len(nodes))
        at = np.zeros(len(self.residual), dtype=kind)
        for i, node in enumerate(nodes):
            if node[LEFT] > 0:
                # A right child follows its left sister. Whole columns are compared, as that is faster than picking rows.
                step = (columns[node[FEATURE]] > node[BIN]).astype(kind)
                step += kind.type(node[LEFT] - i)
                step *= at == i
                at += step
        return at.astype(np.intp)

    def sums(self, nodes: list[list], wanted: list[int], features: np.ndarray, sizes: list[int], unit: float, number: int, fraction: float) -> np.ndarray:
        """Counts and residual sums of the rows drawn for a tree, by wanted node and bin of each feature.

        Residuals count in whole units, so the sums are exact and don't depend on how rows are dealt.
        """
        slot_of = np.full(len(nodes), -1)
        slot_of[wanted] = np.arange(len(wanted))
        slot = slot_of[self.leaves(nodes)]
        rows = np.flatnonzero((slot >= 0) & _drawn(self.keys, number, fraction))
        slot = slot[rows]
        weights = np.rint(self.residual[rows] / unit)
        parts = {}
        for b in self.bundles:
            drawn = [(f, bins) for f, bins in zip(b.features, b.bins) if f in features]
            if not drawn:
                continue
            codes = b.bins.shape[1]
            cell = slot * codes + b.codes[rows]
            by_code = np.bincount(cell, minlength=len(wanted) * codes), np.bincount(cell, weights, len(wanted) * codes)
            for f, bins in drawn:
                cell = (np.arange(len(wanted))[:, None] * sizes[f] + bins).ravel()
                parts[f] = np.stack([np.bincount(cell, s, len(wanted) * sizes[f]) for s in by_code]).reshape(2, len(wanted), -1)
        return np.concatenate([parts[f] for f in features], axis=2)

    def after(self, nodes: list[list], rate: float, unit: float) -> Share:
        """The share with a tree's step taken off its residuals."""
        value = np.array([rate * unit * n[TOTAL] / n[COUNT] if n[COUNT] else 0.0 for n in nodes])
        return replace(self, residual=self.residual - value[self.leaves(nodes)])


class OneShare:
    """A table that is one share, boosted where it lies."""

    def __init__(self, share: Share):
        self.share = share

    def total(self, sums: Callable[[Share], np.ndarray]) -> np.ndarray:
        return sums(self.share)

    def advance(self, step: Callable[[Share], Share]) -> None:
        self.share = step(self.share)


class ManyShares:
    """Shares spread over the executors; each total is a Spark job."""

    def __init__(self, shares: RDD):
        self.shares, self.old = shares.persist(StorageLevel.MEMORY_AND_DISK), None
        self.rounds, self.saved = 0, []

    def total(self, sums: Callable[[Share], np.ndarray]) -> np.ndarray:
        out = self.shares.map(sums).reduce(add)
        if self.old is not None:
            # The new residuals are kept by now.
            self.old.unpersist()
            self.old = None
        return out

    def advance(self, step: Callable[[Share], Share]) -> None:
        self.old, self.shares = self.shares, self.shares.map(step).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds += 1
        if self.rounds % ROUNDS_PER_CHECKPOINT == 0:
            self.shares.checkpoint()
            self.saved.append(self.shares)

    def close(self, spark: SparkSession) -> None:
        """Give up the kept shares and delete the saved ones."""
        for shares in (self.shares, self.old):
            if shares is not None:
                shares.unpersist()
        for shares in self.saved:
            if path := shares.getCheckpointFile():
                delete_folder(spark, path)


@dataclass
class Boosting:
    """Settings of a fit, and the number of bins of each feature."""

    rounds: int
    depth: int
    rate: float
    row_fraction: float
    feature_fraction: float
    seed: int
    sizes: list[int]
    unit: float

    def trees(self, rows: OneShare | ManyShares) -> list[list[list]]:
        out = []
        for t in range(self.rounds):
            wanted = max(1, round(self.feature_fraction * len(self.sizes)))
            features = np.sort(np.random.default_rng((self.seed, t)).choice(len(self.sizes), wanted, replace=False))
            nodes = self.tree(rows, t, features)
            out.append(nodes)
            if t + 1 < self.rounds:
                rate, unit = self.rate, self.unit
                rows.advance(lambda share, nodes=nodes: share.after(nodes, rate, unit))
        return out

    def tree(self, rows: OneShare | ManyShares, number: int, features: np.ndarray) -> list[list]:
        """One tree, level by level. Of two sisters only the smaller is summed; the other is the difference."""
        sizes, unit, fraction = self.sizes, self.unit, self.row_fraction

        def summed(nodes: list[list], wanted: list[int]) -> np.ndarray:
            return rows.total(lambda share: share.sums(nodes, wanted, features, sizes, unit, number, fraction))

        starts = np.concatenate([[0], np.cumsum([sizes[f] for f in features])])
        feature_of = np.repeat(np.arange(len(features)), [sizes[f] for f in features])
        sums = summed([[0.0, 0.0, *NO_SPLIT]], [0])
        nodes = [[*sums[:, 0, : starts[1]].sum(axis=1).tolist(), *NO_SPLIT]]
        level = [0]
        for d in range(self.depth):
            cell, gain, left = best_splits(sums, starts)
            # Residuals are rounded to whole units, so less than one per row is no gain.
            split = [i for i, n in enumerate(level) if gain[i] > nodes[n][COUNT]]
            if not split:
                break
            smaller = []
            for i in split:
                n, f = nodes[level[i]], feature_of[cell[i]]
                n[GAIN:] = float(gain[i] * unit**2 / n[COUNT]), len(nodes), len(nodes) + 1, int(features[f]), int(cell[i] - starts[f])
                count, total = left[:, i].tolist()
                smaller.append(len(nodes) + int(n[COUNT] - count < count))
                nodes += [[count, total, *NO_SPLIT], [n[COUNT] - count, n[TOTAL] - total, *NO_SPLIT]]
            level = [c for i in split for c in nodes[level[i]][LEFT : RIGHT + 1]]
            if d + 1 < self.depth:
                built = summed(nodes, smaller)
                on_left = np.isin(level[::2], smaller)[None, :, None]
                rest = sums[:, split] - built
                sums = np.stack([np.where(on_left, built, rest), np.where(on_left, rest, built)], axis=2).reshape(2, len(level), -1)
        return nodes


def _node_row(tree: int, i: int, node: list, unit: float, cuts: list[np.ndarray]) -> tuple:
    """A node as MLlib saves it. That has squared sums too, but they don't matter for scores or importances."""
    count, total, gain, left, right, feature, last_bin = node
    threshold = [float(cuts[feature][last_bin])] if left > 0 else []
    value = total * unit / count if count else 0.0
    return tree, (i, value, math.nan, [float(count), total * unit, math.nan], int(count), gain, left, right, (feature, threshold, -1))


class BoostedTrees(Estimator):
    """Squared-error gradient boosting on ``features``: each round fits a tree to the residuals of
    a share of the rows by a share of the features, and adds ``stepSize`` of it.

    The model starts from the mean label, its first tree.
    """

    def __init__(
        self, featuresCol: str, labelCol: str, predictionCol: str, maxIter: int, maxDepth: int, stepSize: float,
        subsamplingRate: float = 1.0, featureFraction: float = 1.0, seed: int = 0,
    ):
        super().__init__()
        self.columns = {"featuresCol": featuresCol, "labelCol": labelCol, "predictionCol": predictionCol}
        self.rounds, self.depth, self.rate = maxIter, maxDepth, stepSize
        self.row_fraction, self.feature_fraction, self.seed = subsamplingRate, featureFraction, seed

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        spark = dataset.sparkSession
        ensure_workers_import(spark)
        features, label = self.columns["featuresCol"], self.columns["labelCol"]
        data = dataset.select(
            vector_to_array(features).alias("x"),
            F.col(label).cast("double").alias("y"),
            F.xxhash64(F.lit(self.seed), *[F.col(c) for c in dataset.columns if c != features]).alias("key"),
        )
        stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_pop("y").alias("sd"), F.count("y").alias("labels")).first()
        if not stats.n or stats.labels < stats.n or not math.isfinite(stats.mean):
            raise ValueError("boosted trees need rows, each with a finite label")
        cuts = feature_cuts(data)
        unit = residual_unit(stats.sd)
        boosting = Boosting(
            self.rounds, self.depth, self.rate, self.row_fraction, self.feature_fraction, self.seed, [len(c) + 1 for c in cuts], unit
        )
        count = math.ceil(stats.n / ROWS_PER_SHARE)
        if count > 1:
            # As many for each core, so that none waits for others.
            cores = spark.sparkContext.defaultParallelism
            count = math.ceil(count / cores) * cores
        shares = _shares(data.repartition(count), cuts, stats.mean)
        if count == 1:
            trees = shares.map(lambda share: boosting.trees(OneShare(share))).collect()[0]
        else:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
            rows = ManyShares(shares)
            try:
                trees = boosting.trees(rows)
            finally:
                rows.close(spark)
        start = [[float(stats.n), stats.mean * stats.n / unit, *NO_SPLIT]]
        nodes = [_node_row(t, i, n, unit, cuts) for t, tree in enumerate([start, *trees]) for i, n in enumerate(tree)]
        return self._as_model(spark.createDataFrame(nodes, NODE_SCHEMA), len(cuts))

    def _as_model(self, nodes: DataFrame, n_features: int) -> GBTRegressionModel:
        """The trees as an MLlib model, by way of its saved form."""
        spark = nodes.sparkSession
        path = f"{work_dir(spark)}/boosted-{uuid.uuid4().hex}"
        common = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "defaultParamMap": {}}
        tree = {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": {"impurity": "variance"}}
        model = {
            "class": "org.apache.spark.ml.regression.GBTRegressionModel", "uid": self.uid, "numFeatures": n_features, "numTrees": self.rounds + 1,
            "paramMap": self.columns | {"impurity": "variance", "maxIter": self.rounds, "maxDepth": self.depth, "stepSize": self.rate},
        }
        trees = [(t, json.dumps(common | tree | {"uid": f"{self.uid}_{t}"}), self.rate if t else 1.0) for t in range(self.rounds + 1)]
        try:
            nodes.coalesce(1).write.parquet(f"{path}/data")
            spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
            spark.createDataFrame([(json.dumps(common | model),)], "value string").coalesce(1).write.text(f"{path}/metadata")
            return GBTRegressionModel.load(path)
        finally:
            delete_folder(spark, path)


def feature_cuts(data: DataFrame, bins: int = MAX_BINS) -> list[np.ndarray]:
    """Per entry of the arrays ``x`` its distinct quantiles below the maximum: the thresholds trees may use."""
    shares = [i / bins for i in range(1, bins)]
    found = (
        data.select(F.posexplode("x").alias("feature", "value"))
        .groupBy("feature")
        .agg(F.percentile_approx("value", shares).alias("cuts"), F.min("value").alias("least"), F.max("value").alias("most"))
        .orderBy("feature")
        .collect()
    )
    return [np.array(sorted({v for v in (r.least, *r.cuts) if v < r.most})) for r in found]


def packed_rows(data: DataFrame, cuts: list[np.ndarray], mean: float) -> RDD:
    """Per partition of ``data`` its bin numbers (features x rows), residuals of the mean label, and keys."""

    def pack(batches):
        bins, labels, keys = [np.empty((len(cuts), 0), np.uint8)], [np.empty(0)], [np.empty(0, np.int64)]
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            bins.append(np.stack([np.searchsorted(c, x[:, f]).astype(np.uint8) for f, c in enumerate(cuts)]))
            labels.append(batch.column(1).to_numpy())
            keys.append(batch.column(2).to_numpy())
        packed = [np.concatenate(bins, axis=1), np.concatenate(labels) - mean, np.concatenate(keys)]
        yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in packed], ["bins", "residual", "keys"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row.bins, np.uint8).reshape(len(cuts), -1), np.frombuffer(row.residual), np.frombuffer(row.keys, np.uint64)

    return data.mapInArrow(pack, "bins binary, residual binary, keys binary").rdd.map(unpack)


def _shares(data: DataFrame, cuts: list[np.ndarray], mean: float) -> RDD:
    """One ``Share`` per partition of ``data``."""
    sizes = [len(c) + 1 for c in cuts]
    return packed_rows(data, cuts, mean).map(lambda row: Share(row[1], row[2], bundled(row[0], sizes)))

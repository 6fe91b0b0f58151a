"""Random forests grown from rows kept as small bin numbers.

The upper nodes of all trees are split together, one Spark job a level, until no node holds more
than ``ROWS_PER_NODE`` rows. Each of these nodes is then a group of rows that one task grows to the
end, so a forest takes a handful of jobs. Sums are exact, so the model doesn't depend on how rows
are dealt. A fitted forest is a few numbers per node and scores rows in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.models.boosting import draws, feature_cuts, packed_rows, residual_unit
from brickwork.session import ensure_workers_import

# A task grows nodes of up to about so many rows to the end.
ROWS_PER_NODE = 1_000_000
# Chances that a row is in a bootstrap sample at most 0, 1, 2, ... times.
BOOTSTRAP = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# Children of node i are 2i + 1 and 2i + 2. A leaf has feature -1.
NODE = np.dtype([("tree", "i4"), ("id", "i4"), ("feature", "i4"), ("threshold", "f8"), ("prediction", "f8"), ("count", "f8")])


@dataclass
class Columns:
    """Features as columns of bin numbers; those that exclude each other, such as the levels of a category, share one.

    ``features`` has the features of each column. In a shared one, number k stands for the k-th being set.
    """

    features: list[list[int]]
    sizes: list[int]

    @staticmethod
    def found(rows: RDD, sizes: list[int]) -> Columns:
        flags = [f for f, size in enumerate(sizes) if size == 2]

        def together(row) -> np.ndarray:
            on = row[0][flags].astype(np.float32)
            return (on @ on.T).astype(np.float64)

        both = rows.map(together).reduce(lambda a, b: a + b) if flags else None
        shared: list[list[int]] = []
        for i in range(len(flags)):
            free = next((s for s in shared if len(s) < 254 and not both[i, s].any()), None)
            if free is None:
                shared.append([i])
            else:
                free.append(i)
        features = [[f] for f, size in enumerate(sizes) if size != 2] + [[flags[i] for i in s] for s in shared]
        return Columns(features, [len(fs) + 1 if sizes[fs[0]] == 2 else sizes[fs[0]] for fs in features])

    @property
    def flags(self) -> np.ndarray:
        """Whether a column's numbers stand for features that are set, and not for bins of one feature."""
        return np.array([len(fs) + 1 == size for fs, size in zip(self.features, self.sizes)])

    def of(self, bins: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.features), bins.shape[1]), np.uint8)
        for column, features, flag in zip(out, self.features, self.flags):
            for k, f in enumerate(features, 1):
                column += bins[f] * np.uint8(k if flag else 1)
        return out

    def sums(self, codes: np.ndarray, slot: np.ndarray, nodes: int, weight: np.ndarray, value: np.ndarray) -> Iterator[np.ndarray]:
        """Per column the row counts and value sums by node and number (2 x nodes x numbers)."""
        for column, size in zip(codes, self.sizes):
            cell = slot * size + column
            yield np.stack([np.bincount(cell, s, nodes * size).reshape(nodes, size) for s in (weight, value)])

    def best(self, sums: Iterable[np.ndarray], least: int) -> tuple[np.ndarray, ...]:
        """Per node the count and value sum, and the gain, column and number of its best split.

        Each side of a split keeps at least ``least`` rows.
        """
        gain = None
        for c, (part, flag) in enumerate(zip(sums, self.flags)):
            whole = part.sum(axis=2, keepdims=True)
            if gain is None:
                count, total = whole[:, :, 0]
                gain, column, number = np.zeros(len(count)), np.full(len(count), -1), np.zeros(len(count), int)
            if part.shape[2] < 2:
                continue
            right = part[:, :, 1:] if flag else whole - np.cumsum(part, axis=2)[:, :, :-1]
            left = whole - right
            with np.errstate(divide="ignore", invalid="ignore"):
                found = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
            found = np.where((left[0] >= max(least, 1)) & (right[0] >= max(least, 1)), found, 0.0)
            at = found.argmax(axis=1)
            most = found[np.arange(len(at)), at]
            better = most > gain
            gain[better], column[better], number[better] = most[better], c, at[better] + int(flag)
        # Values are rounded to whole units, so less than one per row is no gain.
        column[gain <= count] = -1
        return count, total, column, number

    def to_right(self, codes: np.ndarray, column: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Whether each row goes right, by the column and number that split its node."""
        own = codes[column, np.arange(codes.shape[1])]
        return np.where(self.flags[column], own == number, own > number)


@dataclass
class Growth:
    """Settings of a forest, and what its bin numbers stand for."""

    trees: int
    depth: int
    least: int
    columns: Columns
    cuts: list[np.ndarray]
    mean: float
    unit: float

    def nodes(self, tree: int, ids: np.ndarray, count: np.ndarray, total: np.ndarray, column: np.ndarray, number: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ids), NODE)
        out["tree"], out["id"], out["count"], out["feature"] = tree, ids, count, -1
        out["prediction"] = self.mean + self.unit * total / np.maximum(count, 1)
        flags = self.columns.flags
        for i in np.flatnonzero(column >= 0):
            features = self.columns.features[column[i]]
            flag = flags[column[i]]
            f = features[number[i] - 1] if flag else features[0]
            out["feature"][i], out["threshold"][i] = f, self.cuts[f][0 if flag else number[i]]
        return out

    def sample(self, keys: np.ndarray, tree: int) -> np.ndarray:
        """How often each row is in the bootstrap sample of a tree."""
        return np.searchsorted(np.ceil(BOOTSTRAP * 2**53).astype(np.uint64), draws(keys, tree), side="right").astype(np.uint8)

    def place(self, codes: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
        """The node that each row has reached, by the splits of a tree's upper nodes."""
        at = np.zeros(codes.shape[1], np.int32)
        for i, (column, number) in sorted(splits.items()):
            rows = np.flatnonzero(at == i)
            own = codes[column][rows]
            right = own == number if self.columns.flags[column] else own > number
            at[rows] = 2 * i + 1 + right
        return at

    def upper(self, rows: RDD, count: int) -> tuple[list[np.ndarray], list[dict[int, tuple[int, int]]], list[tuple[int, int]]]:
        """Nodes split by all tasks together: these nodes, the splits of each tree, and the (tree, node) left to grow."""
        done, splits = [], [{} for _ in range(self.trees)]
        ready, large = [], [(t, 0) for t in range(self.trees)]
        if count <= ROWS_PER_NODE:
            return done, splits, large
        while large:
            wanted: dict[int, list[int]] = {}
            for t, i in large:
                wanted.setdefault(t, []).append(i)

            def summed(row, wanted=wanted, splits=splits):
                codes, value, keys = row
                for t, ids in wanted.items():
                    weight = self.sample(keys, t)
                    at = self.place(codes, splits[t])
                    slot = np.full(2 * max(ids) + 3, -1)
                    slot[ids] = np.arange(len(ids))
                    slot = slot[np.minimum(at, len(slot) - 1)]
                    mine = np.flatnonzero((slot >= 0) & (weight > 0))
                    w = weight[mine].astype(float)
                    yield t, list(self.columns.sums(codes[:, mine], slot[mine], len(ids), w, w * value[mine]))

            sums = rows.flatMap(summed).reduceByKey(lambda a, b: [x + y for x, y in zip(a, b)])
            large = []
            for t, (n, total, column, number) in sums.mapValues(lambda s: self.columns.best(s, self.least)).collect():
                ids = np.array(wanted[t])
                done.append(self.nodes(t, ids, n, total, column, number))
                for i, c, k in zip(ids.tolist(), column.tolist(), number.tolist()):
                    if c >= 0:
                        splits[t][i] = c, k
            for node in np.concatenate(done[-len(wanted) :]):
                if node["feature"] >= 0:
                    # Either child may still be large.
                    children = [(int(node["tree"]), 2 * int(node["id"]) + side) for side in (1, 2)]
                    deep = 2 * node["id"] + 2 >= 2**self.depth - 1
                    (large if node["count"] > ROWS_PER_NODE and not deep else ready).extend(children)
        return done, splits, ready

    def grow(self, tree: int, top: int, codes: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """All nodes from ``top`` down, level by level, from the rows in it."""
        out, ids = [], np.array([top])
        slot = np.zeros(len(value), np.intp)
        weight = weight.astype(float)
        value = value * weight
        for level in range(int(math.log2(top + 1)), self.depth + 1):
            if level == self.depth:
                count, total = (np.bincount(slot, s, len(ids)) for s in (weight, value))
                column = number = np.full(len(ids), -1)
            else:
                count, total, column, number = self.columns.best(self.columns.sums(codes, slot, len(ids), weight, value), self.least)
            out.append(self.nodes(tree, ids, count, total, column, number))
            split = column >= 0
            if not split.any():
                break
            keep = np.flatnonzero(split[slot])
            codes, value, weight, slot = codes[:, keep], value[keep], weight[keep], slot[keep]
            right = self.columns.to_right(codes, column[slot], number[slot])
            slot = 2 * (np.cumsum(split) - 1)[slot] + right
            ids = (2 * ids[split][:, None] + [1, 2]).ravel()
        return np.concatenate(out)


class Forest(Estimator):
    """Regression trees on bootstrap samples of the rows, with every feature considered at each split."""

    def __init__(self, featuresCol: str, labelCol: str, predictionCol: str, numTrees: int, maxDepth: int, minInstancesPerNode: int = 1, seed: int = 0):
        super().__init__()
        self.columns = featuresCol, labelCol, predictionCol
        self.trees, self.depth, self.least, self.seed = numTrees, maxDepth, minInstancesPerNode, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        spark = dataset.sparkSession
        ensure_workers_import(spark)
        features, label, prediction = self.columns
        data = dataset.select(
            vector_to_array(features).alias("x"),
            F.col(label).cast("double").alias("y"),
            F.xxhash64(F.lit(self.seed), *[F.col(c) for c in dataset.columns if c != features]).alias("key"),
        )
        stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_pop("y").alias("sd"), F.count("y").alias("labels")).first()
        if not stats.n or stats.labels < stats.n or not math.isfinite(stats.mean):
            raise ValueError("a forest needs rows, each with a finite label")
        cuts, unit = feature_cuts(data), residual_unit(stats.sd)
        cores = spark.sparkContext.defaultParallelism
        packed = packed_rows(data.repartition(cores * math.ceil(stats.n / ROWS_PER_NODE / cores)), cuts, stats.mean).persist(StorageLevel.MEMORY_AND_DISK)
        columns = Columns.found(packed, [len(c) + 1 for c in cuts])
        growth = Growth(self.trees, self.depth, self.least, columns, cuts, stats.mean, unit)
        rows = packed.map(lambda r: (columns.of(r[0]), np.rint(r[1] / unit).astype(np.int32), r[2])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upper, splits, tops = growth.upper(rows, stats.n)
            place_of = {top: i for i, top in enumerate(tops)}

            def dealt(row):
                codes, value, keys = row
                for t in range(growth.trees):
                    weight = growth.sample(keys, t)
                    at = growth.place(codes, splits[t])
                    for i in np.unique(at):
                        mine = np.flatnonzero((at == i) & (weight > 0))
                        if (t, int(i)) in place_of and len(mine):
                            yield place_of[t, int(i)], (codes[:, mine], value[mine], weight[mine])

            def grown(parts):
                found: dict[int, list] = {}
                for top, part in parts:
                    found.setdefault(top, []).append(part)
                for top, pieces in found.items():
                    yield growth.grow(*tops[top], *(np.concatenate(p, axis=-1) for p in zip(*pieces)))

            lower = rows.flatMap(dealt).partitionBy(len(tops), lambda top: top).mapPartitions(grown).collect() if tops else []
        finally:
            rows.unpersist()
            packed.unpersist()
        return ForestModel(features, prediction, np.concatenate([*upper, *lower]))


class ForestModel(Model, MLWritable, MLReadable):
    """A fitted forest: the mean of its trees."""

    def __init__(self, features: str, prediction: str, nodes: np.ndarray):
        super().__init__()
        self.columns, self.nodes = (features, prediction), nodes
        self._shared = None

    @property
    def treeWeights(self) -> list[float]:
        trees = int(self.nodes["tree"].max()) + 1
        return [1.0 / trees] * trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        ensure_workers_import(spark)
        if self._shared is None:
            trees, size = len(self.treeWeights), int(self.nodes["id"].max()) + 1
            feature, number = np.full((trees, size), -1, np.int16), np.zeros((trees, size))
            at = self.nodes["tree"], self.nodes["id"]
            feature[at] = self.nodes["feature"]
            number[at] = np.where(self.nodes["feature"] >= 0, self.nodes["threshold"], self.nodes["prediction"])
            self._shared = spark.sparkContext.broadcast((feature, number))
        shared = self._shared

        @F.arrow_udf("double")
        def score(x: pa.Array) -> pa.Array:
            if not len(x):
                return pa.array([], pa.float64())
            return pa.array(mean_of_trees(*shared.value, x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)))

        features, prediction = self.columns
        return dataset.withColumn(prediction, score(vector_to_array(features)))

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


def mean_of_trees(feature: np.ndarray, number: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The mean prediction of each row of ``x``. Nodes have a feature and threshold, or -1 and a prediction."""
    out = np.zeros(len(x))
    for own, numbers in zip(feature, number):
        at, moving = np.zeros(len(x), np.intp), np.arange(len(x))
        while True:
            f = own[at[moving]]
            moving, f = moving[f >= 0], f[f >= 0]
            if not len(moving):
                break
            node = at[moving]
            at[moving] = 2 * node + 2 - (x[moving, f] <= numbers[node])
        out += numbers[at]
    return out / len(feature)


class ForestWriter(MLWriter):
    """Saves the nodes in the columns that MLlib has for its trees."""

    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(self.model, path, spark, extraMetadata={"columns": list(self.model.columns)})
        nodes = spark.createDataFrame(pa.table({name: np.ascontiguousarray(self.model.nodes[name]) for name in NODE.names}))
        child = [F.when(F.col("feature") >= 0, 2 * F.col("id") + side).otherwise(-1) for side in (1, 2)]
        split = F.struct(F.col("feature").alias("featureIndex"), F.array("threshold").alias("leftCategoriesOrThreshold"))
        data = F.struct("id", "prediction", F.array("count").alias("impurityStats"), child[0].alias("leftChild"), child[1].alias("rightChild"), split.alias("split"))
        nodes.select(F.col("tree").alias("treeID"), data.alias("nodeData")).write.parquet(f"{path}/data")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        split = "nodeData.split"
        table = spark.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"), "nodeData.id", f"{split}.featureIndex", F.col(f"{split}.leftCategoriesOrThreshold")[0], "nodeData.prediction",
            F.col("nodeData.impurityStats")[0],
        ).toArrow()
        nodes = np.empty(table.num_rows, NODE)
        for name, column in zip(NODE.names, table.columns):
            nodes[name] = column.to_numpy()
        model = ForestModel(*metadata["columns"], nodes)
        model._resetUid(metadata["uid"])
        return model

"""Regressors on encoded features, saved with their encoding.

Every fitted model is a ``PipelineModel`` of three stages: the encoding as a
``SQLTransformer``, a ``VectorAssembler`` that skips rows with a missing feature, and
the regressor. Reloading it reproduces the same predictions on raw prepared rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.models.boosting import BoostedTrees
from brickwork.models.encoding import TARGET, Encoding
from brickwork.models.forest import Forest
from brickwork.session import path_exists

MODEL_KINDS = ("ols", "lasso", "random_forest", "boosted_trees")
SEED = 42

# Forest: 100 trees, depth 15, at least 20 rows per leaf, every feature at every split.
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 20}
# Boosting: 200 rounds of depth-6 trees, learning rate 0.1, 80% of rows and features per round.
BOOSTING_ROUNDS = 200
BOOSTING_DEPTH = 6
LEARNING_RATE = 0.1
ROW_FRACTION = 0.8
FEATURE_FRACTION = 0.8


def regressor(kind: str, alpha: float | None = None, **overrides):
    """The estimator of a model kind, reading ``features`` and writing ``predicted_log_price``."""
    common = {"featuresCol": "features", "labelCol": TARGET, "predictionCol": "predicted_log_price"}
    if kind == "ols":
        # The normal-equation solver aggregates X'X in one pass over the rows; on a singular
        # one-hot design its Cholesky step falls back to quasi-Newton on those statistics.
        return LinearRegression(regParam=0.0, solver="normal", maxIter=500, tol=1e-10, **common, **overrides)
    if kind == "lasso":
        return LinearRegression(
            regParam=alpha or 0.0, elasticNetParam=1.0, standardization=False, maxIter=1000, tol=1e-10, **common, **overrides
        )
    if kind == "random_forest":
        return Forest(**{"seed": SEED, **FOREST_PARAMS, **overrides}, **common)
    if kind == "boosted_trees":
        params = {
            "maxIter": BOOSTING_ROUNDS,
            "maxDepth": BOOSTING_DEPTH,
            "stepSize": LEARNING_RATE,
            "subsamplingRate": ROW_FRACTION,
            "featureFraction": FEATURE_FRACTION,
            "seed": SEED,
        }
        params.update(overrides)
        return BoostedTrees(**params, **common)
    raise ValueError(f"unknown model kind {kind}")


def fit(train: DataFrame, encoding: Encoding, estimator) -> PipelineModel:
    return Pipeline(stages=[encoding.transformer(), encoding.assembler(), estimator]).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input rows plus ``predicted_log_price`` and ``predicted_price``.

    Rows with a missing number are left out unless the model's encoding fills it.
    """
    out = model.transform(df)
    helper = [c for c in out.columns if c.startswith("__f")] + ["features"]
    return out.drop(*helper).withColumn("predicted_price", F.exp("predicted_log_price"))


@dataclass
class SavedModel:
    model: PipelineModel
    encoding: Encoding
    info: dict


class ModelStore:
    """Models saved as ``<root>/<kind>_<feature set>`` with their encoding and fit details.

    A saved model is never changed in place, so loaded models are kept per path for the
    life of the process: reloading a 200-tree ensemble rebuilds every node on the driver.
    """

    _loaded: dict[str, SavedModel] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/meta/_SUCCESS")

    def save(self, name: str, model: PipelineModel, encoding: Encoding, info: dict | None = None) -> None:
        model.write().overwrite().save(f"{self.path(name)}/pipeline")
        meta = self.spark.createDataFrame([(encoding.to_json(), json.dumps(info or {}))], "encoding string, info string")
        meta.coalesce(1).write.mode("overwrite").json(f"{self.path(name)}/meta")
        self._loaded[self.path(name)] = SavedModel(model, encoding, info or {})

    def load(self, name: str) -> SavedModel:
        path = self.path(name)
        if path not in self._loaded:
            meta = self.spark.read.json(f"{path}/meta").first()
            self._loaded[path] = SavedModel(PipelineModel.load(f"{path}/pipeline"), Encoding.from_json(meta.encoding), json.loads(meta.info))
        return self._loaded[path]


def regression_metrics(pred: DataFrame) -> DataFrame:
    """MAE and RMSE in pounds (after ``exp``), R2 on the log scale, and the row count."""
    err = F.col("predicted_price") - F.col("price")
    return pred.agg(
        F.avg(F.abs(err)).alias("mae_gbp"),
        F.sqrt(F.avg(err * err)).alias("rmse_gbp"),
        (1 - F.sum((F.col(TARGET) - F.col("predicted_log_price")) ** 2) / (F.count(F.lit(1)) * F.var_pop(TARGET))).alias("r2"),
        F.count(F.lit(1)).alias("n_test"),
    )

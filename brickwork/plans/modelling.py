"""Named modelling jobs: preparation, fitting, comparison, validation, explanation, valuation.

Fitted models are saved once per input folder (``<kind>_<feature set>`` plus study
variants) and reloaded by later jobs, so explaining or applying the best model never
refits it. Only model parameters and small statistics reach the driver; fitting,
scoring and attribution run as Spark jobs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from brickwork.functions.labels import base_feature_name, feature_label
from brickwork.models import fit as M
from brickwork.models import lasso
from brickwork.models.encoding import FEATURE_SETS, TARGET, Encoding, fit_encoding
from brickwork.models.treeshap import ensemble_shap, load_ensemble
from brickwork.operators import comparables, prepare, ratios, sampling
from brickwork.operators.quantiles import exact_quantiles, kth_smallest
from brickwork.plans import pipeline as P
from brickwork.plans.workspace import Workspace
from brickwork.session import ensure_workers_import
from brickwork.sources.indicators import DEFAULT_FIELDS
from brickwork.sources.sinks import write_csv_report

BEST = ("boosted_trees", "C")
FALLBACK = ("random_forest", "C")
START_YEAR = 2015
GRID_SCHEMA = "model string, feature_set string, mae_gbp double, rmse_gbp double, r2 double, n_train bigint, n_test bigint"
GRID_COLUMNS = ("model", "feature_set", "mae_gbp", "rmse_gbp", "r2", "n_train", "n_test")


# Training data per partition when fitting. Learners that iterate run many short Spark jobs, so
# small tables are fitted in few partitions; others are encoded and scanned by all cores.
FIT_PARTITION_BYTES = 4 * 1024 * 1024


def sized_for_fitting(train: DataFrame) -> DataFrame:
    """``train`` in about one partition per ``FIT_PARTITION_BYTES`` of its rows, never more
    partitions than it has.

    The estimate is rows x columns x 8 bytes.
    """
    rows = train.count()
    wanted = max(1, math.ceil(rows * len(train.columns) * 8 / FIT_PARTITION_BYTES))
    current = train.rdd.getNumPartitions()
    return train.coalesce(wanted) if wanted < current else train


# Independent model fits submitted at once, as MLlib's tuning ``parallelism`` does: each
# fit runs many small Spark jobs one after another, so concurrent fits fill the executors.
FIT_PARALLELISM = 6


def fit_concurrently(fits: list) -> list:
    """Results of the zero-argument ``fits`` in order, run from up to ``FIT_PARALLELISM`` threads.

    Stages the fits share must already be written, so no two threads build one stage.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.util import inheritable_thread_target

    if len(fits) <= 1:
        return [f() for f in fits]
    with ThreadPoolExecutor(max_workers=min(FIT_PARALLELISM, len(fits))) as pool:
        return list(pool.map(lambda f: inheritable_thread_target(f)(), fits))


class Modelling:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.ws = Workspace(spark, tables_dir)
        self.store = M.ModelStore(spark, self.ws.path("models"))

    # Tables -------------------------------------------------------------------------------

    def prepared(self, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
        name = "prepared" if (lower, upper) == (0.01, 0.99) else f"prepared_{int(lower * 100)}_{int(upper * 100)}"

        def build():
            trimmed = sampling.trim_quantiles(P.features(self.ws), lower, upper, START_YEAR)
            return prepare.prepare_model_table(trimmed)

        return self.ws.stage(name, build, ["year"], P.FEATURE_COLUMNS)

    def split(self, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
        return sampling.with_split(self.prepared(lower, upper))

    # Models -------------------------------------------------------------------------------

    def fit_variant(self, name: str, kind: str, feature_set: str, train: DataFrame, **overrides) -> M.SavedModel:
        """Load a saved model, or fit it on ``train`` (encoding fitted on those rows) and save it."""
        if self.store.has(name):
            return self.store.load(name)
        train = sized_for_fitting(train).cache()
        enc = fit_encoding(train, feature_set)
        # Only plain least squares is fitted on, and scores, complete rows alone.
        enc.fill_missing = kind != "ols"
        info: dict = {"kind": kind, "feature_set": feature_set}
        alpha = None
        if kind == "lasso":
            alpha, grid, errors = self.choose_lasso_alpha(train, enc)
            info.update({"alpha": alpha, "alpha_max": float(grid[0])})
        model = M.fit(train, enc, M.regressor(kind, alpha=alpha, **overrides))
        used = enc.transformer().transform(train)
        info["n_train"] = enc.assembler().transform(used).count()
        self.store.save(name, model, enc, info)
        train.unpersist()
        return self.store.load(name)

    def choose_lasso_alpha(self, train: DataFrame, enc: Encoding, folds: int = 3):
        data = sampling.with_folds(train, folds, salt="lasso").select(
            enc.feature_array().alias("x"), F.col(TARGET).alias("y"), "fold"
        )
        stats = lasso.fold_statistics(data, "x", "y", "fold", len(enc.names))
        return lasso.choose_alpha(stats)

    def model(self, kind: str, feature_set: str) -> M.SavedModel:
        train = self.split().where(~F.col("is_test"))
        return self.fit_variant(f"{kind}_{feature_set}", kind, feature_set, train)

    def best(self) -> tuple[str, M.SavedModel]:
        for kind, fs in (BEST, FALLBACK):
            name = f"{kind}_{fs}"
            if self.store.has(name):
                return name, self.store.load(name)
        return f"{BEST[0]}_{BEST[1]}", self.model(*BEST)

    def test_rows(self) -> DataFrame:
        return self.split().where(F.col("is_test"))

    def predictions(self, kind: str, feature_set: str) -> DataFrame:
        saved = self.model(kind, feature_set)
        return M.predict(saved.model, self.test_rows())


def _m(spark: SparkSession, tables_dir: str) -> Modelling:
    return Modelling(spark, tables_dir)


def score_all(saved: M.SavedModel, df: DataFrame) -> DataFrame:
    """Every input row with ``predicted_log_price`` (null when a feature is missing)."""
    stages = saved.model.stages
    n = len(saved.encoding.names)
    cols = [f"__f{i}" for i in range(n)]
    out = stages[0].transform(df)
    out = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(out)
    out = stages[2].transform(out)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return out.withColumn("predicted_log_price", F.when(complete, F.col("predicted_log_price"))).drop(*cols, "features")


# Preparation ----------------------------------------------------------------------------------


def prepare_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, forward-filled, group-median imputed modelling table, written once for all models."""
    return _m(spark, tables_dir).prepared()


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 80/20 assignment of each prepared sale, fixed by transaction."""
    return _m(spark, tables_dir).split().select("transaction_id", "is_test")


def encode_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded features of every prepared sale for each feature set, fitted on training rows."""
    m = _m(spark, tables_dir)
    rows = m.split()
    train = rows.where(~F.col("is_test"))
    out = None
    for fs in FEATURE_SETS:
        enc = fit_encoding(train, fs)
        part = rows.select(
            "transaction_id",
            "is_test",
            F.lit(fs).alias("feature_set"),
            enc.feature_array().alias("features"),
            F.array(*[F.lit(n) for n in enc.names]).alias("names"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Fits -------------------------------------------------------------------------------------------


def _fit_query(kind: str):
    def job(spark: SparkSession, tables_dir: str, feature_set: str = "C") -> DataFrame:
        return _m(spark, tables_dir).predictions(kind, feature_set).select(
            "transaction_id", "predicted_log_price", "predicted_price"
        )

    return job


fit_ols = _fit_query("ols")
fit_ols.__doc__ = "Least squares with intercept on log price; predictions for test sales."
fit_lasso_cv = _fit_query("lasso")
fit_lasso_cv.__doc__ = "L1-penalised least squares, penalty by 3-fold cross-validation; test predictions."
fit_random_forest = _fit_query("random_forest")
fit_random_forest.__doc__ = "Random forest of 100 trees on log price; test predictions."
fit_boosted_trees = _fit_query("boosted_trees")
fit_boosted_trees.__doc__ = "Gradient-boosted trees, 200 rounds of depth 6; test predictions."


def train_model_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of four model kinds on three feature sets; also written as a CSV report.

    The metrics are written as a stage beside the saved models, so the comparison, pivot
    and improvement reports read them instead of rescoring twelve models.
    """
    m = _m(spark, tables_dir)

    def build() -> DataFrame:
        m.split()
        pairs = [(kind, fs) for kind in M.MODEL_KINDS for fs in FEATURE_SETS]
        scored = fit_concurrently([lambda kind=kind, fs=fs: tested(m.model(kind, fs), m.test_rows()) for kind, fs in pairs])
        rows = []
        for (kind, fs), (saved, r) in zip(pairs, scored):
            rows.append((kind, fs, r.mae_gbp, r.rmse_gbp, r.r2, int(saved.info.get("n_train", 0)), int(r.n_test)))
        return spark.createDataFrame(rows, GRID_SCHEMA)

    fresh = not m.ws.has("model_grid")
    out = m.ws.stage("model_grid", build, columns=GRID_COLUMNS)
    if fresh:
        write_csv_report(out, m.ws.path("reports/model_comparison"))
    return out


def model_comparison_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric as a model by feature-set table."""
    grid = train_model_grid(spark, tables_dir)
    long = grid.unpivot(["model", "feature_set"], ["mae_gbp", "rmse_gbp", "r2"], "metric", "value")
    wide = long.groupBy("model", "metric").pivot("feature_set", list(FEATURE_SETS)).agg(F.first("value"))
    return wide.select("model", "metric", *[F.col(fs).alias(fs.lower()) for fs in FEATURE_SETS])


def pairwise_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, MAE improvement and R2 gain from A to B and from B to C."""
    grid = train_model_grid(spark, tables_dir)
    steps = [("A_to_B", "A", "B"), ("B_to_C", "B", "C")]
    out = None
    for step, old, new in steps:
        o = grid.where(F.col("feature_set") == old).select("model", F.col("mae_gbp").alias("mae_old"), F.col("r2").alias("r2_old"))
        n = grid.where(F.col("feature_set") == new).select("model", F.col("mae_gbp").alias("mae_new"), F.col("r2").alias("r2_new"))
        part = o.join(n, "model").select(
            "model",
            F.lit(step).alias("step"),
            ((F.col("mae_old") - F.col("mae_new")) / F.col("mae_old") * 100).alias("mae_improvement_pct"),
            (F.col("r2_new") - F.col("r2_old")).alias("r2_gain"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Validation studies ------------------------------------------------------------------------------


def tested(saved: M.SavedModel, rows: DataFrame) -> tuple[M.SavedModel, Row]:
    """The model with its errors on ``rows``."""
    return saved, M.regression_metrics(M.predict(saved.model, rows)).first()


def _boosted(m: Modelling, name: str, train: DataFrame) -> M.SavedModel:
    return m.fit_variant(name, BEST[0], BEST[1], train)


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated log-scale R2 of the boosted model, with mean and population std."""
    m = _m(spark, tables_dir)
    rows = sampling.with_folds(m.prepared(), folds, salt="cv")

    def fold(k: int) -> tuple[M.SavedModel, Row]:
        return tested(_boosted(m, f"boosted_trees_C_cv{k}", rows.where(F.col("fold") != k)), rows.where(F.col("fold") == k))

    found = fit_concurrently([lambda k=k: fold(k) for k in range(1, folds + 1)])
    scores = [(str(k), r.r2) for k, (_, r) in enumerate(found, 1)]
    values = np.array([s for _, s in scores], dtype=float)
    scores += [("mean", float(values.mean())), ("std", float(values.std()))]
    return spark.createDataFrame(scores, "fold string, r2 double")


LEARNING_FRACTIONS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 1.00)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-model test accuracy on nested training subsets of growing size."""
    m = _m(spark, tables_dir)
    train = sampling.with_draw(m.split().where(~F.col("is_test")), "_draw", "curve")
    test = m.test_rows()
    def fit(frac: float) -> M.SavedModel:
        if frac >= 1.0:
            return m.model(*BEST)
        return _boosted(m, f"boosted_trees_C_lc{int(round(frac * 100))}", train.where(F.col("_draw") < frac).drop("_draw"))

    scored = fit_concurrently([lambda frac=frac: tested(fit(frac), test) for frac in LEARNING_FRACTIONS])
    rows = []
    for frac, (saved, r) in zip(LEARNING_FRACTIONS, scored):
        rows.append((frac, int(saved.info.get("n_train", 0)), r.r2, r.mae_gbp))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, r2 double, mae_gbp double")


TRIM_CUTOFFS = ((1.0, 99.0), (2.0, 98.0), (5.0, 95.0))


def outlier_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows and boosted-model accuracy for each price-trimming cut-off."""
    m = _m(spark, tables_dir)
    splits = [m.split(lo / 100, hi / 100) for lo, hi in TRIM_CUTOFFS]

    def fit(lo: float, hi: float, split: DataFrame) -> M.SavedModel:
        if (lo, hi) == (1.0, 99.0):
            return m.model(*BEST)
        return _boosted(m, f"boosted_trees_C_trim{int(lo)}_{int(hi)}", split.where(~F.col("is_test")))

    scored = fit_concurrently(
        [lambda c=c, split=split: tested(fit(*c, split), split.where(F.col("is_test"))) for c, split in zip(TRIM_CUTOFFS, splits)]
    )
    rows = []
    for (lo, hi), (_, r) in zip(TRIM_CUTOFFS, scored):
        rows.append((lo, hi, m.prepared(lo / 100, hi / 100).count(), r.mae_gbp, r.r2))
    return spark.createDataFrame(rows, "lower_pct double, upper_pct double, n_rows bigint, mae_gbp double, r2 double")


def temporal_validation(spark: SparkSession, tables_dir: str, last_train_year: int = 2022) -> DataFrame:
    """Random 80/20 holdout against training up to ``last_train_year`` and testing on later years."""
    m = _m(spark, tables_dir)
    rows = []
    prepared = m.prepared()
    m.split()
    early, late = prepared.where(F.col("year") <= last_train_year), prepared.where(F.col("year") > last_train_year)
    scored = fit_concurrently(
        [lambda: tested(m.model(*BEST), m.test_rows()), lambda: tested(_boosted(m, "boosted_trees_C_temporal", early), late)]
    )
    for split, (saved, r) in zip(("random", "temporal"), scored):
        rows.append((split, int(saved.info.get("n_train", 0)), int(r.n_test), r.r2, r.mae_gbp))
    return spark.createDataFrame(rows, "split string, n_train bigint, n_test bigint, r2 double, mae_gbp double")


def prediction_intervals(spark: SparkSession, tables_dir: str, level: float = 0.9, calibration: float = 0.25) -> DataFrame:
    """Split-conformal intervals in pounds from log-scale residuals of a calibration set."""
    m = _m(spark, tables_dir)
    train = sampling.with_draw(m.split().where(~F.col("is_test")), "_draw", "calibration")
    saved = _boosted(m, "boosted_trees_C_conformal", train.where(F.col("_draw") >= calibration).drop("_draw"))
    cal = M.predict(saved.model, train.where(F.col("_draw") < calibration)).select(
        F.abs(F.col(TARGET) - F.col("predicted_log_price")).alias("r")
    ).cache()
    n_cal = cal.count()
    k = min(n_cal, math.ceil((n_cal + 1) * level))
    # The k-th smallest residual, found without gathering every distinct residual.
    q = kth_smallest(cal, "r", k)
    cal.unpersist()
    pred = M.predict(saved.model, m.test_rows())
    lo = F.exp(F.col("predicted_log_price") - q)
    hi = F.exp(F.col("predicted_log_price") + q)
    widths = pred.select(F.when(F.col("price").between(lo, hi), 1.0).otherwise(0.0).alias("inside"), (hi - lo).alias("width")).cache()
    median_width = exact_quantiles(widths, ["width"], [0.5])["width"][0]
    out = widths.agg(
        F.lit(level).alias("nominal"),
        F.avg("inside").alias("coverage"),
        F.avg("width").alias("mean_width_gbp"),
        F.lit(median_width).cast("double").alias("median_width_gbp"),
    )
    out = spark.createDataFrame([out.first()], out.schema)
    widths.unpersist()
    return out


def partial_dependence(spark: SparkSession, tables_dir: str, feature: str = "floor_area", points: int = 20) -> DataFrame:
    """Mean prediction with one feature forced to each of 20 values between its 5th and 95th percentiles."""
    m = _m(spark, tables_dir)
    saved = m.model(*BEST)
    train = m.split().where(~F.col("is_test"))
    lo, hi = train.agg(F.percentile(feature, [0.05, 0.95])).first()[0]
    grid = [float(v) for v in np.linspace(lo, hi, points)]
    forced = m.test_rows().withColumn("grid_value", F.explode(F.array(*[F.lit(v) for v in grid])))
    forced = forced.withColumn(feature, F.col("grid_value"))
    pred = M.predict(saved.model, forced)
    return pred.groupBy("grid_value").agg(
        F.avg("predicted_log_price").alias("mean_predicted_log_price"),
        F.avg("predicted_price").alias("mean_predicted_price"),
    ).select(F.lit(feature).alias("feature"), "grid_value", "mean_predicted_log_price", "mean_predicted_price")


# Explanation -------------------------------------------------------------------------------------


def _attribute(spark: SparkSession, saved: M.SavedModel, pipeline_path: str, rows: DataFrame, key: str, raw: list[str]) -> DataFrame:
    """Long-form Shapley attributions of ``rows``: key, feature, value, attribution, base_value, raw_value."""
    enc = saved.encoding
    names = enc.names
    n = len(names)
    ensemble = load_ensemble(spark, pipeline_path, saved.model.stages[2], n)
    base = ensemble.expected_value()
    ensure_workers_import(spark)
    shared = spark.sparkContext.broadcast(ensemble)
    encoded = saved.model.stages[1].transform(saved.model.stages[0].transform(rows))
    numeric_inputs = [c for c, _, _ in enc.numeric]
    raw_cols = [c for c in raw if c in rows.columns]
    data = encoded.select(
        F.col(key).cast("string").alias("_key"),
        vector_to_array("features").alias("x"),
        *[F.col(c).cast("double").alias(f"_raw_{c}") for c in raw_cols],
    )
    raw_index = {f"num__{c}": f"_raw_{c}" for c in numeric_inputs if c in raw_cols}

    raw_of = {j: raw_index[name] for j, name in enumerate(names) if name in raw_index}

    def explain(batches):
        ens = shared.value
        for batch in batches:
            rows = batch.num_rows
            x = batch.column("x").flatten().to_numpy().reshape(rows, n)
            raw_vals = np.full((rows, n), np.nan)
            for j, col in raw_of.items():
                raw_vals[:, j] = batch.column(col).to_numpy(zero_copy_only=False)
            columns = {
                "key": batch.column("_key").take(pa.array(np.repeat(np.arange(rows), n))),
                "feature": pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(n), rows))),
                "value": x.ravel(),
                "attribution": ensemble_shap(ens, x).ravel(),
                "base_value": np.full(rows * n, base),
                "raw_value": raw_vals.ravel(),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "key string, feature string, value double, attribution double, base_value double, raw_value double"
    out = data.mapInArrow(explain, schema)
    return out.withColumn("raw_value", F.when(~F.isnan("raw_value"), F.col("raw_value")))


def _attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    name, saved = m.best()

    def build():
        return _attribute(spark, saved, f"{m.store.path(name)}/pipeline", m.test_rows(), "transaction_id", [c for c, _, _ in saved.encoding.numeric])

    return m.ws.stage(f"attributions_{name}", build)


def tree_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test sale and encoded feature: path-dependent tree Shapley value and the model's base value."""
    return _attributions(spark, tables_dir).select(
        F.col("key").alias("transaction_id"), "feature", "value", "attribution", "base_value"
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute attribution per encoded feature, ranked."""
    agg = _attributions(spark, tables_dir).groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # One row per encoded feature, so this window is small.
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w))


# Base-name fragments of each importance category, checked in this order.
CATEGORY_TERMS = (
    ("Structural", ("property_type", "duration_label", "floor_area", "num_rooms", "energy_rating", "construction_age_band", "is_new_build", "year", "quarter")),
    ("Demographic", ("population_density", "population_growth_pct", "median_age", "net_migration_total", "housing_pressure_index")),
    ("Macro", ("base_rate_pct", "cpi_yoy_pct", "median_household_income", "unemployment_rate", "net_additions", "gva_total_millions")),
)


def category_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importance summed into structural, demographic and macro categories."""
    imp = feature_importance(spark, tables_dir)
    base = base_feature_name(F.col("feature"))
    category = None
    for name, terms in CATEGORY_TERMS:
        cond = F.lit(False)
        for t in terms:
            cond = cond | base.contains(t)
        category = F.when(cond, name) if category is None else category.when(cond, name)
    # Neither this nor the join asks for a category, as Spark would then work it out for every attribution first.
    sums = imp.groupBy(category.alias("category")).agg(F.sum("mean_abs_attribution").alias("importance"))
    names = spark.createDataFrame([(c,) for c, _ in CATEGORY_TERMS], "category string")
    return names.join(sums, names.category.eqNullSafe(sums.category), "left").select(names.category, F.coalesce("importance", F.lit(0.0)).alias("importance"))


def rows_at_positions(df: DataFrame, order: str, pick) -> DataFrame | None:
    """Rows of ``df`` at the 0-based positions ``pick(n)`` in ``order`` order, with ``position``.

    The sort range-partitions the rows; each sorted partition numbers its own rows and
    only one count per partition reaches the driver, which turns the wanted positions
    into (partition, row number) pairs. The numbered table is checkpointed so both passes
    see the same partitions. None when ``df`` is empty.
    """
    ranked = (
        df.orderBy(order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1)
        .checkpoint()
    )
    sizes = sorted((r._part, r.n) for r in ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(size for _, size in sizes)
    if n == 0:
        return None
    wanted, start = [], 0
    targets = pick(n)
    for part, size in sizes:
        wanted += [(part, pos - start, pos) for pos in targets if start <= pos < start + size]
        start += size
    keys = df.sparkSession.createDataFrame(wanted, "_part int, _row int, position bigint")
    return ranked.join(F.broadcast(keys), ["_part", "_row"]).drop("_part", "_row")


def representative_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributions of the test sales at positions 0, n/4, n/2, 3n/4 and n-1 by transaction id."""
    attr = _attributions(spark, tables_dir)
    chosen = rows_at_positions(
        attr.select(F.col("key").alias("transaction_id")).distinct(),
        "transaction_id",
        lambda n: sorted({0, n // 4, n // 2, (3 * n) // 4, n - 1}),
    )
    if chosen is None:
        return spark.createDataFrame([], "position bigint, transaction_id string, feature string, value double, attribution double, base_value double")
    # Five sales at most. Repeated test rows of one transaction give identical attributions; one
    # representative each.
    own = attr.join(F.broadcast(chosen), F.col("key") == F.col("transaction_id"))
    return own.groupBy("position", "transaction_id", "feature").agg(
        F.first("value").alias("value"), F.first("attribution").alias("attribution"), F.first("base_value").alias("base_value")
    )


def attribution_dependence(
    spark: SparkSession, tables_dir: str, features: tuple[str, ...] = ("floor_area", "base_rate_pct", "population_density")
) -> DataFrame:
    """Prepared (unencoded) value beside encoded value and attribution for chosen features."""
    attr = _attributions(spark, tables_dir)
    return attr.where(base_feature_name(F.col("feature")).isin(*features)).select(
        F.col("key").alias("transaction_id"), "feature", "raw_value", "value", "attribution"
    )


# Valuation ----------------------------------------------------------------------------------------

REQUEST_TYPES = ("D", "S", "T", "F")
RATINGS = ("A", "B", "C", "D", "E", "F", "G")
# Values fixed for every valuation request.
REQUEST_CONSTANTS = {
    "duration_label": "Freehold",
    "construction_age_band": "England and Wales: 1991-2002",
    "is_new_build": 0,
    "year": 2024,
    "quarter": 1,
}


def complete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with regional defaults and constants, each flagged valid or given a reason."""
    m = _m(spark, tables_dir)
    from brickwork.sources import tables as T

    requests = m.ws.table(T.REQUESTS)
    defaults = P.region_defaults_doc(m.ws).withColumn("_known", F.lit(True))
    joined = requests.join(F.broadcast(defaults), requests.region == defaults.region_name, "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_region")
        .when(~F.coalesce(F.col("property_type").isin(*REQUEST_TYPES), F.lit(False)), "bad_type")
        .when(~F.coalesce(F.col("floor_area").between(10, 500), F.lit(False)), "bad_area")
        .when(~F.coalesce(F.col("num_rooms").between(1, 20), F.lit(False)), "bad_rooms")
        .when(~F.coalesce(F.col("energy_rating").isin(*RATINGS), F.lit(False)), "bad_rating")
    )
    return joined.select(
        "request_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "property_type",
        F.col("floor_area").cast("double"),
        F.col("num_rooms").cast("int"),
        "energy_rating",
        "region",
        F.lit(REQUEST_CONSTANTS["duration_label"]).alias("duration_label"),
        F.lit(REQUEST_CONSTANTS["construction_age_band"]).alias("construction_age_band"),
        F.lit(REQUEST_CONSTANTS["is_new_build"]).alias("is_new_build"),
        F.lit(REQUEST_CONSTANTS["year"]).alias("year"),
        F.lit(REQUEST_CONSTANTS["quarter"]).alias("quarter"),
        *[F.col(f) for f in DEFAULT_FIELDS],
    )


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid request the five recent sales of its region and type closest in floor area."""
    recent = comparables.recent_sales(P.matched(_m(spark, tables_dir).ws))
    return comparables.comparable_sales(complete_requests(spark, tables_dir).where("valid"), recent)


def _request_inputs(saved: M.SavedModel, requests: DataFrame) -> DataFrame:
    """Requests with every model input; numeric inputs a request lacks take the training mean."""
    out = requests
    for c, mean, _ in saved.encoding.numeric:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(mean).cast("double"))
    return out


def _unseen(enc: Encoding) -> F.Column:
    items = []
    for c, levels in enc.categorical:
        known = [lv for lv in levels if lv is not None]
        seen = F.when(F.col(c).isNull(), F.lit(None in levels)).otherwise(F.col(c).isin(*known) if known else F.lit(False))
        items.append(F.when(~seen, F.concat(F.lit(f"cat__{c}_"), F.coalesce(F.col(c), F.lit("nan")))))
    return F.array_sort(F.filter(F.array(*items), lambda v: v.isNotNull()))


def value_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price of every request (null when invalid), its text, and unseen category levels."""
    m = _m(spark, tables_dir)
    _, saved = m.best()
    req = _request_inputs(saved, complete_requests(spark, tables_dir))
    scored = score_all(saved, req)
    price = F.when(F.col("valid"), F.exp("predicted_log_price"))
    return scored.select(
        "request_id",
        price.alias("predicted_price"),
        F.when(price.isNotNull(), F.concat(F.lit("GBP "), F.format_number(price, 0))).alias("price_text"),
        _unseen(saved.encoding).alias("unseen_levels"),
    )


def top_drivers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five features moving each valid valuation most, with label, direction and share."""
    m = _m(spark, tables_dir)
    name, saved = m.best()
    req = _request_inputs(saved, complete_requests(spark, tables_dir)).where(F.col("valid"))
    attr = _attribute(spark, saved, f"{m.store.path(name)}/pipeline", req, "request_id", [])
    # Each window partition is one request's encoded features.
    w = Window.partitionBy("key").orderBy(F.abs("attribution").desc(), F.col("feature"))
    top = attr.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    biggest = F.max(F.abs("attribution")).over(Window.partitionBy("key"))
    return top.select(
        F.col("key").cast("bigint").alias("request_id"),
        F.col("rank").cast("int"),
        "feature",
        feature_label(F.col("feature")).alias("label"),
        "attribution",
        F.when(F.col("attribution") > 0, "up").otherwise("down").alias("direction"),
        F.round(F.try_divide(100 * F.abs("attribution"), biggest)).cast("int").alias("share_pct"),
    )


def revalue_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared sale valued by the saved best model, with price over predicted price."""
    m = _m(spark, tables_dir)
    _, saved = m.best()
    scored = score_all(saved, m.prepared())
    predicted = F.exp("predicted_log_price")
    return scored.select(
        "transaction_id", "price", predicted.alias("predicted_price"), F.try_divide(F.col("price"), predicted).alias("ratio")
    )


def valuation_ratio_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the boosted-tree model values test sales across regions and property types."""
    m = _m(spark, tables_dir)
    columns = ("region_name", "property_type", "price", "predicted_price")
    return ratios.ratio_study(m.ws.stage("valued_test_sales", lambda: m.predictions("boosted_trees", "C").select(*columns)))

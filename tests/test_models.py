"""Tree attributions, the lasso path, and the feature encoding."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickwork.models import lasso
from brickwork.models.encoding import fit_encoding
from brickwork.models.fit import fit, predict, regressor


def _cond_expectation(tree, x, subset, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    l, r = tree.left[node], tree.right[node]
    if f in subset:
        return _cond_expectation(tree, x, subset, l if x[f] <= tree.threshold[node] else r)
    return (tree.cover[l] * _cond_expectation(tree, x, subset, l) + tree.cover[r] * _cond_expectation(tree, x, subset, r)) / tree.cover[node]


def _brute_shapley(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (_cond_expectation(tree, x, set(s) | {i}) - _cond_expectation(tree, x, set(s)))
    return phi


def test_lasso_path_is_optimal_where_columns_depend_on_each_other():
    rng = np.random.default_rng(1)
    kinds = [np.eye(k)[rng.integers(0, k, 2_000)] for k in (9, 5, 3)]
    x = np.hstack([*kinds, rng.normal(size=(2_000, 4)), np.ones((2_000, 1))])
    x = np.hstack([x, x[:, :1] + x[:, 18:19], x[:, 19:20] + 1e-4 * rng.normal(size=(2_000, 1))])
    y = x @ rng.normal(size=x.shape[1]) + rng.normal(size=2_000)
    s = lasso.FoldStats(2_000.0, x.sum(0), y.sum(), x.T @ x, x.T @ y, y @ y)
    penalties = np.geomspace(lasso.alpha_max(s), lasso.alpha_max(s) / 1_000, 100)
    for penalty, (w, b) in zip(penalties, lasso.lasso_path(s, penalties), strict=True):
        slope = (x - x.mean(0)).T @ (y - x @ w - b) / 2_000
        assert np.all(np.abs(slope) <= penalty * (1 + 1e-6))
        assert np.allclose(slope[w != 0], penalty * np.sign(w[w != 0]), rtol=1e-6)


def test_lasso_path_limits():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4))
    y = 1.0 + x @ np.array([2.0, 0.0, -1.0, 0.5]) + rng.normal(size=500) * 0.1
    s = lasso.FoldStats(500.0, x.sum(0), y.sum(), x.T @ x, x.T @ y, y @ y)
    top = lasso.alpha_max(s)
    (w_top, _), (w_zero, b_zero) = lasso.lasso_path(s, np.array([top, 0.0]), tol=1e-12)
    assert np.allclose(w_top, 0.0)
    design = np.column_stack([np.ones(500), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert w_zero == pytest.approx(coef[1:], abs=1e-6) and b_zero == pytest.approx(coef[0], abs=1e-6)


def test_encoding_levels_null_and_unseen(spark):
    train = spark.createDataFrame(
        [("D", 10.0), ("F", 20.0), (None, 30.0)], "property_type string, floor_area double"
    )
    enc = fit_encoding(train.withColumnRenamed("floor_area", "floor_area"), "A")
    assert enc.names == ["num__floor_area", "cat__property_type_D", "cat__property_type_F", "cat__property_type_nan"]
    mean, sd = enc.numeric[0][1], enc.numeric[0][2]
    assert mean == pytest.approx(20.0) and sd == pytest.approx(np.std([10, 20, 30]))
    rows = spark.createDataFrame([("F", 20.0), ("S", None), (None, 10.0)], "property_type string, floor_area double")
    got = [r.f for r in rows.select(enc.feature_array().alias("f")).collect()]
    assert got[0] == [0.0, 0.0, 1.0, 0.0]
    assert got[1] == [None, 0.0, 0.0, 0.0]
    assert got[2][3] == 1.0


def test_missing_numbers_are_scored_as_the_training_mean(spark):
    rows = [(f"t{i}", float(50 + i % 7) if i % 2 else None, 11.0 + i % 5 / 10, "F" if i % 2 == 0 else "D") for i in range(60)]
    df = spark.createDataFrame(rows, "transaction_id string, floor_area double, log_price double, property_type string")
    enc = fit_encoding(df, "A")
    enc.fill_missing = True
    model = fit(df, enc, regressor("boosted_trees", maxIter=2))
    scored = predict(model, df)
    assert scored.count() == 60 and scored.where("predicted_price IS NULL").count() == 0
    assert [r[0][0] for r in df.where("floor_area IS NULL").select(enc.feature_array()).distinct().collect()] == [0.0]

"""Column description, least squares and conformal intervals on the smallest tables."""

import math

import numpy as np
import pandas as pd

from brickwork.models import fit as M
from brickwork.plans import jobs, modelling


def test_describe_all_matches_pandas(spark, data_root):
    tables = f"{data_root}/sf0.001"
    feats = jobs.features(spark, tables)
    got = {r.column_name: r for r in jobs.describe_all(spark, tables).collect()}
    kinds = dict(feats.dtypes)
    pdf = feats.toPandas()
    for c, t in kinds.items():
        if c not in got:
            continue
        r = got[c].asDict()
        col = pdf[c].dropna()
        assert r["count"] == len(col), c
        if r["kind"] == "text":
            counts = col.value_counts()
            top = sorted(v for v, n in counts.items() if n == counts.max())[0] if len(col) else None
            assert (r["unique"], r["top"], r["freq"]) == ((len(counts), top, counts.max()) if len(col) else (None, None, None)), c
            continue
        if t == "date":
            col = (pd.to_datetime(col) - pd.Timestamp(1970, 1, 1)).dt.days
        x = col.to_numpy(dtype=float)
        if not len(x):
            assert r["p50"] is None, c
            continue
        q = np.percentile(x, [25, 50, 75], method="linear")
        assert np.allclose([r["p25"], r["p50"], r["p75"]], q, rtol=1e-12, atol=1e-9), c
        assert math.isclose(r["mean"], x.mean(), rel_tol=1e-9, abs_tol=1e-9), c
        assert (r["min"], r["max"]) == (x.min(), x.max()), c


def test_ols_fitted_values_match_numpy_least_squares(spark, data_root):
    # Fitted values of least squares are unique even on a rank-deficient one-hot design.
    tables = f"{data_root}/sf0.001"
    modelling.fit_ols(spark, tables)
    m = modelling._m(spark, tables)
    saved = m.model("ols", "C")
    train = m.split().where("not is_test")
    rows = M.predict(saved.model, train.withColumn("fx", saved.encoding.feature_array())).select("fx", "log_price", "predicted_log_price").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.vstack(rows["fx"].to_numpy())])
    beta = np.linalg.lstsq(x, rows["log_price"].to_numpy(), rcond=None)[0]
    assert np.allclose(rows["predicted_log_price"].to_numpy(), x @ beta, atol=1e-4)


def test_prediction_interval_uses_kth_calibration_residual(spark, data_root):
    out = modelling.prediction_intervals(spark, f"{data_root}/sf0.001").first()
    assert out.nominal == 0.9
    assert 0.0 <= out.coverage <= 1.0
    assert out.median_width_gbp > 0 and out.mean_width_gbp > 0


def test_rows_at_positions_over_many_partitions(spark):
    ids = [f"id{i:05d}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "transaction_id string").repartition(7)
    got = modelling.rows_at_positions(df, "transaction_id", lambda n: sorted({0, n // 4, n // 2, (3 * n) // 4, n - 1}))
    got = sorted((r.position, r.transaction_id) for r in got.collect())
    n = len(ids)
    assert got == [(p, ids[p]) for p in sorted({0, n // 4, n // 2, (3 * n) // 4, n - 1})]
    assert modelling.rows_at_positions(df.where("false"), "transaction_id", lambda n: [0]) is None

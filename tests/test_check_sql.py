"""Spark jobs against independent DuckDB statements over the same input tables."""

import datetime
import glob
import math
import os

import duckdb
import pytest

from brickwork.plans import check_sql, jobs

TABLE_SETS = ("sf0.001", "odd")


def _value(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return str(v.date())
    if isinstance(v, datetime.date):
        return str(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is not None and hasattr(v, "tolist"):
        return str(list(v))
    return v


def _rows(pdf):
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_value(None if (isinstance(v, float) and math.isnan(v)) else v) for v in rec))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return root, con


@pytest.mark.parametrize("name", sorted(check_sql.queries()))
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    expected = con.execute(check_sql.queries()[name]).df()
    got = getattr(jobs, name)(spark, root).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)

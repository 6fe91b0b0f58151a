"""Repeat-sales index against a brute-force pairing and a dense least-squares fit."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from brickwork.operators.repeat_sales import repeat_sales_index, sale_pairs

COLUMNS = "region_name string, transaction_id string, date_of_transfer date, price bigint, year int, quarter int, month int, postcode_nospace string, paon string, saon string"


def _row(region, tid, day, price, postcode, paon, saon=None):
    return (region, tid, day, price, day.year, (day.month - 1) // 3 + 1, day.month, postcode, paon, saon)


D = dt.date
ROWS = [
    # Address sold three times across years, once twice in the same month.
    _row("North", "a1", D(2015, 2, 1), 100_000, "AB11AA", "1"),
    _row("North", "a2", D(2016, 5, 3), 120_000, "AB11AA", "1"),
    _row("North", "a3", D(2016, 5, 20), 125_000, "AB11AA", "1"),
    _row("North", "a4", D(2018, 11, 2), 150_000, "AB11AA", "1"),
    # Same postcode and number, different flat: a separate address.
    _row("North", "b1", D(2015, 3, 1), 80_000, "AB11AA", "1", "FLAT 2"),
    _row("North", "b2", D(2017, 8, 9), 90_000, "AB11AA", "1", "FLAT 2"),
    # Two sales on one day: ordered by transaction id.
    _row("North", "c2", D(2016, 1, 5), 200_000, "AB12BB", "7"),
    _row("North", "c1", D(2016, 1, 5), 190_000, "AB12BB", "7"),
    _row("North", "c3", D(2018, 2, 5), 230_000, "AB12BB", "7"),
    # Pair inside one quarter: carries no change between quarters.
    _row("North", "d1", D(2017, 7, 1), 50_000, "AB13CC", "3"),
    _row("North", "d2", D(2017, 8, 1), 55_000, "AB13CC", "3"),
    # Single sale: no pair. Missing number: left out.
    _row("North", "e1", D(2016, 1, 1), 70_000, "AB14DD", "9"),
    _row("North", "f1", D(2016, 1, 1), 70_000, "AB14DD", None),
    _row("North", "f2", D(2017, 1, 1), 75_000, "AB14DD", None),
    # Second region with a quarter not linked to its base.
    _row("South", "g1", D(2015, 1, 10), 300_000, "SO11AA", "2"),
    _row("South", "g2", D(2019, 4, 10), 360_000, "SO11AA", "2"),
    _row("South", "h1", D(2020, 1, 10), 310_000, "SO12BB", "4"),
    _row("South", "h2", D(2021, 7, 10), 330_000, "SO12BB", "4"),
    _row("South", "i1", D(2015, 2, 10), 100_000, "SO13CC", "6"),
    _row("South", "i2", D(2019, 5, 10), 130_000, "SO13CC", "6"),
]


def _brute_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf[pdf["paon"].notna()].copy()
    pdf["addr"] = pdf["postcode_nospace"] + "|" + pdf["paon"] + "|" + pdf["saon"].fillna("")
    pdf = pdf.sort_values(["addr", "date_of_transfer", "transaction_id"])
    out = []
    for _, g in pdf.groupby("addr"):
        rows = g.to_dict("records")
        for prev, cur in zip(rows, rows[1:]):
            out.append(
                {
                    "region_name": cur["region_name"],
                    "transaction_id": cur["transaction_id"],
                    "prev_transaction_id": prev["transaction_id"],
                    "log_change": math.log(cur["price"]) - math.log(prev["price"]),
                    "t1": prev["year"] * 4 + prev["quarter"] - 1,
                    "t2": cur["year"] * 4 + cur["quarter"] - 1,
                }
            )
    return pd.DataFrame(out)


def _brute_index(pairs: pd.DataFrame) -> dict:
    result = {}
    for region, g in pairs[pairs["t1"] != pairs["t2"]].groupby("region_name"):
        quarters = sorted(set(g["t1"]) | set(g["t2"]))
        base = quarters[0]
        linked = {base}
        changed = True
        while changed:
            changed = False
            for a, b in zip(g["t1"], g["t2"]):
                if (a in linked) != (b in linked):
                    linked |= {a, b}
                    changed = True
        free = sorted(linked - {base})
        col = {q: i for i, q in enumerate(free)}
        use = g[g["t1"].isin(linked)]
        x = np.zeros((len(use), len(free)))
        for r, (a, b) in enumerate(zip(use["t1"], use["t2"])):
            if b in col:
                x[r, col[b]] += 1
            if a in col:
                x[r, col[a]] -= 1
        beta = np.linalg.lstsq(x, use["log_change"].to_numpy(), rcond=None)[0] if free else []
        result[(region, base)] = 100.0
        for q, b in zip(free, beta):
            result[(region, q)] = 100.0 * math.exp(b)
    return result


def test_pairs_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    got = sale_pairs(df).toPandas()
    want = _brute_pairs(pd.DataFrame(ROWS, columns=[c.split()[0] for c in COLUMNS.split(", ")]))
    key = ["transaction_id", "prev_transaction_id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert list(got["transaction_id"]) == list(want["transaction_id"])
    assert list(got["prev_transaction_id"]) == list(want["prev_transaction_id"])
    assert np.allclose(got["log_change"], want["log_change"])
    assert list(got["t1"]) == list(want["t1"]) and list(got["t2"]) == list(want["t2"])


def test_index_matches_dense_least_squares(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    got = repeat_sales_index(df).toPandas()
    want = _brute_index(_brute_pairs(pd.DataFrame(ROWS, columns=[c.split()[0] for c in COLUMNS.split(", ")])))
    got_map = {(r.region_name, r.year * 4 + r.quarter - 1): r.index_value for r in got.itertuples()}
    assert set(got_map) == set(want)
    for k, v in want.items():
        assert math.isclose(got_map[k], v, rel_tol=1e-9), k
    # South 2020-2021 pair is not linked to the 2015 base and is left out.
    assert (got[got["region_name"] == "South"]["year"] < 2020).all()


def test_index_on_tables(spark, data_root):
    from brickwork.plans.jobs import repeat_sales_index as job

    out = job(spark, f"{data_root}/sf0.001").toPandas()
    assert not out.empty
    base = out.sort_values(["year", "quarter"]).groupby("region_name").head(1)
    assert np.allclose(base["index_value"], 100.0)
    assert (out["index_value"] > 0).all()

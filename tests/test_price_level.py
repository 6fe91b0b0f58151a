"""Nearby price levels against a comparison of every two sales, on invented positions."""

import datetime
import math

import numpy as np
import pytest

from brickwork.operators import price_level
from brickwork.session import ensure_workers_import

SCHEMA = "transaction_id string, date_of_transfer date, price double, postcode_nospace string, lat double, long double"
FIRST = datetime.date(2010, 1, 1)


def brute_force(rows, radius=5.0, days=365):
    def usable(lat, long):
        return lat is not None and long is not None and not math.isnan(lat + long) and abs(lat) <= 90

    found = {}
    for i, (name, day, _, _, lat, long) in enumerate(rows):
        logs = []
        for _, other, price, _, lat2, long2 in rows if usable(lat, long) else []:
            if 1 <= (day - other).days <= days and usable(lat2, long2):
                a, b = math.radians(lat), math.radians(lat2)
                h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(long - long2) / 2) ** 2
                if 2 * price_level.EARTH_KM * math.asin(min(1, math.sqrt(h))) <= radius:
                    logs.append(math.log(price))
        found.setdefault(name, []).append((len(logs), sum(logs) / len(logs) if logs else None))
    return found


def made_up_sales(rng, n, lat, long, lat_spread, long_spread, places=60):
    where = [(f"P{lat:.0f}{long:.0f}{k}", lat + rng.uniform(-lat_spread, lat_spread), long + rng.uniform(-long_spread, long_spread)) for k in range(places)]
    chosen = rng.integers(0, places, n)
    return [(f"{where[k][0]}-{i}", FIRST + datetime.timedelta(int(d)), float(p), where[k][0], min(where[k][1], 90.0), where[k][2]) for i, (k, d, p) in enumerate(zip(chosen, rng.integers(0, 1_500, n), rng.integers(10_000, 900_000, n)))]


def same(got, expected):
    rows = {}
    for r in got.collect():
        rows.setdefault(r.transaction_id, []).append((r.n_nearby, r.mean_log_price_nearby))
    assert rows.keys() == expected.keys()
    for name, values in expected.items():
        assert [n for n, _ in rows[name]] == [n for n, _ in values]
        assert all(a == b or a == pytest.approx(b, rel=1e-9) for (_, a), (_, b) in zip(rows[name], values))


@pytest.mark.parametrize("slice_rows", [100_000, 40])
def test_levels_equal_a_comparison_of_all_pairs(spark, slice_rows):
    ensure_workers_import(spark)
    rng = np.random.default_rng(8)
    rows = made_up_sales(rng, 1_200, 51.5, -0.1, 0.2, 0.3)
    rows += made_up_sales(rng, 300, 89.98, 10, 0.04, 180)  # around the pole
    rows += made_up_sales(rng, 250, -17, 180, 0.08, 0.08)  # across the date line
    rows += made_up_sales(rng, 250, 0, 0, 0.08, 0.08)
    rows += rows[:30]
    nowhere = [(None, 1.0), (51.5, None), (float("nan"), 0.0), (51.5, float("nan")), (91.0, 0.0)]
    rows += [(f"nowhere{i}", FIRST + datetime.timedelta(700), 50_000.0, f"X{i}", lat, long) for i, (lat, long) in enumerate(nowhere)]
    same(price_level.local_price_level(spark.createDataFrame(rows, SCHEMA), slice_rows=slice_rows), brute_force(rows))


def test_later_sales_and_the_own_price_change_nothing(spark):
    rows = [("a", FIRST, 100_000.0, "P", 51.0, 0.0), ("b", FIRST + datetime.timedelta(365), 70_000.0, "P", 51.0, 0.0)]
    later = [("c", FIRST + datetime.timedelta(366), 90_000.0, "P", 51.0, 0.0)]
    same(price_level.local_price_level(spark.createDataFrame(rows + later, SCHEMA)), {"a": [(0, None)], "b": [(1, math.log(100_000))], "c": [(1, math.log(70_000))]})
    assert price_level.local_price_level(spark.createDataFrame([], SCHEMA)).count() == 0

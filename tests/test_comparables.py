"""Comparable sales against a comparison of every request with every sale, on invented homes."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from brickwork.operators import comparables

SALES = "region_name string, property_type string, transaction_id string, date_of_transfer date, price double, floor_area double"
REQUESTS = "request_id long, region string, property_type string, floor_area double, price string"
DAY = datetime.date(2024, 6, 1)


def brute_force(requests, sales, chosen=5):
    found = []
    for name, region, kind, area, _ in requests:
        near = []
        for r, k, tid, day, price, size in set(sales):
            if area is not None and size is not None and r == region and k == kind:
                off = float(Decimal(repr(size - area)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                near.append((abs(off), -day.toordinal(), tid, price, size, day, off))
        found += [(name, i + 1, s[2], s[5], s[3], s[4], s[6], s[3] / s[4]) for i, s in enumerate(sorted(near)[:chosen])]
    return sorted(found)


def test_comparables_equal_a_search_of_all_sales(spark):
    rng = np.random.default_rng(11)

    def area(digits):
        return round(float(rng.uniform(40, 60)), digits)

    sales = [(str(r), str(k), f"t{rng.integers(0, 900)}", DAY - datetime.timedelta(int(d)), float(p), area(g)) for r, k, d, p, g in zip(
        rng.choice(["North", "South"], 1_500), rng.choice(["D", "F"], 1_500, p=[0.9, 0.1]), rng.integers(0, 4, 1_500), rng.integers(1, 4, 1_500) * 1e5, rng.choice([0, 1, 2, 3], 1_500), strict=True)]
    sales += sales[:200] + [("West", "D", "far", DAY, 2e5, 900.0), ("West", "D", "near", DAY, 2e5, 100.0), ("North", "D", "unknown", DAY, 1e5, None)]
    requests = [(i, str(r), "DF"[i % 2], float(a), "kept") for i, (r, a) in enumerate(zip(rng.choice(["North", "South", "West"], 400), np.round(rng.uniform(35, 65, 400), rng.integers(0, 3)), strict=True))]
    requests += [(1_000, "West", "D", 5.0, None), (1_001, "West", "D", 950.0, None), (1_002, "East", "D", 50.0, None), (1_003, "North", "D", None, None), (1_004, "North", "D", 50.0, None), (1_005, "North", "D", 50.0, None)]
    got = comparables.comparable_sales(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(sales, SALES))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(requests, sales)


def test_only_the_last_year_counts(spark):
    days = [0, 364, 365]
    sales = spark.createDataFrame([("North", "D", f"t{d}", DAY - datetime.timedelta(d), 1e5, 50.0) for d in days] + [("North", "D", "no area", DAY, 1e5, None)], SALES)
    assert {r.transaction_id for r in comparables.recent_sales(sales).collect()} == {"t0", "t364"}
    assert comparables.recent_sales(sales.limit(0)).count() == 0

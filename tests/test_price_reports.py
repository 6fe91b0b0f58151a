"""Price reports, the adjusted index and the as-of certificate match on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from brickwork.operators import hedonic, matching, price_reports


def test_affordability_compares_with_the_calendar_year_before(spark):
    sales = spark.createDataFrame([("a", 2020, 100.0), ("a", 2020, 300.0), ("a", 2021, 300.0), ("a", 2023, 50.0), ("b", 2020, 200.0), ("c", 2020, 900.0), ("d", 2020, 1.0)], "laua string, year int, price double")
    incomes = spark.createDataFrame([("a", 2020, 10.0), ("a", 2021, 10.0), ("a", 2023, 10.0), ("b", 2020, 10.0), ("c", 2020, 10.0), ("d", 2020, 0.0)], "laua string, year int, median_household_income double")
    got = {(r.laua, r.year): (r.n_sales, r.affordability_ratio, r.change_pct, r.rank_in_year) for r in price_reports.affordability(sales, incomes).collect()}
    assert got == {("a", 2020): (2, 20, None, 2), ("a", 2021): (1, 30, 50, 1), ("a", 2023): (1, 5, None, 1), ("b", 2020): (1, 20, None, 2), ("c", 2020): (1, 90, None, 1)}


def test_revisions(spark):
    first = spark.createDataFrame([("x", 2020, 1, 100.0)], "region_name string, year int, n long, median double")
    now = spark.createDataFrame([("x", 2020, 3, 110.0), ("x", 2021, 1, 5.0)], first.schema)
    got = sorted(map(tuple, price_reports.revisions(first, now).collect()))
    assert got == [("x", 2020, 1, 3, 100, 110, pytest.approx(10)), ("x", 2021, 0, 1, None, 5, None)]


def test_latest_certificate_before_each_sale(spark):
    rng = np.random.default_rng(5)
    day = lambda: dt.date(2015, 1, 1) + dt.timedelta(int(rng.integers(0, 3000)))
    sales = [(f"s{k}", day(), "AB12CD", str(k % 3)) for k in range(60)] + [("none", day(), "AB12CD", None)]
    sales.append(sales[0])
    certs = [(f"c{k % 35:02}", "AB12CD", f"{k % 3} ROAD", d, float(k), 1.0, "A", 1.0, None) for k, d in enumerate([day() for _ in range(35)] + [sales[0][1]])]
    certs[-1] = ("c99", *certs[-1][1:])
    found = matching.certificate_before_sale(
        spark.createDataFrame(sales, "transaction_id string, date_of_transfer date, postcode_nospace string, paon string"),
        spark.createDataFrame(certs, "lmk_key string, postcode_nospace string, epc_address string, lodgement_date date, floor_area double, num_rooms double, energy_rating string, energy_efficiency_score double, construction_age_band string"),
    )
    want = []
    for name, sold, _, number in sales:
        fits = [((sold - c[3]).days, c[0], c[4]) for c in certs if c[2] == f"{number} ROAD" and 0 <= (sold - c[3]).days <= 730]
        gap, key, area = min(fits, default=(None, None, None))
        want.append((name, key, gap, area))
    got = [(r.transaction_id, r.lmk_key, r.days_before, r.floor_area) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_hedonic_index_recovers_quarter_effects(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(400):
        quarter, kind, area = k % 4 + 1, "DST"[int(rng.integers(3))], None if k % 9 == 0 else float(rng.integers(40, 200))
        rows.append(("x", 2020, quarter, 10 + 0.1 * quarter + {"D": 0.5, "S": 0.2, "T": 0}[kind] + 0.004 * (area or 50), kind, "F", 0, None, "old", area, 3.0))
    # The only sale of a kind that no other quarter has leaves its quarter's effect open.
    rows += [("x", 2021, 1, 11.0, "O", "F", 0, "A", "old", 70.0, 3.0), ("y", 2020, 3, 9.0, "D", "F", 1, "A", None, None, None)]
    df = spark.createDataFrame(rows, "region_name string, year int, quarter int, log_price double, property_type string, duration_label string, is_new_build int, energy_rating string, construction_age_band string, floor_area double, num_rooms double")
    got = {(r.region_name, r.year, r.quarter): r.price_index for r in hedonic.hedonic_price_index(df).collect()}
    assert got.pop(("x", 2021, 1)) is None and got.pop(("y", 2020, 3)) == 100
    assert got == {("x", 2020, q): pytest.approx(100 * np.exp(0.1 * (q - 1))) for q in range(1, 5)}
    assert hedonic.hedonic_price_index(df.limit(0)).count() == 0

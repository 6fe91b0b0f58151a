"""Recovered locations, lead and lag of macroeconomic series, removal of collinear features."""

import math
from collections import Counter

import numpy as np
import pytest

from brickwork.operators import lead_lag, locations, profiling
from brickwork.sources.series import parse_period_series

SALE = "transaction_id string, date_of_transfer date, postcode_nospace string, postcode_area string, district string, county string"
DIRECTORY = "pcds string, line_no int, rgn25cd string, lad25cd string"


def test_recovered_locations_equal_a_count_by_hand(spark):
    rng = np.random.default_rng(3)
    codes = [(f"A{k % 3} {k}", k, f"R{k % 4}", f"L{k % 5}") for k in range(40)]
    # A later line of a known postcode doesn't count.
    codes.append(("a0 0", 99, "R9", "L9"))
    sales = []
    for k in range(600):
        code = f"A{rng.integers(3)}{rng.integers(60)}" if k % 50 else f"Z{k}"
        district = [None, "Ely", " ELY", "York", "Bath"][rng.integers(5)] if k % 50 else "Nowhere"
        sales.append((f"t{k}", None, code, code[0] if k % 7 else None, district, [None, "kent", "Kent "][rng.integers(3)]))
    sales += sales[:30]
    known = {c.upper().replace(" ", ""): (lad, region) for c, _, region, lad in reversed(codes)}
    plain = [s[:4] + tuple(None if x is None else x.strip().upper() for x in s[4:]) for s in sales]
    by_district, by_area = {}, {}
    for _, _, code, area, district, county in plain:
        if code in known:
            by_district.setdefault((district, county), Counter())[known[code]] += 1
            by_area.setdefault(area, Counter())[known[code]] += 1
    want = Counter()
    for name, _, code, area, district, county in plain:
        if code in known:
            continue
        method, votes = "district", by_district.get((district, county)) if district else None
        if not votes:
            method, votes = "area", by_area.get(area) if area else None
        if not votes:
            want[name, None, None, None, None, None] += 1
            continue
        (lad, region), n = min(votes.items(), key=lambda v: (-v[1], v[0]))
        want[name, method, region, "North" if region == "R1" else None, lad, round(n / votes.total(), 12)] += 1
    regions = spark.createDataFrame([("R1", "North")], "region_code string, region_name string")
    got = locations.recover_locations(spark.createDataFrame(sales, SALE), spark.createDataFrame(codes, DIRECTORY), regions).collect()
    assert {r.method for r in got} == {"district", "area", None}
    assert Counter((r.transaction_id, r.method, r.region_code, r.region_name, r.laua, r.share and round(r.share, 12)) for r in got) == want


def test_no_sales_to_recover(spark):
    regions = spark.createDataFrame([], "region_code string, region_name string")
    assert locations.recover_locations(spark.createDataFrame([], SALE), spark.createDataFrame([], DIRECTORY), regions).count() == 0


def test_prices_that_follow_a_series_by_five_months(spark):
    rng = np.random.default_rng(4)
    first, months = 2010 * 12, 180
    rate = dict(zip(range(first, first + months), rng.uniform(1, 6, months).tolist(), strict=True))
    del rate[first + 100]
    # Each yearly change of the price equals the rate's change five months before, in percent.
    price = {}
    for at in range(first + 17, first + months):
        moved = rate.get(at - 5, 0) - rate.get(at - 17, 0)
        price[at] = price.get(at - 12, 100.0) * (1 + moved / 100)
    series = [("policy_rate", a, v) for a, v in rate.items()] + [("consumer_prices", a, 100.0) for a in rate]
    regions = spark.createDataFrame([("North",), ("Empty",)], "region_name string")
    names = ("policy_rate", "consumer_prices")
    found = lead_lag.lead_lag(
        spark.createDataFrame([("North", a, v) for a, v in price.items()], "region_name string, at int, value double"),
        spark.createDataFrame(series, "series_id string, at int, value double"), regions, names, 2015, 2020,
    )
    rows = {(r.region_name, r.series_id, r.lag_months): r for r in found.collect()}
    assert len(rows) == 2 * 2 * 25
    best = [k for k, r in rows.items() if r.is_best]
    assert best == [("North", "policy_rate", 5)] and rows[best[0]].r == pytest.approx(1)
    for lag in range(25):
        pairs = []
        for at in range(2015 * 12, 2021 * 12):
            if {at, at - 12} <= price.keys() and {at - lag, at - lag - 12} <= rate.keys():
                pairs.append((price[at] / price[at - 12] - 1, rate[at - lag] - rate[at - lag - 12]))
        row = rows["North", "policy_rate", lag]
        assert row.n_months == len(pairs) and row.r == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
        # A series that never changes explains nothing.
        assert rows["North", "consumer_prices", lag].r is None
        assert rows["Empty", "policy_rate", lag].n_months == 0


def test_collinear_features_leave_one_at_a_time(spark):
    rng = np.random.default_rng(6)
    a, b, c = rng.normal(size=(3, 400))
    x = np.stack([a, b + 5_000, a + 0.1 * c, 2 * a - b + 3, np.full(400, 7.0), c], axis=1)
    names = ["a", "b", "near_a", "sum", "constant", "c"]
    rows = [*map(tuple, x.tolist()), (None, 1.0, 1.0, 1.0, 8.0, 1.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    got = {r.column_name: (r.step, r.vif) for r in profiling.drop_collinear(df, names).collect()}

    def inflation(k, others):
        design = np.column_stack([x[:, others], np.ones(400)])
        rest = x[:, k] - design @ np.linalg.lstsq(design, x[:, k], rcond=None)[0]
        return x[:, k].var() / rest.var()

    want, left = {"constant": (0, None)}, [0, 1, 2, 3, 5]
    while True:
        found = [inflation(k, [j for j in left if j != k]) for k in left]
        found = [math.inf if v > 1e6 else v for v in found]
        worst = max(range(len(left)), key=lambda k: (found[k], k))
        if found[worst] <= 10:
            break
        want[names[left.pop(worst)]] = (len(want), found[worst])
    want |= {names[k]: (None, v) for k, v in zip(left, found, strict=True)}
    # Both exact dependences end with their last column, then one of two near copies leaves.
    assert want["c"] == (1, math.inf) and want["sum"] == (2, math.inf) and len(left) == 2
    assert got == {c: (step, vif and pytest.approx(vif, rel=1e-6)) for c, (step, vif) in want.items()}
    centred = {r.column_name: r.vif for r in profiling.vif_table(df.dropna(), ["b", "c"], centred=True).collect()}
    assert centred["b"] == pytest.approx(inflation(1, [5]), rel=1e-6)


def test_yearly_change_by_calendar_month(spark):
    lines = [("consumer_prices", k, f'"{2020 + k // 12} {m}","{100 + k}"') for k in range(25) if k != 3 for m in [("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split())[k % 12]]]
    df = spark.createDataFrame(lines, "series_id string, line_no int, line string")
    got = {(r.year, r.month): r.yoy_pct for r in parse_period_series(df, by_calendar=True).collect()}
    assert got[2021, 3] == pytest.approx(100 * (114 / 102 - 1)) and got[2021, 4] is None and got[2022, 1] == pytest.approx(100 * (124 / 112 - 1))

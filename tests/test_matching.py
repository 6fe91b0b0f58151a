"""Nearest-certificate matching: window edges, ties, and agreement with a brute-force pairing."""

import datetime
import random

from pyspark.sql import functions as F

from brickwork.operators import matching

BASE = datetime.date(2018, 6, 1)
SALE_SCHEMA = "transaction_id string, postcode_nospace string, paon string, date_of_transfer date, year int"
CERT_SCHEMA = (
    "postcode_nospace string, epc_address string, lmk_key string, lodgement_date date, floor_area double, "
    "num_rooms double, energy_rating string, energy_efficiency_score double, construction_age_band string"
)


def _sales(spark, rows):
    return spark.createDataFrame([(t, p, n, d, d.year) for t, p, n, d in rows], SALE_SCHEMA)


def _certs(spark, rows):
    return spark.createDataFrame([(p, a, k, d, 50.0, 3.0, "C", 70.0, "band") for p, a, k, d in rows], CERT_SCHEMA)


def _best(df):
    return {r.transaction_id: (r.lmk_key, r.gap_days) for r in df.collect()}


def test_window_edges(spark):
    sales = _sales(spark, [("s", "P", "5", BASE)])
    days = {"m731": -731, "m730": -730, "p730": 730, "p731": 731}
    certs = _certs(spark, [("P", "5 HIGH ST", k, BASE + datetime.timedelta(days=d)) for k, d in days.items()])
    pairs = {r.lmk_key for r in matching.candidate_pairs(sales, certs).collect()}
    assert pairs == {"m730", "p730"}


def test_nearest_prefers_earlier_on_equal_gap_and_keeps_all_rows(spark):
    sales = _sales(
        spark,
        [
            ("tie", "P", "5", BASE),
            ("old", "P", "5", datetime.date(2014, 6, 1)),
            ("none", "P", None, BASE),
            ("far", "Q", "1", BASE),
        ],
    )
    certs = _certs(
        spark,
        [
            ("P", "5 HIGH ST", "after", BASE + datetime.timedelta(days=10)),
            ("P", "5 HIGH ST", "before", BASE - datetime.timedelta(days=10)),
            ("P", "5 HIGH ST", "same_day_2014", datetime.date(2014, 6, 1)),
            ("Q", "1 LOW ST", "too_far", BASE + datetime.timedelta(days=900)),
            ("P", "NO NUMBER", "numberless", BASE),
        ],
    )
    out = matching.nearest_certificate(sales, certs)
    assert out.count() == 4
    assert _best(out) == {"tie": ("before", -10), "old": (None, None), "none": (None, None), "far": (None, None)}


def test_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    sales, certs = [], []
    for i in range(400):
        key = "HOT" if i % 3 == 0 else f"P{rng.randrange(20)}"
        sales.append((f"s{i}", key, str(rng.randrange(3)), BASE + datetime.timedelta(days=rng.randrange(-2000, 2000))))
    for i in range(300):
        key = "HOT" if i % 3 == 0 else f"P{rng.randrange(20)}"
        day = BASE + datetime.timedelta(days=rng.randrange(-2500, 2500))
        certs.append((key, f"{rng.randrange(3)} ROAD", f"k{rng.randrange(150):03d}", day))
    sales += [sales[0], sales[1]]
    s, c = _sales(spark, sales), _certs(spark, certs)
    got = sorted(
        (r.transaction_id, r.lmk_key, r.gap_days) for r in matching.nearest_certificate(s, c, bucket_days=61).collect()
    )
    pairs = matching.candidate_pairs(s, c).join(c.select("lmk_key", "lodgement_date").distinct(), "lmk_key")
    ranked = {}
    for r in pairs.collect():
        cand = (abs(r.gap_days), r.lodgement_date, r.lmk_key, r.gap_days)
        ranked[r.transaction_id] = min(ranked.get(r.transaction_id, cand), cand)
    expected = []
    for t, _, _, d in sales:
        best = ranked.get(t) if d.year >= 2015 else None
        expected.append((t, best[2] if best else None, best[3] if best else None))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_fuzzy_match_picks_closest_address(spark):
    enriched = spark.createDataFrame(
        [("s1", "P", None, "10", "HIGH STREET", BASE, 2018)],
        "transaction_id string, postcode_nospace string, saon string, paon string, street string, date_of_transfer date, year int",
    )
    certs = spark.createDataFrame(
        [
            ("P", "10, HIGH STREET TOWN", "TOWN", "near", BASE),
            ("P", "12 HIGH STREET TOWN", "TOWN", "other", BASE),
            ("P", "COMPLETELY DIFFERENT PLACE", None, "far", BASE),
        ],
        "postcode_nospace string, epc_address string, address3 string, lmk_key string, lodgement_date date",
    )
    got = [(r.lmk_key, r.distance) for r in matching.fuzzy_matches(enriched, certs).collect()]
    assert got == [("near", 0)]


def test_fuzzy_agreement_counts_from_both_matches(spark, data_root):
    from brickwork.plans import jobs

    tables = f"{data_root}/sf0.001"
    got = {r.region_name: r for r in jobs.fuzzy_match_agreement(spark, tables).collect()}
    exact = jobs.match_certificates(spark, tables).where("lmk_key is not null").select("transaction_id", "region_name", "lmk_key").toPandas()
    fuzzy = jobs.match_fuzzy(spark, tables).select("transaction_id", "lmk_key").toPandas()
    exact = exact.groupby("transaction_id").agg(region_name=("region_name", "min"), exact_key=("lmk_key", "min"))
    fuzzy = fuzzy.groupby("transaction_id").agg(fuzzy_key=("lmk_key", "min"))
    both = exact.join(fuzzy, how="left")
    assert set(got) == set(both["region_name"])
    for region, g in both.groupby("region_name"):
        r = got[region]
        assert r.n_exact == len(g)
        assert r.n_fuzzy == g["fuzzy_key"].notna().sum()
        assert r.n_same == (g["fuzzy_key"] == g["exact_key"]).sum()
        assert abs(r.agreement - r.n_same / r.n_exact) < 1e-12


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_brute_force_over_many_date_blocks(spark):
    rng = random.Random(7)
    streets = ["HIGH STREET", "HIGH STRET", "MILL LANE", "MILL LN"]
    start = datetime.date(2015, 1, 1)
    sales = []
    for i in range(80):
        d = start + datetime.timedelta(days=rng.randrange(0, 3650))
        sales.append((f"s{i}", rng.choice(["P1", "P1", "P1", "P2"]), None, str(rng.randrange(1, 6)), rng.choice(streets), d, d.year))
    # A repeated sale row is scored once and returned twice.
    sales.append(sales[0])
    certs = []
    for i in range(60):
        d = start + datetime.timedelta(days=rng.randrange(-400, 4000))
        certs.append((rng.choice(["P1", "P1", "P2"]), f"{rng.randrange(1, 6)} {rng.choice(streets)}", None, f"k{i:02d}", d))
    enriched = spark.createDataFrame(
        sales, "transaction_id string, postcode_nospace string, saon string, paon string, street string, date_of_transfer date, year int"
    )
    cert_df = spark.createDataFrame(certs, "postcode_nospace string, epc_address string, address3 string, lmk_key string, lodgement_date date")
    got = sorted((r.transaction_id, r.lmk_key, r.distance, r.gap_days) for r in matching.fuzzy_matches(enriched, cert_df).collect())
    want = []
    for tid, pc, _, paon, street, d, _ in sales:
        sa = f"{paon} {street}"
        options = []
        for cpc, addr, _, key, ld in certs:
            gap = (ld - d).days
            dist = _edit_distance(sa, addr)
            if cpc == pc and abs(gap) <= 730 and dist <= 0.2 * max(len(sa), len(addr)):
                options.append((dist, abs(gap), ld, key, gap))
        if options:
            best = min(options)
            want.append((tid, best[3], best[0], best[4]))
    assert got == sorted(want)

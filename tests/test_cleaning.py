"""Cleaning rules on small hand-built rows, including malformed ones."""

import datetime

from pyspark.sql import functions as F

from brickwork.functions import text
from brickwork.operators import cleaning

SALES_COLS = list(cleaning.SALES_TEXT_COLUMNS) + ["file_year"]


def _sale(tid, price="250000", date="2020-05-01 00:00", postcode="SW1A 1AA", ptype="D", cat="A", status="A", paon="12"):
    return (tid, price, date, postcode, ptype, "N", "F", paon, None, "HIGH ST", None, "TOWN", "DIST", "COUNTY", cat, status, 2020)


def _clean(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'file_year' else 'string'}" for c in SALES_COLS))
    return {r.transaction_id: r for r in cleaning.clean_sales(raw).collect()}


def test_price_bounds_and_format(spark):
    rows = [
        _sale("a", "9999"), _sale("b", "10000"), _sale("c", "50000000"), _sale("d", "50000001"),
        _sale("e", "abc"), _sale("f", "1,250,000"), _sale("g", ""), _sale("h", "N/A"),
    ]
    assert sorted(_clean(spark, rows)) == ["b", "c"]


def test_category_status_type_postcode_and_date(spark):
    rows = [
        _sale("keep"), _sale("b", cat="B"), _sale("c", status="C"), _sale("d", status="D"), _sale("x", ptype="X"),
        _sale("np", postcode=None), _sale("bp", postcode="   "), _sale("df", date="01/05/2020"),
        _sale("bad", date="2021-02-30"), _sale("iso", date="2020-05-01"),
    ]
    out = _clean(spark, rows)
    assert sorted(out) == ["iso", "keep"]
    assert out["keep"].date_of_transfer == datetime.date(2020, 5, 1)
    assert (out["keep"].year, out["keep"].month, out["keep"].quarter) == (2020, 5, 2)


def test_postcode_forms_and_labels(spark):
    out = _clean(spark, [_sale("a", postcode=" sw1a 1aa ", ptype="F")])["a"]
    assert (out.postcode, out.postcode_nospace, out.postcode_area) == ("SW1A 1AA", "SW1A1AA", "SW")
    assert out.property_type_label == "Flat/Maisonette" and out.duration_label == "Freehold"
    assert out.is_new_build == 0


def test_repeated_rows_stay_repeated(spark):
    raw = spark.createDataFrame([_sale("a"), _sale("a")], ", ".join(f"{c} {'int' if c == 'file_year' else 'string'}" for c in SALES_COLS))
    assert cleaning.clean_sales(raw).count() == 2


def test_house_numbers_and_address(spark):
    df = spark.createDataFrame(
        [("12A", "FLAT 2 10 HIGH ST"), ("ROSE COTTAGE", "NO NUMBER"), ("UNIT 4", "07 LANE"), (" 07", None)], "paon string, addr string"
    )
    got = df.select(text.sale_house_number(F.col("paon")).alias("s"), text.certificate_house_number(F.col("addr")).alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [("12", "2"), (None, None), (None, "07"), ("07", None)]
    combined = spark.createDataFrame([("1 High St", None, "Leeds")], "a string, b string, c string").select(
        text.combine_address(F.col("a"), F.col("b"), F.col("c")).alias("x")
    )
    assert combined.first().x == "1 HIGH ST  LEEDS"


def test_latest_certificate_ties_by_key(spark):
    rows = [
        ("P1", "1 A ST", "k2", "2020-01-01"), ("P1", "1 A ST", "k1", "2020-01-01"),
        ("P1", "1 A ST", "k0", "2019-01-01"), ("P1", "2 A ST", "k9", "2018-01-01"),
    ]
    df = spark.createDataFrame(rows, "postcode_nospace string, epc_address string, lmk_key string, d string").withColumn(
        "lodgement_date", F.to_date("d")
    )
    got = {r.epc_address: r.lmk_key for r in cleaning.latest_certificate(df).collect()}
    assert got == {"1 A ST": "k1", "2 A ST": "k9"}

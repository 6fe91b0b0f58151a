"""Published CSV files, made up for the test, against the rows they stand for."""

import os

import pytest

from brickwork.operators.cleaning import CERTIFICATE_TEXT_COLUMNS
from brickwork.sources import published_files as files


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(text)
    return path


def test_sales_files(spark, scratch):
    row = ["{1}", "100", "2020-01-02 00:00", "AB1 2CD", "D", "N", "F", " Café ", "", 'say ""hi"", you', "a\\", "b", "c", "d", "A", "A"]
    line = ",".join(f'"{x}"' for x in row)
    put(scratch, "in/pp-2020.csv", "\n".join([line, line, line + ',""', "x,," + '"a,b"' + ",y", line + "," * 5]))
    put(scratch, "in/pp-2021.csv/part-2019.csv", line)
    got = files.import_sales(spark, f"{scratch}/in", f"{scratch}/price_paid.parquet").collect()
    whole = tuple(x.replace('""', '"') or None for x in row)
    short = ("x", None, "a,b", "y", *[None] * 12)
    assert sorted(map(tuple, got), key=repr) == sorted([(*whole, 2020)] * 2 + [(*whole, 2021), (*short, 2020)], key=repr)


def test_certificate_files(spark, scratch):
    names = list(CERTIFICATE_TEXT_COLUMNS)
    put(scratch, "in/a/certificates.csv", ",".join(names) + "\n" + ",".join(f"a{k}" for k in range(14)) + "\n" + ",".join(["x"] * 15))
    put(scratch, "in/b/c/certificates.csv", ",".join(["More", *[n.upper() for n in names[::-1]], "more"]) + "\nm," + ",".join(f"é{k}" for k in range(14)) + ",m\n")
    put(scratch, "in/d/certificates.csv", "other\n1\n")
    put(scratch, "in/loose.csv", ",".join(names) + "\n" + "z," * 13 + "z")
    got = files.import_certificates(spark, f"{scratch}/in", f"{scratch}/epc.parquet")
    assert sorted(map(tuple, got.collect())) == [tuple(f"a{k}" for k in range(14)), tuple(f"é{k}" for k in range(13, -1, -1))]
    os.makedirs(f"{scratch}/none")
    with pytest.raises(FileNotFoundError):
        files.read_certificates(spark, f"{scratch}/none")


def test_postcode_directory_keeps_the_order_of_lines(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = [f"P{k % 90} ,x,{k}.5,,E1,R1,L{k}," for k in range(500)]
        path = put(scratch, "old.csv", "\n".join(["pcds,more,lat,long,ctry,rgn,laua,doterm", *lines]))
        got = files.import_postcodes(spark, path, f"{scratch}/dir.parquet").orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == [(f"P{k % 90} ", k + 1, None, "E1", "R1", f"L{k}", k + 0.5, None) for k in range(500)]
    with pytest.raises(ValueError):
        files.read_postcodes(spark, put(scratch, "bad.csv", "pcds,lat\na,1\n"))

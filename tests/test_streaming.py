"""Incremental sales maintenance equals the batch result and survives restarts."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brickwork.operators import cleaning
from brickwork.plans import jobs
from brickwork.streaming import sales_stream

TABLES = ("price_paid", "postcode_directory", "region_codes")


def _copy_tables(src, dst, parts=2):
    os.makedirs(dst, exist_ok=True)
    for name in TABLES:
        shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    table = pq.read_table(f"{src}/price_paid.parquet")
    return table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_ingest_equals_batch_and_restarts(spark, data_root, scratch):
    root = f"{scratch}/tables"
    _copy_tables(f"{data_root}/sf0.001", root)
    first = sales_stream.stream_ingest_sales(spark, root)
    again = sales_stream.stream_ingest_sales(spark, root)
    batch = jobs.ingest_price_paid(spark, root)
    assert _rows(first) == _rows(batch) == _rows(again)


def test_region_month_totals_equal_batch_aggregate(spark, data_root, scratch):
    root = f"{scratch}/tables"
    _copy_tables(f"{data_root}/sf0.001", root)
    got = sales_stream.stream_region_month_totals(spark, root)
    clean = jobs.ingest_price_paid(spark, root).join(jobs.build_postcode_lookup(spark, root).select("postcode_nospace", "region_name"), "postcode_nospace")
    expected = clean.groupBy("region_name", "year", "month").agg(F.count(F.lit(1)), F.sum("price"))
    exp = {(r[0], r[1], r[2]): (r[3], r[4]) for r in expected.collect()}
    assert {(r.region_name, r.year, r.month): (r.n_sales, r.total_price) for r in got.collect()} == exp


def test_refresh_years_converges_to_ingest(spark, data_root, scratch):
    root = f"{scratch}/tables"
    _copy_tables(f"{data_root}/sf0.001", root)
    before = _rows(jobs.ingest_price_paid(spark, root))
    once = _rows(sales_stream.refresh_sales_years(spark, root, [2020, 2021]))
    twice = _rows(sales_stream.refresh_sales_years(spark, root, [2020, 2021]))
    assert once == twice == before


def test_current_sales_applies_changes_and_deletes(spark):
    cols = list(cleaning.SALES_TEXT_COLUMNS) + ["file_year"]

    def row(tid, price, status, year):
        return (tid, price, f"{year}-03-01 00:00", "AB1 2CD", "D", "N", "F", "1", None, "S", None, "T", "D", "C", "A", status, year)

    raw = spark.createDataFrame(
        [row("a", "100000", "A", 2019), row("a", "120000", "C", 2020), row("b", "90000", "A", 2019), row("b", "90000", "D", 2020),
         row("c", "50000", "A", 2019), row("c", "50000", "A", 2019)],
        ", ".join(f"{c} {'int' if c == 'file_year' else 'string'}" for c in cols),
    )
    got = {(r.transaction_id, r.price) for r in sales_stream.current_sales(raw).collect()}
    assert got == {("a", 120000.0), ("c", 50000.0)}


def _changed(table, year, keep):
    """The table without the rows of a transfer year that ``keep`` rejects, by position."""
    dates = table["date_of_transfer"].to_pylist()
    return table.filter([not (d or "").startswith(str(year)) or keep(i) for i, d in enumerate(dates)])


def test_refresh_touches_only_the_years_asked_for(spark, data_root, scratch):
    root = f"{scratch}/tables"
    table = _copy_tables(f"{data_root}/sf0.001", root)
    def count(years=()):
        rows = sales_stream.refresh_sales_years(spark, root, list(years)).groupBy("year").count().collect()
        return {r.year: r["count"] for r in rows}
    before = count([2019, 2020])
    pq.write_table(_changed(_changed(table, 2019, lambda i: i % 3 == 0), 2020, lambda i: False), f"{root}/price_paid.parquet")
    after = count([2020])
    assert 2020 in before and 2020 not in after
    assert {y: n for y, n in after.items()} == {y: n for y, n in before.items() if y != 2020}
    assert count([2019])[2019] < before[2019]


def test_streams_read_folder_tables_and_add_late_files_once(spark, data_root, scratch):
    root = f"{scratch}/tables"
    table = _copy_tables(f"{data_root}/sf0.001", root)
    os.rename(f"{root}/price_paid.parquet", f"{scratch}/whole.parquet")
    os.makedirs(f"{root}/price_paid.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{root}/price_paid.parquet/part-0.parquet")
    first = sales_stream.stream_ingest_sales(spark, root).count()
    assert first == jobs.ingest_price_paid(spark, root).count() > 0
    pq.write_table(table.slice(half), f"{root}/price_paid.parquet/part-1.parquet")
    both = _rows(sales_stream.stream_ingest_sales(spark, root))
    assert both == _rows(jobs.ingest_price_paid(spark, root))
    assert len(both) > first
    assert _rows(sales_stream.stream_ingest_sales(spark, root)) == both
    totals = sales_stream.stream_region_month_totals(spark, root)
    assert totals.agg(F.sum("n_sales")).first()[0] > 0

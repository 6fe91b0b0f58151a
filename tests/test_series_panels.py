"""Release-file and spreadsheet-grid parsing, including malformed lines."""

import datetime

import pytest

from brickwork.operators.checks import DuplicateKeyError
from brickwork.sources.census import census_controls
from brickwork.sources.panels import unpivot_panels
from brickwork.sources.series import parse_dated_series, parse_period_series

LINES = "series_id string, line_no int, line string"


def test_dated_series_skips_preamble_and_bad_lines(spark):
    lines = spark.createDataFrame(
        [
            ("policy_rate", 1, "Title"), ("policy_rate", 2, '"Date","X"'), ("policy_rate", 3, "31/01/1995,6.0"),
            ("policy_rate", 4, "28 feb 1995,6.25"), ("policy_rate", 5, "31/03/1995 (revised),n/a"),
            ("policy_rate", 6, "30/04/1995,1,2"), ("policy_rate", 7, "Note: provisional,"),
        ],
        LINES,
    )
    got = [(r.obs_date, r.value, r.year, r.month) for r in parse_dated_series(lines).orderBy("obs_date").collect()]
    assert got == [(datetime.date(1995, 1, 31), 6.0, 1995, 1), (datetime.date(1995, 2, 28), 6.25, 1995, 2)]


def test_dated_series_errors(spark):
    no_header = spark.createDataFrame([("policy_rate", 1, "31/01/1995,6.0")], LINES)
    with pytest.raises(ValueError):
        parse_dated_series(no_header)
    repeated = spark.createDataFrame(
        [("policy_rate", 1, "Date,X"), ("policy_rate", 2, "01/01/1995,1"), ("policy_rate", 3, "31/01/1995,2")], LINES
    )
    with pytest.raises(DuplicateKeyError):
        parse_dated_series(repeated)


def test_period_series_keeps_only_months_and_lags_by_rows(spark):
    rows = [("consumer_prices", 1, "1989,1"), ("consumer_prices", 2, "1989 Q1,2"), ("consumer_prices", 3, '"1989 JAN","100"')]
    rows += [("consumer_prices", 3 + i, f"1989 {m},{100 + i}") for i, m in enumerate(
        ["FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"], start=1)]
    rows += [("consumer_prices", 20, "1990 jan,110")]
    out = parse_period_series(spark.createDataFrame(rows, LINES)).orderBy("period_date").collect()
    assert len(out) == 13
    assert out[0].period_date == datetime.date(1989, 1, 1) and out[0].value == 100.0
    assert all(r.yoy_pct is None for r in out[:12])
    assert out[12].yoy_pct == pytest.approx(10.0)


def test_panels_header_range_and_bad_cells(spark):
    regions = spark.createDataFrame([("E1", "North"), ("E2", "South")], "region_code string, region_name string")
    cells = spark.createDataFrame(
        [
            ("population", 1, ["Title", None]),
            ("population", 2, ["note", None, "1989 revision"]),
            ("population", 3, ["Code", "Name", "1990", "1991", "1992", "1993", "2029", "2030"]),
            ("population", 4, ["E1", "North", "5", "100", "[x]", "", "110", "9"]),
            ("population", 5, ["E2", "South ", "1", "1", "1", "1", "1", "1"]),
            ("population", 6, ["E9", "England", "1", "1", "1", "1", "1", "1"]),
        ],
        "sheet string, row_no int, cells array<string>",
    )
    got = sorted((r.region_name, r.year, r.value, r.growth_pct) for r in unpivot_panels(cells, regions).collect())
    assert got == [("North", 1991, 100.0, None), ("North", 2029, 110.0, pytest.approx(10.0))]


def test_panel_without_header_fails(spark):
    regions = spark.createDataFrame([("E1", "North")], "region_code string, region_name string")
    cells = spark.createDataFrame([("net_additions", 1, ["Code", "Name", "2001", "2002"])], "sheet string, row_no int, cells array<string>")
    with pytest.raises(ValueError):
        unpivot_panels(cells, regions)


def test_census_last_qualifying_row_wins(spark):
    regions = spark.createDataFrame([("E1", "North")], "region_code string, region_name string")
    obs = spark.createDataFrame(
        [
            ("population", 1, "North", None, "100"), ("population", 2, "North", None, "120"),
            ("tenure", 3, "North", "Owned", "60"), ("tenure", 4, "North", "Private rented", "20"),
            ("tenure", 5, "North", "Shared ownership", "1"), ("tenure", 6, "Wales", "Owned", "9"),
        ],
        "feed string, row_no int, geography_name string, c2021_tenure_9_name string, obs_value string",
    )
    r = census_controls(obs, regions).first()
    assert (r.region_name, r.census_population_2021, r.owner_occupier_pct, r.private_rental_pct) == ("North", 120.0, 1.0, 20.0)

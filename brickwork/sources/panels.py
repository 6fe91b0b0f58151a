"""Regional yearly panels held as spreadsheet cell grids.

A grid arrives as ``(sheet, row_no, cells)``. Each sheet has title and note rows, one
header row of years, then ``[code, name, value per year]`` rows. The header is found
by counting year-like cells; region rows are unpivoted against it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwork.functions.text import parse_number


@dataclass(frozen=True)
class HeaderRule:
    """A row is the header when at least ``min_years`` cells are four-digit years in [lo, hi].

    ``keep_lo``/``keep_hi`` bound the year columns that are unpivoted.
    """

    min_years: int
    lo: int
    hi: int
    keep_lo: int = 1991
    keep_hi: int = 2029


# Header detection per sheet: minimum count of year cells and their accepted range.
PANEL_RULES = {
    "gva_per_head": HeaderRule(min_years=1, lo=1991, hi=9999),
    "net_additions": HeaderRule(min_years=6, lo=1991, hi=9999),
    "population": HeaderRule(min_years=4, lo=1991, hi=2029),
    "net_migration": HeaderRule(min_years=4, lo=2001, hi=2029, keep_lo=2001),
    "median_age": HeaderRule(min_years=4, lo=2001, hi=2029, keep_lo=2001),
}

# Sheets whose values also get a percent change from the region's previous year.
GROWTH_SHEETS = ("population",)


def _rules_frame(spark) -> DataFrame:
    return spark.createDataFrame(
        [(k, r.min_years, r.lo, r.hi, r.keep_lo, r.keep_hi) for k, r in PANEL_RULES.items()],
        "sheet string, min_years int, lo int, hi int, keep_lo int, keep_hi int",
    )


def unpivot_panels(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Region-year values of every known sheet: ``sheet, region_name, year, value, growth_pct``.

    A sheet without a header row is an error. Region rows are those below the header
    whose second cell equals a known region name exactly.
    """
    spark = cells.sparkSession
    rules = F.broadcast(_rules_frame(spark))
    grid = cells.join(rules, "sheet")
    year_in_range = F.expr("filter(cells, c -> c rlike '^[0-9]{4}$' and int(c) between lo and hi)")
    headers = (
        grid.where(F.size(year_in_range) >= F.col("min_years"))
        .groupBy("sheet")
        .agg(F.min("row_no").alias("header_row"))
    )
    present = {r.sheet for r in grid.select("sheet").distinct().collect()}
    found = {r.sheet for r in headers.collect()}
    if present - found:
        raise ValueError(f"no year header in sheets {sorted(present - found)}")

    header_cells = (
        grid.join(headers, "sheet")
        .where(F.col("row_no") == F.col("header_row"))
        .select("sheet", "keep_lo", "keep_hi", F.posexplode("cells").alias("pos", "cell"))
        .where(F.col("cell").rlike(r"^[0-9]{4}$"))
        .select("sheet", "pos", F.col("cell").cast("int").alias("year"), "keep_lo", "keep_hi")
        .where(F.col("year").between(F.col("keep_lo"), F.col("keep_hi")))
        .drop("keep_lo", "keep_hi")
    )
    names = F.broadcast(regions.select(F.col("region_name")).distinct())
    data_rows = (
        grid.join(headers, "sheet")
        .where(F.col("row_no") > F.col("header_row"))
        .withColumn("region_name", F.get(F.col("cells"), 1))
        .join(names, "region_name")
        .select("sheet", "region_name", "row_no", F.posexplode("cells").alias("pos", "cell"))
    )
    values = (
        data_rows.join(F.broadcast(header_cells), ["sheet", "pos"])
        .select("sheet", "region_name", "year", parse_number(F.col("cell")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy("sheet", "region_name").orderBy("year")
    growth = (F.try_divide(F.col("value"), F.lag("value").over(w)) - 1) * 100
    return values.withColumn(
        "growth_pct", F.when(F.col("sheet").isin(*GROWTH_SHEETS), growth).cast("double")
    )

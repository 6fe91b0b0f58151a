"""Parsers of statistical release files held as numbered lines.

Release files arrive as ``(series_id, line_no, line)``: one row per text line. Dated
files (policy rate, mortgage approvals) have a preamble and a ``Date`` header, then
``date,value`` lines with day-first dates. Period files (consumer prices, earnings)
mix annual, quarterly and monthly lines; only monthly lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwork.functions.dates import parse_day_first_date, parse_year_month
from brickwork.functions.text import parse_number, strip
from brickwork.operators.checks import assert_unique

DATED_SERIES = ("policy_rate", "mortgage_approvals")
PERIOD_SERIES = ("consumer_prices", "weekly_earnings")


def _unquote(c):
    return strip(F.regexp_replace(strip(c), r'^"|"$', ""))


def parse_dated_series(lines: DataFrame, series: tuple[str, ...] = DATED_SERIES) -> DataFrame:
    """Typed monthly observations of dated release files.

    Lines before the first one starting with ``Date`` (or ``"Date"``) are skipped; a
    series without such a line is an error. Later lines with exactly two fields, a
    day-first date and a number, become rows. A repeated month is an error.
    """
    lines = lines.where(F.col("series_id").isin(*series))
    headers = (
        lines.where(strip(F.col("line")).rlike(r'^"?Date'))
        .groupBy("series_id")
        .agg(F.min("line_no").alias("header_line"))
    )
    present = {r.series_id for r in lines.select("series_id").distinct().collect()}
    found = {r.series_id for r in headers.select("series_id").collect()}
    missing = sorted(present - found)
    if missing:
        raise ValueError(f"no Date header in series {missing}")
    fields = F.split(F.regexp_replace(F.col("line"), '"', ""), ",", -1)
    parsed = (
        lines.join(F.broadcast(headers), "series_id")
        .where(F.col("line_no") > F.col("header_line"))
        .select("series_id", fields.alias("f"))
        .where(F.size("f") == 2)
        .select(
            "series_id",
            parse_day_first_date(F.get(F.col("f"), 0)).alias("obs_date"),
            parse_number(F.get(F.col("f"), 1)).alias("value"),
        )
        .where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
        .withColumn("year", F.year("obs_date"))
        .withColumn("month", F.month("obs_date"))
    )
    assert_unique(parsed, ["series_id", "year", "month"], "dated series month")
    return parsed


def parse_period_series(lines: DataFrame, series: tuple[str, ...] = PERIOD_SERIES, by_calendar: bool = False) -> DataFrame:
    """Monthly values of period-labelled release files, with year-on-year change.

    ``yoy_pct`` compares with the value twelve rows earlier in the series (by date),
    so a missing month shifts the comparison, as in the published releases' own use. With
    ``by_calendar`` it compares with the same month of the year before, and is null without one.
    """
    fields = F.split(F.col("line"), ",", -1)
    rows = (
        lines.where(F.col("series_id").isin(*series))
        .select("series_id", fields.alias("f"))
        .where((F.size("f") == 2) & _unquote(F.get(F.col("f"), 0)).rlike(r"^[0-9]{4}"))
        .select(
            "series_id",
            parse_year_month(_unquote(F.get(F.col("f"), 0))).alias("period_date"),
            parse_number(_unquote(F.get(F.col("f"), 1))).alias("value"),
        )
        .where(F.col("period_date").isNotNull() & F.col("value").isNotNull())
    )
    if by_calendar:
        months = F.year("period_date") * 12 + F.month("period_date")
        earlier = F.max("value").over(Window.partitionBy("series_id").orderBy(months).rangeBetween(-12, -12))
    else:
        earlier = F.lag("value", 12).over(Window.partitionBy("series_id").orderBy("period_date"))
    return rows.select(
        "series_id",
        "period_date",
        "value",
        F.year("period_date").alias("year"),
        F.month("period_date").alias("month"),
        ((F.try_divide(F.col("value"), earlier) - 1) * 100).alias("yoy_pct"),
    )

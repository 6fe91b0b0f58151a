"""Date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brickwork.functions.text import strip

ISO_DATE_WITH_OPTIONAL_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"


def parse_iso_date(c: Column) -> Column:
    """``YYYY-MM-DD``, optionally followed by a time; any other form or an invalid day is null."""
    head = F.regexp_extract(c, ISO_DATE_WITH_OPTIONAL_TIME, 1)
    return F.when(c.rlike(ISO_DATE_WITH_OPTIONAL_TIME), F.try_to_date(head, "yyyy-MM-dd"))


def parse_day_first_date(c: Column) -> Column:
    """``DD/MM/YYYY`` or ``DD Mon YYYY`` (English month, any case); else null."""
    s = strip(c)
    slash = F.when(
        s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_date(s, "d/M/yyyy"),
    )
    named = F.when(
        s.rlike(r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"),
        F.try_to_date(F.initcap(F.lower(s)), "d MMM yyyy"),
    )
    return F.coalesce(slash, named)


def parse_year_month(c: Column) -> Column:
    """``YYYY MON`` (three-letter English month, any case) to the first day of that month."""
    s = strip(c)
    return F.when(
        s.rlike(r"^[0-9]{4} [A-Za-z]{3}$"),
        F.try_to_date(F.concat(s.substr(1, 5), F.initcap(F.lower(s.substr(6, 3))), F.lit(" 1")), "yyyy MMM d"),
    )


def quarter_end_month_date(year: Column, quarter: Column) -> Column:
    """First day of the quarter's last month: 2020 Q1 gives 2020-03-01."""
    return F.make_date(year, quarter * 3, F.lit(1))


def season(month: Column) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Autumn."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isin(9, 10, 11), "Autumn")
    )


def decade(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


def epoch_days(d: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(d)

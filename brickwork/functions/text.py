"""Text normalisation and lenient parsing as built-in column expressions.

Everything here stays inside the JVM (no Python UDFs), so it fuses into whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fractional part.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# A signed decimal, also accepting a leading fractional point and exponent.
SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def blank_to_null(c: Column) -> Column:
    """Empty or whitespace-only text becomes null."""
    return F.when(c.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column, pattern: str = SIGNED_NUMBER) -> Column:
    """Text to double when it is a number by ``pattern`` after stripping; else null.

    ``try_cast`` alone would accept ``12d`` or ``NaN``, so the text is checked first.
    """
    s = strip(c)
    return F.when(s.rlike(pattern), s.try_cast("double"))


def normalize_postcode(c: Column) -> Column:
    """Display postcode: upper-cased and stripped; blank becomes null."""
    return blank_to_null(F.upper(strip(c)))


def postcode_key(postcode: Column) -> Column:
    """Join key: the display postcode without any spaces."""
    return F.regexp_replace(postcode, " ", "")


def postcode_area(postcode: Column) -> Column:
    """Leading one or two letters of the postcode, else null."""
    return F.regexp_substr(postcode, F.lit(r"^[A-Z]{1,2}"))


def sale_house_number(paon: Column) -> Column:
    """Leading digits of the stripped primary address (``12A`` gives ``12``), else null.

    Kept as text so ``07`` and ``7`` differ.
    """
    return F.regexp_substr(strip(paon), F.lit(r"^[0-9]+"))


def certificate_house_number(address: Column) -> Column:
    """First run of digits anywhere in the certificate address, else null."""
    return F.regexp_substr(address, F.lit(r"[0-9]+"))


def combine_address(*lines: Column) -> Column:
    """Address lines joined by single spaces, nulls as empty text, stripped, upper-cased.

    An empty middle line leaves two spaces, as the certificate register does.
    """
    return F.upper(strip(F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in lines])))


def collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r" +", " ")

"""Cleaning of the raw sales register, energy certificates and postcode directory.

All steps are narrow column expressions except the two deduplications, which are
grouped aggregates: ``min`` over a struct whose leading fields are the ordering keys.
That keeps map-side partial aggregation, so a key held by very many rows (a block of
flats, verbatim copies) is reduced before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brickwork.functions.dates import parse_iso_date
from brickwork.functions.labels import DURATION_LABELS, PROPERTY_TYPE_LABELS, lookup
from brickwork.functions.text import (
    PLAIN_DECIMAL,
    blank_to_null,
    combine_address,
    normalize_postcode,
    parse_number,
    postcode_area,
    postcode_key,
)

SALES_TEXT_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "old_new",
    "duration", "paon", "saon", "street", "locality", "town_city", "district", "county",
    "ppd_category", "record_status",
)

CLEAN_SALES_COLUMNS = (
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type", "duration",
    "paon", "saon", "street", "locality", "town_city", "district", "county", "year", "month",
    "quarter", "is_new_build", "property_type_label", "duration_label", "postcode_area",
    "postcode_nospace",
)

# Standard sales register values that are kept.
STANDARD_CATEGORY = "A"
ADDITION_STATUS = "A"
PROPERTY_TYPES = ("D", "S", "T", "F", "O")
MIN_PRICE = 10_000
MAX_PRICE = 50_000_000


def _nulled_text(df: DataFrame, columns) -> DataFrame:
    present = set(df.columns)
    return df.withColumns({c: blank_to_null(F.col(c)) for c in columns if c in present})


def typed_sales(raw: DataFrame) -> DataFrame:
    """Raw register rows with blank text as null and parsed price, date and postcode.

    Keeps ``ppd_category`` and ``record_status`` so that later steps can pick additions
    or apply changes.
    """
    df = _nulled_text(raw, SALES_TEXT_COLUMNS)
    price_text = F.col("price")
    postcode = normalize_postcode(F.col("postcode"))
    return df.withColumns(
        {
            "price": F.when(price_text.rlike(PLAIN_DECIMAL), price_text.try_cast("double")),
            "date_of_transfer": parse_iso_date(F.col("date_of_transfer")),
            "postcode": postcode,
        }
    )


def sales_rules(typed: DataFrame) -> list[tuple[str, Column]]:
    """The keep rules in order, each a boolean column over ``typed_sales`` output."""
    return [
        ("ppd_category", F.coalesce(F.col("ppd_category") == STANDARD_CATEGORY, F.lit(False))),
        ("record_status", F.coalesce(F.col("record_status") == ADDITION_STATUS, F.lit(False))),
        ("property_type", F.coalesce(F.col("property_type").isin(*PROPERTY_TYPES), F.lit(False))),
        ("price", F.coalesce(F.col("price").between(MIN_PRICE, MAX_PRICE), F.lit(False))),
        ("date_of_transfer", F.col("date_of_transfer").isNotNull()),
        ("postcode", F.col("postcode").isNotNull()),
    ]


def derive_sale_columns(df: DataFrame) -> DataFrame:
    """Calendar parts, flags, labels and postcode forms of typed sales rows."""
    d = F.col("date_of_transfer")
    return df.select(
        "transaction_id",
        "price",
        "date_of_transfer",
        "postcode",
        "property_type",
        "duration",
        "paon",
        "saon",
        "street",
        "locality",
        "town_city",
        "district",
        "county",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.when(F.col("old_new") == "Y", 1).otherwise(0).cast("tinyint").alias("is_new_build"),
        lookup(PROPERTY_TYPE_LABELS, F.col("property_type")).alias("property_type_label"),
        lookup(DURATION_LABELS, F.col("duration")).alias("duration_label"),
        postcode_area(F.col("postcode")).alias("postcode_area"),
        postcode_key(F.col("postcode")).alias("postcode_nospace"),
    )


def clean_sales(raw: DataFrame, counted: Observation | None = None) -> DataFrame:
    """Standard, added sales with a valid type, price in range, ISO date and postcode.

    Change and delete records are not applied here (see ``streaming.sales_stream.current_sales``).
    Verbatim repeated rows stay repeated.
    """
    return derive_sale_columns(standard_sales(raw, counted))


def standard_sales(raw: DataFrame, counted: Observation | None = None) -> DataFrame:
    """The typed register rows that pass every keep rule, with all their columns.

    ``counted`` receives the number of rows, and of those that each rule removes, from the
    first action on the result.
    """
    typed = typed_sales(raw)
    keep, removed = F.lit(True), []
    for name, rule in sales_rules(typed):
        removed.append(F.count_if(keep & ~rule).alias(name))
        keep = keep & rule
    if counted is not None:
        typed = typed.observe(counted, F.count(F.lit(1)).alias("rows"), *removed)
    return typed.where(keep)


# Certificate columns renamed to the feature names used downstream.
CERTIFICATE_RENAMES = {
    "current_energy_rating": "energy_rating",
    "current_energy_efficiency": "energy_efficiency_score",
    "total_floor_area": "floor_area",
    "number_habitable_rooms": "num_rooms",
}
CERTIFICATE_TEXT_COLUMNS = (
    "lmk_key", "address1", "address2", "address3", "postcode", "lodgement_date",
    "current_energy_rating", "current_energy_efficiency", "total_floor_area",
    "number_habitable_rooms", "construction_age_band", "property_type", "built_form", "tenure",
)
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MIN_FLOOR_AREA = 10.0
MAX_FLOOR_AREA = 1000.0


def clean_certificates(raw: DataFrame) -> DataFrame:
    """Typed certificates with a postcode, an ISO lodgement date and a floor area in range."""
    df = _nulled_text(raw.toDF(*[c.lower() for c in raw.columns]), CERTIFICATE_TEXT_COLUMNS)
    postcode = normalize_postcode(F.col("postcode"))
    df = df.select(
        postcode_key(postcode).alias("postcode_nospace"),
        combine_address(F.col("address1"), F.col("address2"), F.col("address3")).alias("epc_address"),
        "lmk_key",
        "address1",
        "address2",
        "address3",
        postcode.alias("postcode"),
        F.when(
            F.col("lodgement_date").rlike(ISO_DAY), F.try_to_date(F.col("lodgement_date"), "yyyy-MM-dd")
        ).alias("lodgement_date"),
        F.col("current_energy_rating").alias("energy_rating"),
        parse_number(F.col("current_energy_efficiency")).alias("energy_efficiency_score"),
        parse_number(F.col("total_floor_area")).alias("floor_area"),
        parse_number(F.col("number_habitable_rooms")).alias("num_rooms"),
        "construction_age_band",
        "property_type",
        "built_form",
        "tenure",
    )
    return df.where(
        F.col("postcode").isNotNull()
        & F.col("lodgement_date").isNotNull()
        & F.col("floor_area").between(MIN_FLOOR_AREA, MAX_FLOOR_AREA)
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row smallest by ``order`` (then by every other column).

    Implemented as ``min(struct(order..., row))`` so partial aggregation runs before the
    shuffle; a hot key costs one aggregation buffer, not one giant sorted partition.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("row"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(*keys, "_best.row.*")


def latest_certificate(certs: DataFrame) -> DataFrame:
    """Newest lodgement per postcode and address; ties by the smallest ``lmk_key``."""
    return latest_per_key(
        certs,
        ["postcode_nospace", "epc_address"],
        [F.negative(F.unix_date("lodgement_date")), F.col("lmk_key")],
    )


ENGLAND = "E92000001"


def build_postcode_lookup(directory: DataFrame, regions: DataFrame) -> DataFrame:
    """English postcode to region and district; the earliest directory line per postcode."""
    postcode = normalize_postcode(F.col("pcds"))
    kept = (
        directory.where(F.col("ctry25cd") == ENGLAND)
        .join(F.broadcast(regions.select("region_code", "region_name")), F.col("rgn25cd") == F.col("region_code"))
        .select(
            postcode_key(postcode).alias("postcode_nospace"),
            "line_no",
            postcode.alias("postcode"),
            "region_code",
            "region_name",
            F.col("lad25cd").alias("laua"),
            "lat",
            "long",
        )
        .where(F.col("postcode_nospace").isNotNull())
    )
    return latest_per_key(kept, ["postcode_nospace"], [F.col("line_no")]).drop("line_no")

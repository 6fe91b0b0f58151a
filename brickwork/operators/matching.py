"""Linking sales to energy certificates of the same address.

Exact matching blocks on postcode and house number. ``candidate_pairs`` lists every
pair within the date window (its output is the pair list itself). ``nearest_certificate``
does not build that list: it is an as-of join computed with windows over date buckets,
so a block of flats sharing one postcode and number never turns into a quadratic pair
set nor lands in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickwork.functions.text import certificate_house_number, collapse_spaces, sale_house_number, strip

MAX_GAP_DAYS = 730
MATCH_START_YEAR = 2015
# Columns a matched certificate contributes to the sale.
CERTIFICATE_ATTRIBUTES = ("floor_area", "num_rooms", "energy_rating", "energy_efficiency_score", "construction_age_band")
MATCH_COLUMNS = ("lmk_key", "gap_days") + CERTIFICATE_ATTRIBUTES


def eligible_sales(enriched: DataFrame, start_year: int = MATCH_START_YEAR) -> DataFrame:
    """Sales that take part in matching: from ``start_year`` and with a house number."""
    return enriched.where(F.col("year") >= start_year).withColumn("_num", sale_house_number(F.col("paon"))).where(
        F.col("_num").isNotNull()
    )


def numbered_certificates(certs: DataFrame) -> DataFrame:
    return certs.withColumn("_num", certificate_house_number(F.col("epc_address"))).where(F.col("_num").isNotNull())


def date_block(day: F.Column, days: int) -> F.Column:
    """Number of the block of ``days`` days that holds ``day``.

    A certificate offered to its own block and the two next to it meets each sale within
    ``days`` exactly once, so a busy address is split over its blocks.
    """
    return F.floor(F.unix_date(day) / max(days, 1)).cast("int")


def near_blocks(day: F.Column, days: int) -> F.Column:
    """One row for the block of ``day`` and for each of its neighbours."""
    return F.explode(F.sequence(date_block(day, days) - 1, date_block(day, days) + 1))


def candidate_pairs(enriched: DataFrame, certs: DataFrame, max_gap: int = MAX_GAP_DAYS, start_year: int = MATCH_START_YEAR) -> DataFrame:
    """Every sale row and certificate with equal postcode and house number within ``max_gap`` days.

    ``gap_days`` is lodgement minus transfer date. A sale row listed twice gives its pairs twice.
    """
    s = eligible_sales(enriched, start_year).select("transaction_id", "postcode_nospace", "_num", "date_of_transfer", date_block(F.col("date_of_transfer"), max_gap).alias("_block"))
    c = numbered_certificates(certs).select("lmk_key", "postcode_nospace", "_num", "lodgement_date", near_blocks(F.col("lodgement_date"), max_gap).alias("_block"))
    gap = F.datediff(F.col("lodgement_date"), F.col("date_of_transfer"))
    return (
        s.join(c, ["postcode_nospace", "_num", "_block"])
        .where(F.abs(gap) <= max_gap)
        .select("transaction_id", "lmk_key", gap.cast("int").alias("gap_days"))
    )


def nearest_certificate(
    enriched: DataFrame,
    certs: DataFrame,
    max_gap: int = MAX_GAP_DAYS,
    start_year: int = MATCH_START_YEAR,
    bucket_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Every enriched row once, with the nearest-dated certificate of the same address.

    Per sale: smallest absolute gap, then the earlier lodgement, then the smallest
    ``lmk_key``. One certificate may serve many sales. Rows before ``start_year`` or
    without a candidate get nulls in the match columns.

    Plan: certificates are reduced to one per (postcode, number, day) - the smallest
    key wins a same-day tie - and placed in buckets of ``bucket_days`` days. Each bucket
    also receives the latest certificate of each of the ``k`` buckets before it and the
    earliest of each of the ``k`` after it, where ``k * bucket_days`` covers the window.
    One window pass per (postcode, number, bucket), ordered by day, then yields each
    sale's closest certificate on either side.
    """
    k = math.ceil(max_gap / bucket_days)
    base_cols = enriched.columns
    sales = eligible_sales(enriched, start_year)
    others = enriched.where(
        ~((F.col("year") >= start_year) & sale_house_number(F.col("paon")).isNotNull())
        | F.col("year").isNull()
    )

    cert_payload = F.struct(F.col("lmk_key"), *[F.col(a) for a in CERTIFICATE_ATTRIBUTES])
    per_day = (
        numbered_certificates(certs)
        .select(
            "postcode_nospace",
            "_num",
            F.unix_date("lodgement_date").alias("_day"),
            cert_payload.alias("cert"),
        )
        .groupBy("postcode_nospace", "_num", "_day")
        .agg(F.min("cert").alias("cert"))
        .withColumn("_bkt", F.floor(F.col("_day") / bucket_days))
    )
    ends = per_day.groupBy("postcode_nospace", "_num", "_bkt").agg(
        F.max(F.struct("_day", "cert")).alias("last"), F.min(F.struct("_day", "cert")).alias("first")
    )
    carried_forward = ends.select(
        "postcode_nospace", "_num",
        F.explode(F.sequence(F.col("_bkt") + 1, F.col("_bkt") + k)).alias("_bkt"),
        F.col("last._day").alias("_day"), F.col("last.cert").alias("cert"),
    )
    carried_back = ends.select(
        "postcode_nospace", "_num",
        F.explode(F.sequence(F.col("_bkt") - k, F.col("_bkt") - 1)).alias("_bkt"),
        F.col("first._day").alias("_day"), F.col("first.cert").alias("cert"),
    )
    cert_rows = (
        per_day.unionByName(carried_forward)
        .unionByName(carried_back)
        .withColumn("_kind", F.lit(0))
    )
    sale_rows = sales.withColumns(
        {
            "_day": F.unix_date("date_of_transfer"),
            "_kind": F.lit(1),
        }
    ).withColumn("_bkt", F.floor(F.col("_day") / bucket_days))
    rows = sale_rows.unionByName(cert_rows, allowMissingColumns=True)

    w = Window.partitionBy("postcode_nospace", "_num", "_bkt").orderBy("_day", "_kind")
    tagged = F.when(F.col("_kind") == 0, F.struct("_day", "cert"))
    rows = rows.withColumns(
        {
            "_prev": F.last(tagged, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next": F.first(tagged, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    ).where(F.col("_kind") == 1)

    gap_prev = F.col("_day") - F.col("_prev._day")
    gap_next = F.col("_next._day") - F.col("_day")
    use_prev = F.col("_prev").isNotNull() & (gap_prev <= max_gap) & (F.col("_next").isNull() | (gap_prev <= gap_next))
    use_next = F.col("_next").isNotNull() & (gap_next <= max_gap)
    chosen = F.when(use_prev, F.col("_prev")).when(use_next, F.col("_next"))
    matched = rows.withColumn("_best", chosen).select(
        *base_cols,
        F.col("_best.cert.lmk_key").alias("lmk_key"),
        (F.col("_best._day") - F.col("_day")).cast("int").alias("gap_days"),
        *[F.col(f"_best.cert.{a}").alias(a) for a in CERTIFICATE_ATTRIBUTES],
    )
    schema = {f.name: f.dataType for f in matched.schema.fields}
    unmatched = others.select(*base_cols, *[F.lit(None).cast(schema[c]).alias(c) for c in MATCH_COLUMNS])
    return matched.unionByName(unmatched)


def certificate_before_sale(sales: DataFrame, certs: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """Every sale row once, with the latest certificate of its address lodged by its date.

    Certificates older than ``max_gap`` days don't count; the smallest ``lmk_key`` wins a
    same-day tie. Each block of ``max_gap`` days also gets the last certificate of the block
    before it, so one ordered pass per address and block finds every sale's certificate.
    """
    attributes = ("lmk_key", *CERTIFICATE_ATTRIBUTES)
    address = ["postcode_nospace", "_num"]
    days = (
        numbered_certificates(certs)
        .groupBy(*address, F.unix_date("lodgement_date").alias("_day"))
        .agg(F.min(F.struct(*attributes)).alias("_cert"))
        .withColumn("_block", F.floor(F.col("_day") / max_gap))
    )
    last = days.groupBy(*address, "_block").agg(F.max("_day").alias("_day"), F.max_by("_cert", "_day").alias("_cert"))
    lodged = days.unionByName(last.withColumn("_block", F.col("_block") + 1)).withColumn("_sale", F.lit(False))
    keyed = sales.select(
        "transaction_id", "date_of_transfer", "postcode_nospace", sale_house_number(F.col("paon")).alias("_num"),
        F.unix_date("date_of_transfer").alias("_day"), F.lit(True).alias("_sale"),
    ).withColumn("_block", F.floor(F.col("_day") / max_gap))
    order = Window.partitionBy(*address, "_block").orderBy("_day", "_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(~F.col("_sale"), F.struct("_day", "_cert")), ignorenulls=True).over(order)
    numbered = keyed.where(F.col("_num").isNotNull()).unionByName(lodged, allowMissingColumns=True)
    found = numbered.withColumn("_found", latest).where("_sale")
    found = found.withColumn("_found", F.when(F.col("_day") - F.col("_found._day") <= max_gap, F.col("_found")))
    columns = [F.col("_found._cert.lmk_key").alias("lmk_key"), (F.col("_day") - F.col("_found._day")).cast("int").alias("days_before")]
    found = found.select("transaction_id", "date_of_transfer", *columns, *[F.col(f"_found._cert.{a}").alias(a) for a in CERTIFICATE_ATTRIBUTES])
    return found.unionByName(keyed.where(F.col("_num").isNull()).select("transaction_id", "date_of_transfer"), allowMissingColumns=True)


def fuzzy_matches(
    enriched: DataFrame,
    certs: DataFrame,
    max_gap: int = MAX_GAP_DAYS,
    max_ratio: float = 0.2,
    start_year: int = MATCH_START_YEAR,
) -> DataFrame:
    """Best certificate per sale row by address edit distance within postcode and date window.

    Sale address: ``saon paon street`` upper-cased with runs of spaces collapsed.
    Certificate address: its combined address without commas, spaces collapsed and the
    town line removed from the end. A pair qualifies when the distance is at most
    ``max_ratio`` of the longer address. Best: smallest distance, then smallest absolute
    gap, earliest lodgement, smallest key. Identical sale rows are scored once and
    repeated afterwards, so no row id is needed.
    """
    sale_addr = collapse_spaces(F.upper(F.concat_ws(" ", "saon", "paon", "street")))
    sales = (
        enriched.where(F.col("year") >= start_year)
        .select("transaction_id", "postcode_nospace", "date_of_transfer", sale_addr.alias("sale_address"))
        .groupBy("transaction_id", "postcode_nospace", "date_of_transfer", "sale_address")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    town = F.upper(strip(F.col("address3")))
    cleaned = collapse_spaces(F.regexp_replace(F.col("epc_address"), ",", ""))
    cert_addr = F.when(
        town.isNotNull() & (town != "") & cleaned.endswith(town),
        strip(F.expr("substring(_clean, 1, length(_clean) - length(_town))")),
    ).otherwise(F.col("_clean"))
    cs = (
        certs.withColumns({"_clean": cleaned, "_town": town})
        .select("lmk_key", "postcode_nospace", "lodgement_date", cert_addr.alias("cert_address"))
    )
    gap = F.datediff(F.col("lodgement_date"), F.col("date_of_transfer"))
    longer = F.greatest(F.length("sale_address"), F.length("cert_address"))
    limit = F.floor(longer * max_ratio).cast("int")
    sales = sales.withColumn("_block", date_block(F.col("date_of_transfer"), max_gap))
    cs = cs.withColumn("_block", near_blocks(F.col("lodgement_date"), max_gap))
    pairs = (
        sales.join(cs, ["postcode_nospace", "_block"])
        .where(F.abs(gap) <= max_gap)
        .where(F.abs(F.length("sale_address") - F.length("cert_address")) <= limit)
        .withColumn("distance", F.levenshtein("sale_address", "cert_address"))
        .where(F.col("distance") <= longer * max_ratio)
        .withColumn("gap_days", gap.cast("int"))
    )
    order = F.struct(
        F.col("distance"), F.abs(F.col("gap_days")), F.col("lodgement_date"), F.col("lmk_key"), F.col("gap_days")
    )
    best = pairs.groupBy("transaction_id", "postcode_nospace", "date_of_transfer", "sale_address", "_copies").agg(
        F.min(order).alias("b")
    )
    return best.select(
        "transaction_id",
        F.col("b.lmk_key").alias("lmk_key"),
        F.col("b.distance").alias("distance"),
        F.col("b.gap_days").alias("gap_days"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")

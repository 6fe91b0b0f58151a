"""Readers of the CSV files as their publishers release them.

All files are Latin-1, with inner quotes doubled. Each reader returns text as written, with
empty fields as null, in the columns of the raw table that the other jobs read. A file may
also be a folder of parts that bears the file's name.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from brickwork.operators.cleaning import CERTIFICATE_TEXT_COLUMNS, SALES_TEXT_COLUMNS
from brickwork.sources.sinks import write_parquet

log = logging.getLogger("brickwork")

OPTIONS = {"encoding": "ISO-8859-1", "quote": '"', "escape": '"', "recursiveFileLookup": True}
# Holds the whole line where its number of fields differs from the schema's.
LINE = "_line"
# Names of the directory's columns in older editions.
OLDER_NAMES = {"rgn25cd": "rgn", "lad25cd": "laua", "ctry25cd": "ctry"}
DIRECTORY_COLUMNS = ("pcds", "doterm", "ctry25cd", "rgn25cd", "lad25cd", "lat", "long")


def _text(spark: SparkSession, paths: str | list[str], columns: list[str], header: bool) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in [*columns, LINE])
    return spark.read.options(**OPTIONS, header=header, columnNameOfCorruptRecord=LINE).schema(schema).csv(paths)


def _too_long(n_columns: int) -> Column:
    """True for a line of more fields than columns; shorter ones end in nulls."""
    unquoted = F.regexp_replace(LINE, '"(?:[^"]|"")*+"', "")
    return F.coalesce(F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) >= n_columns, F.lit(False))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the yearly sales files, and ``too_long`` for lines of over 16 fields.

    ``file_year`` is the year in the file's name.
    """
    year = F.regexp_extract("_metadata.file_path", r"((?:19|20)[0-9]{2})[^/]*(?:/part-[^/]*)?$", 1)
    rows = _text(spark, folder, list(SALES_TEXT_COLUMNS), header=False)
    return rows.select(*SALES_TEXT_COLUMNS, year.try_cast("int").alias("file_year"), _too_long(len(SALES_TEXT_COLUMNS)).alias("too_long"))


def import_sales(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Writes the yearly sales files as the raw sales table and reports the skipped over-long lines."""
    seen = Observation("sales files")
    rows = read_sales(spark, folder).observe(seen, F.count_if("too_long").alias("skipped"), F.count(F.lit(1)).alias("lines"))
    write_parquet(rows.where(~F.col("too_long")).drop("too_long"), table, overwrite=True)
    log.warning("sales files: skipped %d over-long of %d lines", seen.get["skipped"], seen.get["lines"])
    return spark.read.parquet(table)


def read_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every ``certificates.csv`` below ``folder``, else of the CSV files directly in it.

    Columns are found by name, whatever their case and place; files with the same header are
    read together. Lines of more fields than their header are skipped. A file that can't be
    read or lacks a column is reported and skipped.
    """
    listed = spark.read.format("binaryFile")
    found = listed.options(recursiveFileLookup=True, pathGlobFilter="certificates.csv").load(folder).select("path")
    files = [r.path for r in found.collect()]
    if not files:
        files = [r.path for r in listed.options(pathGlobFilter="*.csv").load(folder).select("path").collect()]
    if not files:
        raise FileNotFoundError(f"no certificate files in {folder}")
    alike = defaultdict(list)
    for path in sorted(files):
        try:
            header = tuple(c.strip().lower() for c in spark.read.options(**OPTIONS, header=True).csv(path).columns)
        except PySparkException as e:
            log.warning("certificate file %s can't be read: %s", path, e)
            continue
        if missing := set(CERTIFICATE_TEXT_COLUMNS) - set(header):
            log.warning("certificate file %s lacks %s", path, ", ".join(sorted(missing)))
            continue
        alike[header].append(path)
    if not alike:
        raise ValueError(f"no certificate file in {folder} can be read")
    rows = None
    for header, paths in alike.items():
        # Further columns get names of their own, as they may repeat.
        names = [c if c in CERTIFICATE_TEXT_COLUMNS else f"_{k}" for k, c in enumerate(header)]
        part = _text(spark, paths, names, header=True).where(~_too_long(len(names))).select(*CERTIFICATE_TEXT_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def import_certificates(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Writes the certificate files as the raw certificate table."""
    write_parquet(read_certificates(spark, folder), table, overwrite=True)
    return spark.read.parquet(table)


def read_postcodes(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a postcode directory of the current or an older edition, numbered as in the file.

    Each block of the file numbers its own lines; the blocks before it add their counts.
    """
    header = spark.read.options(**OPTIONS, header=True).csv(path).columns
    place = {c.strip().lower(): k for k, c in enumerate(header)}
    names = [f"_{k}" for k in range(len(header))]
    for c in DIRECTORY_COLUMNS:
        at = place.get(c, place.get(OLDER_NAMES.get(c)))
        if at is None:
            raise ValueError(f"postcode directory {path} has no column {c}")
        names[at] = c
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    rows = _text(spark, path, names, header=True).select(*DIRECTORY_COLUMNS, block, F.monotonically_increasing_id().alias("at"))
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = rows.withColumn("own", F.row_number().over(Window.partitionBy("block").orderBy("at")))
    return numbered.join(sizes.select("block", before.alias("before")), "block").select(
        "pcds", (F.col("before") + F.col("own")).alias("line_no"), "doterm", "ctry25cd", "rgn25cd", "lad25cd",
        F.col("lat").try_cast("double").alias("lat"), F.col("long").try_cast("double").alias("long"),
    )


def import_postcodes(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Writes a postcode directory file as the raw directory table."""
    write_parquet(read_postcodes(spark, path), table, overwrite=True)
    return spark.read.parquet(table)
